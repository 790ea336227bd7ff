"""Validate rate cards, compute their tax-inclusive rates and join them to meters."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType

from meterflow import settings
from meterflow.functions.amounts import RATE_TYPE
from meterflow.functions.bands import BANDS
from meterflow.operators.joins import join_lookup, estimate_size_bytes

PRICE_COMPONENTS = ("daily", *BANDS)
RATE_CARD_COLUMNS = (
    *(f"{component}_rate" for component in PRICE_COMPONENTS),
    "discount",
)

# Maximum size of a rate card catalog that is inlined into the query plan as a literal.
_MAX_INLINE_CATALOG_BYTES = 256 << 10


def compute_gross_rates(tariffs: DataFrame) -> DataFrame:
    """Convert each rate card's five price components from pre-tax cents to tax-inclusive dollars."""
    rate_exprs = (
        f"CAST({component}_cents * 0.01BD * tax_multiplier AS {RATE_TYPE}) AS {component}_rate"
        for component in PRICE_COMPONENTS
    )
    return tariffs.selectExpr("plan_id", *rate_exprs, "discount")


def build_tariff_catalog(tariffs: DataFrame) -> DataFrame:
    """Return one row per plan with its status: repeated, incomplete or accepted. Rates are null unless accepted."""
    has_null = " OR ".join(f"{column} IS NULL" for column in RATE_CARD_COLUMNS)
    status_expr = f"CASE WHEN cards > 1 THEN 'repeated' WHEN {has_null} THEN 'incomplete' ELSE 'accepted' END"
    accepted_rate_exprs = (
        f"if(status = 'accepted', {column}, NULL) AS {column}"
        for column in RATE_CARD_COLUMNS
    )
    return (
        compute_gross_rates(tariffs)
        .groupBy("plan_id")
        .agg(
            count("*").alias("cards"),
            *(expr(f"max({column}) AS {column}") for column in RATE_CARD_COLUMNS),
        )
        .withColumn("status", expr(status_expr))
        .selectExpr("plan_id", "status", "cards", *accepted_rate_exprs)
    )


def get_usable_rates(tariffs: DataFrame) -> DataFrame:
    """Return the gross rates and discount of each accepted plan."""
    return (
        build_tariff_catalog(tariffs)
        .filter(col("status") == "accepted")
        .drop("status", "cards")
    )


def rejected_cards(tariffs: DataFrame) -> DataFrame:
    """Return the rejected rate cards with their original values and the rejection reason."""
    reasons = build_tariff_catalog(tariffs).select(
        "plan_id", col("status").alias("reason")
    )
    return tariffs.join(reasons.filter(col("reason") != "accepted"), "plan_id")


def meter_rates(meters: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per priced meter with its plan's rate card."""
    return meters.join(rates, "plan_id").select("meter_id", *rates.columns)


def find_unpriced_meters(
    meter_summary: DataFrame, meters: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Filter ``meter_summary`` (one row per meter) to the meters that cannot be priced, adding ``plan_id`` and ``reason``."""
    reason = (
        when(isnull("registered"), "unregistered")
        .when(isnull("plan_id"), "no_plan")
        .when(isnull("status"), "unknown_plan")
        .when(col("status") != "accepted", "unusable_card")
    )
    registered_meters = meters.select(
        "meter_id", "plan_id", lit(True).alias("registered")
    ).join(build_tariff_catalog(tariffs).select("plan_id", "status"), "plan_id", "left")
    passthrough_cols = [name for name in meter_summary.columns if name != "meter_id"]
    return (
        meter_summary.join(registered_meters, "meter_id", "left")
        .select("meter_id", "plan_id", reason.alias("reason"), *passthrough_cols)
        .filter(isnotnull("reason"))
    )


def cross_join_rate_cards(usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Cross join aggregated usage with the rate cards so that it can be quoted on every plan.

    If the catalog's estimated size is small enough, it is inlined as a literal array to avoid a join. Otherwise it is
    hashed into buckets, and each usage row is replicated once per bucket for an equi-join.
    """
    if estimate_size_bytes(rates) <= min(
        _MAX_INLINE_CATALOG_BYTES, settings.get_broadcast_threshold(usage.sparkSession)
    ):
        cards_json = json.dumps(
            [card.asDict() for card in rates.collect()], default=str
        )
        return usage.select(
            "*", inline(from_json(lit(cards_json), ArrayType(rates.schema)))
        )
    num_buckets = settings.get_shuffle_partitions(usage.sparkSession)
    bucketed_rates = rates.withColumn(
        "_slot", pmod(F.hash("plan_id"), lit(num_buckets))
    )
    replicated_usage = usage.withColumn(
        "_slot", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return join_lookup(replicated_usage, bucketed_rates, ["_slot"]).drop("_slot")
