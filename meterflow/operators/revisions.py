"""Deduplicate redelivered readings and measure how duplicates and revisions affect the totals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from meterflow.functions import bands, clock
from meterflow.functions.amounts import wh_to_kwh
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import pricing, series
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint

READING_KEYS = ["meter_id", "ts"]

# Deduplication keeps the reading with the highest values in these columns, compared in this order.
DEDUP_ORDER = ("landed_at", "source_file", "line_no", "usage_kwh")

_CHANGE_TOLERANCE = Decimal("0.000001")


def _meter_day_keys() -> list[Column]:
    """Return the meter and UTC day keys. Deliveries cover whole days, so duplicates cluster in a few meter-days."""
    return [col("meter_id"), floor(clock.to_epoch_hour("ts") / 24)]


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading per meter and timestamp, according to ``DEDUP_ORDER``.

    ``copies`` counts the valid readings for the key, ``delivered_wh`` sums them, and ``conflicting`` flags differing
    usage. Selecting the latest requires a sort, so it is only done for days with more readings than distinct hours.
    """
    hour = clock.to_epoch_hour("ts")
    valid_readings = series.filter_valid_readings(readings).withColumns(
        {"day": floor(hour / 24), "slot": pmod(hour, lit(24))}
    )
    has_repeated_hour = expr(
        "count(*) > bit_count(bit_or(shiftleft(1, int(slot)))) AS repeats"
    )
    dedup_days = checkpoint(
        valid_readings.groupBy("meter_id", "day")
        .agg(has_repeated_hour)
        .filter("repeats")
        .drop("repeats")
    )
    unique_readings = join_lookup(
        valid_readings,
        dedup_days,
        dedup_days.columns,
        "left_anti",
        sparse_by=dedup_days.columns,
    ).selectExpr(
        *READING_KEYS,
        *DEDUP_ORDER,
        "1L AS copies",
        "usage_wh AS delivered_wh",
        "false AS conflicting",
    )
    return unique_readings.unionByName(
        join_lookup(
            valid_readings,
            dedup_days,
            dedup_days.columns,
            "left_semi",
            sparse_by=dedup_days.columns,
        )
        .groupBy(*READING_KEYS)
        .agg(
            F.max(struct(*DEDUP_ORDER)).alias("winner"),
            count("*").alias("copies"),
            F.sum("usage_wh").alias("delivered_wh"),
            (F.min("usage_wh") != F.max("usage_wh")).alias("conflicting"),
        )
        .select(*READING_KEYS, "winner.*", "copies", "delivered_wh", "conflicting")
    )


def displaced_readings(readings: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the superseded or invalid rows dropped from ``deduplicated``. ``copies`` counts identical dropped rows."""
    duplicate_keys = deduplicated.filter(col("copies") > 1).select(
        *READING_KEYS, struct(*DEDUP_ORDER).alias("winner")
    )
    is_latest = struct(*DEDUP_ORDER).eqNullSafe(col("winner"))
    return (
        join_lookup(
            readings, duplicate_keys, READING_KEYS, "left", sparse_by=_meter_day_keys()
        )
        .filter(isnotnull("winner") | ~series.is_valid())
        .groupBy(*readings.columns)
        .agg((count("*") - F.max(is_latest.cast("int"))).alias("copies"))
        .filter(col("copies") > 0)
        .withColumn(
            "reason", when(series.is_valid(), "superseded").otherwise("invalid")
        )
    )


def classify_upsert_actions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Label each deduplicated ``incoming`` reading as insert, update or same, relative to the ``existing`` readings."""
    matched = join_lookup(
        existing,
        incoming.select(*READING_KEYS),
        READING_KEYS,
        "left_semi",
        sparse_by=_meter_day_keys(),
    )
    existing_totals = (
        series.filter_valid_readings(matched)
        .groupBy(*READING_KEYS)
        .agg(count("*").alias("old_rows"), wh_to_kwh("sum(usage_wh)").alias("old_kwh"))
    )
    action = (
        when(col("old_rows") == 0, "insert")
        .when((col("old_rows") == 1) & (col("old_kwh") == col("usage_kwh")), "same")
        .otherwise("update")
    )
    return (
        join_lookup(
            incoming,
            checkpoint(existing_totals),
            READING_KEYS,
            "left",
            sparse_by=_meter_day_keys(),
        )
        .fillna(0, ["old_rows"])
        .select(
            *READING_KEYS,
            "source_file",
            "usage_kwh",
            "old_rows",
            "old_kwh",
            action.alias("action"),
        )
    )


def compute_duplicate_overcharge(
    readings: DataFrame, meter_rates: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute surplus and deduplicated usage and charges for each priced meter and month that has duplicates."""
    band_totals = (
        pricing.classify_readings(deduplicate_readings(readings), zone)
        .groupBy("meter_id", "month_start", "band")
        .agg(
            F.sum(col("copies") - 1).alias("surplus_rows"),
            wh_to_kwh("sum(delivered_wh - usage_wh)").alias("surplus_kwh"),
            wh_to_kwh("sum(usage_wh)").alias("clean_kwh"),
        )
    )
    rate = bands.get_band_rate("band")
    return (
        band_totals.join(meter_rates, "meter_id")
        .groupBy("meter_id", "month_start")
        .agg(
            F.sum("surplus_rows").alias("surplus_rows"),
            F.sum("surplus_kwh").alias("surplus_kwh"),
            F.sum(col("surplus_kwh") * rate).alias("surplus_charge"),
            F.sum("clean_kwh").alias("clean_kwh"),
            F.sum(col("clean_kwh") * rate).alias("clean_charge"),
        )
        .filter(col("surplus_rows") > 0)
    )


def find_restated_days(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Find the meter-days whose daily totals were inserted, deleted or updated between two snapshots."""
    keys = ["meter_id", "local_date"]
    value_columns = ("usage_kwh", "total_charge")

    def prefix_columns(totals: DataFrame, prefix: str) -> DataFrame:
        return totals.select(
            *keys, *(col(name).alias(f"{prefix}_{name}") for name in value_columns)
        )

    usage_changed, charge_changed = (
        F.abs(col(f"new_{n}") - col(f"old_{n}")) > _CHANGE_TOLERANCE
        for n in value_columns
    )
    action = (
        when(isnull("old_usage_kwh"), "insert")
        .when(isnull("new_usage_kwh"), "delete")
        .when(usage_changed | charge_changed, "update")
    )
    return (
        prefix_columns(old_totals, "old")
        .join(prefix_columns(new_totals, "new"), keys, "full")
        .select(
            *keys,
            action.alias("action"),
            *(
                f"{prefix}_{name}"
                for name in value_columns
                for prefix in ("old", "new")
            ),
        )
        .filter(isnotnull("action"))
    )
