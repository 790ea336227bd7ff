"""Effective-dated plan history per meter, built from a change feed of sign-ups, corrections and withdrawals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    struct,
    trunc,
)

from meterflow.functions.amounts import apply_discount
from meterflow.operators import pricing


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per meter and effective day, breaking ties by highest ID. Withdrawals are retained."""
    return (
        changes.filter(isnotnull("effective_day"))
        .groupBy("meter_id", "effective_day")
        .agg(F.max(struct("recorded_at", "change_id", "plan_id")).alias("winner"))
        .select("meter_id", "effective_day", "winner.*")
    )


def build_plan_spans(latest_changes: DataFrame) -> DataFrame:
    """Build inclusive ``valid_from``/``valid_to`` spans, merging repeats of a plan; each meter's last is open-ended."""
    meter_window = Window.partitionBy("meter_id").orderBy("effective_day")
    return (
        latest_changes.filter(isnotnull("plan_id"))
        .withColumn(
            "is_switch", ~col("plan_id").eqNullSafe(lag("plan_id").over(meter_window))
        )
        .filter("is_switch")
        .select(
            "meter_id",
            col("effective_day").alias("valid_from"),
            date_sub(lead("effective_day").over(meter_window), 1).alias("valid_to"),
            "plan_id",
            "change_id",
        )
    )


def price_by_effective_plan(
    daily_band_usage: DataFrame, spans: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute usage and charges by meter, month and effective plan. Charges are null without a plan or valid rate card.

    Spans are contiguous, so the as-of join is done by unioning days with spans and forward-filling the plan by date.
    """
    as_of_window = Window.partitionBy("meter_id").orderBy(
        "local_date", isnull("plan_id")
    )
    days_with_plan = (
        daily_band_usage.unionByName(
            spans.selectExpr("meter_id", "valid_from AS local_date", "plan_id"), True
        )
        .withColumn(
            "plan_id",
            last("plan_id", ignorenulls=True).over(
                as_of_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(isnotnull("charged_days"))
    )
    monthly_usage = pricing.sum_band_usage(
        days_with_plan,
        "meter_id",
        trunc("local_date", "month").alias("month_start"),
        "plan_id",
    )
    return pricing.add_charges(monthly_usage.join(rates, "plan_id", "left")).select(
        "meter_id",
        "month_start",
        "plan_id",
        col("charged_days").cast("int").alias("days"),
        "usage_kwh",
        "total_charge",
        apply_discount(col("total_charge")).alias("discounted_charge"),
    )
