"""Streaming jobs for daily costs and budget alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, min_by, when

from meterflow.functions.amounts import (
    KWH_TYPE,
    MONEY_TYPE,
    cast_decimals_to_double,
    apply_discount,
)
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import pricing, series
from meterflow.operators.joins import join_lookup
from meterflow.operators.periods import join_periods_to_days
from meterflow.sources.merge_table import MergeTable, partition_by_month
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables
from meterflow.storage import checkpoint
from meterflow.streaming.runner import FILES_PER_BATCH, run_available_batches

BUDGET_THRESHOLDS = (100, 200, 400)

_DAY_KEYS = ["meter_id", "local_date"]
_COST_SCHEMA = (
    f"meter_id bigint, local_date date, reading_count bigint, usage_kwh {KWH_TYPE}, usage_charge {MONEY_TYPE}, "
    f"total_charge {MONEY_TYPE}"
)
_ALERT_SCHEMA = "period_id bigint, threshold int, meter_id bigint, alert_date date, bill_to_date double"


def stream_daily_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``daily_cost`` table of usage and cost per meter and day, with no cutoff for late readings.

    Readings that are invalid or cannot be priced are appended to ``uncosted_readings`` with the reason.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    readings = tables.stream("readings", files_per_batch)
    meter_rates = checkpoint(tables.meter_rates)
    costs_table = MergeTable(
        outputs, "daily_cost", _COST_SCHEMA, _DAY_KEYS, partition_by_month("local_date")
    )

    def upsert_daily_costs(changed_days: DataFrame, batch_id: int) -> None:
        costs_table.upsert(_compute_daily_costs(changed_days, meter_rates), batch_id)

    def quarantine_unpriced_readings(batch_df: DataFrame, batch_id: int) -> None:
        outputs.append_batch(
            "uncosted_readings",
            _find_unpriced_readings(batch_df, meter_rates),
            batch_id,
        )

    run_available_batches(
        pricing.aggregate_daily_band_usage(readings, zone),
        outputs,
        "daily_cost",
        upsert_daily_costs,
    )
    run_available_batches(
        readings, outputs, "uncosted_readings", quarantine_unpriced_readings
    )
    return cast_decimals_to_double(costs_table.read())


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    thresholds: Sequence[int] = BUDGET_THRESHOLDS,
    zone: str = DEFAULT_TIMEZONE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``budget_alerts`` table of the day each period's bill first exceeded each of ``thresholds``.

    Periods that contain a changed day are recomputed from the stored daily costs, so a late reading can change an
    alert's date or retract the alert.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    meter_rates = checkpoint(tables.meter_rates)
    periods = join_lookup(
        tables.valid_periods, meter_rates.select("meter_id", "discount"), ["meter_id"]
    )
    costs_table = MergeTable(
        outputs,
        "budget_days",
        _COST_SCHEMA,
        _DAY_KEYS,
        partition_by_month("local_date"),
    )
    alerts_table = MergeTable(outputs, "budget_alerts", _ALERT_SCHEMA, ["period_id"])

    def process_batch(changed_days: DataFrame, batch_id: int) -> None:
        changed_costs = _compute_daily_costs(changed_days, meter_rates)
        costs_table.upsert(changed_costs, batch_id)
        affected_periods = checkpoint(
            join_periods_to_days(periods, changed_costs.select(*_DAY_KEYS))
            .select(*periods.columns)
            .distinct()
        )
        daily_costs = _filter_costs_for_periods(costs_table.read(), affected_periods)
        alerts_table.replace(
            affected_periods.select("period_id"),
            checkpoint(budget_alerts(affected_periods, daily_costs, thresholds)),
            batch_id,
        )

    daily_usage = pricing.aggregate_daily_band_usage(
        tables.stream("readings", files_per_batch), zone
    )
    run_available_batches(daily_usage, outputs, "budget_alerts", process_batch)
    return alerts_table.read()


def budget_alerts(
    periods: DataFrame, daily_costs: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """For each period and threshold, return the first day the discounted bill to date exceeded the threshold."""
    running_total = F.sum("total_charge").over(
        Window.partitionBy("period_id").orderBy("local_date")
    )
    return (
        join_periods_to_days(periods, daily_costs.select(*_DAY_KEYS, "total_charge"))
        .withColumn("bill_to_date", apply_discount(running_total))
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter(col("bill_to_date") > col("threshold"))
        .groupBy("period_id", "threshold", "meter_id")
        .agg(
            F.min("local_date").alias("alert_date"),
            min_by("bill_to_date", "local_date").alias("bill_to_date"),
        )
    )


def _filter_costs_for_periods(costs: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter daily costs to the periods' meters and overall date range. Literal bounds enable file skipping."""
    min_date, max_date = periods.agg(F.min("first_date"), F.max("last_date")).first()
    costs_in_range = costs.filter(
        col("local_date").between(lit(min_date), lit(max_date))
    )
    return checkpoint(
        join_lookup(
            costs_in_range, periods.select("meter_id"), ["meter_id"], "left_semi"
        )
    )


def _compute_daily_costs(changed_days: DataFrame, meter_rates: DataFrame) -> DataFrame:
    """Price a batch's daily totals, checkpointing them first because state is committed only if every row is read."""
    return pricing.add_charges(checkpoint(changed_days).join(meter_rates, "meter_id"))


def _find_unpriced_readings(readings: DataFrame, meter_rates: DataFrame) -> DataFrame:
    reason = when(~series.is_valid(), "invalid").when(isnull("plan_id"), "unpriced")
    return (
        join_lookup(
            readings, meter_rates.select("meter_id", "plan_id"), ["meter_id"], "left"
        )
        .select(*readings.columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )
