"""Hourly itemization of billing periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
)

from meterflow import settings
from meterflow.functions import bands, clock
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import billing, pricing, series, spine
from meterflow.operators.joins import join_lookup
from meterflow.operators.periods import add_billing_bounds
from meterflow.storage import checkpoint

_MAX_HOURS_PER_DAY = 26


def itemize_hours(
    readings: DataFrame,
    periods: DataFrame,
    meter_rates: DataFrame,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Return one row per spine hour in each valid period of a priced meter, with a running total of charges.

    Missing hours have a ``reading_count`` of 0 and null usage and charge. Periods and readings are joined at daily
    grain and exploded to hours only after repartitioning by period, so hourly rows are never shuffled.
    """
    start_ts, end_ts = billing.billed_spine_bounds()
    meters = checkpoint(
        spine.compute_series_bounds(readings).join(meter_rates, "meter_id")
    )
    bounded_periods = join_lookup(
        add_billing_bounds(periods, zone), meters, ["meter_id"]
    )
    spans = bounded_periods.withColumns({"start_ts": start_ts, "end_ts": end_ts})
    span_hours = greatest(clock.whole_hours_between("start_ts", "end_ts") + 1, lit(0))
    num_partitions = settings.estimate_window_tasks(
        spans.sparkSession, spans.agg(F.sum(span_hours)).first()[0] or 0
    )
    hourly = (
        spine.split_by_day(spans, zone)
        .withColumn("phase", clock.micros_past_hour("start_ts"))
        .join(
            _pack_daily_arrays(readings, zone),
            ["meter_id", "local_date", "phase"],
            "left",
        )
        .repartition(num_partitions, "period_id")
        .withColumn("hour_no", explode(sequence("first_hour", "last_hour")))
        .withColumn("ts", clock.add_hours("start_ts", col("hour_no")))
    )
    reading_count = col("reading_count")
    usage_kwh = col("usage_kwh")
    prorated_daily_charge = (
        col("daily_rate").cast("double") * reading_count / col("rows_in_day")
    )
    cumulative_window = (
        Window.partitionBy("period_id")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        pricing.flag_time_of_use(series.add_calendar(hourly, zone))
        .withColumns(
            {
                "reading_count": coalesce(get("counts", _hour_slot_index()), lit(0)),
                "usage_kwh": get("sums", _hour_slot_index()) / 1000,
            }
        )
        .withColumn(
            "total_charge",
            bands.get_band_rate("band").cast("double") * usage_kwh
            + prorated_daily_charge,
        )
        .select(
            "period_id", "meter_id", "ts", "reading_count", "usage_kwh", "total_charge"
        )
        .withColumn(
            "charge_to_date",
            coalesce(F.sum("total_charge").over(cumulative_window), lit(0.0)),
        )
    )


def _hour_slot_index() -> Column:
    """Return the hour's index into the daily arrays, which is unique within a day."""
    return pmod(clock.to_epoch_hour("ts"), lit(_MAX_HOURS_PER_DAY)).cast("int")


def _pack_daily_arrays(readings: DataFrame, zone: str) -> DataFrame:
    return (
        series.filter_valid_readings(series.add_phase(readings))
        .withColumn("slot", _hour_slot_index())
        .groupBy("meter_id", clock.local_date("ts", zone).alias("local_date"), "phase")
        .agg(
            count("*").alias("rows_in_day"),
            *series.slot_array_aggregates(_MAX_HOURS_PER_DAY)
        )
        .withColumn(
            "rows_in_day",
            F.sum("rows_in_day").over(Window.partitionBy("meter_id", "local_date")),
        )
    )
