"""Data quality jobs for the readings archive."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import ordering, quality, revisions, series, tariffs
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's time range, missing hours, and counts of duplicate, misaligned and invalid readings."""
    return quality.compute_series_coverage(InputTables(spark, data_dir).readings)


def irregular_days(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """List the meter-days that do not have 24 readings, flagging those explained by a DST transition."""
    return quality.find_irregular_days(InputTables(spark, data_dir).readings, zone)


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each meter's readings in time order and compute the seconds since the previous reading."""
    return cast_decimals_to_double(
        ordering.sort_readings(InputTables(spark, data_dir).readings)
    )


def gap_runs(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Group consecutive missing hours into gaps and count the hours in each that can be backfilled from the portal."""
    tables = InputTables(spark, data_dir)
    return quality.find_gap_runs(tables.readings, tables.portal_days, zone)


def fill_short_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    longest_gap: int = 6
) -> DataFrame:
    """Linearly interpolate usage across gaps of up to ``longest_gap`` hours.

    Returns the interpolated rows. Writes the full series to ``filled_hours``, where ``is_estimate`` flags those rows.
    """
    filled = quality.fill_short_gaps(
        series.aggregate_hourly_usage(InputTables(spark, data_dir).readings),
        longest_gap,
    )
    return (
        OutputStore(spark, output_dir)
        .publish("filled_hours", filled)
        .filter("is_estimate")
        .drop("is_estimate")
    )


def flatline_runs(
    spark: SparkSession, data_dir: str, *, shortest_run: int = 24
) -> DataFrame:
    """Find stuck or switched-off meters: at least ``shortest_run`` consecutive hours of identical usage."""
    return quality.find_flatline_runs(
        series.aggregate_hourly_usage(InputTables(spark, data_dir).readings),
        shortest_run,
    )


def usage_spikes(spark: SparkSession, data_dir: str, *, factor: int = 5) -> DataFrame:
    """Flag readings above ``factor`` times their meter's 99th percentile, to catch outliers before billing."""
    return cast_decimals_to_double(
        quality.find_usage_spikes(InputTables(spark, data_dir).readings, factor)
    )


def arrival_lateness(
    spark: SparkSession,
    data_dir: str,
    *,
    late_hours: int = 72,
    zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Measure the arrival latency of readings by area and month, to show when totals can be considered complete."""
    tables = InputTables(spark, data_dir)
    return quality.compute_arrival_lateness(
        tables.readings, tables.meters, late_hours, zone
    )


def unpriced_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage excluded from pricing because the meter or its rate card is missing or invalid."""
    tables = InputTables(spark, data_dir)
    usage = series.aggregate_meter_usage(tables.readings).select(
        "meter_id", "reading_count", "usage_kwh", "first_ts", "last_ts"
    )
    return tariffs.find_unpriced_meters(usage, tables.meters, tables.tariffs)


def duplicate_overcharge(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Measure how much duplicate readings inflate monthly usage and cost, since totals are not deduplicated."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        revisions.compute_duplicate_overcharge(
            tables.readings, tables.meter_rates, zone
        )
    )
