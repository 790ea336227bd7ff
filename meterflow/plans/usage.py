"""Jobs that analyze each meter's electricity usage patterns."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.models import weather
from meterflow.operators import levels, profiles, series
from meterflow.sources.tables import InputTables


def weekly_load_profile(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Build each meter's load profile by day of week and hour of day."""
    return profiles.build_weekly_load_profile(
        series.aggregate_hourly_usage(InputTables(spark, data_dir).readings), zone
    )


def monthly_peak_demand(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Find the peak demand hour per meter and month, with its band and the load factor."""
    return profiles.compute_monthly_peak_demand(
        series.aggregate_hourly_usage(InputTables(spark, data_dir).readings), zone
    )


def baseload_estimate(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Estimate each meter's monthly baseload (always-on load) and its share of total usage."""
    return profiles.estimate_baseload(
        series.aggregate_hourly_usage(InputTables(spark, data_dir).readings), zone
    )


def rolling_daily_usage(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute each meter's daily usage with 7-day and 28-day rolling averages and a month-to-date total."""
    return profiles.add_rolling_daily_usage(
        series.aggregate_daily_usage(InputTables(spark, data_dir).readings, zone)
    )


def monthly_usage_change(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compare each meter's average daily usage month over month and year over year."""
    return profiles.compute_monthly_usage_change(
        series.aggregate_daily_usage(InputTables(spark, data_dir).readings, zone)
    )


def typical_daily_usage(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute a daily average per meter that is robust to holidays, double-counted days and spikes."""
    return levels.compute_typical_daily_usage(
        series.aggregate_daily_usage(InputTables(spark, data_dir).readings, zone)
    )


def usage_level_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    shortest_days: int = 14,
    zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Segment each meter's history at usage level shifts that last at least ``shortest_days``."""
    return levels.detect_usage_level_shifts(
        series.aggregate_daily_usage(InputTables(spark, data_dir).readings, zone),
        shortest_days,
    )


def weather_sensitivity(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Regress each meter's daily usage on heating degree days to separate heating from other usage."""
    tables = InputTables(spark, data_dir)
    return weather.weather_sensitivity(
        series.aggregate_daily_usage(tables.readings, zone),
        tables.meters,
        tables.area_weather,
    )
