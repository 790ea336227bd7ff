"""Weekly, monthly and yearly usage profiles per meter.

These operators take the output of ``series.aggregate_hourly_usage`` or ``series.aggregate_daily_usage``, so every
window and collected list holds at most one entry per hour or day of a meter's history.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    least,
    lit,
    median,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from meterflow.functions import clock
from meterflow.functions.amounts import percentage
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import pricing, series


def build_weekly_load_profile(
    hourly_usage: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute the mean, exact median and maximum hourly usage per meter, local day of week and hour of day."""
    return (
        series.add_calendar(hourly_usage, zone)
        .groupBy("meter_id", "day_of_week", "hour_of_day")
        .agg(
            count("*").alias("hour_count"),
            (F.sum("usage_wh") / count("*") / 1000).alias("mean_kwh"),
            (median("usage_wh") / 1000).alias("median_kwh"),
            (F.max("usage_wh") / 1000).alias("max_kwh"),
        )
    )


def compute_monthly_peak_demand(
    hourly_usage: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the highest-usage hour (earliest on ties), its band and the load factor per meter and month."""
    monthly_peaks = (
        series.add_calendar(hourly_usage, zone)
        .groupBy("meter_id", "month_start")
        .agg(
            (F.max("usage_wh") / 1000).alias("max_kwh"),
            F.min(struct(-col("usage_wh"), "ts"))["ts"].alias("ts"),
            (F.sum("usage_wh") / count("*") / 1000).alias("mean_kwh"),
        )
    )
    return pricing.flag_time_of_use(series.add_calendar(monthly_peaks, zone)).select(
        "meter_id",
        "month_start",
        "max_kwh",
        col("ts").alias("max_ts"),
        col("band").alias("max_band"),
        "mean_kwh",
        _safe_ratio("mean_kwh", "max_kwh").alias("load_factor"),
    )


def estimate_baseload(
    hourly_usage: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Estimate the always-on load per meter and month as the exact 10th percentile of positive hourly usage."""
    base_wh = col("base_wh")
    always_on_wh = aggregate(
        "hours", lit(0).cast("long"), lambda acc, wh: acc + least(wh, base_wh)
    )
    return (
        series.add_calendar(hourly_usage.filter(col("usage_wh") > 0), zone)
        .groupBy("meter_id", "month_start")
        .agg(
            count("*").alias("hour_count"),
            F.sum("usage_wh").alias("usage_wh"),
            sort_array(collect_list("usage_wh")).alias("hours"),
        )
        .withColumn(
            "base_wh", element_at("hours", ceil(col("hour_count") / 10).cast("int"))
        )
        .withColumn("always_on_wh", always_on_wh)
        .select(
            "meter_id",
            "month_start",
            "hour_count",
            (col("usage_wh") / 1000).alias("usage_kwh"),
            (base_wh / 1000).alias("baseload_kw"),
            (col("always_on_wh") / 1000).alias("baseload_kwh"),
            percentage("always_on_wh", "usage_wh").alias("baseload_perc"),
        )
    )


def add_rolling_daily_usage(daily_usage: DataFrame) -> DataFrame:
    """Add rolling means over the last 7 and 28 calendar days and a month-to-date total to daily usage."""

    def trailing_window(days: int) -> WindowSpec:
        return (
            Window.partitionBy("meter_id")
            .orderBy("day_number")
            .rangeBetween(1 - days, 0)
        )

    def mean_kwh(window: WindowSpec) -> Column:
        return F.sum("usage_wh").over(window) / count("*").over(window) / 1000

    month_to_date_window = Window.partitionBy(
        "meter_id", trunc("local_date", "month")
    ).orderBy("day_number")
    return daily_usage.withColumn("day_number", unix_date("local_date")).select(
        "meter_id",
        "local_date",
        "usage_kwh",
        mean_kwh(trailing_window(7)).alias("mean_7d_kwh"),
        mean_kwh(trailing_window(28)).alias("mean_28d_kwh"),
        count("*").over(trailing_window(28)).cast("int").alias("days_28d"),
        (F.sum("usage_wh").over(month_to_date_window) / 1000).alias(
            "month_to_date_kwh"
        ),
    )


def aggregate_monthly_usage(daily_usage: DataFrame) -> DataFrame:
    """Return the number of ``days`` with readings and the mean daily usage per meter and month.

    The mean is computed with a single division of two integers, so equal means produce identical doubles.
    """
    return daily_usage.groupBy(
        "meter_id", trunc("local_date", "month").alias("month_start")
    ).agg(
        count("*").cast("int").alias("days"),
        (F.sum("usage_wh") / (1000 * count("*"))).alias("avg_daily_kwh"),
    )


def compute_monthly_usage_change(daily_usage: DataFrame) -> DataFrame:
    """Compare each month's mean daily usage with that of exactly one and twelve calendar months earlier."""

    def lagged_usage(months: int) -> Column:
        month_window = Window.partitionBy("meter_id").orderBy(
            clock.to_month_index("month_start")
        )
        return F.max("avg_daily_kwh").over(month_window.rangeBetween(-months, -months))

    return (
        aggregate_monthly_usage(daily_usage)
        .withColumns(
            {
                "previous_month_kwh": lagged_usage(1),
                "previous_year_kwh": lagged_usage(12),
            }
        )
        .withColumns(
            {
                "month_ratio": _safe_ratio("avg_daily_kwh", "previous_month_kwh"),
                "year_ratio": _safe_ratio("avg_daily_kwh", "previous_year_kwh"),
            }
        )
    )


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return when(col(denominator) > 0, try_divide(numerator, denominator))
