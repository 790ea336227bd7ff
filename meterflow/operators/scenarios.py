"""What-if scenarios and grid feed-in breakdowns for usage charges. Daily charges and discounts are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from meterflow.functions import bands, clock
from meterflow.functions.amounts import wh_to_kwh
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import pricing, series


def _sum_where(condition: Column, amount: Column) -> Column:
    return coalesce(F.sum(when(condition, amount)), lit(0))


def compute_free_power_savings(
    readings: DataFrame, meter_rates: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute each priced meter's savings from free Sundays and from one free hour on each remaining day.

    The free hour is valued in two ways: fixed at ``best_hour``, and as the most expensive hour of each day. Only
    energy imported from the grid is eligible.
    """
    grid_imports = series.filter_valid_readings(readings.filter(col("usage_kwh") > 0))
    hourly_usage = series.add_clock_calendar(
        series.sum_by_hour(grid_imports, clock.to_local_epoch_hour("ts", zone)),
        col("hour"),
    )
    charge = wh_to_kwh("usage_wh") * col("rate")
    charge_desc_window = Window.partitionBy("meter_id", "local_date").orderBy(
        expr("usage_wh * double(rate)").desc()
    )
    is_sunday = col("day_of_week") == bands.SUNDAY
    usage_by_hour_of_week = (
        pricing.flag_time_of_use(hourly_usage)
        .join(meter_rates, "meter_id")
        .withColumn("rate", bands.get_band_rate("band"))
        .withColumn("is_dearest", row_number().over(charge_desc_window) == 1)
        .groupBy("meter_id", "day_of_week", "hour_of_day", "rate", "is_dearest")
        .agg(F.sum("usage_wh").alias("usage_wh"))
    )
    charges_by_hour_of_day = usage_by_hour_of_week.groupBy(
        "meter_id", "hour_of_day"
    ).agg(
        F.sum(charge).alias("all_days"),
        _sum_where(is_sunday, charge).alias("sundays"),
        F.sum(when(~is_sunday, charge)).alias("other_days"),
        _sum_where(~is_sunday & col("is_dearest"), charge).alias("when_dearest"),
    )
    best_hour_sort_key = when(
        isnotnull("other_days"), struct("other_days", -col("hour_of_day"))
    )
    return charges_by_hour_of_day.groupBy("meter_id").agg(
        F.sum("all_days").alias("usage_charge"),
        F.sum("sundays").alias("sunday_saving"),
        max_by("hour_of_day", best_hour_sort_key).alias("best_hour"),
        coalesce(F.max("other_days"), lit(0)).alias("fixed_hour_saving"),
        F.sum("when_dearest").alias("daily_choice_saving"),
    )


def compute_hour_ending_impact(
    readings: DataFrame, meter_rates: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute the usage charge per priced meter and month if timestamps were hour-ending (shifted back one hour)."""
    unshifted = pricing.classify_readings(readings, zone).withColumnsRenamed(
        {"month_start": "own_month", "band": "own_band"}
    )
    usage = col("band_kwh")
    return (
        pricing.classify_readings(
            unshifted.withColumn("ts", clock.add_hours("ts", -1)), zone
        )
        .groupBy("meter_id", col("own_month").alias("month_start"), "own_band", "band")
        .agg(wh_to_kwh("sum(usage_wh)").alias("band_kwh"))
        .join(meter_rates, "meter_id")
        .groupBy("meter_id", "month_start")
        .agg(
            F.sum(usage).alias("usage_kwh"),
            _sum_where(col("band") != col("own_band"), usage).alias("moved_kwh"),
            F.sum(usage * bands.get_band_rate("own_band")).alias("usage_charge"),
            F.sum(usage * bands.get_band_rate("band")).alias("shifted_usage_charge"),
        )
    )


def compute_grid_feed_in(
    readings: DataFrame, meter_rates: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute imported and exported energy and their values for each priced meter and month with a negative reading."""
    is_export = col("is_fed")
    usage = wh_to_kwh(bands.TOTAL_WH_EXPR)
    return (
        pricing.classify_readings(readings, zone)
        .groupBy("meter_id", "month_start", (col("usage_wh") < 0).alias("is_fed"))
        .agg(
            expr("bit_count(bit_or(shiftleft(1L, day)))").alias("days"),
            *bands.sum_usage_by_band()
        )
        .join(meter_rates, "meter_id")
        .groupBy("meter_id", "month_start")
        .agg(
            _sum_where(~is_export, usage).alias("drawn_kwh"),
            _sum_where(~is_export, bands.usage_charge()).alias("drawn_charge"),
            _sum_where(is_export, -usage).alias("fed_kwh"),
            _sum_where(is_export, -bands.usage_charge()).alias("fed_credit"),
            F.max(when(is_export, col("days"))).alias("feed_in_days"),
        )
        .filter(isnotnull("feed_in_days"))
    )
