"""Pricing for plans with custom time-of-use bands, whose weekly schedules are defined by a table of rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    weekday,
    when,
    zip_with,
)

from meterflow.functions import bands
from meterflow.functions.amounts import sum_columns
from meterflow.functions.bands import BAND_WH_COLUMNS, BANDS
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import pricing, series
from meterflow.storage import checkpoint

# A rule assigns a band to a range of hours on a range of weekdays (Monday = 0). Ranges are inclusive and wrap
# around if they end before they start: hours 21 to 6 cover the late evening and early morning of each day.
RULE_SCHEMA = "plan_id string, band string, first_weekday int, last_weekday int, first_hour int, last_hour int"

_HOURS_PER_WEEK = 7 * 24


class InvalidScheduleError(ValueError):
    """Raised when a schedule has an invalid rule or does not assign exactly one band to each hour of the week."""


def build_weekly_schedules(rules: DataFrame) -> DataFrame:
    """Validate the rules and build each plan's ``week``: an array of 168 hourly bands, starting Monday 00:00."""
    is_valid = isnotnull("plan_id") & col("band").isin(*BANDS)
    for bound in ("first", "last"):
        is_valid &= col(f"{bound}_weekday").between(0, 6) & col(
            f"{bound}_hour"
        ).between(0, 23)
    if invalid_rule := rules.filter(~coalesce(is_valid, lit(False))).first():
        raise InvalidScheduleError(f"cannot read the rule {invalid_rule.asDict()}")

    def in_range_sql(unit: str, modulus: int) -> str:
        return f"pmod({unit} - first_{unit}, {modulus}) <= pmod(last_{unit} - first_{unit}, {modulus})"

    rule_applies = expr(f"{in_range_sql('weekday', 7)} AND {in_range_sql('hour', 24)}")
    hourly_bands = checkpoint(
        rules.withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .selectExpr("*", "slot div 24 AS weekday", "slot % 24 AS hour")
        .groupBy("plan_id", "weekday", "hour")
        .agg(sort_array(collect_set(when(rule_applies, col("band")))).alias("bands"))
    )
    if invalid_hour := hourly_bands.filter(size("bands") != 1).first():
        raise InvalidScheduleError(
            f"every hour needs exactly one band, but found {invalid_hour.asDict()}"
        )
    sorted_hours = sort_array(collect_list(struct("weekday", "hour", "bands")))
    return hourly_bands.groupBy("plan_id").agg(
        flatten(sorted_hours["bands"]).alias("week")
    )


def price_by_schedule(
    readings: DataFrame,
    meter_rates: DataFrame,
    schedules: DataFrame,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Compute band usage and charges per priced meter and month, using its plan's schedule or else the standard one.

    ``standard_usage_charge`` is the charge under the standard schedule. Readings are aggregated map-side to one
    row of 24 hourly totals per meter and day before being joined to the schedules.
    """
    daily_usage = (
        pricing.classify_readings(readings, zone)
        .withColumn("slot", col("hour_of_day"))
        .groupBy("meter_id", "local_date")
        .agg(*bands.sum_usage_by_band(), series.slot_array_aggregates(24)[0])
        .join(
            meter_rates.select("meter_id", "plan_id").join(schedules, "plan_id"),
            "meter_id",
            "left",
        )
    )
    day_bands = F.slice("week", weekday("local_date") * 24 + 1, 24)

    def sum_scheduled_wh(band: str) -> Column:
        hourly_band_wh = zip_with(
            "sums",
            day_bands,
            lambda wh, hour_band: coalesce(when(hour_band == band, wh), lit(0)),
        )
        daily_band_wh = aggregate(
            hourly_band_wh, lit(0).cast("long"), lambda acc, wh: acc + wh
        )
        return F.sum(coalesce(daily_band_wh, f"{band}_wh")).alias(
            f"scheduled_{band}_wh"
        )

    monthly_usage = (
        daily_usage.groupBy(
            "meter_id", trunc("local_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("charged_days"),
            *sum_columns(*BAND_WH_COLUMNS),
            *map(sum_scheduled_wh, BANDS),
        )
        .join(meter_rates, "meter_id")
        .withColumn("standard_usage_charge", bands.usage_charge())
        .withColumns({name: col(f"scheduled_{name}") for name in BAND_WH_COLUMNS})
    )
    return pricing.add_charges(monthly_usage).select(
        "meter_id",
        "month_start",
        "plan_id",
        col("charged_days").cast("int").alias("days"),
        "night_kwh",
        "weekend_kwh",
        "peak_kwh",
        "off_peak_kwh",
        "usage_charge",
        "standard_usage_charge",
        "total_charge",
    )
