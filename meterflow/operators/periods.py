"""Parse and validate manually entered billing periods, and join them to daily data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    sequence,
    when,
)

from meterflow.functions import clock, text
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint

_LAST_BILLED_HOUR = 23


def parse_periods(periods: DataFrame) -> DataFrame:
    """Add ``first_date``, ``last_date`` and ``fault``: bad_date, reversed, or null for a valid period."""
    validation_error = when(
        isnull("first_date") | isnull("last_date"), "bad_date"
    ).when(col("first_date") > col("last_date"), "reversed")
    dates = {
        "first_date": text.parse_day_first_date(col("first_day")),
        "last_date": text.parse_day_first_date(col("last_day")),
    }
    return periods.withColumns(dates).withColumn("fault", validation_error)


def valid_periods(periods: DataFrame) -> DataFrame:
    """Return the billable periods, with inclusive ``first_date`` and ``last_date`` bounds."""
    return (
        parse_periods(periods)
        .filter(isnull("fault"))
        .select("period_id", "meter_id", "first_date", "last_date")
    )


def skipped_periods(periods: DataFrame, meter_rates: DataFrame) -> DataFrame:
    """Return the raw periods that get no statement, with the reason: bad_date, reversed or unpriced_meter."""
    reason = coalesce("fault", when(isnull("plan_id"), "unpriced_meter"))
    return (
        join_lookup(
            parse_periods(periods),
            meter_rates.select("meter_id", "plan_id"),
            ["meter_id"],
            "left",
        )
        .select(*periods.columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def add_billing_bounds(periods: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Add ``bill_start`` and ``bill_end``: local 00:00 on the first day and 23:00 on the last, both inclusive."""
    return periods.withColumns(
        {
            "bill_start": clock.timestamp_at_local_hour("first_date", zone),
            "bill_end": clock.timestamp_at_local_hour(
                "last_date", zone, _LAST_BILLED_HOUR
            ),
        }
    )


def join_periods_to_days(
    periods: DataFrame,
    days: DataFrame,
    how: str = "inner",
    of_meter: Sequence[str] = (),
) -> DataFrame:
    """Join valid periods to the rows of ``days`` with the same meter and a ``local_date`` within the period.

    The range join runs as an equi-join on meter and month, so each day is compared only with periods overlapping its
    month, and meters with very many periods are salted. Periods are clipped to their meter's range of months with
    data, which limits the row explosion for open-ended periods that run until year 9999.

    ``days`` should be checkpointed. ``of_meter`` names its meter-level columns, which must be constant per meter and
    are also populated for periods with no matching day.
    """
    month = clock.to_month_index("local_date")
    month_bounds = days.groupBy("meter_id", *of_meter).agg(
        F.min(month).alias("_first_held"), F.max(month).alias("_last_held")
    )
    first_month = greatest(clock.to_month_index("first_date"), "_first_held")
    last_month = least(clock.to_month_index("last_date"), "_last_held")
    months = explode_outer(
        when(
            isnotnull("_first_held") & (first_month <= last_month),
            sequence(first_month, last_month),
        )
    )
    period_months = join_lookup(periods, month_bounds, ["meter_id"], "left").withColumn(
        "_month", months
    )
    is_in_period = expr("local_date BETWEEN first_date AND last_date")
    keyed_days = days.drop(*of_meter).withColumn("_month", month)
    joined = join_lookup(
        period_months, keyed_days, ["meter_id", "_month"], how, where=is_in_period
    )
    return joined.drop("_first_held", "_last_held", "_month")


def number_period_days(periods: DataFrame, daily_usage: DataFrame) -> DataFrame:
    """Return each period's daily totals with a 1-based ``day_no`` and the period length in ``period_days``."""
    return join_periods_to_days(periods, daily_usage).withColumns(
        {
            "day_no": date_diff("local_date", "first_date") + 1,
            "period_days": date_diff("last_date", "first_date") + 1,
        }
    )


def audit_periods(periods: DataFrame) -> DataFrame:
    """Return every period with its status: bad_date, reversed, overlap, hole or ok.

    ``days_apart`` is the gap in days between a period and the latest end date of the meter's preceding periods. The
    window runs over deduplicated date ranges, so periods with the same range contribute only one row to it.
    """
    parsed = parse_periods(periods)
    span_keys = ["meter_id", "first_date", "last_date"]
    meter_window = Window.partitionBy("meter_id").orderBy("first_date", "last_date")
    preceding_window = meter_window.rowsBetween(Window.unboundedPreceding, -1)
    distinct_spans = (
        valid_periods(periods)
        .groupBy(*span_keys)
        .agg(F.min("period_id").alias("first_period"))
        .withColumn("earlier_end", F.max("last_date").over(preceding_window))
    )
    duplicate_span_end = when(col("period_id") > col("first_period"), col("last_date"))
    gap_days = col("days_apart")
    status = coalesce(
        "fault",
        when(gap_days < 0, "overlap").when(gap_days > 0, "hole").otherwise("ok"),
    )
    return (
        join_lookup(parsed, checkpoint(distinct_spans), span_keys, "left")
        .withColumn(
            "days_apart",
            date_diff("first_date", greatest("earlier_end", duplicate_span_end)) - 1,
        )
        .select("period_id", *span_keys, "days_apart", status.alias("status"))
    )


def find_misbilled_days(daily_usage: DataFrame, periods: DataFrame) -> DataFrame:
    """Return metered days covered by zero or multiple valid periods, with their ``period_count``."""
    keys = ["meter_id", "local_date"]
    days = checkpoint(daily_usage.select(*keys, "usage_kwh"))
    period_counts = (
        join_periods_to_days(periods, days)
        .groupBy(*keys)
        .agg(count("*").alias("period_count"))
    )
    return (
        days.join(period_counts, keys, "left")
        .fillna(0, ["period_count"])
        .filter(col("period_count") != 1)
        .select(*keys, "period_count", "usage_kwh")
    )
