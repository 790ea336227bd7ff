"""Jobs that price the readings archive and aggregate it by day, month and portfolio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import plan_history, pricing, rollups, scenarios, schedules
from meterflow.operators.pricing import TIME_OF_USE_FLAGS, MEASURE_COLUMNS
from meterflow.sources.tables import InputTables

# Default months for the wide report.
REPORT_MONTHS = (
    "2025-06",
    "2025-07",
    "2025-08",
    "2025-09",
    "2025-10",
    "2025-11",
    "2025-12",
    "2026-01",
    "2026-02",
    "2026-03",
    "2026-04",
    "2026-05",
    "2026-06",
    "2026-07",
)

# Schedule rules (band, weekday range, hour range) for plans with a later night start and plans with no weekend band.
DEFAULT_SCHEDULES = {
    ("night_1", "night_2", "night_3"): (
        ("night", 0, 6, 23, 6),
        ("peak", 0, 4, 7, 8),
        ("off_peak", 0, 4, 9, 16),
        ("peak", 0, 4, 17, 20),
        ("off_peak", 0, 4, 21, 22),
        ("weekend", 5, 6, 7, 22),
    ),
    ("timed_1", "timed_2", "timed_3"): (
        ("night", 0, 6, 21, 6),
        ("peak", 0, 6, 7, 8),
        ("off_peak", 0, 6, 9, 16),
        ("peak", 0, 6, 17, 20),
    ),
}


def price_readings(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Classify every reading by time of use and price it, including its share of the daily charge."""
    tables = InputTables(spark, data_dir)
    priced = pricing.price_readings(tables.readings, tables.meter_rates, zone)
    return cast_decimals_to_double(
        priced.select(
            "meter_id", "plan_id", "ts", *TIME_OF_USE_FLAGS, "rate", *MEASURE_COLUMNS
        )
    )


def daily_totals(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Aggregate usage and charges per meter and day."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        rollups.daily_totals(tables.readings, tables.meter_rates, zone)
    )


def monthly_totals(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Aggregate usage and charges per meter and month, with the count of days with data and each band's share."""
    return cast_decimals_to_double(
        exact_monthly_totals(InputTables(spark, data_dir), zone)
    )


def monthly_report_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] = REPORT_MONTHS,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Pivot each meter's 15 monthly metrics to one ``mYYYY_MM`` column per month in ``months``, plus an average."""
    report = rollups.build_monthly_report(
        exact_monthly_totals(InputTables(spark, data_dir), zone), months
    )
    return report.withColumnsRenamed(
        {month: f"m{month.replace('-', '_')}" for month in months}
    )


def monthly_charge_breakdown(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Attribute the month-over-month change in charges to fixed charges, metered days, daily usage and time of use."""
    return rollups.compute_charge_breakdown(
        exact_monthly_totals(InputTables(spark, data_dir), zone)
    )


def portfolio_rollup(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Aggregate usage and charges across meters by account, plan and month, with subtotals."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        rollups.build_portfolio_rollup(
            exact_monthly_totals(tables, zone), tables.meter_rates, tables.meters
        )
    )


def price_with_plan_history(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Price each day under the plan in effect on that date, and aggregate by meter, month and plan."""
    tables = InputTables(spark, data_dir)
    plan_spans = plan_history.build_plan_spans(
        plan_history.get_latest_changes(tables.plan_changes)
    )
    daily_usage = pricing.aggregate_daily_band_usage(tables.readings, zone)
    return cast_decimals_to_double(
        plan_history.price_by_effective_plan(daily_usage, plan_spans, tables.rates)
    )


def price_with_band_schedules(
    spark: SparkSession,
    data_dir: str,
    *,
    schedules_csv: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Price each meter's monthly usage under its plan's band schedule, alongside the standard-schedule charge.

    ``schedules_csv`` has the columns plan_id, band, first_weekday, last_weekday, first_hour and last_hour. If it is
    omitted, the night and timed plans use ``DEFAULT_SCHEDULES``. Plans without a schedule use the standard one.
    """
    if schedules_csv:
        reader = spark.read.schema(schedules.RULE_SCHEMA)
        rules = reader.csv(
            str(schedules_csv), header=True, enforceSchema=False, mode="FAILFAST"
        )
    else:
        default_rules = [
            (plan_id, *rule)
            for plan_ids, schedule in DEFAULT_SCHEDULES.items()
            for plan_id in plan_ids
            for rule in schedule
        ]
        rules = spark.createDataFrame(default_rules, schedules.RULE_SCHEMA)
    tables = InputTables(spark, data_dir)
    weekly_schedules = schedules.build_weekly_schedules(rules)
    return cast_decimals_to_double(
        schedules.price_by_schedule(
            tables.readings, tables.meter_rates, weekly_schedules, zone
        )
    )


def grid_feed_in(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Report grid consumption and feed-in separately, with the feed-in credit. Other totals report only the net."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        scenarios.compute_grid_feed_in(tables.readings, tables.meter_rates, zone)
    )


def exact_monthly_totals(tables: InputTables, zone: str) -> DataFrame:
    """Compute the archive's monthly totals, keeping the measures as decimals."""
    return rollups.compute_monthly_totals(
        rollups.daily_totals(tables.readings, tables.meter_rates, zone)
    )
