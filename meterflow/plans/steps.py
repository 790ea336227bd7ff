"""Intermediate steps of the export-to-bill pipeline, exposed as standalone jobs for tracing how a value is derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.functions.clock import DEFAULT_TIMEZONE, get_local_today
from meterflow.operators import (
    billing,
    downloads,
    exports,
    periods,
    pricing,
    rollups,
    series,
    spine,
)
from meterflow.operators.exports import EXTRA_COLUMNS
from meterflow.operators.joins import join_lookup
from meterflow.operators.pricing import TIME_OF_USE_FLAGS, MEASURE_COLUMNS
from meterflow.plans.billing import statements
from meterflow.plans.downloads import AS_OF
from meterflow.plans.totals import exact_monthly_totals
from meterflow.sources.tables import READING_COLUMNS, InputTables
from meterflow.storage import checkpoint

_LINE_KEYS = ("meter_id", "source_file", "line_no")
_PERIOD_KEYS = ("period_id", "meter_id")


def parse_reading_times(
    spark: SparkSession, data_dir: str, *, exports_dir: str | None = None
) -> DataFrame:
    """Return the local timestamp parsed from each export line's date text."""
    rows = exports.scan_rows(InputTables(spark, data_dir, exports_dir).export_files)
    return exports.parse_reading_times(rows).select(
        *_LINE_KEYS, "date_text", "local_ts"
    )


def localize_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Return the UTC timestamp for each export line's local time, or the reason it cannot be resolved."""
    rows = exports.parse_reading_times(
        exports.scan_rows(InputTables(spark, data_dir, exports_dir).export_files)
    )
    return exports.localize_readings(rows, zone).select(
        *_LINE_KEYS, "local_ts", "ts", "time_fault"
    )


def parse_usage(
    spark: SparkSession, data_dir: str, *, exports_dir: str | None = None
) -> DataFrame:
    """Return the kWh value parsed from each export line's usage text."""
    rows = exports.scan_rows(InputTables(spark, data_dir, exports_dir).export_files)
    return cast_decimals_to_double(
        exports.parse_usage(rows).select(*_LINE_KEYS, "usage_text", "usage_kwh")
    )


def union_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Union the archive with the readings from the current exports, keeping the exports' extra columns."""
    tables = InputTables(spark, data_dir, exports_dir)
    new_readings = exports.get_accepted_rows(
        exports.normalize(exports.scan_rows(tables.export_files), zone)
    )
    return cast_decimals_to_double(
        exports.union_exports(
            tables.readings, new_readings.select(*READING_COLUMNS, *EXTRA_COLUMNS)
        )
    )


def add_calendar(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the local timestamp and date parts of every valid reading."""
    with_calendar = series.add_calendar(
        series.filter_valid_readings(InputTables(spark, data_dir).readings), zone
    )
    return with_calendar.select(
        "meter_id",
        "ts",
        "local_ts",
        "local_date",
        "year",
        "month",
        "day",
        "day_of_year",
    )


def flag_time_of_use(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the time-of-use flags and band of every valid reading."""
    return pricing.classify_readings(
        InputTables(spark, data_dir).readings, zone
    ).select("meter_id", "ts", *TIME_OF_USE_FLAGS, "band")


def split_usage_bands(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Split every valid reading's usage into per-band columns, including readings from unpriced meters."""
    band_usage = pricing.split_usage_bands(
        pricing.classify_readings(InputTables(spark, data_dir).readings, zone)
    )
    return cast_decimals_to_double(
        band_usage.select(
            "meter_id",
            "ts",
            *(name for name in MEASURE_COLUMNS if name.endswith("_kwh")),
        )
    )


def gross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced meter's daily and per-kWh rates, in dollars including tax."""
    return cast_decimals_to_double(InputTables(spark, data_dir).meter_rates)


def assign_rates(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the plan, band and unit rate of every valid reading from a priced meter."""
    tables = InputTables(spark, data_dir)
    with_rates = pricing.assign_rates(
        pricing.classify_readings(tables.readings, zone), tables.meter_rates
    )
    return cast_decimals_to_double(
        with_rates.select("meter_id", "ts", "plan_id", "band", "rate", "daily_rate")
    )


def allocate_daily_charge(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the reading count and the fixed charge allocated to each reading, per priced meter and day."""
    tables = InputTables(spark, data_dir)
    allocations = pricing.allocate_daily_charge(
        pricing.classify_readings(tables.readings, zone), tables.meter_rates
    )
    return cast_decimals_to_double(
        allocations.select(
            "meter_id", "local_date", "rows_in_day", "daily_rate", "daily_charge"
        )
    )


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of each meter's first and last valid reading."""
    return spine.compute_series_bounds(InputTables(spark, data_dir).readings)


def hourly_spine(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """List every hour from each meter's first valid reading to its last."""
    return spine.build_hourly_spine(series_bounds(spark, data_dir), zone)


def missing_hours(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """List every hour that is missing from a meter's archive."""
    return spine.missing_hours(
        spine.spine_faults(InputTables(spark, data_dir).readings), zone
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all readings for hours that appear more than once in a meter's archive."""
    readings = InputTables(spark, data_dir).readings
    duplicates = spine.find_duplicate_readings(
        readings, checkpoint(spine.spine_faults(readings))
    )
    return cast_decimals_to_double(duplicates.select(*READING_COLUMNS))


def align_to_spine(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the archive's priced hourly series, with a null row for each missing hour and duplicates retained."""
    tables = InputTables(spark, data_dir)
    readings = tables.readings
    meter_rates = tables.meter_rates
    priced = pricing.price_readings(readings, meter_rates, zone)
    aligned = spine.align_to_spine(
        priced, spine.spine_faults(readings), meter_rates, zone
    )
    return cast_decimals_to_double(
        aligned.select(
            "meter_id", "plan_id", "ts", "local_ts", "rate", "usage_kwh", "total_charge"
        )
    )


def monthly_shares(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return each band's share of usage per meter and month."""
    return exact_monthly_totals(InputTables(spark, data_dir), zone).select(
        "meter_id", "year", "month", *rollups.SHARE_COLUMNS
    )


def monthly_averages(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the mean of each monthly metric per meter."""
    return rollups.compute_monthly_averages(
        exact_monthly_totals(InputTables(spark, data_dir), zone)
    )


def billing_bounds(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the first and last billed timestamp of every valid billing period."""
    return periods.add_billing_bounds(InputTables(spark, data_dir).valid_periods, zone)


def billing_slice(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """List the metered days in each valid billing period, with all valid readings summed per day."""
    tables = InputTables(spark, data_dir)
    period_days = periods.join_periods_to_days(
        tables.valid_periods,
        checkpoint(series.aggregate_daily_usage(tables.readings, zone)),
    )
    return period_days.select(*_PERIOD_KEYS, "local_date", "reading_count", "usage_kwh")


def billing_progress(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return how many days of each valid billing period the meter's readings span, including unpriced meters."""
    meter_bounds = checkpoint(series_bounds(spark, data_dir))
    periods_with_bounds = join_lookup(
        billing_bounds(spark, data_dir, zone=zone), meter_bounds, ["meter_id"], "left"
    )
    return billing.add_billing_progress(periods_with_bounds, zone).select(
        *_PERIOD_KEYS, *billing.PROGRESS_COLUMNS
    )


def billing_totals(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the period-to-date usage and charges for each billing statement."""
    return cast_decimals_to_double(
        statements(InputTables(spark, data_dir), zone).select(
            *_PERIOD_KEYS, *MEASURE_COLUMNS
        )
    )


def billing_shares(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return each band's share of usage for each billing statement."""
    return statements(InputTables(spark, data_dir), zone).select(
        *_PERIOD_KEYS, *rollups.SHARE_COLUMNS
    )


def billing_daily_averages(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the daily averages used in each billing statement's projection."""
    return statements(InputTables(spark, data_dir), zone).select(
        *_PERIOD_KEYS, *billing.AVERAGE_COLUMNS
    )


def project_bill(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the projected charge, discounted bill and usage for each billing statement."""
    return statements(InputTables(spark, data_dir), zone).select(
        *_PERIOD_KEYS, *billing.PROJECTION_COLUMNS
    )


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    as_of: date | None = AS_OF,
) -> DataFrame:
    """List the days that each meter's next download run would check, including days already downloaded."""
    tables = InputTables(spark, data_dir, exports_dir)
    as_of = as_of or get_local_today(zone)
    high_water_marks = downloads.compute_high_water_marks(
        tables.meters, downloads.build_export_manifest(tables.export_listing), as_of
    )
    candidate_days = downloads.list_backfill_days(
        tables.portal_days, high_water_marks, as_of
    )
    return candidate_days.select("meter_id", "usage_day", "stop_day", "visit_order")
