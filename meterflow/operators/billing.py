"""Billing period statements: usage and charges to date, and the projected end-of-period bill.

Two day-count conventions are supported. ``elapsed``, the default, treats 24 elapsed hours as a day and identifies
days by day of year. A period spanning the spring DST transition is therefore one day short, and periods longer than
a year merge dates with the same day of year. ``calendar`` uses local time and dates and has neither limitation.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dayofyear,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from meterflow.functions import clock
from meterflow.functions.amounts import apply_discount
from meterflow.functions.bands import BAND_WH_COLUMNS
from meterflow.functions.clock import DEFAULT_TIMEZONE, MICROS_PER_HOUR
from meterflow.operators import pricing, rollups, series, spine
from meterflow.operators.joins import join_lookup
from meterflow.operators.periods import (
    add_billing_bounds,
    join_periods_to_days,
    number_period_days,
)
from meterflow.storage import checkpoint

ELAPSED, CALENDAR = "elapsed", "calendar"

PROGRESS_COLUMNS = ("days_bill_period", "days_current", "days_remaining")
AVERAGE_COLUMNS = ("avg_daily_use", "avg_daily_charge")
PROJECTION_COLUMNS = ("projected_charge", "estimated_bill", "estimated_kwh")
DATA_QUALITY_COLUMNS = ("missing_hours", "duplicate_rows", "pending_days")
STATEMENT_COLUMNS = (
    "meter_id",
    "plan_id",
    "bill_start",
    "bill_end",
    *PROGRESS_COLUMNS,
    *pricing.MEASURE_COLUMNS,
    *rollups.SHARE_COLUMNS,
    *AVERAGE_COLUMNS,
    *PROJECTION_COLUMNS,
)

# Caps the broadcast lookup of first billed days. This only affects how many readings are pruned early, not the results.
_MOST_LISTED_METERS = 100_000


def prune_readings_to_periods(
    readings: DataFrame, periods: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Prune full histories to the ``meter_id``, ``ts`` and ``usage_kwh`` needed for the valid ``periods``.

    Usage, duplicates and the spine within the periods are unchanged. Before a meter's first period only its spine
    bounds matter, so they are retained as zero-usage readings.

    Cutoff dates for the meters with the earliest periods are broadcast in a size-limited lookup. All other meters use
    the latest cutoff in that lookup, which avoids shuffling readings regardless of the number of meters.
    """
    cutoffs = periods.groupBy("meter_id").agg(
        F.min(unix_date("first_date")).alias("kept_from")
    )
    cutoff_lookup = checkpoint(cutoffs.orderBy("kept_from").limit(_MOST_LISTED_METERS))
    default_cutoff = lit(cutoff_lookup.agg(F.max("kept_from")).first()[0])
    is_in_range = unix_date(clock.local_date("ts", zone)) >= coalesce(
        "kept_from", default_cutoff
    )

    def filter_with_cutoffs(df: DataFrame, condition: Column) -> DataFrame:
        return (
            df.join(broadcast(cutoff_lookup), "meter_id", "left")
            .filter(condition)
            .select("meter_id", "ts", "usage_kwh")
        )

    boundary_readings = spine.compute_series_bounds(readings).selectExpr(
        "meter_id",
        "explode(array_distinct(array(start_ts, end_ts))) AS ts",
        "0BD AS usage_kwh",
    )
    return filter_with_cutoffs(readings, series.is_valid() & is_in_range).union(
        filter_with_cutoffs(boundary_readings, ~is_in_range)
    )


def build_billing_cells(readings: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Aggregate ``readings`` into cells, with ``opens_day`` flagging each day's first cell on the spine."""
    return _flag_first_cell_of_day(rollups.build_spine_cells(readings, zone))


def build_billing_cells_between(
    readings: DataFrame, first_day: date, last_day: date, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Build billing cells for a date range. Other days are used only to find each meter's first and last timestamp."""
    start = clock.timestamp_at_local_hour(lit(first_day), zone)
    end = clock.timestamp_at_local_hour(lit(last_day), zone, 24)
    cells = rollups.aggregate_usage_cells(
        readings.filter((col("ts") >= start) & (col("ts") < end)),
        zone,
        whole_histories=False,
    )
    # Use a join rather than a per-meter window: Spark can split skewed partitions in a join, but not in a window.
    cells_with_bounds = cells.join(
        spine.compute_series_bounds(readings), "meter_id"
    ).repartition("meter_id", "local_date")
    return _flag_first_cell_of_day(rollups.apply_spine(cells_with_bounds))


def _flag_first_cell_of_day(cells: DataFrame) -> DataFrame:
    day_window = Window.partitionBy("meter_id", "local_date")
    first_spine_ts = F.min(when(col("on_spine"), col("first_ts"))).over(day_window)
    return cells.withColumn("opens_day", col("first_ts") == first_spine_ts)


def aggregate_billing_totals(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the cells on the spine from ``bill_start`` through ``bill_end``, grouped by ``keys``.

    Also counts distinct ``dates`` and ``days_of_year``. The latter uses a bitmap of six 64-bit words so that
    everything can be aggregated map-side. ``hours_read`` counts the period's whole hours that have a reading, and
    ``spine_hours_read`` counts its spine hours that have one.
    """
    is_in_period = col("first_ts").between(col("bill_start"), col("bill_end"))
    is_hour_aligned = clock.micros_past_hour("first_ts") == clock.micros_past_hour(
        "bill_start"
    )
    days_of_year_sql = " + ".join(
        f"bit_count(bit_or(if(billed AND day_of_year div 64 = {word}, shiftleft(1L, day_of_year % 64), 0L)))"
        for word in range(6)
    )
    return (
        cells.withColumns(
            {
                "billed": is_in_period & col("on_spine"),
                "day_of_year": dayofyear("local_date"),
            }
        )
        .groupBy(*keys, "bill_start", "bill_end")
        .agg(
            *(
                expr(f"sum(if(billed, {name}, 0)) AS {name}")
                for name in (*BAND_WH_COLUMNS, "charged_days")
            ),
            count_if(col("billed") & col("opens_day")).alias("dates"),
            expr(days_of_year_sql).alias("days_of_year"),
            F.sum(
                when(is_in_period & is_hour_aligned, bit_count("hour_bits")).otherwise(
                    0
                )
            ).alias("hours_read"),
            expr("sum(if(billed, bit_count(hour_bits), 0)) AS spine_hours_read"),
        )
    )


def aggregate_period_usage(
    readings: DataFrame, periods: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return unpriced billing totals for each valid period, along with the meter's spine bounds."""
    cells = checkpoint(build_billing_cells(readings, zone))
    period_cells = join_periods_to_days(
        add_billing_bounds(periods, zone),
        cells,
        "left",
        of_meter=("start_ts", "end_ts"),
    )
    return aggregate_billing_totals(
        period_cells, ["period_id", "meter_id", "start_ts", "end_ts"]
    )


def aggregate_usage_between(
    cells: DataFrame, first_day: date, last_day: date, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Aggregate billing cells like ``aggregate_period_usage``, but for one period shared by all meters, with no join."""
    if first_day > last_day:
        raise ValueError(
            f"the period starts on {first_day}, after its last day {last_day}"
        )
    period_cells = cells.withColumns(
        {"first_date": lit(first_day), "last_date": lit(last_day)}
    )
    return aggregate_billing_totals(
        add_billing_bounds(period_cells, zone), ["meter_id", "start_ts", "end_ts"]
    )


def billed_spine_bounds() -> tuple[Column, Column]:
    """Return the first and last spine hour within the period. If there is no overlap, the first is after the last."""
    start_offset_hours = greatest(
        -clock.whole_hours_between("bill_start", "start_ts"), lit(0)
    )
    end_offset_hours = clock.whole_hours_between(
        "start_ts", least("end_ts", "bill_end")
    )
    return clock.add_hours("start_ts", start_offset_hours), clock.add_hours(
        "start_ts", end_offset_hours
    )


def add_billing_progress(
    usage: DataFrame, zone: str = DEFAULT_TIMEZONE, day_count: str = ELAPSED
) -> DataFrame:
    """Add the period length, the whole days covered by the spine (including gaps) and the days remaining."""

    def count_days(first_hour: Column, last_hour: Column) -> Column:
        if _uses_calendar_days(day_count):
            span_micros = clock.to_local_micros(
                last_hour, zone
            ) - clock.to_local_micros(first_hour, zone)
        else:
            span_micros = clock.micros_between(first_hour, last_hour)
        return clock.floor_div(
            span_micros + MICROS_PER_HOUR, 24 * MICROS_PER_HOUR
        ).cast("int")

    spine_start, spine_end = billed_spine_bounds()
    return (
        usage.withColumns({"_first": spine_start, "_last": spine_end})
        .withColumns(
            {
                "days_bill_period": count_days(col("bill_start"), col("bill_end")),
                "days_current": greatest(
                    count_days(col("_first"), col("_last")), lit(0)
                ),
            }
        )
        .withColumn(
            "days_remaining",
            greatest(col("days_bill_period") - col("days_current"), lit(0)),
        )
        .drop("_first", "_last")
    )


def add_daily_averages(charges: DataFrame, day_count: str = ELAPSED) -> DataFrame:
    """Add average usage and charge per day with data. A partially metered day counts as a full day."""
    days_with_data = col("dates" if _uses_calendar_days(day_count) else "days_of_year")
    return charges.withColumns(
        {
            "avg_daily_use": try_divide(
                col("usage_kwh").cast("double"), days_with_data
            ),
            "avg_daily_charge": try_divide(
                col("total_charge").cast("double"), days_with_data
            ),
        }
    )


def project_bill(with_averages: DataFrame) -> DataFrame:
    """Extrapolate charge and usage over the remaining days at the daily average, then discount the whole bill."""
    days_remaining = col("days_remaining")
    return with_averages.withColumns(
        {
            "projected_charge": col("total_charge")
            + col("avg_daily_charge") * days_remaining,
            "estimated_kwh": col("usage_kwh") + col("avg_daily_use") * days_remaining,
        }
    ).withColumn("estimated_bill", col("projected_charge") * (1 - col("discount")))


def estimate_bills(
    usage_with_rates: DataFrame, zone: str = DEFAULT_TIMEZONE, day_count: str = ELAPSED
) -> DataFrame:
    """Add the metrics in ``STATEMENT_COLUMNS`` to period usage that has been joined to a rate card."""
    charges = rollups.add_shares(
        pricing.add_charges(add_billing_progress(usage_with_rates, zone, day_count))
    )
    return project_bill(add_daily_averages(charges, day_count))


def build_billing_statements(
    usage: DataFrame,
    meter_rates: DataFrame,
    zone: str = DEFAULT_TIMEZONE,
    day_count: str = ELAPSED,
) -> DataFrame:
    """Build a statement for each period using the meter's own plan. Meters without rates are excluded."""
    return estimate_bills(usage.join(meter_rates, "meter_id"), zone, day_count)


def add_data_quality_counts(
    statements: DataFrame,
    periods: DataFrame,
    spine_faults: DataFrame,
    pending_downloads: DataFrame,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Add ``DATA_QUALITY_COLUMNS`` to each statement. ``periods`` must include the billing bounds.

    For each period, these count the spine hours without a reading, the readings at spine hours with duplicates, and
    the days pending download.
    """
    duplicates = spine_faults.filter("reading_count > 1").withColumn(
        "local_date", clock.local_date("ts", zone)
    )
    issues = duplicates.unionByName(
        pending_downloads.selectExpr("meter_id", "usage_day AS local_date"), True
    )
    issue_counts = (
        join_periods_to_days(periods, checkpoint(issues))
        .groupBy("period_id")
        .agg(
            expr("sum(reading_count) FILTER (WHERE ts <= bill_end) AS duplicate_rows"),
            count_if(isnull("ts")).alias("pending_days"),
        )
    )
    spine_hours = greatest(
        clock.whole_hours_between(*billed_spine_bounds()) + 1, lit(0)
    )
    return (
        statements.withColumn("missing_hours", spine_hours - col("spine_hours_read"))
        .join(issue_counts, "period_id", "left")
        .fillna(0, list(DATA_QUALITY_COLUMNS))
    )


def project_by_calendar_days(
    statements: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Recompute projections using calendar days, keeping the original estimate as ``elapsed_estimated_bill``."""
    renamed = statements.withColumnRenamed("estimated_bill", "elapsed_estimated_bill")
    return project_bill(
        add_daily_averages(add_billing_progress(renamed, zone, CALENDAR), CALENDAR)
    )


def reconcile_invoices(
    statements: DataFrame, invoices: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Reconcile each statement against the latest invoice for its period.

    Amounts are compared only when every hour of the period has a reading, and match if within ``tolerance`` dollars.
    """
    latest_invoices = (
        invoices.groupBy("period_id")
        .agg(
            F.max(
                struct(
                    "issued_at",
                    "invoice_id",
                    "billed_kwh",
                    "billed_amount",
                    "is_estimate",
                )
            ).alias("invoice")
        )
        .select("period_id", "invoice.*")
    )
    amount_diff = col("billed_amount") - col("expected_amount")
    status = (
        when(isnull("invoice_id"), "no_invoice")
        .when(isnull("billed_amount"), "no_amount")
        .when(col("missing_hours") > 0, "incomplete")
        .when(F.abs(amount_diff) <= tolerance, "match")
        .when(amount_diff > 0, "overbilled")
        .otherwise("underbilled")
    )
    return (
        statements.join(latest_invoices, "period_id", "left")
        .withColumns(
            {
                "expected_amount": apply_discount(col("total_charge")),
                "missing_hours": clock.whole_hours_between("bill_start", "bill_end")
                + 1
                - col("hours_read"),
            }
        )
        .select(
            "period_id",
            "meter_id",
            "invoice_id",
            "usage_kwh",
            "billed_kwh",
            "expected_amount",
            "billed_amount",
            "is_estimate",
            "missing_hours",
            status.alias("status"),
        )
    )


def unmatched_invoices(invoices: DataFrame, statements: DataFrame) -> DataFrame:
    """Return the distinct invoices whose period is null, is unknown or has no statement."""
    return join_lookup(
        invoices, statements.select("period_id"), ["period_id"], "left_anti"
    ).distinct()


def compute_projection_errors(periods: DataFrame, daily: DataFrame) -> DataFrame:
    """Backtest the daily-average projection on fully metered periods, reporting percentage error by days elapsed."""
    period_days = number_period_days(
        periods, checkpoint(daily.select("meter_id", "local_date", "total_charge"))
    )
    running_window = Window.partitionBy("period_id").orderBy("day_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    actual = col("actual").cast("double")
    projection = col("so_far").cast("double") * col("period_days") / col("day_no")
    return (
        period_days.withColumns(
            {
                "so_far": F.sum("total_charge").over(running_window),
                "actual": F.sum("total_charge").over(full_window),
                "days_metered": count("*").over(full_window),
            }
        )
        .filter("days_metered = period_days AND actual > 0 AND day_no < period_days")
        .select(
            col("day_no").alias("days_known"),
            (100 * (projection - actual) / actual).alias("error"),
        )
        .groupBy("days_known")
        .agg(
            count("*").alias("period_count"),
            avg("error").alias("mean_error_perc"),
            avg(F.abs("error")).alias("mean_abs_error_perc"),
            F.max(F.abs("error")).alias("max_abs_error_perc"),
        )
    )


def _uses_calendar_days(day_count: str) -> bool:
    if day_count not in (ELAPSED, CALENDAR):
        raise ValueError(
            f"day_count must be {ELAPSED!r} or {CALENDAR!r}, not {day_count!r}"
        )
    return day_count == CALENDAR
