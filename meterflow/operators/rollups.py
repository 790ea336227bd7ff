"""Usage and cost rollups by day, month and portfolio.

Totals are built from *cells*: partial aggregates of usage by band per meter, local day and phase (offset within the
hour). Timestamp labels have minute precision, so a day has few cells, and usually just one. Cells are mergeable and
retain enough detail to apply the spine and split billing periods later, so raw readings are aggregated in one scan
and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_if,
    grouping,
    lit,
    make_date,
    pmod,
    row_number,
    try_divide,
    when,
    year,
)

from meterflow import settings
from meterflow.functions import bands, clock
from meterflow.functions.amounts import (
    DAYS_TYPE,
    apply_discount,
    percentage,
    sum_columns,
)
from meterflow.functions.clock import DEFAULT_TIMEZONE, MICROS_PER_HOUR
from meterflow.operators import pricing, series, spine
from meterflow.operators.pricing import MEASURE_COLUMNS

SHARE_COLUMNS = (
    "night_perc",
    "weekend_perc",
    "weekday_perc",
    "off_peak_perc",
    "peak_perc",
)
METRIC_COLUMNS = (*MEASURE_COLUMNS, "days", *SHARE_COLUMNS)

CELL_KEYS = ("meter_id", "local_date", "phase", "after_last_hour")
CELL_SCHEMA = (
    "meter_id bigint, local_date date, phase bigint, after_last_hour boolean, reading_count bigint, "
    "first_ts timestamp, last_ts timestamp, hour_bits int, "
    "night_wh bigint, peak_wh bigint, off_peak_wh bigint, weekend_wh bigint"
)

# Bitmask width: larger than the number of hours in any day, but small enough to fit in a positive int.
_HOUR_BITS = 31


def aggregate_usage_cells(
    readings: DataFrame, zone: str = DEFAULT_TIMEZONE, whole_histories: bool = True
) -> DataFrame:
    """Aggregate valid readings into cells.

    Readings after 23:00 go in a separate cell because billing periods end at exactly 23:00. ``hour_bits`` is a bitmask
    of the distinct hours. Off-spine phases can only be identified and merged when the input has ``whole_histories``.
    """
    phased_readings = (
        series.add_phase(readings)
        if whole_histories
        else readings.withColumn("phase", clock.micros_past_hour("ts"))
    )
    after_last_hour = (col("hour_of_day") == 23) & (
        clock.to_local_micros("ts", zone) % MICROS_PER_HOUR != 0
    )
    hour_bit = call_function(
        "shiftleft",
        lit(1),
        pmod(clock.to_epoch_hour("ts"), lit(_HOUR_BITS)).cast("int"),
    )
    return (
        pricing.classify_readings(phased_readings, zone)
        .withColumn("after_last_hour", after_last_hour)
        .groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("reading_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            bit_or(hour_bit).alias("hour_bits"),
            *bands.sum_usage_by_band(),
        )
    )


def cell_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge cells with the same ``CELL_KEYS``."""
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        bit_or("hour_bits").alias("hour_bits"),
        *sum_columns("reading_count", *bands.BAND_WH_COLUMNS),
    ]


def apply_spine(cells: DataFrame) -> DataFrame:
    """Add ``on_spine`` and ``charged_days``, the cell's share of the daily fixed charge. Requires ``start_ts``."""
    reading_count = col("reading_count")
    day_share = when(reading_count == col("rows_in_day"), 1).otherwise(
        reading_count.cast("decimal(19,0)") / col("rows_in_day")
    )
    return (
        cells.withColumn(
            "rows_in_day",
            F.sum(reading_count).over(Window.partitionBy("meter_id", "local_date")),
        )
        .withColumns(
            {
                "on_spine": spine.is_on_spine("first_ts"),
                "charged_days": day_share.cast(DAYS_TYPE),
            }
        )
        .drop("rows_in_day")
    )


def add_series_bounds(cells: DataFrame) -> DataFrame:
    """Add the meter's ``start_ts`` and ``end_ts`` to each cell. The cells must cover each meter's full history."""
    meter_window = Window.partitionBy("meter_id")
    return cells.withColumns(
        {
            "start_ts": F.min("first_ts").over(meter_window),
            "end_ts": F.max("last_ts").over(meter_window),
        }
    )


def build_spine_cells(readings: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Build cells from full meter histories, partitioned by meter, with series bounds added and the spine applied.

    The readings are counted first so that the partition count, rather than the partition size, grows with the input.
    """
    num_partitions = settings.estimate_sort_tasks(
        readings.sparkSession, readings.count()
    )
    return apply_spine(
        add_series_bounds(
            aggregate_usage_cells(readings, zone).repartition(
                num_partitions, "meter_id"
            )
        )
    )


def price_days(cells: DataFrame, meter_rates: DataFrame) -> DataFrame:
    """Compute ``MEASURE_COLUMNS`` per priced meter and day, excluding off-spine cells and their share of the charge."""
    daily_usage = pricing.sum_band_usage(
        cells.filter("on_spine"), "meter_id", "local_date"
    )
    priced_days = pricing.add_charges(daily_usage.join(meter_rates, "meter_id"))
    return priced_days.select("meter_id", "plan_id", "local_date", *MEASURE_COLUMNS)


def daily_totals(
    readings: DataFrame, meter_rates: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute usage and cost per priced meter and local day with an on-spine reading. Duplicates are summed."""
    return price_days(build_spine_cells(readings, zone), meter_rates)


def add_shares(totals: DataFrame) -> DataFrame:
    """Add ``SHARE_COLUMNS``: each band's percentage of total usage, or null when total usage is zero."""
    return totals.withColumns(
        {
            name: percentage(name.replace("_perc", "_kwh"), "usage_kwh")
            for name in SHARE_COLUMNS
        }
    )


def compute_monthly_totals(daily_totals: DataFrame) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` per meter and month: summed measures, ``days`` with data and the band shares."""
    monthly_totals = daily_totals.groupBy(
        "meter_id",
        "plan_id",
        year("local_date").alias("year"),
        F.month("local_date").alias("month"),
    ).agg(*sum_columns(*MEASURE_COLUMNS), count("*").cast("int").alias("days"))
    return add_shares(monthly_totals)


def unpivot_monthly_metrics(monthly_totals: DataFrame) -> DataFrame:
    """Unpivot monthly totals to one row per meter, metric and month. ``report_column`` is the month as yyyy-MM."""
    return (
        monthly_totals.selectExpr(
            "meter_id",
            "plan_id",
            "format_string('%04d-%02d', year, month) AS report_column",
            *(f"double({name}) AS {name}" for name in METRIC_COLUMNS),
        )
        .unpivot(
            ["meter_id", "plan_id", "report_column"],
            list(METRIC_COLUMNS),
            "metric",
            "metric_value",
        )
        .select("meter_id", "plan_id", "metric", "report_column", "metric_value")
    )


def build_monthly_report(monthly_totals: DataFrame, months: Sequence[str]) -> DataFrame:
    """Pivot to one row per meter and metric, with a column for each of ``months`` (yyyy-MM) followed by ``avg``.

    ``avg`` is the unweighted mean over all the meter's months, including those not in ``months``. Partial months
    count the same as full ones. Values are summed as decimals to keep the result deterministic.
    """
    value = col("metric_value")
    month_columns = (
        F.max(when(col("report_column") == month, value)).alias(month)
        for month in months
    )
    mean = try_divide(F.sum(value.cast("decimal(38,16)")).cast("double"), count(value))
    return (
        unpivot_monthly_metrics(monthly_totals)
        .groupBy("meter_id", "plan_id", "metric")
        .agg(*month_columns, mean.alias("avg"))
    )


def compute_monthly_averages(monthly_totals: DataFrame) -> DataFrame:
    """Compute each metric's mean over a meter's months, as ``avg``."""
    return build_monthly_report(monthly_totals, months=())


def build_monthly_report_cells(monthly_totals: DataFrame) -> DataFrame:
    """Build the monthly report in long format: per meter and metric, a row for each month with data and for ``avg``."""
    averages = compute_monthly_averages(monthly_totals).withColumnRenamed(
        "avg", "metric_value"
    )
    return unpivot_monthly_metrics(monthly_totals).unionByName(
        averages.withColumn("report_column", lit("avg"))
    )


def compute_charge_breakdown(monthly_totals: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in each meter's total charge into four additive effects.

    ``fixed_effect`` is the change in daily charges. The change in usage charges is attributed, in order, to the
    number of metered days, the usage per day and the mix of bands.
    A month is omitted unless the previous calendar month had positive usage.
    """
    previous_month_window = (
        Window.partitionBy("meter_id")
        .orderBy(F.expr("year * 12 + month"))
        .rangeBetween(-1, -1)
    )
    value_columns = ("days", "usage_kwh", "usage_charge", "daily_charge")
    return (
        monthly_totals.withColumns(
            {name: col(name).cast("double") for name in value_columns}
        )
        .withColumns(
            {
                f"old_{name}": F.max(name).over(previous_month_window)
                for name in value_columns
            }
        )
        .filter("old_usage_kwh > 0")
        .withColumns(
            {
                "at_old_pace": F.expr("old_usage_charge * days / old_days"),
                "at_old_price": F.expr("old_usage_charge * usage_kwh / old_usage_kwh"),
            }
        )
        .selectExpr(
            "meter_id",
            "year",
            "month",
            "usage_charge + daily_charge - old_usage_charge - old_daily_charge AS charge_change",
            "daily_charge - old_daily_charge AS fixed_effect",
            "at_old_pace - old_usage_charge AS days_effect",
            "at_old_price - at_old_pace AS usage_effect",
            "usage_charge - at_old_price AS timing_effect",
        )
    )


def build_portfolio_rollup(
    monthly_totals: DataFrame, meter_rates: DataFrame, meters: DataFrame
) -> DataFrame:
    """Roll up totals by account and month, by account, by plan and month, and overall.

    The grouping sets run over one row per meter and month. A meter has one account and one plan, so counting
    those rows, or only each meter's first, gives the exact number of meters without a distinct aggregate.
    """
    meter_attributes = meter_rates.select("meter_id", "discount").join(
        meters.select("meter_id", "account_id"), "meter_id"
    )
    meter_months = (
        monthly_totals.withColumn("month_start", make_date("year", "month", lit(1)))
        .withColumn(
            "first_month",
            row_number().over(Window.partitionBy("meter_id").orderBy("month_start"))
            == 1,
        )
        .join(meter_attributes, "meter_id")
    )
    by_account = grouping("account_id") == 0
    by_month = grouping("month_start") == 0
    grouping_level = (
        when(by_account & by_month, "account_month")
        .when(by_account, "account")
        .when(by_month, "plan_month")
        .otherwise("total")
    )
    keys = ["account_id", "plan_id", "month_start"]
    grouping_sets = [
        ["account_id", "month_start"],
        ["account_id"],
        ["plan_id", "month_start"],
        [],
    ]
    aggregates = {
        "meter_count": when(by_month, count("*")).otherwise(count_if("first_month")),
        "meter_days": F.sum("days"),
        "usage_kwh": F.sum("usage_kwh"),
        "peak_kwh": F.sum("peak_kwh"),
        "total_charge": F.sum("total_charge"),
        "discounted_charge": F.sum(apply_discount(col("total_charge"))),
    }
    return (
        meter_months.groupingSets(grouping_sets, *keys)
        .agg(
            grouping_level.alias("grouping_level"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("grouping_level", *keys, *aggregates)
    )
