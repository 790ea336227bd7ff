"""Data quality checks for the readings archive: coverage, gaps, stuck meters, spikes and late-arriving data."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    timestamp_micros,
    when,
)

from meterflow.functions import clock
from meterflow.functions.amounts import percentage
from meterflow.functions.clock import DEFAULT_TIMEZONE, MICROS_PER_HOUR
from meterflow.operators import downloads, series, spine
from meterflow.operators.joins import join_lookup
from meterflow.operators.ranking import contains_quantile, rank_buckets, rank_values
from meterflow.storage import checkpoint

_DELAY_BUCKET_MICROS = MICROS_PER_HOUR // 4
_USAGE_BUCKET_WH = 250


def compute_series_coverage(readings: DataFrame) -> DataFrame:
    """Return each meter's spine bounds and its counts of missing hours and duplicate, off-spine and invalid rows.

    Rows are counted per meter and phase (offset within the hour). The phase of the earliest reading defines the spine.
    """
    is_valid = series.is_valid()
    phased_readings = series.add_phase(readings).withColumns(
        {
            "is_valid": is_valid,
            "phase": when(is_valid, col("phase")),
            "usage_wh": lit(0),
        }
    )
    keys = ["meter_id", "is_valid", "phase"]
    hourly_counts = series.sum_by_hour(
        phased_readings, when(is_valid, clock.to_epoch_hour("ts")).otherwise(0), keys
    )
    ts = timestamp_micros(col("hour") * MICROS_PER_HOUR + col("phase"))
    reading_count = col("reading_count")
    phase_stats = hourly_counts.groupBy(*keys).agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        count("*").alias("hours"),
        F.sum(reading_count).alias("rows"),
        F.sum(when(reading_count > 1, reading_count).otherwise(0)).alias("repeats"),
    )
    meter_stats = phase_stats.groupBy("meter_id").agg(
        F.min("first_ts").alias("start_ts"),
        F.max("last_ts").alias("end_ts"),
        *(
            coalesce(min_by(name, "first_ts"), lit(0)).alias(name)
            for name in ("hours", "rows", "repeats")
        ),
        F.sum(when(col("is_valid"), col("rows")).otherwise(0)).alias("valid_rows"),
        F.sum(when(col("is_valid"), 0).otherwise(col("rows"))).alias("invalid_rows"),
    )
    return meter_stats.withColumn(
        "spine_hours",
        coalesce(clock.whole_hours_between("start_ts", "end_ts") + 1, lit(0)),
    ).select(
        "meter_id",
        "start_ts",
        "end_ts",
        "spine_hours",
        (col("spine_hours") - col("hours")).alias("missing_hours"),
        col("repeats").alias("duplicate_rows"),
        (col("valid_rows") - col("rows")).alias("off_spine_rows"),
        "invalid_rows",
        percentage("hours", "spine_hours").alias("complete_perc"),
    )


def find_irregular_days(readings: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Find meter-days without exactly 24 valid readings. ``explained`` means the count matches the day's length (DST)."""
    day_bounds = (
        clock.timestamp_at_local_hour(day, zone)
        for day in (col("local_date"), date_add("local_date", 1))
    )
    return (
        series.aggregate_daily_usage(readings, zone)
        .filter(col("reading_count") != 24)
        .select(
            "meter_id",
            "local_date",
            col("reading_count").alias("rows_in_day"),
            clock.whole_hours_between(*day_bounds).cast("int").alias("hours_in_day"),
        )
        .withColumn("explained", col("rows_in_day") == col("hours_in_day"))
    )


def find_gap_runs(
    readings: DataFrame, portal_days: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Find the gaps in each meter's readings and count the missing hours on days the portal offered for download."""
    offered_days = (
        downloads.offers(portal_days)
        .select("meter_id", col("usage_day").alias("local_date"))
        .distinct()
    )
    missing_hours = col("last_hour") - col("first_hour") + 1
    return (
        spine.split_by_day(spine.find_spine_gaps(spine.spine_faults(readings)), zone)
        .join(
            offered_days.withColumn("offered", lit(True)),
            ["meter_id", "local_date"],
            "left",
        )
        .groupBy(
            "meter_id",
            col("start_ts").alias("gap_start"),
            col("end_ts").alias("gap_end"),
        )
        .agg(
            F.sum(missing_hours).alias("missing_hours"),
            F.sum(when(col("offered"), missing_hours).otherwise(0)).alias(
                "offered_hours"
            ),
        )
    )


def fill_short_gaps(hourly_usage: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Fill gaps of up to ``max_gap_hours`` in hourly usage by linear interpolation.

    Interpolated rows have ``is_estimate`` set and carry the length of their gap in ``gap_hours``.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("hour")
    gap_hours = col("gap_hours")
    step = col("step")
    delta_wh = (col("next_wh") - col("usage_wh")) * step / (gap_hours + 1)
    return (
        hourly_usage.select(
            "meter_id",
            "ts",
            "usage_wh",
            lead("usage_wh").over(meter_window).alias("next_wh"),
            (lead("hour").over(meter_window) - col("hour") - 1).alias("gap_hours"),
        )
        .withColumn(
            "step",
            explode(
                sequence(
                    lit(0), when(gap_hours <= max_gap_hours, gap_hours).otherwise(0)
                )
            ),
        )
        .select(
            "meter_id",
            clock.add_hours("ts", step).alias("ts"),
            ((col("usage_wh") + when(step > 0, delta_wh).otherwise(0)) / 1000).alias(
                "usage_kwh"
            ),
            when(step > 0, gap_hours).cast("int").alias("gap_hours"),
            (step > 0).alias("is_estimate"),
        )
    )


def find_flatline_runs(hourly_usage: DataFrame, min_run_hours: int = 24) -> DataFrame:
    """Find runs of at least ``min_run_hours`` consecutive hours with identical usage."""
    hour = col("hour")
    end_offset = max(min_run_hours - 1, 0)
    value_window = Window.partitionBy("meter_id", "usage_wh").orderBy(hour)
    # Gaps and islands: for a given meter and usage value, hour minus row number is constant within a run.
    run_id = hour - row_number().over(value_window)
    # Most runs last a single hour, so only aggregate rows that start or end a span of the minimum length.
    starts_span, ends_span = (
        lead(hour, offset).over(value_window) == hour + offset
        for offset in (end_offset, -end_offset)
    )
    run_hours = F.max(hour) - F.min(hour) + 1
    return (
        hourly_usage.withColumns({"run": run_id, "is_long": starts_span | ends_span})
        .filter("is_long")
        .groupBy("meter_id", "usage_wh", "run")
        .agg(
            F.min("ts").alias("run_start"),
            F.max("ts").alias("run_end"),
            run_hours.cast("long").alias("run_hours"),
        )
        .select(
            "meter_id",
            "run_start",
            "run_end",
            "run_hours",
            (col("usage_wh") / 1000).alias("hourly_kwh"),
            when(col("usage_wh") == 0, "zero").otherwise("stuck").alias("kind"),
        )
    )


def find_usage_spikes(readings: DataFrame, factor: int = 5) -> DataFrame:
    """Find readings above ``factor`` times their meter's exact 99th percentile, if that percentile is positive.

    The first pass builds a usage histogram per meter, which locates the p99 bucket and prunes most meters. The second
    keeps the remaining meters' readings in or above that bucket, which include both the percentile and any spikes.
    """
    keys = ["meter_id"]
    is_p99 = contains_quantile(Fraction(99, 100))
    bucketed = series.filter_valid_readings(readings).withColumn(
        "bucket", floor(col("usage_wh") / _USAGE_BUCKET_WH)
    )
    candidate_buckets = checkpoint(
        rank_buckets(bucketed, keys)
        .withColumn("top_bucket", F.max("bucket").over(Window.partitionBy(*keys)))
        .filter(
            is_p99
            & (col("bucket") >= 0)
            & (col("top_bucket") >= factor * col("bucket"))
        )
    )
    min_buckets = candidate_buckets.select(*keys, col("bucket").alias("from_bucket"))
    top_readings = checkpoint(
        join_lookup(bucketed, min_buckets, keys).filter(
            col("bucket") >= col("from_bucket")
        )
    )
    p99_values = rank_values(
        top_readings, candidate_buckets, keys, ["usage_wh"]
    ).filter(is_p99 & (col("usage_wh") > 0))
    p99 = col("p99_wh")
    return (
        join_lookup(
            top_readings,
            checkpoint(p99_values.select(*keys, col("usage_wh").alias("p99_wh"))),
            keys,
        )
        .filter(col("usage_wh") > factor * p99)
        .select(
            "meter_id",
            "ts",
            "source_file",
            "line_no",
            "usage_kwh",
            (p99 / 1000).alias("p99_kwh"),
            (col("usage_wh") / p99).alias("times_p99"),
        )
    )


def compute_arrival_lateness(
    readings: DataFrame,
    meters: DataFrame,
    late_threshold_hours: int = 72,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum arrival delay in hours per area and month.

    The first pass counts delays in 15-minute buckets. The second ranks only the buckets that contain a percentile.
    """
    keys = ["area", "month_start"]
    delay = col("delay")
    is_median = contains_quantile(Fraction(1, 2))
    is_p95 = contains_quantile(Fraction(95, 100))

    def add_area(df: DataFrame) -> DataFrame:
        return join_lookup(df, meters.select("meter_id", "area"), ["meter_id"], "left")

    delays = (
        series.add_calendar(series.filter_valid_readings(readings), zone)
        .select(
            "meter_id",
            "month_start",
            clock.micros_between("ts", "landed_at").alias("delay"),
        )
        .withColumn("bucket", clock.floor_div(delay, _DELAY_BUCKET_MICROS))
    )
    aggregates = count_if(delay > late_threshold_hours * MICROS_PER_HOUR).alias(
        "late_count"
    ), F.max(delay).alias("longest")
    group_window = Window.partitionBy(*keys)
    buckets = checkpoint(
        rank_buckets(add_area(delays), keys, *aggregates)
        .withColumns(
            {
                "late_count": F.sum("late_count").over(group_window),
                "longest": F.max("longest").over(group_window),
            }
        )
        .filter(is_median | is_p95)
    )
    candidate_delays = join_lookup(
        delays,
        buckets.select("month_start", "bucket"),
        ["month_start", "bucket"],
        "left_semi",
    )
    return (
        rank_values(add_area(candidate_delays), buckets, keys, ["delay"])
        .groupBy(*keys, col("group_rows").alias("reading_count"), "late_count")
        .agg(
            (F.max(when(is_median, delay)) / MICROS_PER_HOUR).alias("median_hours"),
            (F.max(when(is_p95, delay)) / MICROS_PER_HOUR).alias("p95_hours"),
            (F.max("longest") / MICROS_PER_HOUR).alias("max_hours"),
        )
    )
