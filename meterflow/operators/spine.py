"""The hourly time spine: timestamps at one-hour intervals from a meter's first reading up to its last.

Spine hours without a reading are gaps, and off-spine readings are excluded from all totals.
A reading is on the spine when it has the same offset past the hour as the meter's first reading, so the spine
itself is only generated when its hours are needed in the output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    unix_micros,
)

from meterflow import settings
from meterflow.functions import clock
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import series
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint

_HOURS_PER_CHUNK = 1024
_HOURS_PER_MASK = 64


def is_on_spine(ts: str = "ts") -> Column:
    """Return a predicate that is true when ``ts`` is a whole number of hours from the row's ``start_ts``."""
    return clock.micros_past_hour(ts) == clock.micros_past_hour("start_ts")


def compute_series_bounds(readings: DataFrame) -> DataFrame:
    """Return the timestamps of each meter's first and last valid reading as ``start_ts`` and ``end_ts``."""
    bounds = F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")
    return readings.filter(series.is_valid()).groupBy("meter_id").agg(*bounds)


def build_hourly_spine(spans: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Explode each span into hourly rows from ``start_ts`` to ``end_ts`` inclusive, with ``ts`` and ``local_ts``.

    One mistyped year can produce a span of millions of hours, so spans are first chunked and repartitioned to avoid skew.
    """
    passthrough_cols = [
        name for name in spans.columns if name not in ("start_ts", "end_ts")
    ]
    chunk_start = col("_piece")
    last_hour = clock.whole_hours_between("start_ts", "end_ts")
    return (
        spans.filter(col("start_ts") <= col("end_ts"))
        .withColumn(
            "_piece", explode(sequence(lit(0), last_hour, lit(_HOURS_PER_CHUNK)))
        )
        .repartition(
            settings.get_shuffle_partitions(spans.sparkSession),
            *passthrough_cols,
            "start_ts",
            chunk_start
        )
        .withColumn(
            "_hour",
            explode(
                sequence(
                    chunk_start, least(chunk_start + (_HOURS_PER_CHUNK - 1), last_hour)
                )
            ),
        )
        .select(
            *passthrough_cols, clock.add_hours("start_ts", col("_hour")).alias("ts")
        )
        .withColumn("local_ts", clock.to_local_time("ts", zone))
    )


def split_by_day(spans: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Split hourly spans, from ``start_ts`` to ``end_ts`` inclusive, into one row per ``local_date``.

    ``first_hour`` and ``last_hour`` are the day's first and last hour as zero-based offsets from ``start_ts``.
    """

    def first_hour_offset(day: Column) -> Column:
        return -clock.whole_hours_between(
            clock.timestamp_at_local_hour(day, zone), "start_ts"
        )

    day = col("local_date")
    epoch_days = sequence(
        *(unix_date(clock.local_date(bound, zone)) for bound in ("start_ts", "end_ts"))
    )
    return (
        spans.filter(col("start_ts") <= col("end_ts"))
        .withColumn("local_date", explode(epoch_days))
        .withColumn("local_date", date_from_unix_date(day))
        .withColumns(
            {
                "first_hour": greatest(first_hour_offset(day), lit(0)),
                "last_hour": least(
                    first_hour_offset(date_add(day, 1)) - 1,
                    clock.whole_hours_between("start_ts", "end_ts"),
                ),
            }
        )
        .filter(col("first_hour") <= col("last_hour"))
    )


def spine_faults(readings: DataFrame) -> DataFrame:
    """Return the spine hours that have duplicate readings, or have a reading followed by a gap.

    ``reading_count`` is the number of valid readings at that hour, and ``gap_hours`` the number of missing hours after it.
    A spine can end in a gap if the meter's last readings are off the spine.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("ts")
    unbounded_window = meter_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_hours = coalesce(
        clock.whole_hours_between("ts", "next_ts") - 1,
        clock.whole_hours_between("ts", "end_ts"),
    )
    return (
        series.aggregate_usage_by_timestamp(readings)
        .withColumns(
            {
                "start_ts": F.min("ts").over(unbounded_window),
                "end_ts": F.max("ts").over(unbounded_window),
            }
        )
        .filter(is_on_spine())
        .withColumn("next_ts", lead("ts").over(meter_window))
        .select("meter_id", "ts", "reading_count", gap_hours.alias("gap_hours"))
        .filter("reading_count > 1 OR gap_hours > 0")
    )


def find_spine_gaps(faults: DataFrame) -> DataFrame:
    """Return one row per run of spine hours without a valid reading, from ``start_ts`` to ``end_ts`` inclusive."""
    gap_start = clock.add_hours("ts", 1)
    gap_end = clock.add_hours("ts", col("gap_hours"))
    return faults.filter(col("gap_hours") > 0).select(
        "meter_id", gap_start.alias("start_ts"), gap_end.alias("end_ts")
    )


def missing_hours(faults: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Return one row per spine hour without a valid reading."""
    return build_hourly_spine(find_spine_gaps(faults), zone)


def find_duplicate_readings(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Return all valid readings at spine hours that have more than one, whether or not their values match.

    ``faults`` should be checkpointed. Duplicates tend to span entire downloads, so the lookup table stores them as
    bitmasks of 64 consecutive hours per row.
    """
    join_keys = ["meter_id", "_first_micros"]
    slot = pmod(clock.to_epoch_hour("ts"), lit(_HOURS_PER_MASK))
    mask_start = (unix_micros("ts") - slot * clock.MICROS_PER_HOUR).alias(
        "_first_micros"
    )
    hour_bit = call_function("shiftleft", lit(1).cast("long"), slot.cast("int"))
    duplicate_masks = (
        faults.filter(col("reading_count") > 1)
        .groupBy("meter_id", mask_start)
        .agg(bit_or(hour_bit).alias("_hours"))
    )
    valid_readings = readings.filter(series.is_valid()).select("*", mask_start)
    is_duplicate = col("_hours").bitwiseAND(hour_bit) != 0
    return join_lookup(
        valid_readings,
        checkpoint(duplicate_masks),
        join_keys,
        "left_semi",
        is_duplicate,
        sparse_by=join_keys,
    ).drop(join_keys[-1])


def series_issues(
    readings: DataFrame, faults: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Combine the missing hours and duplicate readings of the loaded exports into one report."""
    columns = [
        "meter_id",
        "issue",
        "ts",
        "local_ts",
        "source_file",
        "line_no",
        "usage_text",
    ]
    duplicates = (
        find_duplicate_readings(readings, faults)
        .withColumn("issue", lit("duplicate"))
        .select(*columns)
    )
    missing = missing_hours(faults, zone).withColumn("issue", lit("missing"))
    return duplicates.unionByName(missing, allowMissingColumns=True)


def count_issues(faults: DataFrame) -> int:
    """Return the row count of ``series_issues`` without materializing the report."""
    return (
        faults.agg(
            expr("sum(gap_hours + if(reading_count > 1, reading_count, 0))")
        ).first()[0]
        or 0
    )


def align_to_spine(
    priced_readings: DataFrame,
    faults: DataFrame,
    meter_rates: DataFrame,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Return the priced readings on the spine, plus a null-filled row for each missing hour of a priced meter."""
    gaps = find_spine_gaps(faults).join(
        meter_rates.select("meter_id", "plan_id"), "meter_id"
    )
    return priced_readings.filter(is_on_spine()).unionByName(
        build_hourly_spine(gaps, zone), allowMissingColumns=True
    )
