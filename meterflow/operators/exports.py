"""Parse raw export files into typed readings.

Spark's CSV source binds columns by position and does not preserve line order. Export schemas vary, and only line
order disambiguates the repeated 2:00AM hour at the autumn DST transition, so files are read whole and split here.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    transform,
    when,
)

from meterflow import settings
from meterflow.functions import clock, text
from meterflow.functions.clock import (
    SECONDS_PER_DAY,
    DEFAULT_TIMEZONE,
    MICROS_PER_SECOND,
)
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint

FILE_KEYS = ["meter_id", "source_file"]
EXTRA_COLUMNS = ("read_type", "note")

_REQUIRED_COLUMNS = {"date": "date_text", "usage": "usage_text"}

# Task sizing: estimate lines per file from the byte size, with a minimum of one day's readings.
_MIN_LINES_PER_FILE = 24
_BYTES_PER_LINE = 40
_FILE_SAMPLE_SIZE = 1000


def _has_required_columns(header: Column) -> Column:
    return array_contains(header, "date") & array_contains(header, "usage")


def has_records() -> Column:
    """Return whether a file's ``csv_text`` has a valid header and at least one data line."""
    content = col("csv_text")
    is_usable = (array_size(text.split_csv_lines(content)) > 1) & _has_required_columns(
        text.parse_csv_header(content)
    )
    return coalesce(is_usable, lit(False))


def _estimate_line_count(files: DataFrame) -> float:
    """Estimate the total line count from the number of files and the average size of the first ones."""
    sample_sizes = [
        size or 0
        for (size,) in files.select(octet_length("csv_text")).take(_FILE_SAMPLE_SIZE)
    ]
    return files.count() * max(
        sum(sample_sizes) / max(len(sample_sizes), 1) / _BYTES_PER_LINE,
        _MIN_LINES_PER_FILE,
    )


def scan_files(
    files: DataFrame,
    extra_columns: Sequence[str] = EXTRA_COLUMNS,
    with_digest: bool = False,
) -> DataFrame:
    """Parse files in a single pass into one row per file (``line_no`` 0) and one row per record of each valid file.

    File rows carry ``file_fault`` and ``refused_text`` if the file is rejected, plus a content ``digest`` if requested.
    In record rows, ``date`` and ``usage`` become ``date_text`` and ``usage_text``. ``extra_columns`` keep their names
    and are null when absent from the header. Any other named column is stored in the ``other_values`` map.

    Files are repartitioned before being exploded into records. Each file's records stay in one partition, so per-file
    windows and aggregations need no further shuffle. ``files`` is counted first to bound the number of lines per
    task, so checkpoint it if it is expensive to read.
    """
    column_mapping = _REQUIRED_COLUMNS | {name: name for name in extra_columns}
    content = col("csv_text")
    header = col("header")
    is_record = col("pos") > 0

    def get_field(position: Column) -> Column:
        return text.unquote_csv_field(get("fields", (position - 1).cast("int")))

    other_values = transform(
        "other_names", lambda name: get_field(array_position(header, name))
    )
    file_fault = (
        when(_has_required_columns(header), None)
        .when(
            col("unreadable") if "unreadable" in files.columns else lit(False),
            "unreadable",
        )
        .when(array_size(text.split_csv_lines(content)) > 0, "bad_header")
        .otherwise("empty_file")
    )
    digest_columns = (
        [when(~is_record & (content != ""), sha2(content, 256)).alias("digest")]
        if with_digest
        else []
    )
    return (
        files.repartition(
            settings.estimate_window_tasks(
                files.sparkSession, _estimate_line_count(files)
            ),
            *FILE_KEYS,
        )
        .withColumn("header", text.parse_csv_header(content))
        .withColumns(
            {
                "positions": array(
                    *(array_position(header, name) for name in column_mapping)
                ),
                "other_names": array_except(
                    array_compact(header), lit(list(column_mapping))
                ),
                "file_fault": file_fault,
            }
        )
        .select(
            "*",
            posexplode_outer(when(isnull("file_fault"), text.split_csv_lines(content))),
        )
        .withColumn("pos", coalesce("pos", lit(0)))
        .withColumn("fields", when(is_record, text.split_csv_fields(col("col"))))
        .select(
            *FILE_KEYS,
            "landed_at",
            col("pos").cast("long").alias("line_no"),
            *(
                get_field(col("positions")[index]).alias(name)
                for index, name in enumerate(column_mapping.values())
            ),
            when(
                F.size("other_names") > 0, map_from_arrays("other_names", other_values)
            ).alias("other_values"),
            "file_fault",
            when(isnotnull("file_fault"), content).alias("refused_text"),
            *digest_columns,
        )
    )


def extract_records(scanned: DataFrame) -> DataFrame:
    """Return the record rows of scanned files, with unmapped columns serialized as JSON in ``other_fields``."""
    records = scanned.filter(col("line_no") > 0).withColumn(
        "other_fields", to_json("other_values")
    )
    return records.drop("other_values", "file_fault", "refused_text")


def get_rejected_files(scanned: DataFrame) -> DataFrame:
    """Return the scanned files that are unreadable, empty, or missing ``date`` or ``usage`` in their header."""
    rejected = scanned.filter(isnotnull("file_fault"))
    return rejected.selectExpr(
        *FILE_KEYS,
        "landed_at",
        "refused_text AS csv_text",
        "file_fault AS reject_reason",
    )


def scan_rows(
    files: DataFrame, extra_columns: Sequence[str] = EXTRA_COLUMNS
) -> DataFrame:
    """Return one row per record of each valid file, with its ``line_no`` and its fields resolved by column name."""
    return extract_records(scan_files(files, extra_columns))


def parse_reading_times(rows: DataFrame) -> DataFrame:
    """Parse ``date_text`` into the wall-clock time ``local_ts``, which is null if parsing fails."""
    return rows.withColumn("local_ts", text.parse_time_label(col("date_text")))


def parse_usage(rows: DataFrame) -> DataFrame:
    """Parse ``usage_text`` into ``usage_kwh``, which is null if parsing fails."""
    return rows.withColumn("usage_kwh", text.usage_kwh(col("usage_text")))


def localize_readings(rows: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Convert ``local_ts`` to the instant ``ts``, recording the reason in ``time_fault`` if it cannot be resolved.

    A local time repeated by a DST transition must appear in exactly two rows of its file, and the earlier line gets
    the earlier instant. With any other row count, the time is ambiguous.
    """
    local_seconds = col("_seconds")
    earlier_ts = col("_earlier")
    later_ts = col("_later")

    def matches_local_time(instant: Column) -> Column:
        return clock.to_local_micros(instant, zone) == local_seconds * MICROS_PER_SECOND

    is_dst_overlap = isnotnull("_repeated_time")
    overlap_window = Window.partitionBy(*FILE_KEYS, "_repeated_time")
    time_fault = (
        when(isnull("local_ts"), "bad_date")
        .when(~matches_local_time(earlier_ts), "skipped_time")
        .when(is_dst_overlap & (col("_copies") != 2), "ambiguous_time")
    )
    instant = when(
        is_dst_overlap & (col("line_no") == col("_last_line")), later_ts
    ).otherwise(earlier_ts)
    return (
        rows.withColumn("_seconds", clock.to_local_seconds(col("local_ts")))
        .withColumns(
            {
                "_earlier": clock.local_seconds_to_timestamp(local_seconds, zone),
                # The same wall-clock time, interpreted with the UTC offset in effect one day later.
                "_later": clock.add_hours(
                    clock.local_seconds_to_timestamp(
                        local_seconds + SECONDS_PER_DAY, zone
                    ),
                    -24,
                ),
            }
        )
        .withColumn(
            "_repeated_time",
            when((later_ts > earlier_ts) & matches_local_time(later_ts), local_seconds),
        )
        .withColumns(
            {
                "_copies": count("*").over(overlap_window),
                "_last_line": F.max("line_no").over(overlap_window),
            }
        )
        .withColumn("time_fault", time_fault)
        .withColumn("ts", when(isnull("time_fault"), instant))
        .drop(
            "_seconds", "_earlier", "_later", "_repeated_time", "_copies", "_last_line"
        )
    )


def normalize(rows: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Parse scanned rows into typed columns and add ``reject_reason``, which is null for accepted rows."""
    parsed = parse_usage(localize_readings(parse_reading_times(rows), zone))
    reject_reason = coalesce("time_fault", when(isnull("usage_kwh"), "bad_usage"))
    return parsed.withColumn("reject_reason", reject_reason).drop("time_fault")


def get_accepted_rows(normalized: DataFrame) -> DataFrame:
    """Return the normalized rows that passed validation."""
    return normalized.filter(isnull("reject_reason")).drop("reject_reason")


def get_rejected_rows(normalized: DataFrame) -> DataFrame:
    """Return the normalized rows that failed validation, with their raw text and reject reason."""
    return normalized.filter(isnotnull("reject_reason")).drop(
        "local_ts", "ts", "usage_kwh"
    )


def union_exports(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union several loads by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), others, first
    )


def load_report(
    files: DataFrame, loaded: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Report each file's loaded and rejected row counts, and the total usage and time range of its loaded rows."""
    loaded_by_file = loaded.groupBy(*FILE_KEYS).agg(
        count("*").alias("rows_loaded"),
        F.sum("usage_kwh").alias("usage_kwh"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    rejected_by_file = quarantined.groupBy(*FILE_KEYS).agg(
        count("*").alias("rows_rejected")
    )
    return (
        files.join(loaded_by_file, FILE_KEYS, "left")
        .join(rejected_by_file, FILE_KEYS, "left")
        .fillna(0, ["rows_loaded", "rows_rejected"])
        .select(
            *FILE_KEYS,
            "rows_loaded",
            "rows_rejected",
            "usage_kwh",
            "first_ts",
            "last_ts",
        )
    )


def audit_files(files: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Classify each file with a ``verdict``: no_readings, copy, foreign_name, wrong_day or ok.

    Duplicate files are detected by the SHA-256 digest of their content; the first to land is treated as the original.
    """
    is_accepted = isnull("reject_reason")
    file_stats = checkpoint(
        normalize(scan_files(files, with_digest=True), zone)
        .groupBy(*FILE_KEYS, "landed_at")
        .agg(
            count_if(is_accepted).alias("accepted_rows"),
            F.max(when(is_accepted, col("local_ts")))
            .cast("date")
            .alias("last_content_day"),
            F.max("digest").alias("digest"),
        )
        .withColumn(
            "held_day",
            text.parse_long_date(get(text.extract_export_dates(col("source_file")), 0)),
        )
    )
    duplicate_groups = (
        file_stats.filter(isnotnull("digest"))
        .groupBy("meter_id", "digest")
        .agg(
            count("*").alias("files"),
            F.min(struct("landed_at", "source_file"))["source_file"].alias("original"),
        )
        .filter(col("files") > 1)
    )
    verdict = (
        when(col("accepted_rows") == 0, "no_readings")
        .when(isnotnull("copy_of"), "copy")
        .when(isnull("held_day"), "foreign_name")
        .when(col("last_content_day") != col("held_day"), "wrong_day")
        .otherwise("ok")
    )
    return (
        join_lookup(
            file_stats, checkpoint(duplicate_groups), ["meter_id", "digest"], "left"
        )
        .withColumn("copy_of", nullif("original", "source_file"))
        .select(
            *FILE_KEYS,
            "held_day",
            "accepted_rows",
            "last_content_day",
            "copy_of",
            verdict.alias("verdict"),
        )
    )
