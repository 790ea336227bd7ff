"""Streaming sessionization of sustained high usage, such as electric vehicle charging."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from meterflow.functions import clock
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import pricing
from meterflow.operators.spans import merge_spans
from meterflow.sources.merge_table import MergeTable, partition_by_month
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables
from meterflow.storage import checkpoint
from meterflow.streaming.runner import FILES_PER_BATCH, run_available_batches

_AGGREGATE_COLUMNS = ("reading_count", "usage_wh", "peak_wh")
_SESSION_SCHEMA = "meter_id bigint, start_ts timestamp, end_ts timestamp, reading_count bigint, usage_wh bigint, peak_wh bigint"


def stream_high_use_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    heavy_kwh: Decimal = Decimal(3),
    zone: str = DEFAULT_TIMEZONE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``high_use_sessions`` table, grouping readings of at least ``heavy_kwh`` at most an hour apart.

    Spark's session windows emit a session only after the watermark closes it. These sessions never close, so each
    batch is merged with nearby stored sessions instead. A late reading can extend a session or merge two.
    """
    outputs = OutputStore(spark, output_dir)
    month_partition = partition_by_month(clock.local_date("start_ts", zone))
    sessions_table = MergeTable(
        outputs,
        "high_use_sessions",
        _SESSION_SCHEMA,
        ["meter_id", "start_ts"],
        month_partition,
    )

    def process_batch(high_use_readings: DataFrame, batch_id: int) -> None:
        new_sessions = checkpoint(
            merge_spans(
                _aggregate_hourly_spans(high_use_readings, zone), _AGGREGATE_COLUMNS
            )
        )
        mergeable_sessions = _find_mergeable_sessions(
            sessions_table.read(), new_sessions
        )
        merged_sessions = merge_spans(
            mergeable_sessions.unionByName(new_sessions), _AGGREGATE_COLUMNS
        )
        sessions_table.replace(mergeable_sessions, merged_sessions, batch_id)

    readings = (
        InputTables(spark, data_dir)
        .stream("readings", files_per_batch)
        .select("meter_id", "ts", "usage_kwh")
    )
    run_available_batches(
        readings.filter(col("usage_kwh") >= heavy_kwh),
        outputs,
        "high_use_sessions",
        process_batch,
    )
    return sessions_table.read().select(
        "meter_id",
        col("start_ts").alias("session_start"),
        col("end_ts").alias("session_end"),
        "reading_count",
        (col("usage_wh") / 1000).alias("usage_kwh"),
        (col("peak_wh") / 1000).alias("peak_kwh"),
    )


def _aggregate_hourly_spans(high_use_readings: DataFrame, zone: str) -> DataFrame:
    """Pre-aggregate by meter and hour before sorting, since a meter's readings in one hour always share a session."""
    return (
        pricing.classify_readings(high_use_readings, zone)
        .groupBy("meter_id", clock.to_epoch_hour("ts").alias("hour"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("reading_count"),
            F.sum("usage_wh").alias("usage_wh"),
            F.sum(when(col("band") == "peak", col("usage_wh")).otherwise(0)).alias(
                "peak_wh"
            ),
        )
    )


def _find_mergeable_sessions(
    stored_sessions: DataFrame, new_sessions: DataFrame
) -> DataFrame:
    """Return the stored sessions within an hour of the time range covered by the same meter's new sessions."""
    merge_bounds = new_sessions.groupBy("meter_id").agg(
        clock.add_hours(F.min("start_ts"), -1).alias("reach_from"),
        clock.add_hours(F.max("end_ts"), 1).alias("reach_to"),
    )
    # A literal lower bound lets the scan skip files whose sessions ended long before this batch.
    lower_bound_micros = merge_bounds.agg(unix_micros(F.min("reach_from"))).first()[0]
    recent_sessions = stored_sessions.filter(
        col("end_ts") >= clock.timestamp_literal(lower_bound_micros)
    )
    mergeable_sessions = recent_sessions.join(merge_bounds, "meter_id").filter(
        "end_ts >= reach_from AND start_ts <= reach_to"
    )
    return checkpoint(mergeable_sessions.select(*stored_sessions.columns))
