"""Streaming aggregation of load per network area over sliding windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, trunc, unix_micros, window

from meterflow import settings
from meterflow.functions import clock
from meterflow.functions.amounts import sum_columns
from meterflow.operators import series
from meterflow.operators.joins import join_lookup
from meterflow.sources.merge_table import MergeTable, partition_by_month
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import READING_COLUMNS, SCHEMAS, InputTables
from meterflow.storage import checkpoint
from meterflow.streaming.runner import FILES_PER_BATCH, run_available_batches

_SEEN_TABLE = "seen_readings"
_SEEN_SCHEMA = f"{SCHEMAS['readings']}, landed_month date, batch_id int"
_WINDOW_KEYS = ["area", "window_start", "window_end"]
_WINDOW_SCHEMA = "area string, window_start timestamp, window_end timestamp, reading_count bigint, usage_wh bigint, max_wh bigint"


def stream_area_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    window_hours: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``area_load`` table of deduplicated readings aggregated per area in windows that slide hourly.

    A row is a duplicate if it matches another row on all columns, in the same batch or any earlier one.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    areas = tables.meters.select("meter_id", "area")
    month_partition = partition_by_month(clock.local_date("window_start", "UTC"))
    load_table = MergeTable(
        outputs, "area_load", _WINDOW_SCHEMA, _WINDOW_KEYS, month_partition
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        windows = _aggregate_sliding_windows(
            _deduplicate_and_record_readings(readings, outputs, batch_id),
            areas,
            window_hours,
        )
        load_table.accumulate(checkpoint(windows), _window_aggregates(), batch_id)

    run_available_batches(
        tables.stream("readings", files_per_batch).filter(series.is_valid()),
        outputs,
        "area_load",
        process_batch,
    )
    return load_table.read().select(
        *_WINDOW_KEYS,
        "reading_count",
        (col("usage_wh") / 1000).alias("usage_kwh"),
        (col("max_wh") / 1000).alias("max_reading_kwh"),
    )


def _deduplicate_and_record_readings(
    readings: DataFrame, outputs: OutputStore, batch_id: int
) -> DataFrame:
    """Append the distinct rows not seen in any earlier batch to ``seen_readings`` and return them.

    A duplicate has the same ``landed_at`` as its original. Rows are partitioned by that time, so a batch is compared
    only with stored rows in the same time range. For a batch of newly landed data, there are almost none.
    """
    landed_month = trunc(clock.local_date("landed_at", "UTC"), "month")
    # Nearly all rows are unique, so deduplicating before the shuffle would only buffer each scan task's input in memory.
    # Range partitioning keeps the rows of a download together, which improves compression.
    range_columns = (
        "landed_at",
        *(name for name in READING_COLUMNS if name != "landed_at"),
    )
    new_readings = readings.repartitionByRange(
        settings.estimate_sort_tasks(outputs.spark, readings.count()), *range_columns
    ).distinct()
    if batch_id > 0:
        landed_micros = unix_micros("landed_at")
        min_micros, max_micros, months = readings.agg(
            F.min(landed_micros), F.max(landed_micros), collect_set(landed_month)
        ).first()
        seen_readings = outputs.read(_SEEN_TABLE, _SEEN_SCHEMA).filter(
            (col("batch_id") < batch_id)
            & col("landed_month").isin(months)
            & col("landed_at").between(
                clock.timestamp_literal(min_micros), clock.timestamp_literal(max_micros)
            )
        )
        new_readings = new_readings.join(
            seen_readings, list(READING_COLUMNS), "left_anti"
        )
    outputs.append_batch(
        _SEEN_TABLE,
        new_readings.withColumn("landed_month", landed_month),
        batch_id,
        "landed_month",
    )
    return outputs.read(_SEEN_TABLE, _SEEN_SCHEMA).filter(col("batch_id") == batch_id)


def _aggregate_sliding_windows(
    readings: DataFrame, areas: DataFrame, window_hours: int
) -> DataFrame:
    """Pre-aggregate readings by area and hour, then roll the hourly totals up into sliding windows."""
    return (
        join_lookup(series.filter_valid_readings(readings), areas, ["meter_id"], "left")
        .groupBy("area", clock.truncate_to_hour("ts").alias("hour"))
        .agg(
            count("*").alias("reading_count"),
            *sum_columns("usage_wh"),
            F.max("usage_wh").alias("max_wh"),
        )
        .groupBy("area", window("hour", f"{window_hours} hours", "1 hour"))
        .agg(*_window_aggregates())
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )


def _window_aggregates() -> list[Column]:
    return [*sum_columns("reading_count", "usage_wh"), F.max("max_wh").alias("max_wh")]
