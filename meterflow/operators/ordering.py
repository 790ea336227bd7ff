"""Skew-tolerant sequence numbering of each meter's readings in time order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    row_number,
    spark_partition_id,
    unix_seconds,
)

from meterflow import settings
from meterflow.functions import clock
from meterflow.functions.clock import SECONDS_PER_DAY, MICROS_PER_SECOND
from meterflow.operators import series
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint

READING_ORDER = ("ts", "source_file", "line_no", "usage_kwh")

_DAY_KEYS = ["meter_id", "_day"]
_BLOCK_KEYS = [*_DAY_KEYS, "_part"]


def sort_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings with a per-meter ``seq_no`` and ``seconds_since_previous``.

    Readings are sorted within blocks of one meter and day. A small table of block sizes provides each block's row
    offset and the last timestamp before it.
    """
    rows = readings.filter(series.is_valid()).select(
        "meter_id",
        *READING_ORDER,
        floor(unix_seconds("ts") / SECONDS_PER_DAY).alias("_day"),
        lit(0).alias("_part"),
    )
    rows, block_sizes = _split_skewed_days(rows, checkpoint(_compute_block_sizes(rows)))

    preceding_window = (
        Window.partitionBy("meter_id")
        .orderBy("_day", "_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_sizes.select(
        *_BLOCK_KEYS,
        coalesce(F.sum("_rows").over(preceding_window), lit(0)).alias("_rows_before"),
        F.max("_last_ts").over(preceding_window).alias("_ts_before"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(*READING_ORDER)
    previous_ts = coalesce(lag("ts").over(block_window), "_ts_before")
    return rows.join(offsets, _BLOCK_KEYS).select(
        "meter_id",
        (col("_rows_before") + row_number().over(block_window)).alias("seq_no"),
        *READING_ORDER,
        clock.floor_div(
            clock.micros_between(previous_ts, "ts"), MICROS_PER_SECOND
        ).alias("seconds_since_previous"),
    )


def _compute_block_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("_rows"), F.max("ts").alias("_last_ts")
    )


def _split_skewed_days(
    rows: DataFrame, block_sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Range-partition meter-days that are too large for one task into consecutive blocks.

    The source partition ID breaks ties between identical rows. Range boundaries come from sampling, so the result
    is checkpointed to fix the block assignment before it is used downstream.
    """
    is_skewed = col("_rows") > settings.get_hot_key_threshold(rows.sparkSession)
    skewed_days = block_sizes.filter(is_skewed).select(*_DAY_KEYS)
    if skewed_days.isEmpty():
        return rows, block_sizes
    repartitioned = checkpoint(
        join_lookup(rows, skewed_days, _DAY_KEYS, "left_semi")
        .withColumn("_part", spark_partition_id())
        .repartitionByRange(
            settings.get_shuffle_partitions(rows.sparkSession),
            "meter_id",
            *READING_ORDER,
            "_part",
        )
        .withColumn("_part", spark_partition_id())
    )
    non_skewed = join_lookup(rows, skewed_days, _DAY_KEYS, "left_anti")
    return non_skewed.unionByName(repartitioned), block_sizes.filter(
        ~is_skewed
    ).unionByName(_compute_block_sizes(repartitioned))
