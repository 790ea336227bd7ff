"""Spark configuration used by the library, and a session builder tuned for its jobs."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.meterflow.broadcastBytes"
HOT_KEY_ROWS_KEY = "spark.meterflow.hotKeyRows"
TASK_ROWS_KEY = "spark.meterflow.taskRows"
PLAIN_CSV_ROWS_KEY = "spark.meterflow.plainCsvRows"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    # Readings compress to about three bytes per row, so even a small file or shuffle benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96 encoding, this one has statistics, which lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A sort-only task can process this many times as many rows as a task that evaluates several window functions.
_SORT_ROWS_MULTIPLIER = 5

# AQE coalesces small partitions up to this compressed size. The data is several times larger in a hash table.
_COALESCED_PARTITION_BYTES = "16m"

# Each open Parquet file has its own buffers. Tasks are assigned fewer partitions than the open-file limit
# because partition sizes vary.
_MAX_OPEN_FILES = 16
_PARTITIONS_PER_TASK = 4


def build_session(
    app_name: str = "meterflow", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for the jobs. The tuning only affects performance; results are the same in any session."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS | (overrides or {}))
        .getOrCreate()
    )
    set_defaults(spark, _SQL_DEFAULTS | get_parallelism_defaults(spark))
    return spark


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when a query ends, instead of at a later garbage collection."""
    return _temporary_defaults(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def co_partitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins skip the shuffle when both sides are co-partitioned on a subset of the join keys."""
    return _temporary_defaults(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def target_parallelism(
    spark: SparkSession, num_tasks: int
) -> AbstractContextManager[None]:
    """Temporarily target about ``num_tasks`` tasks for scanning files and merging partial aggregates.

    ``repartition`` controls neither stage. Only queries executed inside the ``with`` block are affected.
    """
    defaults = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _COALESCED_PARTITION_BYTES,
    }
    return _temporary_defaults(spark, defaults)


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file open per output partition, sorting only if it hits the open-file limit."""
    return _temporary_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_parallelism_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for one task per core in local mode, where more only add overhead. Empty on a cluster."""
    return (
        dict.fromkeys(_PARALLELISM_KEYS, str(spark.sparkContext.defaultParallelism))
        if is_local(spark)
        else {}
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across several tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_window_tasks(spark: SparkSession, row_count: float) -> int:
    """Estimate the task count needed to evaluate several window functions in memory without leaving cores idle.

    Spark sizes tasks by compressed shuffle bytes, which are a poor estimate of the rows' decompressed size.
    """
    min_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(
        min_tasks, math.ceil(row_count / int(spark.conf.get(TASK_ROWS_KEY, "250000")))
    )


def estimate_sort_tasks(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count needed to sort ``row_count`` readings in memory."""
    return estimate_window_tasks(spark, row_count / _SORT_ROWS_MULTIPLIER)


def estimate_write_tasks(
    spark: SparkSession, row_count: int, num_partitions: int
) -> int:
    """Estimate a task count giving each task few partitions (see ``concurrent_partition_writers``) or few rows to sort."""
    writer_tasks = min(
        math.ceil(num_partitions / _PARTITIONS_PER_TASK),
        estimate_window_tasks(spark, row_count),
    )
    return max(writer_tasks, estimate_sort_tasks(spark, row_count))


def get_max_plain_csv_rows(spark: SparkSession) -> int:
    """Return the row count above which the hourly report is compressed. Defaults to the spreadsheet row limit."""
    return int(spark.conf.get(PLAIN_CSV_ROWS_KEY, str(1 << 20)))
