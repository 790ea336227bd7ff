"""Helpers for reliable checkpoints and small state files on the cluster's shared file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterflow.settings import (
    CHECKPOINT_DIR_KEY,
    is_local,
    concurrent_partition_writers,
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local sessions fall back to a temporary directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="meterflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory. Use for results that are read more than once."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but stored as Parquet so that readers of large, wide results benefit from column pruning.

    ``compression`` overrides the session's Parquet codec.
    """
    return checkpoint_batches([rows], compression)


def checkpoint_batches(
    batches: Iterable[DataFrame], compression: str | None = None
) -> DataFrame:
    """Checkpoint one or more same-schema batches as one Parquet table, writing each before fetching the next."""
    batches = iter(batches)
    first_batch = next(batches)
    spark = first_batch.sparkSession
    path = f"{shared_folder(spark)}/meterflow-rows-{uuid.uuid4().hex}"
    first_batch.write.parquet(path, mode="errorifexists", compression=compression)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    for batch in batches:
        batch.write.parquet(path, mode="append", compression=compression)
    return spark.read.schema(first_batch.schema).parquet(path)


def checkpoint_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Like ``checkpoint_table``, but partitioned for pruning. ``partition_col`` must be last and low-cardinality."""
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/meterflow-rows-{uuid.uuid4().hex}"
    with concurrent_partition_writers(spark):
        rows.write.parquet(path, mode="errorifexists", partitionBy=partition_col)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark would, returning a fully qualified URI that PyArrow can open on executors."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        r"^s3[an]://",
        "s3://",
        file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` exists and is not empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if ``path`` does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file via a temporary file and a rename, so readers never see a partial write."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(temp_path, hadoop_fs.Path(path), options)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
