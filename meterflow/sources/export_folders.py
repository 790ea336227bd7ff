"""Read download directories laid out as ``<root>/meter_id=<id>/<export file>``.

Spark's file sources skip empty files and names starting with a dot or underscore, fail on names containing a colon,
and hold every path on the driver. This module lists and reads the files on executors instead, and skips none of them.
"""

import re
import sys
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from meterflow import settings, storage
from meterflow.operators.exports import FILE_KEYS, has_records
from meterflow.sources.outputs import OutputStore, create_empty_df

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_METER_FOLDER_PATTERN = re.compile(r"meter_id=(-?\d+)")
_FOLDER_SCHEMA = pa.schema({"meter_id": pa.int64(), "folder": pa.string()})
_LISTING_SCHEMA = pa.schema(
    [
        *_FOLDER_SCHEMA,
        ("source_file", pa.string()),
        ("landed_at", pa.timestamp("us", "UTC")),
        ("size", pa.int64()),
    ]
)
_CONTENT_SCHEMA = pa.schema(
    [*_LISTING_SCHEMA, ("csv_text", pa.string()), ("unreadable", pa.bool_())]
)
_BATCH_ROWS = 256

LANDED_SCHEMA = from_arrow_schema(_CONTENT_SCHEMA).add("has_records", "boolean")


def list_exports(spark: SparkSession, root: str) -> DataFrame:
    """List the meter, directory, name, landing time and size of every file without opening it.

    A single task lists the root, which has one entry per meter. The meter directories are then listed in parallel.
    """
    uri = storage.resolve_task_uri(spark, root)

    def list_meter_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = fs.FileSystem.from_uri(uri)
        folders = (
            (int(match[1]), entry.path)
            for entry in file_system.get_file_info(fs.FileSelector(root_path))
            if not entry.is_file
            and (match := _METER_FOLDER_PATTERN.fullmatch(entry.base_name))
        )
        return _to_record_batches(folders, _FOLDER_SCHEMA)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = fs.FileSystem.from_uri(uri)
        files = (
            (*meter.values(), entry.base_name, entry.mtime, entry.size)
            for batch in batches
            for meter in batch.to_pylist()
            for entry in file_system.get_file_info(fs.FileSelector(meter["folder"]))
            if entry.is_file
        )
        return _to_record_batches(files, _LISTING_SCHEMA)

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_meter_folders, from_arrow_schema(_FOLDER_SCHEMA))
        .repartition(settings.get_shuffle_partitions(spark), "folder")
        .mapInArrow(list_files, from_arrow_schema(_LISTING_SCHEMA))
    )


def read_exports(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed files into ``csv_text``, repartitioning by file first to avoid skew from large directories.

    Invalid UTF-8 bytes become replacement characters. Files that cannot be opened are flagged ``unreadable``.
    """
    spark = listing.sparkSession
    uri = storage.resolve_task_uri(spark, root)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = fs.FileSystem.from_uri(uri)
        files = (file for batch in batches for file in batch.to_pylist())
        return _to_record_batches(
            (
                (*file.values(), *_read_file_content(file_system, file))
                for file in files
            ),
            _CONTENT_SCHEMA,
        )

    repartitioned = listing.select(*_LISTING_SCHEMA.names).repartition(
        settings.get_shuffle_partitions(spark), *FILE_KEYS
    )
    return repartitioned.mapInArrow(read_contents, from_arrow_schema(_CONTENT_SCHEMA))


def land_new_exports(outputs: OutputStore, root: str) -> str:
    """Copy new export files to a Parquet landing table that can be streamed, and return its path.

    The table itself tracks which files have landed, so an interrupted run needs no recovery. A file that yielded no
    records because it was empty, truncated or unreadable is landed again once that changes. A file that changes after
    yielding records is reported in ``changed_files`` instead of being loaded twice.
    """
    landed_files = _read_landing_table(outputs, "landed_exports")
    pending_files = list_exports(outputs.spark, root).join(
        landed_files.where("NOT unreadable"), [*FILE_KEYS, "size"], "left_anti"
    )
    loaded_files = landed_files.where("has_records").select(
        *FILE_KEYS, col("size").alias("loaded_size")
    )
    pending_files = storage.checkpoint(
        pending_files.join(loaded_files, FILE_KEYS, "left")
    )
    outputs.write("changed_files", pending_files.where(isnotnull("loaded_size")))
    files = read_exports(pending_files.where(isnull("loaded_size")), root)
    return _append_to_landing_table(
        outputs, "landed_exports", files.withColumn("has_records", has_records())
    )


def land_new_file_names(outputs: OutputStore, root: str) -> str:
    """Like ``land_new_exports``, but metadata only: each file name is landed once and no file is opened."""
    new_files = list_exports(outputs.spark, root).join(
        _read_landing_table(outputs, "landed_names"), FILE_KEYS, "left_anti"
    )
    return _append_to_landing_table(outputs, "landed_names", new_files)


def _read_landing_table(outputs: OutputStore, table_name: str) -> DataFrame:
    if not storage.exists(outputs.spark, outputs.path(table_name)):
        return create_empty_df(outputs.spark, LANDED_SCHEMA)
    return outputs.spark.read.schema(LANDED_SCHEMA).parquet(
        outputs.path(table_name), recursiveFileLookup=True
    )


def _append_to_landing_table(
    outputs: OutputStore, table_name: str, files: DataFrame
) -> str:
    outputs.write(f"{table_name}/run-{uuid.uuid4().hex}", files)
    return outputs.path(table_name)


def _read_file_content(
    file_system: fs.FileSystem, file: dict
) -> tuple[str | None, bool]:
    try:
        with file_system.open_input_stream(
            f"{file['folder']}/{file['source_file']}", compression=None
        ) as stream:
            return stream.read().decode(errors="replace"), False
    except (FileNotFoundError, PermissionError):
        return None, True


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema)
