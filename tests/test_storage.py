"""Tests for input tables, output directories and merge tables."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterflow import storage
from meterflow.sources.merge_table import (
    CommitManifest,
    MergeTable,
    partition_by_month,
    read_merge_table,
)
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables
from tests.stopping import inject_failure

SCHEMA = "day date, total bigint"
JANUARY, FEBRUARY, MARCH = (date(2026, month, 5) for month in (1, 2, 3))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: MergeTable(
        OutputStore(spark, tmp_path),
        "totals",
        SCHEMA,
        ["day"],
        partition_by_month("day"),
    )


@pytest.fixture
def rows(spark):
    return lambda totals: spark.createDataFrame(list(totals.items()), SCHEMA)


def add(table: MergeTable, batch_df, version: int) -> None:
    table.accumulate(batch_df, [F.sum("total").alias("total")], version)


def get_parquet_file_sizes(directory) -> dict:
    return {path: path.stat().st_size for path in directory.rglob("*.parquet")}


def test_upsert_preserves_existing_files_and_read_prunes_partitions(
    spark, open_table, rows, tmp_path
):
    open_table().upsert(rows({JANUARY: 1, FEBRUARY: 2}))
    files_before = get_parquet_file_sizes(tmp_path)
    open_table().upsert(rows({FEBRUARY: 20, MARCH: 30}))
    assert sorted(read_merge_table(spark, tmp_path, "totals").collect()) == [
        (JANUARY, 1),
        (FEBRUARY, 20),
        (MARCH, 30),
    ]
    assert files_before.items() < get_parquet_file_sizes(tmp_path).items()
    assert open_table().read(near=rows({MARCH: 0})).collect() == [(MARCH, 30)]
    with pytest.raises(Exception, match="CONFLICTING_DIRECTORY_STRUCTURES"):
        spark.read.parquet(str(tmp_path / "totals"))


def test_single_row_upsert_write_size_is_independent_of_table_size(spark, tmp_path):
    def measure_upsert_bytes(row_count: int) -> int:
        table = MergeTable(
            OutputStore(spark, tmp_path / str(row_count)),
            "t",
            "id bigint, total bigint",
            ["id"],
        )
        table.upsert(spark.range(row_count).selectExpr("id", "xxhash64(id) AS total"))
        files_before = get_parquet_file_sizes(tmp_path)
        table.upsert(spark.range(1, numPartitions=1).selectExpr("id", "id AS total"))
        assert table.read().count() == row_count
        return sum(
            size
            for path, size in get_parquet_file_sizes(tmp_path).items()
            if path not in files_before
        )

    assert measure_upsert_bytes(200_000) == measure_upsert_bytes(10) < 2000


def test_compaction_limits_layer_count_and_preserves_deletes(strained_spark, tmp_path):
    store = OutputStore(strained_spark, tmp_path)
    schema = "id bigint, total bigint"
    table, expected = MergeTable(store, "t", schema, ["id"]), {
        None: 0,
        **dict.fromkeys(range(3), 0),
    }
    table.upsert(strained_spark.createDataFrame(expected.items(), schema))
    for step, (deleted_key, upserted_key) in enumerate(
        [(0, None), (1, 2), (7, 2), (7, 1), (None, 5), (5, 6), (7, None)]
    ):
        deletes_df, upserts_df = (
            strained_spark.createDataFrame([(key, step)], schema)
            for key in (deleted_key, upserted_key)
        )
        table.replace(deletes_df, upserts_df)
        expected = {
            key: total for key, total in expected.items() if key != deleted_key
        } | {upserted_key: step}
        assert (
            len(CommitManifest(store, "t").committed["t"]["layers"])
            == (2, 3, 4, 2, 3, 4, 5)[step]
        )
        if step % 3 == 0:
            assert dict(table.read().collect()) == expected


def test_replace_can_delete_all_rows_in_partition(open_table, rows):
    open_table().upsert(rows({JANUARY: 1, FEBRUARY: 2}))
    open_table().replace(rows({JANUARY: 0}).select("day"), rows({}))
    assert open_table().read().collect() == [(FEBRUARY, 2)]


def test_versioned_merge_is_idempotent(open_table, rows):
    for version in (0, 0, 1, 1, 0):
        add(open_table(), rows({JANUARY: 1}), version)
    assert open_table().read().collect() == [(JANUARY, 2)]


@pytest.mark.parametrize(
    ("version", "step", "after"),
    [
        (0, "write_json", False),
        (1, "write_json", False),
        (1, "write_json", True),
        (1, "write", False),
    ],
)
def test_retried_merge_is_applied_exactly_once(open_table, rows, version, step, after):
    batches = [rows({JANUARY: 1, FEBRUARY: 2}), rows({FEBRUARY: 20, MARCH: 30})]
    for batch_id, batch_df in enumerate(batches):
        if batch_id == version:
            with inject_failure(OutputStore, step, after=after):
                add(open_table(), batch_df, batch_id)
        add(open_table(), batch_df, batch_id)
    assert sorted(open_table().read().collect()) == [
        (JANUARY, 1),
        (FEBRUARY, 22),
        (MARCH, 30),
    ]


def test_failure_during_layer_compaction_leaves_table_unchanged(open_table, rows):
    add(open_table(), rows({JANUARY: 1}), 0)
    with inject_failure(OutputStore, "write_json"):
        add(open_table(), rows({JANUARY: 10, FEBRUARY: 20, MARCH: 30}), 1)
    assert open_table().read().collect() == [(JANUARY, 1)]
    add(open_table(), rows({JANUARY: 10}), 1)
    assert open_table().read().collect() == [(JANUARY, 11)]


def test_output_store_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "daily").mkdir()
    with pytest.raises(FileExistsError):
        OutputStore(spark, tmp_path)


def test_output_store_defaults_to_shared_directory(spark):
    first_dir = OutputStore(spark).folder
    second_dir = OutputStore(spark).folder
    assert first_dir != second_dir and first_dir.startswith(
        storage.shared_folder(spark)
    )


def test_shared_directory_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(cluster_session)


def test_csv_input_with_swapped_columns_raises(spark, tmp_path):
    (tmp_path / "billing_periods.csv").write_text(
        "period_id,meter_id,last_day,first_day\n1,1,02/01/2026,01/01/2026\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        InputTables(spark, tmp_path).billing_periods.collect()
