"""Test that upserting exports into the archive keeps the number of rows per task small."""

from datetime import date

import pytest

from meterflow import settings
from meterflow.plans import maintenance, maintenance_sql
from meterflow.sources.outputs import OutputStore
from tests.building import (
    DAY,
    make_daily_export,
    make_export_file,
    make_hourly_timestamps,
    make_timestamp,
    make_reading,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tests.test_hot_keys import capture_job_plans
from tests.test_task_sizes import get_fixed_partition_counts

FIRST_DAY = date(2023, 5, 8)
NUM_DAYS = 40


@pytest.fixture(scope="module")
def many_days_dir(tmp_path_factory):
    """Write overlapping synthetic readings and exports, including duplicates, null values and empty files."""
    edge_case_readings = [
        make_reading(1, None),
        make_reading(1, make_timestamp(FIRST_DAY), None),
        *[make_reading(1, make_timestamp(FIRST_DAY, 5))] * 200,
    ]
    export_files = [
        make_daily_export(FIRST_DAY - day_offset * DAY, kwh="2.00")
        for day_offset in range(NUM_DAYS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("days"),
        readings=[
            make_reading(1, ts) for ts in make_hourly_timestamps(FIRST_DAY, NUM_DAYS)
        ]
        + edge_case_readings,
        export_files=[
            *export_files,
            export_files[0],
            make_export_file(None, "null.csv"),
            make_export_file("", "empty.csv"),
        ],
    )


def test_archive_and_exports_are_repartitioned_to_few_days_per_task(
    spark, many_days_dir
):
    session = spark.newSession()
    session.conf.set(settings.TASK_ROWS_KEY, "100")
    plans = capture_job_plans(
        lambda: maintenance.upsert_revised_readings(session, many_days_dir)
    )
    layer_plans = [plan for plan in plans if "partitioning(local_date#" in plan]
    assert [
        get_fixed_partition_counts([plan], "local_date") for plan in layer_plans
    ] == [{NUM_DAYS // 4}] * 2


def test_layer_writes_use_concurrent_writers_and_preserve_edge_case_rows(
    spark, many_days_dir, tmp_path, monkeypatch
):
    writer_limits = []
    original_write = OutputStore.write
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"

    def spy_write(store, name, df, *partition_by):
        if partition_by:
            writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(store, name, df, *partition_by)

    monkeypatch.setattr(OutputStore, "write", spy_write)
    original_conf = spark.conf.getAll
    effects_df = maintenance.upsert_revised_readings(
        spark, many_days_dir, output_dir=tmp_path
    )
    assert len(writer_limits) == 2 and min(writer_limits) > 1
    assert spark.conf.getAll == original_conf
    assert_matches_sql(effects_df, maintenance_sql.REVISION_EFFECTS_SQL, many_days_dir)
    stored_df = maintenance.revised_readings_table(OutputStore(spark, tmp_path)).read()
    assert_matches_sql(stored_df, maintenance_sql.REVISED_READINGS_SQL, many_days_dir)


@pytest.mark.parametrize(
    ("rows", "partitions", "tasks"),
    [
        (0, 0, 2),
        (5_000_000, 3650, 20),
        (100_000_000, 400, 100),
        (10_000_000_000, 400, 8000),
    ],
)
def test_write_task_count_scales_with_rows_and_partitions(
    spark, rows, partitions, tasks
):
    assert settings.estimate_write_tasks(spark, rows, partitions) == tasks
