"""Test that task count, not task size, grows with the input and that jobs avoid unnecessary shuffles."""

import gzip
import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from meterflow import settings, storage
from meterflow.operators import joins
from meterflow.plans import (
    billing,
    compiling,
    ingest,
    maintenance,
    quality,
    steps,
    totals,
)
from meterflow.sources.outputs import OutputStore
from meterflow.streaming import area_load
from tests.building import (
    HOUR,
    make_rate_card,
    make_daily_export,
    make_hourly_timestamps,
    make_timestamp,
    make_meter,
    make_period,
    make_reading,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.test_hot_keys import capture_job_plans

DAY = date(2023, 5, 8)
METER_IDS = range(1, 21)
LINE_JOBS = [
    ingest.export_file_audit,
    steps.union_exports,
    steps.localize_readings,
    compiling.compile_daily_csv,
]


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a Spark session that targets 24 rows (one meter-day) per task."""
    session = spark.newSession()
    session.conf.set(settings.TASK_ROWS_KEY, "24")
    return session


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        readings=[
            make_reading(meter_id, ts)
            for meter_id in METER_IDS
            for ts in make_hourly_timestamps(DAY)
        ],
        appliance_readings=[
            {
                "meter_id": meter_id,
                "ts": make_timestamp(DAY),
                "appliance": "heating",
                "usage_kwh": Decimal("0.500"),
            }
            for meter_id in METER_IDS
        ],
        export_files=[
            make_daily_export(DAY, meter_id=meter_id) for meter_id in METER_IDS
        ],
        billing_periods=[
            make_period(meter_id, "08/05/2023", "08/05/2023", meter_id)
            for meter_id in METER_IDS
        ],
        meters=[make_meter(meter_id) for meter_id in METER_IDS],
        tariffs=[make_rate_card()],
    )


def get_fixed_partition_counts(plans: list[str], first_key: str) -> set[int]:
    """Return the partition counts of shuffles with leading key `first_key` that AQE cannot coalesce."""
    partition_counts = re.findall(
        rf"partitioning\({first_key}#.*, (\d+)\), REPARTITION_BY_NUM", "".join(plans)
    )
    return set(map(int, partition_counts))


@pytest.fixture(scope="module")
def few_repeats_dir(tmp_path_factory):
    """Write a year of data for one meter with three duplicate hours, one off-hour reading and one re-exported day."""
    timestamps = make_hourly_timestamps(DAY, 365)
    readings = [make_reading(1, ts) for ts in timestamps] + [
        make_reading(1, ts, 2) for ts in (*timestamps[30:33], timestamps[30] + HOUR / 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("repeats"),
        readings=readings,
        export_files=[make_daily_export(DAY)],
    )


@pytest.fixture
def shuffled_rows(monkeypatch) -> list[int]:
    """Record the input row count of each salted (shuffled) lookup join."""
    row_counts, original_join = [], joins._join

    def spy_join(df, lookup_df, join_keys, *args):
        if "_salt" in join_keys:
            row_counts.append(df.count())
        return original_join(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(joins, "_join", spy_join)
    return row_counts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(strained_spark, how):
    df = strained_spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id % 2 AS v"
    )
    lookup_df = strained_spark.range(0, 3000, 7).selectExpr(
        "int(nullif(id, 0)) AS k", "-id AS found"
    )
    assert_same_rows(
        joins.join_lookup(df, lookup_df, ["k"], how, sparse_by=["k"]),
        df.join(lookup_df, "k", how),
    )


@pytest.mark.parametrize("job", LINE_JOBS)
def test_export_parsing_partitions_scale_with_line_count(small_tasks, fleet_dir, job):
    assert len(METER_IDS) in get_fixed_partition_counts(
        capture_job_plans(lambda: job(small_tasks, fleet_dir)), "meter_id"
    )


@pytest.mark.parametrize(
    "job", [maintenance.compact_readings, maintenance.upsert_revised_readings]
)
def test_archive_date_shuffle_partitions_scale_with_row_count(
    small_tasks, fleet_dir, job
):
    assert get_fixed_partition_counts(
        capture_job_plans(lambda: job(small_tasks, fleet_dir)), "local_date"
    ) == {4}


def test_append_batch_avoids_partition_by_sort(spark, tmp_path, monkeypatch):
    partition_cols = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *cols):
        partition_cols.extend(cols)
        return original_partition_by(writer, *cols)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    store = OutputStore(spark, tmp_path)
    for batch_id, num_rows in ((0, 1), (1, 2), (1, 2), (2, 0)):
        store.append_batch("log", spark.range(num_rows), batch_id)
    assert sorted(store.read("log", "batch_id int, id bigint").collect()) == [
        (0, 0),
        (1, 0),
        (1, 1),
    ]
    assert partition_cols == []


def test_replay_deduplication_uses_single_shuffle_with_bounded_partitions(
    small_tasks, fleet_dir
):
    plan, *_ = capture_job_plans(
        lambda: area_load.stream_area_load(small_tasks, fleet_dir)
    )
    assert get_fixed_partition_counts([plan], "landed_at") == {4}
    assert (
        plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]
    )


def test_itemized_bill_partitions_scale_with_hour_count(small_tasks, fleet_dir):
    plans = capture_job_plans(
        lambda: billing.itemized_bill_hours(small_tasks, fleet_dir)
    )
    assert get_fixed_partition_counts(plans, "period_id") == {len(METER_IDS)}


@pytest.mark.parametrize("shortest_run", [0, 1, 2, 5])
def test_short_flatline_runs_are_filtered_before_aggregation(
    spark, tmp_path, shortest_run
):
    run_lengths = [1, 2, 4, 5, 6, 7, 12]
    usage_values = [
        run_index % 2
        for run_index, length in enumerate(run_lengths)
        for _ in range(length)
    ]
    data_dir = write_tables(
        tmp_path,
        readings=[
            make_reading(1, ts, kwh)
            for ts, kwh in zip(make_hourly_timestamps(DAY, 2), usage_values)
        ],
    )
    runs_df = quality.flatline_runs(spark, data_dir, shortest_run=shortest_run)
    assert (
        "Filter"
        in capture_job_plans(lambda: runs_df)[0]
        .partition("Window")[0]
        .rpartition("HashAggregate")[2]
    )
    assert sorted(row.run_hours for row in runs_df.collect()) == [
        length for length in run_lengths if length >= shortest_run
    ]


@pytest.mark.parametrize(("plain_rows", "suffix"), [(71, ".gz"), (72, ".csv")])
def test_issues_csv_is_compressed_above_row_threshold(
    spark, tmp_path, plain_rows, suffix
):
    export_files = [
        make_daily_export(DAY),
        make_daily_export(DAY) | {"source_file": "again.csv"},
        make_daily_export(date(2023, 5, 10)),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        export_files=export_files,
        meters=[make_meter()],
        tariffs=[make_rate_card()],
    )
    session = spark.newSession()
    session.conf.set(settings.PLAIN_CSV_ROWS_KEY, str(plain_rows))
    compiling.compile_exports(session, data_dir, output_dir=tmp_path / "out")
    issues_dir = tmp_path / "out/audit/series_issues"
    assert {part_file.suffix for part_file in issues_dir.glob("part-*")} == {suffix}
    issue_counts_df = (
        spark.read.csv(str(issues_dir), header=True).groupBy("issue").count()
    )
    assert dict(issue_counts_df.collect()) == {"duplicate": 48, "missing": 24}


def test_hourly_series_is_staged_as_zstd_parquet_before_sorting(
    spark, fleet_dir, tmp_path, monkeypatch
):
    storage.shared_folder(spark)
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    assert compiling.compile_hourly_csv(spark, fleet_dir).count() == 24 * len(METER_IDS)
    staged_files = [
        part_file
        for part_file in tmp_path.glob("meterflow-rows-*/part-*")
        if "rate" in pq.read_schema(part_file).names
    ]
    assert staged_files and all(
        part_file.name.endswith(".zstd.parquet") for part_file in staged_files
    )


@pytest.mark.parametrize("job", [compiling.compile_daily_csv, totals.daily_totals])
def test_daily_aggregation_partitions_scale_with_reading_count(
    small_tasks, fleet_dir, job
):
    assert 4 in get_fixed_partition_counts(
        capture_job_plans(lambda: job(small_tasks, fleet_dir)), "meter_id"
    )
