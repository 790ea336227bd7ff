"""Tests that compiling exports avoids redundant scans of the staged rows."""

from datetime import date

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from meterflow.plans import compiling, compiling_sql
from tests.building import (
    make_rate_card,
    make_daily_export,
    make_export_file,
    make_meter,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tests.test_hot_keys import capture_job_plans


@pytest.fixture(scope="module")
def mixed_dir(tmp_path_factory):
    # The malformed files are synthetic test data.
    malformed_files = {
        "null.csv": None,
        "empty.csv": "",
        "page.csv": "<html>",
        "header.csv": "date,usage\n",
        "rows.csv": "date,usage\n,1.00 kWh\n1:00AM 9th May 2023,\n2:00AM 24th September 2023,1.00 kWh\n",
    }
    valid_file = make_daily_export(date(2023, 5, 8))
    files = [
        valid_file,
        valid_file | {"source_file": "again.csv"},
        *(make_export_file(text, name) for name, text in malformed_files.items()),
    ]
    return write_tables(
        tmp_path_factory.mktemp("mixed"),
        export_files=files,
        meters=[make_meter()],
        tariffs=[make_rate_card()],
    )


def test_quarantine_write_prunes_accepted_partitions(spark, mixed_dir, tmp_path):
    plans = capture_job_plans(
        lambda: compiling.compile_hourly_csv(spark, mixed_dir, output_dir=tmp_path)
    )
    assert (
        sum("PartitionFilters: [isnotnull(reject_reason" in plan for plan in plans) == 2
    )
    rejected_files_df = spark.read.parquet(str(tmp_path / "quarantine/files")).select(
        "source_file", "csv_text", "reject_reason"
    )
    assert sorted(rejected_files_df.collect()) == [
        ("empty.csv", "", "empty_file"),
        ("null.csv", None, "empty_file"),
        ("page.csv", "<html>", "bad_header"),
    ]
    rejected_rows_df = spark.read.parquet(str(tmp_path / "quarantine/rows")).select(
        "line_no", "reject_reason"
    )
    assert sorted(rejected_rows_df.collect()) == [
        (1, "bad_date"),
        (2, "bad_usage"),
        (3, "skipped_time"),
    ]


@pytest.mark.parametrize("tables", ["mixed_dir", "empty_dir"])
def test_hourly_series_is_staged_without_separate_count(
    spark, request, monkeypatch, tables
):
    data_dir = request.getfixturevalue(tables)
    counted_columns = set()
    original_count = DataFrame.count

    def count_spy(df):
        counted_columns.update(df.columns)
        return original_count(df)

    monkeypatch.setattr(DataFrame, "count", count_spy)
    assert_matches_sql(
        compiling.compile_hourly_csv(spark, data_dir),
        compiling_sql.HOURLY_REPORT_SQL,
        data_dir,
    )
    assert "rate" not in counted_columns
