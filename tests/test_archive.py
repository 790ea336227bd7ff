"""Tests for incremental export ingestion. The unusual file names, headers and corrupt files are synthetic."""

import os
from datetime import date

import pytest

from meterflow.functions import clock
from meterflow.operators import exports as export_rows
from meterflow.plans import downloads, ingest
from meterflow.sources import export_folders
from meterflow.sources.export_archive import ExportArchive
from meterflow.sources.outputs import OutputStore
from meterflow.streaming import download_delays, exports
from tests.building import (
    DAY,
    DEFAULT_LANDED_AT,
    make_rate_card,
    make_daily_export,
    make_export_file,
    make_hourly_timestamps,
    make_timestamp,
    make_meter,
    make_period,
    make_reading,
    write_export_folders,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.stopping import inject_failure

MONDAY = date(2023, 5, 8)
MIDNIGHT_LABEL = "12:00AM 8th May 2023"


def offers(*days: date) -> list[dict]:
    return [
        {
            "meter_id": 1,
            "usage_day": day,
            "has_data": True,
            "seen_at": DEFAULT_LANDED_AT,
        }
        for day in days
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest.scan_export_rows,
        downloads.export_manifest,
        exports.ingest_new_exports,
        download_delays.stream_download_delays,
    ],
)
def test_folder_source_matches_table_source_with_special_file_names(
    spark, tmp_path, job
):
    days = [MONDAY + offset * DAY for offset in range(4)]
    files = [make_daily_export(day) for day in days]
    files = [
        file | {"source_file": prefix + file["source_file"]}
        for file, prefix in zip(files, ("_", ".", "12:30 ", "[*]"))
    ]
    files += [
        make_export_file("", "empty.csv"),
        make_export_file("words", "notes 12:30.csv.gz"),
    ]
    data_dir = write_tables(
        tmp_path / "data", export_files=files, portal_days=offers(*days)
    )
    from_folders_df = job(
        spark,
        data_dir,
        exports_dir=write_export_folders(tmp_path / "my exports", files),
    )
    assert from_folders_df.count() >= 4
    assert_same_rows(from_folders_df, job(spark, data_dir))


def test_initially_empty_file_is_loaded_exactly_once_when_populated(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"
    file = make_daily_export(MONDAY)

    def run_ingestion(content: str) -> list:
        write_export_folders(exports_dir, [file | {"csv_text": content}])
        report_df = exports.ingest_new_exports(
            spark, tmp_path, exports_dir=exports_dir, output_dir=output_dir
        )
        return report_df.select("rows_loaded", "rows_rejected").collect()

    assert run_ingestion("") == [(0, 0)]
    with inject_failure(
        OutputStore, "append_batch", lambda name, *_: name == "ingested_files"
    ):
        run_ingestion(file["csv_text"])
    assert run_ingestion(file["csv_text"]) == [(24, 0)]
    assert run_ingestion(file["csv_text"] * 2) == [(24, 0)]
    assert spark.read.parquet(str(output_dir / "changed_files")).count() == 1
    assert "local_date=2023-05-08" in os.listdir(output_dir / "readings.parquet")


def test_unreadable_file_is_rejected_without_affecting_other_files(spark, tmp_path):
    exports_dir = str(write_export_folders(tmp_path, [make_daily_export(MONDAY)]))
    listing_df = export_folders.list_exports(spark, exports_dir)
    missing_file_df = listing_df.selectExpr(
        "meter_id", "folder", "'gone.csv' AS source_file", "landed_at", "size"
    )
    scanned_df = export_rows.scan_files(
        export_folders.read_exports(listing_df.union(missing_file_df), exports_dir)
    )
    assert export_rows.extract_records(scanned_df).count() == 24
    rejected_df = export_rows.get_rejected_files(scanned_df)
    assert rejected_df.select("source_file", "reject_reason").collect() == [
        ("gone.csv", "unreadable")
    ]


def test_archive_schema_adds_column_for_each_distinct_header_name(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"

    def archive_file(name: str, content: str) -> set:
        write_export_folders(exports_dir, [make_export_file(content, name)])
        fields_df = exports.archive_export_columns(
            spark, tmp_path, exports_dir=exports_dir, output_dir=output_dir
        )
        return set(
            fields_df.select("source_file", "column_name", "field_text").collect()
        )

    first_run = archive_file(
        "a", f"date,usage,note\n{MIDNIGHT_LABEL}, 1 kWh,hi\njunk,1 kWh,lost"
    )
    assert first_run == {("a", "usage", " 1 kWh"), ("a", "note", "hi")}
    headers = [
        "Note",
        "note ",
        "meter_id",
        "usage_text",
        "field_note",
        "a.`b`",
        "é",
        "è",
    ]
    second_run = archive_file(
        "b",
        f"{','.join(headers)},,usage,date\n0,1,2,3,4,5,6,7,unnamed,2 kWh,{MIDNIGHT_LABEL},surplus",
    )
    assert second_run == first_run | {("b", "usage", "2 kWh")} | {
        ("b", name, str(n)) for n, name in enumerate(headers)
    }

    archive = ExportArchive(OutputStore(spark, output_dir))
    archived_df = (
        archive.read()
        .orderBy("source_file")
        .select("meter_id", "field_note", archive.text_columns["Note"])
    )
    assert archived_df.collect() == [(1, "hi", None), (1, None, "0")]
    duplicates_df = spark.read.parquet(str(output_dir / "duplicated_hours"))
    assert sorted(row.usage_text for row in duplicates_df.collect()) == [
        " 1 kWh",
        "2 kWh",
    ]


def test_scheduled_runs_recompute_current_bill_from_readings_and_exports(
    spark, tmp_path
):
    tuesday = MONDAY + DAY
    wednesday = MONDAY + 2 * DAY
    data_dir = write_tables(
        tmp_path / "data",
        meters=[make_meter()],
        tariffs=[make_rate_card()],
        readings=[
            make_reading(1, ts)
            for ts in (*make_hourly_timestamps(MONDAY)[:22], make_timestamp(tuesday))
        ],
        billing_periods=[
            make_period(1, "08/05/2023", "17/05/2023"),
            make_period(2, "18/05/2023", "31/12/2999"),
        ],
        portal_days=offers(tuesday, wednesday),
    )

    def run_update(files: list[dict], as_of: date | None) -> list:
        exports_dir = write_export_folders(tmp_path, files)
        bills_df = exports.update_current_bills(
            spark,
            data_dir,
            exports_dir=exports_dir,
            output_dir=tmp_path / "out",
            as_of=as_of,
        )
        return bills_df.select(
            "period_id", "usage_kwh", "missing_hours", "duplicate_rows", "pending_days"
        ).collect()

    assert run_update([], wednesday) == [(1, 23, 2, 0, 2)]
    assert run_update([make_daily_export(tuesday)], wednesday) == [(1, 47, 2, 2, 1)]
    assert clock.get_local_today("UTC") > date(2023, 5, 18)
    assert run_update([], None) == [(2, 0, 0, 0, 0)]
