"""Tests for parsing and ingesting export files. The malformed files and lines are synthetic."""

import csv
import io
import json
from datetime import UTC, date, datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from meterflow.functions import text
from meterflow.operators import exports
from meterflow.operators.downloads import build_export_manifest
from meterflow.plans import downloads, ingest
from meterflow.sources.tables import SCHEMAS, InputTables
from tests.building import (
    make_daily_export,
    make_export_file,
    format_export_name,
    make_hourly_timestamps,
    format_time_label,
    collect_rows,
    write_export_folders,
    write_tables,
)
from tests.comparing import assert_same_rows

MONDAY = date(2023, 5, 8)


def apply_parser(spark, parser, inputs) -> dict:
    return dict(
        spark.createDataFrame([(t,) for t in inputs], "t string")
        .select("t", parser(col("t")))
        .collect()
    )


def create_export_files_df(spark, *files: dict):
    return spark.createDataFrame(list(files), SCHEMAS["export_files"])


def test_parse_time_label(spark):
    valid_labels = {
        "12:00AM 6th May 2023": datetime(2023, 5, 6),
        "12:00PM 22nd March 2024": datetime(2024, 3, 22, 12),
        "01:00pm 21st August 2023": datetime(2023, 8, 21, 13),
        "11:59PM 3RD JUNE 2023": datetime(2023, 6, 3, 23, 59),
        "9:30AM 09 september 2023": datetime(2023, 9, 9, 9, 30),
        "1:00AM 29th February 2024": datetime(2024, 2, 29, 1),
        "2:30AM 9st March 2025": datetime(2025, 3, 9, 2, 30),
    }
    invalid_labels = (
        None,
        "",
        "junk",
        "1:00AM 31st February 2024",
        "13:00PM 1st May 2023",
        "0:00AM 1st May 2023",
        "1:0AM 1st May 2023",
        "1:00 AM 1st May 2023",
        "1:00AM 1st Aug 2023",
        "1:00AM 1st May 23",
        "1:00AM 1st May 0000",
        "1:00AM 1st May 2023\n",
        "1:00AM 1st May 2023",
        " 1:00AM 1st May 2023",
        "1:00AM 1stth May 2023",
    )
    assert apply_parser(
        spark, text.parse_time_label, [*valid_labels, *invalid_labels]
    ) == valid_labels | dict.fromkeys(invalid_labels)


def test_parse_usage_kwh(spark):
    valid_inputs = {
        "0.42 kWh": "0.42",
        "-0.50 kWh": "-0.5",
        "12 kWh": "12",
        " +1.5  kWh": "1.5",
        "1.36kWh": "1.3",
        "640 Wh": "64",
        "0.0005 kWh": "0.001",
        "-0.0005 kWh": "-0.001",
        "0.00049 kWh": "0",
        "99999999.9995 kWh": "100000000",
    }
    invalid_inputs = (
        None,
        "",
        "kWh",
        " kWh",
        "n/a kWh",
        "NaN kWh",
        "1e3 kWh",
        ".5 kWh",
        "5. kWh",
        "−1 kWh",
        "123456789 kWh",
        "\t1 kWh",
    )
    expected = {
        key: Decimal(value) for key, value in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert apply_parser(spark, text.usage_kwh, expected) == expected


def test_manifest_parses_date_from_file_name(spark):
    name = format_export_name(MONDAY)
    valid_names = (
        name,
        name.replace("_", " "),
        f"unit 7 {name}",
        " to 11_59PM 08 MAY 2023.csv",
    )
    invalid_names = (
        "notes.txt",
        f"{name}.tmp",
        f"{name}\n",
        name.replace(".", "(1)."),
        name.upper(),
        name.replace("8th May", "31st June"),
    )
    manifest_df = build_export_manifest(
        create_export_files_df(
            spark,
            *(make_export_file("", name) for name in (*valid_names, *invalid_names)),
        )
    )
    assert dict(
        manifest_df.select("source_file", "held_day").collect()
    ) == dict.fromkeys(valid_names, MONDAY)


FIELD_STRATEGY = st.text(
    st.characters(codec="utf-8", exclude_characters="\r\n") | st.sampled_from(',"\\ '),
    max_size=6,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    header=st.permutations(["date", "usage", "note", "read_type"]),
    records=st.lists(
        st.lists(FIELD_STRATEGY, min_size=1, max_size=6), min_size=20, max_size=60
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ending=st.sampled_from(["\n", "\r\n"]),
)
def test_scan_rows_round_trips_csv_writer_output(
    spark, header, records, quoting, ending
):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=ending).writerows(
        [header, *records]
    )
    scanned_df = exports.scan_rows(
        create_export_files_df(spark, make_export_file(buffer.getvalue()))
    ).orderBy("line_no")
    expected = [
        tuple(
            dict(zip(header, record)).get(name) or None
            for name in ("date", "usage", "read_type", "note")
        )
        for record in records
    ]
    assert (
        scanned_df.select("date_text", "usage_text", "read_type", "note").collect()
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    note = 'a "b", ' * 30_000
    file = make_export_file('date,usage,note\nx,y,"{}"'.format(note.replace('"', '""')))
    assert exports.scan_rows(create_export_files_df(spark, file)).first().note == note


def test_extra_columns_are_passed_through(spark):
    file = make_export_file("volts,date,phase,usage,tariff\n230,d,L1,u,\n")
    row = exports.scan_rows(
        create_export_files_df(spark, file), extra_columns=["volts", "note"]
    ).first()
    assert (row.date_text, row.usage_text, row.volts, row.note) == (
        "d",
        "u",
        "230",
        None,
    )
    assert json.loads(row.other_fields) == {"phase": "L1", "tariff": None}


@pytest.mark.parametrize(
    "zone",
    ["Pacific/Auckland", "America/New_York", "America/St_Johns", "America/Havana"],
)
def test_full_year_of_time_labels_round_trips_to_timestamps(spark, zone):
    timestamps = make_hourly_timestamps(date(2024, 1, 1), 366, ZoneInfo(zone))
    file = make_export_file(
        "\n".join(
            [
                "date,usage",
                *(
                    f"{format_time_label(ts, ZoneInfo(zone))},1 kWh"
                    for ts in timestamps
                ),
            ]
        )
    )
    rows = collect_rows(
        exports.normalize(exports.scan_rows(create_export_files_df(spark, file)), zone),
        "line_no",
    )
    assert [row["ts"] for row in rows] == timestamps


def test_normalize_handles_ambiguous_and_skipped_dst_times(spark):
    ambiguous_label = "2:00AM 7th April 2024"
    skipped_label = "2:00AM 29th September 2024"
    files_df = create_export_files_df(
        spark,
        make_export_file(
            f"date,usage\n{ambiguous_label},n/a\n02:00am 7 april 2024,1 kWh", "a"
        ),
        make_export_file(
            f"date,usage\n{ambiguous_label},n/a\n{skipped_label},n/a\njunk,n/a", "b"
        ),
        make_export_file("date,usage\n" + f"{ambiguous_label},1 kWh\n" * 3, "c"),
    )
    rows = collect_rows(
        exports.normalize(exports.scan_rows(files_df)), "source_file", "line_no"
    )
    assert [(row["ts"], row["reject_reason"]) for row in rows] == [
        (datetime(2024, 4, 6, 13, tzinfo=UTC), "bad_usage"),
        (datetime(2024, 4, 6, 14, tzinfo=UTC), None),
        (None, "ambiguous_time"),
        (None, "skipped_time"),
        (None, "bad_date"),
        *[(None, "ambiguous_time")] * 3,
    ]


def test_ingest_partitions_readings_by_date_and_quarantines_invalid_input(
    spark, tmp_path
):
    files = [
        make_daily_export(MONDAY),
        make_export_file("date,usage\njunk,1 kWh"),
        make_export_file("<html>", "page"),
        make_export_file(None, "nil"),
    ]
    ingest.normalize_exports(
        spark, write_tables(tmp_path, export_files=files), output_dir=tmp_path / "out"
    )

    def read_output(name: str, *columns: str) -> list:
        return sorted(
            spark.read.parquet(str(tmp_path / "out" / name)).select(*columns).collect()
        )

    assert read_output("loaded_readings/local_date=2023-05-08", "line_no") == [
        (line_no,) for line_no in range(1, 25)
    ]
    assert read_output(
        "quarantine/rows", "date_text", "usage_text", "reject_reason"
    ) == [("junk", "1 kWh", "bad_date")]
    assert read_output("quarantine/files", "source_file", "reject_reason") == [
        ("nil", "empty_file"),
        ("page", "bad_header"),
    ]


@pytest.mark.parametrize(
    ("content", "reason"),
    [("date,usage\njunk,1 kWh", "bad_date"), ("date;usage", "bad_header")],
)
def test_strict_mode_raises_before_writing_readings(spark, tmp_path, content, reason):
    data_dir = write_tables(
        tmp_path, export_files=[make_daily_export(MONDAY), make_export_file(content)]
    )
    with pytest.raises(ingest.InvalidExportError, match=reason):
        ingest.normalize_exports(
            spark, data_dir, output_dir=tmp_path / "out", strict=True
        )
    assert not (tmp_path / "out" / "loaded_readings").exists()


def test_strict_mode_accepts_valid_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, export_files=[make_daily_export(MONDAY)])
    assert ingest.normalize_exports(spark, data_dir, strict=True).count() == 24


@pytest.mark.parametrize("job", [ingest.scan_export_rows, downloads.export_manifest])
def test_directory_source_matches_table_source(spark, small_dir, tmp_path, job):
    exports_dir = write_export_folders(
        tmp_path / "my exports",
        collect_rows(InputTables(spark, small_dir).export_files),
    )
    assert_same_rows(
        job(spark, tmp_path, exports_dir=exports_dir), job(spark, small_dir)
    )


def test_directory_source_preserves_special_characters_in_names_and_empty_files(
    spark, tmp_path
):
    files = [
        make_export_file("", format_export_name(MONDAY), -3),
        make_export_file("date,usage\njunk,junk", "résumé 9%+.csv", 2**40),
    ]
    audit_df = ingest.export_file_audit(
        spark, tmp_path, exports_dir=write_export_folders(tmp_path / "exports", files)
    )
    assert sorted(audit_df.select("meter_id", "source_file", "held_day").collect()) == [
        (-3, format_export_name(MONDAY), MONDAY),
        (2**40, "résumé 9%+.csv", None),
    ]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert ingest.scan_export_rows(spark, tmp_path, exports_dir=tmp_path).count() == 0
    assert downloads.export_manifest(spark, tmp_path, exports_dir=tmp_path).count() == 0
