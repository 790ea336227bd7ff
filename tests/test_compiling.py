"""End-to-end tests from exports to reports, with expected values hand-calculated from 1 kWh per hour."""

import csv
import json
from datetime import date

import pytest
from pytest import approx

from meterflow.plans import compiling
from meterflow.sources.outputs import OutputStore
from tests.building import (
    DAY,
    make_rate_card,
    make_daily_export,
    make_export_file,
    make_hourly_timestamps,
    make_timestamp,
    make_meter,
    collect_rows,
    write_tables,
)
from tests.stopping import inject_failure

MONDAY = date(2023, 5, 8)
SATURDAY = date(2023, 5, 6)
(
    WEEKDAY,
    WEEKEND,
    AUTUMN,
    SPRING,
    PATCHY,
    OFF_GRID,
    TWO_MONTHS,
    IDLE_MONTH,
    CURRENT,
    ANNOTATED,
    UNPRICED,
) = range(1, 12)


def read_csv(directory) -> list[dict]:
    rows = []
    for part_file in sorted(directory.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def filter_by_meter(rows: list[dict], meter_id: int) -> list[dict]:
    return [row for row in rows if row["meter_id"] == str(meter_id)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    monday_hours = make_hourly_timestamps(MONDAY)
    files = [
        make_daily_export(MONDAY, meter_id=WEEKDAY),
        make_daily_export(SATURDAY, meter_id=WEEKEND),
        make_daily_export(date(2024, 4, 7), meter_id=AUTUMN),
        make_daily_export(date(2024, 9, 29), meter_id=SPRING),
        make_daily_export(
            MONDAY,
            [monday_hours[18], *monday_hours[5:], *monday_hours[:3]],
            meter_id=PATCHY,
        ),
        make_daily_export(
            MONDAY, [*monday_hours, make_timestamp(MONDAY, 10, 30)], meter_id=OFF_GRID
        ),
        *(
            make_daily_export(date(2023, 5, day), meter_id=m)
            for day in (30, 31)
            for m in (TWO_MONTHS, IDLE_MONTH)
        ),
        make_daily_export(date(2023, 6, 3), meter_id=TWO_MONTHS),
        make_daily_export(date(2023, 6, 3), kwh="0.00", meter_id=IDLE_MONTH),
        *(
            make_daily_export(date(2026, 6, 30) + day * DAY, meter_id=CURRENT)
            for day in range(10)
        ),
        make_export_file(
            'note,usage,date,volts\n"a, ""b""", 1 kWh,1:00AM 8th May 2023,230',
            meter_id=ANNOTATED,
        ),
        make_daily_export(
            MONDAY, [monday_hours[0], monday_hours[2]], meter_id=UNPRICED
        ),
        # Synthetic HTML error page in place of a CSV export.
        make_export_file("<html>Session ended</html>", meter_id=WEEKDAY),
    ]
    meters = [make_meter(meter_id) for meter_id in range(1, UNPRICED)] + [
        make_meter(UNPRICED, "old")
    ]
    tariffs = [make_rate_card(), make_rate_card("old", night=None)]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        export_files=files,
        meters=meters,
        tariffs=tariffs,
    )


@pytest.fixture(scope="module")
def out(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("out")
    compiling.compile_exports(spark, data_dir, output_dir=output_dir)
    return output_dir


@pytest.mark.parametrize(
    ("meter_id", "expected"),
    [
        (WEEKDAY, (10, 0, 6, 8, 5.80, 2.40, 8.20)),
        (WEEKEND, (10, 14, 0, 0, 3.80, 2.40, 6.20)),
        (AUTUMN, (11, 14, 0, 0, 3.90, 2.40, 6.30)),
        (SPRING, (9, 14, 0, 0, 3.70, 2.40, 6.10)),
        (PATCHY, (8, 0, 7, 8, 6.00, 2.40, 8.40)),
        (OFF_GRID, (10, 0, 6, 8, 5.80, 2.304, 8.104)),
    ],
)
def test_daily_totals(out, meter_id, expected):
    (daily_row,) = filter_by_meter(read_csv(out / "daily"), meter_id)
    columns = (
        "night_kwh",
        "weekend_kwh",
        "peak_kwh",
        "off_peak_kwh",
        "usage_charge",
        "daily_charge",
        "total_charge",
    )
    assert [float(daily_row[name]) for name in columns] == approx(expected)


def test_hourly_series_is_sorted_and_includes_gaps_and_duplicates(out):
    hourly_rows = read_csv(out / "hourly")
    assert [
        len(filter_by_meter(hourly_rows, m))
        for m in (AUTUMN, SPRING, PATCHY, OFF_GRID, UNPRICED)
    ] == [25, 23, 25, 24, 0]
    assert hourly_rows == sorted(
        hourly_rows,
        key=lambda row: (int(row["meter_id"]), row["ts"], int(row["line_no"] or 0)),
    )
    gap_row = filter_by_meter(hourly_rows, PATCHY)[3]
    assert {name for name, value in gap_row.items() if value} == {
        "meter_id",
        "plan_id",
        "ts",
        "local_ts",
    }


def test_preserves_extra_columns_and_raw_text(out):
    (row,) = filter_by_meter(read_csv(out / "hourly"), ANNOTATED)
    assert (row["note"], row["usage_text"], json.loads(row["other_fields"])) == (
        'a, "b"',
        " 1 kWh",
        {"volts": "230"},
    )


def test_monthly_report(out):
    report = read_csv(out / "monthly")
    months = ["2023-05", "2023-06", "2024-04", "2024-09", "2026-06", "2026-07"]
    assert list(report[0]) == ["meter_id", "plan_id", "metric", *months, "avg"]

    def get_metric_values(meter_id: int, metric: str) -> list:
        (row,) = (
            row for row in filter_by_meter(report, meter_id) if row["metric"] == metric
        )
        return [
            float(row[name]) if row[name] else None
            for name in ("2023-05", "2023-06", "avg")
        ]

    assert get_metric_values(TWO_MONTHS, "days") == [2, 1, 1.5]
    assert get_metric_values(TWO_MONTHS, "total_charge") == approx([16.4, 6.2, 11.3])
    assert get_metric_values(TWO_MONTHS, "peak_perc") == [25, 0, 12.5]
    assert get_metric_values(IDLE_MONTH, "peak_perc") == [25, None, 25]


def test_hourly_daily_and_monthly_totals_match(out):
    hourly_total, daily_total = (
        sum(float(row["total_charge"] or 0) for row in read_csv(out / name))
        for name in ("hourly", "daily")
    )
    charge_rows = (
        row for row in read_csv(out / "monthly") if row["metric"] == "total_charge"
    )
    monthly_total = sum(
        float(value or 0)
        for row in charge_rows
        for name, value in row.items()
        if "-" in name
    )
    assert [hourly_total, monthly_total] == approx([daily_total, daily_total])


def test_audit_includes_unpriced_meters(out):
    issues = [
        (int(row["meter_id"]), row["issue"])
        for row in read_csv(out / "audit/series_issues")
    ]
    assert {issue: issues.count(issue) for issue in issues} == {
        (PATCHY, "missing"): 2,
        (PATCHY, "duplicate"): 2,
        (TWO_MONTHS, "missing"): 48,
        (IDLE_MONTH, "missing"): 48,
        (UNPRICED, "missing"): 1,
    }
    assert [
        (row["meter_id"], row["reason"])
        for row in read_csv(out / "audit/unpriced_meters")
    ] == [("11", "unusable_card")]
    assert [
        (row["plan_id"], row["reason"])
        for row in read_csv(out / "audit/rejected_cards")
    ] == [("old", "incomplete")]


def test_bill_estimates(out):
    estimates = {
        int(row["meter_id"]): row["estimated_bill"]
        for row in read_csv(out / "bill_estimates")
    }
    assert float(estimates.pop(CURRENT)) == approx(210.60)
    assert estimates == dict.fromkeys({*range(1, UNPRICED)} - {CURRENT}, "")


def test_rerun_after_failure_produces_same_outputs(spark, data_dir, out, tmp_path):
    with inject_failure(OutputStore, "publish_csv", lambda name, _: name == "monthly"):
        compiling.compile_exports(spark, data_dir, output_dir=tmp_path)
    assert json.loads((tmp_path / "status.json").read_text()) == {"complete": False}

    assert (
        len(
            collect_rows(
                compiling.compile_exports(spark, data_dir, output_dir=tmp_path)
            )
        )
        == UNPRICED - 1
    )
    assert json.loads((tmp_path / "status.json").read_text()) == {"complete": True}
    for name in ("hourly", "daily", "monthly"):
        assert read_csv(tmp_path / name) == read_csv(out / name)
