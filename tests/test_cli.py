from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from meterflow import cli
from tests.building import (
    DAY,
    DEFAULT_LANDED_AT,
    make_daily_export,
    make_meter,
    write_export_folders,
    write_tables,
)

HOUSEHOLD_EXAMPLE_DIR = Path(__file__).parents[1] / "examples" / "household"


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        ("plan_downloads data --stop-day 05/03/2023", "stop_day", date(2023, 3, 5)),
        ("plan_downloads data --as-of 2023-03-05", "as_of", date(2023, 3, 5)),
        ("plan_downloads data", "stop_day", None),
        (
            "refresh_daily_totals data --landed-before 2026-06-01T12:00",
            "landed_before",
            datetime(2026, 6, 1, 12, tzinfo=UTC),
        ),
        ("stream_budget_alerts data --thresholds 50 75", "thresholds", [50, 75]),
        ("load_shift_savings data --share 0.1", "share", Decimal("0.1")),
        ("detect_ev_charging data --no-retrain", "retrain", False),
    ],
)
def test_options_are_parsed_as_job_parameter_types(arguments, name, value):
    assert getattr(cli.build_parser().parse_args(arguments.split()), name) == value


def test_downloads_are_planned_up_to_today_in_meter_time_zone(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    today = datetime.now(ZoneInfo("Pacific/Kiritimati")).date()
    portal_days = [
        {
            "meter_id": 1,
            "usage_day": day,
            "has_data": True,
            "seen_at": DEFAULT_LANDED_AT,
        }
        for day in (today, today + 2 * DAY)
    ]
    data_dir = write_tables(
        tmp_path / "data", meters=[make_meter()], portal_days=portal_days
    )
    cli.main(
        [
            "plan_downloads",
            str(data_dir),
            "--zone=Pacific/Kiritimati",
            f"--save={tmp_path / 'due'}",
        ]
    )
    assert [
        row.usage_day for row in spark.read.parquet(str(tmp_path / "due")).collect()
    ] == [today]


def test_example_household_is_priced_from_exports_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    exports_dir = write_export_folders(
        tmp_path / "exports", [make_daily_export(date(2023, 5, 8))]
    )
    cli.main(
        [
            "compile_daily_csv",
            str(HOUSEHOLD_EXAMPLE_DIR),
            f"--exports-dir={exports_dir}",
            f"--save={tmp_path / 'days'}",
        ]
    )
    (daily_row,) = spark.read.parquet(str(tmp_path / "days")).collect()
    assert daily_row.total_charge == pytest.approx(
        1.337335 + 10 * 0.12788 + 14 * 0.26818
    )
