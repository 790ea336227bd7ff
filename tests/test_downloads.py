"""Tests for download planning as of 10 May, when the portal has data for 1 to 8 May except the 7th."""

from datetime import date

import pytest

from meterflow.plans import downloads
from tests.building import (
    DEFAULT_LANDED_AT,
    make_export_file,
    format_export_name,
    make_meter,
    make_reading,
    write_tables,
)


def make_may_date(day: int) -> date:
    return date(2023, 5, day)


def write_download_tables(data_dir, downloaded_days: list[int], **extra_tables):
    portal_days = [
        {
            "meter_id": 1,
            "usage_day": make_may_date(day),
            "has_data": day not in (7, 9),
            "seen_at": DEFAULT_LANDED_AT,
        }
        for day in range(1, 10)
    ]
    files = [
        make_export_file("", name)
        for name in (
            "notes.txt",
            *(format_export_name(make_may_date(day)) for day in downloaded_days),
        )
    ]
    return write_tables(
        data_dir,
        meters=[make_meter()],
        portal_days=portal_days * 2,
        export_files=files,
        **extra_tables
    )


def collect_due_days(download_plan_df) -> dict[int, int]:
    return {row.visit_order: row.usage_day.day for row in download_plan_df.collect()}


@pytest.mark.parametrize(
    ("held", "options", "due"),
    [
        ([1, 2, 4], {}, {1: 8, 2: 6, 3: 5}),
        ([], {}, {1: 8, 2: 6, 3: 5, 4: 4, 5: 3, 6: 2, 7: 1}),
        ([], {"lookback_days": 3}, {1: 8, 2: 6}),
        ([1, 2, 4], {"stop_day": make_may_date(1)}, {1: 8, 2: 6, 3: 5, 5: 3}),
        ([8], {}, {}),
        ([11], {}, {}),
    ],
)
def test_plan_downloads_returns_due_days(spark, tmp_path, held, options, due):
    assert (
        collect_due_days(
            downloads.plan_downloads(
                spark,
                write_download_tables(tmp_path, held),
                as_of=make_may_date(10),
                **options
            )
        )
        == due
    )


def test_new_download_plan_overwrites_previous_plan(spark, tmp_path):
    for name, downloaded_days in (("before", []), ("after", [6])):
        downloads.plan_downloads(
            spark,
            write_download_tables(tmp_path / name, downloaded_days),
            as_of=make_may_date(10),
            output_dir=tmp_path / "out",
        )
    assert collect_due_days(
        spark.read.parquet(str(tmp_path / "out/downloads_due"))
    ) == {1: 8}


def test_backfill_treats_archived_files_as_downloaded(spark, tmp_path):
    data_dir = write_download_tables(
        tmp_path,
        [8],
        readings=[
            make_reading(
                1, None, None, source_file=format_export_name(make_may_date(5))
            )
        ],
    )
    assert collect_due_days(
        downloads.backfill_missing_days(
            spark, data_dir, as_of=make_may_date(10), stop_day=make_may_date(3)
        )
    ) == {2: 6, 4: 4, 5: 3}
