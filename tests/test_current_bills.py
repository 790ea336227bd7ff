"""Tests that current bills are computed from only the days they cover and the bounds of each meter's time spine."""

from datetime import date

import pytest

from meterflow.operators import billing, spine
from meterflow.sources.tables import InputTables
from meterflow.streaming import exports, results_sql
from tests.building import (
    make_rate_card,
    make_daily_export,
    make_hourly_timestamps,
    make_timestamp,
    make_meter,
    make_period,
    make_reading,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows

LONG_AGO = date(2026, 1, 5)
BILLED_DAY = date(2026, 7, 20)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    """Write input tables for six synthetic meters.

    The cases are a long history, a time spine offset by 30 minutes, only old readings,
    a single reading, no readings, and no billing period.
    """
    readings = [
        *(
            make_reading(1, ts)
            for ts in make_hourly_timestamps(LONG_AGO, 100)
            + make_hourly_timestamps(BILLED_DAY)[:3]
        ),
        *[
            make_reading(1, None),
            make_reading(1, make_timestamp(date(2025, 1, 1), 0, 30), None),
            make_reading(1, make_timestamp(LONG_AGO)),
        ]
        * 2,
        *(
            make_reading(2, ts)
            for ts in (
                make_timestamp(LONG_AGO, 0, 30),
                make_timestamp(BILLED_DAY),
                *[make_timestamp(BILLED_DAY, 3, 30)] * 2,
            )
        ),
        make_reading(2, make_timestamp(date(2026, 9, 1), 0, 10)),
        *(make_reading(3, ts) for ts in make_hourly_timestamps(LONG_AGO)),
        make_reading(4, make_timestamp(LONG_AGO)),
        *(make_reading(6, ts) for ts in make_hourly_timestamps(LONG_AGO)),
    ]
    first_days = {
        1: "20/07/2026",
        2: "01/07/2026",
        3: "21/07/2026",
        4: "01/01/2026",
        5: "10/07/2026",
    }
    periods = [
        make_period(meter_id, first_day, "31/07/2026", meter_id)
        for meter_id, first_day in first_days.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        readings=readings,
        export_files=[make_daily_export(BILLED_DAY)],
        billing_periods=[
            *periods,
            make_period(6, "15/07/2026", "22/07/2026"),
            make_period(7, None, "31/07/2026"),
        ],
        meters=[make_meter(meter_id) for meter_id in range(1, 7)],
        tariffs=[make_rate_card()],
    )


def test_duplicate_detection_skips_historical_days(spark, history_dir, monkeypatch):
    scanned_row_counts = []
    original_spine_faults = spine.spine_faults

    def spy_spine_faults(readings):
        scanned_row_counts.append(readings.count())
        return original_spine_faults(readings)

    monkeypatch.setattr(spine, "spine_faults", spy_spine_faults)
    assert_matches_sql(
        exports.update_current_bills(spark, history_dir),
        results_sql.BILLS_IN_PROGRESS_SQL,
        history_dir,
    )
    assert 0 < sum(scanned_row_counts) < 50


@pytest.mark.parametrize("listed_meters", [2, 100])
def test_usage_from_pruned_readings_matches_full_history(
    spark, history_dir, monkeypatch, listed_meters
):
    monkeypatch.setattr(billing, "_MOST_LISTED_METERS", listed_meters)
    tables = InputTables(spark, history_dir)
    null_meter_periods_df = tables.valid_periods.selectExpr(
        "-period_id", "NULL", "date '2026-07-22'", "last_date"
    )
    periods_df = tables.valid_periods.union(tables.valid_periods).union(
        null_meter_periods_df
    )
    pruned_df = billing.prune_readings_to_periods(tables.readings, periods_df)
    assert_same_rows(
        billing.aggregate_period_usage(pruned_df, periods_df),
        billing.aggregate_period_usage(tables.readings, periods_df),
    )
