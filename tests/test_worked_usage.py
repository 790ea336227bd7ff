"""Test usage metrics against hand-computed expected values."""

from datetime import date
from decimal import Decimal

from meterflow.plans import fleet, usage
from tests.building import (
    DAY,
    HOUR,
    make_hourly_timestamps,
    make_timestamp,
    make_meter,
    make_reading,
)

MONDAY = date(2023, 5, 8)
MAY = date(2023, 5, 1)
JUNE = date(2023, 6, 1)
START = make_timestamp(MONDAY)


def test_load_profile_counts_both_2am_hours_at_dst_end(worked):
    dst_end = date(2024, 4, 7)
    first_2am, second_2am = make_hourly_timestamps(dst_end)[2:4]
    usage_records = [(first_2am, 1), (first_2am + HOUR / 2, 1), (second_2am, 3)]
    usage_records += [
        (make_timestamp(dst_end + 7 * DAY, 2), -1),
        (make_timestamp(dst_end + 14 * DAY, 2), 8),
    ]
    assert worked(
        usage.weekly_load_profile,
        readings=[make_reading(1, *record) for record in usage_records],
    ) == [(1, 6, 2, 4, 3, 2.5, 8)]


def test_monthly_peak_breaks_ties_by_earliest_hour(worked):
    usage_records = [(1, 3, 1), (1, 8, 2), (1, 8, 2), (1, 12, 4), (2, 3, -1)]
    assert worked(
        usage.monthly_peak_demand,
        readings=[
            make_reading(meter_id, make_timestamp(MONDAY, hour), kwh)
            for meter_id, hour, kwh in usage_records
        ],
    ) == [
        (1, MAY, 4, make_timestamp(MONDAY, 8), "peak", 3, 0.75),
        (2, MAY, -1, make_timestamp(MONDAY, 3), "night", -1, None),
    ]


def test_baseload_is_nearest_rank_p10_of_positive_hourly_usage(worked):
    usage_by_meter = {1: [0, -1, 1, *[11] * 9], 2: [1, 9, *[10] * 9]}
    readings = [
        make_reading(meter_id, START + hour * HOUR, kwh)
        for meter_id in usage_by_meter
        for hour, kwh in enumerate(usage_by_meter[meter_id])
    ]
    assert worked(usage.baseload_estimate, readings=readings) == [
        (1, MAY, 10, 100, 1, 10, 10),
        (2, MAY, 11, 100, 9, 91, 91),
    ]


def test_rolling_means_use_calendar_day_windows_and_skip_missing_days(worked):
    readings = [
        make_reading(1, make_timestamp(MONDAY + day_offset * DAY), kwh)
        for day_offset, kwh in ((0, 2), (6, 4), (7, 6), (28, 8))
    ]
    assert worked(usage.rolling_daily_usage, readings=readings) == [
        (1, MONDAY, 2, 2, 2, 1, 2),
        (1, MONDAY + 6 * DAY, 4, 3, 3, 2, 6),
        (1, MONDAY + 7 * DAY, 6, 5, 4, 3, 12),
        (1, MONDAY + 28 * DAY, 8, 8, 6, 3, 8),
    ]


def test_usage_change_is_null_when_comparison_month_is_missing(worked):
    july = date(2023, 7, 1)
    next_may = date(2024, 5, 1)
    readings = [
        make_reading(1, make_timestamp(day), kwh)
        for day, kwh in ((MAY, 2), (MONDAY, 6), (JUNE, 0), (july, 5), (next_may, 6))
    ]
    assert worked(usage.monthly_usage_change, readings=readings) == [
        (1, MAY, 2, 4, None, None, None, None),
        (1, JUNE, 1, 0, 4, None, 0, None),
        (1, july, 1, 5, 0, None, None, None),
        (1, next_may, 1, 6, None, 4, None, 1.5),
    ]


def test_weather_regression_requires_28_days(worked):
    days = [MAY + day_offset * DAY for day_offset in range(28)]
    weather = [
        {"area": "a", "weather_day": day, "mean_temp_c": Decimal(8 if i % 2 else 25)}
        for i, day in enumerate(days)
    ]
    daily_usage = [(day, (4, 8, 6, 10)[i % 4]) for i, day in enumerate(days)]
    readings = [
        make_reading(meter_id, make_timestamp(day), kwh)
        for meter_id in (1, 2)
        for day, kwh in daily_usage[meter_id - 1 :]
    ]
    meters = [make_meter(1, area="a"), make_meter(2, area="a")]
    result = worked(
        usage.weather_sensitivity,
        readings=readings,
        meters=meters,
        area_weather=weather,
    )
    assert result == [(1, 28, 5, 0.4, 0.8)]


def test_area_top_100_hours_break_ties_by_earliest_hour(worked):
    readings = [
        make_reading(1 + (hour >= 99) + (hour >= 100), START + hour * HOUR, 2)
        for hour in range(101)
    ]
    meters = [make_meter(meter_id, area="a") for meter_id in (1, 2, 3)]
    assert worked(fleet.area_peak_contribution, readings=readings, meters=meters) == [
        (1, "a", 99, 198, 200, 99),
        (2, "a", 1, 2, 200, 1),
    ]


def test_peers_with_equal_means_share_a_rank(worked):
    usage_records = [
        (1, MAY, 1),
        (1, MONDAY, 3),
        (2, MAY, 2),
        (3, MAY, 5),
        (4, MAY, 9),
        (5, MAY, 1),
    ]
    meters = [
        make_meter(meter_id, area="a", dwelling="flat" if meter_id < 5 else None)
        for meter_id in range(1, 6)
    ]
    result = worked(
        fleet.peer_benchmark,
        readings=[
            make_reading(meter_id, make_timestamp(day), kwh)
            for meter_id, day, kwh in usage_records
        ],
        meters=meters,
    )
    assert result == [
        (meter_id, MAY, "a", "flat", mean_kwh, 4, 3.5, rank)
        for meter_id, mean_kwh, rank in ((1, 2, 1), (2, 2, 1), (3, 5, 3), (4, 9, 4))
    ]
