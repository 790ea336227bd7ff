"""Test the archive's data quality checks against hand-computed boundary cases."""

from datetime import UTC, date, datetime, timedelta

from meterflow.plans import quality, steps
from meterflow.streaming import area_load, download_delays, meter_health
from tests.building import (
    DAY,
    HOUR,
    DEFAULT_LANDED_AT,
    make_rate_card,
    make_export_file,
    format_export_name,
    make_hourly_timestamps,
    make_timestamp,
    make_meter,
    make_reading,
)

MONDAY, MAY = date(2023, 5, 8), date(2023, 5, 1)
START = make_timestamp(MONDAY)
SECOND = timedelta(seconds=1)


def hours_after_start(hours: float) -> datetime:
    return START + hours * HOUR


def make_portal_observation(
    usage_day: date, has_data: bool = True, seen_at: datetime = DEFAULT_LANDED_AT
) -> dict:
    return {
        "meter_id": 1,
        "usage_day": usage_day,
        "has_data": has_data,
        "seen_at": seen_at,
    }


def test_irregular_days_are_explained_only_by_dst_transitions(worked):
    dst_end = date(2024, 4, 7)
    dst_start = date(2024, 9, 29)
    irregular_timestamps = (
        make_hourly_timestamps(dst_end)
        + make_hourly_timestamps(dst_start)
        + make_hourly_timestamps(MONDAY)[1:]
    )
    offsetting_timestamps = (
        make_hourly_timestamps(dst_end)[1:]
        + make_hourly_timestamps(MONDAY)[1:]
        + [hours_after_start(5)]
    )
    readings = [make_reading(1, ts) for ts in irregular_timestamps] + [
        make_reading(2, ts) for ts in offsetting_timestamps
    ]
    assert worked(quality.irregular_days, readings=readings) == [
        (1, MONDAY, 23, 24, False),
        (1, dst_end, 25, 25, True),
        (1, dst_start, 23, 23, True),
    ]


def test_sorting_breaks_ties_by_file_line_and_usage(worked):
    later_ts = hours_after_start(1) + 0.9 * SECOND
    readings = [
        make_reading(1, later_ts),
        make_reading(1, START, 0, line_no=2),
        make_reading(1, START, 2),
        make_reading(1, START, 1),
        make_reading(1, START, 1),
        make_reading(1, START, 9, source_file="B.csv", line_no=7),
        make_reading(1, None),
    ]
    assert worked(quality.sort_readings, readings=readings) == [
        (1, 1, START, "B.csv", 7, 9, None),
        (1, 2, START, "a.csv", 1, 1, 0),
        (1, 3, START, "a.csv", 1, 1, 0),
        (1, 4, START, "a.csv", 1, 2, 0),
        (1, 5, START, "a.csv", 2, 0, 0),
        (1, 6, later_ts, "a.csv", 1, 1, 3600),
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates(worked):
    export_file = make_export_file(
        "note,usage,date\nhi,2 kWh,12:00AM 8th May 2023\nbad,x,y"
    )
    assert worked(
        steps.union_exports,
        readings=[make_reading(1, START)] * 2,
        export_files=[export_file],
    ) == [
        *[(1, "a.csv", 1, START, 1, DEFAULT_LANDED_AT, None, None)] * 2,
        (1, "export.csv", 1, START, 2, DEFAULT_LANDED_AT, None, "hi"),
    ]


def test_gap_runs_count_hours_available_on_portal_once(worked):
    readings = [
        make_reading(1, hours_after_start(hour)) for hour in (20, 22.5, 27, 28, 30.5)
    ]
    observations = [
        make_portal_observation(MONDAY),
        make_portal_observation(MONDAY),
        make_portal_observation(MONDAY + DAY, False),
    ]
    assert worked(quality.gap_runs, readings=readings, portal_days=observations) == [
        (1, hours_after_start(21), hours_after_start(26), 6, 3),
        (1, hours_after_start(29), hours_after_start(30), 2, 0),
    ]


def test_interpolates_only_gaps_up_to_six_hours(worked):
    readings = [
        make_reading(1, hours_after_start(0), 1),
        make_reading(1, hours_after_start(7), 10),
        make_reading(1, hours_after_start(7.5), 5),
        make_reading(1, hours_after_start(15), 0),
    ]
    assert worked(quality.fill_short_gaps, readings=readings) == [
        (1, hours_after_start(hour), 1 + 2 * hour, 6) for hour in range(1, 7)
    ]


def test_flatline_requires_24_consecutive_equal_hours(worked):
    runs_by_meter = {
        1: (range(24), 0.5),
        2: (range(23), 0.5),
        3: ([*range(12), *range(13, 30)], 0.5),
        4: (range(5, 30), 0),
    }
    readings = [
        make_reading(meter_id, hours_after_start(hour), kwh)
        for meter_id, (hours, kwh) in runs_by_meter.items()
        for hour in hours
    ]
    assert worked(quality.flatline_runs, readings=readings) == [
        (1, hours_after_start(0), hours_after_start(23), 24, 0.5, "stuck"),
        (4, hours_after_start(5), hours_after_start(29), 25, 0, "zero"),
    ]


def test_spike_requires_100_readings_and_usage_above_five_times_p99(worked):
    cases_by_meter = {1: (99, 10.002), 2: (99, 10), 3: (98, 500)}
    readings = [
        make_reading(meter_id, hours_after_start(hour), 2 if hour else max_kwh)
        for meter_id, (baseline_count, max_kwh) in cases_by_meter.items()
        for hour in range(baseline_count + 1)
    ]
    assert worked(quality.usage_spikes, readings=readings) == [
        (1, START, "a.csv", 1, 10.002, 2, 5.001)
    ]


def test_arrival_at_exactly_72_hours_is_not_late(worked):
    readings = [
        make_reading(1, START, landed_at=hours_after_start(delay_hours))
        for delay_hours in (-1, 10, 72, 72.25)
    ]
    readings += [make_reading(2, START, landed_at=START)]
    assert worked(
        quality.arrival_lateness, readings=readings, meters=[make_meter(area="north")]
    ) == [
        (None, MAY, 1, 0, 0, 0, 0),
        ("north", MAY, 4, 1, 10, 72.25, 72.25),
    ]


def test_unpriced_usage_reports_first_matching_reason(worked):
    meters = [
        make_meter(1),
        make_meter(3, None),
        make_meter(4, "Distinct"),
        make_meter(5, "twice"),
        make_meter(6, "gappy"),
    ]
    rate_cards = [
        make_rate_card(),
        make_rate_card("twice"),
        make_rate_card("twice"),
        make_rate_card("gappy", night=None),
    ]
    readings = [
        make_reading(meter_id, hours_after_start(hour), 1.5)
        for meter_id in range(1, 7)
        for hour in (0, 3)
    ]
    expected_reasons = [
        (2, None, "unregistered"),
        (3, None, "no_plan"),
        (4, "Distinct", "unknown_plan"),
    ]
    expected_reasons += [(5, "twice", "unusable_card"), (6, "gappy", "unusable_card")]
    assert worked(
        quality.unpriced_usage, readings=readings, meters=meters, tariffs=rate_cards
    ) == [
        (*reason, 2, 3, hours_after_start(0), hours_after_start(3))
        for reason in expected_reasons
    ]


def test_duplicate_overcharge_counts_all_but_latest_reading_per_hour(worked):
    readings = [
        make_reading(1, hours_after_start(7), 5),
        make_reading(1, hours_after_start(7), 5),
        make_reading(1, hours_after_start(7), 2, DEFAULT_LANDED_AT + DAY),
        make_reading(1, hours_after_start(30), 1),
    ]
    assert worked(quality.duplicate_overcharge, readings=readings) == [
        (1, MAY, 2, 10, 4, 3, 0.9)
    ]


def test_meter_is_flagged_silent_after_more_than_a_week_without_readings(worked):
    hours_by_meter = {1: (0, 0.5, 1, 4, 6), 2: (7,), 3: (175,)}
    readings = [
        make_reading(meter_id, hours_after_start(hour))
        for meter_id in hours_by_meter
        for hour in hours_by_meter[meter_id]
    ]
    assert worked(meter_health.stream_meter_health, readings=readings) == [
        (1, hours_after_start(0), hours_after_start(6), 4, 3, 2, 1, True),
        (2, hours_after_start(7), hours_after_start(7), 1, 0, 0, 0, False),
        (3, hours_after_start(175), hours_after_start(175), 1, 0, 0, 0, False),
    ]


def test_replayed_reading_counts_once_per_sliding_window(worked):
    readings = [
        make_reading(1, START, 1),
        make_reading(1, START, 1),
        make_reading(1, START, 1, line_no=2),
        make_reading(1, hours_after_start(2.5), 4),
    ]
    assert worked(area_load.stream_area_load, readings=readings) == [
        (None, hours_after_start(-2), hours_after_start(1), 2, 2, 1),
        (None, hours_after_start(-1), hours_after_start(2), 2, 2, 1),
        (None, hours_after_start(0), hours_after_start(3), 3, 6, 4),
        (None, hours_after_start(1), hours_after_start(4), 1, 4, 4),
        (None, hours_after_start(2), hours_after_start(5), 1, 4, 4),
    ]


def test_download_is_flagged_slow_when_delay_exceeds_48_hours(worked):
    available_at = datetime(2023, 6, 1, tzinfo=UTC)
    days = [MONDAY + day_offset * DAY for day_offset in range(4)]
    observations = [
        make_portal_observation(day, day != days[3], available_at) for day in days
    ] + [make_portal_observation(MONDAY, seen_at=available_at + DAY)]
    arrival_times = [
        available_at + delay_hours * HOUR for delay_hours in (48, 48.5, -2, 1)
    ]
    export_files = [
        make_export_file("", format_export_name(day), landed_at=landed_at)
        for day, landed_at in zip(days, arrival_times)
    ]
    assert worked(
        download_delays.stream_download_delays,
        portal_days=observations,
        export_files=export_files,
    ) == [
        (1, days[0], available_at, arrival_times[0], 48, False),
        (1, days[1], available_at, arrival_times[1], 48.5, True),
        (1, days[2], available_at, arrival_times[2], -2, False),
    ]
