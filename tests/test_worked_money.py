"""Test charge calculations against hand-computed expected values.

The default rate card charges $2.40 per day plus 10 (night), 20 (weekend), 30 (off-peak) or 40 (peak) cents per kWh,
with a 10% discount.
"""

from datetime import date

import pytest

from meterflow.operators.schedules import InvalidScheduleError
from meterflow.plans import billing, maintenance, savings, totals
from tests.building import (
    DAY,
    DEFAULT_LANDED_AT,
    make_rate_card,
    make_timestamp,
    make_meter,
    make_period,
    make_reading,
)

MONDAY = date(2023, 5, 8)
SUNDAY = date(2023, 5, 14)
MAY = date(2023, 5, 1)
JUNE = date(2023, 6, 1)
TUESDAY = MONDAY + DAY
WEDNESDAY = MONDAY + 2 * DAY


def make_plan_change(
    change_id: int, effective_day: date, plan_id: str | None, days_late: int = 0
) -> dict:
    recorded_at = DEFAULT_LANDED_AT + days_late * DAY
    return {
        "change_id": change_id,
        "meter_id": 1,
        "effective_day": effective_day,
        "plan_id": plan_id,
        "recorded_at": recorded_at,
    }


def make_day_night_rate_card(plan_id: str, night_rate: str, day_rate: str) -> dict:
    return make_rate_card(
        plan_id, "0", night_rate, day_rate, day_rate, day_rate, discount="0"
    )


def test_itemized_bill_carries_running_total_across_gap(worked):
    readings = [
        make_reading(1, make_timestamp(MONDAY, 6)),
        make_reading(1, make_timestamp(MONDAY, 8)),
        make_reading(1, make_timestamp(MONDAY, 8), 2),
    ]
    periods = [
        make_period(7, "08/05/2023", "09/05/2023"),
        make_period(8, "10/05/2023", "11/05/2023"),
    ]
    assert worked(
        billing.itemized_bill_hours, readings=readings, billing_periods=periods
    ) == [
        (7, 1, make_timestamp(MONDAY, 6), 1, 1, 0.9, 0.9),
        (7, 1, make_timestamp(MONDAY, 7), 0, None, None, 0.9),
        (7, 1, make_timestamp(MONDAY, 8), 2, 3, 2.8, 3.7),
    ]


def test_backtest_includes_only_fully_metered_periods(worked):
    readings = [
        make_reading(1, make_timestamp(day), kwh)
        for day, kwh in ((MONDAY, 6), (TUESDAY, 46), (WEDNESDAY, -4))
    ]
    periods = [
        make_period(end_day, "08/05/2023", f"{end_day:02d}/05/2023")
        for end_day in (9, 10, 11)
    ]
    assert worked(
        billing.projection_backtest, readings=readings, billing_periods=periods
    ) == [
        (1, 2, -32.5, 32.5, 40),
        (2, 1, 25, 25, 25),
    ]


def test_period_audit_compares_start_to_max_preceding_end_date(worked):
    day_ranges = [(1, 20), (5, 6), (21, 22), (24, 25), (24, 25), (9, 8)]
    periods = [
        make_period(period_id, f"{start_day:02d}/05/2023", f"{end_day:02d}/05/2023")
        for period_id, (start_day, end_day) in enumerate(day_ranges)
    ]
    result = worked(
        billing.billing_period_audit,
        billing_periods=[*periods, make_period(6, "1/05/2023", "02/05/2023")],
    )
    assert [row[4:] for row in result] == [
        (None, "ok"),
        (-16, "overlap"),
        (0, "ok"),
        (1, "hole"),
        (-2, "overlap"),
        (None, "reversed"),
        (None, "bad_date"),
    ]


def test_billing_period_bounds_are_inclusive(worked):
    readings = [
        make_reading(1, make_timestamp(MONDAY + day_offset * DAY, 23), 2)
        for day_offset in range(4)
    ]
    periods = [
        make_period(1, "08/05/2023", "09/05/2023"),
        make_period(2, "09/05/2023", "10/05/2023"),
    ]
    periods += [make_period(3, "12/05/2023", "11/05/2023")]
    assert worked(
        billing.unbilled_or_double_billed_days,
        readings=readings,
        billing_periods=periods,
    ) == [
        (1, TUESDAY, 2, 2),
        (1, MONDAY + 3 * DAY, 0, 2),
    ]


def test_rollup_counts_distinct_meters_across_months(worked):
    readings = [
        make_reading(1, make_timestamp(MONDAY, 7)),
        make_reading(1, make_timestamp(JUNE)),
        make_reading(2, make_timestamp(MONDAY), 6),
    ]
    assert worked(
        totals.portfolio_rollup,
        readings=readings,
        meters=[make_meter(1, account_id=5), make_meter(2)],
    ) == [
        ("account", None, None, None, 1, 1, 6, 0, 3, 2.7),
        ("account", 5, None, None, 1, 2, 2, 1, 5.3, 4.77),
        ("account_month", None, None, MAY, 1, 1, 6, 0, 3, 2.7),
        ("account_month", 5, None, MAY, 1, 1, 1, 1, 2.8, 2.52),
        ("account_month", 5, None, JUNE, 1, 1, 1, 0, 2.5, 2.25),
        ("plan_month", None, "distinct", MAY, 2, 2, 7, 1, 5.8, 5.22),
        ("plan_month", None, "distinct", JUNE, 1, 1, 1, 0, 2.5, 2.25),
        ("total", None, None, None, 2, 3, 8, 1, 8.3, 7.47),
    ]


def test_plan_applies_from_its_effective_date(worked):
    readings = [
        make_reading(1, make_timestamp(MONDAY + day_offset * DAY))
        for day_offset in range(4)
    ]
    changes = [
        make_plan_change(1, TUESDAY, "distinct"),
        make_plan_change(2, MONDAY + 3 * DAY, "unknown"),
    ]
    assert worked(
        totals.price_with_plan_history, readings=readings, plan_changes=changes
    ) == [
        (1, MAY, None, 1, 1, None, None),
        (1, MAY, "distinct", 2, 2, 5, 4.5),
        (1, MAY, "unknown", 1, 1, None, None),
    ]


def test_plan_history_resolves_corrections_retractions_and_ties(worked):
    changes = [
        make_plan_change(9, MAY, "wrong"),
        make_plan_change(1, MAY, "a", 1),
        make_plan_change(2, MONDAY, "b"),
        make_plan_change(3, MONDAY, None),
    ]
    changes += [make_plan_change(4, SUNDAY, "a"), make_plan_change(5, JUNE, "c")]
    assert worked(maintenance.merge_plan_history, plan_changes=changes) == [
        (1, MAY, JUNE - DAY, "a", 1),
        (1, JUNE, None, "c", 5),
    ]


def test_feed_in_is_not_netted_within_an_hour(worked):
    noon = make_timestamp(MONDAY, 12)
    readings = [
        make_reading(1, noon, 3),
        make_reading(1, noon, -2),
        make_reading(1, make_timestamp(SUNDAY, 12), -1),
        make_reading(1, make_timestamp(JUNE)),
    ]
    assert worked(totals.grid_feed_in, readings=readings) == [
        (1, MAY, 3, 0.9, 3, 0.8, 2)
    ]


def test_monthly_charge_change_is_decomposed_by_driver(worked):
    readings = [
        make_reading(1, make_timestamp(MONDAY), 10),
        make_reading(1, make_timestamp(JUNE), 20),
        make_reading(1, make_timestamp(JUNE + DAY, 7), 10),
    ]
    assert worked(totals.monthly_charge_breakdown, readings=readings) == [
        (1, 2023, 6, 7.4, 2.4, 1, 1, 3)
    ]


def test_load_shifting_can_change_cheapest_plan(worked):
    rate_cards = [
        make_day_night_rate_card("even", "30", "30"),
        make_day_night_rate_card("owl_b", "0", "35"),
        make_day_night_rate_card("owl_a", "0", "35"),
    ]
    readings = [
        make_reading(1, make_timestamp(MONDAY, 7), 10),
        make_reading(2, make_timestamp(MONDAY, 7), -10),
    ]
    meters = [make_meter(1, "owl_b"), make_meter(2, "even")]
    assert worked(
        savings.load_shift_savings, readings=readings, meters=meters, tariffs=rate_cards
    ) == [
        (1, "owl_b", 2, 3.5, 2.8, "owl_a", 2.8),
        (2, "even", 0, -3, -3, "owl_a", -3.5),
    ]


def test_shortlist_is_greedy_and_breaks_ties_by_plan_id(worked):
    rate_cards = [
        make_day_night_rate_card("even", "20", "20"),
        make_day_night_rate_card("owl", "10", "50"),
        make_day_night_rate_card("lark", "50", "10"),
        make_day_night_rate_card("dear", "90", "90"),
    ]
    readings = [
        make_reading(1, make_timestamp(MONDAY), 10),
        make_reading(2, make_timestamp(MONDAY, 12), 10),
    ]
    assert worked(savings.plan_shortlist, readings=readings, tariffs=rate_cards) == [
        (1, "even", 4, 2),
        (2, "lark", 3, 1),
        (3, "owl", 2, 1),
        (4, "dear", 2, 0),
    ]


def test_best_free_hour_breaks_cost_ties_by_earliest_hour(worked):
    usage_records = [
        (MONDAY, 7, 3),
        (MONDAY, 1, 1),
        (TUESDAY, 12, 4),
        (TUESDAY, 7, -9),
        (SUNDAY, 12, 10),
    ]
    readings = [
        make_reading(1, make_timestamp(day, hour), kwh)
        for day, hour, kwh in usage_records
    ]
    assert worked(savings.free_power_savings, readings=readings) == [
        (1, 4.5, 2, 7, 1.2, 2.4)
    ]


def test_hour_ending_labels_reclassify_only_first_hour_of_band(worked):
    readings = [
        make_reading(1, make_timestamp(MONDAY, hour), kwh)
        for hour, kwh in ((7, 1), (8, 2), (21, 4))
    ]
    assert worked(savings.hour_ending_impact, readings=readings) == [
        (1, MAY, 7, 5, 1.6, 2.5)
    ]


def test_pricing_uses_plan_specific_band_schedules(worked):
    plan_by_meter = {1: "night_1", 2: "timed_2", 3: "distinct"}
    usage_records = [(MONDAY, 22, 1), (MONDAY, 23, 2), (SUNDAY, 8, 4), (SUNDAY, 21, 8)]
    assert worked(
        totals.price_with_band_schedules,
        readings=[
            make_reading(meter_id, make_timestamp(day, hour), kwh)
            for meter_id in plan_by_meter
            for day, hour, kwh in usage_records
        ],
        meters=[make_meter(*meter_plan) for meter_plan in plan_by_meter.items()],
        tariffs=list(map(make_rate_card, plan_by_meter.values())),
    ) == [
        (1, MAY, "night_1", 2, 2, 12, 0, 1, 2.9, 1.9, 7.7),
        (2, MAY, "timed_2", 2, 11, 0, 4, 0, 2.7, 1.9, 7.5),
        (3, MAY, "distinct", 2, 11, 4, 0, 0, 1.9, 1.9, 6.7),
    ]


@pytest.mark.parametrize(
    ("day_rule", "complaint"),
    [
        ("peak,0,6,6,21", None),
        ("peak,0,6,7,21", "one band"),
        ("peak,0,6,5,21", "one band"),
        ("noon,0,6,6,21", "read"),
    ],
)
def test_schedule_csv_must_assign_exactly_one_band_per_hour(
    worked, tmp_path, day_rule, complaint
):
    schedules_csv = tmp_path / "hours.csv"
    header = "plan_id,band,first_weekday,last_weekday,first_hour,last_hour"
    schedules_csv.write_text(
        f"{header}\ndistinct,night,0,6,22,5\ndistinct,{day_rule}\n"
    )

    def run_pricing() -> list[tuple]:
        return worked(
            totals.price_with_band_schedules,
            {"schedules_csv": schedules_csv},
            readings=[make_reading(1, make_timestamp(SUNDAY, 6))],
        )

    if complaint:
        with pytest.raises(InvalidScheduleError, match=complaint):
            run_pricing()
    else:
        assert run_pricing() == [(1, MAY, "distinct", 1, 0, 0, 1, 0, 0.4, 0.1, 2.8)]
