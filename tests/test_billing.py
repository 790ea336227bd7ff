"""Billing tests with hand-calculated expected values. Usage is 1 kWh per hour unless a test specifies otherwise."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from meterflow.operators import plan_choice
from meterflow.operators.billing import aggregate_period_usage
from meterflow.plans import billing, ingest, savings
from meterflow.sources.tables import InputTables
from tests.building import (
    HOUR,
    DEFAULT_LANDED_AT,
    make_rate_card,
    make_hourly_timestamps,
    make_timestamp,
    make_meter,
    make_period,
    make_reading,
    collect_rows,
    write_tables,
)

MONDAY = date(2023, 5, 8)
METRIC_COLUMNS = (
    "days_bill_period",
    "days_current",
    "days_remaining",
    "total_charge",
    "avg_daily_charge",
    "projected_charge",
    "estimated_bill",
    "estimated_kwh",
)

(
    TEN_DAYS,
    HALF_A_DAY_MORE,
    OVER_SPRING,
    OVER_A_YEAR,
    NO_OVERLAP,
    HALF_PAST,
    IN_A_GAP,
    OPEN_ENDED,
) = range(8)
CASES = {
    TEN_DAYS: (
        "30/06/2026",
        "29/07/2026",
        make_hourly_timestamps(date(2026, 6, 30), 10),
    ),
    HALF_A_DAY_MORE: (
        "30/06/2026",
        "29/07/2026",
        make_hourly_timestamps(date(2026, 6, 30), 11)[:-12],
    ),
    OVER_SPRING: (
        "15/09/2024",
        "14/10/2024",
        make_hourly_timestamps(date(2024, 9, 15), 10),
    ),
    OVER_A_YEAR: (
        "01/07/2025",
        "01/07/2026",
        make_hourly_timestamps(date(2025, 7, 1), 366),
    ),
    NO_OVERLAP: ("30/06/2026", "29/07/2026", make_hourly_timestamps(MONDAY)),
    HALF_PAST: (
        "08/05/2023",
        "08/05/2023",
        [ts + timedelta(minutes=30) for ts in make_hourly_timestamps(MONDAY)],
    ),
    IN_A_GAP: (
        "09/05/2023",
        "10/05/2023",
        [make_timestamp(MONDAY), make_timestamp(date(2023, 5, 20))],
    ),
    OPEN_ENDED: ("08/05/2023", "30/12/9999", make_hourly_timestamps(MONDAY)),
}


@pytest.fixture(scope="module")
def statements(spark, tmp_path_factory) -> dict:
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"),
        tariffs=[make_rate_card()],
        meters=[make_meter(case) for case in CASES],
        billing_periods=[
            make_period(case, first_day, last_day, case)
            for case, (first_day, last_day, _) in CASES.items()
        ],
        readings=[
            make_reading(case, ts)
            for case, (_, _, timestamps) in CASES.items()
            for ts in timestamps
        ],
    )
    return {
        (row["period_id"], day_count): row
        for day_count in ("elapsed", "calendar")
        for row in collect_rows(
            billing.billing_statement(spark, data_dir, day_count=day_count)
        )
    }


@pytest.mark.parametrize(
    ("case", "day_count", "expected"),
    [
        (TEN_DAYS, "elapsed", (30, 10, 20, 78.0, 7.8, 234.0, 210.6, 720)),
        (
            HALF_A_DAY_MORE,
            "elapsed",
            (30, 10, 20, 82.8, 7.527273, 233.345455, 210.010909, 710.181818),
        ),
        (OVER_SPRING, "elapsed", (29, 10, 19, 76.0, 7.6, 220.4, 198.36, 696)),
        (OVER_SPRING, "calendar", (30, 10, 20, 76.0, 7.6, 228.0, 205.2, 720)),
        (NO_OVERLAP, "elapsed", (30, 0, 30, 0, None, None, None, None)),
        (HALF_PAST, "elapsed", (1, 0, 1, 8.0, 8.0, 16.0, 14.4, 46)),
        (IN_A_GAP, "elapsed", (2, 2, 0, 0, None, None, None, None)),
    ],
)
def test_statement_metrics(statements, case, day_count, expected):
    assert [statements[case, day_count][name] for name in METRIC_COLUMNS] == approx(
        expected
    )


def test_only_elapsed_day_count_merges_same_day_across_years(statements):
    elapsed = statements[OVER_A_YEAR, "elapsed"]
    calendar = statements[OVER_A_YEAR, "calendar"]
    assert (
        elapsed["usage_kwh"],
        elapsed["days_current"],
        elapsed["days_remaining"],
    ) == (8784, 366, 0)
    assert (elapsed["avg_daily_use"], calendar["avg_daily_use"]) == approx(
        (8784 / 365, 24)
    )


def test_supports_far_future_period_end_date(statements):
    statement = statements[OPEN_ENDED, "calendar"]
    assert (statement["total_charge"], statement["days_remaining"]) == approx(
        (8.2, (date(9999, 12, 30) - MONDAY).days)
    )


def test_rejects_unknown_day_count_and_reversed_period(spark, empty_dir):
    with pytest.raises(ValueError, match="day_count"):
        billing.billing_statement(spark, empty_dir, day_count="lunar")
    with pytest.raises(ValueError, match="after its last day"):
        savings.best_plan_savings(
            spark, empty_dir, first_day=date(2026, 2, 1), last_day=date(2026, 1, 1)
        )


def test_statements_are_upserted_by_period(spark, tmp_path):
    def run_billing(name: str, kwh: int, periods: list[dict]) -> None:
        readings = [make_reading(1, ts, kwh) for ts in make_hourly_timestamps(MONDAY)]
        data_dir = write_tables(
            tmp_path / name,
            tariffs=[make_rate_card()],
            meters=[make_meter()],
            readings=readings,
            billing_periods=periods,
        )
        billing.billing_statement(spark, data_dir, output_dir=tmp_path / "out")

    def read_output(name: str, column: str) -> list:
        return sorted(
            spark.read.parquet(str(tmp_path / "out" / name))
            .select("period_id", column)
            .collect()
        )

    day = "08/05/2023"
    run_billing("first", 1, [make_period(1, day, day), make_period(2, day, day)])
    run_billing(
        "second",
        2,
        [
            make_period(2, day, day),
            make_period(3, "8/5/23", day),
            make_period(4, day, "07/05/2023"),
            make_period(5, day, day, 9),
        ],
    )
    assert read_output("statements", "usage_kwh") == [(1, 24), (2, 48)]
    assert read_output("skipped_periods", "reason") == [
        (3, "bad_date"),
        (4, "reversed"),
        (5, "unpriced_meter"),
    ]


def test_invoices_match_within_inclusive_two_dollar_tolerance(spark, tmp_path):
    billed_amounts = {1: "9.38", 2: "9.39", 3: "5.38", 4: "5.37", 99: "1", None: "1"}
    invoices = [
        {
            "invoice_id": invoice_id,
            "period_id": period_id,
            "issued_at": DEFAULT_LANDED_AT,
            "billed_amount": Decimal(amount),
        }
        for invoice_id, (period_id, amount) in enumerate(billed_amounts.items())
    ]
    data_dir = write_tables(
        tmp_path,
        tariffs=[make_rate_card()],
        meters=[make_meter()],
        readings=[make_reading(1, ts) for ts in make_hourly_timestamps(MONDAY)],
        billing_periods=[
            make_period(period_id, "08/05/2023", "08/05/2023")
            for period_id in range(1, 6)
        ],
        invoices=invoices * 2,
    )
    rows = collect_rows(
        billing.reconcile_invoices(spark, data_dir, output_dir=tmp_path / "out"),
        "period_id",
    )
    assert [row["status"] for row in rows] == [
        "match",
        "overbilled",
        "match",
        "underbilled",
        "no_invoice",
    ]
    unmatched_df = spark.read.parquet(str(tmp_path / "out/unmatched_invoices"))
    assert [row["period_id"] for row in collect_rows(unmatched_df, "invoice_id")] == [
        99,
        None,
    ]


def test_rate_cards_tie_exactly_with_daily_charge_prorated_in_thirds(spark, tmp_path):
    start = make_timestamp(MONDAY)
    tariffs = [
        make_rate_card("fixed_only", "300", "0", discount="0"),
        make_rate_card("usage_only", "0", "100", discount="0"),
        make_rate_card("a_bit_more", "0", "100.01", discount="0"),
    ]
    readings = [make_reading(1, start + hours * HOUR) for hours in (0, 0.5, 1.5)]
    data_dir = write_tables(
        tmp_path,
        tariffs=tariffs,
        meters=[make_meter(1, "usage_only")],
        readings=readings,
    )
    quotes_df = savings.compare_tariffs(
        spark, data_dir, first_day=MONDAY, last_day=MONDAY
    )
    assert dict(quotes_df.select("plan_id", "cost_rank").collect()) == {
        "fixed_only": 1,
        "usage_only": 1,
        "a_bit_more": 3,
    }
    best_plan = savings.best_plan_savings(
        spark, data_dir, first_day=MONDAY, last_day=MONDAY
    ).first()
    assert (best_plan.best_plan_id, best_plan.saving) == ("usage_only", 0)


def test_compares_plans_per_billing_period(spark, tmp_path):
    tables = InputTables(
        spark,
        write_tables(
            tmp_path,
            tariffs=[
                make_rate_card(),
                make_rate_card("free_weekends", peak="90", weekend="0"),
            ],
            readings=[
                make_reading(1, ts)
                for ts in make_hourly_timestamps(date(2023, 5, 7), 2)
            ],
            billing_periods=[
                make_period(1, "07/05/2023", "07/05/2023"),
                make_period(2, "08/05/2023", "08/05/2023"),
            ],
        ),
    )
    quotes_df = plan_choice.compare_tariffs(
        aggregate_period_usage(tables.readings, tables.valid_periods),
        tables.rates,
        tables.meters,
    )
    assert dict(
        quotes_df.filter("cost_rank = 1").select("period_id", "plan_id").collect()
    ) == {1: "free_weekends", 2: "distinct"}


def test_catalog_publishes_gross_rates_and_rejected_cards(spark, tmp_path):
    rate_cards = [
        make_rate_card("taxed", "116.29", "11.12", tax="1.15"),
        make_rate_card("gappy", weekend=None),
        make_rate_card("twice"),
        make_rate_card("twice"),
    ]
    ingest.load_tariff_catalog(
        spark, write_tables(tmp_path, tariffs=rate_cards), output_dir=tmp_path / "out"
    )
    rates_df, rejected_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("rates", "rejected_cards")
    )
    assert rates_df.select("daily_rate", "night_rate").collect() == [
        (Decimal("1.337335"), Decimal("0.12788"))
    ]
    assert sorted(rejected_df.select("plan_id", "reason").collect()) == [
        ("gappy", "incomplete"),
        *[("twice", "repeated")] * 2,
    ]
