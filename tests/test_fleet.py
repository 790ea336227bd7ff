"""Tests for site grouping, sketches and stratified sampling against brute-force results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from meterflow.operators.fleet import estimate_reporting_meters_between
from meterflow.plans import fleet, fleet_sql
from tests.building import (
    DAY,
    make_timestamp,
    make_meter,
    make_reading,
    collect_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql, run_sql

FIRST_DAY = date(2026, 1, 28)


def test_site_grouping_handles_long_chains_cycles_and_branches(spark, tmp_path):
    rng = random.Random(0)
    shuffled_ids = rng.sample(range(1000, 1100), 100)
    predecessors = {
        **{meter_id: meter_id + 1 for meter_id in range(1, 71)},
        **{meter_id: meter_id - 1 for meter_id in range(100, 171)},
        **{200 + offset: 200 + (offset + 1) % 64 for offset in range(64)},
        **dict.fromkeys(range(300, 400), 350),
        **dict(zip(shuffled_ids, [*shuffled_ids[1:], shuffled_ids[63]])),
        **{
            meter_id: rng.choice((None, rng.randrange(2000, 2100)))
            for meter_id in range(2000, 2100)
        },
    }
    meters = [
        make_meter(meter_id, replaces_meter_id=predecessor_id)
        for meter_id, predecessor_id in predecessors.items()
    ]
    data_dir = write_tables(
        tmp_path,
        meters=meters,
        readings=[
            make_reading(m, make_timestamp(FIRST_DAY))
            for m in rng.sample(list(predecessors), 50)
        ],
    )
    assert_matches_sql(
        fleet.meter_replacement_chains(spark, data_dir),
        fleet_sql.SITE_USAGE_SQL,
        data_dir,
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    reference_rows = run_sql(fleet_sql.READING_SIZES_SQL, data_dir).to_pylist()
    kwh_by_group = {(row["area"], row["band"]): row["kwh"] for row in reference_rows}
    actual = {
        (row["area"], row["band"]): row
        for row in collect_rows(fleet.approx_usage_quantiles(spark, data_dir))
    }
    assert {key: row["reading_count"] for key, row in actual.items()} == {
        key: len(kwh) for key, kwh in kwh_by_group.items()
    }
    for key, values in kwh_by_group.items():
        for percentile in (50, 90, 99):
            value = actual[key][f"p{percentile}_kwh"]
            tolerance = len(values) / 1000 + 1
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(values) * percentile / 100
                <= max_rank + tolerance
            )


def test_daily_sketches_estimate_distinct_meters_over_any_date_range(spark, tmp_path):
    meters_by_day = {
        FIRST_DAY + day * DAY: range(day * 3000, day * 3000 + 5 ** (day + 1))
        for day in range(6)
    }
    readings = [
        make_reading(meter_id << 33, make_timestamp(day))
        for day, meter_ids in meters_by_day.items()
        for meter_id in meter_ids
    ]
    data_dir = write_tables(
        tmp_path / "data", readings=[*readings, *readings, make_reading(-1, None)]
    )

    def assert_counts(row: dict, days: list[date]) -> None:
        assert row["reading_count"] == 2 * sum(len(meters_by_day[day]) for day in days)
        assert row["meter_count"] == pytest.approx(
            len({m for day in days for m in meters_by_day[day]}), rel=0.05
        )

    days = list(meters_by_day)
    days_by_span = {("day", day): [day] for day in days}
    days_by_span |= {
        ("month", date(2026, 1, 1)): days[:4],
        ("month", date(2026, 2, 1)): days[4:],
        ("all", None): days,
    }
    rows = collect_rows(
        fleet.approx_reporting_meters(spark, data_dir, output_dir=tmp_path / "out")
    )
    assert len(rows) == len(days_by_span)
    for row in rows:
        assert_counts(row, days_by_span[row["span"], row["span_start"]])
    sketches_df = spark.read.parquet(str(tmp_path / "out/reporting_sketches"))
    assert_counts(
        estimate_reporting_meters_between(sketches_df, days[2], days[4])
        .first()
        .asDict(),
        days[2:5],
    )


def test_stratified_sample_has_exact_size_and_is_deterministic(spark, tmp_path):
    stratum_sizes = {
        ("north", "house"): 1001,
        ("north", None): 10,
        (None, None): 11,
        (None, "shop"): 1,
    }
    strata = [stratum for stratum, size in stratum_sizes.items() for _ in range(size)]
    meters = [
        make_meter(meter_id, area=area, dwelling=dwelling)
        for meter_id, (area, dwelling) in enumerate(strata)
    ]
    readings = [
        make_reading(meter_id, ts, 1.5)
        for meter_id in range(-1, len(strata))
        for ts in (None, *[make_timestamp(FIRST_DAY)] * 2)
    ]
    meters.append(make_meter(5000, area="north", dwelling="house"))

    def draw_sample(name: str, step: int, seed: int) -> list[dict]:
        data_dir = write_tables(
            tmp_path / name, meters=meters[::step], readings=readings[::step]
        )
        return collect_rows(
            fleet.load_research_sample(
                spark, data_dir, output_dir=data_dir / "out", seed=seed
            ),
            "meter_id",
        )

    sample = draw_sample("forwards", 1, seed=0)
    assert (
        sample
        == draw_sample("backwards", -1, seed=0)
        != draw_sample("reseeded", 1, seed=1)
    )
    assert Counter((row["area"], row["dwelling"]) for row in sample) == {
        key: math.ceil(n / 10) for key, n in stratum_sizes.items()
    }
    assert all(
        row["stratum_meters"] == stratum_sizes[row["area"], row["dwelling"]]
        and row["usage_kwh"] == 3
        for row in sample
    )
    assert sum(row["weight"] for row in sample) == pytest.approx(len(strata))
    assert 30 < sum(row["meter_id"] < 500 for row in sample) < 70
    sample_readings_df = spark.read.parquet(
        str(tmp_path / "forwards/out/sample_readings")
    )
    assert Counter(row.meter_id for row in sample_readings_df.collect()) == {
        row["meter_id"]: 2 for row in sample
    }
