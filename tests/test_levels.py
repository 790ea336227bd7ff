"""Tests for typical usage and level shift detection against exact, Fraction-based reference implementations."""

import random
from datetime import date
from fractions import Fraction
from statistics import mean, pvariance

import pytest
from pytest import approx

from meterflow.plans import usage
from tests.building import DAY, make_timestamp, make_reading, collect_rows, write_tables

FIRST_DAY = date(2025, 9, 1)

_rng = random.Random(0)
USAGE_HISTORIES = {
    1: [5],
    2: [7] * 40,
    3: [1] * 9 + [1000],
    4: [1] * 10 + [1000],
    5: [1] * 30 + [4**power for power in range(1, 13)],
    6: [1] * 14 + [9] * 14,
    7: [1] * 13 + [9] * 14,
    8: [0] * 14 + [5] * 3 + [10] * 14,
    9: [999_999_999] * 20 + [-999_999_999] * 20,
    **{
        meter_id: [
            level + _rng.randint(-3, 3)
            for level in _rng.choices((-5, 0, 4, 30), k=4)
            for _ in range(_rng.randint(1, 35))
        ]
        for meter_id in range(10, 25)
    },
}


def position_to_date(position: int) -> date:
    return FIRST_DAY + 2 * position * DAY


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write usage for every other day, split into two identical readings, plus some invalid rows."""
    half_readings = [
        make_reading(m, make_timestamp(position_to_date(position), 5), kwh / 2)
        for m, values in USAGE_HISTORIES.items()
        for position, kwh in enumerate(values)
    ]
    invalid_readings = [
        make_reading(1, None),
        make_reading(99, make_timestamp(FIRST_DAY), None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        readings=[*half_readings, *invalid_readings, *reversed(half_readings)],
    )


def test_typical_usage_matches_sigma_clipping_reference(spark, data_dir):
    def compute_expected_stats(values: list) -> tuple:
        inliers, passes = [Fraction(value) for value in values], 0
        while outliers := {
            value
            for value in inliers
            if (value - mean(inliers)) ** 2 > 9 * pvariance(inliers)
        }:
            inliers, passes = [
                value for value in inliers if value not in outliers
            ], passes + 1
        return len(values), len(inliers), passes, mean(values), float(mean(inliers))

    actual = {
        row.pop("meter_id"): tuple(row.values())
        for row in collect_rows(usage.typical_daily_usage(spark, data_dir))
    }
    assert actual == {
        meter_id: approx(compute_expected_stats(values))
        for meter_id, values in USAGE_HISTORIES.items()
    }
    assert [actual[meter_id][1:3] for meter_id in (3, 4, 5)] == [
        (10, 0),
        (10, 1),
        (30, 12),
    ]


def test_level_shifts_match_binary_segmentation_reference(spark, data_dir):
    def sum_squared_errors(values: list) -> Fraction:
        return pvariance(map(Fraction, values)) * len(values)

    def compute_expected_segments(values: list, offset: int = 0) -> list[tuple]:
        candidates = sorted(
            (
                sum_squared_errors(values[:split]) + sum_squared_errors(values[split:]),
                split,
            )
            for split in range(14, len(values) - 13)
        )
        if candidates and candidates[0][0] * 10 < sum_squared_errors(values) * 7:
            split = candidates[0][1]
            return compute_expected_segments(
                values[:split], offset
            ) + compute_expected_segments(values[split:], offset + split)
        return [
            (
                position_to_date(offset),
                position_to_date(offset + len(values) - 1),
                len(values),
                approx(mean(values)),
            )
        ]

    actual = collect_rows(
        usage.usage_level_shifts(spark, data_dir), "meter_id", "first_date"
    )
    assert [tuple(row.values()) for row in actual] == [
        (m, *segment)
        for m, values in USAGE_HISTORIES.items()
        for segment in compute_expected_segments(values)
    ]
    assert [row["days"] for row in actual if row["meter_id"] in (6, 7, 8)] == [
        14,
        14,
        27,
        14,
        17,
    ]
