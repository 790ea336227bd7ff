"""Property-based tests of invariants, using random readings around DST transitions."""

from datetime import date, timedelta
from decimal import Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.operators import pricing, quality, rollups, spine
from meterflow.sources.tables import InputTables
from tests.building import (
    make_rate_card,
    make_timestamp,
    make_meter,
    make_reading,
    write_tables,
)

DAILY_RATE = 2.4

READINGS_STRATEGY = st.builds(
    lambda first_day, rows: [
        make_reading(
            meter_id,
            make_timestamp(first_day) + timedelta(minutes=30 * step),
            Decimal(wh) / 1000,
        )
        for meter_id, step, wh in rows
    ],
    st.sampled_from([date(2025, 9, 27), date(2026, 4, 4)]),
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 144), st.integers(-5000, 9000)),
        min_size=30,
        max_size=120,
    ),
)
few_examples_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def make_input_tables(spark, tmp_path_factory, readings: list[dict]) -> InputTables:
    meters = [make_meter(meter_id) for meter_id in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("laws"),
        readings=readings,
        meters=meters,
        tariffs=[make_rate_card()],
    )
    return InputTables(spark, data_dir)


def to_indexed_pandas(df, *index_columns: str) -> pd.DataFrame:
    return (
        cast_decimals_to_double(df)
        .toArrow()
        .to_pandas()
        .set_index(list(index_columns))
        .sort_index()
    )


@few_examples_settings
@given(readings=READINGS_STRATEGY)
def test_daily_totals_equal_sum_of_priced_readings(spark, tmp_path_factory, readings):
    tables = make_input_tables(spark, tmp_path_factory, readings)
    group_keys = ["meter_id", "local_date"]
    priced_df = pricing.price_readings(tables.readings, tables.meter_rates).withColumn(
        "on_spine", spine.is_on_spine()
    )
    priced_pdf = to_indexed_pandas(priced_df, *group_keys)
    assert list(
        priced_pdf["night_kwh"] + priced_pdf["weekend_kwh"] + priced_pdf["weekday_kwh"]
    ) == approx(list(priced_pdf["usage_kwh"]))
    assert priced_pdf.groupby(group_keys)["daily_charge"].sum().to_numpy() == approx(
        DAILY_RATE
    )

    measures = list(pricing.MEASURE_COLUMNS)
    daily_pdf = to_indexed_pandas(
        rollups.daily_totals(tables.readings, tables.meter_rates), *group_keys
    )
    pd.testing.assert_frame_equal(
        daily_pdf[measures],
        priced_pdf[priced_pdf["on_spine"]].groupby(group_keys)[measures].sum(),
    )


@few_examples_settings
@given(readings=READINGS_STRATEGY)
def test_missing_hours_equal_spine_minus_observed_hours(
    spark, tmp_path_factory, readings
):
    readings_df = make_input_tables(spark, tmp_path_factory, readings).readings
    spine_hours = to_indexed_pandas(
        spine.build_hourly_spine(spine.compute_series_bounds(readings_df)),
        "meter_id",
        "ts",
    ).index
    missing_hours = to_indexed_pandas(
        spine.missing_hours(spine.spine_faults(readings_df)), "meter_id", "ts"
    ).index
    assert list(missing_hours) == sorted(
        set(spine_hours) - {(row["meter_id"], row["ts"]) for row in readings}
    )
    coverage_pdf = to_indexed_pandas(
        quality.compute_series_coverage(readings_df), "meter_id"
    )
    assert (coverage_pdf["spine_hours"].sum(), coverage_pdf["missing_hours"].sum()) == (
        len(spine_hours),
        len(missing_hours),
    )


@few_examples_settings
@given(readings=READINGS_STRATEGY)
def test_daily_totals_are_independent_of_other_meters(
    spark, tmp_path_factory, readings
):
    tables = make_input_tables(spark, tmp_path_factory, readings)
    meter_id = readings[0]["meter_id"]
    single_meter_totals = rollups.daily_totals(
        tables.readings.where(f"meter_id = {meter_id}"), tables.meter_rates
    ).collect()
    all_meter_totals = rollups.daily_totals(
        tables.readings, tables.meter_rates
    ).collect()
    assert sorted(single_meter_totals) == sorted(
        row for row in all_meter_totals if row.meter_id == meter_id
    )
