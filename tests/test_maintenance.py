"""Tests that incrementally maintained tables match a full recompute, regardless of batching or failed runs."""

import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import explode, lit, sequence

from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.operators import rollups, tariffs
from meterflow.plans import (
    billing,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    totals_sql,
)
from meterflow.sources.merge_table import MergeTable, read_merge_table
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import READING_COLUMNS, SCHEMAS, InputTables
from meterflow.storage import checkpoint
from tests.building import (
    DAY,
    DEFAULT_LANDED_AT,
    append_rows,
    make_rate_card,
    make_timestamp,
    make_meter,
    make_period,
    make_reading,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import inject_failure


def test_compaction_preserves_all_rows_across_output_tables(
    spark, awkward_dir, tmp_path
):
    maintenance.compact_readings(spark, awkward_dir, output_dir=tmp_path)
    compacted_df = spark.read.parquet(str(tmp_path / "compact_readings"))
    discarded_df = spark.read.parquet(str(tmp_path / "displaced_readings"))
    exploded_df = discarded_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    assert_same_rows(
        compacted_df.select(*READING_COLUMNS).union(
            exploded_df.select(*READING_COLUMNS)
        ),
        InputTables(spark, awkward_dir).readings,
    )


def test_upsert_revised_readings_is_idempotent(spark, awkward_dir, tmp_path):
    def upsert_and_verify() -> set[str]:
        actions_df = maintenance.upsert_revised_readings(
            spark, awkward_dir, output_dir=tmp_path
        )
        stored_df = maintenance.revised_readings_table(
            OutputStore(spark, tmp_path)
        ).read()
        assert_matches_sql(stored_df, maintenance_sql.REVISED_READINGS_SQL, awkward_dir)
        return {row.action for row in actions_df.collect()}

    assert upsert_and_verify() == {"insert", "update", "same"}
    with inject_failure(OutputStore, "write_json"):
        upsert_and_verify()
    assert upsert_and_verify() == {"same"}


def test_incremental_daily_totals_match_full_recompute(spark, awkward_dir, tmp_path):
    tables = InputTables(spark, awkward_dir)

    def refresh(*year_and_month: int) -> set[str]:
        landed_before = (
            datetime(*year_and_month, 1, tzinfo=UTC) if year_and_month else None
        )
        changes_df = maintenance.DailyTotals(OutputStore(spark, tmp_path)).refresh(
            tables.readings, tables.meter_rates, landed_before
        )
        return {row.action for row in changes_df.collect()}

    assert refresh(2025, 10) == {"insert"}
    with inject_failure(MergeTable, "replace"):
        refresh(2026, 1)
    assert refresh(2026, 6) == {"insert", "update"}
    assert refresh() == {"insert", "update", "delete"}
    assert refresh() == set()
    stored_df = maintenance.DailyTotals(OutputStore(spark, tmp_path)).totals.read()
    assert_matches_sql(
        cast_decimals_to_double(stored_df), totals_sql.DAILY_TOTALS_SQL, awkward_dir
    )


def test_daily_totals_handle_out_of_order_files_and_rate_changes(spark, tmp_path):
    monday = date(2023, 5, 8)
    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "out"
    daily_totals = maintenance.DailyTotals(OutputStore(spark, output_dir))

    def append_readings(
        meter_id: int, day_offset: int, landed_at: datetime, minute: int = 0
    ) -> None:
        day = monday + day_offset * DAY
        append_rows(
            data_dir,
            "readings",
            [
                make_reading(meter_id, make_timestamp(day, hour, minute), 1, landed_at)
                for hour in (3, 8)
            ],
        )

    def refresh_and_verify(meters: list[dict], peak: str = "40") -> list:
        meters_df, rate_cards_df = (
            spark.createDataFrame(*args)
            for args in (
                (meters, SCHEMAS["meters"]),
                ([make_rate_card(peak=peak)], SCHEMAS["tariffs"]),
            )
        )
        rates_df = checkpoint(
            tariffs.meter_rates(meters_df, tariffs.get_usable_rates(rate_cards_df))
        )
        readings_df = InputTables(spark, data_dir).readings
        changes_df = daily_totals.refresh(readings_df, rates_df)
        assert_same_rows(
            cast_decimals_to_double(
                read_merge_table(spark, output_dir, "daily_totals")
            ),
            cast_decimals_to_double(rollups.daily_totals(readings_df, rates_df)),
        )
        return sorted(
            (row.meter_id, (row.local_date - monday).days, row.action)
            for row in changes_df.collect()
        )

    append_readings(1, 0, DEFAULT_LANDED_AT + 9999 * DAY)
    append_readings(2, 0, DEFAULT_LANDED_AT)
    assert refresh_and_verify([make_meter(1)]) == [(1, 0, "insert")]
    append_readings(1, 2, DEFAULT_LANDED_AT)
    append_readings(1, 1, DEFAULT_LANDED_AT - 999 * DAY)
    with inject_failure(OutputStore, "write_json"):
        refresh_and_verify([make_meter(1)])
    append_readings(1, 0, DEFAULT_LANDED_AT)
    assert refresh_and_verify([make_meter(1)]) == [
        (1, 0, "update"),
        (1, 1, "insert"),
        (1, 2, "insert"),
    ]
    assert refresh_and_verify([make_meter(1), make_meter(2)], "90") == [
        *((1, day, "update") for day in range(3)),
        (2, 0, "insert"),
    ]
    append_readings(2, -1, DEFAULT_LANDED_AT, minute=30)
    assert refresh_and_verify([make_meter(2)]) == [
        *((1, day, "delete") for day in range(3)),
        (2, -1, "insert"),
        (2, 0, "delete"),
    ]

    empty_file, *_, latest_file = sorted((data_dir / "readings.parquet").iterdir())
    latest_file.write_bytes(empty_file.read_bytes())
    assert refresh_and_verify([make_meter(2)]) == [(2, -1, "delete"), (2, 0, "insert")]


def test_statement_is_removed_when_period_becomes_invalid(spark, tmp_path):
    def run_billing(name: str, last_day: str) -> list[int]:
        periods = [
            make_period(1, "08/05/2023", last_day),
            make_period(2, "01/06/2023", "30/06/2023"),
        ]
        data_dir = write_tables(
            tmp_path / name,
            meters=[make_meter()],
            tariffs=[make_rate_card()],
            billing_periods=periods,
        )
        billing.billing_statement(spark, data_dir, output_dir=tmp_path / "out")
        return sorted(
            row.period_id
            for row in spark.read.parquet(str(tmp_path / "out/statements")).collect()
        )

    assert run_billing("before", "31/05/2023") == [1, 2]
    assert run_billing("after", "07/05/2023") == [2]
    assert spark.read.parquet(str(tmp_path / "out/skipped_periods")).select(
        "period_id"
    ).collect() == [(1,)]


def test_plan_history_is_independent_of_batching_and_replays(
    spark, awkward_tables, awkward_dir, tmp_path
):
    shuffled_changes = random.Random(0).sample(
        awkward_tables["plan_changes"], len(awkward_tables["plan_changes"])
    )

    def merge_batch(batch_id: int) -> None:
        maintenance.PlanHistory(OutputStore(spark, tmp_path)).merge(
            spark.createDataFrame(
                shuffled_changes[batch_id::3], SCHEMAS["plan_changes"]
            )
        )

    merge_batch(0)
    with inject_failure(MergeTable, "replace", after=True):
        merge_batch(1)
    for batch_id in (1, 2, 0):
        merge_batch(batch_id)
    history_df = maintenance.PlanHistory(OutputStore(spark, tmp_path)).spans.read()
    assert_matches_sql(history_df, maintenance_sql.PLAN_HISTORY_SQL, awkward_dir)


def test_gap_filling_preserves_measured_hours(spark, awkward_dir, tmp_path):
    quality.fill_short_gaps(spark, awkward_dir, output_dir=tmp_path)
    measured_df = spark.read.parquet(str(tmp_path / "filled_hours")).filter(
        "NOT is_estimate"
    )
    assert_matches_sql(
        measured_df.select("meter_id", "ts", "usage_kwh"),
        quality_sql.MEASURED_HOURS_SQL,
        awkward_dir,
    )
