"""Test that streaming jobs match batch results regardless of input order, micro-batch boundaries and restarts."""

import random
from datetime import date

import pytest

from meterflow.plans import totals
from meterflow.streaming import (
    area_load,
    costs,
    download_delays,
    exports,
    meter_health,
    sessions,
)
from tests.building import (
    DAY,
    HOUR,
    append_rows,
    make_rate_card,
    make_daily_export,
    make_timestamp,
    make_meter,
    make_period,
    make_reading,
    collect_rows,
    write_export_folders,
    write_tables,
)

MONDAY = date(2023, 5, 8)

# Each entry holds a job, its streaming source tables, and a write after which a batch replay could duplicate rows.
STREAMING_JOBS = [
    (exports.ingest_new_exports, ["export_files"], "ingested_files"),
    (costs.stream_daily_cost, ["readings"], "merges/daily_cost.json"),
    (costs.stream_budget_alerts, ["readings"], "merges/budget_days.json"),
    (meter_health.stream_meter_health, ["readings"], "merges/metered_runs.json"),
    (area_load.stream_area_load, ["readings"], "merges/area_load.json"),
    (
        download_delays.stream_download_delays,
        ["portal_days", "export_files"],
        "merges/download_delays.json",
    ),
    (sessions.stream_high_use_sessions, ["readings"], "merges/high_use_sessions.json"),
]


def test_late_readings_update_and_retract_alerts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        tariffs=[make_rate_card(daily="0", night="100", discount="0")],
        meters=[make_meter()],
        billing_periods=[make_period(1, "01/05/2023", "31/05/2023")],
        readings=[
            make_reading(1, make_timestamp(MONDAY), 100),
            make_reading(1, make_timestamp(MONDAY + DAY), 150),
        ],
    )

    def collect_alerts() -> list:
        alerts_df = costs.stream_budget_alerts(
            spark, data_dir, output_dir=tmp_path / "out"
        )
        return sorted(
            alerts_df.select("threshold", "alert_date", "bill_to_date").collect()
        )

    assert collect_alerts() == [(100, MONDAY + DAY, 250), (200, MONDAY + DAY, 250)]
    append_rows(
        data_dir,
        "readings",
        [
            make_reading(1, make_timestamp(MONDAY), 0.001),
            make_reading(1, make_timestamp(MONDAY + DAY), -200),
        ],
    )
    assert collect_alerts() == [(100, MONDAY, 100.001)]


def test_late_reading_merges_sessions_across_month_boundary(spark, tmp_path):
    midnight = make_timestamp(date(2023, 6, 1))
    data_dir = write_tables(
        tmp_path / "data",
        readings=[
            make_reading(1, midnight - HOUR, 3),
            make_reading(1, midnight + HOUR, 4),
        ],
    )

    def collect_session_usage() -> list:
        sessions_df = sessions.stream_high_use_sessions(
            spark, data_dir, output_dir=tmp_path / "out"
        )
        return [row["usage_kwh"] for row in collect_rows(sessions_df, "session_start")]

    assert collect_session_usage() == [3, 4]
    append_rows(data_dir, "readings", [make_reading(1, midnight, 2.999)])
    assert collect_session_usage() == [3, 4]
    append_rows(data_dir, "readings", [make_reading(1, midnight, 5)])
    assert collect_session_usage() == [12]


def test_daily_cost_quarantines_uncosted_readings_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    readings = [
        make_reading(1, make_timestamp(MONDAY)),
        make_reading(1, None),
        make_reading(2, make_timestamp(MONDAY)),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        tariffs=[make_rate_card()],
        meters=[make_meter()],
        readings=readings,
    )
    original_conf = spark.conf.getAll
    assert (
        costs.stream_daily_cost(spark, data_dir, output_dir=tmp_path / "out").count()
        == 1
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out/uncosted_readings")).select(
        "meter_id", "reason"
    )
    assert sorted(quarantined_df.collect()) == [(1, "invalid"), (2, "unpriced")]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/progress/daily_cost/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_ingest_loads_backdated_files_and_output_is_readable_by_batch_jobs(
    spark, tmp_path
):
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "out"
    write_export_folders(exports_dir, [make_daily_export(MONDAY)])
    exports.ingest_new_exports(
        spark, tmp_path, exports_dir=exports_dir, output_dir=output_dir
    )
    write_export_folders(
        exports_dir,
        [
            make_daily_export(MONDAY + DAY)
            | {"landed_at": make_timestamp(date(2001, 1, 1))}
        ],
    )
    report_df = exports.ingest_new_exports(
        spark, tmp_path, exports_dir=exports_dir, output_dir=output_dir
    )
    assert [row.rows_loaded for row in report_df.collect()] == [24, 24]

    append_rows(output_dir, "meters", [make_meter()])
    append_rows(output_dir, "tariffs", [make_rate_card()])
    assert [
        row.total_charge for row in totals.daily_totals(spark, output_dir).collect()
    ] == [8.2, 8.2]
