"""Tests that operators return exact results and balance work across tasks under data skew."""

import math
import random
import re
from collections.abc import Callable
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from meterflow.operators import ranking, rollups, series
from meterflow.operators.joins import join_lookup, estimate_size_bytes
from meterflow.plans import billing, ingest, quality, savings, steps, totals, usage
from meterflow.sources.tables import InputTables
from tests.building import (
    HOUR,
    make_rate_card,
    make_timestamp,
    make_meter,
    make_period,
    make_reading,
    write_tables,
)
from tests.comparing import assert_same_rows


def get_explain_output(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def capture_job_plans(job: Callable[[], DataFrame]) -> list[str]:
    """Run a job and return the physical plan of every DataFrame it writes, checkpoints or returns."""
    plans = []
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            DataFrame, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        record_plan(job())
    return plans


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    skewed_df = strained_spark.range(900, numPartitions=9).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id % 2 AS v"
    )
    lookup_df = strained_spark.range(500).selectExpr("int(id) AS k", "-id AS found")
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, ["k"], how),
        skewed_df.join(lookup_df, "k", how),
    )


@pytest.mark.parametrize("hot_key", ["7L", "CAST(NULL AS BIGINT)"])
def test_identical_hot_key_rows_are_distributed_across_partitions(
    strained_spark, hot_key
):
    session = strained_spark.newSession()
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in (strained_spark.conf.getAll | overrides).items():
        if name in overrides or "meterflow" in name or "Broadcast" in name:
            session.conf.set(name, value)
    skewed_df = session.range(3200, numPartitions=32).selectExpr(
        f"if(id % 100 = 0, id, {hot_key}) AS k"
    )
    joined_df = join_lookup(
        skewed_df,
        session.range(100).selectExpr("id AS k", "id AS found"),
        ["k"],
        "left",
    )
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 3200 / 4


def test_size_estimate_accounts_for_string_length(spark):
    assert (
        estimate_size_bytes(spark.range(10).selectExpr("repeat('x', 1000) AS text"))
        > 10_000
    )


def test_join_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_ranks_and_quantiles_match_sorted_reference(spark):
    rng = random.Random(0)
    groups = {
        key: sorted(rng.choice((5, rng.randint(-99, 99))) for _ in range(size))
        for key, size in (("a", 400), (None, 37), ("b", 1))
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value int",
    )
    df = df.withColumn("bucket", floor(col("value") / 10))
    buckets_df = ranking.rank_buckets(df, ["key"])

    ranked_rows = ranking.rank_values(df, buckets_df, ["key"], ["value"]).collect()
    assert {(r.key, r.value): (r.rows_below, r.group_rows) for r in ranked_rows} == {
        (key, value): (values.index(value), len(values))
        for key, values in groups.items()
        for value in values
    }

    for quantile in (Fraction(1, 100), Fraction(1, 2), Fraction(95, 100), Fraction(1)):
        quantile_filter = ranking.contains_quantile(quantile)
        actual = (
            ranking.rank_values(
                df, buckets_df.filter(quantile_filter), ["key"], ["value"]
            )
            .filter(quantile_filter)
            .collect()
        )
        assert {row.key: row.value for row in actual} == {
            key: values[math.ceil(quantile * len(values)) - 1]
            for key, values in groups.items()
        }


@pytest.mark.parametrize(
    "job",
    [
        totals.daily_totals,
        totals.monthly_report_wide,
        totals.portfolio_rollup,
        savings.free_power_savings,
        quality.series_coverage,
        quality.flatline_runs,
        quality.gap_runs,
        usage.weekly_load_profile,
    ],
)
def test_readings_are_scanned_once_and_aggregated_before_shuffle(
    spark, small_dir, capsys, job
):
    plan = get_explain_output(job(spark, small_dir), capsys)
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    (scan,) = re.findall(r"FileScan parquet \[[^\]]*usage_kwh.*", plan)
    assert "source_file" not in scan
    counts_invalid_rows = job is quality.series_coverage
    assert (
        "IsNotNull(ts)" in scan.partition("PushedFilters")[2]
    ) != counts_invalid_rows
    assert "HashAggregate" in plan[: plan.index(scan)].rpartition("Exchange")[2]


def test_itemized_hours_are_generated_after_last_shuffle(spark, small_dir, capsys):
    plan = get_explain_output(billing.itemized_bill_hours(spark, small_dir), capsys)
    assert plan.index("Generate") < plan.index("Exchange")


@pytest.mark.parametrize("job", [steps.parse_usage, steps.localize_readings])
def test_export_lines_are_never_shuffled(spark, small_dir, capsys, job):
    plan = get_explain_output(job(spark, small_dir), capsys)
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


@pytest.mark.parametrize(
    "job", [ingest.scan_export_rows, ingest.normalize_exports, ingest.export_file_audit]
)
def test_export_files_are_scanned_once_and_shuffled_only_before_explode(
    spark, small_dir, job
):
    (plan,) = (
        plan
        for plan in capture_job_plans(lambda: job(spark, small_dir))
        if "export_files.parquet" in plan
    )
    assert plan.count("export_files.parquet") == 1
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


def test_pricing_scans_readings_twice_when_broadcast_is_disabled(
    strained_spark, small_dir
):
    plans = capture_job_plans(lambda: totals.price_readings(strained_spark, small_dir))
    assert "".join(plans).count("readings.parquet") == 2


@pytest.mark.parametrize("job", [savings.compare_tariffs, savings.best_plan_savings])
def test_tariff_comparison_pushes_down_date_filter(spark, small_dir, capsys, job):
    plan = get_explain_output(
        job(spark, small_dir, first_day=date(2026, 1, 5), last_day=date(2026, 1, 6)),
        capsys,
    )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    period_scan, bounds_scan = re.findall(r"FileScan parquet \[[^\]]*usage_kwh.*", plan)
    assert re.search(
        r"GreaterThanOrEqual\(ts,2026-01-04.*LessThan\(ts,2026-01-06", period_scan
    )
    for scan in (period_scan, bounds_scan):
        assert (
            "source_file" not in scan
            and "HashAggregate" in plan[: plan.index(scan)].rpartition("Exchange")[2]
        )


def test_deduplication_runs_only_on_days_with_duplicates(spark, small_dir, capsys):
    plan = get_explain_output(quality.duplicate_overcharge(spark, small_dir), capsys)
    assert plan.index("LeftAnti") < plan.index("SortAggregate") < plan.index("LeftSemi")


def test_unaligned_readings_are_aggregated_before_grouping_by_meter(
    strained_spark, scattered_dir
):
    readings_df = InputTables(strained_spark, scattered_dir).readings
    assert readings_df.count() > 6000
    assert rollups.aggregate_usage_cells(readings_df).count() < 30
    assert series.aggregate_usage_by_timestamp(readings_df).count() < 300


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    """Write two meters with thousands of distinct sub-hour offsets; only the first has an hour-aligned spine."""
    rng = random.Random(0)
    start = make_timestamp(date(2023, 5, 8))
    readings = []
    for meter_id, first_ts in ((1, start), (2, start + timedelta(seconds=7.5))):
        readings += [
            make_reading(meter_id, first_ts + hour * HOUR)
            for hour in (0, 1, 1, 5, 23, 30, 47)
        ]
        readings += [
            make_reading(meter_id, first_ts + rng.uniform(0.01, 70) * HOUR, 0.5)
            for _ in range(3000)
        ]
    return write_tables(
        tmp_path_factory.mktemp("scattered"),
        readings=[*readings, make_reading(2, start + timedelta(seconds=1), None)],
        meters=[make_meter(1), make_meter(2)],
        tariffs=[make_rate_card()],
        billing_periods=[
            make_period(meter_id, "08/05/2023", "09/05/2023", meter_id)
            for meter_id in (1, 2)
        ],
    )
