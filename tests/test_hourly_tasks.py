"""Tests that stages holding hourly data in memory scale their task count, even where repartitioning has no effect."""

import uuid
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterflow import settings
from meterflow.operators import series
from meterflow.storage import checkpoint_table


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(settings.TASK_ROWS_KEY, "20")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


def count_tasks_by_stage(spark, action: Callable[[], object]) -> list[int]:
    """Run an action and return the task count of each executed stage, ordered by stage ID."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        stage.numTasks
        for stage in map(tracker.getStageInfo, sorted(stage_ids))
        if stage and stage.numCompletedTasks
    ]


@pytest.mark.parametrize("meters", [160, 320])
def test_sum_by_hour_task_count_scales_with_input_size(
    small_tasks, tmp_path, monkeypatch, meters
):
    hourly_df = small_tasks.range(24 * meters).selectExpr(
        "id DIV 24 AS meter_id", "id % 24 - 5 AS hour", "id AS usage_wh"
    )
    hourly_df.union(hourly_df.filter("usage_wh % 100 = 0")).coalesce(1).write.parquet(
        f"{tmp_path}/rows"
    )
    input_df = small_tasks.read.parquet(f"{tmp_path}/rows")
    expected = (
        input_df.groupBy("meter_id", "hour")
        .agg(F.sum("usage_wh"), count("*"))
        .collect()
    )
    actual = []
    row_count = input_df.count()
    original_conf = small_tasks.conf.getAll
    monkeypatch.setattr(input_df, "count", lambda: row_count)

    pack_task_count, merge_task_count, *_ = count_tasks_by_stage(
        small_tasks,
        lambda: actual.extend(series.sum_by_hour(input_df, col("hour")).collect()),
    )
    assert min(pack_task_count, merge_task_count) >= meters / 20
    assert sorted(actual) == sorted(expected)
    assert small_tasks.conf.getAll == original_conf
