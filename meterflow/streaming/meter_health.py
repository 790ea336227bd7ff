"""Streaming health metrics per meter: latest reading, open gaps, duplicates and inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterflow.functions import clock
from meterflow.operators import series
from meterflow.operators.joins import join_lookup
from meterflow.operators.spans import merge_spans
from meterflow.sources.merge_table import MergeTable
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables
from meterflow.storage import checkpoint
from meterflow.streaming.runner import FILES_PER_BATCH, run_available_batches

_RUN_SCHEMA = (
    "meter_id bigint, start_ts timestamp, end_ts timestamp, reading_count bigint"
)
_HEALTH_SCHEMA = (
    "meter_id bigint, first_hour timestamp, last_hour timestamp, hours_seen bigint, missing_hours bigint, "
    "open_gaps bigint, surplus_rows bigint"
)


def stream_meter_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    silent_hours: int = 168,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``meter_health`` table of each meter's time range, open gaps and duplicates, and flag silent meters.

    State is stored in ``metered_runs`` as runs of consecutive hours with readings, so it grows with the number of gaps
    rather than the number of hours. A late reading is merged with any adjacent runs. A meter is silent when its last
    hour lags the latest hour across all meters by more than ``silent_hours``. That flag depends on every meter, so it
    is computed at read time.
    """
    outputs = OutputStore(spark, output_dir)
    runs_table = MergeTable(outputs, "metered_runs", _RUN_SCHEMA, ["meter_id"])
    health_table = MergeTable(outputs, "meter_health", _HEALTH_SCHEMA, ["meter_id"])

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        hourly_spans = series.aggregate_hourly_usage(readings).withColumns(
            {"start_ts": col("ts"), "end_ts": col("ts")}
        )
        new_runs = checkpoint(merge_spans(hourly_spans, ["reading_count"]))
        affected_meters = new_runs.select("meter_id").distinct()

        def read_stored_runs() -> DataFrame:
            return join_lookup(
                runs_table.read(), affected_meters, ["meter_id"], "left_semi"
            )

        runs_table.upsert(
            merge_spans(read_stored_runs().unionByName(new_runs), ["reading_count"]),
            batch_id,
        )
        health_table.upsert(_compute_meter_health(read_stored_runs()), batch_id)

    readings = (
        InputTables(spark, data_dir)
        .stream("readings", files_per_batch)
        .select("meter_id", "ts", "usage_kwh")
    )
    run_available_batches(readings, outputs, "meter_health", process_batch)
    health = health_table.read()
    latest_hour = health.agg(F.max("last_hour")).scalar()
    return health.withColumn(
        "is_silent", clock.add_hours("last_hour", silent_hours) < latest_hour
    )


def _compute_meter_health(runs: DataFrame) -> DataFrame:
    first_hour = F.min("start_ts")
    last_hour = F.max("end_ts")
    hours_seen = F.sum(clock.whole_hours_between("start_ts", "end_ts") + 1)
    return runs.groupBy("meter_id").agg(
        first_hour.alias("first_hour"),
        last_hour.alias("last_hour"),
        hours_seen.alias("hours_seen"),
        (clock.whole_hours_between(first_hour, last_hour) + 1 - hours_seen).alias(
            "missing_hours"
        ),
        (count("*") - 1).alias("open_gaps"),
        (F.sum("reading_count") - hours_seen).alias("surplus_rows"),
    )
