"""Streaming job that measures the delay between a day becoming available on the portal and its file landing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from meterflow.functions import clock
from meterflow.functions.clock import MICROS_PER_HOUR
from meterflow.operators import downloads
from meterflow.sources.merge_table import MergeTable, partition_by_month
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables
from meterflow.storage import checkpoint
from meterflow.streaming.runner import FILES_PER_BATCH, run_available_batches

_DAY_KEYS = ["meter_id", "usage_day"]
_DELAY_SCHEMA = "meter_id bigint, usage_day date, offered_at timestamp, landed_at timestamp, delay_hours double, is_slow boolean"


def stream_download_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    slow_hours: int = 48,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ``download_delays`` table of the time from a day's first portal offer to its first download.

    The two events can arrive in either order. A stream-stream join would keep every row in state and match each offer
    with each file, so the streams are unioned and aggregated instead, storing only two timestamps per meter and day.
    """
    tables = InputTables(spark, data_dir, exports_dir)
    outputs = OutputStore(spark, output_dir)
    offered_days = downloads.offers(
        tables.stream("portal_days", files_per_batch)
    ).select(*_DAY_KEYS, "seen_at")
    downloaded_days = downloads.build_export_manifest(
        tables.export_stream(outputs, files_per_batch, with_content=False)
    ).select("meter_id", col("held_day").alias("usage_day"), "landed_at")
    delays = (
        offered_days.unionByName(downloaded_days, allowMissingColumns=True)
        .groupBy(*_DAY_KEYS)
        .agg(
            F.min("seen_at").alias("offered_at"), F.min("landed_at").alias("landed_at")
        )
        .withColumn(
            "delay_hours",
            clock.micros_between("offered_at", "landed_at") / MICROS_PER_HOUR,
        )
        .withColumn("is_slow", col("delay_hours") > slow_hours)
    )
    delays_table = MergeTable(
        outputs,
        "download_delays",
        _DELAY_SCHEMA,
        _DAY_KEYS,
        partition_by_month("usage_day"),
    )

    def upsert_delays(batch_df: DataFrame, batch_id: int) -> None:
        delays_table.upsert(checkpoint(batch_df), batch_id)

    run_available_batches(
        delays.filter(isnotnull("delay_hours")),
        outputs,
        "download_delays",
        upsert_delays,
    )
    return delays_table.read()
