"""Run a streaming query over all currently available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterflow import settings
from meterflow.sources.outputs import OutputStore, create_empty_df

FILES_PER_BATCH = 10_000

# State is never evicted, so it must be stored off-heap, and each batch should checkpoint only its changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_batches(
    stream: DataFrame,
    outputs: OutputStore,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on the new or updated rows of each micro-batch until all available input is processed.

    The streaming checkpoint is stored under ``progress/<name>``. An interrupted batch is replayed on the next run
    with the same ID and rows, so ``process_batch`` must be idempotent.
    """
    spark = stream.sparkSession

    def process_in_caller_session(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries disable adaptive execution in their session. The union rebinds the batch to the caller's.
        process_batch(create_empty_df(spark, batch_df.schema).union(batch_df), batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", outputs.path(f"progress/{name}"))
        .trigger(availableNow=True)
        .foreachBatch(process_in_caller_session)
    )
    # A query copies the session config when it starts, so the temporary settings can be unset immediately afterwards.
    temporary_conf_keys = settings.set_defaults(
        spark, _STATE_STORE_SETTINGS | settings.get_parallelism_defaults(spark)
    )
    try:
        query = writer.start()
    finally:
        for key in temporary_conf_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
