"""Merge overlapping or nearby time spans (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from meterflow.functions import clock
from meterflow.functions.amounts import sum_columns


def merge_spans(
    spans: DataFrame, sum_cols: Sequence[str], within_hours: int = 1
) -> DataFrame:
    """Merge each meter's spans that overlap or are at most ``within_hours`` apart, summing ``sum_cols``.

    Spans run from ``start_ts`` to ``end_ts`` inclusive. The merge is associative, so it can be applied incrementally:
    merging already merged spans with new ones gives the same result as merging them all at once.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = isnull(prev_max_end) | (
        col("start_ts") > clock.add_hours(prev_max_end, within_hours)
    )
    return (
        spans.withColumn("opened_at", when(starts_new_span, col("start_ts")))
        .withColumn("start_ts", F.max("opened_at").over(meter_window))
        .groupBy("meter_id", "start_ts")
        .agg(F.max("end_ts").alias("end_ts"), *sum_columns(*sum_cols))
    )
