"""Exact ranks and quantiles within groups that are too large for one task.

Input rows need a ``bucket`` column that bins their values and is non-decreasing in the value. Only the bucket
totals are shuffled into a single partition per group. These identify the bucket containing a given position, so
values are sorted per bucket, and only in the required buckets. Null keys are grouped like any other key.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from meterflow.functions.clock import floor_div


def rank_buckets(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return one row per group and bucket, with its ``row_count`` and any additional ``aggregates``.

    ``rows_below`` is the number of the group's rows in lower buckets, and ``group_rows`` is the group's total.
    """
    group_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, "bucket")
        .agg(count("*").alias("row_count"), *aggregates)
        .withColumns(
            {
                "rows_below": F.sum("row_count").over(group_window.orderBy("bucket"))
                - col("row_count"),
                "group_rows": F.sum("row_count").over(group_window),
            }
        )
    )


def rank_values(
    df: DataFrame, buckets: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Expand the given ranked ``buckets`` to one row per distinct ``order_by`` value, with the same count columns."""
    bucket_keys = ["_group", "bucket"]
    group_key = struct(*keys).alias("_group")
    running_count = F.sum("row_count").over(
        Window.partitionBy(*bucket_keys).orderBy(*order_by)
    )
    return (
        df.groupBy(*keys, "bucket", *order_by)
        .agg(count("*").alias("row_count"))
        .select("*", group_key)
        .join(buckets.select("*", group_key).drop(*keys, "row_count"), bucket_keys)
        .withColumn("rows_below", col("rows_below") + running_count - col("row_count"))
        .drop(*bucket_keys)
    )


def contains_position(position: Column) -> Column:
    """Return whether a ranked bucket or value covers the 1-based ``position`` within its group."""
    return (position - col("rows_below")).between(1, col("row_count"))


def contains_quantile(quantile: Fraction) -> Column:
    """Return whether a ranked bucket or value covers the position ``ceil(quantile * group_rows)``."""
    return contains_position(
        -floor_div(col("group_rows") * -quantile.numerator, quantile.denominator)
    )
