"""Shared vector search helpers: filtering valid rows, cogrouping queries with shards, and merging results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterflow import settings
from meterflow.llm.arrays import concat_ranges, find_run_starts


def get_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Return ``id``, ``vector`` and ``dimension`` for rows with a non-null id and a vector of finite numbers.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return (
        df.where(isnotnull(id_col) & is_finite)
        .select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).cast(f"array<{element_type}>").alias("vector"),
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        settings.get_shuffle_partitions(df.sparkSession), *keys
    ).groupBy(*keys)


def search_shards(
    shards: DataFrame,
    routed_queries: DataFrame,
    num_query_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Apply ``search_fn`` to each ``(dimension, shard)`` and each block of its routed queries, and return the hits."""
    keys = ["dimension", "shard", "query_block"]
    replicated_shards = shards.withColumn(
        "query_block", explode(sequence(lit(0), lit(num_query_blocks - 1)))
    )
    bucketed_queries = routed_queries.withColumn(
        "query_block", pmod(F.hash("id"), num_query_blocks)
    )
    empty_hits = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    ).empty_table()

    def search_if_nonempty(shard: pa.Table, queries: pa.Table) -> pa.Table:
        return (
            search_fn(shard, queries)
            if shard.num_rows and queries.num_rows
            else empty_hits
        )

    cogrouped = repartition_and_group(replicated_shards, *keys).cogroup(
        repartition_and_group(bucketed_queries, *keys)
    )
    return cogrouped.applyInArrow(
        search_if_nonempty, from_arrow_schema(empty_hits.schema)
    )


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def as_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a 2-D array. All vectors must have the same dimension."""
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .reshape(table.num_rows, table["dimension"][0].as_py())
    )


def select_top_k_hits(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of each query's top ``k`` hits, breaking ties by the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    ranks = concat_ranges(
        0, np.diff(find_run_starts(queries[order]), append=len(order))
    )
    return order[ranks < k], ranks[ranks < k]
