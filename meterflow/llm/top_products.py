"""Exact top-k maximum inner product search over integer vectors bucketed by norm.

Vectors are sharded in descending norm order, and a norm class with many rows is hash-partitioned by id. Every query
searches the first shard to establish a score threshold. It is then routed only to shards whose norms are large enough
to reach that threshold, and ``norm_buckets`` prunes further within each shard.
"""

from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from meterflow.llm import norm_buckets
from meterflow.llm.vectors import (
    as_matrix,
    merge_hits,
    search_shards,
    get_valid_vectors,
)
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint_table

_NORM_CLASS_KEYS = ["dimension", "length_class"]
_LAYOUT_SCHEMA = pa.schema(
    {
        "dimension": pa.int32(),
        "length_class": pa.int64(),
        "first_shard": pa.int64(),
        "shards": pa.int64(),
        "longest": pa.float64(),
    }
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(x * scale)``. Non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 20_000,
    block_rows: int = 20_000,
    coordinate_cosine: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors are integer arrays; see ``quantize``. Each task processes about ``shard_rows`` corpus rows and
    ``block_rows`` queries. Buckets use coordinate pruning where the local cosine threshold is at least
    ``coordinate_cosine``, and norm pruning otherwise. These three parameters do not affect the result.

    Ties are broken by the smaller id, and scores are clamped to the 64-bit range. A query is compared with rows of the
    same dimension, excluding the row with its own id. Rows and queries with a null id, vector or component are
    dropped; zero vectors are kept. Rows are deduplicated by id, keeping the lexicographically greatest vector. Other
    columns are ignored, and empty input returns an empty result.
    """
    if k < 1 or not 0 < coordinate_cosine <= 1:
        raise ValueError(
            "k must be positive, and coordinate_cosine above 0 and at most 1"
        )
    corpus_vectors, query_vectors = (
        checkpoint_table(_with_norms(df, id_col, vector_col))
        for df in (corpus, queries)
    )
    layout = _plan_shard_layout(corpus_vectors, shard_rows)
    shard = col("first_shard") + pmod(xxhash64("id"), "shards")
    corpus_vectors = join_lookup(corpus_vectors, layout, _NORM_CLASS_KEYS).select(
        *corpus_vectors.columns, shard.alias("shard")
    )
    num_blocks = max(1, ceil(query_vectors.count() / block_rows))

    def search(shards: DataFrame, routed_queries: DataFrame) -> DataFrame:
        return search_shards(
            shards,
            routed_queries,
            num_blocks,
            lambda *tables: _search_shard(*tables, k, coordinate_cosine),
            "int64",
        )

    initial_queries = query_vectors.selectExpr(
        "*", "0L AS shard", "CAST(NULL AS double) AS threshold"
    )
    initial_hits = checkpoint_table(
        merge_hits(search(corpus_vectors.filter("shard = 0"), initial_queries), k)
    )
    thresholds = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id AS id", "double(score) AS threshold"
    )
    routed_queries = _route_to_remaining_shards(
        query_vectors.join(thresholds, "id", "left"), layout
    )
    return merge_hits(
        initial_hits.drop("rank").unionByName(
            search(corpus_vectors.filter("shard > 0"), routed_queries)
        ),
        k,
    )


def _with_norms(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    norm_class = floor(log(1 / norm_buckets.BUCKET_NORM_RATIO, col("length") + 1))
    valid_vectors = get_valid_vectors(df, id_col, vector_col, "bigint")
    return valid_vectors.withColumn("length", norm).withColumn(
        "length_class", norm_class
    )


def _plan_shard_layout(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """Assign a range of shards to each norm class. Small classes share a shard, and large ones span several.

    Collecting the classes to the driver is safe: there are fewer than 600 per dimension, regardless of row count.
    """
    classes = (
        vectors.groupBy(*_NORM_CLASS_KEYS)
        .agg(count("*").alias("rows"), F.max("length").alias("longest"))
        .collect()
    )
    classes.sort(key=lambda entry: (entry.dimension, -entry.length_class))
    layout = []
    for dimension, entries in groupby(classes, lambda entry: entry.dimension):
        next_shard, remaining_capacity = 0, 0
        for entry in entries:
            num_shards = ceil(entry.rows / shard_rows)
            if entry.rows > remaining_capacity:
                next_shard = next_shard + num_shards
                remaining_capacity = shard_rows
            remaining_capacity -= ceil(entry.rows / num_shards)
            layout.append(
                dict(
                    zip(
                        _LAYOUT_SCHEMA.names,
                        (
                            dimension,
                            entry.length_class,
                            next_shard - num_shards,
                            num_shards,
                            entry.longest,
                        ),
                    )
                )
            )
    return vectors.sparkSession.createDataFrame(
        pa.Table.from_pylist(layout, _LAYOUT_SCHEMA)
    )


def _route_to_remaining_shards(queries: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate each query to every shard after the first whose norms may be large enough to reach its threshold."""
    class_bounds = struct(
        "longest", (col("first_shard") + col("shards") - 1).alias("last_shard")
    )
    classes = layout.groupBy("dimension").agg(
        collect_list(class_bounds).alias("classes")
    )
    threshold = coalesce("threshold", lit(float("-inf")))
    candidate_classes = F.filter(
        "classes",
        lambda entry: entry["longest"] * col("length") * (1 + 1e-9) >= threshold,
    )
    last_shard = array_max(candidate_classes["last_shard"])
    shards = when(last_shard > 0, sequence(lit(1), last_shard))
    return join_lookup(queries, classes, ["dimension"]).select(
        *queries.columns, explode(shards).alias("shard")
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, coordinate_cosine: float
) -> pa.Table:
    shard_vectors, query_vectors = (
        norm_buckets.Vectors(
            table["id"].to_numpy(), as_matrix(table), table["length"].to_numpy()
        )
        for table in (shard, queries)
    )
    thresholds = pc.fill_null(queries["threshold"], -np.inf).to_numpy()
    hits = norm_buckets.find_top_products(
        shard_vectors, query_vectors, thresholds, k, coordinate_cosine
    )
    return pa.concat_tables(
        pa.table(list(columns), ["query_id", "vec_id", "score"]) for columns in hits
    )
