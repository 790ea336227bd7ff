"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Rows are hash-partitioned into shards by ID, so heavily duplicated vectors do not cause skew. Identical vectors within
a shard share one graph node. Each shard is stored as one row of flat arrays, so the index is a regular DataFrame
that can be written to Parquet and searched later. Each block of queries is run against every shard's graph, and the
top hits are merged across shards.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exists, explode, lit, pmod, sequence, xxhash64

from meterflow.llm import hnsw
from meterflow.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from meterflow.llm.vectors import (
    as_matrix,
    select_top_k_hits,
    merge_hits,
    search_shards,
    repartition_and_group,
    get_valid_vectors,
)
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint_table

INDEX_SCHEMA = (
    "dimension int, shard bigint, degree int, layer_sizes array<bigint>, neighbours array<int>, "
    "vectors array<double>, ids array<bigint>, id_offsets array<bigint>"
)


def build_index(
    df: DataFrame,
    *,
    shard_rows: int = 10_000,
    degree: int = 16,
    build_beam: int = 64,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Index all valid rows in shards of about ``shard_rows`` rows and checkpoint the result to shared storage.

    Rows are skipped if their ID or vector is null, or if the vector is empty, all zeros or has a null or non-finite
    component. Duplicate IDs are deduplicated by keeping the greatest vector. Vectors of different dimensions go to
    separate shards. Other columns are ignored. Empty input produces an empty index.
    """
    if degree < 2 or not 1 <= shard_rows <= 1_000_000:
        raise ValueError(
            "degree must be at least 2, and shard_rows from 1 to a million"
        )
    vectors = checkpoint_table(_filter_nonzero_vectors(df, id_col, vector_col))
    shard_counts = vectors.groupBy("dimension").agg(
        F.ceil(count("*") / shard_rows).alias("shards")
    )
    sharded_vectors = join_lookup(vectors, shard_counts, ["dimension"]).withColumn(
        "shard", pmod(xxhash64("id"), "shards")
    )
    shards = repartition_and_group(sharded_vectors, "dimension", "shard")
    return checkpoint_table(
        shards.applyInArrow(
            lambda shard: _build_shard_index(shard, degree, build_beam, seed),
            INDEX_SCHEMA,
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 128,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A larger ``beam`` improves recall but takes longer. Scores are exact, accumulated in double precision in component
    order, and ties go to the smaller ID. Each query is matched against indexed vectors of the same dimension,
    excluding its own ID. Invalid and duplicate queries are handled as in ``build_index``.
    """
    valid_queries = checkpoint_table(
        _filter_nonzero_vectors(queries, id_col, vector_col)
    )
    last_shards = index.groupBy("dimension").agg(F.max("shard").alias("last_shard"))
    shard_queries = join_lookup(valid_queries, last_shards, ["dimension"]).select(
        *valid_queries.columns, explode(sequence(lit(0), "last_shard")).alias("shard")
    )
    num_blocks = max(1, ceil(valid_queries.count() / block_rows))
    beam_width = max(beam, k + 1)
    return merge_hits(
        search_shards(
            index,
            shard_queries,
            num_blocks,
            lambda *tables: _search_shard(*tables, k, beam_width),
            "double",
        ),
        k,
    )


def _filter_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return get_valid_vectors(
        df.filter(exists(vector_col, lambda x: x != 0)), id_col, vector_col, "double"
    )


def _build_shard_index(shard: pa.Table, degree: int, beam: int, seed: int) -> pa.Table:
    """Build the index row for one shard. The result is independent of input row order."""
    rng = np.random.default_rng(seed)
    ids = shard["id"].to_numpy()
    vectors, nodes = np.unique(as_matrix(shard), axis=0, return_inverse=True)
    permutation = rng.permutation(len(vectors))
    vectors = vectors[permutation]
    nodes = np.argsort(permutation)[nodes.ravel()]
    graph = hnsw.Graph.build(vectors, degree, beam, rng)
    arrays = {
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
        "vectors": vectors.ravel(),
        "ids": ids[np.lexsort((ids, nodes))],
        "id_offsets": lengths_to_offsets(np.bincount(nodes)),
    }
    metadata = {
        "dimension": shard["dimension"][:1],
        "shard": shard["shard"][:1],
        "degree": pa.array([degree], pa.int32()),
    }
    return pa.table(
        metadata
        | {
            name: to_list_array(values, lengths_to_offsets([len(values)]))
            for name, values in arrays.items()
        }
    )


def _search_shard(shard: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    layer_sizes, neighbours, vectors, ids, id_offsets = (
        shard[name][0].values.to_numpy()
        for name in ("layer_sizes", "neighbours", "vectors", "ids", "id_offsets")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = hnsw.Graph(
        *hnsw.normalise_vectors(vectors),
        shard["degree"][0].as_py(),
        layer_sizes,
        neighbours,
    )
    node_components = np.ascontiguousarray(vectors.T)
    hits = []
    for start in range(0, queries.num_rows, hnsw.BATCH_SIZE):
        batch = queries.slice(start, hnsw.BATCH_SIZE)
        query_vectors = as_matrix(batch)
        candidates = graph.search(hnsw.normalise_vectors(query_vectors)[0], beam)
        scores = np.zeros(candidates.shape)
        for query_component, node_component in zip(query_vectors.T, node_components):
            scores += query_component[:, None] * node_component[candidates]

        rows, cols = np.nonzero(candidates >= 0)
        nodes = candidates[rows, cols]
        # Identical vectors tie, so take the k + 1 smallest IDs per node in case one is the query's own ID.
        id_counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
        query_ids, vec_ids = (
            np.repeat(batch["id"].to_numpy()[rows], id_counts),
            ids[concat_ranges(id_offsets[nodes], id_counts)],
        )
        columns = [
            column[query_ids != vec_ids]
            for column in (query_ids, vec_ids, np.repeat(scores[rows, cols], id_counts))
        ]
        hits.append(
            pa.table(columns, ["query_id", "vec_id", "score"]).take(
                select_top_k_hits(*columns, k)[0]
            )
        )
    return pa.concat_tables(hits)
