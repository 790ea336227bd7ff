"""Approximate nearest neighbour search over load shapes, using a forest of random pivot trees.

Each tree recursively partitions a cell around pivots sampled from its own shapes until the cells reach leaf size.
Meters are compared only within a leaf, so the per-meter cost of a tree does not depend on the number of meters. Cells
too large for one task are split level by level across the cluster; the rest (tiles) are split locally within a task.

The number of trees needed depends on the data. Trees are added until the target recall is reached, measured against
an exact search for a sample of meters.
"""

import math
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    transform,
    xxhash64,
)

from meterflow import settings
from meterflow.models.shapes import distance
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint_table

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_PIVOTS = 8
_INITIAL_NUM_TREES = 4
_NEIGHBOUR_SCHEMA = "meter_id bigint, neighbour_id bigint, distance double"


def find_nearest_meters(
    shapes: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    tile_rows: int = 50_000,
    leaf_rows: int = 256,
    sample_size: int = 256,
) -> DataFrame:
    """Return each meter's approximate ``k`` nearest neighbours, with ``neighbour_rank`` and exact distances.

    ``recall`` is the target fraction of true nearest neighbours, measured on ``sample_size`` meters. Only the sampled
    shapes are collected to the driver. Every meter gets ``k`` neighbours, provided there are that many other meters.
    A task processes at most ``tile_rows`` shapes at a time, and a leaf holds at most ``leaf_rows``.
    """
    if min(tile_rows, leaf_rows) <= 2 * k or sample_size < 1 or not 0 <= recall < 1:
        raise ValueError(
            "tiles and leaves must hold over twice the neighbours, and recall must be measured and below 1"
        )
    # Keep only the first k + 1 meters per distinct shape as candidates; further duplicates cannot improve any result.
    duplicate_rank = row_number().over(Window.partitionBy("shape").orderBy("meter_id"))
    shapes = checkpoint_table(shapes)
    candidates = checkpoint_table(
        shapes.withColumn("copy_no", duplicate_rank).where(col("copy_no") <= k + 1)
    )
    exact_matches = candidates.selectExpr(
        "shape", "meter_id AS neighbour_id", "0D AS distance"
    )
    duplicate_pairs = join_lookup(
        shapes.join(candidates, "meter_id", "left_anti"), exact_matches, ["shape"]
    ).drop("shape")

    num_candidates = candidates.count()
    effective_k = min(k, num_candidates - 1)
    pairs = duplicate_pairs.limit(0)
    if effective_k > 0:
        radii = _compute_exact_knn_radii(candidates, k, sample_size)
        tree_ids = range(_INITIAL_NUM_TREES)
        while True:
            new_pairs = _search_trees(
                candidates, num_candidates, tree_ids, k, tile_rows, leaf_rows
            )
            pairs = checkpoint_table(
                _keep_top_k_neighbours(pairs.unionByName(new_pairs), k).drop(
                    "neighbour_rank"
                )
            )
            hits = (
                pairs.join(broadcast(radii), "meter_id")
                .where("distance <= farthest")
                .count()
            )
            if (
                hits >= recall * effective_k * min(num_candidates, sample_size)
                and pairs.count() == effective_k * num_candidates
            ):
                break
            tree_ids = range(tree_ids.stop, math.ceil(1.5 * tree_ids.stop) + 2)
    ranked = _keep_top_k_neighbours(pairs.unionByName(duplicate_pairs), k)
    return ranked.select("meter_id", "neighbour_rank", "neighbour_id", "distance")


def _compute_exact_knn_radii(
    candidates: DataFrame, k: int, sample_size: int
) -> DataFrame:
    """Return each sampled meter's distance to the ``farthest`` of its exact ``k`` nearest neighbours."""
    sample = (
        candidates.orderBy(xxhash64("meter_id"))
        .limit(sample_size)
        .select("meter_id", "shape")
        .toPandas()
    )
    exact_pairs = candidates.mapInPandas(
        lambda batches: (_brute_force_knn(sample, batch, k) for batch in batches),
        _NEIGHBOUR_SCHEMA,
    )
    return checkpoint_table(
        _keep_top_k_neighbours(exact_pairs, k)
        .groupBy("meter_id")
        .agg(F.max("distance").alias("farthest"))
    )


def _search_trees(
    candidates: DataFrame,
    num_candidates: int,
    tree_ids: range,
    k: int,
    tile_rows: int,
    leaf_rows: int,
) -> DataFrame:
    """Find each meter's nearest neighbours within its leaf in each of the given trees."""
    pending = candidates.select(
        explode(lit(list(tree_ids)).cast("array<bigint>")).alias("cell"),
        "meter_id",
        "shape",
    )
    tiles = pending if num_candidates <= tile_rows else pending.limit(0)
    for level in count() if num_candidates > tile_rows else ():
        cells = checkpoint_table(_split_cells(pending, level))
        oversized_cells = checkpoint_table(
            cells.groupBy("cell").count().where(col("count") > tile_rows)
        )
        tiles = tiles.unionByName(
            join_lookup(cells, oversized_cells, ["cell"], "left_anti")
        )
        if oversized_cells.isEmpty():
            break
        pending = join_lookup(cells, oversized_cells, ["cell"], "left_semi")

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile, rng = tile.sort_values("meter_id"), np.random.default_rng(
            abs(int(tile["cell"].iloc[0]))
        )
        leaves = (
            tile.iloc[indices]
            for indices in iter_leaf_indices(np.stack(tile["shape"]), leaf_rows, rng)
        )
        return pd.concat([_brute_force_knn(leaf, leaf, k) for leaf in leaves])

    repartitioned = tiles.repartition(
        settings.get_shuffle_partitions(candidates.sparkSession), "cell"
    )
    return repartitioned.groupBy("cell").applyInPandas(search_tile, _NEIGHBOUR_SCHEMA)


def _split_cells(cells: DataFrame, level: int) -> DataFrame:
    """Sample pivots in each cell and assign every shape to the child cell of its nearest pivot."""
    sample_rank = row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64("cell", "meter_id"))
    )
    pivots = (
        cells.withColumn("draw", sample_rank)
        .where(col("draw") <= _NUM_PIVOTS)
        .groupBy("cell")
        .agg(collect_list("shape").alias("pivots"))
    )
    return (
        join_lookup(cells, checkpoint_table(pivots), ["cell"])
        .withColumn(
            "distances",
            transform("pivots", lambda pivot: distance(pivot, col("shape"))),
        )
        .withColumn(
            "cell",
            xxhash64(
                "cell", lit(level), array_position("distances", array_min("distances"))
            ),
        )
        .select("cell", "meter_id", "shape")
    )


def iter_leaf_indices(
    shapes: np.ndarray, leaf_rows: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the row indices of each leaf of a random pivot tree. At most ``leaf_rows`` shapes may be identical."""
    stack = [np.arange(len(shapes))]
    while stack:
        indices = stack.pop()
        if len(indices) <= leaf_rows:
            yield indices
            continue
        pivots = shapes[
            rng.choice(
                indices,
                min(_NUM_PIVOTS, math.ceil(len(indices) / leaf_rows)),
                replace=False,
            )
        ]
        nearest_pivot = _relative_squared_distances(shapes[indices], pivots).argmin(
            axis=1
        )
        stack += [indices[nearest_pivot == pivot] for pivot in np.unique(nearest_pivot)]


def _keep_top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("meter_id").orderBy("distance", "neighbour_id")
    )
    deduplicated = pairs.groupBy("meter_id", "neighbour_id").agg(
        F.min("distance").alias("distance")
    )
    return deduplicated.withColumn("neighbour_rank", rank).where(
        col("neighbour_rank") <= k
    )


def _brute_force_knn(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find the nearest ``candidates`` for each meter in ``queries``, excluding self-matches."""
    query_shapes = np.stack(queries["shape"])
    candidate_shapes = np.stack(candidates["shape"])
    num_nearest = min(k + 1, len(candidate_shapes))
    neighbour_indices = np.argpartition(
        _relative_squared_distances(query_shapes, candidate_shapes),
        num_nearest - 1,
        axis=1,
    )[:, :num_nearest].ravel()
    query_indices = np.arange(len(query_shapes)).repeat(num_nearest)
    pairs = pd.DataFrame(
        {
            "meter_id": queries["meter_id"].to_numpy()[query_indices],
            "neighbour_id": candidates["meter_id"].to_numpy()[neighbour_indices],
            "distance": np.linalg.norm(
                query_shapes[query_indices] - candidate_shapes[neighbour_indices],
                axis=1,
            ),
        }
    )
    return pairs[pairs["meter_id"] != pairs["neighbour_id"]]


def _relative_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return squared distances minus a per-query constant. Centering on a candidate preserves numerical precision."""
    queries = queries - candidates[0]
    candidates = candidates - candidates[0]
    return (candidates**2).sum(axis=1) - 2 * queries @ candidates.T
