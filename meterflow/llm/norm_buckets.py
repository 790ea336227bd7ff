"""Exact top-k inner product search within a shard, pruning buckets of vectors with similar norms.

A vector can reach a query's score threshold only if their cosine similarity is at least the threshold divided by the
product of their norms. Using a bucket's largest norm gives its local cosine threshold. Above 1, the bucket is
skipped. Near 1, each coordinate of a match is restricted to a narrow interval. At lower values the intervals prune
nothing, so vectors are pruned by norm only. Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: fast
retrieval of large entries in a matrix product" (2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterflow.llm.vectors import select_top_k_hits

# Minimum ratio of the smallest to the largest norm in a bucket, unless the bucket would be below the minimum size.
BUCKET_NORM_RATIO = 0.9
_BUCKET_SIZE_RANGE = (32, 1024)
_FOCUS_COORDINATES = 4
_QUERY_BATCH_SIZE = 256
_MAX_PAIR_COMPONENTS = 1 << 20
# Pruning bounds are relaxed by this margin, which exceeds their floating-point error.
_TOLERANCE = 1e-6
_LONG_MAX = 2**63 - 1


class Vectors(NamedTuple):
    """Integer vectors with their IDs and norms (``lengths``)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[rows] for column in self))

    @property
    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


def find_top_products(
    corpus: Vectors,
    queries: Vectors,
    thresholds: np.ndarray,
    k: int,
    coordinate_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query IDs, corpus IDs and scores covering each query's top ``k`` hits that meet its threshold."""
    corpus = corpus.take(np.argsort(-corpus.lengths, kind="stable"))
    for start in range(0, len(thresholds), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        yield _scan_buckets(
            corpus, queries.take(batch), thresholds[batch].copy(), k, coordinate_cosine
        )


def _split_by_norm(norms: np.ndarray) -> Iterator[slice]:
    start, negated_norms = 0, -norms
    while start < len(norms):
        num_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * BUCKET_NORM_RATIO, "right"
            )
            - start
        )
        stop = start + int(np.clip(num_similar, *_BUCKET_SIZE_RANGE))
        yield slice(start, stop)
        start = stop


def _scan_buckets(
    corpus: Vectors,
    queries: Vectors,
    thresholds: np.ndarray,
    k: int,
    coordinate_cosine: float,
):
    """Scan buckets in descending norm order, raising each query's threshold to its current k-th best score."""
    hits = np.empty((3, 0), np.int64)
    for rows in _split_by_norm(corpus.lengths):
        bucket = corpus.take(rows)
        local_thresholds = (
            thresholds / np.maximum(queries.lengths * bucket.lengths[0], 0.5)
            - _TOLERANCE
        )
        use_coordinates = local_thresholds >= coordinate_cosine
        for search_fn, selected in (
            (
                _search_with_coordinate_pruning,
                use_coordinates & (local_thresholds <= 1),
            ),
            (_search_with_norm_pruning, ~use_coordinates),
        ):
            if len(selected := np.flatnonzero(selected)):
                query_indices, vector_indices, scores = search_fn(
                    bucket, queries.take(selected), local_thresholds[selected], k
                )
                new_hits = np.array(
                    [selected[query_indices], bucket.ids[vector_indices], scores]
                )
                hits = np.hstack(
                    [
                        hits,
                        new_hits[
                            :,
                            (new_hits[1] != queries.ids[new_hits[0]])
                            & (scores >= thresholds[new_hits[0]]),
                        ],
                    ]
                )
        top_indices, ranks = select_top_k_hits(*hits, k)
        hits = hits[:, top_indices]
        thresholds[hits[0, ranks == k - 1]] = hits[2, ranks == k - 1]
    return queries.ids[hits[0]], hits[1], hits[2]


def _search_with_norm_pruning(
    bucket: Vectors, queries: Vectors, local: np.ndarray, k: int
):
    """Score the vectors whose norm is large enough for at least one query, using a single matrix product."""
    num_candidates = np.count_nonzero(
        bucket.lengths >= max(local.min(), 0) * bucket.lengths[0]
    )
    dtype = _choose_exact_dtype(bucket, queries)
    scores = _to_int64_scores(
        queries.values.astype(dtype) @ bucket.values[:num_candidates].astype(dtype).T
    )
    # Keep the top k + 1, since they may include the query's own row.
    cutoff_index = max(num_candidates - k - 1, 0)
    query_indices, vector_indices = np.nonzero(
        scores >= np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    )
    return query_indices, vector_indices, scores[query_indices, vector_indices]


def _search_with_coordinate_pruning(
    bucket: Vectors, queries: Vectors, local: np.ndarray, _: int
):
    """Score the vectors whose directions are within the feasible intervals of each query's largest coordinates."""
    query_indices, vector_indices = np.nonzero(
        compute_feasible_mask(bucket.directions, queries.directions, local)
    )
    dtype = _choose_exact_dtype(bucket, queries)
    batch_size = max(1, _MAX_PAIR_COMPONENTS // bucket.values.shape[1])
    query_values = queries.values.astype(dtype)
    bucket_values = bucket.values.astype(dtype)
    scores = np.empty(len(vector_indices), np.int64)
    for start in range(0, len(vector_indices), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = _to_int64_scores(
            (
                query_values[query_indices[batch]]
                * bucket_values[vector_indices[batch]]
            ).sum(axis=1)
        )
    return query_indices, vector_indices, scores


def compute_feasible_mask(
    directions: np.ndarray, query_directions: np.ndarray, cosine_thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the directions that may reach each query's cosine threshold.

    By the triangle inequality, two directions' angles to any axis differ by at most the angle between them.
    """
    max_angles = np.arccos(cosine_thresholds)
    coordinates = np.ascontiguousarray(directions.T)
    is_feasible = np.ones((len(cosine_thresholds), len(directions)), bool)
    for focus_dims in np.argsort(-np.abs(query_directions), axis=1).T[
        :_FOCUS_COORDINATES
    ]:
        axis_angles = np.arccos(
            np.clip(query_directions[np.arange(len(focus_dims)), focus_dims], -1, 1)
        )
        low = np.cos(np.minimum(axis_angles + max_angles, np.pi))
        high = np.cos(np.maximum(axis_angles - max_angles, 0))
        is_feasible &= (coordinates[focus_dims] >= low[:, None] - _TOLERANCE) & (
            coordinates[focus_dims] <= high[:, None] + _TOLERANCE
        )
    return is_feasible


def _choose_exact_dtype(bucket: Vectors, queries: Vectors) -> type:
    """Return a dtype that computes the inner products exactly.

    Partial sums are bounded by the product of the norms, so float64 is exact while that product is below 2 ** 52.
    """
    return np.float64 if queries.lengths.max() * bucket.lengths[0] < 2**52 else object


def _to_int64_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, -_LONG_MAX, _LONG_MAX)
        if products.dtype == object
        else products
    ).astype(np.int64)
