import numpy as np
import pytest

from meterflow.llm import hnsw, norm_buckets, queries, queries_sql
from meterflow.llm.nearest_neighbours import build_index, search_index
from meterflow.llm.top_products import quantize, top_inner_products
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    run_sql,
    read_sample_rows,
    create_df,
    with_colliding_columns,
)

FLOAT_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        scores = sorted(
            (-np.cumsum(np.array(vector, object) * query)[-1], vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("shape", ["sphere", "varied lengths", "tight cluster"])
def test_single_hnsw_graph_reaches_90_percent_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32))
    if shape == "varied lengths":
        vectors *= rng.lognormal(0, 0.7, (3000, 1))
    if shape == "tight cluster":
        vectors[::3] = vectors[0] + rng.normal(0, 0.01, (1000, 32))
    graph = hnsw.Graph.build(vectors, 16, 64, rng)
    candidates = graph.search(hnsw.normalise_vectors(vectors[:200])[0], 128)
    ground_truth = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, candidates)
            ]
        )
        >= 0.9
    )
    assert len(graph.layer_sizes) > 1 and graph.neighbours.ndim == 1


def test_sample_embeddings_reach_target_recall_with_exact_scores(spark, large_dir):
    ids, vectors = map(
        np.array, zip(*read_sample_rows(large_dir, "embeddings", "vec_id", "embedding"))
    )
    scores = {
        q: dict(zip(ids, np.cumsum(vectors * query, axis=1)[:, -1]))
        for q, query in zip(ids, vectors)
        if q % 20 == 0
    }
    ground_truth = {
        (q, n)
        for q, row in scores.items()
        for n in sorted(set(row) - {q}, key=row.get)[-20:]
    }
    neighbours = queries.approximate_neighbours(spark, large_dir).collect()
    assert len(neighbours) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)
    assert all(row.score == scores[row.query_id][row.vec_id] for row in neighbours)


def test_persisted_index_search_breaks_ties_across_shards_and_skips_invalid_rows(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    valid_rows = [
        (n, [1.0, 2.0, 0.5] if n % 3 == 0 else rng.normal(size=3).tolist())
        for n in range(150)
    ]
    valid_rows += [(200, [1.0, 1.0]), (201, [-2.0, 0.0]), (202, [5.0])]
    edge_case_rows = [
        (300, None),
        (301, []),
        (302, [0.0] * 3),
        (303, [1.0, None, 1.0]),
        (None, [9.0] * 3),
        valid_rows[1],
        valid_rows[3],
    ]
    edge_case_rows += [(304, [float("nan"), 1.0, 1.0]), (305, [float("inf"), 1.0, 1.0])]
    vectors_df = with_colliding_columns(
        create_df(spark, valid_rows + edge_case_rows, FLOAT_VECTOR_SCHEMA)
    )
    build_index(vectors_df, shard_rows=40).write.parquet(str(tmp_path / "index"))
    neighbours_df = search_index(
        spark.read.parquet(str(tmp_path / "index")), vectors_df, 5, block_rows=60
    )
    assert collect_sorted(neighbours_df) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_coordinate_pruning_drops_most_directions_without_false_negatives():
    directions = hnsw.normalise_vectors(
        np.random.default_rng(2).normal(size=(2000, 6))
    )[0].astype(float)
    feasible_mask = norm_buckets.compute_feasible_mask(
        directions, directions[:50], np.full(50, 0.92)
    )
    assert feasible_mask[directions[:50] @ directions.T >= 0.92].all()
    assert feasible_mask.mean() < 0.2


@pytest.mark.parametrize("coordinate_cosine", [0.01, 0.9, 1.0])
def test_both_pruning_strategies_match_brute_force(spark, coordinate_cosine):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(500, 5)) * rng.lognormal(3, 1, (500, 1))).astype(int)
    vectors[::3], vectors[::50], vectors[:, 0] = vectors[1], 0, np.abs(vectors[:, 0])
    rows = list(enumerate(vectors.tolist()))
    query_rows = rows[::10] + [(1000, [-9, 0, 0, 0, 0]), (1001, [0] * 5)]
    input_dfs = (
        create_df(spark, input_rows, INTEGER_VECTOR_SCHEMA)
        for input_rows in (rows, query_rows)
    )
    neighbours_df = top_inner_products(
        *input_dfs, 7, shard_rows=70, block_rows=30, coordinate_cosine=coordinate_cosine
    )
    assert collect_sorted(neighbours_df) == brute_force_top_k(rows, query_rows, 7)


def test_exact_search_exceeds_double_precision_and_skips_invalid_rows(strained_spark):
    valid_rows = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, [0, 0]),
        (5, [-1, -1]),
        (6, [1, 2, 3]),
    ]
    edge_case_rows = [
        (7, None),
        (8, [1, None]),
        (None, [5, 5]),
        valid_rows[0],
        (9, [2**62]),
        (10, [2**62]),
        (11, []),
        (12, []),
    ]
    vectors_df = with_colliding_columns(
        create_df(strained_spark, valid_rows + edge_case_rows, INTEGER_VECTOR_SCHEMA)
    )
    expected = [
        (9, 1, 10, 2**63 - 1),
        (10, 1, 9, 2**63 - 1),
        (11, 1, 12, 0),
        (12, 1, 11, 0),
    ]
    assert (
        collect_sorted(top_inner_products(vectors_df, vectors_df, 10, shard_rows=2))
        == brute_force_top_k(valid_rows, valid_rows, 10) + expected
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = create_df(
        spark,
        [(1, [0.5, -0.0001, float("nan"), float("-inf"), None])],
        FLOAT_VECTOR_SCHEMA,
    )
    assert vectors_df.select(quantize("embedding", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
    ]


def test_empty_inputs_return_no_neighbours(spark):
    float_df = create_df(spark, [], FLOAT_VECTOR_SCHEMA)
    integer_df = create_df(spark, [], INTEGER_VECTOR_SCHEMA)
    assert search_index(build_index(float_df), float_df, 3).collect() == []
    assert top_inner_products(integer_df, integer_df, 3).collect() == []


def test_exact_neighbours_of_sample_embeddings_match_reference_sql(spark, large_dir):
    expected = run_sql(queries_sql.EXACT_NEIGHBOURS_SQL, large_dir, "embeddings")
    assert_same_table(queries.exact_neighbours(spark, large_dir).toArrow(), expected)
