import re
from collections import Counter, defaultdict

import pytest
from pytest import approx

from meterflow.llm import queries
from meterflow.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    get_executed_plan,
    preserves_colliding_columns,
    read_sample_rows,
    create_df,
    with_colliding_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_df(
        spark,
        [(1, "", source) for source in ("b", None, "😀", "B", "", "￮", "b", "null")],
        DOCS_SCHEMA,
    )
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == {
        "": 3,
        "B": 1,
        "b": 2,
        "null": 3,
        "￮": 1,
        "😀": 2,
        None: 3,
    }


def test_excess_quota_is_redistributed_until_no_source_exceeds_its_cap(strained_spark):
    doc_counts = {"tiny": 5, "small": 45, "hot": 150, None: 90, "unweighted": 10}
    rows = [
        (n, " ten words " * 5, source)
        for n, source in enumerate(Counter(doc_counts).elements())
    ]
    weights_df = create_df(
        strained_spark,
        [("tiny", 3), ("small", 1), ("hot", 2), (None, 1), ("absent", 9)],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(
        create_df(strained_spark, rows, DOCS_SCHEMA), weights_df, total_share=1.5
    ).collect()
    targets, sampled_words = {}, Counter()
    for row in plan:
        targets[rows[row.doc_id][2]] = row.target
        sampled_words[rows[row.doc_id][2]] += row.size * row.copies
    assert targets == approx(
        {"tiny": 100, "small": 900, "hot": 7000 / 3, None: 3500 / 3, "unweighted": 0}
    )
    assert all(
        abs(sampled_words[source] - targets[source]) < 10 for source in doc_counts
    )


def test_hot_source_sample_meets_target_and_is_independent_of_partitioning(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "repeat('w ', 20 + id % 3) AS text", "'hot' AS source"
    )
    weights_df = create_df(spark, [("hot", 1)], WEIGHTS_SCHEMA)

    def collect_copy_counts(df, seed: int) -> list[int]:
        return [
            row.copies
            for row in sorted(
                plan_mix(df, weights_df, total_share=0.37, seed=seed).collect()
            )
        ]

    baseline = collect_copy_counts(docs_df, 0)
    assert sum(baseline) == 2220 and set(baseline) == {0, 1}
    assert (
        baseline
        == collect_copy_counts(docs_df.repartition(7), 0)
        != collect_copy_counts(docs_df, 1)
    )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (None, "x y", None),
        (3, "z", "a"),
        (3, "z", "a"),
        (4, "w " * 200_000, "b"),
    ]
    docs_df = with_colliding_columns(create_df(spark, rows, DOCS_SCHEMA))
    mixed_rows = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (1,)), total_share=5
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {None: 2, 3: 4, 4: 2}
    assert all(map(preserves_colliding_columns, mixed_rows))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs_df = create_df(spark, rows, DOCS_SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []


def test_each_sample_source_is_within_one_document_of_its_target(spark, medium_dir):
    result_df = queries.source_mix(spark, medium_dir)
    plan_by_id = {row.doc_id: row for row in result_df.collect()}
    rows_by_source = defaultdict(list)
    for doc_id, text, source in read_sample_rows(
        medium_dir, "documents", "doc_id", "text", "source"
    ):
        assert (
            plan_by_id[doc_id].size == len(text.encode().split())
            and plan_by_id[doc_id].copies <= 2
        )
        rows_by_source[source].append(plan_by_id[doc_id])
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )
    assert sum(rows[0].target for rows in rows_by_source.values()) == approx(
        1.5 * sum(r.size for r in plan_by_id.values())
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )
