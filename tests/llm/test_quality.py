import json

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, struct, when
from pytest import approx

from meterflow.llm import queries
from meterflow.llm.quality import filter_by_quality, score_quality, train_quality_model
from meterflow.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from meterflow.llm.tables import read_table
from meterflow.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    create_df,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_for_short_text(spark):
    actual = (
        create_df(spark, [(1, "Go go go\n\n42 ##\nÉtés fini.")])
        .select(text_statistics(col("text")))
        .first()[0]
    )
    expected = {
        "word_length": 19 / 7,
        "letter_share": 14 / 19,
        "capital_share": 2 / 14,
        "digit_share": 2 / 19,
        "stop_share": 1 / 19,
        "symbol_share": 2 / 19,
        "plain_word_share": 4 / 7,
        "short_word_share": 5 / 7,
        "distinct_word_share": 6 / 7,
        "top_word_share": 2 / 7,
        "stutter_share": 1 / 7,
        "finished_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == approx(expected)


def test_learns_conjunction_from_noisy_labels_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(3000) for name in "abcd"} for _ in range(2)
    )

    def compute_true_labels(features: dict) -> np.ndarray:
        return (features["a"] > 0.4) & (features["b"] <= 0.7)

    labels = (compute_true_labels(train_features) ^ (rng.random(3000) < 0.05)).astype(
        float
    )
    model = RuleEnsemble.from_dict(
        json.loads(
            json.dumps(
                fit_rule_ensemble(train_features, labels, penalty=0.005).to_dict()
            )
        )
    )
    assert (
        0
        < len(model.weights)
        < min(
            15, len(fit_rule_ensemble(train_features, labels, penalty=0.0002).weights)
        )
    )

    scores = (
        spark.createDataFrame(pa.table(test_features))
        .select(model.probability(struct("*")))
        .toArrow()[0]
        .to_numpy()
    )
    terms = (
        weight * np.all([condition.holds(test_features) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert scores == approx(1 / (1 + np.exp(-model.intercept - sum(terms))))
    assert ((scores > 0.5) == compute_true_labels(test_features)).mean() > 0.98


def test_scoring_and_filtering_handle_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(n, 60) if n % 2 else f"BUY{n}!! " * 60) for n in range(80)
    ]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (999, 0),
    ]
    model = train_quality_model(
        with_colliding_columns(create_df(spark, rows * 2)),
        with_colliding_columns(create_df(spark, labels, LABELS_SCHEMA)),
        max_training_rows=60,
    )

    edge_case_rows = [
        (1, generate_text("new", 60)),
        (None, generate_text("new", 60)),
        (2, "WIN!! " * 200_000),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    docs_df = with_colliding_columns(create_df(spark, edge_case_rows))
    good_score, duplicate_score, spam_score, *blank_scores = (
        row.score for row in score_quality(docs_df, model).collect()
    )
    assert (
        good_score == duplicate_score > 0.9
        and spam_score < 0.5
        and len(set(blank_scores)) == 1
        and 0 <= blank_scores[0] <= 1
    )
    retained_rows = filter_by_quality(
        docs_df.filter("text != ''"), model, 0.5
    ).collect()
    assert [row.doc_id for row in retained_rows] == [1, None] and all(
        map(preserves_colliding_columns, retained_rows)
    )


def test_score_defaults_to_half_without_labels(spark):
    model = train_quality_model(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(create_df(spark, [(1, "any")]), model).first().score == 0.5
    assert score_quality(create_df(spark, []), model).collect() == []


def test_per_class_recall_is_high_on_held_out_sample_documents(spark, large_dir):
    labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "quality"))
    held_out = queries.quality_scores(spark, large_dir).filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            > 0.97
        )


def test_held_out_labels_do_not_affect_the_model(spark, small_dir, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = read_table(spark, small_dir, "labels")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, small_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert queries.quality_model(spark, tmp_path) == queries.quality_model(
        spark, small_dir
    )
