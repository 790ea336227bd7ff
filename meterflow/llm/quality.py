"""Score document quality with a sparse rule ensemble over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from meterflow.llm.columns import sanitize_text
from meterflow.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from meterflow.llm.text_statistics import STATISTIC_NAMES, text_statistics


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    **fit_options,
) -> RuleEnsemble:
    """Train a binary classifier on ``docs`` and their 0/1 ``labels``. Features are derived from the text only.

    Training uses at most ``max_training_rows`` labelled documents, sampled by id hash. This bounds both the broadcast
    ids and the statistics collected to the driver. ``fit_options`` are passed to ``fit_rule_ensemble``.

    Labels other than 0 and 1, and labels with a null id or no matching document, are ignored. Duplicate labels for an
    id are averaged, and documents are deduplicated by id. With no labels, the model scores every text 0.5.
    """
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_training_rows)
    )
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .select("id", "label", text_statistics(col("text")).alias("statistics"))
        .groupBy("id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .select("id", "label", "statistics.*")
        .toArrow()
        .sort_by("id")
    )
    features = {name: examples[name].to_numpy() for name in STATISTIC_NAMES}
    return fit_rule_ensemble(features, examples["label"].to_numpy(), **fit_options)


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add the probability of label 1 to ``docs`` as ``output_col``, replacing any existing column of that name.

    Each row is scored on its full text and keeps its other columns; no shuffle is needed. Null text is treated as
    empty, and identical texts get identical scores.
    """
    with_statistics = docs.withColumn(
        output_col, text_statistics(sanitize_text(text_col))
    )
    return with_statistics.withColumn(output_col, model.probability(col(output_col)))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(
        model.probability(text_statistics(sanitize_text(text_col))) >= min_score
    )
