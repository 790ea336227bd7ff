"""Queries that run the operators on a directory of corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from meterflow.llm import (
    fuzzy_lines,
    main_text,
    mixing,
    near_duplicates,
    nearest_neighbours,
    quality,
    repeated_passages,
    secret_scan,
    tokenizing,
    top_products,
)
from meterflow.llm.rule_ensemble import RuleEnsemble
from meterflow.llm.tables import read_table

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_LIMITS = {"total_share": 1.5, "max_repeats": 2}

_NUM_FOLDS = 5


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding, using the graph index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = nearest_neighbours.build_index(embeddings)
    return nearest_neighbours.search_index(
        index, embeddings.filter("vec_id % 20 = 0"), 20
    )


def dropout_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and flag whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenizing.encode_texts(docs, tokenizing.load_vocabulary()).withColumn(
        "n_tokens", token_count()
    )


def token_count() -> Column:
    """Return the length of ``token_ids``, or 0 if it is null."""
    return coalesce(array_size("token_ids"), lit(0)).cast("long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose four-word shingles have Jaccard similarity of 0.8 or more."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and count the removed lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fuzzy_lines.dedup_lines(docs, removed_col="n_removed")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for credentials, treating each source as an owner and each document as a repository.

    Spans are formatted as ``kind:start:end`` and joined by commas. ``base_sha256`` hashes the base-pattern spans.
    ``spans`` lists those together with the extended-pattern matches that look live and are owner-specific.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(
        docs, owner_col="source", repository_col="doc_id"
    ).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        sha2(format_spans(filter_findings("kind", *secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        *(
            size(filter_findings("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from quality model training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0, lit(False)
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for every 100th embedding, quantized to steps of 1/1024."""
    quantized = top_products.quantize("embedding", 1024)
    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    return top_products.top_inner_products(
        embeddings, embeddings.filter("vec_id % 100 = 0"), 10
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return byte counts, spans and a hash of the kept bytes."""
    return repeated_passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    pages = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size and count the words sampled from each document, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_LIMITS
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )
