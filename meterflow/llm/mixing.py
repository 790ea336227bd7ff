"""Mix sources to target weights with systematic sampling, using only DataFrame functions.

If a source's target is 1.4 times its word count, each of its documents has 1.4 expected copies. Expected copies are
accumulated in a running sum from a random offset, and a document is emitted once for each integer the sum crosses
at that document. Documents are ordered roughly from longest to shortest, so rounding one up is offset by rounding
down another of similar size.

No task processes an entire source. Documents are bucketed into size classes, which are hash-partitioned into cells.
Cell offsets come from an aggregation, so a row-level window is only needed within each cell. Both rows per cell and
cells per class grow with the square root of the class's row count: ten billion documents give 800,000 rows per cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from meterflow.llm.columns import sanitize_text, word_count
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint_table

# Decimal sums are exact, so results do not depend on partitioning.
_COPIES_TYPE = "decimal(24,12)"
_COPIES_SUM_TYPE = "decimal(32,12)"
_OFFSET_STEPS = 10**9

_CLASSES_PER_DOUBLING = 8
_MAX_UNSPLIT_ROWS = 64
_SIZE_CLASS_KEYS = ["source_key", "size_class"]
_CELL_KEYS = [*_SIZE_CLASS_KEYS, "part"]


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` by cycling through ``pattern`` in code point order, nulls last."""
    sort_order = col("source").asc_nulls_last()
    sources = docs.select(col(source_col).cast("string").alias("source")).distinct()
    partitioned = checkpoint_table(
        sources.repartitionByRange(sort_order).withColumn("range", spark_partition_id())
    )
    # The unpartitioned window is safe because its input has only one row per shuffle partition.
    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_count.alias("start"))
    )
    position = (
        col("start")
        + row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = get(
        lit([float(weight) for weight in pattern]),
        (position % len(pattern)).cast("int"),
    )
    return partitioned.join(broadcast(partition_offsets), "range").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return each row's ID, ``size`` in words, ``source_size``, source ``target`` and number of ``copies``.

    See ``mix_sources`` for options and edge case handling.
    """
    plan = _with_copies(docs, weights, col(id_col), id_col=id_col, **options)
    return plan.select(
        col("payload").alias(id_col), "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample ``docs`` to match the source weights, preserving all columns.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``total_share`` times the total word count is
    allocated by weight. Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed to the other sources. Results are deterministic for a given ``seed``. A source deviates from its
    target by at most roughly its longest document. ``id_col``, ``text_col`` and ``source_col`` name the input columns.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null or blank texts have
    size 0 and are never sampled. Rows with null IDs and duplicate rows each count as separate documents. Ties in size
    are broken by a hash of the ID and text. Empty input produces empty output.
    """
    plan = _with_copies(docs, weights, struct("*"), **options)
    return plan.select("payload", explode(array_repeat(lit(0), "copies"))).select(
        "payload.*"
    )


def _with_copies(
    docs: DataFrame,
    weights: DataFrame,
    payload: Column,
    *,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    if total_share < 0 or max_repeats < 0:
        raise ValueError("total_share and max_repeats must not be negative")
    docs_with_size = docs.select(
        payload.alias("payload"),
        _source_key(source_col).alias("source_key"),
        word_count(sanitize_text(text_col)).alias("size"),
        xxhash64(lit(seed), id_col, text_col).alias("draw"),
    ).withColumn("size_class", floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING))
    doc_sizes = checkpoint_table(docs_with_size.drop("payload"))

    size_classes = doc_sizes.groupBy(*_SIZE_CLASS_KEYS).agg(
        ceil(sqrt(count("*") / _MAX_UNSPLIT_ROWS)).alias("parts")
    )
    targets = _compute_source_targets(doc_sizes, weights, total_share, max_repeats)
    size_classes = checkpoint_table(size_classes.join(targets, "source_key"))

    cells = (
        _assign_cells(doc_sizes, size_classes)
        .groupBy(*_CELL_KEYS)
        .agg(F.sum("expected").cast(_COPIES_TYPE).alias("expected"))
    )
    source_window = Window.partitionBy("source_key").orderBy(desc("size_class"), "part")
    offset = (
        pmod(xxhash64(lit(seed), "source_key"), _OFFSET_STEPS) / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    cell_starts = checkpoint_table(
        cells.select(
            *_CELL_KEYS,
            (offset + _exclusive_running_sum(source_window)).alias("cell_start"),
        )
    )

    cell_window = Window.partitionBy(*_CELL_KEYS).orderBy(desc("size"), "draw")
    return (
        join_lookup(
            _assign_cells(docs_with_size, size_classes), cell_starts, _CELL_KEYS, "left"
        )
        .withColumn("start", col("cell_start") + _exclusive_running_sum(cell_window))
        .withColumn(
            "copies",
            (floor(col("start") + col("expected")) - floor("start")).cast("int"),
        )
    )


def _source_key(col_name: str) -> Column:
    """Encode the source column as a non-null join key."""
    return coalesce(concat(lit("="), col(col_name).cast("string")), lit(""))


def _exclusive_running_sum(window: Window) -> Column:
    running_sum = F.sum("expected").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_sum.cast(_COPIES_SUM_TYPE) - col("expected")


def _assign_cells(df: DataFrame, size_classes: DataFrame) -> DataFrame:
    """Add each row's ``expected`` number of copies and its hash partition (``part``) within its size class."""
    expected_copies = (
        when(col("size") > 0, try_divide("target", "source_size"))
        .otherwise(0)
        .cast(_COPIES_TYPE)
    )
    return join_lookup(df, size_classes, _SIZE_CLASS_KEYS, "left").withColumns(
        {"part": pmod("draw", "parts"), "expected": expected_copies}
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's size and target word count by water-filling.

    The allocation per unit of weight is increased until no additional source reaches its cap.
    """
    source_weights = weights.groupBy(_source_key("source").alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint_table(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    cap = col("source_size") * float(max_repeats)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        num_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(total_share)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight").cast(_COPIES_SUM_TYPE))).cast(
                "double"
            ),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return sources.select(
                "source_key",
                "source_size",
                least(cap, words_per_weight * col("weight")).alias("target"),
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped
