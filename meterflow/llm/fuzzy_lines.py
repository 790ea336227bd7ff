"""Corpus-wide exact and fuzzy line deduplication, using only DataFrame functions.

1. Normalise lines and reduce exact duplicates to their first occurrence, with map-side aggregation.
2. Compute a SimHash for each distinct line and split it into pigeonhole blocks. Lines that share a block are
   candidates. The longer a line, the less a changed word affects its signature; digits are ignored in lines with few.
3. Verify candidates by edit similarity: first against one pivot per bucket, then only the pairs that are still not
   connected. This links near-duplicates with about one verification each, without capping bucket size.
4. Signatures miss many similar lines, so also verify all remaining unconnected pairs, unless a lower bound on their
   edit distance rules them out. The result is identical to an all-pairs comparison.
5. Keep the first occurrence in each connected component.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from meterflow.llm import simhash
from meterflow.llm.columns import id_sort_key, sanitize_text
from meterflow.llm.components import (
    connected_components,
    merge_components,
    with_components,
)
from meterflow.llm.edit_candidates import max_allowed_edits, generate_candidate_pairs
from meterflow.llm.tiles import TILE_KEYS, open_tiles
from meterflow.operators.joins import join_lookup
from meterflow.settings import co_partitioned_joins, eager_shuffle_cleanup
from meterflow.storage import checkpoint_batches, checkpoint_table

_ALNUM_CLASSES = r"\p{L}\p{M}\p{N}"
# Matches an already normalised span and the separators after it. Trying runs of a-z first is only an optimisation.
_NORMALISE_PATTERN = rf"\G((?: ?+(?:[a-z]++|[{_ALNUM_CLASSES}]))*+)[^{_ALNUM_CLASSES}]+"

_LINE_HASH_KEYS = ["node", "check"]
_DOCUMENT_KEYS = ["doc", "version"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "line_no"]
_WEIGHT_PER_TILE_ROW = 2400

# Lines are compared in segments: split at long shared words (anchors) up to a maximum line length, then by word count.
_ANCHOR_LENGTH = 7
_MAX_ANCHOR_ALIGNMENT_LENGTH = 20_000
_PASSAGE_WORDS = 100


def normalise(line: Column) -> Column:
    """Lowercase a line, replace each run of non-alphanumeric characters with one space, and trim the result."""
    return trim(regexp_replace(lower(line), _NORMALISE_PATTERN, "$1 "))


def dedup_lines(
    docs: DataFrame,
    *,
    min_similarity: float = 0.8,
    blocks: int = 8,
    drop_emptied: bool = False,
    removed_col: str | None = None,
    tile_rows: int = 500,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across ``docs``, keeping the first of each cluster of similar lines, by id and then position.

    Two normalised lines are linked if ``1 - edit distance / longer length`` is at least ``min_similarity``. No link is
    missed, at a cost quadratic in the number of distinct lines of similar length. Neither ``tile_rows`` nor ``blocks``
    affects the result. Lines whose 252-bit signatures match in one of ``blocks`` blocks are only compared first; a
    block should have more bits than the logarithm of the number of lines.

    ``removed_col`` receives the number of lines removed and overwrites any existing column of that name. With
    ``drop_emptied``, documents that lose all their non-blank lines are dropped. All other rows and columns are kept.

    Lines are split on line feeds. Lines without a letter or digit are always kept, so null and blank texts are
    unchanged. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text are treated as one document and all get the same result. Empty input returns an empty result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    rows = docs.select(
        struct("*").alias("row"),
        id_sort_key(id_col).alias("doc"),
        xxhash64(text_col).alias("version"),
        sanitize_text(text_col).alias("text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        lines = checkpoint_table(_get_distinct_lines(rows), compression="zstd")
        bucket_members = checkpoint_table(
            _get_bucket_members(
                checkpoint_table(_compute_line_signatures(lines)), blocks
            )
        )
        texts = lines.select("node", "line")
        components = _cluster_lines(bucket_members, texts, min_similarity, tile_rows)
    components = _completed_groups(components, texts, min_similarity, tile_rows)

    clustered_lines = join_lookup(
        lines.select("node", *_POSITION_KEYS), components, ["node"], "left"
    )
    first_occurrences = (
        clustered_lines.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min(struct(*_POSITION_KEYS)).alias("place"))
    )
    retained_lines = (
        clustered_lines.filter("component IS NULL")
        .select(*_POSITION_KEYS)
        .union(first_occurrences.select("place.*"))
    )
    retained_by_doc = checkpoint_table(
        retained_lines.groupBy(*_DOCUMENT_KEYS).agg(
            collect_list("line_no").alias("staying")
        )
    )

    annotated_docs = join_lookup(rows, retained_by_doc, _DOCUMENT_KEYS, "left")
    if drop_emptied:
        annotated_docs = annotated_docs.filter(
            isnotnull("staying") | _is_blank(col("text"))
        )
    return _rebuild_documents(annotated_docs, text_col, removed_col)


def _is_blank(text: Column) -> Column:
    return ~text.rlike(f"[{_ALNUM_CLASSES}]")


def _get_distinct_lines(rows: DataFrame) -> DataFrame:
    """Return each distinct normalised ``line`` with its ``node`` id and the position of its first occurrence."""
    return (
        rows.select(
            *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .select(*_POSITION_KEYS, normalise(col("line")).alias("line"))
        .select(
            xxhash64("line").alias("node"),
            F.hash("line").alias("check"),
            struct(*_POSITION_KEYS, "line").alias("at"),
        )
        .groupBy(*_LINE_HASH_KEYS)
        .agg(F.min("at").alias("at"))
        .select(*_LINE_HASH_KEYS, "at.*")
        .filter(col("line") != "")
    )


def _compute_line_signatures(lines: DataFrame) -> DataFrame:
    """Compute the SimHash of each ``node``. Repartitions first, as the lines are smaller to shuffle than their counters."""
    stripped_lines = lines.repartition(*_LINE_HASH_KEYS).withColumn(
        "wording", regexp_replace("line", r"\G([^0-9]*+)[0-9]+", "$1")
    )
    # Ignore digits so lines that differ only in a date or counter share a signature, but keep them in digit-heavy lines.
    signature_input = stripped_lines.withColumn(
        "line", expr("if(5 * length(wording) >= 4 * length(line), wording, line)")
    )
    return simhash.compute_signatures(signature_input, _LINE_HASH_KEYS, "line").drop(
        "check"
    )


def _get_bucket_members(signatures: DataFrame, blocks: int) -> DataFrame:
    """Return the nodes in each bucket with more than one line. ``group`` is the bucket key, a signature block value."""
    bucketed_nodes = signatures.select(
        "node", explode(simhash.pigeonhole_keys(blocks)).alias("group")
    )
    shared_buckets = checkpoint_table(
        bucketed_nodes.groupBy("group").count().filter("count > 1").select("group")
    )
    return join_lookup(bucketed_nodes, shared_buckets, ["group"], "left_semi")


def _cluster_lines(
    bucket_members: DataFrame, texts: DataFrame, min_similarity: float, tile_rows: int
) -> DataFrame:
    """Return the connected components of similar lines that share a bucket."""
    texts = checkpoint_table(
        join_lookup(texts, bucket_members.select("node"), ["node"], "left_semi")
    )

    def filter_similar_pairs(pairs: DataFrame) -> DataFrame:
        for side in ("one", "other"):
            pairs = pairs.join(texts.toDF(side, f"{side}_line"), side)
        return pairs.filter(
            is_similar(col("one_line"), col("other_line"), min_similarity)
        )

    pivots = checkpoint_table(
        bucket_members.groupBy("group").agg(F.min("node").alias("pivot"))
    )
    non_pivots = join_lookup(bucket_members, pivots, ["group"]).filter("node != pivot")
    pivot_pairs = non_pivots.selectExpr("pivot AS one", "node AS other").distinct()
    components = connected_components(
        filter_similar_pairs(pivot_pairs).selectExpr("one AS a", "other AS b")
    )

    tiles = open_tiles(
        non_pivots.select("group", "node", lit(1).alias("weight")),
        components,
        tile_rows,
    )
    left_df = tiles.filter("block = first_block").selectExpr(
        *TILE_KEYS, "node AS one", "component AS a"
    )
    right_df = tiles.filter("block = second_block").selectExpr(
        *TILE_KEYS, "node AS other", "component AS b"
    )
    pairs = left_df.join(right_df, TILE_KEYS).filter(
        "a != b AND (first_block < second_block OR one < other)"
    )
    return merge_components(
        components, filter_similar_pairs(pairs.drop(*TILE_KEYS).distinct())
    )


def _completed_groups(
    components: DataFrame, texts: DataFrame, min_similarity: float, tile_rows: int
) -> DataFrame:
    """Return the connected components of all similar lines, starting from the ``components`` found so far."""
    with eager_shuffle_cleanup(texts.sparkSession), co_partitioned_joins(
        texts.sparkSession
    ):
        batches = generate_candidate_pairs(
            with_components(texts, components),
            min_similarity,
            tile_rows * _WEIGHT_PER_TILE_ROW,
        )
        edges = checkpoint_batches(
            _verify_pairs(pairs, min_similarity) for pairs in batches
        )
        return merge_components(components, edges)


def _verify_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return components ``a`` and ``b`` of the ``pairs`` with similar lines. Rejected pairs are never materialised."""
    left = col("one_line")
    right = col("other_line")
    # Most of these pairs are dissimilar, which segment-wise upper bounds cannot prove. The bounds only pay off for
    # long lines, where the full edit distance is most expensive.
    is_match = when(
        length(left) > _MAX_ANCHOR_ALIGNMENT_LENGTH,
        is_similar(left, right, min_similarity),
    ).otherwise(
        call_function(
            "levenshtein", left, right, max_allowed_edits(length(left), min_similarity)
        )
        >= 0
    )
    return pairs.filter(is_match).select("a", "b").distinct()


def is_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check exactly whether two normalised lines have an edit similarity of at least ``min_similarity``.

    Edit distance takes quadratic time. The sum of per-segment distances is an upper bound on it, wherever the lines
    are split, so these cheaper sums are tried first and accept most near-duplicates early.
    """
    max_edits = max_allowed_edits(greatest(length(left), length(right)), min_similarity)

    def sum_segment_distances(split_fn: Callable[[Column], Column]) -> Column:
        def segment_distance(left_segment: Column, right_segment: Column) -> Column:
            unmatched_cost = length(coalesce(left_segment, right_segment)) + 1
            return when(left_segment == right_segment, 0).otherwise(
                coalesce(levenshtein(left_segment, right_segment), unmatched_cost)
            )

        return aggregate(
            zip_with(split_fn(left), split_fn(right), segment_distance),
            lit(0),
            lambda acc, x: acc + x,
        )

    def split_words(line: Column) -> Column:
        return split(line, " ")

    def split_at_anchors(line: Column) -> Column:
        anchors = F.filter(
            array_intersect(split_words(left), split_words(right)),
            lambda word: length(word) >= _ANCHOR_LENGTH,
        )
        return split(line, concat(lit(" (?=(?:"), array_join(anchors, "|"), lit(") )")))

    def split_passages(line: Column) -> Column:
        return regexp_extract_all(
            line, lit(f"[^ ]++(?: [^ ]++){{0,{_PASSAGE_WORDS - 1}}}"), 0
        )

    is_long = length(left) > _MAX_ANCHOR_ALIGNMENT_LENGTH
    return (
        when(F.abs(length(left) - length(right)) > max_edits, False)
        .when(sum_segment_distances(split_words) <= max_edits, True)
        .when(
            when(is_long, sum_segment_distances(split_passages)).otherwise(
                sum_segment_distances(split_at_anchors)
            )
            <= max_edits,
            True,
        )
        .otherwise(call_function("levenshtein", left, right, max_edits) >= 0)
    )


def _rebuild_documents(
    annotated_docs: DataFrame, text_col: str, removed_col: str | None
) -> DataFrame:
    """Rebuild each row's text from its blank lines and the retained lines, whose indices are listed in ``staying``."""
    blank_indices = array_compact(
        transform("lines", lambda line, index: when(_is_blank(line), index))
    )
    split_docs = annotated_docs.select(
        "row", "staying", split("text", "\n").alias("lines")
    ).withColumn(
        "staying", sort_array(array_union(coalesce("staying", array()), blank_indices))
    )
    num_removed = (size("lines") - size("staying")).cast("long")
    deduped_text = array_join(
        transform("staying", lambda index: col("lines")[index]), "\n"
    )
    row = col("row").withField(
        text_col, when(num_removed > 0, deduped_text).otherwise(col("row")[text_col])
    )
    if removed_col:
        row = row.withField(removed_col, num_removed)
    return split_docs.select(row.alias("row")).select("row.*")
