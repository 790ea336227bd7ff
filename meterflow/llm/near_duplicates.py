"""Group near-duplicate documents with HyperMinHash.

1. Sketch every text. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Split the registers into LSH bands. A bucket's smallest ID is its pivot, and buckets sharing a pivot form a group.
3. Compare each group in blocks of bounded size, each including the pivot. Pairs that share a band and pass the
   collision-corrected Jaccard estimate are verified on their full shingle sets. Only a spanning forest is emitted.
4. If a multi-block group is not yet a single component, compare the remaining pairs in tiles, skipping documents
   with too many exclusive shingles to match any other. This avoids capping bucket sizes without incurring quadratic
   cost for large sets of near duplicates or of pages that share a template.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterflow.llm import hyperminhash
from meterflow.llm.arrays import to_list_array, lengths_to_offsets
from meterflow.llm.columns import sanitize_text
from meterflow.llm.components import (
    connected_components,
    merge_components,
    with_components,
)
from meterflow.llm.private_shingles import count_exclusive_shingles
from meterflow.llm.tiles import TILE_KEYS, open_tiles
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint_table

_SHINGLES_PER_BLOCK = 1 << 19
_SET_HASH_KEYS = ["set_high", "set_low"]
_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_high": pa.int64(),
        "set_low": pa.int64(),
        "registers": pa.binary(),
    }
)


@dataclass(frozen=True)
class _SimilarityConfig:
    shingle_words: int
    threshold: Fraction

    @property
    def band_width(self) -> int:
        return hyperminhash.band_width(float(self.threshold))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, ``n_shingles``, ``component_id`` (the smallest connected ID) and ``kept`` flag.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least ``threshold``. There are no
    false positives, and the false negative rate at exactly 0.8 is below one in a million. ``block_rows`` limits the
    number of documents per block and does not affect the result.

    Null or blank texts have no shingles and are never linked. Rows with a null ID are never linked, have a null
    component and are kept. Rows that share an ID are treated as one document and each receive its result. Other
    columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    config = _SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = docs.select(
        col(id_col).cast("long").alias("node"),
        xxhash64(text_col).alias("version"),
        sanitize_text(text_col).cast("binary").alias("text"),
    )
    sketches = checkpoint_table(
        texts.withColumn("sketch", _build_sketch_column(config)).select(
            "node", "version", "sketch.*"
        )
    )
    component = col("component")
    return with_components(
        sketches, _find_components(texts, sketches, config, block_rows)
    ).select(
        col("node").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep one row with the smallest ID per group from ``find_near_duplicate_groups``, preserving all columns."""
    duplicate_ids = checkpoint_table(
        find_near_duplicate_groups(docs, id_col=id_col, **options)
        .groupBy(col(id_col).alias("node"), "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .select("node", "kept")
    )
    keyed_docs = docs.select(
        col(id_col).cast("long").alias("node"), struct("*").alias("row")
    )
    unique_docs = join_lookup(keyed_docs, duplicate_ids, ["node"], "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs.select("row.*")
    return unique_docs.union(
        join_lookup(keyed_docs, repeated_ids, ["node"], "left_semi").dropDuplicates(
            ["node"]
        )
    ).select("row.*")


def _find_components(
    texts: DataFrame, sketches: DataFrame, config: _SimilarityConfig, block_rows: int
) -> DataFrame:
    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    shingle_sets = valid_sketches.groupBy(*_SET_HASH_KEYS).agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    valid_sketches = join_lookup(
        valid_sketches,
        checkpoint_table(shingle_sets.filter("first < last").drop("last")),
        _SET_HASH_KEYS,
        "left",
    )
    exact_edges = valid_sketches.filter("node > first").select(
        col("first").alias("a"), col("node").alias("b")
    )
    representatives = valid_sketches.filter("first IS NULL OR node = first")

    members = checkpoint_table(
        _get_group_members(representatives, config, _SHINGLES_PER_BLOCK // block_rows)
    )
    candidates = join_lookup(
        representatives, members.select("node"), ["node"], "left_semi"
    )
    candidates = checkpoint_table(
        candidates.select("node", "version", "n_shingles", "registers").distinct()
    )
    candidate_docs = checkpoint_table(
        join_lookup(texts, candidates, ["node", "version"]).drop("version").distinct()
    )

    def find_tile_edges(tiles: DataFrame) -> DataFrame:
        tile_docs = tiles.join(candidate_docs, "node")
        return tile_docs.groupBy(*TILE_KEYS).applyInArrow(
            lambda tile: _find_spanning_edges(tile, config), "a long, b long"
        )

    block_counts = members.groupBy("group").agg(
        ceil(F.sum("weight") / _SHINGLES_PER_BLOCK).alias("blocks")
    )
    large_groups = checkpoint_table(block_counts.filter("blocks > 1"))
    components = connected_components(
        exact_edges.union(find_tile_edges(_build_pivot_tiles(members, large_groups)))
    )
    if large_groups.isEmpty():
        return components
    non_pivots = checkpoint_table(
        join_lookup(members, large_groups, ["group"], "left_semi").filter(
            "node != group"
        )
    )
    linkable_nodes = _filter_linkable_nodes(
        join_lookup(candidate_docs, non_pivots.select("node"), ["node"], "left_semi"),
        config,
    )
    pending_members = join_lookup(
        non_pivots, checkpoint_table(linkable_nodes), ["node"], "left_semi"
    )
    return merge_components(
        components,
        find_tile_edges(open_tiles(pending_members, components, _SHINGLES_PER_BLOCK)),
    )


def _filter_linkable_nodes(docs: DataFrame, config: _SimilarityConfig) -> DataFrame:
    """Return the nodes that share enough shingles with all other nodes combined to possibly match one of them."""
    numerator, denominator = config.threshold.as_integer_ratio()
    return (
        docs.groupBy("node")
        .agg(F.sum("n_shingles").alias("size"), F.min("n_shingles").alias("smallest"))
        .join(
            count_exclusive_shingles(docs.drop("registers"), config.shingle_words),
            "node",
            "left",
        )
        .filter(
            f"{denominator} * (size - coalesce(private, 0)) >= {numerator} * smallest"
        )
        .select("node")
    )


def _build_sketch_column(config: _SimilarityConfig) -> Column:
    @arrow_udf("n_shingles long, set_high long, set_low long, registers binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            shingles = hyperminhash.hash_shingles(text.as_py(), config.shingle_words)
            digest = np.frombuffer(
                xxhash.xxh3_128_digest(shingles.tobytes()), np.int64
            ).tolist()
            rows.append(
                (
                    len(shingles),
                    *digest,
                    hyperminhash.compute_sketch(shingles).tobytes(),
                )
            )
        return pa.array(rows, _SKETCH_TYPE)

    return sketch_udf("text")


def _unpack_registers(packed_registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed_registers.to_pylist()), np.uint16).reshape(
        -1, hyperminhash.NUM_BUCKETS
    )


def _get_group_members(
    sketches: DataFrame, config: _SimilarityConfig, min_weight: int
) -> DataFrame:
    """Return a row per ``node`` and pivot that share a bucket. The pivot is both the ``group`` ID and a member."""

    @arrow_udf("array<long>")
    def band_keys_udf(packed_registers: pa.Array) -> pa.Array:
        keys = hyperminhash.compute_band_keys(
            _unpack_registers(packed_registers), config.band_width
        )
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    weight = greatest("n_shingles", lit(min_weight)).alias("weight")
    node_buckets = sketches.select(
        "node", weight, explode(band_keys_udf("registers")).alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    shared_buckets = checkpoint_table(buckets.filter("size > 1").drop("size"))
    return (
        join_lookup(node_buckets, shared_buckets, ["bucket"])
        .select("group", "node", "weight")
        .distinct()
    )


def _build_pivot_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Build one tile per block of each group, replicating the pivot to connect near duplicates across blocks."""
    num_blocks = coalesce("blocks", lit(1))
    hashed_block = array(pmod(xxhash64("node"), num_blocks))
    block = explode(
        when(col("node") == col("group"), sequence(lit(0), num_blocks - 1)).otherwise(
            hashed_block
        )
    )
    return (
        join_lookup(members, large_groups, ["group"], "left")
        .select("group", "node", block.alias("block"))
        .selectExpr(
            "*", "block AS first_block", "block AS second_block", "node AS component"
        )
    )


def _find_spanning_edges(tile: pa.Table, config: _SimilarityConfig) -> pa.Table:
    """Return edges between the components of a tile's documents, skipping pairs that are already connected."""
    initial_labels, sizes, blocks = (
        tile[name].to_numpy() for name in ("component", "n_shingles", "block")
    )
    registers = _unpack_registers(tile["registers"])
    texts = tile["text"]
    band_keys = hyperminhash.compute_band_keys(registers, config.band_width)
    is_single_block = tile["first_block"][0] == tile["second_block"][0]
    numerator, denominator = config.threshold.as_integer_ratio()

    @cache
    def get_shingles(row: int) -> np.ndarray:
        return hyperminhash.hash_shingles(texts[row].as_py(), config.shingle_words)

    labels = initial_labels.copy()
    for row in range(len(labels) - 1):
        candidates = (
            row
            + 1
            + np.flatnonzero(
                ((labels != labels[row]) & (is_single_block | (blocks != blocks[row])))[
                    row + 1 :
                ]
            )
        )
        candidates = candidates[(band_keys[candidates] == band_keys[row]).any(axis=1)]
        if len(candidates):
            estimates = hyperminhash.estimate_jaccard(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            candidates = candidates[
                hyperminhash.may_reach_threshold(numerator / denominator, *estimates)
            ]
        if len(candidates):
            overlaps = _intersection_sizes(
                get_shingles(row),
                [get_shingles(candidate) for candidate in candidates.tolist()],
            )
            matches = candidates[
                denominator * overlaps
                >= numerator * (sizes[row] + sizes[candidates] - overlaps)
            ]
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    is_relabeled = labels != initial_labels
    return (
        pa.table({"a": labels[is_relabeled], "b": initial_labels[is_relabeled]})
        .group_by(["a", "b"], use_threads=False)
        .aggregate([])
    )


def _intersection_sizes(
    shingles: np.ndarray, other_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the size of the intersection of ``shingles``, which must be sorted, with each of ``other_sets``."""
    probes = np.concatenate(other_sets)
    is_match = shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
    return np.add.reduceat(
        is_match,
        lengths_to_offsets([len(other) for other in other_sets])[:-1],
        dtype=np.int64,
    )
