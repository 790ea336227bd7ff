"""Exact substring deduplication: use suffix sorting to remove passages that occur in an earlier document.

A single suffix array over the whole corpus would have to be built on one machine. Instead:

1. Documents are hash-partitioned into blocks, once. ``anchors`` extracts the fragments that may repeat and assigns each
   a shard (the ``home`` column), such that identical windows always land in the same shard.
2. Fragments are shuffled to their shards and deduplicated there. Fragments of a hot anchor are instead aggregated
   across the cluster and repartitioned by window, which avoids skewed shards.
3. Shards are packed into collections, and ``collection_bwt`` sorts each collection's suffixes using sequential files in
   the shared folder. The longest common prefixes identify the earliest document that contains each window.
4. Windows that occur in an earlier document are shuffled back to their blocks and removed.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from meterflow import settings, storage
from meterflow.llm import anchors, collection_bwt
from meterflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    unpack_binary,
)
from meterflow.llm.columns import id_sort_key, sanitize_text

_ROW_OVERHEAD_BYTES = 64
_DIGEST_KEYS = ["digest", "check"]
# A fragment has at most 64 windows, so ``windows`` is a bitmask with one bit per window.
_MATCH_SCHEMA = "windows long, earliest long"
_RESULT_SCHEMA = (
    "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    block_bytes: int = 8 << 20,
    collection_bytes: int = 4 << 20,
    crowd: int = 60_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated passages, returning each row's id, original ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A UTF-8 byte is removed if it is part of a ``min_bytes``-byte substring that also occurs in the input text of a
    document with a smaller id. Spans are maximal, with an exclusive ``end``. They may split a multi-byte character, so
    ``kept`` is binary. A task processes about ``block_bytes`` of documents or ``collection_bytes`` of fragments at a
    time, and an anchor with more than ``crowd`` fragments is split as a hot key. These three do not affect the result.

    Null text is treated as empty. Repeats within a document are kept. Rows that share an id are not deduplicated
    against each other, and each gets its own output row. Null ids sort last. Other columns are ignored, and empty
    input gives an empty result.
    """
    if not 8 <= min_bytes <= collection_bwt.MAX_LCP or not 1 <= crowd < 0xFFFF:
        raise ValueError(
            f"min_bytes must be from 8 to {collection_bwt.MAX_LCP}, and crowd from 1 to 65534"
        )
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(
            F.sum(coalesce(octet_length(text_col), lit(0)) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    num_blocks = max(
        ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    num_partitions = max(ceil(num_blocks / 4), settings.get_shuffle_partitions(spark))
    # All three stages that need the text reuse this shuffle.
    blocks = docs.select(
        pmod(xxhash64(id_col, text_col), num_blocks).alias("block"),
        col(id_col).cast("long").alias("id"),
        id_sort_key(id_col).alias("doc"),
        sanitize_text(text_col).cast("binary").alias("text"),
    ).repartition(num_partitions, "block")

    def group_by_block():
        return blocks.toDF(*blocks.columns).groupBy("block")

    requests = group_by_block().applyInArrow(
        lambda block: anchors.build_shard_requests(
            _sort_block(block), min_bytes, num_blocks
        ),
        anchors.REQUEST_SCHEMA,
    )
    replies = requests.groupBy("bucket").applyInArrow(
        lambda bucket: anchors.assign_shards(bucket, crowd), anchors.REPLY_SCHEMA
    )
    blocks_with_shards = group_by_block().cogroup(replies.groupBy("block"))
    fragments = blocks_with_shards.applyInArrow(
        lambda block, shards: anchors.split_into_fragments(
            _sort_block(block), shards, min_bytes, num_blocks
        ),
        anchors.FRAGMENT_SCHEMA,
    )
    repeats = _find_repeated_windows(
        fragments, min_bytes, collection_bytes, num_partitions
    )
    blocks_with_repeats = group_by_block().cogroup(repeats.groupBy("block"))
    deduplicated = blocks_with_repeats.applyInArrow(
        lambda block, matches: _cut(block, matches, min_bytes), _RESULT_SCHEMA
    )
    return deduplicated.withColumnRenamed("id", id_col)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically, so that offsets into it stay valid across stages and task retries."""
    return block.sort_by([("doc", "ascending"), ("text", "ascending")])


def _digest_columns(text_col: str) -> list[Column]:
    """Return a 96-bit hash key for joining a fragment to its matches without shuffling its text again."""
    return [xxhash64(text_col).alias("digest"), F.hash(text_col).alias("check")]


def _find_repeated_windows(
    fragments: DataFrame, width: int, collection_bytes: int, num_partitions: int
) -> DataFrame:
    """Find the ``windows`` that occur in an earlier document, keyed by the fragment's ``block`` and ``start``."""
    scratch = storage.resolve_task_uri(
        fragments.sparkSession, storage.shared_folder(fragments.sparkSession)
    )
    find_matches = partial(
        _match_by_suffix_sort,
        width=width,
        collection_bytes=collection_bytes,
        scratch=scratch,
    )
    hot_key_salt = when(
        col("home") == anchors.HOT_KEY_SHARD, xxhash64("block", "start")
    )
    partitioned = fragments.repartition(num_partitions, coalesce(hot_key_salt, "home"))
    # Spark would push a native filter below the shuffle, then recompute and reshuffle the fragments for each branch.
    hot_fragments = partitioned.mapInArrow(
        lambda batches: (batch.filter(_is_hot_key(batch)) for batch in batches),
        partitioned.schema,
    )
    matches = (
        find_matches(partitioned),
        _match_hot_fragments(hot_fragments, width, num_partitions, find_matches),
    )
    return DataFrame.union(
        *(
            df.filter("earliest < doc").select("block", "start", "windows")
            for df in matches
        )
    )


def _is_hot_key(fragments: pa.RecordBatch) -> np.ndarray:
    return fragments["home"].to_numpy() == anchors.HOT_KEY_SHARD


def _match_by_suffix_sort(
    dealt: DataFrame, width: int, collection_bytes: int, scratch: str
) -> DataFrame:
    """Replace each row's ``text`` with its matches, dropping hot-key rows. Input must be partitioned by ``home``."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in _iter_collections(
            (batch.filter(~_is_hot_key(batch)) for batch in batches), collection_bytes
        ):
            yield from _find_collection_matches(collection, width, scratch).to_batches()

    passthrough_schema = dealt.drop("home", "text").schema.toNullable().toDDL()
    return dealt.sortWithinPartitions("home").mapInArrow(
        match_partition, f"{passthrough_schema}, {_MATCH_SCHEMA}"
    )


def _match_hot_fragments(
    fragments: DataFrame,
    width: int,
    num_partitions: int,
    find_matches: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find matches for hot-key fragments, using map-side aggregation to collapse duplicates at every step."""
    windows = (
        fragments.groupBy("text")
        .agg(F.min("doc").alias("doc"))
        .withColumn("skip", explode(sequence(lit(0), length("text") - width)))
        .withColumn("window", substring("text", col("skip") + 1, width))
    )
    distinct_windows = windows.groupBy(col("window").alias("text")).agg(
        F.min("doc").alias("doc")
    )
    sharded = distinct_windows.withColumn(
        "home", shiftrightunsigned(xxhash64("text"), 1)
    ).repartition(num_partitions, "home")
    fragment_matches = (
        windows.select(
            *_digest_columns("window"),
            struct(*_digest_columns("text")).alias("fragment"),
            "skip",
            "doc",
        )
        .join(
            find_matches(sharded.select("*", *_digest_columns("text"))).select(
                *_DIGEST_KEYS, "earliest"
            ),
            _DIGEST_KEYS,
        )
        .selectExpr("fragment.*", "skip", "least(earliest, doc) AS earliest")
        .groupBy(*_DIGEST_KEYS, "earliest")
        .agg(expr("bit_or(shiftleft(1L, skip)) AS windows"))
    )
    return fragments.select(*_digest_columns("text"), "doc", "block", "start").join(
        fragment_matches, _DIGEST_KEYS
    )


def _iter_collections(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Group rows sorted by ``home`` into tables with about ``target_bytes`` of text, never splitting a shard."""
    pending = None
    for batch in batches:
        pending = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        shard_starts = find_run_starts(pending["home"].to_numpy())
        byte_offsets = lengths_to_offsets(pc.binary_length(pending["text"]).to_numpy())[
            shard_starts
        ]
        boundaries = shard_starts[find_run_starts(byte_offsets // target_bytes)]
        yield from (
            pending[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
        pending = pending[boundaries.max(initial=0) :]
    if pending:
        yield pending


def _classify_windows(
    data: np.ndarray, offsets: np.ndarray, width: int, scratch: str
) -> np.ndarray:
    """Group identical windows into classes by suffix sorting. Each attempt uses and deletes its own temp directory."""
    file_system, scratch_path = fs.FileSystem.from_uri(scratch)
    temp_dir = f"{scratch_path}/meterflow-suffixes-{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    try:
        bwt = collection_bwt.build_bwt(data, offsets, file_system, temp_dir)
    finally:
        file_system.delete_dir(temp_dir)
    return collection_bwt.compute_window_classes(*bwt, np.diff(offsets), width)


def _find_collection_matches(
    collection: pa.Table, width: int, scratch: str
) -> pa.Table:
    """Explode each row into one row per run of consecutive ``windows`` with the same ``earliest`` document."""
    encoded = collection["text"].combine_chunks().dictionary_encode()
    string_ids, (data, offsets) = encoded.indices.to_numpy(), unpack_binary(
        encoded.dictionary
    )
    classes = _classify_windows(data, offsets, width, scratch)
    window_counts = np.diff(offsets) - width + 1
    first_docs = _min_by_group(string_ids, collection["doc"].to_numpy())
    earliest = _min_by_group(classes, np.repeat(first_docs, window_counts))[classes]

    window_offsets = lengths_to_offsets(window_counts)
    run_bounds = np.union1d(find_run_starts(earliest), window_offsets)
    run_offsets = np.searchsorted(run_bounds, window_offsets)
    bit_shifts = run_bounds[:-1] - np.repeat(window_offsets[:-1], np.diff(run_offsets))
    masks = (
        ~np.uint64(0)
        >> (64 - np.diff(run_bounds)).astype(np.uint64)
        << bit_shifts.astype(np.uint64)
    ).view(np.int64)
    run_counts = np.diff(run_offsets)[string_ids]
    run_indices = concat_ranges(run_offsets[string_ids], run_counts)
    rows = collection.drop_columns(["home", "text"]).take(
        np.repeat(np.arange(collection.num_rows), run_counts)
    )
    return rows.append_column("windows", [masks[run_indices]]).append_column(
        "earliest", [earliest[run_bounds[run_indices]]]
    )


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, values)
    return min_values


def _find_window_runs(repeats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of the first and last window in each run of repeated windows, sorted by position."""
    fragment_starts = repeats["start"].to_numpy()
    masks = repeats["windows"].to_numpy().view(np.uint64)
    runs = [np.empty((2, 0), np.int64)]
    while len(masks):
        lowest_bit = masks & -masks
        run_mask = masks & ~(masks + lowest_bit)
        run_start = fragment_starts + np.bitwise_count(lowest_bit - 1)
        runs.append(np.array([run_start, run_start + np.bitwise_count(run_mask) - 1]))
        fragment_starts = fragment_starts[masks != run_mask]
        masks = (masks ^ run_mask)[masks != run_mask]
    first_starts, last_starts = np.hstack(runs)
    order = np.argsort(first_starts)
    return first_starts[order], last_starts[order]


def _cut(block: pa.Table, repeats: pa.Table, width: int) -> pa.Table:
    block = _sort_block(block)
    data, offsets = unpack_binary(block["text"])
    starts, last_starts = _find_window_runs(repeats)
    ends = last_starts + width
    rows = np.searchsorted(offsets, starts, "right") - 1
    first_runs = np.union1d(
        find_run_starts(rows), np.flatnonzero(starts[1:] > ends[:-1]) + 1
    )
    starts = starts[first_runs]
    ends = np.maximum.reduceat(ends, first_runs)
    rows = rows[first_runs]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "id": block["id"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
