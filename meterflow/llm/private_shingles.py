"""Count the shingles exclusive to each document, which gives an upper bound on its similarity to any other.

Pages generated from the same template share many LSH bands without being near duplicates. Comparing them pairwise
would take quadratic time; this count takes linear time and prunes nearly all of them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.arrays import (
    to_binary_array,
    find_run_starts,
    slices_by_size,
    unpack_binary,
)
from meterflow.llm.hyperminhash import hash_shingles

_SHINGLE_BATCH_SIZE = 1 << 20


def count_exclusive_shingles(contents: DataFrame, shingle_words: int) -> DataFrame:
    """Count each ``node``'s shingles that occur in no other row's ``text``, as ``private``. Zero counts are omitted."""
    num_buckets = (
        1 + (contents.agg(F.sum("n_shingles")).first()[0] or 0) // _SHINGLE_BATCH_SIZE
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                batch["n_shingles"].to_numpy(), _SHINGLE_BATCH_SIZE
            ):
                yield _pack_by_bucket(batch[row_slice], shingle_words, num_buckets)

    bucketed = contents.mapInArrow(
        bucket_shingles, "bucket long, shingles binary, nodes binary, alone binary"
    )
    counts = bucketed.groupBy("bucket").applyInArrow(
        _count_exclusive_in_bucket, "node long, private long"
    )
    return counts.groupBy("node").agg(F.sum("private").alias("private"))


def _pack_by_bucket(
    batch: pa.RecordBatch, shingle_words: int, num_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's shingles by hash bucket, deduplicating first so that common shingles do not become hot keys."""
    all_shingles = np.concatenate(
        [hash_shingles(text.as_py(), shingle_words) for text in batch["text"]]
    )
    shingles, first_indices, counts = np.unique(
        all_shingles, return_index=True, return_counts=True
    )
    nodes = np.repeat(batch["node"].to_numpy(), batch["n_shingles"].to_numpy())[
        first_indices
    ]
    bucket = ((shingles >> 32) * num_buckets >> 32).view(np.int64)
    offsets = np.append(find_run_starts(bucket), len(bucket))
    packed = [
        to_binary_array(values, offsets) for values in (shingles, nodes, counts == 1)
    ]
    return pa.record_batch(
        [bucket[offsets[:-1]], *packed], ["bucket", "shingles", "nodes", "alone"]
    )


def _count_exclusive_in_bucket(bucket: pa.Table) -> pa.Table:
    shingles, nodes, unique_in_batch = (
        unpack_binary(bucket[name], dtype)[0]
        for name, dtype in (
            ("shingles", np.uint64),
            ("nodes", np.int64),
            ("alone", bool),
        )
    )
    _, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    exclusive_indices = first_indices[(counts == 1) & unique_in_batch[first_indices]]
    return pa.table(
        list(np.unique(nodes[exclusive_indices], return_counts=True)),
        ["node", "private"],
    )
