"""Minimizer-based sharding that co-locates the parts of a corpus that may contain duplicate substrings.

Each sliding window of text has an anchor (its minimizer): the minimum hash of the shorter substrings within it.
Identical windows have the same anchor, and adjacent windows usually do too, giving roughly one run of windows per
dozen bytes. A run whose anchor is unique cannot be a duplicate and is dropped. The rest are routed to their anchor's
shard (the ``home`` column), identified by the anchor's first occurrence. The anchors of a duplicated passage tend to
map to the same shard, so the passage is shuffled in long fragments.

The public functions implement the three stages of this shuffle, each operating on one group of bounded size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    concat_ranges,
    find_run_starts,
    mix64,
    unpack_binary,
)

REQUEST_SCHEMA = "bucket long, block long, tags binary, zones binary, counts binary"
REPLY_SCHEMA = "block long, bucket long, tags binary, homes binary"
FRAGMENT_SCHEMA = "home long, text binary, doc long, block long, start long"

# Sentinel shard for anchors that are too frequent for a single task.
HOT_KEY_SHARD = -1
_DEDICATED_SHARD_FLAG = 1 << 62

_ZONE_BYTES = 2048
_MAX_FRAGMENT_WINDOWS = 64
# Content-defined chunking: one in N anchors always starts a fragment, so duplicate passages split at the same points.
_ANCHORS_PER_CUT = 8
_HASH_BATCH_SIZE = 1 << 15


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each key is the anchor's bucket followed by a 32-bit tag."""

    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def build_shard_requests(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Group the block's distinct anchors by bucket, with each anchor's first zone and fragment count."""
    runs = _find_anchor_runs(*unpack_binary(block["text"]), width, num_buckets)
    order = np.argsort(runs.keys)
    key_starts = find_run_starts(runs.keys[order])
    keys = runs.keys[order[key_starts]]
    zones = np.minimum.reduceat(runs.starts[order], key_starts) // _ZONE_BYTES
    counts = np.add.reduceat(
        -(-runs.windows[order] // _MAX_FRAGMENT_WINDOWS), key_starts
    )
    bucket_offsets = np.append(find_run_starts(keys >> 32), len(keys))
    return pa.table(
        {
            "bucket": keys[bucket_offsets[:-1]] >> 32,
            "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
            "tags": to_binary_array(keys.astype(np.uint32), bucket_offsets),
            "zones": to_binary_array(zones.astype(np.uint16), bucket_offsets),
            "counts": to_binary_array(
                np.minimum(counts, 0xFFFF).astype(np.uint16), bucket_offsets
            ),
        }
    )


def assign_shards(requests: pa.Table, hot_key_threshold: int) -> pa.Table:
    """Assign a shard to each anchor in a bucket that occurs more than once, and return the assignments per block.

    A zone holds on the order of a hundred anchors, so frequent anchors get a dedicated shard to keep the zone's
    shard within roughly ``hot_key_threshold`` fragments. Anchors with colliding tags share a shard, which adds a
    little work but does not affect the result.
    """
    tags, offsets = unpack_binary(requests["tags"], np.uint32)
    zones, counts = (
        unpack_binary(requests[name], np.uint16)[0] for name in ("zones", "counts")
    )
    locations = np.repeat(requests["block"].to_numpy(), np.diff(offsets)) << 16 | zones
    order = np.argsort(tags)
    tag_starts = find_run_starts(tags[order])
    blocks_per_tag = np.diff(tag_starts, append=len(tags))
    totals = np.empty(len(tags), np.int64)
    shards = np.empty(len(tags), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], tag_starts, dtype=np.int64), blocks_per_tag
    )
    shards[order] = np.repeat(
        np.minimum.reduceat(locations[order], tag_starts), blocks_per_tag
    )
    is_frequent = totals**2 > hot_key_threshold
    shards[is_frequent] = (
        _DEDICATED_SHARD_FLAG
        | requests["bucket"][0].as_py() << 32
        | tags[is_frequent].astype(np.int64)
    )
    shards[totals > hot_key_threshold] = HOT_KEY_SHARD
    dup_idx = np.flatnonzero(totals > 1)
    dup_offsets = np.searchsorted(dup_idx, offsets)
    packed = {
        "tags": to_binary_array(tags[dup_idx], dup_offsets),
        "homes": to_binary_array(shards[dup_idx], dup_offsets),
    }
    return pa.table(
        {"block": requests["block"], "bucket": requests["bucket"], **packed}
    ).filter(np.diff(dup_offsets) > 0)


def split_into_fragments(
    block: pa.Table, replies: pa.Table, width: int, num_buckets: int
) -> pa.Table:
    """Split a block into fragments with their start offsets, covering each window that has a shard exactly once."""
    data, offsets = unpack_binary(block["text"])
    runs = _find_anchor_runs(data, offsets, width, num_buckets)
    replies = replies.sort_by("bucket")
    tags, tag_offsets = unpack_binary(replies["tags"], np.uint32)
    reply_keys = np.append(
        np.repeat(replies["bucket"].to_numpy(), np.diff(tag_offsets)) << 32 | tags,
        num_buckets << 32,
    )
    reply_idx = np.searchsorted(reply_keys, runs.keys)
    has_shard = reply_keys[reply_idx] == runs.keys
    shards = unpack_binary(replies["homes"], np.int64)[0][reply_idx[has_shard]]
    keys, starts, window_counts = (column[has_shard] for column in runs)

    is_span_start = keys % _ANCHORS_PER_CUT == 0
    is_span_start[find_run_starts(shards)] = True
    is_span_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
    span_starts = np.flatnonzero(is_span_start)
    span_sizes = np.add.reduceat(window_counts, span_starts)
    fragment_counts = -(-span_sizes // _MAX_FRAGMENT_WINDOWS)
    offsets_in_span = concat_ranges(0, fragment_counts) * _MAX_FRAGMENT_WINDOWS
    starts = np.repeat(starts[span_starts], fragment_counts) + offsets_in_span
    lengths = (
        np.minimum(
            np.repeat(span_sizes, fragment_counts) - offsets_in_span,
            _MAX_FRAGMENT_WINDOWS,
        )
        + width
        - 1
    )
    buffer = data.tobytes()
    return pa.table(
        {
            "home": np.repeat(shards[span_starts], fragment_counts),
            "text": pa.array(
                [
                    buffer[a:b]
                    for a, b in zip(starts.tolist(), (starts + lengths).tolist())
                ],
                pa.binary(),
            ),
            "doc": block["doc"].take(np.searchsorted(offsets, starts, "right") - 1),
            "block": pa.repeat(block["block"][0], len(starts)),
            "start": starts,
        }
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, num_buckets: int
) -> _AnchorRuns:
    """Find the anchor runs of the texts in ``data``, delimited by ``offsets``. Windows never cross text boundaries."""
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        minimizers = _compute_minimizers(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + width - 1], width
        )
        change_idx = find_run_starts(minimizers)
        run_starts.append(batch_start + change_idx)
        anchors.append(minimizers[change_idx])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    change_idx = find_run_starts(anchors)
    run_starts = run_starts[change_idx]
    anchors = anchors[change_idx]

    has_windows = np.diff(offsets) >= width
    text_starts = offsets[:-1][has_windows]
    text_stops = offsets[1:][has_windows] - width + 1
    first_runs = np.searchsorted(run_starts, text_starts, "right") - 1
    run_counts = np.searchsorted(run_starts, text_stops) - first_runs
    run_idx = concat_ranges(first_runs, run_counts)
    starts = np.maximum(run_starts[run_idx], np.repeat(text_starts, run_counts))
    stops = np.minimum(
        np.append(run_starts, len(data))[run_idx + 1], np.repeat(text_stops, run_counts)
    )
    hashes = mix64(anchors[run_idx])
    return _AnchorRuns(
        ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64),
        starts,
        stops - starts,
    )


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum n-gram hash of each window, where n is about half the window width."""
    ngram_size = 8 * max(1, width // 16)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = words[: len(data) - ngram_size + 1] * GOLDEN_GAMMA
    for shift in range(8, ngram_size, 8):
        hashes ^= hashes >> 32
        hashes += words[shift : shift + len(hashes)]
        hashes *= GOLDEN_GAMMA
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes
