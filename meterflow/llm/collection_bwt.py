"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing datasets"
(2012). The strings are left-aligned and processed one column at a time, from last to first. Each iteration inserts
the suffixes that start in that column, adding one symbol per string to the BWT. Suffixes are never compared
directly: a suffix's row is derived from symbol counts above the row of the next shorter suffix (LF mapping), and its
longest common prefix (LCP) from a range minimum over the rows since the previous occurrence of the same symbol.

Each iteration reads the previous iteration's file sequentially and writes a new one in chunks. A row is two
bytes: the symbol preceding the suffix, and the length of its LCP with the previous row.
"""

from typing import NamedTuple

import numpy as np
from pyarrow import fs

from meterflow.llm.arrays import lengths_to_offsets

# Sentinel that precedes the start of each string. This byte never occurs in UTF-8.
START_SYMBOL = 255
# LCP values are capped at this length.
MAX_LCP = 255

_SYMBOLS = np.arange(START_SYMBOL + 1, dtype=np.uint8)


class _RowUpdates(NamedTuple):
    """Ascending row indices in the next file, with their LCPs and inserting string IDs (-1 for LCP-only updates)."""

    rows: np.ndarray
    prefixes: np.ndarray
    strings: np.ndarray


def build_bwt(
    data: np.ndarray,
    offsets: np.ndarray,
    file_system: fs.FileSystem,
    temp_dir: str,
    chunk_rows: int = 1 << 17,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the BWT and LCP array of the strings in ``data``, delimited by ``offsets``.

    The first rows are the empty suffixes, longest string first. Files written to ``temp_dir`` are deleted afterwards.
    """
    lengths = np.diff(offsets)
    updates = _RowUpdates(
        np.empty(0, np.int64), np.empty(0, np.uint8), np.empty(0, np.int32)
    )
    num_active = 0
    num_rows = 0
    path = f"{temp_dir}/start"
    file_system.open_output_stream(path, compression=None).close()
    for pos in range(lengths.max(initial=0), -1, -1):
        # Add each string only once its end is reached, to avoid copying short strings' rows in earlier iterations.
        new_ids = np.flatnonzero(lengths == pos).astype(np.int32)
        empty_suffixes = (
            num_active + np.arange(len(new_ids)),
            np.zeros(len(new_ids), np.uint8),
            new_ids,
        )
        num_active += len(new_ids)
        num_rows += num_active
        updates = _RowUpdates(
            *map(
                np.concatenate,
                zip(empty_suffixes, updates._replace(rows=updates.rows + num_active)),
            )
        )
        column = (
            data.take(offsets[:-1] + pos - 1, mode="clip")
            if pos
            else np.full(len(lengths), START_SYMBOL, np.uint8)
        )
        prev_path = path
        path = f"{temp_dir}/column-{pos}"
        extender = _SuffixExtender()
        with (
            file_system.open_input_stream(prev_path, compression=None) as source,
            file_system.open_output_stream(path, compression=None) as sink,
        ):
            for start in range(0, num_rows, chunk_rows):
                records, string_ids = _apply_updates(
                    source, updates, column, start, min(start + chunk_rows, num_rows)
                )
                sink.write(records)
                extender.scan(records, string_ids)
        file_system.delete_file(prev_path)
        updates = extender.changes()
    with file_system.open_input_stream(path, compression=None) as source:
        records = np.frombuffer(source.read(2 * num_rows), "<u2")
    file_system.delete_file(path)
    return records.astype(np.uint8), (records >> 8).astype(np.uint8)


def compute_window_classes(
    bwt: np.ndarray, lcp: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return an equivalence class ID for every substring of ``width`` bytes, ordered by string and position.

    Two substrings share an ID if and only if they are equal: suffixes that start with the same substring occupy
    adjacent rows. Each string's suffix array rows are recovered by following the LF mapping from its empty suffix.
    """
    interval_ids = np.cumsum(lcp < width, dtype=np.int32)
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        len(lengths), len(lengths) + len(bwt), dtype=np.int32
    )
    window_offsets = lengths_to_offsets(np.maximum(lengths - width + 1, 0))
    class_ids = np.empty(window_offsets[-1], np.int32)
    string_ids = np.argsort(-lengths, kind="stable")
    rows = np.arange(len(lengths))
    for suffix_length in range(1, lengths.max(initial=0) + 1):
        is_active = lengths[string_ids] >= suffix_length
        string_ids = string_ids[is_active]
        rows = lf_mapping[rows[is_active]]
        if suffix_length >= width:
            class_ids[
                window_offsets[string_ids] + lengths[string_ids] - suffix_length
            ] = interval_ids[rows]
    return class_ids


def _apply_updates(
    source, updates: _RowUpdates, column: np.ndarray, start: int, stop: int
):
    """Return rows ``[start, stop)`` of the next file and each row's inserting string ID (-1 for existing rows)."""
    chunk_slice = slice(*np.searchsorted(updates.rows, (start, stop)))
    rows = updates.rows[chunk_slice] - start
    update_string_ids = updates.strings[chunk_slice]
    string_ids = np.full(stop - start, -1, np.int32)
    string_ids[rows] = update_string_ids
    insert_idx = np.flatnonzero(update_string_ids >= 0)
    records = np.empty(stop - start, "<u2")
    records[string_ids < 0] = np.frombuffer(
        source.read(2 * (len(records) - len(insert_idx))), "<u2"
    )
    records[rows[insert_idx]] = column[update_string_ids[insert_idx]]
    records.view(np.uint8)[1::2][rows] = updates.prefixes[chunk_slice]
    return records, string_ids


class _SuffixExtender:
    """Computes, in one pass over a file, the rows of the newly inserted suffixes after extending them by one symbol.

    Keeps per-symbol state across chunks: the occurrence count and the minimum LCP since the last occurrence.
    """

    def __init__(self):
        self._counts = np.zeros(START_SYMBOL, np.int64)
        self._least = np.full(START_SYMBOL, -1, np.int16)
        self._found: list[tuple[np.ndarray, ...]] = []

    def scan(self, records: np.ndarray, string_ids: np.ndarray) -> None:
        symbols = records.astype(np.uint8)
        lcp = np.full(len(records) + 2, MAX_LCP, np.uint8)
        lcp[:-2] = records >> 8
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(symbols, _SYMBOLS, sorter=order)
        counts = np.diff(bounds)
        present_symbols = np.flatnonzero(counts)

        # An insertion also changes the LCP of the following row, which may be the symbol's first row in a later chunk.
        is_inserted = (string_ids >= 0).take(order[: bounds[-1]])
        is_changed = is_inserted.copy()
        is_changed[1:] |= is_inserted[:-1]
        is_changed[bounds[present_symbols]] = True
        changed_idx = np.flatnonzero(is_changed)
        symbol_starts = np.searchsorted(changed_idx, bounds[present_symbols])
        rows = order[changed_idx]
        prev_rows = order[changed_idx - 1]
        prev_rows[symbol_starts] = -1
        min_lcp = _range_minima(lcp, prev_rows, rows)
        min_lcp[symbol_starts] = np.minimum(
            min_lcp[symbol_starts], self._least[present_symbols]
        )

        row_symbols = symbols[rows]
        ranks = changed_idx + (self._counts - bounds[:-1]).take(row_symbols)
        self._found.append(
            (
                row_symbols,
                ranks,
                np.minimum(min_lcp + 1, MAX_LCP).astype(np.uint8),
                string_ids[rows],
            )
        )
        self._counts += counts
        self._least = np.minimum(self._least, lcp.min())
        self._least[present_symbols] = _range_minima(
            lcp,
            order[bounds[present_symbols + 1] - 1],
            np.full(len(present_symbols), len(records)),
        )

    def changes(self) -> _RowUpdates:
        """Return the accumulated updates, with row indices relative to the first non-empty suffix."""
        symbols, ranks, lcp, string_ids = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbols, kind="stable")
        rows = lengths_to_offsets(self._counts).take(symbols) + ranks
        return _RowUpdates(rows[order], lcp[order], string_ids[order])


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each index range ``(left, right]``."""
    minima = values[right].astype(np.int16)
    # Reverse the ranges so that reduceat treats the gaps between them as empty and does not scan them.
    wide_idx = np.flatnonzero(right - left > 1)[::-1]
    if len(wide_idx):
        minima[wide_idx] = np.minimum.reduceat(
            values, np.column_stack([left[wide_idx], right[wide_idx]]).ravel() + 1
        )[::2]
    return minima
