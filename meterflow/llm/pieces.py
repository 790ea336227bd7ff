"""SentencePiece BPE vocabulary and vectorized BPE-dropout encoding of Arrow batches.

Merges are processed from a priority queue: of all adjacent symbol pairs that form a piece, the highest-scoring pair
merges first, with ties going to the leftmost. With dropout, a dequeued pair is skipped based on a hash of the text's
key, the position and the piece. Based on Provilkov, Emelianenko and Voita, "BPE-dropout" (2020).

A merge can never cross two characters that are not adjacent in any piece. Texts are split at those boundaries into
segments, mostly words, and the queues of all segments advance in lockstep, one step per array operation.
"""

import heapq
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from meterflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slices_by_size,
)

_SPACE_MARKER = "▁"
_PROBE_TEXT = "Unremarkable  weather, ﬁnally\t１２３ schönere Tage "

# A queue entry packs a merge's priority into the high bits and its position in the segment into the low bits.
# Segments too long for the position bits fall back to a heap.
_POSITION_BITS = 6
_SEGMENT_WIDTHS = (1, 4, 8, 16, 32, 1 << _POSITION_BITS)
_NO_MERGE = 1 << 30


@dataclass(frozen=True, eq=False, repr=False)
class Vocabulary:
    """Lookup tables for a BPE model. Symbols are the piece ids plus two sentinels, ``foreign`` and ``nothing``."""

    surfaces: list[bytes]
    character_symbols: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_pieces: np.ndarray
    pair_priorities: np.ndarray
    prefix: str

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a BPE model. It must have byte fallback and no text normalisation, or encoding would be lossy."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        size = len(model)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(size)
            if not any(check(piece_id) for check in special_checks)
        )
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in regular_ids
        }

        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()} | {
            model.unk_id(): "�".encode()
        }
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        character_symbols = np.full(max(char_ids) + 2, size, np.int32)
        character_symbols[list(char_ids)] = list(char_ids.values())

        # Also index characters that are merely adjacent within some piece, as pairs that do not merge.
        adjacent = ((*pair, size) for piece in ids for pair in pairwise(piece))
        splits = (
            (piece[:i], piece[i:], piece_id)
            for piece, piece_id in ids.items()
            for i in range(1, len(piece))
        )
        pair_to_id = {
            ids[a] * (size + 2) + ids[b]: n
            for a, b, n in chain(adjacent, splits)
            if a in ids and b in ids
        }
        _, ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(size)],
            return_inverse=True,
        )
        pair_pieces = np.array([*pair_to_id.values(), size])

        vocabulary = cls(
            [surfaces.get(piece_id, b"") for piece_id in range(size)],
            character_symbols,
            np.array(byte_ids, np.int32),
            np.array(list(pair_to_id), np.int64),
            pair_pieces,
            np.append(ranks << _POSITION_BITS, _NO_MERGE).astype(np.int32)[pair_pieces],
            " " * model.normalize("a").startswith(_SPACE_MARKER),
        )
        if vocabulary.encode(
            pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0
        ).to_pylist() != [model.encode(_PROBE_TEXT)]:
            raise ValueError(f"{model_file} is not a BPE model, or it normalises text")
        return vocabulary

    @property
    def foreign(self) -> int:
        return len(self.surfaces)

    @property
    def nothing(self) -> int:
        return len(self.surfaces) + 1

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable symbol pair to its priority and merged piece id."""
        entries = zip(
            self.pairs.tolist(),
            self.pair_priorities.tolist(),
            self.pair_pieces.tolist(),
        )
        return {
            divmod(pair, self.nothing + 1): (rank, piece)
            for pair, rank, piece in entries
            if rank < _NO_MERGE
        }

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array([*self.surfaces, "�".encode()], pa.binary())

    def pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each symbol pair in ``pairs``, or -1 if it is absent."""
        return self._pair_index.get_indexer(left * (self.nothing + 1) + right)

    def encode(
        self,
        texts: pa.Array,
        keys: np.ndarray,
        dropout: float,
        chunk_size: int = 1 << 18,
    ) -> pa.ListArray:
        """Encode texts as piece ids, preserving nulls. Each result depends only on the text and its 64-bit key.

        Merging needs about 100 bytes per character, so texts are processed about ``chunk_size`` characters at a time.
        """
        prefixed = (self.prefix + text if text else "" for text in texts.to_pylist())
        chunks = [
            (row, *chunk)
            for row, text in enumerate(prefixed)
            for chunk in self._cut(text, chunk_size)
        ]
        rows, starts, strings = zip(*chunks)
        keys = keys[list(rows)] + np.array(starts, np.uint64) * GOLDEN_GAMMA
        batches = slices_by_size([len(string) for string in strings], 2 * chunk_size)
        ids, counts = map(
            np.concatenate,
            zip(*(self._encode(strings[b], keys[b], dropout) for b in batches)),
        )
        return to_list_array(
            ids,
            lengths_to_offsets(counts)[
                np.searchsorted(rows, np.arange(len(texts) + 1))
            ],
            texts.is_null(),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode lists of piece ids to bytes. A null or unknown id becomes the replacement character."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        surfaces = self._surface_array.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < self.foreign), flat_ids, self.foreign
            )
        )
        offsets = lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        joined = pc.binary_join(to_list_array(surfaces, offsets, ids.is_null()), b"")
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, len(self.prefix), ""),
            joined,
        )

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        return self.character_symbols.take(code_points, mode="clip").astype(np.int64)

    def _cut(self, text: str, chunk_size: int) -> Iterator[tuple[int, str]]:
        """Yield ``(start, chunk)`` pairs for a text, splitting only at segment boundaries so no merge is lost."""
        start = 0
        for offset in range(chunk_size, len(text), chunk_size):
            symbols = self._symbols(
                _to_code_points(text[offset : offset + min(chunk_size, 1024)])
            )
            if len(
                ends := np.flatnonzero(self.pair_numbers(symbols[:-1], symbols[1:]) < 0)
                + offset
                + 1
            ):
                yield start, text[start : ends[0]]
                start = int(ends[0])
        yield start, text[start:]

    def _encode(
        self, chunks: Sequence[str], keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and the id count per chunk. Separators prevent merges across chunks."""
        starts = lengths_to_offsets([len(chunk) + 1 for chunk in chunks])
        code_points = _to_code_points("\0".join([*chunks, ""]))
        symbols = self._symbols(code_points)
        symbols[starts[1:] - 1] = self.nothing
        salts = (
            np.repeat(keys, np.diff(starts))
            + concat_ranges(0, np.diff(starts)).view(np.uint64) * GOLDEN_GAMMA
        )
        _BpeMerger(self, symbols, salts, dropout).run()

        # Drop empty slots (``nothing``), then apply byte fallback to out-of-vocabulary characters (``foreign``).
        positions = np.flatnonzero(symbols != self.nothing)
        ids = symbols[positions].astype(np.int32)
        offsets = np.searchsorted(positions, starts)
        if len(oov_indices := np.flatnonzero(ids == self.foreign)):
            oov_chars = code_points[positions[oov_indices]]
            widths = np.ones(len(ids), np.int64)
            widths[oov_indices] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], oov_chars, "right"
            )
            ids = np.repeat(ids, widths)
            new_offsets = lengths_to_offsets(widths)
            utf8 = np.frombuffer(
                oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            (
                ids[concat_ranges(new_offsets[oov_indices], widths[oov_indices])],
                offsets,
            ) = (self.byte_ids[utf8], new_offsets[offsets])
        return ids, np.diff(offsets)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _BpeMerger:
    """Applies BPE merges in place to a batch of symbols, using a doubly linked list over their positions."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.salts = salts
        self.next = np.arange(1, len(symbols) + 1)
        self.previous = np.arange(-1, len(symbols) - 1)
        self.skip_below = round(dropout * 2**53)
        self.offers = np.append(vocabulary.pair_numbers(symbols[:-1], symbols[1:]), -1)

    def run(self) -> None:
        ends = np.flatnonzero(self.offers < 0) + 1
        lengths = np.diff(ends, prepend=0)
        for prev_width, width in pairwise(_SEGMENT_WIDTHS):
            selected = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_together(
                ends[selected] - lengths[selected], ends[selected], width
            )
        for segment in np.flatnonzero(lengths > _SEGMENT_WIDTHS[-1]):
            self._merge_alone(ends[segment] - lengths[segment], ends[segment])

    def _is_taken(
        self, salts: np.ndarray | int, pieces: np.ndarray | int
    ) -> np.ndarray | bool:
        return mix64(salts ^ pieces) >> 11 >= self.skip_below

    def _merge_together(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        """Merge short segments in lockstep. Each queue is one column of a matrix whose last row is never a merge."""
        num_segments = len(starts)
        positions = np.arange(width, dtype=np.int32)[:, None]
        queues = (
            self.vocabulary.pair_priorities[
                self.offers[np.minimum(starts + positions, ends - 1)]
            ]
            | positions
        )
        entries = queues.reshape(-1)
        while len(segments := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            position = (best[segments] & (1 << _POSITION_BITS) - 1).astype(np.int64)
            entries[position * num_segments + segments] = _NO_MERGE
            left = starts[segments] + position
            pieces = self.vocabulary.pair_pieces[self.offers[left]]
            accepted = np.flatnonzero(
                self._is_taken(self.salts[left], pieces.view(np.uint64))
            )
            segments = segments[accepted]
            left = left[accepted]
            pieces = pieces[accepted]

            start = starts[segments]
            before = self.previous[left]
            right = self.next[left]
            after = self.next[right]
            self.symbols[left], self.symbols[right] = pieces, self.vocabulary.nothing
            self.next[left], self.previous[after] = after, left
            entries[(right - start) * num_segments + segments] = _NO_MERGE
            for first, second, in_bounds in (
                (before, left, left > start),
                (left, after, after < ends[segments]),
            ):
                in_bounds = np.flatnonzero(in_bounds)
                first, position = first[in_bounds], (first - start)[in_bounds]
                candidates = self.vocabulary.pair_numbers(
                    self.symbols[first], self.symbols[second[in_bounds]]
                )
                self.offers[first] = candidates
                entries[position * num_segments + segments[in_bounds]] = (
                    self.vocabulary.pair_priorities[candidates] | position
                )

    def _merge_alone(self, start: int, end: int) -> None:
        """Merge one long segment, such as a row of dashes, using a heap ordered by priority and position."""
        merges = self.vocabulary.merges
        empty_symbol = self.vocabulary.nothing
        salts = self.salts[start:end]
        symbols = array("q", [*self.symbols[start:end].tolist(), empty_symbol])
        size = len(symbols)
        next_pos = array("q", range(1, size + 1))
        prev_pos = array("q", range(-1, size - 1))
        candidates = [*map(merges.get, pairwise(symbols)), None]
        heap = sorted(
            candidate[0] * size + position
            for position, candidate in enumerate(candidates)
            if candidate
        )
        while heap:
            priority, left = divmod(heapq.heappop(heap), size)
            if not candidates[left] or candidates[left][0] != priority:
                continue
            (_, piece), candidates[left], right = candidates[left], None, next_pos[left]
            if self._is_taken(salts.item(left), piece):
                symbols[left], symbols[right], candidates[right] = (
                    piece,
                    empty_symbol,
                    None,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for first, second in ((prev_pos[left], left), (left, next_pos[left])):
                    candidates[first] = merges.get((symbols[first], symbols[second]))
                    if candidates[first]:
                        heapq.heappush(heap, candidates[first][0] * size + first)
        self.symbols[start:end] = symbols[:-1]
