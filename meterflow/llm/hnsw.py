"""A hierarchical navigable small world (HNSW) index for maximum inner product search over one shard.

Based on Malkov and Yashunin (2018). Nodes are numbered from the highest level down, so each layer holds a prefix of
the node ids, node 0 is the entry point, and all edges fit in one flat array of fixed-width rows. Insertions and
searches are batched, with one vectorised operation advancing every beam by a step.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from meterflow.llm.arrays import lengths_to_offsets, concat_ranges

BATCH_SIZE = 512

# A beam entry packs, from high to low bits, a sortable score, the node id and an "expanded" flag.
_NODE_BITS = 23
_LOW_BITS_MASK = (1 << _NODE_BITS + 1) - 1
_EMPTY_SLOT = np.iinfo(np.int64).max


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the float32 unit vectors and the L2 norms of non-zero vectors."""
    scales = np.abs(vectors).max(axis=1)
    scaled = vectors / scales[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    return (scaled / norms[:, None]).astype(np.float32), norms * scales


@dataclass
class Graph:
    """An HNSW graph whose adjacency lists are stored in the flat ``neighbours`` array.

    Each node has ``2 * degree + 1`` slots in the bottom layer and ``degree`` in higher layers; -1 marks an unused slot.
    The last slot of the bottom layer completes a ring through all nodes, so every node is reachable.
    """

    directions: np.ndarray
    lengths: np.ndarray
    degree: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int, rng: np.random.Generator
    ) -> "Graph":
        """Build a graph from ``vectors``, which must be distinct and in random order."""
        levels = (rng.exponential(size=len(vectors)) / np.log(degree)).astype(int)
        layer_sizes = np.bincount(levels)[::-1].cumsum()[::-1]
        num_slots = layer_sizes.sum() * degree + layer_sizes[0] * (degree + 1)
        graph = cls(
            *normalise_vectors(vectors),
            degree,
            layer_sizes,
            np.full(num_slots, -1, np.int32)
        )
        for start in range(0, len(vectors), BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + BATCH_SIZE, len(vectors))), beam_width
            )
        bottom_layer = graph.layers[0]
        successors = np.roll(np.arange(len(vectors)), -1)
        bottom_layer[:, -1] = np.where(
            (bottom_layer == successors[:, None]).any(axis=1), -1, successors
        )
        return graph

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """Per-layer views of ``neighbours`` with one row per node, bottom layer first."""
        widths = np.full(len(self.layer_sizes), self.degree)
        widths[0] += self.degree + 1
        flat_layers = np.split(
            self.neighbours, lengths_to_offsets(self.layer_sizes * widths)[1:-1]
        )
        return [layer.reshape(-1, width) for layer, width in zip(flat_layers, widths)]

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each unit query vector, padded with -1 if there are too few."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layers))):
            nearest = self._walk(
                self.layers[level], queries, nearest[:, 0], 1 if level else beam_width
            )
        return nearest

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        """Insert the next batch of nodes. They are also candidates for each other, as with sequential insertion."""
        queries = self.directions[nodes]
        entry_points = np.zeros(len(nodes), np.int64)
        for level in reversed(range(len(self.layers))):
            layer = self.layers[level]
            layer_nodes = nodes[nodes < len(layer)]
            scores = (
                self.directions[layer_nodes]
                @ self.directions[layer_nodes].T
                * self.lengths[layer_nodes]
            )
            candidates = layer_nodes[np.argsort(-scores, axis=1)[:, :beam_width]]
            if nodes[0]:
                nearest = self._walk(
                    layer, queries, entry_points, beam_width if len(layer_nodes) else 1
                )
                entry_points = nearest[:, 0]
                candidates = np.hstack([candidates, nearest[: len(layer_nodes)]])
            if len(layer_nodes):
                layer[layer_nodes, : self.degree] = self._select(
                    layer_nodes, candidates, beam_width, self.degree
                )
                self._link_back(layer if level else layer[:, :-1], layer_nodes)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Beam search one layer, expanding the best unexpanded node in each query's top ``width`` until none remain."""
        active_ids = np.arange(len(queries))
        # Unused slots (-1) index the extra last column, which is marked as visited.
        visited = np.zeros((len(active_ids), len(layer) + 1), bool)
        visited[:, -1] = visited[active_ids, entry_points] = True
        beams = np.full((len(active_ids), width), _EMPTY_SLOT)
        beams[:, 0] = self._entries(queries, entry_points)
        while len(active_ids):
            active_beams = beams[active_ids]
            best_indices = (active_beams & 1).argmin(axis=1)
            best_entries = active_beams[np.arange(len(active_ids)), best_indices]
            active_beams[np.arange(len(active_ids)), best_indices] = best_entries | 1
            is_active = best_entries & 1 == 0
            active_ids = active_ids[is_active]
            active_beams = active_beams[is_active]
            neighbours = layer[(best_entries[is_active] & _LOW_BITS_MASK) >> 1]
            rows, slots = np.nonzero(~visited[active_ids[:, None], neighbours])
            nodes = neighbours[rows, slots]
            query_ids = active_ids[rows]
            visited[query_ids, nodes] = True
            new_entries = np.full(neighbours.shape, _EMPTY_SLOT)
            new_entries[rows, slots] = self._entries(
                queries.take(query_ids, axis=0), nodes
            )
            beams[active_ids] = np.sort(np.hstack([active_beams, new_entries]), axis=1)[
                :, :width
            ]
        return np.where(beams == _EMPTY_SLOT, -1, (beams & _LOW_BITS_MASK) >> 1)

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Encode nodes as beam entries that sort by descending inner product with the matching rows of ``queries``."""
        score_bits = (-self._products(queries, nodes)).view(np.int64)
        return (
            score_bits ^ (score_bits >> 63 & _EMPTY_SLOT)
        ) & ~_LOW_BITS_MASK | nodes << 1

    def _products(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (
            np.einsum("...d,...d->...", queries, self.directions.take(nodes, axis=0))
            * self.lengths[nodes]
        )

    def _select(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        max_candidates: int,
        num_neighbours: int,
    ) -> np.ndarray:
        """Select ``num_neighbours`` neighbours per node, using the HNSW diversity heuristic.

        A candidate is pruned if it is closer in angle to a better, unpruned candidate than to the node. Pruned
        candidates are only used to fill the remaining slots.
        """
        candidates = np.sort(
            np.pad(candidates, ((0, 0), (0, 1)), constant_values=-1), axis=1
        )
        is_valid = (
            (candidates != np.roll(candidates, 1, axis=1))
            & (candidates >= 0)
            & (candidates != nodes[:, None])
        )
        scores = np.where(
            is_valid, self._products(self.directions[nodes, None], candidates), -np.inf
        )
        order = np.argsort(-scores, axis=1)[:, :max_candidates]
        candidates = np.take_along_axis(
            np.where(is_valid, candidates, -1), order, axis=1
        )

        unit_vectors = self.directions[candidates]
        cosine_to_node = np.einsum("ncd,nd->nc", unit_vectors, self.directions[nodes])
        dominates = (
            unit_vectors @ np.ascontiguousarray(unit_vectors.transpose(0, 2, 1))
            > cosine_to_node[:, None, :]
        )
        is_pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        selected = np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :num_neighbours],
            axis=1,
        )
        return np.pad(
            selected,
            ((0, 0), (0, num_neighbours - selected.shape[1])),
            constant_values=-1,
        )

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, best first, and reselect any adjacency list that overflows."""
        rows, slots = np.nonzero(layer[nodes] >= 0)
        sources = nodes[rows]
        targets = layer[nodes[rows], slots]
        width = layer.shape[1]
        is_new = (layer[targets] != sources[:, None]).all(axis=1)
        sources = sources[is_new]
        targets = targets[is_new]
        sources = sources[
            np.lexsort((-self._products(self.directions[targets], sources), targets))
        ]
        targets, new_counts = np.unique(targets, return_counts=True)
        existing_counts = np.count_nonzero(layer[targets] >= 0, axis=1)
        rows = np.repeat(np.arange(len(targets)), new_counts)
        slots = concat_ranges(existing_counts, new_counts)
        merged = np.pad(layer[targets], ((0, 0), (0, width)), constant_values=-1)
        in_bounds = slots < 2 * width
        merged[rows[in_bounds], slots[in_bounds]] = sources[in_bounds]
        layer[targets] = merged[:, :width]

        total_counts = existing_counts + new_counts
        overflow_rows = np.argsort(total_counts)[
            np.count_nonzero(total_counts <= width) :
        ]
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            batch = overflow_rows[start : start + BATCH_SIZE]
            layer[targets[batch]] = self._select(
                targets[batch],
                merged[batch, : total_counts[batch[-1]]],
                2 * width,
                width,
            )
