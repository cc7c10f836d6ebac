"""A hierarchical navigable small-world (HNSW) graph over one shard of vectors (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes are supplied in random order, and each layer holds a prefix of the nodes in
the layer below, so the whole graph is one flat array of neighbour indices. Insertions and searches run in
batches so that NumPy can vectorize them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from supplyweave.llm.arrays import concat_ranges

_NO_NODE = -1
_BATCH_SIZE = 512
_BEAM_PER_EXPANSION = 12


@dataclass(frozen=True)
class HnswConfig:
    """HNSW build and search parameters.

    Each node gets ``degree`` edges on insertion and keeps up to twice as many. Wider beams trade speed for recall.
    """

    degree: int = 16
    build_beam: int = 64
    search_beam: int = 160

    def __post_init__(self) -> None:
        if not 2 <= self.degree <= self.build_beam:
            raise ValueError("Needs 2 <= degree <= build_beam.")


class HnswGraph:
    """Layered adjacency lists. ``layers[0]`` has a row of neighbours for every node; higher layers have fewer rows."""

    def __init__(
        self, vectors: np.ndarray, layer_sizes: Sequence[int], neighbours: np.ndarray
    ):
        self.layer_sizes = list(layer_sizes)
        self.neighbours = neighbours
        self.layers = np.split(
            neighbours.reshape(sum(layer_sizes), -1), np.cumsum(layer_sizes)[:-1]
        )
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)

    @staticmethod
    def build(vectors: np.ndarray, settings: HnswConfig) -> HnswGraph:
        """Build the graph by inserting vectors in batches that are small relative to its current size."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * settings.degree:
            sizes.append(sizes[-1] // settings.degree)
        graph = HnswGraph(
            vectors,
            sizes,
            np.full(sum(sizes) * (2 * settings.degree + 1), _NO_NODE, np.int32),
        )
        n_inserted = 1
        for size in reversed(sizes):
            while n_inserted < size:
                batch = np.arange(
                    n_inserted,
                    min(size, n_inserted + min(n_inserted // 2 + 1, _BATCH_SIZE)),
                )
                graph._insert(batch, settings)
                n_inserted += len(batch)
        # The last slot of each row links the nodes into a ring, so every node stays reachable after pruning.
        ring = np.roll(np.arange(len(vectors)), -1)
        graph.layers[0][:, -1] = np.where(
            (graph.layers[0] == ring[:, None]).any(axis=1), _NO_NODE, ring
        )
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest nodes per query, unordered and padded with -1 for small graphs."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers[1:]):
                entry_points, _ = self._search_layer(layer, batch, entry_points, 1)
            results.append(
                self._search_layer(self.layers[0], batch, entry_points, beam_width)[0]
            )
        return np.concatenate(results)

    def _insert(self, batch: np.ndarray, settings: HnswConfig) -> None:
        vectors = self._vectors[batch]
        entry_points = np.zeros((len(batch), 1), np.int32)
        # Nodes in the same batch cannot reach each other through the graph yet, so score them pairwise.
        peers = np.tile(batch, (len(batch), 1))
        peer_scores = vectors @ vectors.T
        np.fill_diagonal(peers, _NO_NODE)
        np.fill_diagonal(peer_scores, -np.inf)
        for layer in reversed(self.layers):
            in_layer = batch[0] < len(layer)
            entry_points, scores = self._search_layer(
                layer, vectors, entry_points, settings.build_beam if in_layer else 1
            )
            if in_layer:
                top_indices = _top_k_indices(
                    np.hstack([scores, peer_scores]), settings.build_beam
                )
                candidates = np.take_along_axis(
                    np.hstack([entry_points, peers]), top_indices, axis=1
                )
                selected = self._diverse(batch, candidates, settings.degree)
                layer[batch, : settings.degree] = selected
                self._link_back(
                    layer[:, :-1], np.repeat(batch, settings.degree), selected.ravel()
                )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from each target to its nearest new sources, pruning adjacency rows that overflow."""
        is_new = (targets != _NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[is_new]
        targets = targets[is_new]
        width = layer.shape[1]
        order = np.lexsort(
            (-np.vecdot(self._vectors[sources], self._vectors[targets]), targets)
        )
        nodes, counts = np.unique(targets, return_counts=True)
        rows = np.repeat(np.arange(len(nodes)), counts)
        slots = concat_ranges(0, counts)
        candidates = np.full((len(nodes), width // 2), _NO_NODE, np.int32)
        in_bounds = slots < width // 2
        candidates[rows[in_bounds], slots[in_bounds]] = sources[order][in_bounds]
        merged = -np.sort(-np.hstack([layer[nodes], candidates]), axis=1)
        layer[nodes] = merged[:, :width]
        overflow_rows = np.flatnonzero(merged[:, width] != _NO_NODE)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            batch = overflow_rows[start : start + _BATCH_SIZE]
            layer[nodes[batch]] = self._diverse(nodes[batch], merged[batch], width)

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours per node using the HNSW diversity heuristic.

        Scan candidates nearest first, preferring those closer to the node than to any previously preferred candidate.
        """
        scores = np.vecdot(self._vectors[candidates], self._vectors[nodes, None])
        scores[candidates == _NO_NODE] = -np.inf
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        vectors = self._vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates == _NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :k], axis=1
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding each beam's nearest unexpanded nodes a few at a time until none remain."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=_NO_NODE,
        )
        # Each query has a row of flags. The first is for the _NO_NODE sentinel, which counts as visited and expanded.
        row_offsets = np.arange(len(queries))[:, None] * (len(layer) + 1) + 1
        visited = np.zeros(len(queries) * (len(layer) + 1), bool)
        visited[row_offsets + _NO_NODE] = True
        expanded = visited.copy()

        def visit(
            rows: np.ndarray, candidates: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            flag_indices = row_offsets[rows] + candidates
            is_new = ~visited.take(flag_indices)
            visited[flag_indices] = True
            similarity = (
                self._vectors.take(candidates, axis=0) @ queries[rows, :, None]
            )[:, :, 0]
            return np.where(is_new, candidates, _NO_NODE), np.where(
                is_new, similarity, -np.inf
            )

        active = np.arange(len(queries))
        nodes, scores = visit(active, nodes)
        while True:
            frontier_scores = np.where(
                expanded.take(row_offsets[active] + nodes[active]),
                -np.inf,
                scores[active],
            )
            has_frontier = frontier_scores.max(axis=1) > -np.inf
            if not len(active := active[has_frontier]):
                return nodes, scores
            nearest = _top_k_indices(
                frontier_scores[has_frontier], beam_width // _BEAM_PER_EXPANSION + 1
            )
            current = np.take_along_axis(nodes[active], nearest, axis=1)
            expanded[row_offsets[active] + current] = True
            scored_nodes = [
                (nodes[active], scores[active]),
                *(visit(active, layer[column]) for column in current.T),
            ]
            all_nodes, all_scores = map(np.hstack, zip(*scored_nodes))
            top_indices = _top_k_indices(all_scores, beam_width)
            nodes[active] = np.take_along_axis(all_nodes, top_indices, axis=1)
            scores[active] = np.take_along_axis(all_scores, top_indices, axis=1)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]
