"""Per-shard hierarchical navigable small world (HNSW) graph for maximum inner product search.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs" (2018). Searches and insertions are batched so that they
run as vectorised array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from searchtide.llm.arrays import explode_indices

NO_NODE = -1
_SEARCHES_PER_BATCH = 256
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class HnswGraph:
    """Randomly ordered vectors and, per layer, an adjacency list for each node, bottom layer first.

    Each layer holds a prefix of the nodes in the layer below, so node ids are the same across
    layers and node 0 is the entry point. Unused neighbour slots are padded with `NO_NODE`.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Link each node bidirectionally to `links` earlier nodes among its top `beam` candidates."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * links:
            layer_sizes.append(layer_sizes[-1] // links)
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            graph = cls(vectors, [graph._layer_below(size, links, beam), *graph.layers])
        return cls(vectors, [_add_ring_edges(layer) for layer in graph.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each query, unordered and padded with `NO_NODE`."""
        batches = np.split(
            queries, range(_SEARCHES_PER_BATCH, len(queries), _SEARCHES_PER_BATCH)
        )
        results = [
            self._explore(
                self.layers[0], batch, self._descend(self.layers[1:], batch), beam
            )[0]
            for batch in batches
        ]
        return np.concatenate(results)

    def _layer_below(self, size: int, links: int, beam: int) -> np.ndarray:
        layer = np.full((size, 2 * links), NO_NODE, np.int32)
        inserted = 1
        while inserted < size:
            new_nodes = np.arange(
                inserted,
                min(size, 2 * inserted, inserted + _SEARCHES_PER_BATCH),
                dtype=np.int32,
            )
            vectors = self.vectors[new_nodes]
            entry_points = self._descend(self.layers, vectors)
            entry_points[entry_points >= inserted] = 0
            nodes, scores = self._explore(layer, vectors, entry_points, beam)
            # Earlier nodes in this batch are not in the graph yet, so score them directly.
            is_earlier = np.tri(len(new_nodes), k=-1, dtype=bool)
            nodes = np.hstack([nodes, np.where(is_earlier, new_nodes, NO_NODE)])
            scores = np.hstack(
                [scores, np.where(is_earlier, vectors @ vectors.T, -np.inf)]
            )
            candidates = np.take_along_axis(nodes, _top_k_indices(scores, beam), axis=1)
            layer[new_nodes, :links] = self._diverse(new_nodes, candidates, links)
            self._link_back(layer, new_nodes)
            inserted += len(new_nodes)
        return layer

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes and prune adjacency lists over the maximum degree."""
        rows, slots = np.nonzero(layer[new_nodes] != NO_NODE)
        neighbours = layer[new_nodes[rows], slots]
        targets, edge_counts = np.unique(neighbours, return_counts=True)
        target_indices, positions = explode_indices(edge_counts)
        max_degree = layer.shape[1]
        degrees = (layer[targets] != NO_NODE).sum(axis=1)
        extended = np.pad(
            layer[targets], [(0, 0), (0, edge_counts.max())], constant_values=NO_NODE
        )
        extended[target_indices, degrees[target_indices] + positions] = new_nodes[
            rows[np.argsort(neighbours, kind="stable")]
        ]
        layer[targets] = extended[:, :max_degree]

        new_degrees = degrees + edge_counts
        to_prune = np.argsort(new_degrees)[
            np.count_nonzero(new_degrees <= max_degree) :
        ]
        for start in range(0, len(to_prune), _SEARCHES_PER_BATCH):
            batch = to_prune[start : start + _SEARCHES_PER_BATCH]
            candidates = extended[batch, : new_degrees[batch].max()]
            layer[targets[batch]] = self._diverse(
                targets[batch], candidates, max_degree
            )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select neighbours by score, ranking last any closer to a selected one than to the node."""
        scores = np.einsum("ncd,nd->nc", self.vectors[candidates], self.vectors[nodes])
        order = np.argsort(np.where(candidates == NO_NODE, np.inf, -scores), axis=1)
        candidates, scores = (
            np.take_along_axis(arr, order, axis=1) for arr in (candidates, scores)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :]
        dominated = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            dominated[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~dominated[:, rank, None]
            )
        selected = np.argsort(dominated, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, selected, axis=1)

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        """Greedily search `layers` from the top down and return each query's next entry point."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in reversed(layers):
            entry_points = self._explore(layer, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer until each query has expanded its entire beam."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
            "qd,qd->q", self.vectors[entry_points], queries
        )
        pending = nodes != NO_NODE
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, NO_NODE] = True
        while len(active):
            priorities = np.where(pending[active], scores[active], -np.inf)
            neighbour_batches = []
            for slots in _top_k_indices(priorities, min(_EXPANSIONS_PER_STEP, beam)).T:
                neighbours = layer[nodes[active, slots]]
                neighbours[
                    visited[active[:, None], neighbours] | ~pending[active, slots, None]
                ] = NO_NODE
                visited[active[:, None], neighbours] = True
                pending[active, slots] = False
                neighbour_batches.append(neighbours)
            candidates = np.hstack(neighbour_batches)
            is_valid = candidates != NO_NODE
            products = (
                self.vectors.take(candidates, axis=0) @ queries[active, :, None]
            )[:, :, 0]
            merged_scores = np.hstack(
                [scores[active], np.where(is_valid, products, -np.inf)]
            )
            top_k = _top_k_indices(merged_scores, beam)
            scores[active] = np.take_along_axis(merged_scores, top_k, axis=1)
            for state, additions in ((nodes, candidates), (pending, is_valid)):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], additions]), top_k, axis=1
                )
            active = active[pending[active].any(axis=1)]
        return nodes, scores


def _add_ring_edges(layer: np.ndarray) -> np.ndarray:
    """Link each node to its successor, since pruning can leave a node unreachable."""
    successors = np.roll(np.arange(len(layer), dtype=np.int32), -1)[:, None]
    is_linked = (layer == successors).any(axis=1, keepdims=True)
    return np.hstack([layer, np.where(is_linked, NO_NODE, successors)])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores in each row, unordered."""
    return np.argpartition(scores, -k, axis=1)[:, -k:]
