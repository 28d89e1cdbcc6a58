"""HNSW index for one shard of unit vectors, with batched construction and search.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Vectors must be in random order so that each
layer can be a prefix of the one below. Neighbour lists are padded with the node's own ID.
"""

from dataclasses import dataclass

import numpy as np

# Beam width used while descending to the target layer.
_DESCENT_BEAM = 4

# Element budget for a batch's intermediate arrays.
_WORKING_ELEMENTS = 1 << 22

_MAX_INSERT_BATCH_SIZE = 512


@dataclass
class Graph:
    """HNSW graph of unit ``vectors``, with adjacency lists for each layer from the bottom up."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def unlinked(cls, vectors: np.ndarray, degree: int) -> "Graph":
        """Create a graph with no edges, whose layers shrink by a factor of ``degree``.

        The bottom layer allows twice as many neighbours as the others.
        """
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(-(-sizes[-1] // degree))
        layers = [
            np.repeat(
                np.arange(size, dtype=np.int32)[:, None],
                degree if level else 2 * degree,
                1,
            )
            for level, size in enumerate(sizes)
        ]
        return cls(vectors.astype(np.float32), layers)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph, inserting vectors in batches that are small relative to its size."""
        graph = cls.unlinked(vectors, degree)
        n_inserted = 1
        for top_level in reversed(range(len(graph.layers))):
            while n_inserted < len(graph.layers[top_level]):
                step = min(
                    1 + n_inserted // 4, _MAX_INSERT_BATCH_SIZE, graph._batch_size(beam)
                )
                end = min(n_inserted + step, len(graph.layers[top_level]))
                graph._insert(np.arange(n_inserted, end), top_level, degree, beam)
                n_inserted = end
        return graph

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for nodes with a cosine similarity of at least ``min_cosine`` to each query.

        Returns parallel arrays of query indices and node IDs, ordered by query.
        """
        pairs, batch_size = [], self._batch_size(beam)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            candidates = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                candidates, _ = self._search_layer(
                    layer, batch, candidates, _DESCENT_BEAM
                )
            candidates, cosines = self._search_layer(
                self.layers[0], batch, candidates, beam
            )
            rows, columns = np.nonzero(cosines >= min_cosine)
            pairs.append([start + rows, candidates[rows, columns]])
        return tuple(np.concatenate(pairs, axis=1))

    def close_edges(self, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the endpoints of bottom-layer edges with similarity of at least ``min_cosine``."""
        bottom = self.layers[0]
        cosines = [
            np.einsum("nd,nd->n", self.vectors, self.vectors[dst]) for dst in bottom.T
        ]
        columns, nodes = np.nonzero(np.array(cosines) >= min_cosine)
        return nodes, bottom[nodes, columns]

    def _batch_size(self, beam: int) -> int:
        n_nodes, n_dims = self.vectors.shape
        return max(1, _WORKING_ELEMENTS // max(n_nodes // 8, 64 * n_dims, beam))

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search one layer for each query's nearest nodes and their cosine similarities.

        Returns every node if the whole layer fits in the beam.
        """
        if len(layer) <= beam:
            all_nodes = np.tile(
                np.arange(len(layer), dtype=np.int32), (len(queries), 1)
            )
            return all_nodes, queries @ self.vectors[: len(layer)].T
        beam = max(beam, entry_points.shape[1])
        padding = ((0, 0), (0, beam - entry_points.shape[1]))
        nodes = np.pad(entry_points, padding, mode="edge")
        cosines = np.pad(
            self._cosines(queries, entry_points), padding, constant_values=-np.inf
        )
        unexpanded = cosines.copy()
        rows = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer)), bool)
        visited[rows[:, None], entry_points] = True
        while len(rows):
            best = unexpanded[rows].argmax(axis=1)
            is_active = unexpanded[rows, best] > -np.inf
            rows, best = rows[is_active], best[is_active]
            unexpanded[rows, best] = -np.inf
            neighbours = layer[nodes[rows, best]]
            scores = self._cosines(queries[rows], neighbours)
            scores[visited[rows[:, None], neighbours]] = -np.inf
            visited[rows[:, None], neighbours] = True
            ranking = np.argpartition(
                -np.hstack([cosines[rows], scores]), beam - 1, axis=1
            )
            top_indices = (
                ranking[:, :beam] + ranking.shape[1] * np.arange(len(rows))[:, None]
            )
            for current, new in (
                (nodes, neighbours),
                (cosines, scores),
                (unexpanded, scores),
            ):
                current[rows] = np.hstack([current[rows], new]).take(top_indices)
        return nodes, cosines

    def _insert(
        self, nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        """Link the next batch of nodes to the graph and each other on layers 0 to ``top_level``."""
        queries = self.vectors[nodes]
        batch_neighbours = nodes[
            np.argsort(-queries @ queries.T, axis=1)[:, : degree // 2]
        ]
        candidates = np.zeros((len(nodes), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            beam_width = beam if level <= top_level else _DESCENT_BEAM
            candidates, _ = self._search_layer(
                layer[: nodes[0]], queries, candidates, beam_width
            )
            if level <= top_level:
                neighbours = self._diverse(
                    nodes, np.hstack([candidates, batch_neighbours]), degree
                )
                layer[nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes and prune adjacency lists over the maximum degree."""
        by_target = np.argsort(neighbours, axis=None, kind="stable")
        targets, starts, rows = np.unique(
            neighbours.ravel()[by_target], return_index=True, return_inverse=True
        )
        columns = np.arange(len(rows)) - starts[rows]
        max_degree = layer.shape[1]
        fits = columns < neighbours.shape[1]
        reverse_edges = np.repeat(targets[:, None], columns[fits].max() + 1, axis=1)
        reverse_edges[rows[fits], columns[fits]] = nodes[
            by_target[fits] // neighbours.shape[1]
        ]

        adjacency = np.sort(np.hstack([layer[targets], reverse_edges]), axis=1)
        is_edge = (adjacency != targets[:, None]) & (
            np.diff(adjacency, axis=1, prepend=-1) > 0
        )
        layer[targets] = _compact_rows(adjacency, is_edge, targets)[:, :max_degree]
        overflow_rows = np.flatnonzero(is_edge.sum(axis=1) > max_degree)
        batch_size = self._batch_size(max_degree)
        for start in range(0, len(overflow_rows), batch_size):
            batch = overflow_rows[start : start + batch_size]
            layer[targets[batch]] = self._diverse(
                targets[batch], adjacency[batch], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select up to ``max_degree`` neighbours per node using the HNSW diversity heuristic.

        Takes candidates nearest first, skipping any closer to a selected one than to the node.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        nearest_first = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, nearest_first, axis=1)
        cosines = np.take_along_axis(cosines, nearest_first, axis=1)
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) >= cosines[:, None, :]
        dominates |= candidates[:, :, None] == candidates[:, None, :]
        selected = candidates != nodes[:, None]
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(selected[:, i, None] & dominates[:, i, i + 1 :])
        return _compact_rows(candidates, selected, nodes)[:, :max_degree]


def _compact_rows(
    values: np.ndarray, mask: np.ndarray, padding: np.ndarray
) -> np.ndarray:
    """Left-align the entries selected by ``mask`` and fill the rest with each row's padding."""
    order = np.argsort(~mask, axis=1, kind="stable")
    return np.take_along_axis(np.where(mask, values, padding[:, None]), order, axis=1)
