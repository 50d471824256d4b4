"""Per-task TextRank kernel that ranks many small word graphs as a single sparse matrix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from simrec.operators.kernels.arrays import rowwise_dot_products


class GraphBatch:
    """A batch of entire graphs, given as consecutive ``nodes`` (key, word, links).

    Edges are symmetric. ``source`` and ``target`` hold the row indices of each edge's endpoints.
    """

    def __init__(self, nodes: pa.RecordBatch, key: str):
        self.nodes = nodes
        self.graph = nodes[key].dictionary_encode().indices.to_numpy().astype(np.int64)
        self.source = np.repeat(
            np.arange(len(nodes)), pc.list_value_length(nodes["links"])
        )

        words = nodes["word"].dictionary_encode()
        graph_offsets = self.graph * len(words.dictionary)
        node_ids = graph_offsets + words.indices.to_numpy()
        target_word_ids = pc.index_in(
            nodes["links"].flatten(), words.dictionary
        ).to_numpy()
        order = np.argsort(node_ids)
        self.target = order[
            node_ids[order].searchsorted(graph_offsets[self.source] + target_word_ids)
        ]

    def shares_by(self, column: str | None = None) -> np.ndarray:
        """Return edge weights normalized per source node.

        Weights are proportional to the target node's ``column``, or uniform if none is given.
        """
        weights = (
            self.nodes[column].to_numpy()[self.target]
            if column
            else np.ones(len(self.target))
        )
        totals = np.bincount(self.source, weights)[self.source]
        return np.divide(weights, totals, out=np.zeros(len(weights)), where=totals != 0)

    def dot_products(self, column: str) -> np.ndarray:
        """Return the dot product of each edge's endpoint vectors, or zero if either is null."""
        has_vector = self.nodes[column].is_valid().to_numpy(zero_copy_only=False)
        components = self.nodes[column].flatten().to_numpy()
        vectors = np.zeros(
            (len(has_vector), len(components) // max(1, has_vector.sum()))
        )
        vectors[has_vector] = components.reshape(has_vector.sum(), vectors.shape[1])
        return rowwise_dot_products(vectors, self.source, vectors, self.target)

    def iterate(
        self,
        edge_weights: np.ndarray,
        damping: float,
        max_iterations: int,
        tolerance: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run power iteration and return each node's score and its graph's iteration count."""
        sizes = np.bincount(self.graph)
        teleport = (1 - damping) / sizes[self.graph]
        starts = np.cumsum(sizes) - sizes
        scores = np.ones(len(teleport))
        is_active = np.ones(len(sizes), bool)
        iterations = np.zeros(len(sizes), np.int32)
        for _ in range(max_iterations):
            contributions = np.bincount(
                self.target, scores[self.source] * edge_weights, len(scores)
            )
            new_scores = teleport + damping * contributions
            max_delta = np.maximum.reduceat(np.abs(new_scores - scores), starts)
            scores = np.where(is_active[self.graph], new_scores, scores)
            iterations += is_active
            is_active &= max_delta > tolerance
        return scores, iterations[self.graph]


def iter_graph_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[GraphBatch]:
    """Rebatch nodes sorted by ``key`` so that no graph is split across batches."""
    buffered = []
    for batch in batches:
        last_graph_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_graph_start > 0 or (
            buffered and buffered[-1][key][-1] != batch[key][0]
        ):
            yield GraphBatch(
                pa.concat_batches([*buffered, batch[:last_graph_start]]), key
            )
            buffered = []
        buffered.append(batch[last_graph_start:])
    if buffered:
        yield GraphBatch(pa.concat_batches(buffered), key)
