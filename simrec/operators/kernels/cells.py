"""Per-task approximate nearest neighbor search, where a query probes only its nearest cells.

A cell is the part of the unit sphere nearest to one centroid. ``homes`` holds each candidate's
assigned cell, and ``reaches`` holds each query's probe threshold: the score of the farthest
centroid whose cell it still probes.
"""

from collections.abc import Iterator

import numpy as np

from simrec.operators.kernels.arrays import rowwise_dot_products, strips
from simrec.operators.kernels.matching import (
    TIE_TOLERANCE,
    Block,
    Matches,
    later_matches,
)

CHUNK_ROWS = 512
QUERY_BATCH_SIZE = 16384

# Allows for rounding error in centroid scores computed by another task.
SEARCH_BOUND_TOLERANCE = 1e-5


def compute_centroid_scores(
    unit_vectors: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return a (vectors, centroids) score matrix, where a higher score means a smaller distance."""
    return unit_vectors @ centers.T.astype(unit_vectors.dtype) - (centers**2 / 2).sum(
        axis=1, dtype=unit_vectors.dtype
    )


def assign_cells_to_regions(
    centers: np.ndarray, cell_sizes: np.ndarray, max_rows: int
) -> np.ndarray:
    """Return each cell's region id, bisecting regions over ``max_rows`` on their principal axis."""
    region_ids = np.zeros(len(centers), np.int64)
    num_regions = 0
    pending = [np.arange(len(centers))]
    while pending:
        cells = pending.pop()
        if len(cells) == 1 or cell_sizes[cells].sum() <= max_rows:
            region_ids[cells], num_regions = num_regions, num_regions + 1
            continue
        centered = centers[cells] - centers[cells].mean(axis=0)
        principal_axis = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
        cells = cells[np.argsort(centered @ principal_axis)]
        split_idx = np.searchsorted(
            np.cumsum(cell_sizes[cells]), cell_sizes[cells].sum() / 2
        )
        pending += np.split(cells, [max(split_idx, 1)])
    return region_ids


def probed_later_matches(
    queries: Block,
    candidates: Block,
    reaches: np.ndarray,
    homes: np.ndarray,
    centers: np.ndarray,
    floor: float,
) -> Iterator[Matches]:
    """Yield the results of the exact ``later_matches`` search, restricted to the probed cells."""
    for query_rows, candidate_rows in _iter_probe_batches(
        queries.coarse().units, reaches, homes, centers
    ):
        matches = later_matches(
            queries.take(query_rows), candidates.take(candidate_rows), floor
        )
        yield from (
            (query_rows[query_idx], candidate_rows[match_idx], cosines)
            for query_idx, match_idx, cosines in matches
        )


def probed_best_matches(
    queries: Block,
    candidates: Block,
    reaches: np.ndarray,
    homes: np.ndarray,
    centers: np.ndarray,
    floors: np.ndarray,
    count: int,
) -> Iterator[Matches]:
    """Yield each query's top ``count`` matches in the probed cells, and possibly one extra.

    Matches must exceed the query's similarity threshold in ``floors``.
    """
    query_vectors = queries.coarse().units
    candidate_vectors = candidates.coarse().units
    top_k = _TopKAccumulator(floors, count + 1)
    for query_rows, candidate_rows in _iter_probe_batches(
        query_vectors, reaches, homes, centers
    ):
        # Skip queries whose top k can no longer improve, which happens early with near-duplicates.
        active_rows = query_rows[top_k.worst[query_rows] < 1 - TIE_TOLERANCE / 2]
        top_k.offer(
            active_rows,
            candidate_rows,
            query_vectors[active_rows] @ candidate_vectors[candidate_rows].T,
        )

    for batch_rows in strips(len(query_vectors), CHUNK_ROWS):
        rows, slots = np.nonzero(top_k.members[batch_rows] >= 0)
        query_idx = batch_rows[rows]
        match_idx = top_k.members[batch_rows[rows], slots]
        is_allowed = queries.identities[query_idx] != candidates.identities[match_idx]
        query_idx = query_idx[is_allowed]
        match_idx = match_idx[is_allowed]
        yield query_idx, match_idx, rowwise_dot_products(
            queries.units, query_idx, candidates.units, match_idx
        )


class _TopKAccumulator:
    """The running top-k candidates for each query, unsorted; empty slots hold -1."""

    def __init__(self, floors: np.ndarray, length: int):
        self.cosines = np.repeat(floors.astype(np.float32)[:, None], length, axis=1)
        self.members = np.full(self.cosines.shape, -1)
        self.worst = self.cosines[:, 0].copy()

    def offer(
        self, queries: np.ndarray, candidate_rows: np.ndarray, cosines: np.ndarray
    ) -> None:
        """Update the top k of ``queries`` from a (queries, candidate_rows) cosine matrix.

        Most queries accept at most one candidate, so each replaces its worst entry with the best
        remaining candidate until that is no longer an improvement.
        """
        while len(queries):
            best_cols = cosines.argmax(axis=1)
            improves = (
                cosines[np.arange(len(best_cols)), best_cols] > self.worst[queries]
            )
            queries = queries[improves]
            cosines = cosines[improves]
            best_idx = (np.arange(len(queries)), best_cols[improves])
            worst_idx = (queries, self.cosines[queries].argmin(axis=1))
            self.cosines[worst_idx], self.members[worst_idx] = (
                cosines[best_idx],
                candidate_rows[best_cols[improves]],
            )
            self.worst[queries] = self.cosines[queries].min(axis=1)
            cosines[best_idx] = -np.inf


def _iter_probe_batches(
    query_vectors: np.ndarray,
    reaches: np.ndarray,
    homes: np.ndarray,
    centers: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query rows, candidate rows) per probed cell, each sorted ascending.

    Each query probes its nearest cell first, so that few later candidates can improve its top k.
    """
    cell_order = np.argsort(homes, kind="stable")
    cells, starts = np.unique(homes[cell_order], return_index=True)
    rows_by_cell = np.split(cell_order, starts[1:])
    for batch_rows in strips(len(query_vectors), QUERY_BATCH_SIZE):
        scores = compute_centroid_scores(query_vectors[batch_rows], centers[cells])
        is_probed = scores >= reaches[batch_rows, None] - SEARCH_BOUND_TOLERANCE
        is_nearest = scores == scores.max(axis=1, keepdims=True)
        for probe_mask in (is_probed & is_nearest, is_probed & ~is_nearest):
            for query_mask, candidate_rows in zip(probe_mask.T.copy(), rows_by_cell):
                if query_mask.any():
                    for start in range(0, len(candidate_rows), CHUNK_ROWS):
                        yield batch_rows[query_mask], candidate_rows[
                            start : start + CHUNK_ROWS
                        ]
