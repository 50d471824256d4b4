"""Per-task exact similarity search between two blocks of unit vectors.

Cosines are first screened in single precision, in chunks that fit in the CPU cache. Any pair that
could affect the result within the error bound of that pass is rescored in double precision, so
the result equals that of a full double-precision search.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from simrec.functions.vectors import COSINE_DECIMALS
from simrec.operators.kernels.arrays import (
    count_prior_duplicates,
    top_k_indices,
    rowwise_dot_products,
    strips,
)

QUERY_BATCH_SIZE = 256
CANDIDATE_BATCH_SIZE = 1024
RESCORE_BATCH_SIZE = 1 << 16

# Two cosines this close may round to the same value.
TIE_TOLERANCE = 10.0**-COSINE_DECIMALS

# Parallel arrays of query row indices, candidate row indices and cosine similarities.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class Block(NamedTuple):
    """Unit vectors and their ids. A query never matches a candidate with the same id."""

    units: np.ndarray
    identities: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Block":
        """Return a block containing the given rows."""
        return Block(self.units[rows], self.identities[rows])

    def coarse(self) -> "Block":
        """Return this block cast to single precision."""
        return Block(self.units.astype(np.float32), self.identities)

    def margin(self) -> float:
        """Return the gap between two single-precision cosines that guarantees their order."""
        return (self.units.shape[1] + 4) * float(
            np.finfo(np.float32).eps
        ) + TIE_TOLERANCE


def later_matches(queries: Block, candidates: Block, floor: float) -> Iterator[Matches]:
    """Yield each query's candidates with a greater id whose rounded cosine may reach ``floor``.

    Candidates must be sorted by id. If queries are too, half of the work is skipped.
    """
    candidates_f32 = candidates.coarse()
    threshold = floor - queries.margin()
    batch_size = QUERY_BATCH_SIZE * math.ceil(
        CANDIDATE_BATCH_SIZE / len(candidates_f32.units)
    )
    for batch_rows in strips(len(queries.units), batch_size):
        query_batch = queries.take(batch_rows).coarse()
        start = candidates.identities.searchsorted(query_batch.identities.min())
        for offset in range(start, len(candidates_f32.units), CANDIDATE_BATCH_SIZE):
            cosines = (
                candidates_f32.units[offset : offset + CANDIDATE_BATCH_SIZE]
                @ query_batch.units.T
            )
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= threshold), len(batch_rows)
            )
            query_idx = batch_rows[columns]
            match_idx = offset + rows
            has_greater_id = (
                queries.identities[query_idx] < candidates.identities[match_idx]
            )
            query_idx = query_idx[has_greater_id]
            match_idx = match_idx[has_greater_id]
            yield query_idx, match_idx, rowwise_dot_products(
                queries.units, query_idx, candidates.units, match_idx
            )


def best_matches(
    queries: Block, candidates: Block, floors: np.ndarray, count: int
) -> Iterator[Matches]:
    """Yield each query's top ``count`` candidates that may reach its threshold in ``floors``.

    Ties are broken by candidate order. Consecutive candidates are grouped into bands. The top
    candidates all lie in the ``count`` bands with the highest maxima, so only those are rescored.
    """
    candidate_rows = _prune_duplicate_candidates(candidates, count)
    num_candidates = len(candidate_rows)
    margin = queries.margin()
    candidates_f32 = Block(
        np.empty((num_candidates, queries.units.shape[1]), "f4"),
        candidates.identities[candidate_rows],
    )
    for chunk in strips(num_candidates, CANDIDATE_BATCH_SIZE):
        candidates_f32.units[chunk] = candidates.units[candidate_rows[chunk]]
    band_size = max(1, math.isqrt(num_candidates // (8 * count)))
    for batch_rows in strips(
        len(floors),
        min(QUERY_BATCH_SIZE, 1 + RESCORE_BATCH_SIZE // (count * band_size)),
    ):
        maxima = _max_cosine_per_band(
            queries.take(batch_rows).coarse(), candidates_f32, band_size
        )
        may_match = maxima.max(axis=1) >= floors[batch_rows] - margin
        if not may_match.any():
            continue
        batch_rows = batch_rows[may_match]
        query_batch = queries.take(batch_rows)
        bands = _select_candidate_bands(
            maxima[may_match], query_batch, candidates, candidate_rows, band_size, count
        )

        positions = (
            np.sort(bands)[:, :, None] * band_size + np.arange(band_size)
        ).reshape(len(batch_rows), -1)
        shortlist = candidate_rows[np.minimum(positions, num_candidates - 1)]
        cosines = np.empty(positions.shape)
        for rows in strips(
            len(batch_rows), math.ceil(CANDIDATE_BATCH_SIZE / positions.shape[1])
        ):
            cosines[rows] = (
                candidates.units[shortlist[rows]] @ query_batch.units[rows, :, None]
            )[:, :, 0]
        is_self_match = (
            candidates.identities[shortlist] == query_batch.identities[:, None]
        )
        cosines[is_self_match | (positions >= num_candidates)] = -np.inf
        top_idx = (
            np.arange(len(batch_rows))[:, None],
            top_k_indices(_ranking_keys(cosines), count),
        )
        is_match = cosines[top_idx] >= floors[batch_rows, None] - TIE_TOLERANCE
        yield batch_rows[np.nonzero(is_match)[0]], candidate_rows[
            positions[top_idx][is_match]
        ], cosines[top_idx][is_match]


def _prune_duplicate_candidates(candidates: Block, count: int) -> np.ndarray:
    """Return candidate row indices, dropping duplicates that cannot be in any top ``count``.

    Keep the first ``2 * count`` copies of each vector, with at most ``count`` per id. Whichever id
    a query excludes, the first ``count`` remaining copies are among those kept.
    """
    as_bytes = candidates.units.view(f"V{candidates.units[0].nbytes}").ravel()
    # Unlike np.unique, this assigns equal vectors the same code without copying them.
    vector_codes = as_bytes.searchsorted(
        as_bytes, sorter=as_bytes.argsort(kind="stable")
    )
    rows = np.flatnonzero(
        count_prior_duplicates((vector_codes << 32) + candidates.identities) < count
    )
    return rows[count_prior_duplicates(vector_codes[rows]) < 2 * count]


def _select_candidate_bands(
    maxima: np.ndarray,
    queries: Block,
    candidates: Block,
    candidate_rows: np.ndarray,
    band_size: int,
    count: int,
) -> np.ndarray:
    """Select bands containing each query's top ``count``, given single-precision ``maxima``.

    Every query gets the same number of bands. If only a few are within the error margin, all are
    kept; otherwise the bands are reranked in double precision.
    """
    max_bands = 3 * count
    rows = np.arange(len(maxima))[:, None]
    bands = top_k_indices(maxima, max_bands)
    bands = bands[rows, np.argsort(-maxima[rows, bands])]
    top_maxima = maxima[rows, bands]
    cutoff = top_maxima[:, :count].min(axis=1, keepdims=True)
    num_eligible = (top_maxima >= cutoff - queries.margin()).sum(axis=1)
    if (is_ambiguous := num_eligible == max_bands).any():
        ambiguous_queries = queries.take(is_ambiguous)
        chunk_size = math.ceil(CANDIDATE_BATCH_SIZE / band_size) * band_size
        chunks = np.split(
            candidate_rows, range(chunk_size, len(candidate_rows), chunk_size)
        )
        maxima_f64 = np.hstack(
            [
                _max_cosine_per_band(
                    ambiguous_queries, candidates.take(chunk), band_size
                )
                for chunk in chunks
            ]
        )
        bands[is_ambiguous] = top_k_indices(_ranking_keys(maxima_f64), max_bands)
    return bands[:, : num_eligible.max()]


def _max_cosine_per_band(
    queries: Block, candidates: Block, band_size: int
) -> np.ndarray:
    """Return each query's max cosine per band of consecutive candidates, excluding self-matches."""
    has_query_id = np.isin(candidates.identities, queries.identities)
    maxima = []
    chunk_size = math.ceil(CANDIDATE_BATCH_SIZE / band_size) * band_size
    for offset in range(0, len(has_query_id), chunk_size):
        cosines = candidates.units[offset : offset + chunk_size] @ queries.units.T
        overlap_rows = np.flatnonzero(has_query_id[offset : offset + chunk_size])
        is_self_match = (
            candidates.identities[offset + overlap_rows, None] == queries.identities
        )
        cosines[overlap_rows] = np.where(is_self_match, -np.inf, cosines[overlap_rows])
        full_bands, remainder = np.split(
            cosines, [len(cosines) // band_size * band_size]
        )
        maxima.append(full_bands.reshape(-1, band_size, cosines.shape[1]).max(axis=1))
        if len(remainder):
            maxima.append(remainder.max(axis=0, keepdims=True))
    return np.concatenate(maxima).T.copy()


def _ranking_keys(cosines: np.ndarray) -> np.ndarray:
    """Return unique keys that rank each row by rounded cosine, breaking ties by lowest index."""
    num_columns = cosines.shape[1]
    return np.rint(cosines * 10**COSINE_DECIMALS) - np.arange(num_columns) / num_columns
