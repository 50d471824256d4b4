import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from simrec.operators.kernels.matching import Block, best_matches, later_matches

IDENTITY_COUNTS = st.integers(1, 4) | st.integers(1, 900)


@st.composite
def blocks(draw) -> tuple[Block, Block]:
    """Generate clustered query and candidate blocks, from exact duplicates to high noise."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    vector_size = draw(st.sampled_from([2, 32, 100]))
    num_clusters = draw(st.sampled_from([1, 3, 500]))
    noise_scale = draw(st.sampled_from([0, 1e-7, 1e-3, 1e-2, 1]))
    num_identities = draw(IDENTITY_COUNTS)
    centers = rng.normal(size=(num_clusters, vector_size))

    def generate_block(num_rows: int) -> Block:
        vectors = rng.choice(centers, num_rows) + noise_scale * rng.normal(
            size=(num_rows, vector_size)
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return Block(unit_vectors, rng.integers(num_identities, size=num_rows))

    return generate_block(draw(st.integers(1, 300))), generate_block(
        draw(st.sampled_from([1, 2, 11, 333, 2051]))
    )


def compute_pairwise_cosines(queries: Block, candidates: Block) -> np.ndarray:
    same_identity = queries.identities[:, None] == candidates.identities
    return np.where(same_identity, -np.inf, queries.units @ candidates.units.T)


def get_pairs_meeting_threshold(
    matches, cosines: np.ndarray, floor: float
) -> list[tuple]:
    pairs = []
    for query_indices, candidate_indices, scores in matches:
        np.testing.assert_allclose(
            scores, cosines[query_indices, candidate_indices], atol=1e-14, rtol=0
        )
        meets_threshold = scores.round(6) >= floor
        pairs += zip(
            query_indices[meets_threshold].tolist(),
            candidate_indices[meets_threshold].tolist(),
        )
    return sorted(pairs)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(blocks(), st.sampled_from([1, 3, 10, 400]), st.sampled_from([-1.0, 0.3, 1.0]))
def test_best_matches_agrees_with_full_sort(block_pair, k, floor):
    queries, candidates = block_pair
    cosines = compute_pairwise_cosines(queries, candidates)
    top_k_indices = np.argsort(-cosines.round(6), axis=1, kind="stable")[:, :k]
    query_indices, ranks = np.nonzero(
        np.take_along_axis(cosines, top_k_indices, 1).round(6) >= floor
    )
    matches = best_matches(queries, candidates, np.full(len(cosines), floor), k)
    expected = zip(query_indices.tolist(), top_k_indices[query_indices, ranks].tolist())
    assert get_pairs_meeting_threshold(matches, cosines, floor) == sorted(expected)


@settings(max_examples=40, deadline=None, derandomize=True)
@given(blocks(), st.sampled_from([0.0, 0.8, 0.999999, 1.0]))
def test_later_matches_finds_all_pairs_meeting_threshold(block_pair, floor):
    queries, candidates = (
        block.take(block.identities.argsort()) for block in block_pair
    )
    cosines = compute_pairwise_cosines(queries, candidates)
    cosines[queries.identities[:, None] > candidates.identities] = -np.inf
    matches = later_matches(queries, candidates, floor)
    expected = map(tuple, np.argwhere(cosines.round(6) >= floor).tolist())
    assert get_pairs_meeting_threshold(matches, cosines, floor) == list(expected)


def test_search_peak_memory_is_below_candidate_matrix_size():
    vectors = np.random.default_rng(5).normal(size=(50_000, 100))
    vectors[:10_000] = vectors[0]
    candidates = Block(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.arange(50_000)
    )
    tracemalloc.start()
    try:
        matches = list(
            best_matches(candidates.take([0, -1]), candidates, np.full(2, -1.0), 10)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(len(cosines) for *_, cosines in matches) == 20
    assert peak_bytes < candidates.units.nbytes
