"""Find near-duplicate fingerprints using their Hamming distances to fixed pivots."""

import numpy as np

PIVOT_SEED = 42


def compute_pivot_distances(fingerprints: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return one row per fingerprint with its distances to ``num_pivots`` fixed random pivots."""
    pivots = np.random.default_rng(PIVOT_SEED).integers(
        1 << 64, size=num_pivots, dtype=np.uint64
    )
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )


def find_spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int, num_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one in its connected component within its tile.

    By the triangle inequality, the distances from two near-duplicates to any pivot differ by at
    most ``max_distance``. Each tile is sorted by distance to the first pivot and scanned only
    within that bound. The other pivots prune more pairs, and the remaining candidates are verified.
    """
    distances = compute_pivot_distances(fingerprints, num_pivots)
    order = np.lexsort((distances[:, 0], tiles))
    tiles = tiles[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    bits = fingerprints.view(np.uint64)
    count = len(order)
    roots, left = np.arange(count), np.arange(count)
    for lag in range(1, count):
        left = left[left + lag < count]
        in_range = distances[left + lag, 0] - distances[left, 0] <= max_distance
        left = left[in_range & (tiles[left + lag] == tiles[left])]
        if not len(left):
            break
        unmerged = left[roots[left] != roots[left + lag]]
        candidates = unmerged[
            np.abs(distances[unmerged] - distances[unmerged + lag]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + lag]) <= max_distance
        ]
        roots = _union_sets(roots, matches, matches + lag)
    component_min = fingerprints.copy()
    np.minimum.at(component_min, roots, fingerprints)
    has_edge = component_min[roots] != fingerprints
    return fingerprints[has_edge], component_min[roots][has_edge]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair with union-find and return the root of every element."""
    while (unmerged := roots[left] != roots[right]).any():
        root_pairs = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
