"""Brute-force, single-machine reference implementations of the library's distributed algorithms."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from operator import ne


def cosine(left, right) -> float:
    """Return the cosine similarity of two vectors."""
    return math.sumprod(left, right) / (math.hypot(*left) * math.hypot(*right))


def nearest(
    queries: dict, candidates: dict, count: int, is_allowed: Callable = ne
) -> list[tuple]:
    """Return (item, rank, neighbor, cosine) rows by comparing every query with every candidate."""
    rows = []
    for item, vector in queries.items():
        scored = [(key, cosine(vector, other)) for key, other in candidates.items()]
        scored.sort(key=lambda entry: (-round(entry[1], 6), entry[0]))
        top_k = [entry for entry in scored if is_allowed(item, entry[0])][:count]
        rows += [(item, rank, *entry) for rank, entry in enumerate(top_k, 1)]
    return rows


def compute_textrank(
    edges: list[tuple], damping: float, max_iter: int, tolerance: float
) -> list[tuple]:
    """Return (word, score, iterations) rows for a graph of (src, dst) edges; ``dst`` may be null."""
    scores = {source: 1.0 for source, _ in edges}
    edges = [edge for edge in edges if edge[1] is not None]
    degrees = Counter(source for source, _ in edges)
    for iteration in range(1, max_iter + 1):
        contribs = defaultdict(float)
        for source, target in edges:
            contribs[target] += scores[source] / degrees[source]
        previous = scores
        scores = {
            word: (1 - damping) / len(previous) + damping * contribs[word]
            for word in previous
        }
        if all(abs(scores[word] - previous[word]) <= tolerance for word in scores):
            break
    return [(word, score, iteration) for word, score in scores.items()]


def compute_cooccurrence_lift(
    pairs: list[tuple], sequences: Iterable[list], items: set, max_distance: int = 1
) -> float:
    """Return the co-occurrence lift of ``pairs`` over random pairs with the same query items.

    Two items co-occur if they are at most ``max_distance`` positions apart in a sequence.
    """
    cooccurring = {
        frozenset(pair)
        for sequence in sequences
        for distance in range(1, max_distance + 1)
        for pair in zip(sequence, sequence[distance:])
        if pair[0] != pair[1] and items.issuperset(pair)
    }
    hit_rate = sum(frozenset(pair) in cooccurring for pair in pairs) / len(pairs)
    queries = {item for item, _ in pairs}
    baseline = sum(len(pair & queries) for pair in cooccurring) / (
        len(queries) * (len(items) - 1)
    )
    return hit_rate / baseline
