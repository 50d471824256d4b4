"""Per-task training kernel: skip-gram with negative sampling on a single shard.

Consecutive tokens share their negative samples, which turns the work into small matrix products
(Ji et al., "Parallelizing Word2Vec in Shared and Distributed Memory", 2016).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPAN_TOKENS = 32
SPANS_PER_STEP = 16
SHARED_NEGATIVES = 16
NEGATIVES_PER_PAIR = 2

# Negatives are sampled in proportion to item count raised to this power (Mikolov et al., 2013).
NOISE_POWER = 0.75

# An item's updates from separate shards are additive for about this many occurrences. All shards
# start from the same weights, so summing more would overshoot and oscillate at high parallelism.
WARMUP_OCCURRENCES = 15

# All gradients in a step are computed from the same weights, so summing them would overshoot for
# frequent items. A row with more gradients than this gets their mean times this; none is dropped.
UNDAMPED_GRADIENTS = 8

# Expected norms of the initial input and context vectors. Large random context vectors align all
# shards' embedding spaces from the first step, so their updates can be merged after one pass.
INIT_NORM_RANGE = (0.03, 2.0)

# Increment and (shift, multiplier) pairs of the SplitMix64 generator (Steele et al., 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def initialize_weights(seeds: np.ndarray, size: int) -> np.ndarray:
    """Generate random weights from each item's seed alone, so any task can reproduce them."""
    counters = np.arange(1, 2 * size + 1, dtype=np.uint64) * _SPLITMIX_INCREMENT
    bits = seeds.astype(np.uint64)[:, None] + counters
    for shift, multiplier in _SPLITMIX_STEPS:
        bits ^= bits >> shift
        bits *= multiplier
    scales = np.array(INIT_NORM_RANGE)[:, None] * np.sqrt(3 / size) / 2.0**63
    return bits.view(np.int64).astype("f4").reshape(-1, 2, size) * scales.astype("f4")


def read_weights(items: pa.Table, size: int) -> np.ndarray:
    """Read input and context vectors from ``weights``, initializing null rows from ``seed``."""
    is_trained = pc.is_valid(items["weights"]).to_numpy()
    weights = np.empty((len(items), 2, size), np.float32)
    weights[is_trained] = (
        pc.list_flatten(items["weights"]).to_numpy().reshape(-1, 2, size)
    )
    weights[~is_trained] = initialize_weights(
        items["seed"].to_numpy()[~is_trained], size
    )
    return weights


def progress(occurrences: np.ndarray) -> np.ndarray:
    """Estimate the fraction of the distance to convergence that weights cover in ``occurrences``."""
    return -np.expm1(-occurrences / WARMUP_OCCURRENCES)


def descend(
    weights: np.ndarray,
    tokens: np.ndarray,
    sentence_ids: np.ndarray,
    noise_weights: np.ndarray,
    window: int,
    learning_rates: tuple[float, float],
    rng: np.random.Generator,
) -> None:
    """Run one SGD pass over ``tokens``, updating ``weights`` in place.

    ``weights[i]`` holds item ``i``'s input and context vectors, ``sentence_ids`` each token's
    sentence and ``noise_weights`` each item's negative sampling weight. The learning rate is
    interpolated linearly between the two ``learning_rates``.
    """
    num_spans = -(-len(tokens) // SPAN_TOKENS)
    padding = (window, num_spans * SPAN_TOKENS - len(tokens) + window)
    tokens = np.pad(tokens, padding)
    sentence_ids = np.pad(sentence_ids, padding, constant_values=-1)
    offsets = np.arange(SPAN_TOKENS + 2 * window)
    center_slice = slice(window, window + SPAN_TOKENS)
    # Weight nearer tokens more, matching the expected weights under a randomly shrunk window.
    distance = np.abs(offsets - offsets[center_slice, None])
    window_weights = (
        np.clip(window + 1 - distance, 0, None) * (distance > 0) / window
    ).astype("f4")

    matrix = weights.reshape(-1, weights.shape[-1])
    cumulative_noise = np.cumsum(noise_weights)
    batches = np.array_split(
        rng.permutation(num_spans), -(-num_spans // SPANS_PER_STEP)
    )
    for span_ids, lr in zip(
        batches, np.linspace(*learning_rates, len(batches), endpoint=False, dtype="f4")
    ):
        positions = span_ids[:, None] * SPAN_TOKENS + offsets
        context_tokens = tokens[positions]
        context_sentences = sentence_ids[positions]
        center_sentences = context_sentences[:, center_slice, None]
        pos_weights = window_weights * (
            (center_sentences == context_sentences[:, None, :])
            & (center_sentences >= 0)
        )
        neg_weights = pos_weights.sum(2, keepdims=True) * (
            NEGATIVES_PER_PAIR / SHARED_NEGATIVES
        )
        draws = rng.random((len(span_ids), SHARED_NEGATIVES)) * cumulative_noise[-1]

        center_rows = 2 * context_tokens[:, center_slice]
        context_rows = (
            2 * np.hstack([context_tokens, cumulative_noise.searchsorted(draws)]) + 1
        )
        centers = matrix[center_rows]
        contexts = matrix[context_rows]
        probs = 0.5 + 0.5 * np.tanh(0.5 * (centers @ contexts.swapaxes(1, 2)))
        pos_probs, neg_probs = np.split(probs, [len(offsets)], axis=2)
        error = lr * np.concatenate(
            [pos_weights * (1 - pos_probs), -neg_weights * neg_probs], axis=2
        )
        add_gradients(matrix, center_rows, error @ contexts)
        add_gradients(matrix, context_rows, error.swapaxes(1, 2) @ centers)


def add_gradients(matrix: np.ndarray, rows: np.ndarray, gradients: np.ndarray) -> None:
    """Scatter-add ``gradients`` into ``matrix``, damping all gradients of a row equally."""
    rows, gradients = rows.ravel(), gradients.reshape(rows.size, -1)
    unique_rows, inverse, counts = np.unique(
        rows, return_inverse=True, return_counts=True
    )
    is_singleton = counts[inverse] == 1
    matrix[rows[is_singleton]] += gradients[is_singleton]
    repeated_rows = unique_rows[counts > 1]
    damping = np.minimum(1, UNDAMPED_GRADIENTS / counts[counts > 1], dtype="f4")
    matrix[repeated_rows] += (
        (repeated_rows[:, None] == rows[~is_singleton]) * damping[:, None]
    ) @ gradients[~is_singleton]
