"""Skip-gram on individual (center, context) pairs: pair generation and SGD updates.

Item ``idx`` is row ``idx // buckets`` of bucket ``idx % buckets``. Each pair is assigned to the
tile identified by its (center bucket, context bucket).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from simrec.operators.kernels.gradient import (
    NEGATIVES_PER_PAIR,
    SHARED_NEGATIVES,
    UNDAMPED_GRADIENTS,
)

# Pairs in the same group share their negative samples.
PAIRS_PER_GROUP = 128
GROUPS_PER_STEP = 4


class BucketGrid(NamedTuple):
    """Vocabulary bucketing: the number of ``buckets``, ``rows`` per bucket and context ``window``."""

    buckets: int
    rows: int
    window: int

    def pack(
        self, tokens: np.ndarray, sentence_ids: np.ndarray
    ) -> Iterator[tuple[int, int, bytes]]:
        """Yield (tile, count, packed), encoding all ordered token pairs within a sentence's window.

        Pairs are sorted, delta-encoded and byte-shuffled, as small deltas compress well that way.
        """
        row, bucket = np.divmod(tokens, self.buckets)
        shape = (self.buckets**2, self.rows, self.rows, self.window)
        codes = []
        for gap in range(self.window):
            left = np.flatnonzero(sentence_ids[gap + 1 :] == sentence_ids[: -gap - 1])
            for center, context in ((left, left + gap + 1), (left + gap + 1, left)):
                tile = bucket[center] * self.buckets + bucket[context]
                codes.append(
                    np.ravel_multi_index((tile, row[center], row[context], gap), shape)
                )
        codes = np.sort(np.concatenate(codes))
        tile_stride = self.rows**2 * self.window
        tile_ends = codes.searchsorted(np.arange(1, self.buckets**2) * tile_stride)
        for tile, tile_codes in enumerate(np.split(codes, tile_ends)):
            if len(tile_codes):
                byte_planes = (
                    np.diff(tile_codes, prepend=tile * tile_stride)
                    .view("u1")
                    .reshape(-1, 8)
                    .T
                )
                yield tile, len(tile_codes), pa.compress(
                    byte_planes.tobytes(), "zstd", asbytes=True
                )

    def unpack(
        self, count: int, packed: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode packed pairs into center rows, context rows and distance-based weights."""
        byte_planes = np.frombuffer(
            pa.decompress(packed, 8 * count, "zstd"), "u1"
        ).reshape(8, -1)
        codes = byte_planes.T.ravel().view(np.int64).cumsum()
        centers, contexts, gaps = np.unravel_index(
            codes, (self.rows, self.rows, self.window)
        )
        return centers, contexts, (1 - gaps / self.window).astype("f4")


def run_sgd_epoch(
    weights: np.ndarray,
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray],
    cumulative_noise: np.ndarray,
    learning_rates: tuple[float, float],
    rng: np.random.Generator,
) -> None:
    """Run one SGD pass over unpacked ``pairs`` in random order, updating ``weights`` in place.

    ``weights[0]`` holds the centers' input vectors and ``weights[1]`` the context vectors.
    ``cumulative_noise`` is the cumulative sum of the contexts' negative sampling weights; its total
    scales each pair's negative samples. The learning rate is interpolated linearly between the two
    ``learning_rates``.
    """
    order = rng.permutation(len(pairs[0]))
    padding = (0, -len(order) % (GROUPS_PER_STEP * PAIRS_PER_GROUP))
    batched = [
        np.pad(array[order], padding).reshape(-1, GROUPS_PER_STEP, PAIRS_PER_GROUP)
        for array in pairs
    ]
    lr_schedule = np.linspace(
        *learning_rates, len(batched[0]), endpoint=False, dtype="f4"
    )
    draws = rng.random((len(lr_schedule), GROUPS_PER_STEP, SHARED_NEGATIVES))
    negative_rows = cumulative_noise.searchsorted(
        draws * cumulative_noise[-1], side="right"
    )
    neg_weight = np.float32(
        cumulative_noise[-1] * NEGATIVES_PER_PAIR / SHARED_NEGATIVES
    )

    matrix = weights.reshape(-1, weights.shape[-1])
    context_offset = weights.shape[1]
    row_indices = (
        batched[0],
        batched[1] + context_offset,
        negative_rows + context_offset,
    )
    step_rows = np.hstack(
        [indices.reshape(len(lr_schedule), -1) for indices in row_indices]
    )
    # Every step reuses these two buffers, each laid out as centers, contexts, negative samples.
    values, gradients = np.empty((2, step_rows.shape[1], matrix.shape[1]), "f4")
    centers, contexts, negatives = _split_into_groups(values)
    center_grads, context_grads, negative_grads = _split_into_groups(gradients)
    scratch = np.empty(len(matrix), np.int32)
    for rows, step_sizes in zip(
        step_rows, 0.5 * batched[2][..., None] * lr_schedule[:, None, None, None]
    ):
        matrix.take(rows, axis=0, out=values, mode="clip")
        pos_error = (
            step_sizes * (1 - np.tanh(0.5 * np.vecdot(centers, contexts)))[:, :, None]
        )
        neg_error = (
            step_sizes
            * -neg_weight
            * (1 + np.tanh(centers @ (0.5 * negatives).swapaxes(1, 2)))
        )
        np.matmul(neg_error, negatives, out=center_grads)
        center_grads += np.einsum(
            "gp,gpc->gpc", pos_error[:, :, 0], contexts, out=context_grads
        )
        np.einsum("gp,gpc->gpc", pos_error[:, :, 0], centers, out=context_grads)
        np.matmul(neg_error.swapaxes(1, 2), centers, out=negative_grads)
        apply_gradient_step(matrix, rows, values, gradients, scratch)


def apply_gradient_step(
    matrix: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
    gradients: np.ndarray,
    scratch: np.ndarray,
) -> None:
    """Apply the ``add_gradients`` update to rows whose ``values`` are already gathered.

    Overwrites ``values`` and ``scratch``.
    """
    positions = np.arange(len(rows), dtype=np.int32)
    scratch[rows] = positions
    canonical_idx = scratch[rows]
    counts = np.bincount(canonical_idx)
    duplicate_idx = np.flatnonzero(canonical_idx != positions)
    merge_idx = positions[np.flatnonzero(counts > 1)]
    duplicate_sums = (merge_idx[:, None] == canonical_idx[duplicate_idx]).astype(
        "f4"
    ) @ gradients[duplicate_idx]
    damping = np.minimum(1, UNDAMPED_GRADIENTS / counts[merge_idx, None], dtype="f4")
    merged = values[merge_idx] + damping * (gradients[merge_idx] + duplicate_sums)
    values += gradients
    matrix[rows] = values
    matrix[rows[merge_idx]] = merged


def _split_into_groups(buffer: np.ndarray) -> list[np.ndarray]:
    parts = np.split(
        buffer,
        [GROUPS_PER_STEP * PAIRS_PER_GROUP, 2 * GROUPS_PER_STEP * PAIRS_PER_GROUP],
    )
    return [part.reshape(GROUPS_PER_STEP, -1, buffer.shape[1]) for part in parts]
