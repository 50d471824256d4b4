"""Anchors for word windows. Identical windows share an anchor, and adjacent windows usually do.

A window's anchor is the minimum hash of its n-grams, with n about half the window size (a
minimizer; Roberts et al., 2004). Anchors only control how data is shuffled, so a hash collision
adds work but never changes the result.
"""

from itertools import chain
from typing import NamedTuple

import numpy as np
import xxhash

MAX_RUN_WINDOWS = 64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: row, word offset, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @property
    def numbers(self) -> np.ndarray:
        """The zero-based index of each run within its text."""
        run_counts = np.bincount(self.rows)
        return (
            np.arange(len(self.rows)) - (np.cumsum(run_counts) - run_counts)[self.rows]
        )


def compute_anchor_runs(texts: list[list[bytes]], window_words: int) -> AnchorRuns:
    """Group the sliding windows of tokenized texts into runs that share an anchor."""
    lengths = np.fromiter(map(len, texts), np.int64)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain(*texts)), np.uint64, lengths.sum()
    )
    hashes = np.append(hashes, np.zeros(window_words, np.uint64))
    ngram_size = window_words // 2 or 1
    ngram_hashes = _rolling_reduce(
        hashes, ngram_size, lambda acc, x: acc * _ODD_MULTIPLIER + x
    )
    anchors = _rolling_reduce(ngram_hashes, window_words - ngram_size + 1, np.minimum)

    rows = np.repeat(np.arange(len(texts)), lengths)
    offsets = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    valid = np.flatnonzero(offsets <= lengths[rows] - window_words)
    rows = rows[valid]
    offsets = offsets[valid]
    anchors = anchors[valid].view(np.int64)
    is_run_start = (offsets == 0) | (anchors != np.roll(anchors, 1))
    indices = np.arange(len(rows))
    offsets_in_run = indices - np.maximum.accumulate(indices * is_run_start)
    run_starts = np.flatnonzero(offsets_in_run % MAX_RUN_WINDOWS == 0)
    return AnchorRuns(
        rows[run_starts],
        offsets[run_starts],
        np.diff(run_starts, append=len(rows)),
        anchors[run_starts],
    )


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values from left to right."""
    num_windows = len(values) - width + 1
    acc = values[:num_windows]
    for shift in range(1, width):
        acc = combine(acc, values[shift : shift + num_windows])
    return acc
