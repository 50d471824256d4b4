"""A wavelet tree with vectorised batch queries.

Each level stores its nodes in one bit vector, zeros before ones (Claude and Navarro, "The Wavelet
Matrix", 2012). Including the rank directory, it uses 1.5 bits per symbol bit.
"""

import numpy as np

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = (np.cumsum(popcounts) - popcounts).astype(np.int32)
        self._zeros = len(bits) - np.count_nonzero(bits)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        word_ranks = np.bitwise_count(
            self._words.take(word_idx) & _LOW_BITS.take(positions & 63)
        )
        return np.add(self._ones_before.take(word_idx), word_ranks, dtype=np.int64)

    def descend(
        self, positions: np.ndarray, ranks: np.ndarray, branches: np.ndarray
    ) -> np.ndarray:
        """Map positions with the given ``ranks`` to the next level, following branch 0 or 1."""
        left_positions = positions - ranks
        return left_positions + branches * (self._zeros + ranks - left_positions)


class WaveletTree:
    """Indexes a sequence of non-negative integers. Each ``ranges`` column is ``(start, end)``."""

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet_size = int(symbols.max()) + 1
        self._levels: list[tuple[int, _BitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols & 1 << shift) != 0
            self._levels.append((1 << shift, _BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the start and before the end of its range.

        Every queried symbol must occur in the sequence.
        """
        for bit, level in self._levels:
            ranges = level.descend(ranges, level.rank(ranges), np.sign(symbols & bit))
        return ranges - self._leaf_starts[symbols]

    def least(self, ranges: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each range. Ranges must not be empty."""
        symbols = np.zeros(ranges.shape[1], np.int64)
        for bit, level in self._levels:
            ranks = level.rank(ranges)
            all_ones = np.int64(ranks[1] - ranks[0] == ranges[1] - ranges[0])
            symbols += all_ones * bit
            ranges = level.descend(ranges, ranks, all_ones)
        return symbols
