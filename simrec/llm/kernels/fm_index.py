"""An FM-index over passages encoded as word IDs (Ferragina and Manzini, 2000)."""

import numpy as np

from simrec.llm.kernels.wavelet import WaveletTree

SEPARATOR = 0


class FMIndex:
    """An index backed by two wavelet trees; it stores neither the text nor its suffix array.

    ``text`` holds word IDs starting at 1, with a separator after each passage. One tree indexes its
    Burrows-Wheeler transform, and the other the ``owner_ids`` in suffix array order.
    """

    def __init__(self, text: np.ndarray, owner_ids: np.ndarray) -> None:
        suffix_array = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(owner_ids[suffix_array])
        self._smaller = np.append(0, np.cumsum(np.bincount(text)))

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        owner_limits: np.ndarray,
        max_length: int | None = None,
    ) -> np.ndarray:
        """Return the length of the longest match ending at each offset in ``ends`` of ``query``.

        A search only matches passages whose owner ID is below its ``owner_limits`` entry. All
        backward searches run in lockstep, and each stops when its suffix array interval has no such
        owner left or its match reaches ``max_length``. The query must end with a separator.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._smaller[-1]]], len(ends), axis=1)
        is_indexed = np.append(np.diff(self._smaller) > 0, False)
        is_indexed[SEPARATOR] = False
        while len(active) and lengths[active[0]] != max_length:
            words = query[ends[active] - lengths[active] - 1]
            in_vocab = is_indexed.take(words, mode="clip")
            active = active[in_vocab]
            words = words[in_vocab]
            intervals = intervals.compress(in_vocab, axis=1)
            intervals = self._smaller[words] + self._preceding.rank(words, intervals)
            has_match = (intervals[0] < intervals[1]) & (
                self._owners.least(intervals) < owner_limits[active]
            )
            active = active[has_match]
            intervals = intervals.compress(has_match, axis=1)
            lengths[active] += 1
        return lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Separators rank as distinct, ordered by position."""
    size = len(text)
    keys = np.where(text == SEPARATOR, np.arange(size), text.astype(np.int64) + size)
    ranks, prefix_length = np.empty(size, np.int64), 1
    while True:
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == size:
            return order
        keys = ranks * (size + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        prefix_length *= 2
