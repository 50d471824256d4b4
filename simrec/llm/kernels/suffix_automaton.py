"""A generalised suffix automaton over the words of test items."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Matches any contiguous word sequence in the items and maps each window to its items.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(
        self, items: Sequence[tuple[object, list[bytes]]], window_words: int
    ) -> None:
        self.window_words = window_words
        self._moves: list[dict[bytes, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for _, words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        sorted_states = sorted(
            range(1, len(self._lengths)), key=self._lengths.__getitem__
        )
        self.owners = self._window_owners(items, window_words, sorted_states)
        self.shortest = min(
            (size for sizes in self.owners.values() for size in sizes), default=1
        )
        self._nearest = [ROOT] * len(self._lengths)
        for state in sorted_states:
            ancestor = self._nearest[self._links[state]]
            self._nearest[state] = state if state in self.owners else ancestor

    def matches(
        self, words: Iterable[bytes], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` where the longest match reaches ``min_length`` words."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        vocabulary = transitions[ROOT]
        state = ROOT
        length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state, length = ROOT, 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_length:
                yield end, state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the ``(state, size)`` keys into ``owners`` for each window that ends a match."""
        state = self._nearest[state]
        while state != ROOT:
            yield from ((state, size) for size in self.owners[state] if size <= length)
            state = self._nearest[self._links[state]]

    def _window_owners(
        self,
        items: Sequence[tuple[object, list[bytes]]],
        window_words: int,
        sorted_states: list[int],
    ) -> dict[int, dict[int, set]]:
        window_states = list(range(len(self._lengths)))
        for state in sorted_states:
            if self._lengths[self._links[state]] >= window_words:
                window_states[state] = window_states[self._links[state]]
        owners: dict[int, dict[int, set]] = {}
        for item, words in items:
            size = min(window_words, len(words))
            for _, state, _ in self.matches(words, size):
                owners.setdefault(window_states[state], {}).setdefault(size, set()).add(
                    item
                )
        return owners

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        state = self._add_state({}, ROOT, self._lengths[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._exact_successor(last, word)
        return state

    def _exact_successor(self, source: int, word: bytes) -> int:
        """Return the successor exactly one word longer than ``source``, cloning if necessary."""
        target = self._moves[source][word]
        length = self._lengths[source] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._links[source]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._lengths) - 1
