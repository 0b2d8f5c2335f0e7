"""A generalised suffix automaton over word sequences.

It recognises every run of consecutive words that occurs in any of its
sequences.  Reading a text word by word gives, at each word, the longest run
ending there that some sequence contains (the matching statistics).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """States hold ``length`` of their longest run, a suffix ``link`` and the ``owners``.

    ``owners[s]`` are the keys of the sequences that contain the runs of state
    ``s``.  Construction is linear in the words added; the owner sets are filled
    by walking up from every prefix until a state already has the key.
    """

    def __init__(self, sequences: Iterable[tuple[object, Sequence[bytes]]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.vocabulary: dict[bytes, int] = {}
        added = []
        for key, words in sequences:
            ids = [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words]
            last = 0
            for word in ids:
                last = self._extend(last, word)
            added.append((key, ids))
        self.owners: list[set] = [set() for _ in self.next]
        self._whole: dict[tuple[int, int], list] = {}
        for key, ids in added:
            state = 0
            for word in ids:
                state = self.next[state][word]
                up = state
                while up > 0 and key not in self.owners[up]:
                    self.owners[up].add(key)
                    up = self.link[up]
            if ids:
                self._whole.setdefault((state, len(ids)), []).append(key)
        self._lengths = sorted({length for _, length in self._whole})
        self._completed: dict[tuple[int, int], list] = {}

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            if self.length[target] != self.length[last] + 1:
                target = self._split(last, word, target)
            self.link[state] = target
        return state

    def _split(self, last: int, word: int, target: int) -> int:
        """Give the runs of ``target`` that end the walk at ``last`` a state of their own."""
        clone = self._new(self.length[last] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = clone
            last = self.link[last]
        return clone

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def matches(self, words: Sequence[bytes], at_least: int = 1) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: (position, longest length ending there, state).

        Positions whose longest length is below ``at_least`` are left out.  Such
        a match needs as many consecutive known words, so the automaton only
        walks stretches of known words that are long enough.
        """
        known = bytes(map(self.vocabulary.__contains__, words))
        enough = b"\x01" * max(1, at_least)
        start = known.find(enough)
        while start >= 0:
            end = known.find(b"\x00", start)
            end = len(known) if end < 0 else end
            state = length = 0
            for position in range(start, end):
                word = self.vocabulary[words[position]]
                while word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state][word]
                length += 1
                if length >= at_least:
                    yield position, length, state
            start = known.find(enough, end)

    def holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match that ended in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def completed(self, state: int, length: int) -> list[tuple[object, int]]:
        """Keys and lengths of the whole sequences that the last words of a match spell."""
        found = self._completed.get((state, length))
        if found is None:
            found = self._completed[state, length] = [
                (key, whole)
                for whole in self._lengths
                if whole <= length
                for key in self._whole.get((self.holding(state, whole), whole), ())
            ]
        return found
