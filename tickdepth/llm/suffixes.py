"""Suffix sorting in two stages.

Only suffixes smaller than their successors (the suffixes one byte shorter) are
compared directly.  The order of all others follows from one scan over the first
bytes: a suffix is its first byte and its successor, so where a bucket of suffixes
is in order, the larger suffixes before them are put in order, too.

Suffixes are ordered by their first ``depth`` bytes, which is all that finding
matches of that length needs.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, with zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)]
    return np.ascontiguousarray(eights).view(">u8").ravel().astype(np.uint64)


def _directly_sorted(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the ``depth`` bytes from each on, eight bytes at a time; only ties are compared further."""
    end = len(words) - 1
    places = places[np.argsort(words[places])]
    first = words[places]
    tied = np.append(False, first[1:] == first[:-1])
    for offset in range(8, depth, 8):
        group = np.cumsum(~tied)
        rows = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(rows):
            break
        following = np.where(places[rows] + offset <= end, words[np.minimum(places[rows] + offset, end)], 0)
        order = np.lexsort((following, group[rows]))
        places[rows], following = places[rows[order]], following[order]
        same = np.append(False, following[1:] == following[:-1])
        tied[rows] &= same
    return places


def sorted_suffixes(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The places of all suffixes of ``text``, a byte array, ordered by their first ``depth`` bytes."""
    size = len(text)
    if not size:
        return np.empty(0, np.int32)
    # The next differing byte decides whether a suffix is smaller than its successor; the last one isn't.
    step = np.append(np.sign(np.diff(text.astype(np.int16))), -1)
    places = np.arange(size, dtype=np.int32)
    deciding = np.minimum.accumulate(np.where(step != 0, places, size - 1)[::-1])[::-1]
    smaller = step[deciding] > 0

    compared = _directly_sorted(places[smaller], words, depth)
    starts = np.searchsorted(text[compared], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([size - 1], np.int32))
    ordered = []

    def scan(found: np.ndarray, byte: int) -> np.ndarray:
        """Put the larger suffixes before ``found`` in their buckets; returns those of the same bucket."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        if not len(before):
            return before
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        edges = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        own = before[:0]
        for start, end in zip(edges, [*edges[1:], len(first)], strict=True):
            if first[start] == byte:
                own = before[start:end]
            else:
                waiting[first[start]].append(before[start:end])
        return own

    for byte in range(256):
        found = np.concatenate(waiting[byte]) if waiting[byte] else places[:0]
        while len(found):
            ordered.append(found)
            found = scan(found, byte)
        direct = compared[starts[byte] : starts[byte + 1]]
        if len(direct):
            ordered.append(direct)
            scan(direct, byte)
    return np.concatenate(ordered)


def common_prefixes(ordered: np.ndarray, words: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it, up to ``most``; 0 for the first."""
    end = len(words) - 1
    shared = np.zeros(len(ordered), np.int64)
    rows = np.arange(1, len(ordered))
    for offset in range(0, most, 8):
        a, b = ordered[rows - 1] + offset, ordered[rows] + offset
        inside = np.maximum(a, b) <= end
        rows, a, b = rows[inside], a[inside], b[inside]
        apart = words[a] ^ words[b]
        differs = apart != 0
        equal_bytes = sum((apart[differs] < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 57, 8))
        shared[rows[differs]] = offset + equal_bytes
        rows = rows[~differs]
        shared[rows] = offset + 8
    return np.minimum(shared, np.minimum(most, len(words) - np.maximum(ordered, np.append(ordered[:1], ordered[:-1]))))


def repeated_windows(text: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups the ``width`` bytes from each of ``places`` on: the places, and for each the number of its group.

    ``places`` marks, for every byte of ``text``, whether a string starts there.
    """
    words = _words(text)
    ordered = sorted_suffixes(text, words, width)
    ordered = ordered[places[ordered]]
    return ordered, np.cumsum(common_prefixes(ordered, words, width) < width) - 1 if len(ordered) else ordered
