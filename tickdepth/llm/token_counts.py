"""Token counts by greedy longest match, without building the tokens.

The vocabulary forms a trie.  Each trie node also knows, for the moment when no
longer token can follow, how many tokens its string gives off and at which node
the rest of it stands.  So every byte is read once, and only counts are added.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the pieces that tokens don't cross: contractions, words, numbers, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces whose counts a task remembers before it starts afresh.
REMEMBERED = 500_000


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatch:
    """Counts the tokens that greedy longest match cuts a byte string into."""

    def __init__(self, vocabulary: Iterable[bytes]):
        tokens = {token for token in vocabulary if token}
        self.child: list[dict[int, int]] = [{}]
        ends = [False]
        for token in tokens:
            node = 0
            for byte in token:
                if byte not in self.child[node]:
                    self.child[node][byte] = len(self.child)
                    self.child.append({})
                    ends.append(False)
                node = self.child[node][byte]
            ends[node] = True
        self.rest: list[int | None] = [None] * len(self.child)
        self.given_off = [0] * len(self.child)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in self.child[parent].items():
                waiting.append(node)
                if ends[node]:
                    self.rest[node], self.given_off[node] = 0, 1
                    continue
                count, rest = self.given_off[parent], self.rest[parent]
                while rest is not None and byte not in self.child[rest]:
                    count += self.given_off[rest]
                    rest = self.rest[rest]
                if rest is not None:
                    self.rest[node], self.given_off[node] = self.child[rest][byte], count

    def count(self, piece: bytes) -> int:
        """Tokens of a piece; 1, an unknown token, if the vocabulary can't spell it."""
        node, total = 0, 0
        for byte in piece:
            while byte not in self.child[node]:
                total += self.given_off[node]
                node = self.rest[node]
                if node is None:
                    return 1
            node = self.child[node][byte]
        while node:
            total += self.given_off[node]
            node = self.rest[node]
            if node is None:
                return 1
        return total


def token_count(spark: SparkSession, text: str | Column, vocabulary: list[bytes], pieces: str = PIECES) -> Column:
    """Number of tokens of each text; 0 for null and empty ones.

    ``vocabulary`` is sent to every executor; vocabularies have a fixed size,
    whatever the size of the data.  Words repeat, so each task counts a piece
    once and remembers it.
    """
    sent = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher, split, known = LongestMatch(sent.value), regex.compile(pieces).findall, {}
        for texts in batches:
            totals = []
            for value in texts:
                found = split(value.as_py() or "")
                for piece in set(found).difference(known):
                    known[piece] = matcher.count(piece.encode("utf-8", "replace"))
                totals.append(sum(map(known.__getitem__, found)))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.array(totals, pa.int64())

    return counted.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
