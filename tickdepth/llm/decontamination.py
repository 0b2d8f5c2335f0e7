"""Benchmark decontamination: find test items inside training documents and cut them out.

The words of all test items form a suffix automaton.  Each document is read once
through it; where the longest run shared with an item reaches the window length,
those words are leaked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.automaton import SuffixAutomaton
from tickdepth.llm.text import plain_words, text_bytes

#: Item words that one automaton holds; more items are taken in blocks, one after another.
BLOCK_WORDS = 500_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> list[Broadcast]:
    """The test items in blocks of bounded size, each sent to the executors on its own."""
    context, blocks, block, size = items.sparkSession.sparkContext, [], [], 0
    rows = items.select(F.col(item_col).cast("string"), text_bytes(text_col)).distinct()
    for key, text in rows.toLocalIterator():
        words = plain_words(bytes(text) if text is not None else None)
        if words:
            block.append((key, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            blocks.append(context.broadcast(block))
            block, size = [], 0
    return [*blocks, context.broadcast(block)] if block or not blocks else blocks


class _LeakFinder:
    """Finds the windows of one block of items in word lists."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.long = SuffixAutomaton(item for item in items if len(item[1]) >= window)
        self.short = SuffixAutomaton(item for item in items if len(item[1]) < window)
        self.shortest = min((len(words) for _, words in items if len(words) < window), default=0)

    def leaks(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """First word, last word and items of each window that occurs."""
        for position, _, state in self.long.matches(words, self.window):
            yield position - self.window + 1, position, self.long.owners[self.long.holding(state, self.window)]
        if self.shortest:
            for position, length, state in self.short.matches(words, self.shortest):
                for key, whole in self.short.completed(state, length):
                    yield position - whole + 1, position, {key}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words without overlaps, touching ones joined."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _finders(blocks: list[Broadcast], window: int) -> Iterator[_LeakFinder]:
    """Endless rounds over the blocks; a single block is built once."""
    finder = _LeakFinder(blocks[0].value, window)
    while True:
        yield finder
        for block in blocks[1:]:
            yield _LeakFinder(block.value, window)
        if len(blocks) > 1:
            finder = _LeakFinder(blocks[0].value, window)


def find_leaks(text: str | Column, items: DataFrame, window: int = 10, item_col: str = "item_id", item_text: str = "text") -> Column:
    """Test items found in a text column.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  The result is a struct: ``n_words`` of the text, ``spans`` of
    leaked words (``first`` and ``last``, counted from 0, merged) and the
    distinct ``items`` found, as strings in order.  Null and empty texts have no
    words; items without words are never found, and items with a null id leak
    without being named.
    """
    blocks = _item_blocks(items, item_col, item_text)
    kind = pa.struct([
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ])

    @F.arrow_udf("struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finders = _finders(blocks, window)
        for texts in batches:
            found = [(0, [], set()) for _ in range(len(texts))]
            for _ in blocks:
                finder = next(finders)
                for row, text_value in enumerate(texts):
                    words = plain_words(text_value.as_py())
                    _, spans, keys = found[row]
                    for first, last, owners in finder.leaks(words):
                        spans.append((first, last))
                        keys |= owners
                    found[row] = (len(words), _merged(spans), keys)
            yield pa.array(
                [
                    {
                        "n_words": n_words,
                        "spans": [{"first": first, "last": last} for first, last in spans],
                        "items": sorted(key for key in keys if key is not None),
                    }
                    for n_words, spans, keys in found
                ],
                kind,
            )

    return leaks.asNondeterministic()(text_bytes(text))


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text with the given spans of words cut out."""
    places = [match.span() for match in _WORD.finditer(text)]
    kept, end = [], 0
    for first, last in spans:
        kept.append(text[end : places[first][0]])
        end = places[last][1]
    return b"".join([*kept, text[end:]])


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    window: int = 10,
    max_coverage: float = 0.5,
    item_col: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Cut leaked test items out of documents.

    Spans of ``window`` or more words shared with an item go, and so do shorter
    items found whole.  Cutting is repeated until nothing is found, as the words
    around a cut may join into another window.  A document in which more than
    ``max_coverage`` of the words leaked is dropped.  All other rows keep all
    columns; texts without leaks, nulls included, stay as they are.
    """
    blocks = _item_blocks(items, item_col, item_text)
    kind = pa.struct([("text", pa.string()), ("coverage", pa.float64())])

    @F.arrow_udf("struct<text:string,coverage:double>")
    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finders = _finders(blocks, window)
        for texts in batches:
            current = texts.to_pylist()
            lost, total = [0] * len(current), [len(plain_words(text)) for text in current]
            open_rows = range(len(current))
            while open_rows:
                spans: dict[int, list] = {}
                for _ in blocks:
                    finder = next(finders)
                    for row in open_rows:
                        for first, last, _ in finder.leaks(plain_words(current[row])):
                            spans.setdefault(row, []).append((first, last))
                for row, found in spans.items():
                    merged = _merged(found)
                    lost[row] += sum(last - first + 1 for first, last in merged)
                    current[row] = _without(current[row], merged)
                open_rows = list(spans)
            yield pa.array(
                [
                    {"text": text.decode("utf-8", "replace") if gone else None, "coverage": gone / max(1, words)}
                    for text, gone, words in zip(current, lost, total, strict=True)
                ],
                kind,
            )

    document = F.col("document")
    return (
        docs.select(F.struct("*").alias("document"), cleaned.asNondeterministic()(text_bytes(text_col)).alias("cleaned"))
        .where(F.col("cleaned.coverage") <= max_coverage)
        .select(document.withField(text_col, F.coalesce("cleaned.text", document[text_col])).alias("document"))
        .select("document.*")
    )
