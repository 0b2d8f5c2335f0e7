"""Line deduplication: passages that occurred before are deleted, wherever in a line they start or end.

A text is compared as its words.  Prefix doubling names the runs of 1, 2, 4, ...
words from each word on, a name being a hash of two names of half the length; two
overlapping names then name every window of ``min_words`` words.  A word is
deleted if it lies in a window that occurred before, so the copied passages may
have any length from ``min_words`` on.

To compare far fewer rows than there are words, a window's anchor is the least
name of the shorter runs in it, which equal windows share.  Neighbouring windows
with their anchor at one place form a block, and blocks are compared first: a block that
occurred before holds only copied windows.  Window by window, only the blocks are
compared that are the first of their kind while others with their anchor differ:
those where copied passages begin, end or were edited.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.tables import remove, written, written_at
from tickdepth.llm.text import text_bytes

_PLACES = "array<struct<anchor:bigint,name:bigint,first:int,last:int,again:boolean>>"
#: Bits of the map that keeps texts without open blocks out of a join.
_MAP_BITS = 1 << 25
_SPACED_WORD = re.compile(rb"\s*\S+")
_PLACES_TYPE = pa.list_(pa.struct([
    ("anchor", pa.int64()), ("name", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("again", pa.bool_()),
]))
#: Text that is hashed together, and the slices in which it is, so that the numbers stay in the processor's cache.
_PART_BYTES = 1 << 20
_SLICE = 1 << 15
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_BASE = 0x9E3779B97F4A7C17


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A name for each pair of names."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


_BYTE_VALUES = _joined(np.arange(1, 257, dtype=np.uint64), np.uint64(0x632BE59BD9B4E019))


def _over(values: np.ndarray, width: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over every ``width`` neighbouring values, by doubling; the last two halves may overlap."""
    reach = 1
    while 2 * reach <= width:
        values = join(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return join(values[: len(values) - rest], values[rest:]) if rest else values


def word_hashes(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of texts that lie one after another in ``data``, and where each word starts.

    A word's hash is a polynomial in its bytes, taken as the difference of two running sums.
    """
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    own = text_starts[text_starts < len(data)]
    begins[own] = inside[own]
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _SLICE)), len(starts)))
    longest = int((ends[edges[1:] - 1] - starts[edges[:-1]]).max(initial=0))
    powers, inverses = _powers(_BASE, longest), _powers(pow(_BASE, -1, 1 << 64), longest)
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        base, end = starts[low], ends[high - 1]
        sums = np.zeros(end - base + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:end]] * powers[: end - base], out=sums[1:])
        first = starts[low:high] - base
        hashes[low:high] = (sums[ends[low:high] - base] - sums[first]) * inverses[first]
    return _joined(hashes, np.uint64(1)), starts


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, modulo 2^64."""
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class Windows:
    """The windows of ``min_words`` words of some texts: for each its text, place, anchor and name."""

    def __init__(self, data: np.ndarray, text_starts: np.ndarray, min_words: int):
        hashes, starts = word_hashes(data, text_starts)
        edges = np.append(np.searchsorted(starts, text_starts), len(starts))
        counts = np.maximum(np.diff(edges) - min_words + 1, 0)
        self.begins = np.cumsum(counts) - counts
        self.text = np.repeat(np.arange(len(text_starts)), counts)
        self.place = np.arange(len(self.text)) - self.begins[self.text]
        if len(self.text):
            short = max(1, min_words // 3)
            word = self.place + edges[self.text]
            runs = _over(hashes, short, _joined)
            self.anchors = _over(runs, min_words - short + 1, np.minimum)[word]
            self.leads = runs[word] == self.anchors
            self.names = _over(hashes, min_words, _joined)[word]
        else:
            self.anchors = self.names = np.empty(0, np.uint64)

    def blocks(self) -> tuple[np.ndarray, ...]:
        """Text, anchor, name, first and last window of each block.

        A block's windows take their anchor from one place, the first of its
        kind in each of them.  So no two of them are equal, and the first and
        the last window together hold all words of the block.
        """
        if not len(self.text):
            return self.text, self.anchors, self.names, self.place, self.place
        other = (self.anchors[1:] != self.anchors[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(np.append(True, other | self.leads[:-1]))
        last = np.append(first[1:], len(self.text)) - 1
        names = _joined(_joined(self.names[first], self.names[last]), (last - first).astype(np.uint64))
        return self.text[first], self.anchors[first], names, self.place[first], self.place[last]

    def single(self, text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """The windows from ``first`` to ``last`` of each ``text``, one by one, in the form of :meth:`blocks`."""
        change = np.zeros(len(self.text) + 1, np.int64)
        np.add.at(change, self.begins[text] + first, 1)
        np.add.at(change, self.begins[text] + last + 1, -1)
        row = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        return self.text[row], self.anchors[row], self.names[row], self.place[row], self.place[row]


def _parts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Neighbouring texts of about a megabyte: first text, the one after the last, their bytes and where each starts."""
    texts = texts.fill_null(b"").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + _PART_BYTES)))
        high = min(high, len(texts))
        yield low, high, data[ends[low] : ends[high]], ends[low:high] - ends[low]
        low = high


def _places(size: int, found: list[tuple[np.ndarray, ...]]) -> pa.Array:
    """One list of places for each of ``size`` texts, from texts, anchors, names, first and last windows."""
    if not found:
        return pa.array([], _PLACES_TYPE)
    text, anchors, names, first, last = (np.concatenate(column) for column in zip(*found, strict=True))
    own = _joined(names, text.astype(np.uint64))
    again = np.ones(len(own), bool)
    again[np.unique(own, return_index=True)[1]] = False
    offsets = np.searchsorted(text, np.arange(size + 1))
    columns = {
        "anchor": pa.array(anchors.view(np.int64)), "name": pa.array(names.view(np.int64)),
        "first": pa.array(first.astype(np.int32)), "last": pa.array(last.astype(np.int32)), "again": pa.array(again),
    }
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns.values(), columns))


def without_words(text: bytes, gone: np.ndarray) -> tuple[bytes, int]:
    """A text without the words marked in ``gone``, and how many lines went as a whole.

    Blank lines go if the words before and after them do.  What is left of a
    line stays a line.
    """
    kept, removed, at = [], 0, 0
    for line in text.split(b"\n"):
        words = _SPACED_WORD.findall(line)
        own = gone[at : at + len(words)]
        at += len(words)
        if own.all() if words else 0 < at < len(gone) and gone[at - 1] and gone[at]:
            removed += 1
        elif not own.any():
            kept.append(line)
        else:
            left = b"".join(word for word, copied in zip(words, own, strict=True) if not copied)
            kept.append((left.lstrip() if own[0] else left) + line[len(line.rstrip()) :])
    return b"\n".join(kept), removed


def _shared_anchors(blocks: DataFrame) -> DataFrame:
    """Anchors that occur twice or more; ``mixed`` tells whether blocks of different names have them."""
    return (
        blocks.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("name") != F.max("name")).alias("mixed"))
        .where("n > 1")
        .drop("n")
    )


def _judged(places: DataFrame) -> DataFrame:
    """Add ``copied``: whether a place's name occurred before.

    The names that occur twice or more are written first: a join of two stored
    tables is one that Spark can split when a name is very common.
    """
    named = places.groupBy("anchor", "name").agg(F.count("*").alias("n"), F.min("id").alias("original"))
    repeated = written(named.where("n > 1"), "repeated-names")
    before = F.col("n").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    return (
        places.join(repeated, ["anchor", "name"], "left")
        .withColumn("copied", F.col("again") | before)
        .drop("anchor", "name", "again", "n", "original")
    )


def _near(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ``own_key`` is a ``text_key`` of ``wanted``, and a few others, found without moving texts."""

    def part(key: str) -> Column:
        return F.shiftright(F.pmod(key, F.lit(_MAP_BITS)), 6)

    def bit(key: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int"))

    bits = wanted.groupBy(part("text_key").alias("part")).agg(F.bit_or(bit("text_key")).alias("bits"))
    found = texts.join(F.broadcast(bits), part("own_key") == F.col("part"))
    return found.where(F.col("bits").bitwiseAND(bit("own_key")) != 0).select(*texts.columns)


def without_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """Delete passages of ``min_words`` words or more that occurred before.

    "Before" means in a document with a smaller id, or further up in the same
    one.  Words are compared exactly, the white space between them isn't.  All
    rows and columns stay; the text loses the copied words, and ``removed_lines``,
    the number of lines that went as a whole, is added or replaced (null where
    nothing was removed).  A text of which every word is a copy becomes empty;
    null texts stay null.  Documents with a null id come last and keep what only
    they share; rows equal in id and text keep the same words.
    """

    @F.arrow_udf(_PLACES)
    def all_blocks(texts: pa.Array) -> pa.Array:
        found = []
        for low, _, data, starts in _parts(texts):
            text, *block = Windows(data, starts, min_words).blocks()
            found.append((text + low, *block))
        return _places(len(texts), found)

    @F.arrow_udf(_PLACES)
    def windows_of(texts: pa.Array, opened: pa.Array) -> pa.Array:
        found = []
        for low, high, data, starts in _parts(texts):
            spans = opened[low:high]
            first, last = (spans.flatten().field(name).to_numpy() for name in ("first", "last"))
            owner = np.repeat(np.arange(high - low), spans.value_lengths().to_numpy())
            text, *window = Windows(data, starts, min_words).single(owner, first, last)
            found.append((text + low, *window))
        return _places(len(texts), found)

    @F.arrow_udf("struct<text:string,removed:int>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for value, marked in zip(texts, spans, strict=True):
            if not marked.is_valid:
                results.append(None)
                continue
            text = value.as_py()
            change = np.zeros(len(text.split()) + 1, np.int64)
            for span in marked.as_py():
                change[span["first"]] += 1
                change[span["last"] + min_words] -= 1
            kept, removed = without_words(text, np.cumsum(change[:-1]) > 0)
            results.append({"text": kept.decode("utf-8", "replace"), "removed": removed})
        return pa.array(results, pa.struct([("text", pa.string()), ("removed", pa.int32())]))

    def spans_by_text(places: DataFrame) -> DataFrame:
        return places.groupBy("id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    text_key = F.xxhash64(text_col)
    same_text = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key"))
    placed = docs.select(
        F.col(id_col).alias("id"), text_key.alias("text_key"), F.inline(all_blocks.asNondeterministic()(text_bytes(text_col)))
    )
    spark = docs.sparkSession
    blocks, blocks_path = written_at(placed, "blocks")
    anchors = written(_shared_anchors(blocks), "shared-anchors")
    shared, shared_path = written_at(blocks.join(anchors, "anchor"), "shared-blocks")
    remove(spark, blocks_path)
    judged = written(_judged(shared).where("copied or mixed"), "judged-blocks")
    remove(spark, shared_path)
    opened = written(spans_by_text(judged.where("not copied")), "open-blocks")
    texts = docs.select(F.col(id_col).alias("own_id"), text_key.alias("own_key"), text_bytes(text_col).alias("own_text"))
    single = (
        _near(texts, opened)
        .join(opened, same_text)
        .select("id", "text_key", F.inline(windows_of.asNondeterministic()("own_text", "spans")))
    )
    windows, windows_path = written_at(single, "windows")
    copied_windows = _judged(windows).where("copied").withColumn("mixed", F.lit(True))
    copied = written(spans_by_text(judged.where("copied").unionByName(copied_windows)), "copied-runs")
    remove(spark, windows_path)
    document = F.col("document")
    touched = F.when(F.col("spans").isNotNull(), text_bytes(document[text_col]))
    return (
        docs.select(F.struct("*").alias("document"), F.col(id_col).alias("own_id"), text_key.alias("own_key"))
        .join(copied, same_text, "left")
        .select("document", cut.asNondeterministic()(touched, F.col("spans")).alias("cut"))
        .select(
            document.withField(text_col, F.coalesce("cut.text", document[text_col]))
            .withField("removed_lines", F.col("cut.removed"))
            .alias("document")
        )
        .select("document.*")
    )
