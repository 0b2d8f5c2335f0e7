"""SimHash near-duplicates: fingerprints of word shingles, linked within a Hamming distance.

Fingerprints are compared by ball hashing.  Two fingerprints at most ``2 r``
bits apart share a value at most ``r`` bits from each.  So every fingerprint
emits all values within ``r`` bits of it, equal values meet, and whatever meets
is linked: both lie within ``r`` bits of the meeting point, hence within ``2 r``
of each other.

The values are not shuffled one by one.  A fingerprint is sent to every prefix
that its values can have, with the number of bit flips it has left, and the task
that owns the prefix unfolds the remaining bits.  Every value is still met in
exactly one place, while a few dozen rows a fingerprint move instead of
thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.components import components
from tickdepth.llm.tables import written
from tickdepth.llm.text import spaced_words, text_bytes

SHINGLE_SEED = 42
#: Ball values that one task holds at a time.
VALUES_AT_ONCE = 1 << 21


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text; 0 without words.

    A bit is set when more than half of the shingles' XXH64 hashes have it.
    Texts shorter than a shingle count as one.
    """
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SHINGLE_SEED) for a, b in spans], dtype=">u8")
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprint_column(text: str | Column, shingle_words: int) -> Column:
    """SimHash of a text column as a signed 64-bit number with the same bits."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(value.as_py(), shingle_words) for value in texts]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return simhash.asNondeterministic()(text_bytes(text))


def _flips(bits: int, radius: int) -> list[tuple[int, int]]:
    """Masks of at most ``radius`` bits among the lowest ``bits``, with their bit counts."""
    return [
        (sum(1 << bit for bit in chosen), size)
        for size in range(radius + 1)
        for chosen in combinations(range(bits), size)
    ]


def _meetings(prints: np.ndarray, left: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints that share a value once their last ``bits`` bits are flipped.

    ``left`` is the number of flips each may still make.  Sets whose values are
    too many to hold are split by their next bit, as the prefixes were.
    """
    if len(prints) < 2:
        return
    n_values = sum(int((left == r).sum()) * sum(comb(bits, k) for k in range(r + 1)) for r in set(left.tolist()))
    if n_values > VALUES_AT_ONCE and bits > 1:
        top = (prints >> np.uint64(bits - 1)) & np.uint64(1)
        for bit in (0, 1):
            remaining = left - (top != bit)
            stays = remaining >= 0
            yield from _meetings(prints[stays], remaining[stays], bits - 1)
        return
    low = np.uint64((1 << bits) - 1)
    values, owners = [], []
    for radius in sorted(set(left.tolist())):
        masks = np.array([mask for mask, _ in _flips(bits, radius)], np.uint64)
        chosen = np.flatnonzero(left == radius)
        values.append(((prints[chosen] & low)[:, None] ^ masks[None, :]).ravel())
        owners.append(np.repeat(chosen, len(masks)))
    value, owner = np.concatenate(values), np.concatenate(owners)
    in_order = np.sort(value)
    shared = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(shared):
        return
    shared = np.unique(shared)
    at = np.minimum(np.searchsorted(shared, value), len(shared) - 1)
    meets = shared[at] == value
    group, member = at[meets], prints[owner[meets]]
    lowest = np.full(len(shared), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(lowest, group, member)
    pairs = np.unique(np.stack([lowest[group], member], axis=1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    yield pairs[:, 0], pairs[:, 1]


def links_within(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has a column ``fp`` of distinct signed 64-bit fingerprints.
    Returns pairs ``a``, ``b``.  Fingerprints that share a ball value are linked
    through the smallest of them, so a dense group gives few links, not all its
    pairs; for connected components nothing is lost.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the radius of the balls")
    radius = max_bits // 2
    n_balls = prints.count() * sum(comb(64, k) for k in range(radius + 1))
    prefix_bits = min(32, max(8, round(log2(1 + n_balls / VALUES_AT_ONCE)) + 2))
    shift = 64 - prefix_bits
    flips = F.array(*[
        F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(radius - size).alias("left"))
        for mask, size in _flips(prefix_bits, radius)
    ])
    sent = prints.select("fp", F.explode(flips).alias("flip")).select(
        F.shiftrightunsigned("fp", shift).bitwiseXOR(F.col("flip.mask")).alias("prefix"), "fp", "flip.left"
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a prefix stand together; the part of the last one carries over."""
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            columns = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            held.append(columns)
            if held[0][0][0] != columns[0][-1]:
                prefix, fps, left = (np.concatenate(parts) for parts in zip(*held, strict=True))
                cut = int(np.flatnonzero(prefix != prefix[-1])[-1]) + 1
                held = [(prefix[cut:], fps[cut:], left[cut:])]
                yield from within(prefix[:cut], fps[:cut], left[:cut])
        if held:
            yield from within(*(np.concatenate(parts) for parts in zip(*held, strict=True)))

    def within(prefix: np.ndarray, fps: np.ndarray, left: np.ndarray) -> Iterator[pa.RecordBatch]:
        bounds = np.flatnonzero(np.diff(prefix)) + 1
        for fp, flips_left in zip(np.split(fps, bounds), np.split(left, bounds), strict=True):
            for a, b in _meetings(fp.astype(np.int64).view(np.uint64), flips_left.astype(np.int64), shift):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        sent.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(meet, "a bigint, b bigint").distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by small differences.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits; one row per input row, repeated rows and ids
    included.  Null and blank texts have fingerprint zero and are linked like
    any other.  A row with a null id joins its component without lending it an
    id; the component id is null only where all ids are null.
    """
    marked = written(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("fp")), "simhash"
    )
    classes = written(marked.groupBy("fp").agg(F.min("id").alias("low")), "simhash-classes")
    roots = written(components(links_within(classes.select("fp"), max_bits)), "simhash-roots")
    rooted = classes.join(roots, classes["fp"] == roots["node"], "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root")
    )
    lowest = written(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "simhash-lowest")
    named = written(rooted.join(lowest, "root").select("fp", "component_id"), "simhash-named")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
