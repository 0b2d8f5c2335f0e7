"""Passages that an earlier document already has, removed byte by byte through sorted suffixes.

A passage is a string of ``min_bytes`` bytes.  To sort suffixes in many tasks at
once, equal strings must reach the same task.  Each string therefore has an
anchor: the place in it where a hash of the next ``ANCHOR_BYTES`` bytes is least,
which equal strings share.  Neighbouring strings with one anchor form a segment.

1. Documents are packed into rows of some megabytes, by ascending id.
2. A pack sends its anchors' hashes to the tasks they belong to and learns which
   of them other packs have, too.  Text without shared anchors isn't repeated.
3. It sends the segments of shared anchors, each only once and for its first
   document: in all later ones the whole segment is repeated.  So even a passage
   that most documents hold reaches its task only once for each pack.
4. A task sorts the suffixes of its segments (see :mod:`tickdepth.llm.suffixes`).
   Neighbours with a common prefix of ``min_bytes`` are equal strings; all but
   those of the smallest id are repeated.
5. The repeated places return to their packs and are merged for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.suffixes import repeated_windows
from tickdepth.llm.tables import remove, written, written_at
from tickdepth.llm.text import text_bytes

#: Text in a pack; a longer document is a pack of its own.
PACK_BYTES = 1 << 22
ANCHOR_BYTES = 25
#: Text whose anchors one task compares, and text whose segments one task sorts if all of it is repeated.
COMPARED_BYTES = 1 << 28
SORTED_BYTES = 1 << 21
#: Places that are hashed at a time, so that the numbers stay in the processor's cache; their place fits the low bits.
_SLICE = 1 << 15
_LOW = np.uint64(0xFFFF)
_NULL_ID = np.iinfo(np.int64).max


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _over(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every ``width`` neighbouring values, by doubling; the last two halves may overlap."""
    reach = 1
    while 2 * reach <= width:
        values = join(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return join(values[: len(values) - rest], values[rest:]) if rest else values


def segments(text: np.ndarray, ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last string of each segment of documents that end at ``ends``, each followed by one more byte."""
    hashes, firsts, lasts = [], [], []
    strings = len(text) - min_bytes + 1
    for start in range(0, strings, _SLICE):
        part = text[start : start + _SLICE + min_bytes - 1].astype(np.uint64)
        keys = _over(part, ANCHOR_BYTES, _mixed)
        keys = (keys & ~_LOW) | np.arange(len(keys), dtype=np.uint64)
        least = _over(keys, min_bytes - ANCHOR_BYTES + 1, np.minimum)
        place = np.arange(start, start + len(least))
        inside = ends[np.searchsorted(ends, place)] - place >= min_bytes
        new = np.append(True, (least[1:] != least[:-1]) | ~inside[:-1]) & inside
        final = np.append((least[1:] != least[:-1]) | ~inside[1:], True) & inside
        hashes.append(least[new] & ~_LOW)
        firsts.append(place[new])
        lasts.append(place[final])
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return _mixed(np.concatenate(hashes), np.uint64(1)), np.concatenate(firsts), np.concatenate(lasts)


class _Pack:
    """The text of a pack's documents, each followed by a line feed, with its segments."""

    def __init__(self, row: dict, min_bytes: int):
        self.ids = np.array([_NULL_ID if one is None else one for one in row["ids"]], np.int64)
        self.ends = np.array(row["ends"], np.int64)
        self.text = pa.decompress(row["text"], int(self.ends[-1]) + 1, "zstd", asbytes=True)
        self.hashes, self.firsts, self.lasts = segments(np.frombuffer(self.text, np.uint8), self.ends, min_bytes)
        self.owners = np.searchsorted(self.ends, self.firsts)

    def anchors(self, tasks: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each task: its number, the different anchors it gets, the segments with them, and which anchor each has."""
        task = (self.hashes & np.uint64(0xFFFFFFFF)) % np.uint64(tasks)
        order = np.argsort(task, kind="stable")
        edges = np.searchsorted(task[order], np.arange(tasks + 1, dtype=np.uint64))
        for number in np.flatnonzero(edges[1:] > edges[:-1]):
            rows = order[edges[number] : edges[number + 1]]
            sent, which = np.unique((self.hashes[rows] >> np.uint64(32)).astype(np.uint32), return_inverse=True)
            yield int(number), sent, rows, which


def _packed(docs: DataFrame) -> DataFrame:
    """Rows of some megabytes of text: ids and keys of the documents, ascending by id, where each ends, and the texts."""
    schema = "pack bigint, ids array<bigint>, keys array<bigint>, ends array<bigint>, text binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def row(held: list) -> pa.RecordBatch:
            held.sort(key=lambda doc: _NULL_ID if doc[0] is None else doc[0])
            ends = np.cumsum([len(text) + 1 for _, _, text in held]) - 1
            text = pa.compress(b"\n".join(text for _, _, text in held) + b"\n", "zstd", asbytes=True)
            columns = {
                "pack": pa.array([number]), "ids": pa.array([[doc[0] for doc in held]], pa.list_(pa.int64())),
                "keys": pa.array([[doc[1] for doc in held]], pa.list_(pa.int64())),
                "ends": pa.array([ends.tolist()], pa.list_(pa.int64())), "text": pa.array([text], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        held, size = [], 0
        for batch in batches:
            for doc in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and size + len(doc[2]) > PACK_BYTES:
                    yield row(held)
                    number, held, size = number + 1, [], 0
                held.append(doc)
                size += len(doc[2])
        if held:
            yield row(held)

    return docs.mapInArrow(pack, schema)


def _shared_anchors(packs: DataFrame, tasks: int, min_bytes: int) -> DataFrame:
    """For each pack, ``answers``: by task, one bit for each anchor that the pack sent it, set if another pack has it."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked = [(number, row["pack"], sent.tobytes()) for number, sent, _, _ in _Pack(row, min_bytes).anchors(tasks)]
                numbers, own, sent = zip(*asked, strict=True) if asked else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), pa.array(own, pa.int64()), pa.array(sent, pa.binary())], ["task", "pack", "sent"]
                )

    def answer(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(one, np.uint32) for one in rows["sent"].to_pylist()]
        together = np.sort(np.concatenate(sent))
        shared = np.unique(together[1:][together[1:] == together[:-1]])
        shared = np.append(shared, shared[-1:] if len(shared) else np.uint32(0))
        known = len(shared) > 1
        bits = [np.packbits((shared[np.searchsorted(shared[:-1], one)] == one) & known).tobytes() for one in sent]
        return pa.table({"pack": rows["pack"], "task": rows["task"], "bits": pa.array(bits, pa.binary())})

    asked = packs.mapInArrow(ask, "task int, pack bigint, sent binary")
    answered = asked.groupBy("task").applyInArrow(answer, "pack bigint, task int, bits binary")
    return answered.groupBy("pack").agg(F.collect_list(F.struct("task", "bits")).alias("answers"))


def _candidates(packs: DataFrame, compared: int, tasks: int, min_bytes: int) -> DataFrame:
    """Segments with shared anchors, by the task that sorts them, and the places already known to be repeated.

    ``sizes``, ``ids`` and ``firsts`` hold a number for each segment in ``text``, which is compressed;
    ``found`` holds first and last byte of repeated places, in turns.
    """
    names = ["task", "pack", "text", "sizes", "ids", "firsts", "found"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = _Pack(row, min_bytes)
                bits = {one["task"]: np.frombuffer(one["bits"], np.uint8) for one in row["answers"]}
                shared = np.zeros(len(pack.hashes), bool)
                for number, sent, rows, which in pack.anchors(compared):
                    elsewhere = np.unpackbits(bits[number], count=len(sent)).astype(bool)
                    low, high = np.full(len(sent), len(pack.ids)), np.full(len(sent), -1)
                    np.minimum.at(low, which, pack.owners[rows])
                    np.maximum.at(high, which, pack.owners[rows])
                    shared[rows] = (elsewhere | (low != high))[which]
                chosen = np.flatnonzero(shared)
                text, known, found, sent_to = pack.text, {}, [], {}
                target = ((pack.hashes[chosen] >> np.uint64(20)) % np.uint64(tasks)).tolist()
                ids = pack.ids[pack.owners[chosen]].tolist()
                for task, doc, first, last in zip(
                    target, ids, pack.firsts[chosen].tolist(), (pack.lasts[chosen] + min_bytes).tolist(), strict=True
                ):
                    segment = text[first:last]
                    if known.setdefault(segment, doc) < doc:
                        found += (first, last)
                    else:
                        sent_to.setdefault(task, []).append((segment, doc, first))
                rows = []
                for task, sent in sent_to.items() or [(0, [])]:
                    parts = [one[0] for one in sent]
                    sizes = np.fromiter(map(len, parts), np.int32, len(parts)).tobytes()
                    ids, firsts = np.array([one[1] for one in sent], np.int64).tobytes(), np.array([one[2] for one in sent], np.int32).tobytes()
                    known_places = np.array([] if rows else found, np.int64).tobytes()
                    rows.append((task, row["pack"], pa.compress(b"".join(parts), "zstd", asbytes=True), sizes, ids, firsts, known_places))
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return packs.mapInArrow(choose, "task int, pack bigint, text binary, sizes binary, ids binary, firsts binary, found binary")


def repeated_places(
    texts: list[bytes], ids: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes of the segments of documents ``ids`` are repeated: the segment, first byte and end of each place."""
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(text, len(numbers)) for text in texts], np.int64)
    least = np.full(len(numbers), _NULL_ID)
    np.minimum.at(least, which, ids)
    sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    whole = np.flatnonzero(ids > least[which])

    text = np.frombuffer(b"".join(numbers), np.uint8)
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends - min_bytes + 1, -1)
    places, groups = repeated_windows(text, np.cumsum(change[:-1]) > 0, min_bytes)
    segment = np.searchsorted(ends, places, side="right")
    edges = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    first_id = np.minimum.reduceat(least[segment], edges)[groups]
    gone = np.sort(places[first_id < least[segment]])
    segment = np.searchsorted(ends, gone, side="right")
    new = np.append(True, (gone[1:] != gone[:-1] + 1) | (segment[1:] != segment[:-1])) if len(gone) else np.empty(0, bool)
    last = np.append(new[1:], True) if len(gone) else new
    run_segment, run_first, run_end = segment[new], gone[new], gone[last] + min_bytes

    # The places found in a segment hold for each of its copies in the document with the smallest id.
    copies = np.flatnonzero(ids == least[which])
    copies = copies[np.argsort(which[copies], kind="stable")]
    low, high = (np.searchsorted(which[copies], run_segment, side=side) for side in ("left", "right"))
    run = np.repeat(np.arange(len(run_segment)), high - low)
    copy = copies[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[run]]
    return (
        np.concatenate([whole, copy]),
        np.concatenate([np.zeros(len(whole), np.int64), run_first[run] - starts[run_segment[run]]]),
        np.concatenate([sizes[which[whole]], run_end[run] - starts[run_segment[run]]]),
    )


def _sorted_out(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated places by pack: ``places`` holds first byte and end, in turns."""

    def compare(rows: pa.Table) -> pa.Table:
        sizes, ids, firsts, found = (
            [np.frombuffer(one, kind) for one in rows[name].to_pylist()]
            for name, kind in (("sizes", np.int32), ("ids", np.int64), ("firsts", np.int32), ("found", np.int64))
        )
        texts = []
        for text, own in zip(rows["text"].to_pylist(), sizes, strict=True):
            ends = np.cumsum(own).tolist()
            text = pa.decompress(text, ends[-1] if ends else 0, "zstd", asbytes=True)
            texts += [text[start:end] for start, end in zip([0, *ends], ends, strict=False)]
        places = list(found)
        if texts:
            segment, start, end = repeated_places(texts, np.concatenate(ids), min_bytes)
            order = np.argsort(segment, kind="stable")
            segment = segment[order]
            first = np.concatenate(firsts)[segment]
            both = np.column_stack([first + start[order], first + end[order]])
            edges = np.searchsorted(segment, np.cumsum([0, *map(len, sizes)]))
            for i, known in enumerate(found):
                places[i] = np.concatenate([known, both[edges[i] : edges[i + 1]].ravel()])
        return pa.table({"pack": rows["pack"], "places": pa.array([one.tobytes() for one in places], pa.binary())})

    return candidates.groupBy("task").applyInArrow(compare, "pack bigint, places binary")


def _merged(packs: DataFrame, places: DataFrame) -> DataFrame:
    """Maximal repeated runs, by the id and key of each document that has any."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                both = np.concatenate([np.frombuffer(one, np.int64) for one in row["places"]]).reshape(-1, 2)
                both = both[np.argsort(both[:, 0], kind="stable")]
                reach = np.maximum.accumulate(both[:, 1])
                new = np.flatnonzero(np.append(True, both[1:, 0] > reach[:-1])) if len(both) else []
                doc_ends = np.array(row["ends"])
                runs: dict[int, list] = {}
                for start, end in zip(both[new, 0].tolist(), reach[np.append(new[1:], len(both)) - 1].tolist() if len(both) else [], strict=True):
                    doc = int(np.searchsorted(doc_ends, start))
                    begun = int(doc_ends[doc - 1]) + 1 if doc else 0
                    runs.setdefault(doc, []).append({"start": start - begun, "end": end - begun})
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["ids"][doc] for doc in runs], pa.int64()), pa.array([row["keys"][doc] for doc in runs], pa.int64()),
                        pa.array(list(runs.values()), kind),
                    ],
                    ["id", "key", "removed"],
                )

    joined = places.groupBy("pack").agg(F.collect_list("places").alias("places")).join(packs.drop("text"), "pack")
    return joined.mapInArrow(merge, "id bigint, key bigint, removed array<struct<start:bigint,end:bigint>>")


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50
) -> DataFrame:
    """Remove every byte that lies in a string of ``min_bytes`` bytes which also starts in a document with a smaller id.

    All rows and columns stay.  Two columns are added or replaced: ``removed``, the
    maximal removed runs as structs of ``start`` and ``end`` in bytes (end exclusive),
    and ``kept``, the remaining bytes.  Strings are judged on the texts as given and
    never span two documents.  Null texts count as empty.  Ids are integers;
    documents with a null id come after all others.  Rows that share an id take
    nothing from each other, and rows equal in id and text keep the same bytes.
    """
    if min_bytes < 2 * ANCHOR_BYTES:
        raise ValueError(f"passages need at least {2 * ANCHOR_BYTES} bytes")
    spark = docs.sparkSession
    text, key = text_bytes(text_col), F.xxhash64(text_col)
    long_texts = docs.where(F.octet_length(text_col) >= min_bytes)
    packs, packs_path = written_at(_packed(long_texts.select(F.col(id_col).cast("long").alias("id"), key.alias("key"), text.alias("text"))), "packs")
    size = packs.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    busy = 4 * spark.sparkContext.defaultParallelism
    compared, tasks = max(busy, size // COMPARED_BYTES), max(busy, size // SORTED_BYTES)
    answered = packs.join(_shared_anchors(packs, compared, min_bytes), "pack")
    places = _sorted_out(_candidates(answered, compared, tasks, min_bytes), min_bytes)
    repeated = written(_merged(packs, places).dropDuplicates(["id", "key"]), "repeated-passages")
    remove(spark, packs_path)

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        kept = []
        for text, runs in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
            if runs is None:
                kept.append(None)
                continue
            starts, ends = [0, *(run["end"] for run in runs)], [*(run["start"] for run in runs), len(text)]
            kept.append(b"".join(text[start:end] for start, end in zip(starts, ends, strict=True)))
        return pa.array(kept, pa.binary())

    document = F.col("document")
    touched = F.when(F.col("removed").isNotNull(), text_bytes(document[text_col]))
    nothing = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return (
        docs.select(F.struct("*").alias("document"), F.col(id_col).cast("long").alias("own_id"), key.alias("own_key"))
        .join(repeated, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")), "left")
        .select("document", "removed", cut.asNondeterministic()(touched, F.col("removed")).alias("kept"))
        .select(
            document.withField("removed", F.coalesce("removed", nothing))
            .withField("kept", F.coalesce("kept", text_bytes(document[text_col]), F.lit(b"")))
            .alias("document")
        )
        .select("document.*")
    )
