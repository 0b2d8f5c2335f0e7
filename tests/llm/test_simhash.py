"""SimHash groups against fingerprints and links computed pair by pair."""

import random
import re

import xxhash

from tickdepth.llm import simhash
from tickdepth.llm.simhash import links_within, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}


def test_links_connect_exactly_the_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "VALUES_AT_ONCE", 5_000)  # so that large sets are split
    rng = random.Random(3)
    prints = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.choice((1, 2, 12))):
            prints.add(value - (1 << 64) if value >> 63 else value)
            for bit in rng.sample(range(64), rng.choice((1, 4, 5))):
                value ^= 1 << bit
    found = links_within(spark.createDataFrame([(value,) for value in prints], "fp long"), 4).collect()
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert close
    assert groups(found, prints) == groups(close, prints)


def test_groups_of_odd_documents(make_docs, odd_rows):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [*odd_rows, (20, text, "a"), (21, text.upper(), "a"), (22, text, None), (23, "Short", "a")]
    got = near_duplicates(make_docs(rows)).collect()
    assert sorted((row.doc_id or 0, row.fingerprint) for row in got) == sorted(
        (key or 0, f"{plain_fingerprint(text):016x}") for key, text, _ in rows
    )
    component = {row.doc_id: row.component_id for row in got}
    assert component[20] == component[21] == component[22] == 20
    assert component[1] == component[2] == component[3] == 1  # without words: fingerprint zero
    assert component[None] is None and component[23] == 23


def test_no_documents(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
