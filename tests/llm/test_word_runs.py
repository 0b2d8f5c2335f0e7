"""The suffix automaton, benchmark leaks and licence scans against searches word by word."""

import random
import re

from tickdepth.llm import decontamination
from tickdepth.llm.automaton import SuffixAutomaton
from tickdepth.llm.decontamination import decontaminate, find_leaks
from tickdepth.llm.license_texts import full_texts
from tickdepth.llm.licenses import NOTICES, licence_scan


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def test_matching_statistics_and_owners():
    rng = random.Random(5)

    def draw(n):
        return [rng.choice((b"a", b"b", b"c")) for _ in range(n)]

    sequences = {key: draw(rng.randint(1, 12)) for key in range(12)}
    automaton = SuffixAutomaton(sequences.items())
    text = [*draw(60), b"unknown", *draw(60)]
    runs = {key: {tuple(s[i:j]) for i in range(len(s)) for j in range(i + 1, len(s) + 1)} for key, s in sequences.items()}
    found = {position: (length, state) for position, length, state in automaton.matches(text)}
    for end in range(len(text)):
        longest = max((n for n in range(1, end + 2) if any(tuple(text[end + 1 - n : end + 1]) in r for r in runs.values())), default=0)
        length, state = found.get(end, (0, 0))
        assert length == longest
        for n in range(1, longest + 1):
            run = tuple(text[end + 1 - n : end + 1])
            assert automaton.owners[automaton.holding(state, n)] == {key for key, r in runs.items() if run in r}
        whole = {(key, len(s)) for key, s in sequences.items() if longest and tuple(text[end + 1 - len(s) : end + 1]) == tuple(s)}
        assert set(automaton.completed(state, length)) == whole


def leaks_by_search(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for key, item in items:
        item = words_of(item)
        size = min(window, len(item))
        for start in range(len(item) - size + 1) if item else ():
            for place in range(len(words) - size + 1):
                if words[place : place + size] == item[start : start + size]:
                    hit |= set(range(place, place + size))
                    found |= {str(key)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_leaks_of_long_short_and_odd_items(spark, make_docs, odd_rows, monkeypatch):
    items = [(1, "a b c d e f g"), (2, "x y"), (11, "C D E F, h i"), (3, None), (4, "..."), (None, "q r s t"), (1, "a b c d e f g")]
    texts = ["a b c d", "A b! c d e f x y x y", "c d e f h i", "x", "q r s t", "b c d e; c d e f g", "y x y"]
    rows = [(100 + i, text, "a") for i, text in enumerate(texts)] + odd_rows[:3] + odd_rows[4:]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (500_000, 1):  # one automaton, and one for each item
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        got = make_docs(rows).select("doc_id", "text", find_leaks("text", table, window=4).alias("found")).collect()
        assert len(got) == len(rows)
        for row in got:
            n_hit = sum(span.last - span.first + 1 for span in row.found.spans)
            assert (row.found.n_words, n_hit, row.found["items"]) == leaks_by_search(row.text, items, 4)


def test_cutting_leaks(spark, make_docs, odd_rows):
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    docs = make_docs([
        (10, "keep this, A b c d. and this too please", "a"),
        (11, "one two three a b a b c d e f c d four five six seven eight nine ten", "a"),  # the cut joins a new window
        (12, "a b c d e f g", "a"),
        *odd_rows,
    ])
    kept = decontaminate(docs, items, window=4, max_coverage=0.6)
    texts = {row.doc_id: row.text for row in kept.collect()}
    assert kept.columns == docs.columns
    assert 12 not in texts and texts[10] == "keep this, . and this too please"
    assert words_of(texts[11]) == "one two three four five six seven eight nine ten".split()
    assert all(texts[key] == text for key, text, _ in odd_rows)
    assert decontaminate(docs, items.limit(0)).count() == docs.count()


def test_licences(make_docs, odd_rows):
    notice = next(notice for notice, label in NOTICES.items() if label == "bsd")
    texts = {
        20: "Free under the MIT License. Also UNDER THE MIT-LICENSE!",
        21: f"Some code. {notice}",
        22: "under the license of mit",
        23: " ".join(notice.split()[:12]) + " extra " + " ".join(notice.split()[12:]),
    }
    docs = make_docs([(key, text, "a") for key, text in texts.items()] + odd_rows)
    found = {row.doc_id: row.found for row in docs.select("doc_id", licence_scan("text").alias("found")).collect()}
    assert [(place.first, place.label) for place in found[20].places] == [(1, "mit"), (6, "mit")]
    for key in (21, 23):
        assert [span.label for span in found[key].spans] == ["bsd"] and found[key].score > 0.9
    assert not found[22].places and not found[22].spans
    assert found[1].n_words == 0 and found[1].score == 0.0
    assert docs.limit(0).select(licence_scan("text")).count() == 0


def test_related_licences(make_docs):
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    commons = "This work is licensed under a Creative Commons {} License."
    texts = [
        (gnu.format("General", "2"), "gpl-2"), (gnu.format("General", "3"), "gpl-3"), (gnu.format("General", "4"), None),
        (gnu.format("Lesser General", "2.1"), "lgpl-2.1"), (gnu.format("Library General", "2"), "lgpl-2"),
        (gnu.format("Affero General", "3"), "agpl-3"), (commons.format("Attribution 4.0 International"), "cc-by"),
        (commons.format("Attribution-ShareAlike 4.0 International"), "cc-by-sa"),
        (commons.format("Attribution-NonCommercial 4.0 International"), "cc-by-nc"),
        (commons.format("Attribution-NonCommercial-NoDerivs 3.0 Unported"), "cc-by-nc-nd"),
        *((f"Some code.\n{text}", label) for text, label in full_texts().items()),
    ]
    docs = make_docs([(key, text, "a") for key, (text, _) in enumerate(texts)])
    found = {row.doc_id: row.found.spans for row in docs.select("doc_id", licence_scan("text").alias("found")).collect()}
    assert [{span.label for span in found[key]} for key in range(len(texts))] == [{label} - {None} for _, label in texts]


def test_repeated_fragments_are_no_licence(make_docs):
    fragments = ["this software and associated documentation files", "redistribution and use in source"]
    docs = make_docs([(key, f"{text}. " * 4, "a") for key, text in enumerate(fragments)])
    for row in docs.select(licence_scan("text").alias("found")).collect():
        assert not row.found.spans and 0 < row.found.score < 0.5


def test_the_scan_brings_its_own_code():
    """Executors need no copy of the package, so nothing in the function may refer to it by name."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    function = cloudpickle.dumps(licence_scan.__globals__["_Texts"])
    code = "import sys, pickle; pickle.loads(sys.stdin.buffer.read())({'a b': 'x'}, {'c d e f g h': 'y'}, 5)"
    done = subprocess.run([sys.executable, "-c", code], input=function, capture_output=True, cwd="/", check=False)
    assert done.returncode == 0, done.stderr
