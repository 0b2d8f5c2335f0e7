"""Deleted passages against a search for earlier copies at every word."""

import random

from tickdepth.llm.line_dedup import without_repeated_runs


def words_left(rows, min_words):
    """Words that stay, by position in ``rows``: those in no window of ``min_words`` words that also starts earlier."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    seen, left = set(), {}
    for index in order:
        words, gone = (rows[index][1] or "").split(), set()
        for i in range(len(words) - min_words + 1):
            window = tuple(words[i : i + min_words])
            if window in seen:
                gone |= set(range(i, i + min_words))
            seen.add(window)
        left[index] = [word for i, word in enumerate(words) if i not in gone]
    return left


def test_random_documents(make_docs):
    rng = random.Random(11)
    lines = ["one", "two words", "three short words", "", " two words ", "a line of five words", "x y z"]
    rows = [(key, "\n".join(rng.choices(lines, k=rng.randint(0, 9))), "a") for key in range(40)] + [(90, None, "a")]
    for min_words in (1, 6):
        got = {row.doc_id: row.text for row in without_repeated_runs(make_docs(rows), min_words=min_words).collect()}
        expected = words_left(rows, min_words)
        assert {key: (text or "").split() for key, text in got.items()} == {rows[i][0]: words for i, words in expected.items()}
        assert got[90] is None and got != {key: text for key, text, _ in rows}


def test_edited_copies_of_long_texts(make_docs):
    rng = random.Random(3)
    source = [f"w{rng.randint(0, 10**6)}" for _ in range(3000)]
    rows = [(0, " ".join(source), "a")]
    for key in range(1, 30):
        start = rng.randint(0, 2500)
        words = source[start : start + rng.randint(40, 400)]
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"edit{rng.randint(0, 3)}"
        rows.append((key, " ".join(["own", *words, "end"]), "a"))
    got = {row.doc_id: row.text.split() for row in without_repeated_runs(make_docs(rows)).collect()}
    assert got == words_left(rows, 50)


def test_repeated_words_and_periods(make_docs):
    rng = random.Random(5)
    rows = []
    for key in range(60):
        words = []
        for _ in range(4):  # made-up stutter: 1 to 60 words said over and over
            unit = [f"w{key % 40}_{rng.randint(0, 10**6)}" for _ in range(rng.choice([1, 1, 2, 3, 20, 34, 35, 36, 49, 50, 60]))]
            words += (unit * 120)[: rng.randint(40, 130)]
        rows.append((key, " ".join(words), "a"))
    rows += [(100 + key, text, "a") for key, text, _ in rows[:5]]
    got = {row.doc_id: (row.text or "").split() for row in without_repeated_runs(make_docs(rows)).collect()}
    assert got == {rows[i][0]: words for i, words in words_left(rows, 50).items()}


def test_passages_inside_lines(make_docs):
    passage = [f"word{i}" for i in range(60)]
    one_line, two_lines = " ".join(passage), " ".join(passage[:30]) + "\n" + " ".join(passage[30:])
    docs = make_docs([
        (1, f"first {one_line} text", "a"),
        (2, f"  before {one_line} after \nnext", "a"),
        (3, f"left {two_lines} right", "a"),
        (4, f"above\n{two_lines}\n\nbelow", "a"),
        (5, " ".join(passage[:49]) + " other", "a"),
    ])
    got = {row.doc_id: (row.text, row.removed_lines) for row in without_repeated_runs(docs).collect()}
    assert got == {
        1: (f"first {one_line} text", None), 2: ("  before after \nnext", 0), 3: ("left\nright", 0),
        4: ("above\n\nbelow", 2), 5: (" ".join(passage[:49]) + " other", None),
    }


def test_odd_documents(make_docs, odd_rows):
    passage = "\n".join(["ten words stand in this line of a passage here"] * 6)
    docs = make_docs([*odd_rows, (50, f"own\n{passage}", "a"), (51, f"{passage}\nend", "a"), (None, passage, "a")])
    result = without_repeated_runs(docs, min_words=50)
    got = {(row.doc_id, row.text): row.removed_lines for row in result.collect()}
    assert result.count() == docs.count() and result.columns == [*docs.columns, "removed_lines"]
    assert got[51, "end"] == 6 and got[None, ""] == 6
    repeating = next(text for key, text, _ in odd_rows if key == 4)
    assert got[4, " ".join(repeating.split()[: 2 * 997])] == 0  # its words recur after 997 pairs
    assert all(got[key, text] is None for key, text, _ in odd_rows if key != 4)
    assert without_repeated_runs(docs.limit(0)).count() == 0
