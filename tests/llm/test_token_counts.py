"""Token counts against cutting off the longest token again and again."""

import base64
import random

import pytest

from tickdepth.llm.token_counts import LongestMatch, read_vocabulary, token_count


def cut(piece, vocabulary):
    tokens = 0
    while piece:
        size = max((n for n in range(1, len(piece) + 1) if piece[:n] in vocabulary), default=None)
        if size is None:
            return 1
        piece, tokens = piece[size:], tokens + 1
    return tokens


@pytest.mark.parametrize("letters", [b"", b"abc"])
def test_counts_of_random_pieces(letters):
    rng = random.Random(len(letters))
    for _ in range(60):
        vocabulary = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(9)} | {bytes([x]) for x in letters}
        matcher = LongestMatch(vocabulary)
        for _ in range(60):
            piece = bytes(rng.choices(b"abcd" if rng.random() < 0.1 else b"abc", k=rng.randint(0, 14)))
            assert matcher.count(piece) == cut(piece, vocabulary)


def test_odd_texts(spark, make_docs, odd_rows, tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b" odd", b"end", b"no", b" id"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(token) + b" %d\n" % rank for rank, token in enumerate(tokens)))
    docs = make_docs(odd_rows)
    count = token_count(spark, "text", read_vocabulary(str(path)))
    got = {row.doc_id: row.n for row in docs.select("doc_id", count.alias("n")).collect()}
    assert got[1] == got[2] == 0
    assert got[None] == len("no id at all") - 1 - 2
    assert docs.limit(0).select(count).count() == 0
