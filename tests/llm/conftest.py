"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

import pytest

EXTRA = {
    "fp": 1, "id": 2, "size": "s", "label": "l", "document": "d", "own_id": 3, "own_key": 4, "text_key": 5, "spans": "x",
    "plan": "p", "features": "f", "probability": 0.5, "cut": 6, "trigrams": "t", "statistics": "s", "copies": 7, "_id": 8,
}
KINDS = {int: "long", str: "string", float: "double"}
SCHEMA = ", ".join(
    ["doc_id long, text string, source string", *(f"{name} {KINDS[type(value)]}" for name, value in EXTRA.items())]
)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from (doc_id, text, source); the other columns have names that operators also use inside."""

    def build(rows):
        return spark.createDataFrame([(key, text, source, *EXTRA.values()) for key, text, source in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, blank, very long, repeated and non-ASCII texts, repeated ids and null sources."""
    long_line = " ".join(f"word{i % 997} filler" for i in range(40_000))
    return [
        (1, None, "a"), (2, "", "a"), (3, "  \t\n ", None), (4, long_line, "b"), (5, "ÀB été İstanbul\r\nend", "b"),
        (5, "ÀB été İstanbul\r\nend", "b"), (None, "no id at all", "c"), (7, "\x00\x07 odd   marks", None),
    ]
