"""CSV files stored as text lines give the same book as Python's own CSV reader."""

from __future__ import annotations

import csv
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickdepth.functions.parsing import MISSING_TOKENS
from tickdepth.plans import jobs
from tickdepth.schema import NEEDED_HEADER
from tickdepth.sources.capture import csv_headers, split_csv

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
INSTANT = re.compile(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?([+-]\d\d:\d\d|Z)")


def _number(text):
    return float(text) if text is not None and DECIMAL.fullmatch(text) else None


def _expected(path):
    """(row_id, file, line, side, price level, flow, spot, charm, sizes) of every readable line."""
    files = {}
    for row in pq.read_table(path).to_pylist():
        files.setdefault(row["file_name"], []).append((row["line_no"], row["text"].removesuffix("\r")))
    rows, row_id = [], 0
    for name in sorted(files, key=str.encode):
        lines = [(number, next(csv.reader([text]))) for number, text in sorted(files[name]) if text.strip(" ")]
        header = lines[0][1]
        if not set(NEEDED_HEADER) <= set(header):
            continue
        for number, fields in lines[1:]:
            def field(column, fields=fields):
                at = header.index(column) if column in header else len(fields)
                return fields[at] if at < len(fields) else None
            flow = field("MBO_pulling_stacking")
            readable = (
                len(fields) <= len(header) and INSTANT.fullmatch(field("timestamp") or "")
                and _number(field("future_strike")) is not None
                and (flow is None or flow in MISSING_TOKENS or _number(flow) is not None)
            )
            if readable:
                side = field("Side")
                rows.append((
                    row_id, name, number, None if side in MISSING_TOKENS else side, _number(field("future_strike")),
                    _number(flow), _number(field("spx_price")), _number(field("call_charm")),
                    [_number(field(f"MBO_{level}")) or 0.0 for level in range(1, 15)],
                ))
            row_id += 1
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_book_matches_the_csv_module(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    book = jobs.capture_csv_ingest(spark, source).orderBy("row_id").select(
        "row_id", "file_name", "line_no", "side", "future_strike", "pull_stack", "spx_price", "call_charm", "mbo"
    )
    got = [tuple(row) for row in book.collect()]
    want = _expected(os.path.join(source, "capture_csv.parquet"))
    assert want and got == want


def test_fields_of_odd_lines(spark):
    """Made-up lines: empty fields at both ends, quoted commas, doubled quotes, backslashes."""
    texts = ["", ",", ",a,", '"a,b",c', '"say ""x""",', '"","""",\\"', 'a "b" c,d', '"\\",e', "x" * 50_000 + ",y", '"' + "q," * 50_000 + '"']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {row.i: row.f for row in rows.select("i", split_csv(F.col("t")).alias("f")).collect()}
    assert got == {i: next(csv.reader([t]), []) or [""] for i, t in enumerate(texts)}


def test_headers_are_found_without_moving_the_texts(spark):
    """The first lines, one per file, are sent to the texts (made up here), not the other way round."""
    texts = spark.createDataFrame([("a.csv", 1, "Side,t"), ("a.csv", 2, "Bid,1")], "file_name string, line_no bigint, text string")
    headers = csv_headers(texts)
    assert [(r.header_line, r.width) for r in headers.collect()] == [(1, 2)]
    assert "strategy=broadcast" in headers._jdf.queryExecution().optimizedPlan().toString()
