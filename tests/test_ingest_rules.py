"""Parsing and rejection rules of the ingest, and the CSV reader."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.tiny import HEADER, line_record, tiny_records, write_lines
from tickdepth.functions.columns import imbalance_ratio
from tickdepth.functions.parsing import is_missing, is_plain_decimal, level_size, parse_timestamp, plain_decimal
from tickdepth.operators import ingest
from tickdepth.plans import jobs
from tickdepth.sources.capture import read_capture_csv


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_plain_decimal(spark):
    values = ["5300.25", "-3", "+4", "1e3", "2.5E-1", "5,300.25", "abc", "", " 5", "5.", ".5", "1.2.3", "NaN", None]
    got = [r[0] for r in one_column(spark, values).select(is_plain_decimal(F.col("s"))).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False, False, False, False]


def test_missing_tokens_and_sizes(spark):
    values = ["NA", "N/A", "n/a", "NaN", "nan", "-NaN", "null", "NULL", "None", "#N/A", "<NA>", "", None, " ", "-", "0"]
    got = [r[0] for r in one_column(spark, values).select(is_missing(F.col("s"))).collect()]
    assert got == [True] * 13 + [False] * 3
    sizes = [r[0] for r in one_column(spark, ["12.0", "-2", "#VALUE!", " ", None, "nan"]).select(level_size(F.col("s"))).collect()]
    assert sizes == [12.0, -2.0, 0.0, 0.0, 0.0, 0.0]


def test_timestamps(spark):
    values = [
        "2026-03-06 10:33:26.649985-05:00", "2026-03-06 15:33:26.649985+00:00", "2026-03-06 15:33:26.649985Z",
        "2026-03-06 10:33:26-05:00", "2026-03-06 10:33:26.1234567-05:00", "2026-02-30 10:00:00-05:00",
        "00:00:00.000000", "2026-03-0", "2026-03-06 10:33:26", "1970-01-01T00:00:00Z#", "",
    ]
    got = [r[0] for r in one_column(spark, values).select(parse_timestamp(F.col("s"))).collect()]
    assert got[0] == got[1] == got[2] and got[3] is not None
    assert got[4:] == [None] * 7


def test_rejects_with_first_reason(spark, scratch_dir):
    base = tiny_records()[0]
    bad = [
        dict(base, timestamp="2026-03-0", future_strike="abc"),
        dict(base, future_strike="5,300.25", mbo_pulling_stacking="abc"),
        dict(base, mbo_pulling_stacking="1.2.3"),
        dict(base, future_strike=""),
        dict(base, mbo_pulling_stacking="N/A", side=None, current_es_price=None),
        dict(base, timestamp="2024-05-20 13:30:00.500000+00:00"),
    ]
    records = [dict(r, line_no=i + 2) for i, r in enumerate(bad)]
    folder = write_lines(spark, scratch_dir, records)
    reasons = {r.line_no: r.reason for r in jobs.book_quarantine(spark, folder).collect()}
    assert reasons == {2: "timestamp", 3: "future_strike", 4: "pull_stack", 5: "future_strike"}
    book = jobs.book_ingest(spark, folder).orderBy("row_id").collect()
    assert [(r.row_id, r.line_no) for r in book] == [(4, 6), (5, 7)]
    assert book[0].pull_stack is None and book[0].side is None
    # One instant written with two offsets is one snapshot.
    assert jobs.snapshot_axis(spark, folder).count() == 1


def test_row_id_follows_file_then_line_order(spark):
    records = [line_record({"timestamp": "2024-05-20 09:30:00-04:00", "future_strike": "1"}, n, f)
               for f, n in [("b.csv", 2), ("a.csv", 900), ("a.csv", 3), ("B.csv", 5), ("a.csv", 1_000_000)]]
    from tests.tiny import LINE_SCHEMA
    lines = spark.createDataFrame(records, LINE_SCHEMA)
    got = sorted((r.row_id, r.file_name, r.line_no) for r in ingest.with_row_id(lines, block=4).collect())
    assert got == [(0, "B.csv", 5), (1, "a.csv", 3), (2, "a.csv", 900), (3, "a.csv", 1_000_000), (4, "b.csv", 2)]


def test_missing_needed_column_is_named(spark):
    from tests.tiny import LINE_SCHEMA
    lines = spark.createDataFrame(tiny_records(), LINE_SCHEMA).drop("future_strike")
    with pytest.raises(ValueError, match="future_strike"):
        ingest.classify_lines(lines)


def test_csv_reader_binds_by_name_and_keeps_order(spark, scratch_dir):
    cols = HEADER.split(",")
    shuffled = list(reversed(cols)) + ["put_gamma"]
    rows = tiny_records()
    path = os.path.join(scratch_dir, "csv")
    os.makedirs(path)
    for name, part, order in (("f1.csv", rows[:5], cols), ("f2.csv", rows[5:], shuffled)):
        with open(os.path.join(path, name), "w") as fh:
            fh.write(",".join(order) + "\n")
            for r in part:
                vals = {h: r.get(h.lower(), "") for h in order}
                fh.write(",".join("" if v is None else str(v) for v in vals.values()) + "\n")
    lines = read_capture_csv(spark, path)
    got = lines.select("file_name", "line_no", "side", "future_strike").collect()
    assert sorted((os.path.basename(r.file_name), r.line_no) for r in got) == [
        ("f1.csv", 2), ("f1.csv", 3), ("f1.csv", 4), ("f1.csv", 5), ("f1.csv", 6),
        ("f2.csv", 2), ("f2.csv", 3), ("f2.csv", 4)]
    book = ingest.accepted(ingest.classify_lines(lines)).orderBy("row_id").collect()
    assert [r.total_depth for r in book] == [3, 4, 15, 102, 3, 8, 4, 9]


def test_csv_file_without_a_needed_column_is_an_error(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "short.csv"), "w") as fh:
        fh.write(HEADER.replace("future_strike", "strike") + "\n")
    with pytest.raises(ValueError, match="future_strike"):
        read_capture_csv(spark, scratch_dir)


def test_csv_line_numbers_follow_file_order_across_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "split")
    os.makedirs(path)
    n = 3000
    for name in ("b.csv", "a.csv"):
        with open(os.path.join(path, name), "w") as fh:
            fh.write(HEADER + "\n")
            for i in range(n):
                fields = {h: "" for h in HEADER.split(",")}
                fields.update({"timestamp": "2024-05-20 09:30:00-04:00", "Side": "Bid",
                               "future_strike": "5300", "MBO_1": str(i)})
                fh.write(",".join(fields.values()) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_capture_csv(spark, path)
        assert spark.read.option("header", True).csv(path).rdd.getNumPartitions() > 4
        got = lines.select("file_name", "line_no", "mbo_1").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 2 * n
    assert all(r.line_no == int(r.mbo_1) + 2 for r in got)
    book = ingest.accepted(ingest.classify_lines(lines)).orderBy("row_id").select("file_name", "mbo").collect()
    assert [os.path.basename(r.file_name) for r in book[:1]] == ["a.csv"]
    assert [r.mbo[0] for r in book] == [float(i) for i in range(n)] * 2


def test_csv_capture_files_ingest_like_the_line_table(spark, data_dir, scratch_dir):
    """The sample's lines written as CSV files read back into the same book."""
    import csv
    import math

    import pyarrow.parquet as pq

    from tickdepth.schema import HEADER_TO_LINE_COLUMN

    table = pq.read_table(os.path.join(data_dir, "sf0.001", "book_lines.parquet")).to_pylist()
    header = HEADER.split(",")
    by_file = {}
    for row in sorted(table, key=lambda r: (r["file_name"].encode(), r["line_no"])):
        by_file.setdefault(row["file_name"], []).append(row)
    root = os.path.join(scratch_dir, "captures")
    for i, (name, rows) in enumerate(by_file.items()):
        order = list(reversed(header)) if i % 2 else header
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            out = csv.writer(fh)
            out.writerow(order)
            for r in rows:
                values = [r[HEADER_TO_LINE_COLUMN[h]] for h in order]
                out.writerow(["" if v is None else ("nan" if isinstance(v, float) and math.isnan(v) else v)
                              for v in values])
    from_csv = ingest.accepted(ingest.classify_lines(read_capture_csv(spark, os.path.join(root, "*", "*", "*.csv"))))
    from_table = jobs.book_ingest(spark, os.path.join(data_dir, "sf0.001"))
    keep = [c for c in from_table.columns if c not in ("file_name", "line_no")]
    assert from_csv.select(*keep).exceptAll(from_table.select(*keep)).count() == 0
    assert from_table.select(*keep).exceptAll(from_csv.select(*keep)).count() == 0


def test_final_line_break_is_not_part_of_a_value(spark):
    texts = spark.createDataFrame([("5300.25\n",), ("12\r\n",), ("2026-03-05 10:00:00-05:00\n",), ("12",)], "t string")
    parsed = texts.select(plain_decimal(F.col("t")), level_size(F.col("t")), parse_timestamp(F.col("t")))
    assert [tuple(row) for row in parsed.collect()] == [(None, 0.0, None)] * 3 + [(12.0, 12.0, None)]


def test_ratio_of_a_zero_denominator_is_null(spark):
    assert spark.range(1).select(imbalance_ratio(F.lit(1.0), F.lit(-1.0), 0.0)).first()[0] is None


def test_a_line_number_that_occurs_twice_keeps_its_lines_apart(spark, scratch_dir):
    """Made-up lines, two of them under one line number: each still has its own row in the book."""
    records = tiny_records()
    folder = write_lines(spark, scratch_dir, records + [dict(records[0], mbo_1="77")])
    assert sorted(r.row_id for r in jobs.book_ingest(spark, folder).collect()) == list(range(len(records) + 1))
