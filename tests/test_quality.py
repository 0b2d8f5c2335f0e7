"""Data-quality jobs against brute-force versions on crafted lines."""

from __future__ import annotations

from collections import defaultdict

from tests.tiny import LINE_SCHEMA, line_record
from tickdepth.operators.quality import capture_header_check, repeated_lines
from tickdepth.schema import LINE_FIELDS


def brute_repeated(records):
    groups = defaultdict(list)
    for r in records:
        groups[(r["file_name"],) + tuple(r[c] for c in LINE_FIELDS)].append(r["line_no"])
    out = set()
    for nos in groups.values():
        for n in nos:
            if n > min(nos):
                out.add((n, min(nos), len(nos)))
    return out


def test_repeated_lines_matches_brute_force(spark):
    # Made-up lines: copies, near copies that differ only in where a NULL sits,
    # and equal lines in two different files.
    base = {"timestamp": "2026-03-06 10:00:00-05:00", "side": "Bid", "future_strike": "5300",
            "mbo_pulling_stacking": "3", "mbo_1": "7"}
    variants = [
        dict(base), dict(base), dict(base),
        dict(base, side=None, mbo_1="Bid"), dict(base, side="Bid", mbo_1=None),
        dict(base, side=None, mbo_1="Bid"),
        dict(base, spx_price=None), dict(base, spx_price=0.0), dict(base, spx_price=None),
    ]
    records = [line_record(v, i + 2) for i, v in enumerate(variants)]
    records += [line_record(base, 50, "other.csv"), line_record(base, 51, "other.csv")]
    got = {(r.line_no, r.first_line_no, r.copies) for r in repeated_lines(spark.createDataFrame(records, LINE_SCHEMA)).collect()}
    assert got == brute_repeated(records)
    assert (51, 50, 2) in got and (7, 5, 2) in got and (10, 8, 2) in got


def test_repeated_lines_never_shuffles_whole_lines(spark):
    """Made-up lines: values that run together alike, zeros of both signs, and a plan that moves only digests."""
    variants = [dict(mbo_1="1", mbo_2="12"), dict(mbo_1="11", mbo_2="2"), dict(mbo_1="1:1", mbo_2="-"), dict(t=0.0), dict(t=-0.0)]
    found = repeated_lines(spark.createDataFrame([line_record(v, i + 2) for i, v in enumerate(variants)], LINE_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("rec01/tiny.csv", 6, 5, 2)]
    moved = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line or "Aggregate" in line]
    assert moved and not any("mbo_1#" in line for line in moved)


def test_header_check(spark):
    header = "Side,timestamp,Side,future_strike,put_gamma,MBO_pulling_stacking"
    df = spark.createDataFrame([("f.csv", header)], "file_name string, header string")
    r = capture_header_check(df).collect()[0]
    assert r.duplicated == ["Side"] and r.extra == ["put_gamma"] and not r.ok
    assert r.missing[0] == "current_es_price" and "timestamp" not in r.missing
