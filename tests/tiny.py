"""The eight-row golden case, as capture-line tables written to a folder.

The rows are made up for the tests: two sides of three price levels over
three snapshots, with junk sizes, a missing price, a repeated key, an odd
side and a whole-second timestamp.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tickdepth.schema import LINE_FIELDS

# timestamp, side, future_strike, flow, es_price, spx_strike, spx_price, call_delta, call_gamma, mbo_1, mbo_2, mbo_8
TINY = [
    ("2024-05-20 09:30:00.500000-04:00", "Bid", "5300.00", "4", 530050.0, 5280.0, 5281.5, 0.625, 0.25, "2", "1", "0"),
    ("2024-05-20 09:30:00.250000-04:00", "Ask", "5300.25", "-2", None, 5285.0, 5281.0, 0.375, 0.125, "4", "abc", ""),
    ("2024-05-20 09:30:00.250000-04:00", "Bid", "5300.00", "6", 530025.0, 5280.0, 5280.5, 0.5, 0.5, "10", "5", "0"),
    ("2024-05-20 09:30:00.250000-04:00", "Bid", "5300.00", "-3", 530000.0, 5280.0, 5280.75, 0.75, 0.25, "1", "1", "100"),
    ("2024-05-20 09:30:00.250000-04:00", "Ask", "5300.00", "0", 530000.0, 5280.0, 5280.75, 0.75, 0.25, "3", "NaN", "0"),
    ("2024-05-20 09:30:00.500000-04:00", "Ask", "5300.00", "", 530075.0, 5280.0, 5281.75, 0.75, 0.125, "8", "0", "0"),
    ("2024-05-20 09:30:00.500000-04:00", "Ask", "5300.50", "-7", 530075.0, 5290.0, 5281.75, 0.25, 0.375, "2", "2", "0"),
    ("2024-05-20 09:30:01.000000-04:00", "ask", "5300.25", "", 530100.0, 5285.0, 5282.0, None, 0.25, "9", "0", "0"),
]

CAPTURE_FILE = "rec01/tiny.csv"


def line_record(values: dict, line_no: int, file_name: str = CAPTURE_FILE) -> dict:
    """A full capture-line record: unnamed Greeks 0, unnamed sizes empty."""
    rec = {"file_name": file_name, "line_no": line_no}
    for c in LINE_FIELDS:
        rec[c] = values.get(c, "" if c.startswith("mbo_") else 0.0)
    return rec


def tiny_records() -> list[dict]:
    out = []
    for i, (ts, side, strike, flow, es, spx_strike, spx, delta, gamma, m1, m2, m8) in enumerate(TINY):
        out.append(line_record({
            "timestamp": ts, "side": side, "future_strike": strike, "mbo_pulling_stacking": flow,
            "current_es_price": es, "spx_strike": spx_strike, "spx_price": spx,
            "call_delta": delta, "put_delta": None if delta is None else delta - 1,
            "call_gamma": gamma, "call_vanna": gamma, "mbo_1": m1, "mbo_2": m2, "mbo_8": m8,
        }, i + 2))
    return out


LINE_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{c} {'double' if c in ('current_es_price', 'spx_strike', 't', 'spx_price') or c.startswith(('call_', 'put_')) else 'string'}"
    for c in LINE_FIELDS
)

HEADER = "timestamp,Side,future_strike,MBO_pulling_stacking,current_es_price,spx_strike,t,spx_price," \
    "call_delta,put_delta,call_gamma,call_theta,call_vega,call_vanna,call_vomma,call_charm,call_rho," + \
    ",".join(f"MBO_{i}" for i in range(1, 15))


def write_lines(spark: SparkSession, folder: str, records: list[dict], declared: int | None = None) -> str:
    """Writes book_lines and a one-file capture_files manifest into ``folder``."""
    spark.createDataFrame(records, LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "book_lines.parquet"))
    files = sorted({r["file_name"] for r in records})
    spark.createDataFrame(
        [(f, "rec01", HEADER, declared) for f in files],
        "file_name string, recorder string, header string, declared_lines bigint",
    ).write.parquet(os.path.join(folder, "capture_files.parquet"))
    return folder
