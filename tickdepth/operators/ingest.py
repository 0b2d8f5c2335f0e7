"""From raw capture lines to the typed, ordered book.

Input order is explicit: lines are ranked by file name (byte order), then by
line number, and that 0-based rank is the ``row_id`` every "first" and "last"
rule of the results refers to.  A line is rejected when its timestamp, price
level or flow cannot be read; the reason is kept so that no line is lost
silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickdepth.functions.parsing import (
    is_missing,
    is_plain_decimal,
    level_size,
    nan_to_null,
    parse_timestamp,
    plain_decimal,
)
from tickdepth.operators.ordering import dense_index, running_sum
from tickdepth.schema import BOOK_COLUMNS, GREEK_COLUMNS, LINE_FIELDS, MBO_COLUMNS, PRICE_COLUMNS

# Lines per ranking bucket of one file.  A long-running capture file is split
# into many buckets, so no single task ranks a whole file.
LINE_BLOCK = 1 << 18

# Lines per block of the table of runs: a line is compared with the runs of its block only.
RUN_BLOCK = 1 << 12

# Up to this many runs are sent to the lines (some 150 bytes each); beyond, Spark
# chooses how to join them.  Files without gaps have one run per block.
SENT_RUNS = 500_000

REASON_TIMESTAMP = "timestamp"
REASON_FUTURE_STRIKE = "future_strike"
REASON_PULL_STACK = "pull_stack"


def require_columns(df: DataFrame, names, what: str) -> None:
    """Raises naming every needed column that ``df`` lacks."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{what} lacks needed column(s): {', '.join(missing)}")


def reject_reason(ts: Column) -> Column:
    """The first reason a line is unreadable, or NULL for a readable line."""
    flow = F.col("mbo_pulling_stacking")
    return (
        F.when(ts.isNull(), F.lit(REASON_TIMESTAMP))
        .when(~is_plain_decimal(F.col("future_strike")), F.lit(REASON_FUTURE_STRIKE))
        .when(~(is_plain_decimal(flow) | is_missing(flow)), F.lit(REASON_PULL_STACK))
    )


def _reason(lines: DataFrame, ts: Column) -> Column:
    """The reject reason; a ``fault`` that the lines' reader found comes first."""
    return F.coalesce(F.col("fault"), reject_reason(ts)) if "fault" in lines.columns else reject_reason(ts)


def with_row_id(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Adds ``row_id``: the line's 0-based rank by (file_name, line_no)."""
    return dense_index(
        lines.withColumn("__blk", F.floor(F.col("line_no") / F.lit(block))),
        ["file_name", "line_no"],
        ["file_name", "__blk"],
        "row_id",
    ).drop("__blk")


def line_runs(lines: DataFrame, block: int = RUN_BLOCK) -> DataFrame:
    """Runs of consecutive line numbers: file_name, line_block, first_line, last_line, n_lines.

    A run ends at a missing line number and at the end of its block.  Only
    file names and line numbers are moved to find them.
    """
    in_order = Window.partitionBy("file_name", "line_block").orderBy("line_no")
    return (
        lines.select("file_name", F.floor(F.col("line_no") / F.lit(block)).alias("line_block"), "line_no")
        .withColumn("__run", F.col("line_no") - F.rank().over(in_order))
        .groupBy("file_name", "line_block", "__run")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .drop("__run")
    )


def number_by_runs(lines: DataFrame, runs: DataFrame, block: int = RUN_BLOCK) -> DataFrame:
    """Adds the ``row_id`` of :func:`with_row_id` to some or all of the lines that ``runs`` was made from.

    The table of runs is small, so it is sent to the lines instead of moving and
    sorting them.  ``runs`` is read more than once; pass a stored table.  A line
    number that occurs twice in a file has no place of its own in a run; such
    lines need :func:`with_row_id`.
    """
    ends = running_sum(runs, "first_line", ["file_name", "line_block"], "n_lines", "__end")
    starts = ends.select(
        "file_name", "line_block", "first_line", "last_line",
        (F.col("__end") - F.col("n_lines") - F.col("first_line")).alias("__shift"),
    )
    return (
        lines.withColumn("line_block", F.floor(F.col("line_no") / F.lit(block)))
        .join(F.broadcast(starts) if runs.count() <= SENT_RUNS else starts, ["file_name", "line_block"])
        .where(F.col("line_no").between(F.col("first_line"), F.col("last_line")))
        .withColumn("row_id", F.col("line_no") + F.col("__shift"))
        .drop("line_block", "first_line", "last_line", "__shift")
    )


def readable_lines(lines: DataFrame) -> DataFrame:
    """The lines without a reject reason, with their instant ``ts`` in place of its text."""
    ts = parse_timestamp(F.col("timestamp"))
    return lines.where(_reason(lines, ts).isNull()).withColumn("ts", ts).drop("timestamp", "fault")


def typed_lines(lines: DataFrame, *kept: str | Column) -> DataFrame:
    """The ``kept`` columns and the typed fields of each line.

    The sizes are parsed by one expression over their array: written out per
    level, the generated code grows too large for the JVM to compile.
    """
    return lines.select(
        *kept,
        "side",
        plain_decimal(F.col("future_strike")).alias("future_strike"),
        plain_decimal(F.col("mbo_pulling_stacking")).alias("pull_stack"),
        *[nan_to_null(F.col(c).try_cast("double")).alias(c) for c in PRICE_COLUMNS + GREEK_COLUMNS],
        F.transform(F.array(*MBO_COLUMNS), level_size).alias("mbo"),
    ).withColumn("total_depth", F.aggregate("mbo", F.lit(0.0), lambda total, size: total + size))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its row_id, typed fields and ``reason`` (NULL if accepted).

    Lines are numbered first and parsed after that shuffle, so the parsing
    runs spread over the shuffle's partitions rather than the input splits.
    """
    require_columns(lines, ("file_name", "line_no") + LINE_FIELDS, "capture lines")
    fault = [c for c in lines.columns if c == "fault"]
    numbered = with_row_id(lines.select("file_name", "line_no", *LINE_FIELDS, *fault))
    ts = parse_timestamp(F.col("timestamp"))
    return typed_lines(numbered, "row_id", "file_name", "line_no", ts.alias("ts"), _reason(lines, ts).alias("reason"))


def line_checks(lines: DataFrame) -> DataFrame:
    """file_name, line_no, the parsed instant and the reject reason of every line.

    It reads only the four columns the rules need, so reports about rejected
    lines never carry whole lines through a shuffle.
    """
    ts = parse_timestamp(F.col("timestamp"))
    return lines.select("file_name", "line_no", ts.alias("ts"), _reason(lines, ts).alias("reason"))


def accepted(classified: DataFrame) -> DataFrame:
    """The book rows: accepted lines with the book columns."""
    return classified.where(F.col("reason").isNull()).select(*BOOK_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """The quarantine rows: file_name, line_no and reason of each rejected line."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def file_line_counts(lines: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per file: lines landed, accepted and rejected.

    Landed lines are counted from the file names alone and rejections from
    the quarantine, so no line is parsed again for this.
    """
    landed = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("landed"))
    rejected = quarantine.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    return (
        landed.join(rejected, "file_name", "left")
        .select(
            "file_name",
            F.col("landed"),
            F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        )
        .withColumn("accepted", F.col("landed") - F.col("rejected"))
    )
