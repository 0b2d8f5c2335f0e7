"""The stored book: ingest once, then every result reads the written tables.

``ingest_book`` classifies all capture lines, numbers them, types the
accepted ones, numbers the snapshots and writes eight tables under one folder:

* ``book``       - the typed book plus ``snap_idx``, in folders of
                   consecutive snapshots, sorted by snapshot, so a scan of a
                   few snapshots skips the folders and row groups of others;
* ``quarantine`` - rejected lines with their reason;
* ``instants``   - book rows per distinct instant, the input of the axis;
* ``snapshots``  - the snapshot axis (snap_idx, ts, label, n_rows);
* ``strikes``    - the price-level axis (strike_idx, future_strike, n_rows);
* ``files``      - lines landed, accepted and rejected per capture file;
* ``runs``       - runs of consecutive line numbers, which number the lines;
* ``layout``     - the number of snapshots per book folder.

The tables are a pure function of the input lines, and each is written with
overwrite, so running ingest again after a stop gives the same tables with
every line once.  Writing them also cuts the lineage: later jobs never
recompute the ingest after an executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdepth.operators import axes, ingest
from tickdepth.sources.capture import csv_headers, csv_lines, csv_texts
from tickdepth.schema import BOOK_COLUMNS

TABLES = ("book", "quarantine", "instants", "snapshots", "strikes", "files", "runs", "layout")

# Book rows per written file: a few hundred megabytes of Parquet, so a frame
# read touches few files and no file is too large for one task.
BOOK_ROWS_PER_FILE = 2_000_000

# Up to this many snapshots, their numbers are sent to the lines (some 50 bytes
# each); beyond, Spark chooses how to join them.
SENT_SNAPSHOTS = 2_000_000

# The stored book's columns: the book, its snapshot number and block folder.
# Read with this schema, a book without rows is an empty table.
BOOK_SCHEMA = (
    "row_id bigint, file_name string, line_no bigint, ts timestamp, side string, "
    "future_strike double, pull_stack double, current_es_price double, spx_strike double, "
    "t double, spx_price double, call_delta double, put_delta double, call_gamma double, "
    "call_theta double, call_vega double, call_vanna double, call_vomma double, call_charm double, "
    "call_rho double, mbo array<double>, total_depth double, snap_idx bigint, snap_block bigint"
)

# Parquet receives an IN list longer than this only as its min..max range.
_IN_PUSHDOWN_LIMIT = 10


def snapshot_predicate(snaps: list[int]) -> Column:
    """A filter keeping the listed snapshots that the Parquet scan can use.

    Spark hands Parquet a long IN list only as one min..max range, which for
    frames spread over the whole session skips nothing.  A balanced OR of
    equalities is pushed as it is, so row-group statistics skip every row
    group that holds none of the snapshots.
    """
    if not snaps:
        return F.lit(False)
    if len(snaps) <= _IN_PUSHDOWN_LIMIT:
        return F.col("snap_idx").isin(snaps)
    terms = [F.col("snap_idx") == s for s in sorted(set(snaps))]
    while len(terms) > 1:
        terms = [terms[i] | terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def snapshots_per_block(book_rows: int, n_snapshots: int, rows_per_file: int, min_blocks: int) -> int:
    """How many consecutive snapshots one stored block (one folder, one file) holds.

    Blocks aim at ``rows_per_file`` rows, and there are at least
    ``min_blocks`` of them (when there are that many snapshots) so that the
    write keeps every core busy.
    """
    if n_snapshots <= 0:
        return 1
    by_rows = rows_per_file * n_snapshots // max(book_rows, 1)
    by_cores = -(-n_snapshots // max(min_blocks, 1))
    return max(1, min(by_rows, by_cores))


def ingest_book(
    spark: SparkSession, lines: DataFrame, root: str, rows_per_file: int = BOOK_ROWS_PER_FILE
) -> "BookStore":
    """Writes the book tables for ``lines`` under ``root`` and opens them.

    Each table comes from its own pass over the lines: the quarantine and the
    snapshot axis read only the columns the reading rules need, the per-file
    counts only the file names (with the written quarantine), and one full
    pass numbers, parses and writes the book.  That pass moves each line once,
    to its folder: row and snapshot numbers come from small tables.
    Nothing is cached, so no executor holds a copy of the input.

    The book is stored in folders ``snap_block=b``, each holding the
    consecutive snapshots ``b * k`` to ``b * k + k - 1`` sorted by snapshot
    and row (one file, or several when one snapshot is very large).  ``k`` is chosen from the row and snapshot counts so a
    block holds about ``rows_per_file`` rows; it is kept in the ``layout``
    table.  A read of a few snapshots then skips every other folder before
    opening a file, and row-group statistics narrow it further.
    """
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    checks = ingest.line_checks(lines)
    ingest.rejected(checks).write.mode("overwrite").parquet(f"{root}/quarantine")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    counts = ingest.file_line_counts(lines.select("file_name"), quarantine)
    counts.write.mode("overwrite").parquet(f"{root}/files")
    # The per-instant counts are written first: ranking reads them twice, and
    # recomputing them would parse every timestamp again.
    readable = checks.where(F.col("reason").isNull()).select("ts")
    axes.instant_counts(readable).write.mode("overwrite").parquet(f"{root}/instants")
    instants = spark.read.parquet(f"{root}/instants")
    axes.rank_instants(instants, session_tz).write.mode("overwrite").parquet(f"{root}/snapshots")
    snap_ids = spark.read.parquet(f"{root}/snapshots").select("ts", "snap_idx")
    book_rows = spark.read.parquet(f"{root}/files").agg(F.sum("accepted")).first()[0] or 0
    n_snapshots = snap_ids.count()
    per_block = snapshots_per_block(
        book_rows, n_snapshots, rows_per_file, spark.sparkContext.defaultParallelism
    )
    spark.createDataFrame([(per_block,)], "snapshots_per_block bigint").write.mode("overwrite").parquet(
        f"{root}/layout"
    )
    ingest.line_runs(lines).write.mode("overwrite").parquet(f"{root}/runs")
    runs = spark.read.parquet(f"{root}/runs")
    unique = runs.where(F.col("n_lines") != F.col("last_line") - F.col("first_line") + 1).isEmpty()
    numbered = (
        ingest.number_by_runs(ingest.readable_lines(lines), runs) if unique
        else ingest.readable_lines(ingest.with_row_id(lines))
    )
    # Rebalancing by block lets adaptive execution split a block that one
    # very large snapshot makes heavy into several files, and join small ones.
    # Lines are typed after it, so that a few large input files keep every core busy.
    placed = (
        numbered.join(F.broadcast(snap_ids) if n_snapshots <= SENT_SNAPSHOTS else snap_ids, "ts")
        .withColumn("snap_block", F.floor(F.col("snap_idx") / per_block))
        .hint("rebalance", "snap_block")
    )
    (
        ingest.typed_lines(placed, "row_id", "file_name", "line_no", "ts", "snap_idx", "snap_block")
        .select(*BOOK_COLUMNS, "snap_idx", "snap_block")
        .sortWithinPartitions("snap_block", "snap_idx", "row_id")
        .write.mode("overwrite")
        .partitionBy("snap_block")
        .parquet(f"{root}/book")
    )
    store = BookStore(spark, root)
    axes.strike_axis(store.book()).write.mode("overwrite").parquet(f"{root}/strikes")
    return store


def ingest_csv_book(spark: SparkSession, table: DataFrame, root: str) -> "BookStore":
    """Writes the book tables for CSV files stored as text lines (file_name, line_no, text).

    Two more tables come with them: ``headers``, with the needed names that each
    file lacks (``missing``; such files are skipped), and ``lines``, the data
    lines by name, so that the text is taken apart only once.
    """
    texts = csv_texts(table)
    csv_headers(texts).write.mode("overwrite").parquet(f"{root}/headers")
    csv_lines(texts, spark.read.parquet(f"{root}/headers")).write.mode("overwrite").parquet(f"{root}/lines")
    return ingest_book(spark, spark.read.parquet(f"{root}/lines"), root)


@dataclass
class BookStore:
    """Handles to the tables written by :func:`ingest_book`."""

    spark: SparkSession
    root: str
    _n_snapshots: int | None = field(default=None, repr=False)
    _per_block: int | None = field(default=None, repr=False)

    def table(self, name: str) -> DataFrame:
        if name == "book":
            return self.spark.read.schema(BOOK_SCHEMA).parquet(f"{self.root}/book")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def snapshots_per_block(self) -> int:
        """Snapshots per stored block, read from the one-row layout table."""
        if self._per_block is None:
            self._per_block = self.table("layout").first()["snapshots_per_block"]
        return self._per_block

    def book(self, snaps: list[int] | None = None) -> DataFrame:
        """The book rows with ``snap_idx``; ``snaps`` keeps only those snapshots.

        The snapshot list becomes literal filters: one on the block folders,
        which prunes them before any file is opened, and one on ``snap_idx``
        that the Parquet scan uses to skip row groups.
        """
        df = self.table("book")
        if snaps is not None:
            if snaps:
                per_block = self.snapshots_per_block()
                blocks = sorted({s // per_block for s in snaps})
                df = df.where(F.col("snap_block").isin(blocks))
            df = df.where(snapshot_predicate(snaps))
        return df.drop("snap_block")

    def book_upto(self, snap_idx: int) -> DataFrame:
        """The book rows of snapshots 0 to ``snap_idx``, pruned by block folder."""
        df = self.table("book")
        if snap_idx >= 0:
            df = df.where(F.col("snap_block") <= snap_idx // self.snapshots_per_block())
        return df.where(F.col("snap_idx") <= snap_idx).drop("snap_block")

    def quarantine(self) -> DataFrame:
        return self.table("quarantine")

    def snapshots(self) -> DataFrame:
        return self.table("snapshots")

    def strikes(self) -> DataFrame:
        return self.table("strikes")

    def files(self) -> DataFrame:
        return self.table("files")

    def n_snapshots(self) -> int:
        """The number of snapshots, read from the axis's parquet metadata."""
        if self._n_snapshots is None:
            self._n_snapshots = self.snapshots().count()
        return self._n_snapshots
