"""The live feed as streams: messages, closed snapshots and late messages.

A feed record may be delivered more than once under one ``msg_id``; the copy
with the lowest ``seq`` (receipt order) is the message.  A message is late
when it was received more than ``delay`` after its snapshot instant; late
messages count in no snapshot result and are listed on their own.  A snapshot
is closed once a record received ``delay`` after its instant has been seen.

Both streams are ``foreachBatch`` writers.  Each micro-batch writes folders of
its own, so a batch replayed after a stop gives the same tables:

* The message ingest writes every record as it arrives.  The copies of a message
  are resolved when the table is read, over all batches, so the result depends
  neither on trigger sizes nor on how late a copy comes.
* The snapshot stream compares instants with the newest receipt time, to the
  microsecond, and writes each snapshot's results in the batch that closes it.
  It keeps all records in folders by time.  When a file lands after newer ones,
  the snapshots it adds to are computed again from those folders, and readers
  take the newest version of each snapshot.  So files may land in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickdepth.functions import aggregates as agg
from tickdepth.functions.columns import imbalance, imbalance_ratio, venue_date
from tickdepth.operators.ordering import dense_index, running_sum
from tickdepth.operators.walls import standing_walls
from tickdepth.schema import ASK, BID, PROFILE_GREEKS
from tickdepth.session import folder_names

DEFAULT_DELAY_SECONDS = 60

MESSAGE_COLUMNS = (
    "msg_id", "seq", "ts", "recv_ts", "lag_us", "side", "future_strike", "pull_stack",
    "es_price", "spx_strike", "spx_price", "call_delta", "put_delta", "call_gamma",
    "call_vega", "call_theta", "call_vanna", "call_vomma", "mbo", "total_depth",
)
# What the snapshot results need of a message.
SNAPSHOT_COLUMNS = (
    "msg_id", "seq", "ts", "recv_ts", "lag_us", "side", "future_strike", "pull_stack", "es_price", "total_depth",
)
LATE_COLUMNS = ("msg_id", "seq", "ts", "recv_ts", "lag_us")
FLOW_COLUMNS = (
    "ts", "net_pull_stack", "mean_pull_stack", "total_ask_depth", "total_bid_depth",
    "es_price", "imbalance_ratio", "n_rows",
)
STANDING_COLUMNS = ("side", "future_strike", "level", "since_ts", "stood_ts", "size")
CELL_COLUMNS = (
    "ts", "future_strike", "bid_depth", "ask_depth", "imbalance", "avg_pull_stack", "n_rows",
)

# Schemas the written tables are read back with, so that a table holding no
# rows yet still reads as an empty table.
MESSAGE_SCHEMA = (
    "msg_id bigint, seq bigint, ts timestamp, recv_ts timestamp, lag_us bigint, side string, "
    "future_strike double, pull_stack double, es_price double, spx_strike double, spx_price double, "
    "call_delta double, put_delta double, call_gamma double, call_vega double, call_theta double, "
    "call_vanna double, call_vomma double, mbo array<double>, total_depth double, batch bigint"
)
SNAPSHOT_RECORD_SCHEMA = (
    "msg_id bigint, seq bigint, ts timestamp, recv_ts timestamp, lag_us bigint, side string, future_strike double, "
    "pull_stack double, es_price double, mbo array<double>, total_depth double, slice bigint, batch bigint"
)
LATE_SCHEMA = "msg_id bigint, seq bigint, ts timestamp, recv_ts timestamp, lag_us bigint, batch bigint"
FLOW_SCHEMA = (
    "ts timestamp, net_pull_stack double, mean_pull_stack double, total_ask_depth double, "
    "total_bid_depth double, es_price double, imbalance_ratio double, n_rows bigint, batch bigint"
)
CELL_SCHEMA = (
    "ts timestamp, future_strike double, bid_depth double, ask_depth double, imbalance double, "
    "avg_pull_stack double, n_rows bigint, batch bigint"
)

SHOWN_SCHEMA = "ts timestamp, side string, future_strike double, mbo array<double>, batch bigint"
STANDING_SCHEMA = (
    "session_date date, side string, future_strike double, level int, since_ts timestamp, stood_ts timestamp, "
    "size double, batch bigint"
)

# Seconds of snapshot time that share a folder of the snapshot stream's records.
SLICE_SECONDS = 1800


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


# The live-feed record, as the recorder lands it; Parquet binds it by name.
FEED_RECORD_SCHEMA = (
    "seq bigint, msg_id bigint, recv_ts timestamp, ts timestamp, side string, future_strike double, "
    "pull_stack double, es_price double, spx_strike double, spx_price double, "
    "greeks struct<call_delta: double, put_delta: double, call_gamma: double, call_theta: double, "
    "call_vega: double, call_vanna: double, call_vomma: double>, mbo array<double>"
)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: str = FEED_RECORD_SCHEMA) -> DataFrame:
    """The feed records at ``path`` (a folder or a glob) as a stream.

    The schema is declared rather than inferred, so a stream can start on a
    folder where no file has landed yet.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def normalize_feed(records: DataFrame) -> DataFrame:
    """Typed message columns for every record (copies still included)."""
    clean_mbo = F.transform("mbo", lambda x: F.when(F.isnan(x) | x.isNull(), F.lit(0.0)).otherwise(x))
    return records.select(
        "msg_id",
        "seq",
        "ts",
        "recv_ts",
        (F.unix_micros("recv_ts") - F.unix_micros("ts")).alias("lag_us"),
        "side",
        "future_strike",
        F.when(~F.isnan("pull_stack"), F.col("pull_stack")).alias("pull_stack"),
        "es_price",
        "spx_strike",
        "spx_price",
        *[F.col("greeks")[g].alias(g) for g in PROFILE_GREEKS],
        clean_mbo.alias("mbo"),
    ).withColumn("total_depth", F.aggregate("mbo", F.lit(0.0), lambda acc, x: acc + x))


def first_copies(messages: DataFrame) -> DataFrame:
    """The lowest-``seq`` copy of each msg_id (a batch operation).

    Few messages are delivered twice.  A count over two numeric columns finds
    them, and only their copies are compared.
    """
    repeated = (
        messages.groupBy("msg_id")
        .agg(F.min("seq").alias("__first"), F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .drop("__n")
    )
    return (
        messages.join(repeated, "msg_id", "left")
        .where(F.col("__first").isNull() | (F.col("seq") == F.col("__first")))
        .select(*messages.columns)
    )


class FeedIngest:
    """``foreachBatch`` writer of the received records, normalised, a partition per micro-batch."""

    def __init__(self, messages_path: str):
        self.messages_path = messages_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (
            normalize_feed(batch)
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.messages_path)
        )


def flow_per_instant(messages: DataFrame) -> DataFrame:
    """Per snapshot: flow and depth totals over its messages."""
    return messages.groupBy("ts").agg(
        agg.net_flow(),
        agg.mean_flow(),
        agg.total_ask_depth(),
        agg.total_bid_depth(),
        agg.first_price("es_price", order="seq"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("imbalance_ratio", imbalance_ratio(F.col("total_bid_depth"), F.col("total_ask_depth"))).select(*FLOW_COLUMNS)


def cells_per_instant(messages: DataFrame) -> DataFrame:
    """Per snapshot and price level: last-message depths, imbalance and mean flow."""
    return messages.groupBy("ts", "future_strike").agg(
        agg.bid_depth(order="seq"),
        agg.ask_depth(order="seq"),
        agg.cell_mean_flow(),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("imbalance", imbalance(F.col("bid_depth"), F.col("ask_depth"))).select(*CELL_COLUMNS)


class ClosedSnapshots:
    """``foreachBatch`` writer of each snapshot's results when it closes.

    Under ``root`` it keeps these tables:

    * ``records`` - all records, in folders ``slice=s/batch=b`` of ``SLICE_SECONDS`` of snapshot time;
    * ``clock``   - per batch, the newest receipt time so far;
    * ``flow`` and ``cells`` - per batch, the results of the snapshots that it closed, or that
      had closed before and got another on-time message;
    * ``late``    - per batch, all late messages of the snapshots that it brought records of.  A
      row without message says that a snapshot has none any more, as an earlier copy has come.

    A batch reads only the folders of the snapshots that it closes or has records
    of.  Copies of a message carry the same instant.
    """

    #: Columns of the records that :meth:`results` needs.
    columns = SNAPSHOT_COLUMNS

    def __init__(self, root: str, delay_seconds: float = DEFAULT_DELAY_SECONDS):
        self.root = root
        self.delay = _micros(delay_seconds)

    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def _records(self, spark: SparkSession, slices: list[int]) -> DataFrame:
        base = f"{self.root}/records"
        reader = spark.read.schema(SNAPSHOT_RECORD_SCHEMA).option("basePath", base)
        return reader.parquet(*[f"{base}/slice={number}" for number in slices])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        width = SLICE_SECONDS * 1_000_000
        last = read_table(spark, self._path("clock", batch_id - 1), "newest bigint", ["newest"]).first()
        before = last["newest"] if last else None

        time_slice = F.floor(F.unix_micros("ts") / F.lit(width))
        (
            normalize_feed(batch)
            .select(*self.columns, time_slice.alias("slice"), F.lit(batch_id).alias("batch"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slice", "batch")
            .parquet(f"{self.root}/records")
        )
        own = batch.agg(F.max(F.unix_micros("recv_ts")).alias("newest"), F.collect_set(time_slice).alias("slices")).first()
        newest = max((time for time in (before, own["newest"]) if time is not None), default=None)
        slices = set(own["slices"])
        if before is not None:
            stored = (int(name[6:]) for name in folder_names(spark, f"{self.root}/records") if name.startswith("slice="))
            slices |= {s for s in stored if s * width + self.delay <= newest and (s + 1) * width + self.delay > before}
        if slices:
            known = self._records(spark, sorted(slices)).persist()
            self._write_results(known, batch_id, before, newest)
            known.unpersist()
        spark.createDataFrame([(newest,)], "newest bigint").write.mode("overwrite").parquet(self._path("clock", batch_id))

    def _write_results(self, known: DataFrame, batch_id: int, before: int | None, newest: int) -> None:
        closes_at = F.unix_micros("ts") + self.delay
        is_late, is_new = F.col("lag_us") > self.delay, F.col("batch") == batch_id
        instants = known.groupBy("ts").agg(
            F.bool_or(is_new & ~is_late).alias("__joined"),
            F.bool_or(is_new).alias("__touched"),
            F.bool_or(is_late).alias("__has_late"),
        )
        messages = first_copies(known)

        closed_now = F.lit(True) if before is None else (closes_at > before) | F.col("__joined")
        due = instants.where((closes_at <= newest) & closed_now).select("ts")
        on_time = messages.where(~is_late).join(due, "ts", "left_semi")
        for table, results in self.results(on_time).items():
            results.write.mode("overwrite").parquet(self._path(table, batch_id))

        with_late = instants.where("__touched and __has_late").select("ts")
        late = messages.where(is_late).select(*LATE_COLUMNS)
        columns = [F.col(name) for name in LATE_COLUMNS]
        with_late.join(late, "ts", "left").select(*columns).write.mode("overwrite").parquet(self._path("late", batch_id))

    def results(self, on_time: DataFrame) -> dict[str, DataFrame]:
        """The result tables, from the on-time messages of snapshots that are due."""
        return {"flow": flow_per_instant(on_time), "cells": cells_per_instant(on_time)}


class StandingWalls(ClosedSnapshots):
    """``foreachBatch`` writer of large deep orders once they have stood for some time.

    Besides the tables that find the closed snapshots, it keeps under ``root``:

    * ``shown``    - per batch, the sizes that its closed snapshots show for each side and price level;
    * ``standing`` - per batch, all standing orders of the trading dates that it closed snapshots
      of.  Readers take the newest batch of each date, so an order is there once.
    """

    columns = (*SNAPSHOT_COLUMNS, "mbo")

    def __init__(self, root: str, delay_seconds: float = DEFAULT_DELAY_SECONDS, min_size: float = 100.0,
                 min_level: int = 8, stand_seconds: float = 60.0):
        super().__init__(root, delay_seconds)
        self.rule = (min_size, min_level, stand_seconds)

    def results(self, on_time: DataFrame) -> dict[str, DataFrame]:
        exact = on_time.where(F.col("side").isin(ASK, BID))
        return {"shown": exact.groupBy("ts", "side", "future_strike").agg(F.max_by("mbo", "seq").alias("mbo"))}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        session_tz = spark.conf.get("spark.sql.session.timeZone")
        own = read_table(spark, self._path("shown", batch_id), SHOWN_SCHEMA, ["ts"])
        times = own.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        dates = own.select(venue_date(F.col("ts"), session_tz).alias("session_date")).distinct()
        day = F.make_dt_interval(days=F.lit(1))
        shown = (
            newest_versions(spark, f"{self.root}/shown", SHOWN_SCHEMA, ["ts", "side", "future_strike", "mbo"])
            .where(F.col("ts").between(times.select(F.col("first") - day).scalar(), times.select(F.col("last") + day).scalar()))
            .withColumn("session_date", venue_date(F.col("ts"), session_tz))
            .join(dates, "session_date", "left_semi")
        )
        # A date without standing orders keeps one empty row, which replaces what an earlier batch found.
        found = dates.join(standing_walls(shown, session_tz, *self.rule), "session_date", "left")
        found.write.mode("overwrite").parquet(self._path("standing", batch_id))


def _run(records: DataFrame, writer, checkpoint: str) -> None:
    """Runs ``writer`` over all data available now, resumably."""
    (
        records.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def run_ingest(records: DataFrame, messages_path: str, checkpoint: str) -> None:
    """Runs the message ingest over all data available now, resumably."""
    _run(records, FeedIngest(messages_path), checkpoint)


def run_snapshots(records: DataFrame, root: str, checkpoint: str, delay_seconds: float = DEFAULT_DELAY_SECONDS) -> None:
    """Writes the results of all snapshots closed by the data available now, resumably."""
    _run(records, ClosedSnapshots(root, delay_seconds), checkpoint)


def run_standing_walls(records: DataFrame, root: str, checkpoint: str, *parameters: float) -> None:
    """Writes the standing orders that the data available now shows, resumably; takes the parameters of :class:`StandingWalls`."""
    _run(records, StandingWalls(root, *parameters), checkpoint)


def cum_flow(closed: DataFrame, bucket_micros: int = 1_000_000) -> DataFrame:
    """Closed snapshots numbered in time order with the running net flow."""
    sliced = closed.select("ts", "net_pull_stack").withColumn(
        "__slice", F.floor(F.unix_micros("ts") / F.lit(bucket_micros))
    )
    ranked = dense_index(sliced, ["ts"], ["__slice"], "snap_idx")
    return running_sum(ranked, "ts", ["__slice"], "net_pull_stack", "cum_flow").select(
        F.col("snap_idx").cast("bigint").alias("snap_idx"), "ts", "net_pull_stack", "cum_flow"
    )


def read_table(spark: SparkSession, path: str, schema: str, columns) -> DataFrame:
    """A table written by these streams; empty when nothing has been written yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], schema)
    return df.select(*columns)


def messages_table(spark: SparkSession, path: str) -> DataFrame:
    """The messages written so far, each as its lowest-``seq`` copy."""
    return first_copies(read_table(spark, path, MESSAGE_SCHEMA, MESSAGE_COLUMNS))


def newest_versions(spark: SparkSession, path: str, schema: str, columns, key: str = "ts") -> DataFrame:
    """The rows that the newest batch wrote for each value of ``key``.

    Few of them are written twice, so only their numbers are compared.
    """
    rows = read_table(spark, path, schema, dict.fromkeys((*columns, key, "batch")))
    rewritten = (
        rows.groupBy(key)
        .agg(F.min("batch").alias("__oldest"), F.max("batch").alias("__newest"))
        .where("__newest > __oldest")
        .drop("__oldest")
    )
    return rows.join(rewritten, key, "left").where("__newest is null or batch = __newest").select(*columns)


def flow_table(spark: SparkSession, path: str) -> DataFrame:
    """Flow and depth totals of the closed snapshots, one row each."""
    return newest_versions(spark, path, FLOW_SCHEMA, FLOW_COLUMNS)


def cells_table(spark: SparkSession, path: str) -> DataFrame:
    """Depths and mean flow of the closed snapshots, one row per price level."""
    return newest_versions(spark, path, CELL_SCHEMA, CELL_COLUMNS)


def late_table(spark: SparkSession, path: str) -> DataFrame:
    """The late messages that the snapshot stream has written, one row each."""
    return newest_versions(spark, path, LATE_SCHEMA, LATE_COLUMNS).where("msg_id is not null")


def standing_table(spark: SparkSession, path: str) -> DataFrame:
    """The standing orders found so far, one row each."""
    return newest_versions(spark, path, STANDING_SCHEMA, STANDING_COLUMNS, "session_date").where("since_ts is not null")


def lag_profile(messages: DataFrame, delay_seconds: float = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Feed health per receipt hour: messages, late ones, skewed clocks and lag."""
    # Whole UTC hours, the same whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_micros("recv_ts") / F.lit(3_600_000_000)) * 3600)
    return messages.groupBy(hour.alias("recv_hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("lag_us") > _micros(delay_seconds), F.lit(1))).alias("n_late"),
        F.count(F.when(F.col("lag_us") < 0, F.lit(1))).alias("n_negative_lag"),
        F.avg("lag_us").alias("mean_lag_us"),
        F.max("lag_us").alias("max_lag_us"),
    )


def feed_gaps(messages: DataFrame, session_tz: str, min_gap_seconds: float = 30.0,
              tz: str = "America/New_York") -> DataFrame:
    """Stalls of the feed: receipt gaps longer than ``min_gap_seconds`` within a session.

    Receipt times are cut into slices no wider than the threshold, so two
    receipts in one slice are never further apart than it: every gap that
    counts lies between the last receipt of one non-empty slice and the first
    of the next.  Only the per-slice first and last receipt (combined
    map-side) reach the window, which runs per session over its slices.
    """
    width = max(1, _micros(min_gap_seconds))
    local = F.convert_timezone(F.lit(session_tz), F.lit(tz), F.col("recv_ts").cast("timestamp_ntz"))
    slices = messages.groupBy(
        F.to_date(local).alias("session_date"),
        F.floor(F.unix_micros("recv_ts") / F.lit(width)).alias("__slice"),
    ).agg(F.min("recv_ts").alias("__first"), F.max("recv_ts").alias("__last"))
    following = Window.partitionBy("session_date").orderBy("__slice")
    gaps = slices.select(
        "session_date",
        F.col("__last").alias("gap_start"),
        F.lead("__first").over(following).alias("gap_end"),
    )
    span = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.where(span > _micros(min_gap_seconds)).select(
        "session_date", "gap_start", "gap_end", (span / F.lit(1_000_000.0)).alias("gap_seconds")
    )
