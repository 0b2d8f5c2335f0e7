"""Jobs over a source folder holding ``book_lines``, ``capture_files`` and ``book_feed``.

Every job takes ``(spark, source_dir, **parameters)`` and returns a DataFrame.
The capture lines are ingested once per source folder, and again when they
change (see :mod:`tickdepth.sources.book_store`); all book results then read the
stored tables.  The frame axis and the six main results are written beside the
book at their first use, and slices and signals read them.  Jobs over sampled frames pass the frames' snapshot numbers to the
book scan, so only those snapshots' files and row groups are read.
"""

from __future__ import annotations

import functools
import inspect
import threading
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdepth.functions import aggregates as agg
from tickdepth.operators import (
    axes, book, curves, depth, flow, forecast, merge, outcomes, quality, runs, shifts, signals, summary, together, walls,
)
from tickdepth.operators import greeks as greek_operators
from tickdepth.schema import ASK, BID, BOOK_COLUMNS
from tickdepth.session import input_state, is_folder, lasting_dir, written_once
from tickdepth.sources.book_store import BookStore, ingest_book, ingest_csv_book
from tickdepth.sources.capture import read_capture_files, read_capture_lines
from tickdepth.streaming import feed

TARGET = axes.DEFAULT_TARGET

_stores: dict[tuple, BookStore] = {}
# One lock per stored table, so that unrelated sources never wait for each other.
_locks: defaultdict[object, threading.Lock] = defaultdict(threading.Lock)


def source_table(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def _stored_book(spark: SparkSession, path: str, ingest: Callable[[str], object]) -> BookStore:
    """The book that ``ingest(folder)`` writes for the input at ``path``, once for each state of it."""
    key = (path, input_state(spark, path), _session_tz(spark))
    with _locks[key]:
        session_key = (spark.sparkContext.applicationId, *key)
        if session_key not in _stores:
            _stores[session_key] = BookStore(spark, written_once(spark, "book", key, ingest))
        return _stores[session_key]


def book_store(spark: SparkSession, source_dir: str) -> BookStore:
    """The ingested book of ``source_dir``, written again only when its lines change."""
    path = source_table(source_dir, "book_lines")
    return _stored_book(spark, path, lambda root: ingest_book(spark, read_capture_lines(spark, path), root))


def _kept(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job whose result is written beside the book at its first use, and read from then on."""

    @functools.wraps(job)
    def read(spark: SparkSession, source_dir: str, *args, **parameters) -> DataFrame:
        chosen = inspect.signature(job).bind(spark, source_dir, *args, **parameters)
        chosen.apply_defaults()
        name = "-".join([job.__name__, *(str(value) for value in list(chosen.arguments.values())[2:])])
        key = (book_store(spark, source_dir).root, name)
        with _locks[key]:
            path = written_once(
                spark, job.__name__, key, lambda folder: job(*chosen.args, **chosen.kwargs).write.parquet(folder)
            )
        return spark.read.parquet(path)

    return read


def _frames(store: BookStore, target: int | None, only: Sequence[int] | None = None):
    """(frames, book) for the chosen frames: the frame axis and the pruned book scan."""
    frames = axes.frame_axis(store.snapshots(), target)
    if only is not None:
        frames = frames.where(F.col("frame").isin(list(only)) if only else F.lit(False))
    snaps = axes.frame_snapshots(store.n_snapshots(), target, only)
    return frames, store.book(snaps)


def _frame_count(store: BookStore, target: int | None) -> int:
    n = store.n_snapshots()
    step = axes.frame_step(n, target)
    return (n + step - 1) // step if n else 0


# Ingest and axes ---------------------------------------------------------------


def book_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed, ordered book table."""
    return book_store(spark, source_dir).book().select(*BOOK_COLUMNS)


def book_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected capture lines with the reason."""
    return book_store(spark, source_dir).quarantine()


def snapshot_axis(spark: SparkSession, source_dir: str) -> DataFrame:
    return book_store(spark, source_dir).snapshots()


def strike_axis(spark: SparkSession, source_dir: str) -> DataFrame:
    return book_store(spark, source_dir).strikes()


@_kept
def frame_axis(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    return axes.frame_axis(book_store(spark, source_dir).snapshots(), target)


@_kept
def book_of_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capture lines, capture CSV files and the live feed merged into one book, each snapshot from the first that has it."""
    messages = feed_ingest_stream(spark, source_dir)
    return merge.book_of_record({
        "book_lines": book_ingest(spark, source_dir).withColumnRenamed("row_id", "source_id"),
        "capture_csv": capture_csv_ingest(spark, source_dir).withColumnRenamed("row_id", "source_id"),
        "book_feed": messages.withColumnsRenamed({"seq": "source_id", "es_price": "current_es_price"}),
    })


def capture_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed, ordered book of the capture CSV files in ``capture_csv``."""
    path = source_table(source_dir, "capture_csv")
    store = _stored_book(spark, path, lambda root: ingest_csv_book(spark, spark.read.parquet(path), root))
    return store.book().select(*BOOK_COLUMNS)


# Data quality -------------------------------------------------------------------


def capture_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.capture_header_check(read_capture_files(spark, source_table(source_dir, "capture_files")))


def capture_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    files = read_capture_files(spark, source_table(source_dir, "capture_files"))
    return quality.capture_line_counts(files, book_store(spark, source_dir).files())


def book_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.book_key_duplicates(book_store(spark, source_dir).book())


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_lines(read_capture_lines(spark, source_table(source_dir, "book_lines")))


def book_value_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted lines that break the documented schema, counted per capture file and rule."""
    return quality.value_check(read_capture_lines(spark, source_table(source_dir, "book_lines")))


# Book depth ---------------------------------------------------------------------


@_kept
def book_frames(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target)
    return book.book_frames(rows, frames, store.strikes())


def book_frames_all(spark: SparkSession, source_dir: str) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, None)
    return book.book_frames(rows, frames, store.strikes())


def book_at_frame(spark: SparkSession, source_dir: str, frame: int = 0, target: int | None = TARGET) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target, [frame])
    return book.book_frames(rows, frames, store.strikes())


def book_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return book.book_cells(book_store(spark, source_dir).book())


def cell_classes(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    return book.cell_classes(book_frames(spark, source_dir, target))


def frame_vectors(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target)
    return book.frame_vectors(rows, frames, store.strikes())


def imbalance_flips(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    return book.imbalance_flips(book_frames(spark, source_dir, target))


def heavy_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each price level stays bid-heavy or ask-heavy without a break."""
    return runs.heavy_runs(book_cells(spark, source_dir), _session_tz(spark))


@_kept
def level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What rested at each price level from when until when; ``runs.depth_at`` looks instants up in it."""
    return runs.level_history(book_cells(spark, source_dir), snapshot_axis(spark, source_dir), _session_tz(spark))


def levels_pulled_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of price levels that lose liquidity in the same snapshots, and how much oftener than by chance."""
    return together.levels_pulled_together(book_cells(spark, source_dir))


# Flow ---------------------------------------------------------------------------


@_kept
def flow_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.flow_series(book_store(spark, source_dir).book())


def level_flow_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.level_flow_profile(book_store(spark, source_dir).book())


def price_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow.price_series(book_store(spark, source_dir).book())


def flow_bursts(spark: SparkSession, source_dir: str, window: int = 20, k: float = 3) -> DataFrame:
    """Each snapshot's net flow against the ``window`` snapshots before it."""
    return flow.flow_bursts(book_store(spark, source_dir).book(), window, k)


def flow_shifts(spark: SparkSession, source_dir: str, drift: float = 0.5, limit: float = 4.0) -> DataFrame:
    """Where net flow moves to a lastingly higher or lower level within a trading date."""
    return shifts.flow_shifts(flow_series(spark, source_dir), _session_tz(spark), drift, limit)


def signal_outcomes(spark: SparkSession, source_dir: str, horizons: Sequence[int] = (10, 60, 300)) -> DataFrame:
    """How the futures price moved within ``horizons`` seconds of bid-heavy or stacking books and their opposites."""
    return outcomes.signal_outcomes(
        flow_series(spark, source_dir), horizons, _session_tz(spark)
    )


def move_forecast(spark: SparkSession, source_dir: str, horizon: int = 60) -> DataFrame:
    """The chance that the futures price rises within ``horizon`` seconds; ``forecast.forecast_report`` rates it."""
    return forecast.move_forecast(flow_series(spark, source_dir), _session_tz(spark), horizon)


def flow_at_frame(spark: SparkSession, source_dir: str, frame: int = 0, target: int | None = TARGET) -> DataFrame:
    """The flow series at one frame's snapshot.

    The frame's own readings come from its one snapshot; its cumulative flow
    is the flow of every snapshot up to it, summed from two columns of only
    the folders before it.
    """
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target, [frame])
    snaps = axes.frame_snapshots(store.n_snapshots(), target, [frame])
    upto = store.book_upto(snaps[0] if snaps else -1).select(agg.net_flow()).scalar()
    series = flow.flow_per_snapshot(rows).withColumn("cum_flow", upto)
    return flow.flow_at_frame(series, frames)


# Greeks -------------------------------------------------------------------------


@_kept
def greeks_profile(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target)
    return greek_operators.greeks_profile(rows, frames)


def greeks_at_frame(spark: SparkSession, source_dir: str, frame: int = 0, target: int | None = TARGET) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target, [frame])
    return greek_operators.greeks_profile(rows, frames)


def greeks_all_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return greek_operators.greeks_by_snapshot(book_store(spark, source_dir).book())


@_kept
def greek_surface(
    spark: SparkSession, source_dir: str, target: int | None = TARGET, n_frames: int = greek_operators.SURFACE_FRAMES
) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target, range(min(n_frames, _frame_count(store, target))))
    return greek_operators.greek_surface(greek_operators.greeks_profile(rows, frames), n_frames)


def greek_surface_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return greek_operators.greek_surface_all(greeks_all_snapshots(spark, source_dir))


def surface_matrix(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    return greek_operators.surface_matrix(greek_surface(spark, source_dir, target))


def greek_series(
    spark: SparkSession, source_dir: str, greeks: Sequence[str] = ("call_delta", "put_delta"),
    target: int | None = TARGET,
) -> DataFrame:
    return greek_operators.greek_series(greeks_profile(spark, source_dir, target), greeks)


def greeks_vectors(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    return greek_operators.greeks_vectors(greeks_profile(spark, source_dir, target))


def atm_strike(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    return greek_operators.atm_strike(greeks_profile(spark, source_dir, target))


def gamma_peaks(spark: SparkSession, source_dir: str, k: int = 1, target: int | None = TARGET) -> DataFrame:
    return greek_operators.gamma_peaks(greeks_profile(spark, source_dir, target), k)


def vanna_by_zone(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    profile = greeks_profile(spark, source_dir, target)
    return greek_operators.vanna_by_zone(profile, greek_operators.atm_strike(profile))


def gamma_crossings(spark: SparkSession, source_dir: str, horizon: float = 60.0) -> DataFrame:
    """When the index crosses its highest-gamma strike, and whether its move then speeds up."""
    return outcomes.gamma_crossings(
        price_series(spark, source_dir), greeks_all_snapshots(spark, source_dir), _session_tz(spark), horizon
    )


def greek_curve_fit(spark: SparkSession, source_dir: str, degree: int = 3, k: float = 2.0) -> DataFrame:
    """Greeks that stray from the smooth curve of their snapshot."""
    return curves.greek_curve_fit(greeks_all_snapshots(spark, source_dir), degree, k)


# Depth ladder -------------------------------------------------------------------


def size_quantiles(spark: SparkSession, source_dir: str, shares: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Usual and unusual order sizes per trading date, side and depth level."""
    return depth.size_quantiles(book_store(spark, source_dir).book(), _session_tz(spark), shares)


def wall_pull_cross(
    spark: SparkSession, source_dir: str, min_size: float = 100.0, min_level: int = 8, window: float = 300.0
) -> DataFrame:
    """For each crossing of a level that held a wall within ``window`` seconds, whether the wall was pulled before."""
    store = book_store(spark, source_dir)
    crossings = walls.price_crossings(flow_series(spark, source_dir), store.strikes(), _session_tz(spark))
    return walls.wall_pull_cross(crossings, walls.walls(store.book(), min_size, min_level), window)


def depth_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return depth.depth_levels(book_store(spark, source_dir).book())


def level_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return depth.level_totals(book_store(spark, source_dir).book())


@_kept
def depth_heatmaps(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target)
    return depth.depth_heatmaps(rows, frames)


def heatmaps_at_frame(spark: SparkSession, source_dir: str, frame: int = 0, target: int | None = TARGET) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target, [frame])
    return depth.depth_heatmaps(rows, frames)


def depth_heatmaps_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return depth.depth_heatmaps_all(book_store(spark, source_dir).book())


def depth_matrix(spark: SparkSession, source_dir: str, snap_idx: int = 0, side: str = ASK) -> DataFrame:
    store = book_store(spark, source_dir)
    return depth.depth_matrix(store.book([snap_idx]), snap_idx, side)


def snapshot_side_rows(spark: SparkSession, source_dir: str, snap_idx: int = 0, side: str = ASK) -> DataFrame:
    store = book_store(spark, source_dir)
    return depth.snapshot_side_rows(store.book([snap_idx]), snap_idx, side)


def deep_orders(
    spark: SparkSession, source_dir: str, min_size: float = 100.0, min_level: int = 8,
    target: int | None = TARGET,
) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target)
    return depth.deep_orders(rows, frames, min_size, min_level)


def pulled_orders(
    spark: SparkSession, source_dir: str, min_size: float = 100.0, min_level: int = 8,
    target: int | None = TARGET,
) -> DataFrame:
    store = book_store(spark, source_dir)
    frames, rows = _frames(store, target)
    return depth.pulled_orders(depth.deep_orders(rows, frames, min_size, min_level), frames)


# Headline and combined readings ---------------------------------------------------


@_kept
def book_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    store = book_store(spark, source_dir)
    return summary.book_summary(store.book(), store.strikes())


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trading session: snapshot range, rows, time span, price range and net flow."""
    return summary.session_summary(
        book_store(spark, source_dir).book(), _session_tz(spark)
    )


def frame_signals(spark: SparkSession, source_dir: str, target: int | None = TARGET) -> DataFrame:
    profile = greeks_profile(spark, source_dir, target)
    atm = greek_operators.atm_strike(profile)
    return signals.frame_signals(
        frame_axis(spark, source_dir, target),
        atm,
        greek_operators.gamma_peaks(profile, 1),
        greek_operators.vanna_by_zone(profile, atm),
        flow_series(spark, source_dir).select("snap_idx", "imbalance_ratio", "net_pull_stack", "cum_flow"),
    )


# Live feed ----------------------------------------------------------------------

_feed_runs: set[tuple] = set()


def _feed_source(spark: SparkSession, source_dir: str):
    # A glob that matches only this name, so that a single feed file and a folder of feed files both stream.
    return feed.feed_stream(spark, source_table(source_dir, "book_feed")[:-1] + "[t]")


def _feed_run(spark: SparkSession, source_dir: str, kind: str, *parameters: float) -> str:
    """Brings one feed stream up to the data available now; returns its folder.

    Files are only added to a feed folder, so its streams go on from their
    checkpoint, in a later session too.  A feed in a single file starts anew when
    the file changes.
    """
    path = source_table(source_dir, "book_feed")
    state = input_state(spark, path)
    chosen = tuple(map(float, parameters))
    root = lasting_dir(spark, f"feed-{kind}", (path, chosen, None if is_folder(spark, path) else state))
    run = (spark.sparkContext.applicationId, root, state)
    with _locks[root]:
        if run not in _feed_runs:
            records = _feed_source(spark, source_dir)
            if kind == "ingest":
                feed.run_ingest(records, f"{root}/messages", f"{root}/_checkpoint")
            elif kind == "walls":
                feed.run_standing_walls(records, root, f"{root}/_checkpoint", *parameters)
            else:
                feed.run_snapshots(records, root, f"{root}/_checkpoint", *parameters)
            _feed_runs.add(run)
    return root


def feed_ingest_stream(spark: SparkSession, source_dir: str, delay: float = feed.DEFAULT_DELAY_SECONDS) -> DataFrame:
    root = _feed_run(spark, source_dir, "ingest")
    return feed.messages_table(spark, f"{root}/messages")


def feed_late_rows(spark: SparkSession, source_dir: str, delay: float = feed.DEFAULT_DELAY_SECONDS) -> DataFrame:
    root = _feed_run(spark, source_dir, "snapshots", delay)
    return feed.late_table(spark, f"{root}/late")


def feed_flow_stream(spark: SparkSession, source_dir: str, delay: float = feed.DEFAULT_DELAY_SECONDS) -> DataFrame:
    root = _feed_run(spark, source_dir, "snapshots", delay)
    return feed.flow_table(spark, f"{root}/flow")


def feed_book_cells_stream(spark: SparkSession, source_dir: str, delay: float = feed.DEFAULT_DELAY_SECONDS) -> DataFrame:
    root = _feed_run(spark, source_dir, "snapshots", delay)
    return feed.cells_table(spark, f"{root}/cells")


def feed_cum_flow(spark: SparkSession, source_dir: str, delay: float = feed.DEFAULT_DELAY_SECONDS) -> DataFrame:
    return feed.cum_flow(feed_flow_stream(spark, source_dir, delay))


def standing_walls(
    spark: SparkSession, source_dir: str, min_size: float = 100.0, min_level: int = 8, stand: float = 60.0,
    delay: float = feed.DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Large deep orders of the live feed that have stood for ``stand`` seconds."""
    root = _feed_run(spark, source_dir, "walls", delay, min_size, min_level, stand)
    return feed.standing_table(spark, f"{root}/standing")


def feed_book_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each Ask or Bid message of the feed beside the depth that the recorded book held there at its instant."""
    messages = feed_ingest_stream(spark, source_dir).where(F.col("side").isin(ASK, BID))
    asked = messages.select("msg_id", "ts", "side", "future_strike", F.col("total_depth").alias("feed_depth"))
    state = F.col("state")
    book_depth = F.when(F.col("side") == ASK, state["ask_depth"]).otherwise(state["bid_depth"])
    return runs.depth_at(asked, level_history(spark, source_dir), _session_tz(spark)).select(
        *asked.columns,
        book_depth.alias("book_depth"),
        (F.col("feed_depth") - book_depth).alias("depth_gap"),
        state["valid_from"].alias("book_since"),
    )


def feed_lag_profile(spark: SparkSession, source_dir: str, delay: float = feed.DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per receipt hour of the de-duplicated messages: counts of late and skewed messages, lag."""
    return feed.lag_profile(feed_ingest_stream(spark, source_dir, delay), delay)


def feed_gaps(spark: SparkSession, source_dir: str, min_gap_seconds: float = 30.0,
              delay: float = feed.DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Receipt gaps of the de-duplicated feed longer than ``min_gap_seconds``, per session."""
    return feed.feed_gaps(
        feed_ingest_stream(spark, source_dir, delay), _session_tz(spark), min_gap_seconds
    )
