"""Scalar expressions used by several results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickdepth.schema import ASK, BID, VENUE_TZ

# Added to the depth total so that an empty book gives a ratio of 0.
RATIO_EPS = 1e-9


def is_ask(side: Column) -> Column:
    """True only for the exact side 'Ask'; NULL sides give False."""
    return side.eqNullSafe(F.lit(ASK))


def is_bid(side: Column) -> Column:
    """True only for the exact side 'Bid'; NULL sides give False."""
    return side.eqNullSafe(F.lit(BID))


def imbalance(bid: Column, ask: Column) -> Column:
    """Bid depth minus ask depth."""
    return bid - ask


def imbalance_ratio(bid: Column, ask: Column, eps: float = RATIO_EPS) -> Column:
    """Imbalance as a share of total depth, in [-1, 1] for non-negative sizes; NULL if the total is exactly -eps."""
    return F.try_divide(bid - ask, bid + ask + F.lit(eps))


def sign_class(c: Column, non_negative: str, negative: str) -> Column:
    """``non_negative`` for values >= 0 (zero included), else ``negative`` (NULL too)."""
    return F.when(c >= 0, F.lit(non_negative)).otherwise(F.lit(negative))


def format_price(c: Column, cents: bool = False) -> Column:
    """Two-decimal text, rounded half-even from the binary value, no separators."""
    value = c / F.lit(100.0) if cents else c
    return F.translate(F.format_number(value, 2), ",", "")


def level_label(level: Column) -> Column:
    """'Level 1' ... 'Level 14'."""
    return F.concat(F.lit("Level "), level.cast("string"))


def venue_date(ts: Column, session_tz: str, tz: str = VENUE_TZ) -> Column:
    """The trading date of an instant: its date at the venue, whatever the session's time zone."""
    return F.to_date(F.convert_timezone(F.lit(session_tz), F.lit(tz), ts.cast("timestamp_ntz")))
