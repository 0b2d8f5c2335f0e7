"""Column names and fixed vocabularies of the capture data."""

from __future__ import annotations

# Number of depth levels carried by every book row (level 1 first).
LEVELS = 14

# Header names a capture file must carry, in the order reports list them.
NEEDED_HEADER = (
    "timestamp", "Side", "future_strike", "MBO_pulling_stacking", "current_es_price",
    "spx_strike", "spx_price", "call_delta", "put_delta", "call_gamma", "call_theta",
    "call_vega", "call_vanna", "call_vomma",
) + tuple(f"MBO_{i}" for i in range(1, LEVELS + 1))

# Header names that are documented but not needed by any result.
OPTIONAL_HEADER = ("t", "call_charm", "call_rho")

DOCUMENTED_HEADER = NEEDED_HEADER + OPTIONAL_HEADER

# Capture header name -> column name of the capture-line table.
HEADER_TO_LINE_COLUMN = {name: name.lower() for name in DOCUMENTED_HEADER}

# Typed numeric columns of a capture line, copied into the book as doubles.
PRICE_COLUMNS = ("current_es_price", "spx_strike", "t", "spx_price")
GREEK_COLUMNS = (
    "call_delta", "put_delta", "call_gamma", "call_theta", "call_vega",
    "call_vanna", "call_vomma", "call_charm", "call_rho",
)

# The seven Greeks that the profiles report, in their output order.
PROFILE_GREEKS = (
    "call_delta", "put_delta", "call_gamma", "call_vega", "call_theta",
    "call_vanna", "call_vomma",
)

# The Greeks drawn as surfaces.
SURFACE_GREEKS = ("call_delta", "call_gamma", "call_vega")

# Raw text columns holding the depth sizes.
MBO_COLUMNS = tuple(f"mbo_{i}" for i in range(1, LEVELS + 1))

# Columns of the raw capture-line table besides the file position.
LINE_FIELDS = (
    "timestamp", "side", "future_strike", "mbo_pulling_stacking",
) + PRICE_COLUMNS + GREEK_COLUMNS + MBO_COLUMNS

# Columns of the typed book table, in order.
BOOK_COLUMNS = (
    "row_id", "file_name", "line_no", "ts", "side", "future_strike", "pull_stack",
    "current_es_price", "spx_strike", "t", "spx_price",
    "call_delta", "put_delta", "call_gamma", "call_theta", "call_vega",
    "call_vanna", "call_vomma", "call_charm", "call_rho", "mbo", "total_depth",
)

ASK = "Ask"
BID = "Bid"

# Time zone of the trading venue, used for short time labels.
VENUE_TZ = "America/New_York"
