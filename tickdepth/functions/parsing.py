"""Parsing rules for raw capture text.

Every rule is a Column expression, so it runs inside whole-stage codegen on
the executors.  The rules are strict on purpose: a price level or a flow that
is not a plain number makes the line unreadable, while a depth size that is
not a plain number simply counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction and exponent, nothing else, not even a final line break.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Date, time with up to six fraction digits, and a numeric offset or Z.
ZONED_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"([+-][0-9]{2}:[0-9]{2}|Z)\z"
)

# Texts that stand for a missing value (the empty text included).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "null", "NULL", "None", "#N/A", "<NA>",
)


def is_plain_decimal(c: Column) -> Column:
    """True when the text is a plain decimal; NULL text gives False."""
    return F.coalesce(c.rlike(PLAIN_DECIMAL), F.lit(False))


def is_missing(c: Column) -> Column:
    """True when the text is NULL or one of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def plain_decimal(c: Column) -> Column:
    """The value of a plain decimal text as a double, else NULL."""
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def parse_timestamp(c: Column) -> Column:
    """The instant written as zoned text, else NULL.

    The text must carry a date, a time and an offset; one instant written
    with two offsets gives one value.  Impossible dates give NULL.
    """
    return F.when(F.coalesce(c.rlike(ZONED_TIMESTAMP), F.lit(False)), c.try_cast("timestamp"))


def nan_to_null(c: Column) -> Column:
    """Maps NaN to NULL so that aggregates skip it like a missing value."""
    return F.when(~F.isnan(c), c)


def level_size(c: Column) -> Column:
    """A depth size: its value when a plain decimal (negatives kept), else 0."""
    return F.coalesce(plain_decimal(c), F.lit(0.0))
