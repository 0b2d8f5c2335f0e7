"""Word splitting on UTF-8 bytes, shared by the operators that read whole texts.

The functions take bytes because translating and splitting bytes runs in C and
never decodes the text.  Columns reach them as ``text.cast("binary")``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTERS_AND_DIGITS = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_TO_PLAIN = bytes(
    byte if byte in _LETTERS_AND_DIGITS else ord(chr(byte).lower()) if 65 <= byte <= 90 else 32
    for byte in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.translate(_TO_PLAIN).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased; none for null."""
    return text.lower().split() if text else []


def text_bytes(column: str | Column) -> Column:
    """A text column as its UTF-8 bytes."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def word_count(column: str | Column) -> Column:
    """Runs of anything but ASCII white space in a text; 0 for null."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
