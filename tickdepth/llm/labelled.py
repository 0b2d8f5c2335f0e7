"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.llm.tables import written


def remainder(id_col: str | Column, modulus: int) -> Column:
    """CRC-32 of an id's text modulo ``modulus``: a fixed way to hold rows out; null for a null id."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(key.cast("string").cast("binary")) % modulus


def training_rows(
    docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, max_rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts with a 0 or 1 label, as ``id``, ``text`` and ``label``.

    Takes the labels for which ``usable`` holds, at most ``max_rows`` of them in
    the order of a hash of their ids.  That bound keeps the labels small enough
    to send to every executor, so the documents aren't shuffled.
    """
    chosen = (
        labels.where(usable & F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return written(texts.join(F.broadcast(chosen), "id"), "labelled")
