"""Readers for the capture tables and capture CSV files.

Fields are always bound by column name, never by position: capture files do
not agree on column order and some carry extra columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickdepth.functions.parsing import is_missing, is_plain_decimal
from tickdepth.operators.ingest import require_columns
from tickdepth.schema import (
    DOCUMENTED_HEADER, GREEK_COLUMNS, HEADER_TO_LINE_COLUMN, LINE_FIELDS, NEEDED_HEADER, PRICE_COLUMNS,
)
from tickdepth.session import new_run_dir

# One field after its comma: quoted, with doubled quotes inside, or plain.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'


def read_capture_lines(spark: SparkSession, path: str) -> DataFrame:
    """The capture-line table: file_name, line_no and the raw fields of each line."""
    df = spark.read.parquet(path)
    require_columns(df, ("file_name", "line_no") + LINE_FIELDS, f"capture lines at {path}")
    return df.select("file_name", "line_no", *LINE_FIELDS)


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """The capture-file manifest, one row per file."""
    return spark.read.parquet(path)


def split_csv(line: Column) -> Column:
    """The fields of one CSV line; a backslash is plain text.

    Only lines that hold a double quote need the search with an expression.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))
    quoted = F.lit('"')

    def value(field: Column) -> Column:
        inside = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.startswith(quoted) & field.endswith(quoted) & (F.length(field) > 1),
                      F.replace(inside, F.lit('""'), quoted)).otherwise(field)

    return F.when(line.contains(quoted), F.transform(fields, value)).otherwise(F.split(line, ","))


def csv_texts(table: DataFrame) -> DataFrame:
    """The lines of CSV files stored as text, without carriage returns at their ends and blank lines."""
    line = F.regexp_replace("text", r"\r\z", "")
    return table.select("file_name", "line_no", line.alias("text")).where(F.trim("text") != "")


def csv_headers(texts: DataFrame) -> DataFrame:
    """Per file: its header line's number and size, where it has each documented name, and what it lacks.

    ``places`` follows ``DOCUMENTED_HEADER``; 0 stands for an absent name, and of a
    repeated name the first counts.
    """
    first = texts.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    documented, needed = (F.array(*[F.lit(n) for n in names]) for names in (DOCUMENTED_HEADER, NEEDED_HEADER))
    return (
        texts.join(F.broadcast(first), ["file_name", "line_no"])  # one row per file, so no text is moved
        .withColumn("names", split_csv(F.col("text")))
        .select(
            "file_name",
            F.col("line_no").alias("header_line"),
            F.size("names").alias("width"),
            F.transform(documented, lambda name: F.array_position(F.col("names"), name).cast("int")).alias("places"),
            F.array_except(needed, F.col("names")).alias("missing"),
        )
    )


def csv_lines(texts: DataFrame, headers: DataFrame) -> DataFrame:
    """The data lines of all files with a full header, fields bound by name, as capture lines.

    Prices and Greeks that are no plain decimals, and missing sides, become NULL.
    ``fault`` marks lines with more fields than their header.
    """
    fields = (
        texts.join(headers.where(F.size("missing") == 0), "file_name")
        .where(F.col("line_no") != F.col("header_line"))
        .select("file_name", "line_no", "width", "places", split_csv(F.col("text")).alias("fields"))
    )
    columns = [HEADER_TO_LINE_COLUMN[name] for name in DOCUMENTED_HEADER]
    numeric = PRICE_COLUMNS + GREEK_COLUMNS

    def field(name: str) -> Column:
        return F.get("fields", F.get("places", F.lit(columns.index(name))) - 1)

    # One expression over the array of numbers keeps the generated code small enough for the JVM to compile.
    numbers = F.transform(F.array(*[field(c) for c in numeric]), lambda text: F.when(is_plain_decimal(text), text))
    checked = fields.withColumn("numbers", numbers).withColumn("side", field("side"))
    named = {c: F.get("numbers", F.lit(numeric.index(c))) if c in numeric else field(c) for c in columns}
    named["side"] = F.when(~is_missing(F.col("side")), F.col("side"))
    return checked.select(
        "file_name",
        "line_no",
        F.when(F.size("fields") > F.col("width"), F.lit("fields")).alias("fault"),
        *[value.alias(c) for c, value in named.items()],
    )


def read_csv_texts(spark: SparkSession, paths) -> DataFrame:
    """The lines of CSV files as a stored table of file_name, line_no (the header is line 1) and text.

    The files are read once: how Spark splits them can change with the executors
    at hand, and line numbers need one split of them throughout.
    """
    folder = new_run_dir(spark, "csv-texts")
    spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    ).write.parquet(folder)
    placed = spark.read.parquet(folder)
    # A split's lines have consecutive places, so its first place and the lines before it number them.
    splits = placed.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    in_order = Window.partitionBy("file_name").orderBy("split")
    starts = splits.select("file_name", "split", (F.sum("n").over(in_order) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(starts, ["file_name", "split"]).select(
        "file_name", (F.col("place") + F.col("shift") + 1).alias("line_no"), "text"
    )


def read_capture_csv(spark: SparkSession, paths) -> DataFrame:
    """Capture CSV files as capture lines, every field kept as text and bound by its file's header.

    Undocumented columns are ignored; a needed column that a file lacks is an
    error naming it.
    """
    texts = csv_texts(read_csv_texts(spark, paths))
    headers = csv_headers(texts)
    lacking = headers.where(F.size("missing") > 0).first()
    if lacking:
        raise ValueError(f"capture CSV lacks needed column(s): {', '.join(lacking.missing)} in {lacking.file_name}")
    return csv_lines(texts, headers)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The live-feed records table."""
    return spark.read.parquet(path)
