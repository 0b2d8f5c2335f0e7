"""Checks on the capture data before its lines are trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickdepth.functions.columns import is_ask, is_bid
from tickdepth.functions.parsing import is_plain_decimal, level_size, nan_to_null, parse_timestamp, plain_decimal
from tickdepth.operators.ingest import reject_reason
from tickdepth.schema import DOCUMENTED_HEADER, LINE_FIELDS, MBO_COLUMNS, NEEDED_HEADER, PROFILE_GREEKS


def _literal_array(values) -> F.Column:
    return F.array(*[F.lit(v) for v in values])


def capture_header_check(capture_files: DataFrame) -> DataFrame:
    """Per capture file: needed columns missing, undocumented extras, duplicated names."""
    header = F.split(F.col("header"), ",", -1)
    needed = _literal_array(NEEDED_HEADER)
    documented = _literal_array(DOCUMENTED_HEADER)
    missing = F.filter(needed, lambda n: ~F.array_contains(F.col("__h"), n))
    extra = F.filter(F.col("__h"), lambda n: ~F.array_contains(documented, n))
    duplicated = F.array_distinct(
        F.filter(F.col("__h"), lambda n: F.size(F.filter(F.col("__h"), lambda m: m == n)) > 1)
    )
    return (
        capture_files.select("file_name", header.alias("__h"))
        .select(
            "file_name",
            missing.alias("missing"),
            extra.alias("extra"),
            duplicated.alias("duplicated"),
        )
        .withColumn("ok", (F.size("missing") == 0) & (F.size("duplicated") == 0))
    )


def capture_line_counts(capture_files: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Per file named in the manifest or the lines: declared against landed lines."""
    listed = capture_files.select(
        "file_name", F.lit(True).alias("listed"), F.col("declared_lines").cast("bigint").alias("declared")
    )
    joined = listed.join(file_counts, "file_name", "full_outer")
    landed = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("listed").isNull(), F.lit("unlisted"))
        .when(F.col("declared").isNull(), F.lit("open"))
        .when(F.col("declared") == landed, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "file_name",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "declared",
        landed.alias("landed"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        status.alias("status"),
    )


def book_key_duplicates(book: DataFrame) -> DataFrame:
    """Book keys (ts, exact side, future_strike) held by two or more rows.

    A count over the keys finds the few that repeat; only their rows' contents
    are compared.  ``differing`` compares the smallest and largest (pull_stack,
    mbo) of the key, which are equal exactly when all rows agree (NULL equal to
    NULL).
    """
    repeated = (
        book.groupBy("ts", "side", "future_strike")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"))
        .where(F.col("n_rows") > 1)
        .withColumnsRenamed({"ts": "__ts", "side": "__side", "future_strike": "__strike"})
    )
    same_key = (
        (F.col("ts") == F.col("__ts")) & F.col("side").eqNullSafe(F.col("__side"))
        & (F.col("future_strike") == F.col("__strike"))
    )
    content = F.struct("pull_stack", "mbo")
    return (
        book.join(repeated, same_key)
        .groupBy("ts", "side", "future_strike", "n_rows", "first_row_id", "last_row_id")
        .agg((~F.min(content).eqNullSafe(F.max(content))).alias("differing"))
    )


def _line_digest(lines: DataFrame) -> Column:
    """The SHA-256 digest of a line's content, which stands for the whole line when lines are compared.

    Each value comes after its length, and NULL has a mark of its own, so that no
    two contents give one text.  A double is told by its 64-bit hash, which maps
    its 8 bytes one to one and is far cheaper than its decimal text; -0.0 and 0.0,
    equal when grouped, read alike.
    """
    types = dict(lines.dtypes)

    def text(name: str) -> Column:
        value = F.col(name)
        return F.when(value.isNotNull(), F.xxhash64(value + F.lit(0.0)).cast("string")) if types[name] == "double" else value

    texts = [text(name) for name in LINE_FIELDS]
    marked = F.transform(F.array(*texts), lambda text: F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")))
    # Never NULL, so that no filter for NULL computes it a second time.
    return F.coalesce(F.unhex(F.sha2(F.array_join(marked, ""), 256)), F.lit(b""))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines equal to an earlier line of the same file in every field but line_no.

    Lines are grouped by file and digest and joined back to find each copy's
    first line, so whole lines never leave the task that reads them.  Both steps
    read one distribution of the digests, which are computed once.
    """
    digests = (
        lines.where(F.col("file_name").isNotNull() & F.col("line_no").isNotNull())
        .select("file_name", "line_no", _line_digest(lines).alias("__digest"))
        .repartition("file_name", "__digest")
    )
    groups = (
        digests.groupBy("file_name", "__digest")
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        digests.join(groups, ["file_name", "__digest"])
        .where(F.col("line_no") > F.col("first_line_no"))
        .select("file_name", "line_no", "first_line_no", F.col("copies").cast("bigint").alias("copies"))
    )


def value_check(lines: DataFrame) -> DataFrame:
    """Per file and rule, the accepted lines whose values results would ignore or count as zero.

    One aggregation per file counts all rules at once.
    """
    sizes = F.array(*MBO_COLUMNS)
    call, put = (nan_to_null(F.col(name)) for name in ("call_delta", "put_delta"))
    strike = plain_decimal(F.col("future_strike")) * 4
    missing = {name: nan_to_null(F.col(name)).isNull() for name in (*PROFILE_GREEKS, "current_es_price", "spx_price")}
    rules = {
        "side": ~(is_ask(F.col("side")) | is_bid(F.col("side"))),
        "grid": strike != F.floor(strike),
        "size_unreadable": F.exists(sizes, lambda size: ~is_plain_decimal(size)),
        "size_negative": F.exists(sizes, lambda size: level_size(size) < 0),
        "price_missing": missing["current_es_price"] | missing["spx_price"],
        "greek_missing": reduce(Column.__or__, [missing[name] for name in PROFILE_GREEKS]),
        "delta_range": ~F.coalesce(call.between(0, 1), F.lit(True)) | ~F.coalesce(put.between(-1, 0), F.lit(True)),
    }
    counted = (
        lines.where(reject_reason(parse_timestamp(F.col("timestamp"))).isNull())
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_accepted"),
            *[F.count_if(broken).alias(f"n_{rule}") for rule, broken in rules.items()],
            *[F.min(F.when(broken, F.col("line_no"))).alias(f"first_{rule}") for rule, broken in rules.items()],
        )
    )
    results = F.array(*[
        F.struct(
            F.lit(rule).alias("rule"), F.col(f"n_{rule}").alias("n_lines"), F.col(f"first_{rule}").alias("first_line_no")
        )
        for rule in rules
    ])
    return (
        counted.select("file_name", "n_accepted", F.inline(results))
        .where(F.col("n_lines") > 0)
        .select("file_name", "rule", "n_lines", "first_line_no", "n_accepted")
    )
