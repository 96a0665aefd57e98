"""Parsers for the text-line layouts of count and p-value files.

Each parser takes a DataFrame of raw lines and returns ``(rows, rejects)``:
typed rows for the lines that match the layout exactly, and the untouched lines
that do not. All parsing is native column expressions (anchored regular
expressions plus ``try_`` casts), so it runs inside whole-stage code generation
and never fails on dirty input.

Layouts:

- tuple counts     ``((YYYYMMDD,term),n)``      unigram and n-gram shards
- tab counts       ``YYYYMMDD term<TAB>n``      sums shards of the MapReduce job
- opaque counts    ``(key,n)``                  any shard, key kept as text
- p-values         ``('term', p)`` or ``(term,p)``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shard kinds, taken from the second path element ``SYMBOL/<kind>/part-...``.
UNIGRAM = "unigram"
NGRAM = "ngram"
SUMS = "sums"

# ``\z`` is the very end; ``$`` would also match before a final line break.
TUPLE_COUNT_RE = r"(?s)^\(\((\d{8}),(.*)\),(\d+)\)\z"
TAB_COUNT_RE = r"^(\d{8}) ([^ \t]+)\t(\d+)\z"
OPAQUE_COUNT_RE = r"(?s)^\((.*),(\d+)\)\z"
# A finite decimal or exponent number, as Python's float() would write it.
NUMBER_RE = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
QUOTED_PVALUE_RE = r"(?s)^\('(.*)', (" + NUMBER_RE + r")\)\z"
BARE_PVALUE_RE = r"^\(([^'\",()]*),(" + NUMBER_RE + r")\)\z"


def shard_kind(shard: Column) -> Column:
    """``unigram``, ``ngram`` or ``sums`` from a shard path ``SYMBOL/<kind>/part-...``."""
    return F.regexp_extract(shard, r"^[^/]*/([^/]+)/", 1)


def _day(text: Column) -> Column:
    return F.try_to_date(text, "yyyyMMdd")


def _split(parsed: DataFrame, ok: Column, columns: list[str], raw: list[str]):
    flagged = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    rows = flagged.where(F.col("_ok")).select(*columns)
    rejects = flagged.where(~F.col("_ok")).select(*raw)
    return rows, rejects


def parse_term_counts(lines: DataFrame, kinds=(UNIGRAM, NGRAM)):
    """Tuple-form count lines of the given shard kinds into
    ``(symbol, shard, line_no, news_date, term, n)``.

    The term is everything up to the last ``),``, so it may hold spaces, commas
    and brackets. The date must be a real calendar day and the count must fit a
    bigint; nothing is trimmed.
    """
    src = lines.where(shard_kind(F.col("shard")).isin(*kinds))
    matched = F.col("line").rlike(TUPLE_COUNT_RE)
    parsed = src.select(
        "symbol", "shard", "line_no", "line",
        F.when(matched, _day(F.regexp_extract("line", TUPLE_COUNT_RE, 1))).alias("news_date"),
        F.when(matched, F.regexp_extract("line", TUPLE_COUNT_RE, 2)).alias("term"),
        F.when(matched, F.regexp_extract("line", TUPLE_COUNT_RE, 3).try_cast("bigint")).alias("n"),
    )
    ok = F.col("news_date").isNotNull() & F.col("n").isNotNull()
    return _split(parsed, ok,
                  ["symbol", "shard", "line_no", "news_date", "term", "n"],
                  ["symbol", "shard", "line_no", "line"])


def parse_tab_counts(lines: DataFrame):
    """Tab-form lines of sums shards into ``(symbol, shard, line_no, news_date, term, n)``.

    Only single-word terms are accepted; multi-word terms, dashed dates and
    non-numeric counts are rejected, as the MapReduce mapper skips them.
    """
    src = lines.where(shard_kind(F.col("shard")) == SUMS)
    matched = F.col("line").rlike(TAB_COUNT_RE)
    parsed = src.select(
        "symbol", "shard", "line_no", "line",
        F.when(matched, _day(F.regexp_extract("line", TAB_COUNT_RE, 1))).alias("news_date"),
        F.when(matched, F.regexp_extract("line", TAB_COUNT_RE, 2)).alias("term"),
        F.when(matched, F.regexp_extract("line", TAB_COUNT_RE, 3).try_cast("bigint")).alias("n"),
    )
    ok = F.col("news_date").isNotNull() & F.col("n").isNotNull()
    return _split(parsed, ok,
                  ["symbol", "shard", "line_no", "news_date", "term", "n"],
                  ["symbol", "shard", "line_no", "line"])


def parse_opaque_counts(lines: DataFrame):
    """``(key,n)`` lines of any shard into ``(symbol, shard, line_no, key, n)``.

    The key is everything between the first ``(`` and the last comma and is
    never interpreted, which is what merging shards needs.
    """
    matched = F.col("line").rlike(OPAQUE_COUNT_RE)
    parsed = lines.select(
        "symbol", "shard", "line_no", "line",
        F.when(matched, F.regexp_extract("line", OPAQUE_COUNT_RE, 1)).alias("key"),
        F.when(matched, F.regexp_extract("line", OPAQUE_COUNT_RE, 2).try_cast("bigint")).alias("n"),
    )
    ok = F.col("key").isNotNull() & F.col("n").isNotNull()
    return _split(parsed, ok,
                  ["symbol", "shard", "line_no", "key", "n"],
                  ["symbol", "shard", "line_no", "line"])


def parse_pvalues(lines: DataFrame):
    """P-value lines into ``(symbol, term, p_value)``.

    Quoted form: the term is everything up to the last ``', `` and may hold
    apostrophes, commas and literal ``\\xNN`` escapes. Bare form: the term has
    no quotes, commas or brackets. The value must be a finite number.
    """
    quoted = F.col("line").rlike(QUOTED_PVALUE_RE)
    bare = F.col("line").rlike(BARE_PVALUE_RE)
    term = (F.when(quoted, F.regexp_extract("line", QUOTED_PVALUE_RE, 1))
            .when(bare, F.regexp_extract("line", BARE_PVALUE_RE, 1)))
    value = (F.when(quoted, F.regexp_extract("line", QUOTED_PVALUE_RE, 2))
             .when(bare, F.regexp_extract("line", BARE_PVALUE_RE, 2)))
    parsed = lines.select("symbol", "line", term.alias("term"),
                          value.try_cast("double").alias("p_value"))
    finite = F.abs(F.col("p_value")) < F.lit(float("inf"))
    ok = F.col("term").isNotNull() & F.col("p_value").isNotNull() & finite
    return _split(parsed, ok, ["symbol", "term", "p_value"], ["symbol", "line"])
