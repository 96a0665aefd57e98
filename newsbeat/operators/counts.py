"""Operators over parsed term counts: merging, first-wins, vocabularies, bags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.operators.ordering import global_rank


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts of each (symbol, news_date, term) over every shard and line.

    Partial aggregation runs before the shuffle, so a hot term costs one
    partial row per task. A sum beyond bigint is null, see :func:`overflowing_counts`.
    """
    return counts.groupBy("symbol", "news_date", "term").agg(F.try_sum("n").alias("n"))


def overflowing_counts(counts: DataFrame) -> DataFrame:
    """The sums that :func:`merge_counts` cannot hold, exactly, as ``total``.

    Only groups whose sum may be that large are added up in the wider type.
    """
    key = ["symbol", "news_date", "term"]
    large = counts.groupBy(*key).agg(F.sum(F.col("n").cast("double")).alias("about")).where(F.col("about") > 9e18).select(*key)
    return (counts.join(large, key, "left_semi").groupBy(*key).agg(F.sum(F.col("n").cast("decimal(28,0)")).alias("total"))
            .where(F.col("total") > F.lit((1 << 63) - 1)))


def first_count_per_term(counts: DataFrame) -> DataFrame:
    """Keep the first count read for a repeated (symbol, news_date, term).

    Reading order is shard path (binary), then line number; later counts are
    ignored rather than summed.
    """
    return (counts.groupBy("symbol", "news_date", "term")
            .agg(F.min_by("n", F.struct("shard", "line_no")).alias("n")))


def distinct_vocabulary(counts: DataFrame) -> DataFrame:
    """Distinct terms per symbol, by exact string."""
    return counts.select("symbol", "term").distinct()


def approx_vocabulary_size(counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each symbol's distinct terms.

    One small sketch per symbol and task is merged, so no term list is ever
    shuffled; ``rsd`` is the target relative standard deviation.
    """
    return (counts.groupBy("symbol")
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("terms")))


def daily_term_bags(counts: DataFrame) -> DataFrame:
    """All (term, n) pairs of a (symbol, news_date) in one list, sorted by term then n."""
    return (counts.groupBy("symbol", "news_date")
            .agg(F.array_sort(F.collect_list(F.struct("term", "n"))).alias("terms")))


def merge_count_shards(opaque: DataFrame) -> DataFrame:
    """Total count per (symbol, opaque key) over all shards."""
    return (opaque.groupBy("symbol", "key")
            .agg(F.sum("n").cast("bigint").alias("n")))


def sort_counts(merged: DataFrame) -> DataFrame:
    """Merged keys in (symbol, key) order with their 1-based position in the whole output."""
    return global_rank(merged, ["symbol", "key"], "rank")


def count_line(key: str = "key", n: str = "n"):
    """The ``(KEY,n)`` text line for an opaque key, as the count parsers read it."""
    return F.concat(F.lit("("), F.col(key), F.lit(","), F.col(n).cast("string"), F.lit(")"))
