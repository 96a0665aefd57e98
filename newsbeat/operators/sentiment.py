"""Lexicon scoring of daily term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions.text import letter_runs
from newsbeat.operators.partitioning import bounded_broadcast


def join_lexicon(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count rows matched to the lexicon by exact term, with ``contribution = weight * n``.

    The lexicon holds one weight per term, so a count row matches at most once.
    """
    lex = bounded_broadcast(lexicon.select("term", "weight"))
    return (counts.join(lex, "term", "inner")
            .select("shard", "line_no", "symbol", "news_date", "term", "n", "weight",
                    (F.col("weight") * F.col("n")).alias("contribution")))


def daily_sentiment(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Positive sum and absolute negative sum of lexicon contributions per news day.

    Every (symbol, news_date) with a count row appears; a day with no lexicon
    match scores (0, 0) and zero weights add nothing. Repeated rows all count.
    """
    lex = bounded_broadcast(lexicon.select("term", "weight"))
    c = F.col("weight") * F.col("n")
    return (counts.join(lex, "term", "left")
            .groupBy("symbol", "news_date")
            .agg(F.coalesce(F.sum(F.when(F.col("weight") > 0, c)), F.lit(0.0)).cast("double").alias("positive"),
                 F.abs(F.coalesce(F.sum(F.when(F.col("weight") < 0, c)), F.lit(0.0))).cast("double").alias("negative")))


def sentiment_sums(tab_counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Signed daily sums of the MapReduce variant.

    Only days with at least one lexicon match appear (a zero weight still
    counts as a match), and the negative sum keeps its sign.
    """
    lex = bounded_broadcast(lexicon.select("term", "weight"))
    c = F.col("weight") * F.col("n")
    return (tab_counts.join(lex, "term", "inner")
            .groupBy("symbol", "news_date")
            .agg(F.coalesce(F.sum(F.when(F.col("weight") > 0, c)), F.lit(0.0)).cast("double").alias("positive"),
                 F.coalesce(F.sum(F.when(F.col("weight") < 0, c)), F.lit(0.0)).cast("double").alias("negative")))


def article_sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Word occurrences and lexicon sums per (symbol, news_date) of articles with ``title`` and ``summary``.

    Words are lower-case letter runs. A day without a word has no row, one without a
    lexicon match scores (0, 0), and repeated articles count each time.
    """
    lex = bounded_broadcast(lexicon.select(F.col("term").alias("word"), "weight"))
    runs = F.concat(*[letter_runs(F.lower(F.coalesce(text, F.lit("")))) for text in ("title", "summary")])
    weight = F.coalesce("weight", F.lit(0.0))
    return (articles.select("symbol", "news_date", F.explode(runs).alias("word")).join(lex, "word", "left")
            .groupBy("symbol", "news_date")
            .agg(F.count(F.lit(1)).alias("words"), F.sum(F.greatest(weight, F.lit(0.0))).alias("positive"),
                 F.sum(F.greatest(-weight, F.lit(0.0))).alias("negative")))


def sentiment_shares(daily: DataFrame) -> DataFrame:
    """Each score as a share of positive + negative; both 0 when the total is 0."""
    total = F.col("positive") + F.col("negative")
    return daily.select(
        "symbol", "news_date",
        F.coalesce(F.try_divide("positive", total), F.lit(0.0)).alias("pos_share"),
        F.coalesce(F.try_divide("negative", total), F.lit(0.0)).alias("neg_share"))


def quantize_sentiment(shares: DataFrame, scale: float = 100.0) -> DataFrame:
    """Truncate shares to whole percentages in double arithmetic (0.29 stored low gives 28)."""
    return shares.select(
        "symbol", "news_date",
        F.floor(F.col("pos_share") * F.lit(scale)).cast("int").alias("pos_pct"),
        F.floor(F.col("neg_share") * F.lit(scale)).cast("int").alias("neg_pct"))


def net_sentiment(daily: DataFrame) -> DataFrame:
    """``floor(positive) - floor(negative)`` per day."""
    return daily.select("symbol", "news_date",
                        (F.floor("positive") - F.floor("negative")).cast("bigint").alias("net"))


def recent_sentiment(daily: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` latest sentiment days of each index; rank 1 is the latest.

    Days per index are bounded by the calendar, so the per-index window stays
    small however much news there is.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("news_date").desc())
    return (daily.select("symbol", "news_date", "positive", "negative",
                         F.row_number().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= k))


def format_number(col: str):
    """Whole numbers without a fraction, others as Spark prints doubles."""
    x = F.col(col)
    return F.when(x == F.floor(x), F.floor(x).cast("bigint").cast("string")).otherwise(x.cast("string"))


def sentiment_tsv_line(daily: DataFrame) -> DataFrame:
    """``YYYYMMDD<TAB>positive<TAB>negative`` lines with their symbol and date."""
    return daily.select(
        "symbol", "news_date",
        F.concat_ws("\t", F.date_format("news_date", "yyyyMMdd"),
                    format_number("positive"), format_number("negative")).alias("line"))
