"""Typed inputs shared by the jobs, built lazily from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsbeat.operators import market
from newsbeat.operators.partitioning import spread
from newsbeat.sources import lexicon as lexicon_source
from newsbeat.sources import lines
from newsbeat.sources.tables import read_table


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "count_lines").select("symbol", "shard", "line_no", "line"))


def term_counts(spark: SparkSession, data_dir: str, kinds=(lines.UNIGRAM, lines.NGRAM)):
    """Parsed tuple-form count rows of the given shard kinds, and their rejects."""
    return lines.parse_term_counts(count_lines(spark, data_dir), kinds)


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts(spark, data_dir, (lines.UNIGRAM,))[0]


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts(spark, data_dir, (lines.NGRAM,))[0]


def pvalues(spark: SparkSession, data_dir: str):
    """Parsed p-value rows and rejected lines."""
    return lines.parse_pvalues(read_table(spark, data_dir, "pvalue_lines").select("symbol", "line"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon_source.load_lexicon(
        read_table(spark, data_dir, "sentiment_words").select("term", "weight"))[0]


def index_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.clean_index_days(
        read_table(spark, data_dir, "index_days")
        .select("symbol", "trade_date", "rise_or_down", "index_price"))


def labels(spark: SparkSession, data_dir: str, rate: float = 0.5) -> DataFrame:
    return market.label_moves(index_days(spark, data_dir), rate)


def news_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "news_items"))


def news_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.distinct_news_days(news_items(spark, data_dir).select("symbol", "news_date"))


def fetched_pages(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    pages = read_table(spark, data_dir, "fetched_pages")
    return spread(pages.where(pages.feed == feed) if feed else pages)


def quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "quote_lines"))
