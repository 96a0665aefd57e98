"""Streaming daily news buckets and daily sentiment.

Arriving articles are appended to a store partitioned by publication day. There
is no watermark: an article stored months after its day still lands in that
day's bucket, and a day's text is rebuilt from its bucket on read. The result
equals the batch corpus however the input is batched, stopped or restarted.

Sentiment is kept as partial sums: every micro-batch adds the words and scores of its
articles per index and day, and a reader adds up the batches. A late article thus
changes its day by a new row, and nothing is counted twice: sums carry the number of
their batch and of the attempt that wrote them, a finished attempt is listed, and one
attempt counts for each batch. So a batch that is repeated after a stop does no harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.operators.corpus import build_daily_corpus
from newsbeat.operators.sentiment import article_sentiment
from newsbeat.plans import inputs
from newsbeat.session import scratch_dir
from newsbeat.sources.tables import table_path
from newsbeat.streaming.common import read_stream, run_batches, run_to_parquet

ARTICLE_COLUMNS = ["item_id", "symbol", "feed", "news_date", "title", "summary", "stored_at"]


def bucket_articles(spark: SparkSession, source: str, store: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Append newly arrived articles under ``source`` to ``store``, partitioned by news_date."""
    schema = spark.read.parquet(source).select(*ARTICLE_COLUMNS).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger).select(*ARTICLE_COLUMNS)
    run_to_parquet(stream, store, checkpoint, partition_by=["news_date"])


def read_daily_news(spark: SparkSession, store: str) -> DataFrame:
    """Day texts of the bucketed store, as the batch corpus renders them."""
    return build_daily_corpus(spark.read.parquet(store))


def stream_daily_news(spark: SparkSession, data_dir: str, store: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream the stored news articles into daily buckets and return the day texts."""
    work = None if store and checkpoint else scratch_dir(spark, "daily-news")
    store = store or f"{work}/store"
    checkpoint = checkpoint or f"{work}/checkpoint"
    bucket_articles(spark, table_path(data_dir, "news_items"), store, checkpoint)
    return read_daily_news(spark, store)


def add_sentiment(articles: DataFrame, lexicon: DataFrame, store: str, batch: int) -> None:
    """Append the sums of one batch of articles to ``store``, then list the attempt as finished."""
    attempt = uuid.uuid4().hex
    sums = article_sentiment(articles, lexicon)
    sums.select(F.lit(batch).cast("bigint").alias("batch"), F.lit(attempt).alias("attempt"), "*").write.mode("append").parquet(
        f"{store}/sums")
    articles.sparkSession.createDataFrame([(batch, attempt)], "batch bigint, attempt string").coalesce(1).write.mode(
        "append").parquet(f"{store}/finished")


def score_articles(spark: SparkSession, source: str, lexicon: DataFrame, store: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Add the sentiment of newly arrived articles under ``source`` to ``store``."""
    schema = spark.read.parquet(source).select(*ARTICLE_COLUMNS).schema
    stream = read_stream(spark, source, schema, max_files_per_trigger).select("symbol", "news_date", "title", "summary")
    run_batches(stream, lambda articles, batch: add_sentiment(articles, lexicon, store, batch), checkpoint)


def read_news_sentiment(spark: SparkSession, store: str) -> DataFrame:
    """Words and scores per index and day over all articles so far."""
    finished = spark.read.parquet(f"{store}/finished").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (spark.read.parquet(f"{store}/sums").join(finished, ["batch", "attempt"], "left_semi")
            .groupBy("symbol", "news_date")
            .agg(*[F.sum(name).alias(name) for name in ("words", "positive", "negative")]))


def stream_news_sentiment(spark: SparkSession, data_dir: str, store: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Stream the stored news articles into daily sentiment and return its current state."""
    work = None if store and checkpoint else scratch_dir(spark, "news-sentiment")
    store = store or f"{work}/store"
    score_articles(spark, table_path(data_dir, "news_items"), inputs.lexicon(spark, data_dir), store,
                   checkpoint or f"{work}/checkpoint")
    return read_news_sentiment(spark, store)
