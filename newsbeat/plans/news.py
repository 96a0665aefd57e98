"""News ingest jobs over stored search and archive pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.operators import crawl, news, pages
from newsbeat.plans import inputs
from newsbeat.sinks.files import write_table


def _search(spark, data_dir):
    return pages.extract_search_news(inputs.fetched_pages(spark, data_dir, news.SEARCH))


def _archive(spark, data_dir):
    return pages.extract_archive_news(inputs.fetched_pages(spark, data_dir, news.ARCHIVE))


def extract_search_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return _search(spark, data_dir)


def extract_archive_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return _archive(spark, data_dir)


def extract_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_next_links(inputs.fetched_pages(spark, data_dir, news.SEARCH))


def resume_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search pages that an interrupted crawl has to fetch next, with the stored pages that lead to each."""
    fetched = inputs.fetched_pages(spark, data_dir, news.SEARCH)
    page = ["url", "fetched_at", "page_id"]
    # A page without a link still counts: fetched last, it ends its chain.
    links = pages.extract_next_links(fetched, tuple(page)).unionByName(
        fetched.select(*page, F.lit(None).cast("string").alias("next_url")))
    return crawl.resume_points(crawl.latest_links(links))


def take_until_stop_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.stop_rows_union(_search(spark, data_dir), _archive(spark, data_dir))


def drop_cjk_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.drop_cjk_headlines(_search(spark, data_dir)).select(
        "page_id", "pos", "title", "byline", "summary")


def parse_absolute_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.parse_absolute_dates(_search(spark, data_dir), _archive(spark, data_dir))


def resolve_relative_dates(spark: SparkSession, data_dir: str, units: str = "legacy") -> DataFrame:
    """Publication days of relative search bylines; ``units="calendar"`` corrects the arithmetic."""
    return news.resolve_relative_dates(_search(spark, data_dir), units)


def ingest_search_news(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated search articles; optionally appended to the daily news store by symbol and day."""
    out = news.ingest_search(_search(spark, data_dir))
    if out_dir:
        write_table(out, out_dir, partition_by=["symbol", "news_date"], mode="append",
                    cluster_by=["page_id", "pos"])
    return out


def ingest_archive_news(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated archive articles; optionally appended to the daily news store by symbol and day."""
    out = news.ingest_archive(_archive(spark, data_dir))
    if out_dir:
        write_table(out, out_dir, partition_by=["symbol", "news_date"], mode="append",
                    cluster_by=["page_id", "pos"])
    return out


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.union_sources(ingest_search_news(spark, data_dir), ingest_archive_news(spark, data_dir))
