"""Readers for the stored input tables.

Every table is one Parquet dataset under a data folder. Reads are lazy and
column-pruned by Catalyst, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "index_days",       # daily index table, one row per index and trading day
    "sentiment_words",  # sentiment lexicon (term, signed weight)
    "pvalue_lines",     # saved p-value files of term selection, one text line per row
    "count_lines",      # n-gram count files, one text line per row
    "news_items",       # stored news articles
    "fetched_pages",    # stored HTTP response bodies of the crawlers
    "quote_lines",      # quote series CSV files, one record per row
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
