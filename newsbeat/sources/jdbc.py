"""Daily index tables kept in a SQL database, one table per index.

Each table holds ``dateT`` (``YYYYMMDD`` text), ``riseOrDown`` and
``index_price``; the table name is the index symbol. Every table is read through
Spark's JDBC source, so the column projection reaches the database, and the
results are unioned into the ``index_days`` layout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_index_table(spark: SparkSession, url: str, symbol: str, properties: dict | None = None) -> DataFrame:
    """One index's table as ``(symbol, trade_date, rise_or_down, index_price)``; rows kept as stored."""
    raw = spark.read.jdbc(url, symbol, properties=properties or {})
    return raw.select(
        F.lit(symbol).alias("symbol"),
        F.try_to_date(F.col("dateT").cast("string"), "yyyyMMdd").alias("trade_date"),
        F.col("riseOrDown").cast("double").alias("rise_or_down"),
        F.col("index_price").cast("double").alias("index_price"))


def read_index_tables(spark: SparkSession, url: str, symbols: list[str],
                      properties: dict | None = None) -> DataFrame:
    """All listed index tables as one DataFrame (UNION ALL, repeats kept)."""
    frames = [read_index_table(spark, url, s, properties) for s in symbols]
    return reduce(DataFrame.unionByName, frames)
