"""Readers for per-file text layouts: daily news files and numbered quote files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsbeat.functions import quotes as q
from newsbeat.operators.partitioning import materialize


def read_daily_news(spark: SparkSession, root: str) -> DataFrame:
    """``root/<symbol>/<YYYYMMDD>.txt`` files as ``(symbol, news_date, text)``, one row per file.

    Each file is read whole, so the text is its exact content, newlines included.
    """
    raw = spark.read.text(f"{root.rstrip('/')}/*/*.txt", wholetext=True)
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("symbol"),
        F.try_to_date(F.regexp_extract(F.col("_metadata.file_name"), r"^(\d{8})\.txt$", 1), "yyyyMMdd")
        .alias("news_date"),
        F.col("value").alias("text"))


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of text files with their 1-based line number in the file.

    Files are read line by line in splits, not whole. Within a split the lines
    keep file order; the split's start offset orders the splits of a file, and
    per-split line counts give each split's first line number. The scan is
    checkpointed once so both passes see the same rows.
    """
    raw = (spark.read.option("lineSep", "\n").text(pattern)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("_mid"), "value"))
    raw = materialize(raw)
    splits = raw.groupBy("file_path", "block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (raw.join(offsets, ["file_path", "block"])
            .select("file_path", "file_name",
                    (F.col("_off") + F.col("_mid") - F.col("_first") + 1).alias("line_no"), "value"))


def read_quote_files(spark: SparkSession, root: str) -> DataFrame:
    """Numbered headerless quote files ``<slot>.csv`` as ``(slot, line_no, fields)``.

    The slot comes from the file name (a BOM in the name is ignored); fields
    drop a leading BOM and one trailing comma before splitting on commas.
    """
    lines = read_numbered_lines(spark, f"{root.rstrip('/')}/*.csv")
    name = F.regexp_replace(F.col("file_name"), q.BOM, "")
    return lines.select(
        F.regexp_extract(name, r"^(\d+)\.csv$", 1).try_cast("bigint").alias("slot"),
        F.col("line_no").cast("bigint").alias("line_no"),
        q.record_fields(F.col("value")).alias("fields"))
