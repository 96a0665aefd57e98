"""Where an interrupted crawl has to go on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.operators.partitioning import materialize


def latest_links(links: DataFrame) -> DataFrame:
    """One row per url of ``(url, fetched_at, page_id, next_url)``: that of its latest fetch."""
    latest = F.max(F.struct("fetched_at", "page_id", "next_url"))
    return (links.where(F.col("url").isNotNull()).groupBy("url").agg(latest.alias("latest"))
            .select("url", "latest.fetched_at", "latest.next_url"))


def resume_points(links: DataFrame) -> DataFrame:
    """Urls that stored pages lead to but that are not stored, with the pages behind each.

    ``links`` has one row per stored page: ``url, fetched_at, next_url``. Every page points at
    its next url, and in each pass at what that one points at, so the distance covered doubles
    and chains of n pages take about log2(n) passes. Pages at a distance that a pass
    cannot settle imply others at each shorter distance. So once a pass settles nothing, the
    rest link in circles or lead into one, and count nowhere.
    """
    stored = links.select(F.col("url").alias("to"), F.lit(True).alias("open"))
    ahead = materialize(links.withColumnRenamed("next_url", "to").join(stored, "to", "left")
                        .select("url", "fetched_at", "to", F.coalesce("open", F.lit(False)).alias("open")), "crawl-links")
    left = ahead.where("open").count()
    while left:
        onward = ahead.select(F.col("url").alias("to"), F.col("to").alias("onward"), F.col("open").alias("still_open"))
        moved = ahead.where("open").join(onward, "to").select("url", "fetched_at", F.col("onward").alias("to"),
                                                              F.col("still_open").alias("open"))
        ahead = materialize(ahead.where("NOT open").unionByName(moved), "crawl-links")
        before, left = left, ahead.where("open").count()
        if left == before:
            break
    return (ahead.where("NOT open AND to IS NOT NULL").groupBy(F.col("to").alias("next_url"))
            .agg(F.count(F.lit(1)).alias("pages"), F.max("fetched_at").alias("last_fetched_at")))
