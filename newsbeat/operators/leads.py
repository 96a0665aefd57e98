"""Whether news sentiment leads or follows the markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.operators.market import asof_calendar


def lead_lag(daily: DataFrame, days: DataFrame, most_lag: int = 5) -> DataFrame:
    """Correlation of every index's news with every index's daily changes, up to ``most_lag`` index days apart.

    ``daily``: ``symbol, news_date, positive, negative``. ``days``: ``symbol, trade_date, rise_or_down``.
    News counts towards the next index day of the priced index, and days without news are left
    out. At lag 0 that day's own change is compared, at lag 1 the change of the index day after
    it, at -1 that of the one before. A pair of indexes without common days has ``days`` 0 and no
    correlation; nor has one whose sentiment or changes are all equal.

    All intermediate tables are bounded by pairs of indexes times calendar days.
    """
    calendar = asof_calendar(days.select("symbol", "trade_date", F.lit(None).cast("string").alias("label")))
    calendar = calendar.select(F.col("symbol").alias("price_symbol"), F.col("day").alias("news_date"),
                               F.col("label_date").alias("trade_date"))
    nets = (daily.select(F.col("symbol").alias("news_symbol"), "news_date", (F.col("positive") - F.col("negative")).alias("net"))
            .join(calendar, "news_date").groupBy("news_symbol", "price_symbol", "trade_date").agg(F.sum("net").alias("net")))

    place = F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date"))
    placed = days.select(F.col("symbol").alias("price_symbol"), "trade_date", "rise_or_down", place.alias("place"))
    lags = F.sequence(F.lit(-most_lag), F.lit(most_lag))
    wanted = (nets.join(placed.select("price_symbol", "trade_date", "place"), ["price_symbol", "trade_date"])
              .select("news_symbol", "price_symbol", "net", "place", F.explode(lags).alias("lag"))
              .withColumn("place", F.col("place") + F.col("lag")))
    pairs = wanted.join(placed.where("rise_or_down IS NOT NULL").select("price_symbol", "place", "rise_or_down"),
                        ["price_symbol", "place"])
    varied = (F.min("net") < F.max("net")) & (F.min("rise_or_down") < F.max("rise_or_down"))
    spread = F.stddev_pop("net") * F.stddev_pop("rise_or_down")
    found = pairs.groupBy("news_symbol", "price_symbol", "lag").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(varied, F.try_divide(F.covar_pop("net", "rise_or_down"), spread)).alias("correlation"))

    priced = days.agg(F.collect_set("symbol").alias("symbols")).scalar()
    grid = (daily.select(F.col("symbol").alias("news_symbol")).distinct()
            .select("news_symbol", F.explode(priced).alias("price_symbol"))
            .select("news_symbol", "price_symbol", F.explode(lags).alias("lag")))
    return (grid.join(found, ["news_symbol", "price_symbol", "lag"], "left")
            .select("news_symbol", "price_symbol", "lag", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), "correlation"))
