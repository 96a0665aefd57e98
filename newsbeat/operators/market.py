"""Index days, move labels and the alignment of news days with trading days.

The daily index table is small and fixed in size (indexes x trading days), so
per-index windows over it are cheap. News-side tables grow with the data; they
only ever meet the index side through equi-joins against bounded calendars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.operators.partitioning import bounded_broadcast

UP, UNCHANGE, DOWN = "UP", "UNCHANGE", "DOWN"
CLASSES = (UP, UNCHANGE, DOWN)


def clean_index_days(index_days: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date).

    Exact repeats count once; when a day still has several rows, the one with
    the greatest ``index_price``, then greatest ``rise_or_down`` wins, nulls
    losing to values.
    """
    best = F.max_by(
        F.struct("rise_or_down", "index_price"),
        F.struct(F.col("index_price").isNotNull(), "index_price",
                 F.col("rise_or_down").isNotNull(), "rise_or_down"),
    )
    return (index_days.groupBy("symbol", "trade_date")
            .agg(best.alias("_b"))
            .select("symbol", "trade_date", "_b.rise_or_down", "_b.index_price"))


def move_threshold(days: DataFrame, rate: float = 0.5) -> DataFrame:
    """``rate`` x population standard deviation of each index's daily changes.

    Uses the whole history, as the labels are meant to, and rounds to nine
    places so that summation order can never flip a boundary day.
    """
    return (days.groupBy("symbol")
            .agg(F.round(F.stddev_pop("rise_or_down") * F.lit(rate), 9).alias("threshold")))


def label_moves(days: DataFrame, rate: float = 0.5) -> DataFrame:
    """Label each index day UP, DOWN or UNCHANGE against its index's threshold.

    ``|x| >= threshold`` is a move: UP when ``x > 0``, otherwise DOWN (so a zero
    change with a zero threshold is DOWN). Smaller changes are UNCHANGE and a
    null change has a null label. ``days`` must already be one row per day.
    """
    # One row per index: small, and adaptive execution broadcasts it at run time.
    thresholds = move_threshold(days, rate)
    x = F.col("rise_or_down")
    moved = F.abs(x) >= F.col("threshold")
    label = (F.when(x.isNull() | F.col("threshold").isNull(), F.lit(None))
             .when(moved & (x > 0), F.lit(UP))
             .when(moved, F.lit(DOWN))
             .otherwise(F.lit(UNCHANGE)))
    return (days.join(thresholds, "symbol", "left")
            .select("symbol", "trade_date", "rise_or_down", "index_price",
                    label.alias("label")))


def next_trading_label(labels: DataFrame) -> DataFrame:
    """Date and label of the following index day of the same index; null on the last."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return labels.select(
        "symbol", "trade_date",
        F.lead("trade_date").over(w).alias("next_date"),
        F.lead("label").over(w).alias("next_label"),
    )


def asof_calendar(labels: DataFrame) -> DataFrame:
    """Map every calendar day to the first index day strictly after it.

    For consecutive index days ``t0 < t1`` all days in ``[t0, t1)`` map to
    ``t1``. Days before the first index day and from the last one on have no
    entry. The result is bounded by indexes x calendar span, whatever the news
    volume, which keeps the as-of lookup a plain equi-join.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    spans = (labels.select("symbol", "trade_date", "label",
                           F.lag("trade_date").over(w).alias("prev_date"))
             .where(F.col("prev_date").isNotNull()))
    return spans.select(
        "symbol",
        F.explode(F.sequence("prev_date", F.date_sub("trade_date", 1))).alias("day"),
        F.col("trade_date").alias("label_date"),
        "label",
    )


def align_asof(news_days: DataFrame, labels: DataFrame) -> DataFrame:
    """Give each (symbol, news_date) the label of the first index day strictly after it.

    Friday, Saturday and Sunday news all take Monday's label. Days before the
    first index day, on or after the last, or of indexes without index days get
    nulls. One output row per input row.
    """
    cal = bounded_broadcast(asof_calendar(labels).withColumnRenamed("day", "news_date"))
    return news_days.join(cal, ["symbol", "news_date"], "left")


def align_exact(news_days: DataFrame, labels: DataFrame) -> DataFrame:
    """Next index day's label for news days that are index days; null otherwise."""
    nxt = bounded_broadcast(
        next_trading_label(labels).select("symbol", F.col("trade_date").alias("news_date"),
                                          F.col("next_label").alias("label")))
    return news_days.join(nxt, ["symbol", "news_date"], "left")


def distinct_news_days(news_items: DataFrame) -> DataFrame:
    return news_items.select("symbol", "news_date").distinct()


def class_day_totals(news_days: DataFrame, labels: DataFrame) -> DataFrame:
    """News days per next-day class, three rows per index that has index days.

    A day's class is its as-of label, except that days before the index's first
    index day take the label of its second index day (the totals of the
    chi-square test are built this way). Unclassified days are not counted.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    ranked = labels.select("symbol", "trade_date", "label",
                           F.row_number().over(w).alias("_rn"))
    bounds = (
        ranked.groupBy("symbol").agg(
            F.min("trade_date").alias("first_day"),
            F.max_by(F.when(F.col("_rn") == 2, F.col("label")),
                     F.when(F.col("_rn") == 2, F.lit(1)).otherwise(F.lit(0))).alias("second_label"),
            F.max(F.col("_rn")).alias("_n")))
    bounds = bounds.withColumn(
        "second_label", F.when(F.col("_n") >= 2, F.col("second_label")))
    aligned = align_asof(news_days, labels).join(bounds, "symbol", "left")
    cls = F.when(F.col("news_date") < F.col("first_day"), F.col("second_label")).otherwise(F.col("label"))
    counts = (aligned.select("symbol", cls.alias("label"))
              .where(F.col("label").isNotNull())
              .groupBy("symbol", "label").agg(F.count(F.lit(1)).alias("days")))
    grid = bounds.select("symbol", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("label"))
    return (grid.join(counts, ["symbol", "label"], "left")
            .select("symbol", "label", F.coalesce("days", F.lit(0)).cast("bigint").alias("days")))


def recent_prices(days: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` latest index days of each index; rank 1 is the latest."""
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    return (days.select("symbol", "trade_date", "index_price",
                        F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def next_day_label_lookup(labels: DataFrame, date: str) -> DataFrame:
    """For one date, each index's label of the following index day.

    Indexes for which the date is not an index day, or is the last one, give no row.
    """
    return (next_trading_label(labels)
            .where((F.col("trade_date") == F.to_date(F.lit(date))) & F.col("next_date").isNotNull())
            .select("symbol", F.col("next_label").alias("label")))
