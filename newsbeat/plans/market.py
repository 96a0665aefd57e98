"""Jobs over the daily index table: thresholds, labels and news-day alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsbeat.operators import market
from newsbeat.plans import inputs


def move_threshold(spark: SparkSession, data_dir: str, rate: float = 0.5) -> DataFrame:
    """Per index: rate x population standard deviation of its daily changes."""
    return market.move_threshold(inputs.index_days(spark, data_dir), rate)


def label_moves(spark: SparkSession, data_dir: str, rate: float = 0.5) -> DataFrame:
    """UP / UNCHANGE / DOWN label of every index day."""
    return inputs.labels(spark, data_dir, rate).select("symbol", "trade_date", "rise_or_down", "label")


def next_trading_label(spark: SparkSession, data_dir: str, rate: float = 0.5) -> DataFrame:
    """Each index day with the date and label of the following index day."""
    return market.next_trading_label(inputs.labels(spark, data_dir, rate))


def align_exact(spark: SparkSession, data_dir: str, rate: float = 0.5) -> DataFrame:
    """News days that are index days get the next index day's label; others null."""
    return market.align_exact(inputs.news_days(spark, data_dir), inputs.labels(spark, data_dir, rate))


def align_asof(spark: SparkSession, data_dir: str, rate: float = 0.5) -> DataFrame:
    """News days get the label of the first index day strictly after them."""
    return market.align_asof(inputs.news_days(spark, data_dir), inputs.labels(spark, data_dir, rate))


def class_day_totals(spark: SparkSession, data_dir: str, rate: float = 0.5) -> DataFrame:
    """News days per index and next-day class (the chi-square class totals)."""
    return market.class_day_totals(inputs.news_days(spark, data_dir), inputs.labels(spark, data_dir, rate))


def recent_prices(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The latest ``k`` price rows of each index, rank 1 the latest."""
    return market.recent_prices(inputs.index_days(spark, data_dir), k)


def next_day_label_lookup(spark: SparkSession, data_dir: str, date: str = "2014-09-24",
                          rate: float = 0.5) -> DataFrame:
    """Each index's label of the index day following ``date``."""
    return market.next_day_label_lookup(inputs.labels(spark, data_dir, rate), date)


# DuckDB statements of the same results over the raw tables, used as test oracles.
INDEX_DAYS_CTE = """
WITH ranked AS (
  SELECT symbol, trade_date, rise_or_down, index_price,
         row_number() OVER (PARTITION BY symbol, trade_date
                            ORDER BY index_price DESC NULLS LAST, rise_or_down DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT symbol, trade_date, rise_or_down, index_price FROM index_days)
), days AS (
  SELECT symbol, trade_date, rise_or_down, index_price FROM ranked WHERE rn = 1
)"""

MOVE_THRESHOLD_SQL = INDEX_DAYS_CTE + """
SELECT symbol, round(stddev_pop(rise_or_down) * 0.5, 9) AS threshold FROM days GROUP BY symbol
"""


def labels_cte(rate: float) -> str:
    """``days``, ``thr`` and ``labels`` common table expressions at threshold ``rate``."""
    return INDEX_DAYS_CTE + f""",
thr AS (SELECT symbol, round(stddev_pop(rise_or_down) * {rate}, 9) AS threshold FROM days GROUP BY symbol),
labels AS (
  SELECT d.symbol, d.trade_date, d.rise_or_down, d.index_price,
         CASE WHEN d.rise_or_down IS NULL OR t.threshold IS NULL THEN NULL
              WHEN abs(d.rise_or_down) >= t.threshold AND d.rise_or_down > 0 THEN 'UP'
              WHEN abs(d.rise_or_down) >= t.threshold THEN 'DOWN'
              ELSE 'UNCHANGE' END AS label
  FROM days d LEFT JOIN thr t USING (symbol)
),
firsts AS (SELECT symbol, min(trade_date) AS first_day FROM labels GROUP BY symbol)"""


def asof_cte(name: str, source: str) -> str:
    """``name``: rows of ``source`` with the as-of ``label_date`` and ``label`` attached."""
    return f""",
{name}_dated AS (
  SELECT s.*, (SELECT min(l.trade_date) FROM labels l
               WHERE l.symbol = s.symbol AND l.trade_date > s.news_date AND s.news_date >= f.first_day) AS label_date
  FROM {source} s LEFT JOIN firsts f USING (symbol)
),
{name} AS (
  SELECT d.*, l.label FROM {name}_dated d LEFT JOIN labels l ON l.symbol = d.symbol AND l.trade_date = d.label_date
)"""


LABELS_CTE = labels_cte(0.5)

LABEL_MOVES_SQL = LABELS_CTE + """
SELECT symbol, trade_date, rise_or_down, label FROM labels
"""

NEXT_TRADING_LABEL_SQL = LABELS_CTE + """
SELECT symbol, trade_date,
       lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_date,
       lead(label) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_label
FROM labels
"""

ALIGN_ASOF_SQL = LABELS_CTE + """,
news_days AS (SELECT DISTINCT symbol, news_date FROM news_items)""" + asof_cte("aligned", "news_days") + """
SELECT symbol, news_date, label_date, label FROM aligned
"""

CLASS_DAY_TOTALS_SQL = LABELS_CTE + """,
news_days AS (SELECT DISTINCT symbol, news_date FROM news_items)""" + asof_cte("aligned", "news_days") + """,
second AS (
  SELECT symbol, label AS second_label FROM (
    SELECT symbol, label, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM labels)
  WHERE rn = 2
),
classed AS (
  SELECT a.symbol, CASE WHEN a.news_date < f.first_day THEN s.second_label ELSE a.label END AS label
  FROM aligned a JOIN firsts f USING (symbol) LEFT JOIN second s USING (symbol)
),
grid AS (SELECT symbol, unnest(['UP', 'UNCHANGE', 'DOWN']) AS label FROM firsts)
SELECT g.symbol, g.label, CAST(count(c.label) AS BIGINT) AS days
FROM grid g LEFT JOIN classed c ON c.symbol = g.symbol AND c.label = g.label
GROUP BY g.symbol, g.label
"""

ALIGN_EXACT_SQL = LABELS_CTE + """,
news_days AS (SELECT DISTINCT symbol, news_date FROM news_items),
nxt AS (SELECT symbol, trade_date, lead(label) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_label
        FROM labels)
SELECT n.symbol, n.news_date, x.next_label AS label
FROM news_days n LEFT JOIN nxt x ON x.symbol = n.symbol AND x.trade_date = n.news_date
"""

RECENT_PRICES_SQL = INDEX_DAYS_CTE + """
SELECT symbol, trade_date, index_price, rank FROM (
  SELECT symbol, trade_date, index_price,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS INTEGER) AS rank
  FROM days) WHERE rank <= 30
"""

NEXT_DAY_LABEL_LOOKUP_SQL = LABELS_CTE + """
SELECT symbol, next_label AS label FROM (
  SELECT symbol, trade_date, lead(trade_date) OVER w AS next_date, lead(label) OVER w AS next_label
  FROM labels WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
WHERE trade_date = DATE '2014-09-24' AND next_date IS NOT NULL
"""
