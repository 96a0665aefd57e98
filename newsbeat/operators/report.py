"""Report values: option strategy text, display formats and chart series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.operators.market import DOWN, UNCHANGE, UP

# Option strategy recommended for each forecast direction, as the report words it.
STRATEGY_TEXT = {
    UP: "short a put or long a call",
    UNCHANGE: "make a Strangle(short put and short call)",
    DOWN: "short a call or buy a put",
}

# Scatter colours of the sentiment-by-outcome chart.
CLASS_COLOR = {UP: "red", UNCHANGE: "green", DOWN: "blue"}


def _lookup(col: Column, mapping: dict) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = (F.when(col == key, F.lit(value)) if expr is None
                else expr.when(col == key, F.lit(value)))
    return expr.otherwise(F.lit(None).cast("string"))


def strategy(predicted: Column) -> Column:
    """Strategy text for UP, UNCHANGE or DOWN; null for anything else."""
    return _lookup(predicted, STRATEGY_TEXT)


def class_color(label: Column) -> Column:
    return _lookup(label, CLASS_COLOR)


def recommend_strategy(forecast: DataFrame) -> DataFrame:
    return forecast.select("symbol", "predicted", strategy(F.col("predicted")).alias("strategy"))


def price_text(price: Column) -> Column:
    """Two decimals, no grouping, half-up from the shortest decimal form of the double."""
    return F.when(price.isNull(), F.lit(None).cast("string")).otherwise(
        price.cast("string").cast("decimal(38,18)").cast("decimal(38,2)").cast("string"))


def format_report_values(prices: DataFrame) -> DataFrame:
    """``YYYY/MM/DD`` dates and two-decimal prices of the price series."""
    return prices.select(
        "symbol", "trade_date",
        F.date_format("trade_date", "yyyy/MM/dd").alias("date_text"),
        price_text(F.col("index_price")).alias("price_text"))
