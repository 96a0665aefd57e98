"""Term vocabularies and per-day term vectors of the term model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.operators.ordering import global_rank


def index_vocabulary(terms: DataFrame) -> DataFrame:
    """Vector position of each distinct (symbol, term): its 0-based rank in binary order.

    Positions come from one distributed global sort; each symbol's first
    position (a per-symbol minimum) is subtracted, so no single task has to
    sort a whole vocabulary.
    """
    ranked = global_rank(terms.select("symbol", "term").distinct(), ["symbol", "term"], "_r")
    first = ranked.groupBy("symbol").agg(F.min("_r").alias("_first"))
    return (ranked.join(first, "symbol")
            .select("symbol", "term", (F.col("_r") - F.col("_first")).cast("int").alias("idx")))


def vocabulary_size(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.groupBy("symbol").agg(F.count(F.lit(1)).cast("int").alias("size"))


def fill_term_matrix(days: DataFrame, vocabulary: DataFrame, cells: DataFrame) -> DataFrame:
    """Dense day x vocabulary matrix: ``x`` = the cell's count, 0 where absent.

    Its size is days times vocabulary by definition; :func:`term_vectors` is
    the sparse form the model uses.
    """
    grid = days.select("symbol", "news_date").join(vocabulary.select("symbol", "term"), "symbol")
    return (grid.join(cells.select("symbol", "news_date", "term", "x"), ["symbol", "news_date", "term"], "left")
            .select("symbol", "news_date", "term", F.coalesce("x", F.lit(0)).cast("bigint").alias("x")))


def normalize_term_counts(cells: DataFrame) -> DataFrame:
    """Each non-zero cell divided by its day's total (L1 normalisation)."""
    nz = cells.where(F.col("x") != 0)
    day = Window.partitionBy("symbol", "news_date")
    return nz.select("symbol", "news_date", "term",
                     (F.col("x") / F.sum("x").over(day)).cast("double").alias("share"))


def term_vectors(days: DataFrame, vocabulary_idx: DataFrame, cells: DataFrame) -> DataFrame:
    """Sparse vector per day: vocabulary size, ascending indices, values as doubles."""
    sizes = vocabulary_size(vocabulary_idx)
    nz = (cells.where(F.col("x") != 0)
          .join(vocabulary_idx, ["symbol", "term"])
          .groupBy("symbol", "news_date")
          .agg(F.array_sort(F.collect_list(F.struct("idx", F.col("x").cast("double").alias("x")))).alias("_v")))
    return (days.select("symbol", "news_date").join(nz, ["symbol", "news_date"], "left")
            .join(sizes, "symbol", "left")
            .select("symbol", "news_date", F.coalesce("size", F.lit(0)).cast("int").alias("size"),
                    F.coalesce(F.transform("_v", lambda s: s["idx"]), F.array().cast("array<int>")).alias("indices"),
                    F.coalesce(F.transform("_v", lambda s: s["x"]), F.array().cast("array<double>")).alias("values")))
