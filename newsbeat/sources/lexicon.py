"""Sentiment lexicon loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_lexicon(words: DataFrame):
    """One signed weight per term, as ``(lexicon, rejected)``.

    Rows with a null weight are ignored. Terms are compared exactly (case,
    spaces and accents count). A term whose rows carry two or more different
    weights is rejected, so a lexicon join can never fan out; ``rejected`` lists
    those terms with their distinct weights for reporting.
    """
    grouped = (words.where(F.col("weight").isNotNull())
               .groupBy("term")
               .agg(F.min("weight").alias("weight"),
                    F.max("weight").alias("_hi"),
                    F.collect_set("weight").alias("weights")))
    lexicon = grouped.where(F.col("weight") == F.col("_hi")).select("term", "weight")
    rejected = (grouped.where(F.col("weight") != F.col("_hi"))
                .select("term", F.array_sort("weights").alias("weights")))
    return lexicon, rejected
