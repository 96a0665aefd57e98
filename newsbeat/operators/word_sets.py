"""Combinations of words in articles, and what the market did next."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.stats import chi_square_3x2, chi_square_p_2df
from newsbeat.operators.market import DOWN, UNCHANGE, UP
from newsbeat.operators.partitioning import materialize

LABELS = (UP, UNCHANGE, DOWN)

#: Sets that are counted together.
SETS = 1024


def _marked(articles: DataFrame, words: list[str]) -> DataFrame:
    """``marks``: a line of bits for each word, then for each label, with one bit for each article of a block."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((len(words) + len(LABELS), -(-batch.num_rows // 64) * 64), dtype=bool)
            place = pc.index_in(pc.list_flatten(batch["words"]), value_set=pa.array(words, pa.string()))
            known = place.is_valid().to_numpy(zero_copy_only=False)
            article = pc.list_parent_indices(batch["words"]).to_numpy()
            bits[place.fill_null(0).to_numpy()[known], article[known]] = True
            for i, label in enumerate(LABELS):
                bits[len(words) + i, :batch.num_rows] = pc.equal(batch["label"], label).fill_null(False).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())], ["marks"])
    return articles.select("words", "label").mapInArrow(mark, "marks binary")


def _count(lines: int):
    """Articles of each set, in all and by label, over a task's blocks of ``lines`` lines of bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sets = {}, {}
        for batch in batches:
            for marks, chunk, members in zip(*(batch[name] for name in ("marks", "chunk", "sets"))):
                chunk, bits = chunk.as_py(), np.frombuffer(marks.as_py(), dtype=np.uint64).reshape(lines, -1)
                if chunk not in sets:
                    sets[chunk] = np.array(members.as_py())
                held = reduce(np.bitwise_and, (bits[place] for place in sets[chunk].T))
                found = [held, *(held & bits[lines - len(LABELS) + i] for i in range(len(LABELS)))]
                counts[chunk] = counts.get(chunk, 0) + np.array([np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in found])
        for chunk, numbers in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array(sets[chunk].tolist(), pa.list_(pa.int32())), *map(pa.array, numbers)],
                                             ["places", "articles", *LABELS])
    return count


def word_sets(articles: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sets of two or more words that at least ``min_share`` of all articles hold together, tested against the next move.

    ``articles``: ``words`` (distinct, may be empty) and ``label``, one row per article. ``p_value``
    is the chi-square test of articles with and without the whole set against the three labels.

    Sets grow by one word at a time: two frequent sets that differ in their last word make a larger
    one. Each task counts all sets of one size in its own articles, 64 articles in one step.
    """
    articles = materialize(articles.select("words", "label"), "article-words")
    totals = {label: n for label, n in articles.groupBy("label").count().collect()}  # three labels at most
    total = sum(totals.values())
    frequent = (F.round(F.col("articles") - F.lit(min_share * total), 6) >= 0) & (F.col("articles") > 0)
    # At most the mean number of words in an article, divided by the share.
    words = [row.word for row in articles.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("articles"))
             .where(frequent).orderBy("word").collect()]
    blocks = materialize(_marked(articles, words), "article-marks")
    level = articles.sparkSession.range(len(words)).select(F.array(F.col("id").cast("int")).alias("places"))
    sums = [F.sum(name).alias(name) for name in ("articles", *LABELS)]
    schema = "places array<int>, " + ", ".join(f"{name} bigint" for name in ("articles", *LABELS))
    found = []
    while not found or not level.isEmpty():
        parts = level.select(F.slice("places", F.lit(1), F.size("places") - 1).alias("start"), F.element_at("places", -1).alias("last"))
        larger = (parts.join(parts.withColumnRenamed("last", "next"), "start").where("last < next")
                  .select(F.concat("start", F.array("last", "next")).alias("places")))
        chunks = materialize(larger.withColumn("chunk", F.floor(F.monotonically_increasing_id() / SETS))
                             .groupBy("chunk").agg(F.collect_list("places").alias("sets")), "possible-sets")
        level = materialize(blocks.crossJoin(chunks).mapInArrow(_count(len(words) + len(LABELS)), schema)
                            .groupBy("places").agg(*sums).where(frequent), "word-sets")
        found.append(level)
    chi2 = chi_square_3x2([(F.col(label), F.lit(totals.get(label, 0)) - F.col(label)) for label in LABELS])
    names = F.array(*map(F.lit, words)).cast("array<string>")
    return reduce(DataFrame.unionByName, found).select(
        F.array_join(F.transform("places", lambda place: F.get(names, place)), " ").alias("terms"), "articles",
        F.col(UP).alias("up"), F.col(UNCHANGE).alias("unchange"), F.col(DOWN).alias("down"), chi_square_p_2df(chi2).alias("p_value"))
