"""Spelling variants: words one edit apart, grouped under the far more frequent form.

Comparing all words with each other is out of the question, so candidates meet in
an index of pivotal bigrams. Bigrams are ordered from rare to frequent. A word's
prefix is its three rarest bigrams, with ties, and its pivots are the two of them
that do not overlap and are rarest together. One edit can destroy only one pivot, and
the other is then in the prefix of one of the two words, at the same distance from
the end that the edit spared.

That distance limits where to look, and the text there does so further. The edit lies
on one side of the surviving pivot, so the words agree on the other side, and on one
half of what remains on the edit's side. Index keys hold both, which leaves a few
candidates for each word, and an exact edit distance decides.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.operators.partitioning import materialize

#: Bigrams are counted in this many classes, so that the table of counts has a fixed size for any script.
GRAM_CLASSES = 1 << 16

#: Bigrams in a prefix: one edit destroys two at most.
PREFIX = 3

#: Shorter words have no two pivots.
SHORTEST = 4

#: Longer words are listed by their halves, which tell enough, since a bigram may stand in them very often.
LONGEST = 64


def _gram_class(gram: str) -> int:
    return zlib.crc32(gram.encode()) % GRAM_CLASSES


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many bigrams of this task's words fall into each class."""
    counts = np.zeros(GRAM_CLASSES, dtype=np.int64)
    for batch in batches:
        grams: Counter[tuple[str, str]] = Counter()
        for word in batch.column(0).to_pylist():
            grams.update(zip(word, word[1:]))
        for gram, n in grams.items():
            counts[_gram_class("".join(gram))] += n
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["gram_class", "n"])


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many bigrams of ``words (word)`` fall into each class."""
    counted = words.select("word").mapInArrow(_count_grams, "gram_class int, n bigint").groupBy("gram_class").agg(F.sum("n"))
    counts = np.zeros(GRAM_CLASSES, dtype=np.int64)
    for gram_class, n in counted.collect():  # one row for each class at most
        counts[gram_class] = n
    return counts


def choose_pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two cheapest bigrams that do not overlap, of ``(position, cost)`` in order of position.

    The best pair that ends at a bigram takes the cheapest one that lies wholly before it.
    """
    best, chosen, before, cheapest = None, (0, 0), 0, None
    for position, cost in grams:
        while grams[before][0] <= position - 2:
            if cheapest is None or grams[before][1] < cheapest[1]:
                cheapest = grams[before]
            before += 1
        if cheapest is not None and (best is None or cheapest[1] + cost < best):
            best, chosen = cheapest[1] + cost, (cheapest[0], position)
    return chosen


def _half_keys(side: str, word: str, at: int, length: int) -> tuple[str, str]:
    """Keys for a bigram ``at`` a place of a word, seen from the end that agrees, among words of ``length``."""
    rest = length - at - 2
    half = rest // 2
    start = f"{side}{length},{at},"
    return f"{start}{word[:at + 2 + half]}", f"{start}{word[:at + 2]},{word[len(word) - rest + half:]}"


def index_keys(word: str, order: list[int]) -> tuple[list[str], list[str], int]:
    """The keys that a word asks for by its pivots, those it is listed under by its prefix, and its prefix's last bigram.

    ``order`` holds each bigram's place in the order from rare to frequent.
    """
    length, turned = len(word), word[::-1]
    last = sorted(order)[PREFIX - 1]
    prefix = [(i, rank) for i, rank in enumerate(order) if rank <= last]
    first, second = choose_pivots(prefix)
    asked, listed = set(), set()
    for n in (length - 1, length, length + 1):
        if n > LONGEST:
            asked.update(_half_keys("=", word, -2, n))  # no bigram, so the halves of the whole word
        else:
            asked.update(_half_keys("<", word, first, n), _half_keys(">", turned, length - second - 2, n))
    if length > LONGEST:
        listed.update(_half_keys("=", word, -2, length))
    else:
        for i, _ in prefix:
            listed.update(_half_keys("<", word, i, length), _half_keys(">", turned, length - i - 2, length))
    return list(asked), list(listed), last


def _index(counts: np.ndarray):
    ranks: dict[str, int] = {}

    def rank(gram: str) -> int:
        if gram not in ranks:
            if len(ranks) > GRAM_CLASSES:
                ranks.clear()
            gram_class = _gram_class(gram)
            ranks[gram] = int(counts[gram_class]) * GRAM_CLASSES + gram_class
        return ranks[gram]

    def index(words: pa.Array) -> pa.Array:
        found = [index_keys(word, [rank(word[i:i + 2]) for i in range(len(word) - 1)]) for word in words.to_pylist()]
        asked, listed, last = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(asked, pa.list_(pa.string())), pa.array(listed, pa.list_(pa.string())),
                                           pa.array(last, pa.int64())], ["asked", "listed", "last"])

    return F.arrow_udf(index, "struct<asked:array<string>, listed:array<string>, last:bigint>")


def _agree(a: str, b: str) -> int:
    """How many characters two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _one_edit(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two different words are one inserted, deleted or replaced character apart."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        start = _agree(x, y)
        out.append(x[start + (len(x) >= len(y)):] == y[start + (len(y) >= len(x)):])
    return pa.array(out, pa.bool_())


def near_words(words: DataFrame) -> DataFrame:
    """``(a, a_n, b, b_n)``: every pair of words one inserted, deleted or replaced character apart, once.

    ``words`` has distinct ``word`` of at least ``SHORTEST`` characters, and ``n``.
    """
    indexed = materialize(words.select("word", "n", _index(gram_counts(words))("word").alias("i")).select("word", "n", "i.*"),
                          "word-index")
    key = lambda name: F.explode(F.transform(name, lambda k: F.xxhash64(k))).alias("key")
    asking = indexed.select(key("asked"), F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("last").alias("a_last"))
    listed = indexed.select(key("listed"), F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("last").alias("b_last"))
    # The pivots of the word whose prefix ends first are sure to be in the other's prefix.
    found = asking.join(listed, "key").where("a_last <= b_last AND a <> b")
    # Spark's distance takes very long for long words, which the second test decides by itself.
    found = found.where((F.length("a") > LONGEST) | (F.levenshtein("a", "b", 1) == 1)).where(F.arrow_udf(_one_edit, "boolean")("a", "b"))
    swap = F.col("a") > F.col("b")
    return found.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("a"),
                        F.when(swap, F.col("b_n")).otherwise(F.col("a_n")).alias("a_n"),
                        F.when(swap, F.col("a")).otherwise(F.col("b")).alias("b"),
                        F.when(swap, F.col("a_n")).otherwise(F.col("b_n")).alias("b_n")).distinct()


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``forms (word, root)`` for up to ``steps`` steps, doubling the distance each time."""
    reached = 1
    while reached < steps:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = materialize(forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        reached *= 2
    return forms


def spelling_forms(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row for each distinct word with its more frequent form, if it has one.

    ``occurrences`` has a row for each time that a ``word`` is found; other columns
    are not read. Words of at least ``least_length`` characters, 4 or more, and
    ``least_count`` occurrences ``n`` are compared, and the others left out, as are
    nulls. ``n_near`` counts the words that one inserted, deleted or replaced character
    leads to. The one with most occurrences (of equals the smallest) is the word's
    ``form`` if it has at least ``ratio`` times as many, given as ``form_n``. ``root``
    follows forms to the last one, and is the word itself if it has none.

    Case and accents count. An empty table gives no rows.
    """
    if least_length < SHORTEST or ratio < 2:
        raise ValueError(f"words need at least {SHORTEST} characters, and forms twice the occurrences")
    words = materialize(occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") >= least_count), "words")
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    nearest = (near_words(words).select(F.inline(both)).groupBy("word")
               .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("top")))
    is_form = -F.col("top.minus") >= ratio * F.col("n")
    formed = materialize(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("top.near")).alias("form"),
        F.when(is_form, -F.col("top.minus")).alias("form_n")), "forms")
    # Each step multiplies the occurrences, so few lead from the rarest word to the most frequent one.
    most, steps = formed.agg(F.max("n")).first()[0] or 1, 0
    while least_count * ratio ** (steps + 1) <= most:
        steps += 1
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), steps)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
