"""Expected quality grades of documents from an ordinal regression.

Ratings such as poor, fair and good are ordered, but the steps between them need not
be equal. A cumulative-link model gives every text one score, the sum of weights
shared by all grades, and a threshold between each two neighbouring grades: the
chance of at least grade ``k`` is the logistic function of the score less threshold
``k``. Texts are seen as hashed features: the words they have, and how common each
kind of punctuation, run of capitals and repetition is in them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.words import AS_WRITTEN, NOT_ALPHANUMERIC, Words, hash_words, in_slices, mix, random_words

#: Bits of a feature's number.
FEATURE_BITS = 22

#: Rated documents that a model is fitted on; of more, a hash picks about as many.
SAMPLE = 20_000

#: Features of fewer rated documents carry no weight, nor do those whose documents have about the usual
#: mean grade: it must lie so many standard errors away.
LEAST_DOCUMENTS, LEAST_DEVIATION = 5, 4.0

#: Everything but ASCII punctuation, and everything but A-Z.
_NOT_PUNCTUATION = np.ones(256, dtype=bool)
_NOT_PUNCTUATION[:128] = [not chr(i).isprintable() or chr(i).isalnum() or chr(i) == " " for i in range(128)]
_NOT_CAPITAL = np.ones(256, dtype=bool)
_NOT_CAPITAL[65:91] = False
_ALL_ALIKE = np.zeros(256, dtype=np.uint8)

_SALTS = random_words("grading features", 3)


class Model(NamedTuple):
    """Sorted features with their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _shares(marks: Words, n_words: np.ndarray, salt: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """``(document, feature)`` for each distinct mark and the power of two of its share of the document's words."""
    pairs = np.stack([marks.document().astype(np.uint64), marks.hashes])
    if not pairs.shape[1]:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    order = np.lexsort(pairs[::-1])
    pairs = pairs[:, order]
    starts = np.flatnonzero(np.concatenate([[True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)]))
    count = np.diff(np.append(starts, pairs.shape[1]))
    document = pairs[0, starts].astype(np.int64)
    power = np.clip(np.floor(np.log2(count / np.maximum(n_words[document], 1))), -8, 1) + 8
    return document, mix(pairs[1, starts] + salt + power.astype(np.uint64))


def text_features(texts: pa.Array) -> Words:
    """The distinct feature numbers of each text; null and empty texts have none."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    n_words, document = np.diff(words.first), words.document()
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (document[1:] == document[:-1]))
    repeats = Words(np.zeros(len(again), np.uint64), np.searchsorted(document[again], np.arange(len(texts) + 1)))
    found = [(document, words.hashes),
             _shares(hash_words(texts, _NOT_PUNCTUATION, AS_WRITTEN), n_words, _SALTS[0]),
             _shares(hash_words(texts, _NOT_CAPITAL, _ALL_ALIKE), n_words, _SALTS[1]),
             _shares(repeats, n_words, _SALTS[2])]
    both = np.concatenate([d.astype(np.uint64) << np.uint64(FEATURE_BITS) | f >> np.uint64(64 - FEATURE_BITS)
                           for d, f in found])
    both = np.unique(both)
    first = np.searchsorted(both >> np.uint64(FEATURE_BITS), np.arange(len(texts) + 1).astype(np.uint64))
    return Words(both & np.uint64((1 << FEATURE_BITS) - 1), first)


@in_slices
def _features(texts: pa.Array) -> pa.Array:
    found = text_features(texts)
    return pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(found.hashes.astype(np.int32)))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[first])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_thresholds_and_weights(features: np.ndarray, first: np.ndarray, grades: np.ndarray, n_grades: int,
                               penalty: float = 1e-4, steps: int = 600, rate: float = 0.05) -> Model:
    """Maximise the likelihood of ``grades``, less a penalty on squared weights, by Adam steps over all documents.

    Document ``i`` has the features ``first[i]:first[i + 1]``. Thresholds stay in
    order, since all but the first are sums of positive gaps.
    """
    known, place, count = np.unique(features, return_inverse=True, return_counts=True)
    deviation = grades - grades.sum() / max(1, len(grades))
    usual = np.sqrt(count * (deviation ** 2).sum() / max(1, len(grades)))
    unusual = np.abs(np.bincount(place, np.repeat(deviation, np.diff(first)), len(known)))
    common = (count >= LEAST_DOCUMENTS) & (unusual >= LEAST_DEVIATION * usual)
    held = np.flatnonzero(common[place])
    column = (np.cumsum(common) - 1)[place[held]]
    first = np.searchsorted(held, first)
    known = known[common]
    row = np.repeat(np.arange(len(grades)), np.diff(first))
    # The first guess is the grades' own frequency, whatever the text.
    above = np.array([(np.count_nonzero(grades >= k) + 1) / (len(grades) + 2) for k in range(1, n_grades)])
    start = -np.log(above / (1 - above))
    values = np.concatenate([np.zeros(len(known)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, steps + 1):
        weights, gaps = values[:len(known)], np.exp(values[len(known) + 1:])
        thresholds = values[len(known)] + np.concatenate([[0.0], np.cumsum(gaps)])
        tail = _logistic(_sums(weights[column], first)[:, None] - thresholds)
        tail = np.hstack([np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))])
        slope = tail * (1 - tail)
        at = np.arange(len(grades))
        chance = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-12)
        by_score = (slope[at, grades] - slope[at, grades + 1]) / chance / len(grades)
        by_threshold = np.zeros(n_grades + 1)
        np.add.at(by_threshold, grades, -slope[at, grades] / chance / len(grades))
        np.add.at(by_threshold, grades + 1, slope[at, grades + 1] / chance / len(grades))
        from_here = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, by_score[row], len(known)) - penalty * weights,
                                   from_here[:1], from_here[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        values += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    thresholds = values[len(known)] + np.concatenate([[0.0], np.cumsum(np.exp(values[len(known) + 1:]))])
    return Model(known.astype(np.int32), values[:len(known)].astype(np.float32), thresholds)


def fit_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, id_column: str = "doc_id",
               text_column: str = "text", grade_column: str = "grade", sample: int = SAMPLE) -> Model:
    """Fit a model on the rated rows of ``docs``, with grades from 0 to ``n_grades - 1``.

    ``ratings`` has an id and a grade; a document may have several. At most about
    ``sample`` ratings are used, picked by a hash of the id, so the choice is the
    same each time. Ratings without a valid grade or without their document are
    not used. Without any, all grades are about equally likely for every text.
    """
    ratings = ratings.where(F.col(grade_column).between(0, n_grades - 1)).select(
        F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade"))
    rows = ratings.count()
    if rows > sample:
        ratings = ratings.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(sample / rows * (1 << 30)))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample's size is bounded, so it goes to the documents.
    table = (texts.join(F.broadcast(ratings), "id")
             .select("grade", F.arrow_udf(_features, "array<int>")("text").alias("features")).toArrow())
    found = table["features"].combine_chunks()
    found = found if isinstance(found, pa.ListArray) else pa.concat_arrays(found.chunks)
    grades = table["grade"].to_numpy().astype(np.int64)
    first = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return fit_thresholds_and_weights(found.flatten().to_numpy(), first, grades, n_grades)


def tail_probabilities(model: Model, found: Words) -> np.ndarray:
    """For each document the chances of at least grade 1, 2, ..."""
    if not len(model.features):
        return _logistic(np.tile(-model.thresholds, (len(found.first) - 1, 1)))
    at = np.minimum(np.searchsorted(model.features, found.hashes), len(model.features) - 1)
    weights = np.where(model.features[at] == found.hashes, model.weights[at], 0)
    return _logistic(_sums(weights.astype(np.float64), found.first)[:, None] - model.thresholds)


def grade(model: Model, text: Column) -> Column:
    """``(expected, tail)`` of a text: its expected grade, and the chances of at least grade 1, 2, ...

    Null and empty texts have no features and get the values of a text that nothing is known of.
    """

    @F.arrow_udf("struct<expected:double, tail:array<double>>")
    @in_slices
    def graded(texts: pa.Array) -> pa.Array:
        tail = tail_probabilities(model, text_features(texts))
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * tail.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array(tail.sum(axis=1)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(tail.ravel()))],
            ["expected", "tail"])

    return graded(text)


def select_by_grade(docs: DataFrame, model: Model, least_grade: int, chance: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that have at least ``least_grade`` with probability ``chance`` or more, unchanged."""
    return docs.where(grade(model, F.col(text_column)).tail[least_grade - 1] >= chance)
