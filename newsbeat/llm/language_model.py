"""A bigram language model kept in log-frequency Bloom filters.

Counts of words and word pairs are quantised to levels, exact for small counts and
in steps of ``STEP`` above. A filter holds every n-gram once for each level up to its
own, so asking for level 1, 2, 3 ... until one is missing gives the count back. It
never understates a level, and overstates one with a chance of about 2 in 1,000.

The filter grows with the corpus, so it is cut into segments by hash. Texts are
dealt into slices, and each slice sends its distinct n-grams to their segments and
gets the levels back. No task holds more than one segment, and texts are shuffled
once. Beside its filter, a segment lists the exact counts of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.words import SLICE, Words, hash_words, mix, random_words, utf8
from newsbeat.operators.partitioning import materialize

#: Growth of a count from one level to the next, once that is more than one.
STEP = 1.2

#: Bits set for each entry, all in one 64-bit word so that a probe reads memory once, and entries for each word.
PROBES, ENTRIES_PER_WORD = 6, 3

#: Bytes of text whose n-grams share a segment, and bytes of text in a slice.
SEGMENT_TEXT, SLICE_TEXT = 1 << 22, 1 << 23

#: Weight of the word's own probability against the pair's count.
PRIOR = 300.0

END, _PAIR, _LEVEL = random_words("language model", 3) | np.uint64(1)


def _quanta() -> np.ndarray:
    values = [1]
    while values[-1] < 1 << 61:
        values.append(max(values[-1] + 1, int(values[-1] * STEP)))
    return np.array(values, dtype=np.int64)


#: The smallest count of each level, level 1 first.
QUANTA = _quanta()


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The level of each count; 0 has none."""
    return np.searchsorted(QUANTA, counts, side="right")


def counts_of(levels: np.ndarray) -> np.ndarray:
    """The smallest count of each level."""
    return np.concatenate([[0], QUANTA])[levels]


def _places(keys: np.ndarray, levels: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter's 64-bit word for each key at each level, and the bits that stand for it there."""
    entry = mix(keys + levels.astype(np.uint64) * _LEVEL)
    bits = np.zeros(len(keys), dtype=np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << ((entry >> np.uint64(6 * i)) & np.uint64(63))
    return (((entry >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64), bits


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A log-frequency Bloom filter of distinct keys with positive counts, as 64-bit words."""
    levels = levels_of(counts)
    entries = np.repeat(keys, levels)
    level = np.arange(len(entries)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    words = np.zeros(1 + len(entries) // ENTRIES_PER_WORD, dtype=np.uint64)
    np.bitwise_or.at(words, *_places(entries, level, len(words)))
    return words


def probe_filter(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level up to which the filter holds each key, 0 for none."""
    levels, open_keys = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
    while len(open_keys) and len(words):
        place, bits = _places(keys[open_keys], levels[open_keys] + 1, len(words))
        open_keys = open_keys[words[place] & bits == bits]
        levels[open_keys] += 1
    return levels


def distinct(keys: np.ndarray) -> np.ndarray:
    """Distinct keys in ascending order."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def tokens(texts: pa.Array) -> Words:
    """Hashes of each text's words, with A-Z in lower case, and an end token."""
    words = hash_words(texts)
    return Words(np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first)))


def pairs(found: Words) -> np.ndarray:
    """A 48-bit hash of each token and the one before it, in the upper bits; an end comes before a text's first word."""
    before = np.concatenate([[END], found.hashes[:-1]]).astype(np.uint64)[:len(found.hashes)]
    return mix(before * _PAIR + found.hashes) & ~np.uint64(0xFFFF)


def six_bytes(keys: np.ndarray) -> np.ndarray:
    """The bytes of pair hashes that are not always zero, one row for each hash."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:])


def from_six_bytes(data: np.ndarray) -> np.ndarray:
    """The pair hashes that :func:`six_bytes` was given."""
    keys = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    keys[:, 2:] = data.reshape(-1, 6)
    return keys.view("<u8").reshape(-1).astype(np.uint64)


def _edges(keys: np.ndarray, segments: int) -> np.ndarray:
    """Where each segment's keys begin among ascending ``keys``, and their end."""
    segment = ((keys >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    return np.searchsorted(segment, np.arange(segments + 1, dtype=np.uint64))


def _messages(segments: int, columns: dict[str, tuple[np.ndarray, np.ndarray]], **fixed) -> pa.RecordBatch:
    """One row for each segment with the parts of ``columns (name -> edges, values)`` that belong to it."""
    wanted = np.flatnonzero(sum(np.diff(edges) for edges, _ in columns.values()))
    data = {"segment": pa.array(wanted, pa.int32())}
    data |= {name: pa.array(np.full(len(wanted), value), pa.int32()) for name, value in fixed.items()}
    data |= {name: pa.array([values[edges[i]:edges[i + 1]].tobytes() for i in wanted], pa.binary())
             for name, (edges, values) in columns.items()}
    return pa.RecordBatch.from_pydict(data)


COUNTED = "segment int, words binary, word_counts binary, pairs binary, pair_counts binary"


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``SLICE`` bytes of text, at least one."""
    _, offsets = utf8(texts)
    at = 0
    while True:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1) if len(texts) else 0
        yield texts.slice(at, upto - at)
        at = upto
        if at >= len(texts):
            return


def _count(segments: int):
    """Count the words and pairs of each batch of text, by segment."""

    def count(batches):
        for batch in batches:
            words, both = [], []
            for texts in text_slices(batch.column(0)):
                found = tokens(texts)
                words.append(np.unique(found.hashes, return_counts=True))
                both.append(np.unique(pairs(found), return_counts=True))
            (words, word_counts), (both, pair_counts) = (_summed(*map(np.concatenate, zip(*parts))) for parts in (words, both))
            at, pair_at = _edges(words, segments), _edges(both, segments)
            yield _messages(segments, {
                "words": (at, words), "word_counts": (at, word_counts.astype(np.int32)),
                "pairs": (pair_at, six_bytes(both)), "pair_counts": (pair_at, pair_counts.astype(np.int32))})

    return count


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their total counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order].astype(np.int64), starts) if len(keys) else counts.astype(np.int64)


SEGMENT = "segment int, bits binary, words binary, counts binary, tokens bigint, kinds bigint"


def _build_segment(counted: pa.Table) -> pa.Table:
    """A segment's filter over its words and pairs, and the exact counts of its words."""
    words, counts = _summed(_joined(counted["words"], np.uint64), _joined(counted["word_counts"], np.int32))
    both, pair_counts = _summed(from_six_bytes(_joined(counted["pairs"], np.uint8)), _joined(counted["pair_counts"], np.int32))
    filtered = build_filter(np.concatenate([words, both]), np.concatenate([counts, pair_counts]))
    return pa.table({"segment": counted["segment"][:1], "bits": [filtered.tobytes()], "words": [words.tobytes()],
                     "counts": [counts.tobytes()], "tokens": [int(counts.sum())], "kinds": [len(words)]})


class LanguageModel(NamedTuple):
    """The table of segments, how many there may be, and the training texts' tokens and distinct tokens."""

    table: DataFrame
    segments: int
    tokens: int
    kinds: int


def _text_bytes(docs: DataFrame, text_column: str) -> int:
    return docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0


def train_language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count the words and word pairs of all texts and build the filters.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case; each text ends with an end token. Null texts are empty ones. Repeated rows
    count each time. An empty table gives a model that knows nothing. Other columns
    are not read.
    """
    segments = 1 + _text_bytes(docs, text_column) // SEGMENT_TEXT
    counted = docs.select(F.coalesce(text_column, F.lit("")).alias("text")).mapInArrow(_count(segments), COUNTED)
    table = materialize(counted.groupBy("segment").applyInArrow(_build_segment, SEGMENT), "language-model")
    total = table.agg(F.sum("tokens"), F.sum("kinds")).first()
    return LanguageModel(table, segments, total[0] or 0, total[1] or 0)


ASKED = "segment int, slice int, words binary, pairs binary"
ANSWERED = "segment int, slice int, counts binary, word_levels binary, pair_levels binary"


def _ask(segments: int):
    """Each slice's distinct words and pairs, by segment."""

    def ask(part: pa.Table) -> pa.Table:
        found = tokens(part["text"].combine_chunks())
        words, both = distinct(found.hashes), distinct(pairs(found))
        return pa.Table.from_batches([_messages(segments, {"words": (_edges(words, segments), words),
                                                           "pairs": (_edges(both, segments), six_bytes(both))},
                                                slice=part["slice"][0].as_py()).select(["segment", "slice", "words", "pairs"])])

    return ask


def _answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
    """Exact counts of the asked words, and the levels of words and pairs."""
    known = segment.slice(0, 1).to_pylist()
    bits, words, counts = ((np.frombuffer(known[0][name], kind) for name, kind in
                            (("bits", np.uint64), ("words", np.uint64), ("counts", np.int64))) if known
                           else (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    # All slices are answered at once, since each may ask for a few keys only.
    wanted, both = _joined(asked["words"], np.uint64), from_six_bytes(_joined(asked["pairs"], np.uint8))
    found = np.zeros(len(wanted), dtype=np.int64)
    if len(words):
        at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
        found = np.where(words[at] == wanted, counts[at], 0)
    n_words, n_pairs = (np.array([len(part) // size for part in asked[name].to_pylist()], dtype=np.int64)
                        for name, size in (("words", 8), ("pairs", 6)))
    return pa.table({"segment": asked["segment"], "slice": asked["slice"], "counts": _split(found, n_words),
                     "word_levels": _split(probe_filter(bits, wanted).astype(np.uint8), n_words),
                     "pair_levels": _split(probe_filter(bits, both).astype(np.uint8), n_pairs)})


def _split(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of consecutive parts of ``values``."""
    ends = np.cumsum(sizes)
    return pa.array([values[low:high].tobytes() for low, high in zip(ends - sizes, ends)], pa.binary())


def pair_probability(pair: np.ndarray, before: np.ndarray, word: np.ndarray, prior: float) -> np.ndarray:
    """Chance of a word after another: the pair's count, smoothed by ``prior`` times the word's own chance."""
    return (pair + prior * word) / (np.maximum(before, pair) + prior)


def _score(n_tokens: int, n_kinds: int, prior: float):
    """Score each text of a slice with the answers of all segments."""
    total = n_tokens + 0.5 * (n_kinds + 1)

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(part):
            return pa.table({name: pa.array([], kind) for name, kind in
                             (("id", part["id"].type), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                              ("base_score", pa.float64()), ("score", pa.float64()))})
        answers = answers.sort_by("segment")
        found = tokens(part["text"].combine_chunks())
        _, word = np.unique(found.hashes, return_inverse=True)
        _, pair = np.unique(pairs(found), return_inverse=True)
        exact = _joined(answers["counts"], np.int64)[word]
        single = counts_of(_joined(answers["word_levels"], np.uint8))[word]
        after = counts_of(_joined(answers["pair_levels"], np.uint8))[pair]
        document, size = found.document(), len(part)
        # A text's first word follows an end, which is the token before it in the slice or the slice's last one.
        chance = pair_probability(after, np.roll(single, 1), (single + 0.5) / total, prior)
        return pa.table({"id": part["id"], "n_tokens": np.diff(found.first),
                         "n_known": np.bincount(document, exact > 0, size).astype(np.int64),
                         "base_score": np.bincount(document, np.log10((exact + 0.5) / total), size),
                         "score": np.bincount(document, np.log10(chance), size)})

    return score


def score_texts(docs: DataFrame, model: LanguageModel, prior: float = PRIOR, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with its id, token counts and log10 probabilities.

    ``n_tokens`` counts words and the end token, ``n_known`` those found in the
    training texts. ``base_score`` takes every token by itself, with exact counts and
    half a count added to each; ``score`` is the model's, which knows the word before.

    A null text is an empty one, with an end token only. Rows with null or repeated
    ids are scored one by one, and the ids returned as they are. An empty table gives
    no rows. Other columns of ``docs`` are not read.
    """
    size = _text_bytes(docs, text_column)
    key, text = F.col(id_column), F.coalesce(text_column, F.lit(""))
    slices = docs.select(key.alias("id"), text.alias("text"),
                         F.pmod(F.xxhash64(key, text), F.lit(1 + size // SLICE_TEXT)).cast("int").alias("slice"))
    asked = slices.groupBy("slice").applyInArrow(_ask(model.segments), ASKED)
    # Far more text than the model was trained on asks each segment more than one task should answer.
    copies = 1 + size // (2 * SEGMENT_TEXT * model.segments)
    asked = asked.withColumn("copy", F.pmod("slice", F.lit(copies)))
    table = model.table.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    answers = (asked.groupBy("segment", "copy").cogroup(table.groupBy("segment", "copy")).applyInArrow(_answer, ANSWERED))
    kind = docs.schema[id_column].dataType.simpleString()
    return (slices.groupBy("slice").cogroup(answers.groupBy("slice"))
            .applyInArrow(_score(model.tokens, model.kinds, prior),
                          f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumnRenamed("id", id_column))
