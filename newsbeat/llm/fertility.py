"""Quality rules from tokeniser fertility.

A public vocabulary splits ordinary text of a language into pieces of a typical
length and variety. Text that it cannot digest (symbol noise, capitals, wrong
encodings) needs more tokens for each character or falls back to single bytes,
and repetitive text uses few different tokens. Documents are measured once; each
language's ordinary range is then taken from the corpus itself, and documents far
outside it are rejected, as are those that are very short or mostly repeat
themselves.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.frames import free_name
from newsbeat.llm.words import AS_WRITTEN, WHITE_SPACE, hash_words, in_slices, shingles, utf8
from newsbeat.operators.partitioning import materialize

VOCABULARY = "piece_bpe_32k.model"

#: Characters given to the tokeniser at a time, to bound its memory on very long texts.
PIECE = 1 << 18

#: Scripts that stand in for a missing language, tried in this order.
SCRIPTS = ("Han", "Hiragana", "Katakana", "Hangul", "Arabic", "Hebrew", "Cyrillic", "Greek", "Devanagari", "Thai",
           "Latin")

#: Bounds of a measure: how many times the language's usual deviation a document may lie below or above
#: the median (none: any distance), and the least deviation that is assumed.
BANDS = {
    "chars_per_token": (4.0, 6.0, 0.05),
    "byte_share": (None, 8.0, 0.01),
    "entropy": (4.0, None, 0.2),
}

MEASURES = """struct<n_words:bigint, word_chars:bigint, n_symbols:bigint, n_dup_lines:bigint, n_repeat_words:bigint,
n_tokens:bigint, chars_per_token:double, byte_share:double, entropy:double>"""

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@functools.lru_cache(maxsize=4)
def _tokenizer(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def _pieces(text: str) -> Iterator[str]:
    """The text in parts of about ``PIECE`` characters, cut at a space where there is one."""
    at = 0
    while len(text) - at > PIECE:
        cut = text.rfind(" ", at + 1, at + PIECE)
        cut = cut if cut > 0 else at + PIECE
        yield text[at:cut]
        at = cut
    yield text[at:]


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(windows: np.ndarray, size: int) -> int:
    """Words covered by windows of ``size`` words that occur more than once."""
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    repeated = np.isin(windows, again)
    covered = np.zeros(len(windows) + size - 1, dtype=bool)
    for i in range(size):
        covered[i:i + len(windows)] |= repeated
    return int(np.count_nonzero(covered))


def _each_sum(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def measures(tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY):
    """A column function from a text to its ``MEASURES``."""

    @F.arrow_udf(MEASURES)
    @in_slices
    def measure(texts: pa.Array) -> pa.Array:
        model, is_byte = _tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary))
        data, offsets = utf8(texts)
        words = hash_words(texts, letters=AS_WRITTEN)
        n_words = np.diff(words.first)
        windows = shingles(words, 3)
        rows = []
        for i, text in enumerate(texts):
            text = text.as_py() or ""
            counts = np.zeros(len(is_byte), dtype=np.int64)
            for piece in _pieces(text):
                counts += np.bincount(np.array(model.encode(piece, num_threads=1), dtype=np.int64),
                                      minlength=len(is_byte))
            total = int(counts.sum())
            share = counts[counts > 0] / max(1, total)
            rows.append((
                _repeated_lines(text),
                _repeated_words(windows.hashes[windows.first[i]:windows.first[i + 1]], 3) if n_words[i] > 2 else 0,
                total, len(text) / total if total else None, counts[is_byte].sum() / total if total else None,
                float(-(share * np.log2(share)).sum()) if total else None))
        last = list(zip(*rows)) or [()] * 6
        symbols = _each_sum(_SYMBOL[data], offsets)
        chars = _each_sum(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
        columns = [n_words, chars, symbols, *last[:3]]
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns] + [pa.array(c, pa.float64()) for c in last[3:]],
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", *BANDS])

    return measure


def language_group(language: Column | None, text: Column) -> Column:
    """The language, or where none is given the first of ``SCRIPTS`` that the text has letters of."""
    script = F.coalesce(*[F.when(text.rlike(rf"\p{{Is{name}}}"), F.lit(name)) for name in SCRIPTS], F.lit("none"))
    return script if language is None else F.coalesce(language, script)


def usual_ranges(measured: DataFrame, group: str, measure: str) -> DataFrame:
    """``(group, <name>_low, <name>_high)`` for each measure: the ordinary range of documents that pass the base rules."""
    points = [F.percentile_approx(F.col(f"{measure}.{name}"), [0.16, 0.5, 0.84], 10_000).alias(name) for name in BANDS]
    found = measured.where(~base_failed(measure)).groupBy(group).agg(*points)
    bounds = []
    for name, (below, above, least) in BANDS.items():
        low, mid, high = (F.col(name)[i] for i in range(3))
        if below is not None:
            bounds.append((mid - below * F.greatest(mid - low, F.lit(least))).alias(f"{name}_low"))
        if above is not None:
            bounds.append((mid + above * F.greatest(high - mid, F.lit(least))).alias(f"{name}_high"))
    return found.select(group, *bounds)


def base_failed(measure: str) -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word windows."""
    m = F.col(measure)
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def judge(docs: DataFrame, text_column: str = "text", language_column: str | None = "lang",
          tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY,
          keep: list[str] | None = None) -> tuple[DataFrame, str, str]:
    """The columns ``keep`` of ``docs`` (all by default), a struct of measures and a verdict.

    Returned with the names of the latter two columns.

    The verdict is true for documents that pass the base rules and lie within
    their language's ranges. Null and empty texts have no words and fail. Without
    a language, documents are grouped by script. A language with few documents
    keeps the least deviations of ``BANDS``, so its ranges never close on its
    median. The measured rows are written once, with the kept columns, and read
    twice.
    """
    measure, group, verdict = (free_name(docs, name) for name in ("measures", "language_group", "fit"))
    keep = docs.columns if keep is None else keep
    language = F.col(language_column) if language_column else None
    measured = materialize(
        docs.withColumn(group, language_group(language, F.coalesce(F.col(text_column), F.lit(""))))
        .withColumn(measure, measures(tokenizer_dir, vocabulary)(text_column))
        .select(*keep, group, measure), "measured")
    ranges = materialize(usual_ranges(measured, group, measure).coalesce(1), "ranges")
    inside = ~base_failed(measure)
    for name, (below, above, _) in BANDS.items():
        value = F.col(measure)[name]
        if below is not None:
            inside &= F.coalesce(value >= F.col(f"{name}_low"), F.lit(True))
        if above is not None:
            inside &= F.coalesce(value <= F.col(f"{name}_high"), F.lit(True))
    ranges = ranges.withColumnRenamed(group, f"{group}_of_range")
    judged = measured.join(ranges, measured[group] == ranges[f"{group}_of_range"], "left").withColumn(verdict, inside)
    return judged.select(*keep, measure, verdict), measure, verdict


def drop_unfit(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` finds fit, unchanged."""
    judged, _, verdict = judge(docs, **options)
    return judged.where(verdict).select(*docs.columns)
