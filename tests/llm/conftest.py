"""Invented documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string"

#: Names that operators use for columns of their own.
CLASHING = ("row_key", "class", "key", "lines", "line_row_key", "shard", "epoch", "position", "measures", "fit",
            "language_group", "spans", "component", "alone", "mixture_source", "sanitised", "n")


def prose(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    """Invented text of ``words`` words in lines of a dozen."""
    picked = [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{int(rng.random() ** 2 * vocabulary):x}".translate(
        str.maketrans("0123456789", "ghijkmopqu")) for _ in range(words)]
    return "\n".join(" ".join(picked[i:i + 12]) for i in range(0, words, 12))


@pytest.fixture
def odd_docs(spark):
    """Null, empty, blank, very long, repeated and tied rows, with columns named like the operators' own."""
    rng = random.Random(5)
    rows = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, None), (4, "word", "en", "a"), (4, "word", "en", "a"),
            (5, "Word", "en", "b"), (None, "no id here", "en", "b"), (None, None, None, None), (6, prose(rng, 60_000), "en", "a"),
            (7, "x" * 300_000, "en", "b"), (8, "1" * 100_000, "xx", "b"), (9, "@" * 50_000 + "." * 50_000, "en", "b"),
            (10, "漢字 かな 🙂 é\n" * 40, "ja", "c")]
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.selectExpr("*", *[f"'{name}' AS {name}" for name in CLASHING])
