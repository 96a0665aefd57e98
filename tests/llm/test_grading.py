"""The ordinal model on invented documents that it was not fitted on."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from newsbeat.llm.grading import fit_grades, grade, select_by_grade
from tests.llm.conftest import SCHEMA, prose


def documents(seed, first):
    """Plain prose is good (2), prose with one spoiled word is fair (1), and shouting with that word is poor (0)."""
    rng, rows, grades = random.Random(seed), [], []
    for i in range(first, first + 600):
        text, quality = prose(rng, rng.randrange(30, 200)), rng.choice([0, 1, 2, 2])
        if quality < 2:
            words = text.split()
            words[rng.randrange(len(words))] = "dreadful"
            text = " ".join(words)
        rows.append((i, f"{text.upper()}!!" if quality == 0 else text, "en", "a"))
        grades.append((i, quality))
    return rows, grades


def test_held_out_accuracy(spark):
    (rows, grades), (new, truth) = documents(1, 0), documents(2, 1000)
    ratings = spark.createDataFrame([*grades, (0, None), (1, 99), (None, 1), (777, 1)], "doc_id bigint, grade int")
    model = fit_grades(spark.createDataFrame(rows, SCHEMA), ratings, 3)
    assert np.all(np.diff(model.thresholds) > 0)
    held_out = spark.createDataFrame(new, SCHEMA)
    found = {r.doc_id: r.g for r in held_out.select("doc_id", grade(model, F.col("text")).alias("g")).collect()}
    assert np.mean([round(found[i].expected) == quality for i, quality in truth]) > 0.95
    assert all(g.tail[0] >= g.tail[1] and abs(sum(g.tail) - g.expected) < 1e-9 for g in found.values())
    kept = {r.doc_id for r in select_by_grade(held_out, model, 2).collect()}
    assert np.mean([(i in kept) == (quality == 2) for i, quality in truth]) > 0.95


def test_sample_is_bounded(spark):
    rows, grades = documents(1, 0)
    ratings = spark.createDataFrame(grades, "doc_id bigint, grade int")
    small = fit_grades(spark.createDataFrame(rows, SCHEMA), ratings, 3, sample=100)
    assert len(small.features) < len(fit_grades(spark.createDataFrame(rows, SCHEMA), ratings, 3).features)
