"""Near-duplicate groups equal those of comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from newsbeat.llm import near_duplicates as near_duplicates_module
from newsbeat.llm.near_duplicates import drop_near_duplicates, match_threshold, near_duplicates, shared_counts
from newsbeat.llm.words import Words
from tests.llm.conftest import SCHEMA, prose


def shingle_set(text, size):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size):
    """The smallest id that links lead to, for each id."""
    sets, component = {i: shingle_set(t, size) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    return {i: (len(sets[i]), component[i]) for i in texts}


def copies():
    """Texts with exact and edited copies, and chains of edits whose ends are no longer similar."""
    rng, texts = random.Random(1), []
    for _ in range(40):
        words = prose(rng, rng.choice([1, 2, 3, 30, 200])).split()
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, len(words) // 60, len(words) // 25])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    rng.shuffle(texts)
    return dict(enumerate([None, "", "Same Text", "same  text", *texts]))


def test_equals_comparing_all_pairs(spark):
    texts = copies()
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in texts.items()], SCHEMA)
    for size in (2, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size).collect()}
        assert found == brute_force(texts, size)


def test_large_group_below_the_threshold(spark, monkeypatch):
    """Most of these texts are 60 to 80 % alike, so only comparing them tells which are linked."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_TEXTS", 40)
    rng, texts = random.Random(2), {}
    original = prose(rng, 200).split()
    for i in range(300):
        words = list(original)
        for at in rng.sample(range(200), rng.choice([3, 3, 4, 6])):
            words[at] = f"new{rng.randrange(10 ** 6)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in texts.items()], SCHEMA)
    expected = brute_force(texts, 5)
    assert 20 < len({component for _, component in expected.values()}) < 300
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == expected


def test_shared_counts():
    sets = Words(np.array([1, 2, 3, 2, 3, 4, 9, 1, 9], np.uint64), np.array([0, 3, 6, 6, 7, 9]))
    rows = np.array([True, True, True, False, False])
    assert shared_counts(sets, rows, ~rows).tolist() == [[0, 1], [0, 0], [0, 0]]


def test_one_of_each_group_stays(spark):
    texts = copies()
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in texts.items()], SCHEMA)
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == {i for i, (_, component) in brute_force(texts, 5).items() if i == component}


def test_threshold_bounds_misses():
    # A pair at 80 % shares a coordinate of four hashes with chance 0.41, so nearly always two of 48.
    assert match_threshold(48, 0.8, 3e-5) == 2
    assert match_threshold(48, 0.8, 0.0) == 1
    assert match_threshold(48, 1.0, 3e-5) == 48
