"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsbeat.llm.spelling import choose_pivots, index_keys, near_words, spelling_forms


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def invented_words(seed, bases, letters="abcdeé漢"):
    """Random words, each with some copies that have one to three letters changed."""
    rng, words = random.Random(seed), Counter()
    for _ in range(bases):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(7, 11)))
        words[word] += rng.choice([2, 3, 30, 400])
        for _ in range(rng.randrange(5)):
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                i = rng.randrange(len(word))
                word = word[:i] + rng.choice(["", rng.choice(letters), word[i] + rng.choice(letters)]) + word[i + 1:]
            words[word] += rng.randint(1, 5)
    return words


def expected_forms(words, ratio=10):
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    out = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        out[word] = [best if best and words[best] >= ratio * n else None, n, len(near)]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        out[word] = (row[0], root, row[1], row[2], words[row[0]] if row[0] else None)
    return out


@pytest.mark.parametrize("letters", ["abcdeé漢", "ab"])
def test_equals_comparing_all_pairs(spark, letters):
    words = invented_words(4, 250, letters) + Counter({"lettering": 500, "letering": 50, "leterin": 3})
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [(None,), ("",), ("short",)] * 3
    found = spelling_forms(spark.createDataFrame(rows, "word string")).collect()
    assert {r["word"]: tuple(r[1:]) for r in found} == expected_forms(words)
    assert any(r["form"] and r["root"] != r["form"] for r in found)


def test_empty_table_and_other_columns(spark):
    none = spark.createDataFrame([], "word string, n int, form string")
    assert spelling_forms(none).collect() == []
    one = spark.createDataFrame([("lettering", 1, "x")] * 2, "word string, n int, form string")
    assert [tuple(r) for r in spelling_forms(one).collect()] == [("lettering", None, "lettering", 2, 0, None)]


def test_very_long_words(spark):
    rows = [("x" * n, n) for n in (62, 63, 64, 65, 66, 100_000, 100_001, 100_003)]
    pairs = near_words(spark.createDataFrame(rows, "word string, n bigint")).collect()
    assert {(r["a_n"], r["b_n"]) for r in pairs} == {(62, 63), (63, 64), (64, 65), (65, 66), (100_000, 100_001)}


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=4, max_size=12), st.data())
def test_one_of_two_near_words_finds_the_other(word, data):
    at, how = data.draw(st.integers(0, len(word) - 1)), data.draw(st.sampled_from(["drop", "add", "change"]))
    letter = data.draw(st.sampled_from("abc"))
    other = word[:at] + {"drop": "", "add": letter + word[at], "change": letter}[how] + word[at + 1:]
    if other == word or len(other) < 4:
        return
    rank = {x + y: data.draw(st.integers(0, 5)) for x in "abc" for y in "abc"}
    keys = [index_keys(w, [rank[w[i:i + 2]] for i in range(len(w) - 1)]) for w in (word, other)]
    first, second = sorted(keys, key=lambda k: k[2])
    assert set(first[0]) & set(second[1])


def test_pivots_are_the_cheapest_disjoint_pair():
    rng = random.Random(2)
    for _ in range(300):
        grams = [(i, rng.randrange(9)) for i in sorted(rng.sample(range(12), rng.randint(3, 8)))]
        a, b = choose_pivots(grams)
        cost = dict(grams)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(x + y for i, x in grams for j, y in grams if j - i >= 2)
