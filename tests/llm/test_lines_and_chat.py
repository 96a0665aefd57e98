"""Shared lines and logged conversations against plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from newsbeat.llm.chat import format_conversations
from newsbeat.llm.line_dedup import drop_repeated_lines, perfect_hash, places, repeated_lines
from tests.llm.conftest import SCHEMA, prose


def without_repeated(texts):
    """``(lines, dropped lines, text)`` by id."""
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders = {}
    for i in sorted(texts):
        for line in set(map(key, (texts[i] or "").split("\n"))):
            holders.setdefault(line, []).append(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or holders[key(x)][0] == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_equal_plain_python(spark):
    rng = random.Random(2)
    shared = [prose(rng, 5) for _ in range(30)] + ["short", "  Terms of Service  ", "terms of service", "ÄÖÜ äöü äöü", ""]
    texts = {i: "\n".join(rng.choice([rng.choice(shared), prose(rng, 4)]) for _ in range(rng.randrange(12))) for i in range(200)}
    texts |= {900: None, 901: "", 902: "\n\n", 903: "terms of service\nterms of service"}
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: (r.lines.n_lines, r.lines.n_dropped, r.text) for r in drop_repeated_lines(docs).collect()}
    assert found == without_repeated(texts)


def test_busy_shards_are_copied_without_loss(spark):
    texts = {i: f"the very same line\nown line number {i:05d}\nthe very same line" for i in range(400)}
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in texts.items()], SCHEMA).select("doc_id", "text")
    found = repeated_lines(docs, group_lines=50).collect()
    assert len(found) == 399 and all(sorted(r.lines) == [0, 2] for r in found)


def test_counts_decide_which_lines_are_shared(spark):
    texts = {1: "found in three texts\nfound in two texts", 2: "found in three texts\nfound in two texts\nfound in two texts",
             3: "found in three texts"}
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs, least_documents=3).collect()}
    assert found == {1: texts[1], 2: "found in two texts\nfound in two texts", 3: ""}


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.frombuffer(hashlib.shake_256(b"keys").digest(8 * 5000), np.uint64)
    levels, rest = perfect_hash(keys)
    assert sorted(places(keys, levels, rest, len(keys))) == list(range(len(keys)))


def test_longest_snapshots_stay(spark):
    # Invented chat turns.
    talk = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", "how are you"), (None, None), ("assistant", "fine")]
    logged = {1: talk[:2], 2: talk[:4], 3: talk, 4: talk, 5: talk[1:3], 6: [("user", "hi"), ("assistant", "hey")]}
    rows = [(i, n, role, text) for i, turns in logged.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "lost"), rows[0]]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    whole = format_conversations(turns).collect()
    assert sorted((r.conv_id or 0, r.part, r.n_turns) for r in whole) == [(0, 0, 1), (3, 0, 5), (5, 0, 2), (6, 0, 2)]
    text = next(r.text for r in whole if r.conv_id == 3)
    assert text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end| ><|im_end|>\n"
                    "<|im_start|>user\nhow are you<|im_end|>\n<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nfine<|im_end|>\n")
    parts = format_conversations(turns, part_turns=2).where("conv_id = 3").orderBy("part").collect()
    assert "".join(r.text for r in parts) == text and len(parts) == 3
    assert format_conversations(turns.where("false")).collect() == []


def maximal(logged):
    """Conversations that no other one begins with; of equal ones the smallest id."""
    return {i for i, own in logged.items()
            if not any(other[:len(own)] == own and (len(other) > len(own) or k < i) for k, other in logged.items() if k != i)}


def test_snapshots_equal_plain_python_whatever_the_turn_numbers(spark):
    # Invented chat turns, numbered with gaps.
    rng = random.Random(14)
    talks = [[("user", rng.choice("ab")) for _ in range(12)] for _ in range(6)]
    logged = {i: rng.choice(talks)[:rng.randrange(1, 13)] for i in range(60)}
    rows = []
    for i, talk in logged.items():
        at = rng.randrange(5)
        for role, text in talk:
            rows.append((i, at, role, text))
            at += rng.choice([1, 1, 3, 40])
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = format_conversations(turns, part_turns=4).collect()
    assert {r.conv_id for r in found} == maximal(logged)
    for i in maximal(logged):
        parts = sorted((r.part, r.n_turns) for r in found if r.conv_id == i)
        size = len(logged[i])
        assert parts == [(k, min(4, size - 4 * k)) for k in range((size + 3) // 4)]
