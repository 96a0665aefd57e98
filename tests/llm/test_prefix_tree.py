"""The tree of conversation beginnings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from newsbeat.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_tree(turns, ids=()):
    conversations = {c: [] for c in ids if c is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple(t[2:] for t in sorted(own)) for c, own in conversations.items()}
    members: dict[tuple, list] = {}
    for conv, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members.setdefault(sequence[:depth], []).append(conv)
    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in subtree if n)
        leaves = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in subtree)]
        ends = ",".join(str(c) for c in sorted(convs) if sequences[c] == node)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in subtree), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equals_plain_tree(spark):
    """Invented chats that branch off each other."""
    rng, chats = random.Random(6), [[]]
    for _ in range(120):
        start = rng.choice(chats)
        chats.append(start[:rng.randint(0, len(start))] + [(rng.choice(["user", "assistant", None]), rng.choice(["a b", "c", "", None, " d  e\nf "]))
                                                           for _ in range(rng.randrange(4))])
    turns = [(i * 7 % 1000, t, role, text) for i, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    ids = [i * 7 % 1000 for i in range(len(chats))]
    rng.shuffle(turns)
    tree = prefix_tree(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert found(tree) == expected_tree(turns, ids)


def test_odd_rows(spark):
    """Made-up turns: missing and repeated numbers, roles, texts and ids, a very long text, clashing columns."""
    turns = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, "user", "same"), (1, 0, "user", "same"), (None, 0, "user", "lost"),
             (2, 5, "user", "first"), (3, None, "user", "first"), (3, 9, "", ""), (4, 1, "user", "word " * 100_000)]
    frame = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "1 AS depth", "2 AS a", "3 AS b", "4 AS words", "5 AS n_convs")
    assert found(prefix_tree(frame)) == expected_tree(turns)


def test_empty_table_and_identical_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(none).collect() == []
    turns = [(c, t, "user", f"turn {t}") for c in range(3000) for t in range(2)]
    assert found(prefix_tree(spark.createDataFrame(turns, SCHEMA))) == sorted([
        (0, 0, None, 3000, 1, 1, 2 * 2 * 2999, hashlib.sha256(b"").hexdigest()),
        (0, 1, 0, 3000, 1, 1, 2 * 2 * 2999, hashlib.sha256(b"").hexdigest()),
        (0, 2, 0, 3000, 0, 1, 2 * 2999, hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest())], key=str)
