"""Text measures, benchmark passages and the whole pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsbeat.llm.decontamination import (
    build_index, drop_leaking, edit_distance_within, find_words, leaked_items, search)
from newsbeat.llm.fertility import judge
from tests.llm.conftest import SCHEMA, prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "a b", "a b a b a b", "é漢 🙂 x | <b>\n\n| <b>", prose(rng, 300), prose(rng, 300, vocabulary=20)]
    texts += [" ".join(rng.choice("ab\n") for _ in range(40)) for _ in range(50)]
    judged, measures, fit = judge(spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], SCHEMA))
    for r in judged.collect():
        assert tuple(r[measures])[:5] == counts(r.text), r.text
        failed = counts(r.text)[0] < 50 or 2 * counts(r.text)[4] > counts(r.text)[0]
        assert not (failed and r[fit])


def test_noise_is_unfit(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 150), "en", "a") for i in range(300)]
    rows += [(1000 + i, " ".join(chr(rng.randrange(0x1200, 0x1350)) * 3 for _ in range(100)), "en", "a") for i in range(5)]
    judged, _, fit = judge(spark.createDataFrame(rows, SCHEMA))
    kept = {r.doc_id for r in judged.where(fit).collect()}
    assert not kept & set(range(1000, 1005)) and len(kept) >= 297


def edited(rng, text, edits):
    words = text.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = rng.choice(["", f"{words[at]} more", "other"])
    return " ".join(words)


def test_edited_passages_are_found(spark):
    # Invented benchmark questions.
    rng = random.Random(10)
    items = {i: prose(rng, rng.choice([8, 20, 60])) for i in range(60)}
    rows, expected = [], {}
    for i in range(600):
        text = prose(rng, 200)
        if i % 3 == 0:
            item = rng.randrange(60)
            passage = edited(rng, items[item], rng.choice([0, len(items[item].split()) // 10])).upper().replace("\n", ", ")
            text, expected[i] = f"{text}\n{passage}. {prose(rng, 50)}", item
        rows.append((i, text, "en", "a"))
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([*items.items(), (99, None)], "item_id bigint, text string")
    found = {r.doc_id: {x.item_id for x in r.leaks}
             for r in docs.select("doc_id", leaked_items(benchmark, F.col("text")).alias("leaks")).collect()}
    assert sum(item in found[i] for i, item in expected.items()) >= 0.99 * len(expected)
    assert not any(found[i] for i in found if i not in expected)
    assert drop_leaking(docs, benchmark).count() == sum(not leaks for leaks in found.values())


def test_long_edited_passages_are_found():
    # Invented reading passages.
    rng = random.Random(12)
    items = [prose(rng, 800) for _ in range(5)]
    index = build_index(list(range(5)), items, edit_share=0.2, recall=0.99)
    texts = [f"{prose(rng, 30)} {edited(rng, items[i % 5], 160)} {prose(rng, 30)}" for i in range(60)]
    found = search(index, pa.array([*texts, f"{prose(rng, 30)} {' '.join(items[0].split()[:600])}"]))
    assert [list(leaks) for leaks in found] == [*([i % 5] for i in range(60)), []]


def test_items_of_every_length_are_found():
    # Invented benchmark answers.
    rng = random.Random(15)
    items = [prose(rng, n).replace("\n", " ") for n in range(1, 9) for _ in range(20)]
    texts = [f"{prose(rng, 9, 50)} {item}, {prose(rng, 9, 50)}" for item in items]
    found = search(build_index(list(range(160)), items, edit_share=0.2, recall=0.99), pa.array([*texts, ""]))
    assert all(found[i].get(i) == 0 for i in range(160)) and not found[160]
    assert [i for i, w in enumerate(build_index([1, 2, 3], ["a", "a b c", None], 0.2, 0.99, least_words=3).words)] == [0]


def test_short_items_equal_full_edit_distance():
    rng = random.Random(16)
    phrase = lambda n: " ".join(rng.choice("abcdefgh") for _ in range(n))
    items, texts = [phrase(rng.randrange(1, 5)) for _ in range(60)], [phrase(rng.randrange(0, 9)) for _ in range(80)]
    index = build_index(list(range(60)), items, edit_share=0.5, recall=0.99)
    words = [find_words(pa.array([text])).hashes for text in texts]
    expected = [{i for i, own in enumerate(index.words) if edit_distance_within(own, passage) <= len(own) // 2}
                for passage in words]
    assert [set(leaks) for leaks in search(index, pa.array(texts))] == expected


def test_unreachable_rate_is_an_error():
    with pytest.raises(ValueError, match="found at the rate"):
        build_index([1], [prose(random.Random(13), 50)], edit_share=0.9, recall=0.99)


def test_passages_without_spaces_are_found(spark):
    # Invented benchmark questions.
    items = {1: "下列哪座城市位于长江沿岸？请选择正确答案。", 2: "時々雨が降る町で、彼は何を買いましたか？", 3: "เมืองใดต่อไปนี้ตั้งอยู่ริมแม่น้ำ",
             4: "ＡＢ，ＣＤ！ＥＦ；ＧＨ？ＩＪ"}
    rows = [(i, f"今天的天气很好我们去公园{text}然后大家一起回家吃饭", "zh", "a") for i, text in items.items()]
    rows += [(5, items[1].replace("城市", "村庄").replace("？", "\n"), "zh", "a"), (6, "今天的天气很好，我们去公园散步，然后大家一起回家吃饭。", "zh", "a"),
             (7, "ab cd ef gh ij".translate({i: i + 0xFEE0 for i in range(97, 123)}), "en", "a")]
    benchmark = spark.createDataFrame([*items.items()], "item_id bigint, text string")
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in spark.createDataFrame(rows, SCHEMA)
             .select("doc_id", leaked_items(benchmark, F.col("text")).alias("leaks")).collect()}
    assert [found[i] for i in (1, 2, 3)] == [[(1, 0)], [(2, 0)], [(3, 0)]]
    assert (found[5], found[6], found[7]) == ([(1, 2)], [], [(4, 0)])


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    question = prose(rng, 30)
    clean = [(i, prose(rng, 150), "en", "ab"[i % 2]) for i in range(300)]
    # A copy, a short text, a leak and rows without text.
    bad = [(500, clean[0][1], "en", "a"), (501, "too short", "en", "a"), (502, f"{prose(rng, 80)} {question}", "en", "a"),
           (503, None, None, None), (504, "", "en", "a")]
    spark.createDataFrame(clean + bad, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.columns == ["doc_id", "text", "lang", "source", "shard"]
    kept = {r.doc_id for r in done.select("doc_id").distinct().collect()}
    assert not kept & set(range(500, 505)) and len(kept) >= 297
