"""Token files give back the ids that the tokenizers library makes of whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from newsbeat.llm import token_files
from newsbeat.llm.token_files import WordEncoder, canonical_codes, code_lengths, read_checksums, read_tokens, write_token_files
from tests.llm.conftest import SCHEMA, prose


def test_round_trip(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, "", " ", "  two  spaces \n\n here\t", "it's 1,234.5 — ünïcödé 漢字 🙂 <|endoftext|> x", "a" * 5000, prose(rng, 9000)]
    texts += ["".join(rng.choice(["a", " ", "  ", "\n", "'s", "9", ".", "é", " ", " ", "Z"]) for _ in range(60)) for _ in range(300)]
    order = rng.sample(range(1000), len(texts))
    write_token_files(spark.createDataFrame([(i, t, "en", "a") for i, t in zip(order, texts)], SCHEMA).repartition(4), str(tmp_path / "t"))
    tokenizer, at = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    found = {r.doc_id: r for r in read_tokens(spark, str(tmp_path / "t")).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in read_checksums(spark, str(tmp_path / "t")).collect()}
    for i, text in sorted(zip(order, texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].ids, found[i].start, found[i].n_tokens) == (ids, at, len(ids)), text
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_texts_with_more_words_than_are_remembered(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    many = " ".join(f"id{i}" for i in range(200))
    for texts in (["id1 id2"], [many, "id3"], ["id2 other"], [f"id2 {many} more"]):
        expected = [[*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts]
        assert [np.frombuffer(ids, np.uint16).tolist() for ids in encoder.encode(texts)] == expected


def test_code_is_prefix_free_and_limited():
    counts = np.array([2 ** min(i, 50) for i in range(60)])
    lengths = code_lengths(counts, 16)
    assert lengths.max() == 16 and sum(2.0 ** -lengths.astype(float)) == 1
    codes = [f"{code:0{size}b}" for code, size in zip(canonical_codes(lengths), lengths)]
    assert not any(b.startswith(a) for a, b in zip(sorted(codes), sorted(codes)[1:]))
