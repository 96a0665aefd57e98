"""Substring matching, contingency tables, chi-square and the term model."""

from __future__ import annotations

import math
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsbeat.operators import selection
from newsbeat.operators.corpus import article_pieces
from newsbeat.plans import terms
from newsbeat.session import ensure_checkpoint_dir
from tests.conftest import d
from tests.test_market import index_rows


def test_chi_square_values(spark):
    cases = [([[1, 1], [1, 0], [1, 2]], 0.194444, 0.907354),
             ([[8, 2], [5, 5], [1, 9]], 9.910714, 0.007046),
             ([[10, 0], [5, 5], [0, 10]], 14.727273, 0.000634)]
    rows = []
    for i, (cells, _, _) in enumerate(cases):
        for label, (p, a) in zip(("UP", "UNCHANGE", "DOWN"), cells):
            rows.append(("S", f"t{i}", label, p, a))
    df = spark.createDataFrame(rows, "symbol string, term string, label string, present bigint, absent bigint")
    got = {r["term"]: (r["chi2"], r["p_value"]) for r in selection.term_chi_square(df).collect()}
    for i, (_, chi2, p) in enumerate(cases):
        assert got[f"t{i}"][0] == pytest.approx(chi2, abs=1e-6)
        assert got[f"t{i}"][1] == pytest.approx(p, abs=1e-6)


# Made-up news pieces and terms exercising substring corner cases.
TEXTS = ["Shares gain again today", "UP sharply, gains (gain) seen", "café crash 3.81% loss",
         "nothing here", "regain, falls, gains", "Stock Market rally rally"]
TERMS = ["gain", "ain", "up sharply", "(gain)", "gain, falls", "3.81", "café", "Gain", "",
         "stock market", "rally rally", "ll", "market rally", "zzz", "gains (gain", "ha",
         " ", "%", ", ", ".8", "  ", "3.81% loss"]


def brute_force(vocab, pieces):
    out = set()
    for sym, term in vocab:
        if not term:
            continue
        for psym, day, _, _, text in pieces:
            if psym == sym and term in text:
                out.add((sym, term, day))
    return out


def test_match_terms_equals_plain_contains(spark):
    news = [(i, "S" if i % 2 else "T", "search", d("2014-09-01") if i < 3 else d("2014-09-02"),
             t, TEXTS[-1 - i], None) for i, t in enumerate(TEXTS)]
    news_df = spark.createDataFrame(news, "item_id bigint, symbol string, feed string, news_date date, "
                                          "title string, summary string, stored_at timestamp")
    vocab = [(s, t) for s in ("S", "T") for t in TERMS]
    vocab_df = spark.createDataFrame(vocab, "symbol string, term string")
    pieces = article_pieces(news_df)
    got = {tuple(r) for r in selection.match_terms(vocab_df, pieces).collect()}
    assert got == brute_force(vocab, [tuple(r) for r in pieces.collect()])
    assert ("S", "gain", d("2014-09-01")) in got or ("T", "gain", d("2014-09-01")) in got


def as_word(text, term):
    """Whether an occurrence of the term, overlapping ones included, has no letter next to it."""
    text = f" {text} "
    return any(text.startswith(term, i) and not text[i - 1].isalpha() and not text[i + len(term)].isalpha()
               for i in range(1, len(text) - len(term)))


@pytest.mark.parametrize("seed,alphabet", [(7, "ab c,()1."), (8, "aé1 "), (9, "a漢-- ")])
def test_term_days_random_property(spark, seed, alphabet):
    rng = random.Random(seed)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(60)]
    vocab = sorted({("S", "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6)))) for _ in range(150)})
    news = [(i, "S", "archive", d(f"2014-09-{i % 20 + 1:02}"), t, None, None) for i, t in enumerate(texts)]
    news_df = spark.createDataFrame(news, "item_id bigint, symbol string, feed string, news_date date, "
                                          "title string, summary string, stored_at timestamp")
    pieces = article_pieces(news_df)
    rows = [tuple(r) for r in pieces.collect()]
    found = selection.term_days(spark.createDataFrame(vocab, "symbol string, term string"), pieces).collect()
    assert {tuple(r)[:3] for r in found} == brute_force(vocab, rows) and len({tuple(r)[:3] for r in found}) == len(found)
    for _, term, day, word in found:
        assert word == any(as_word(row[4], term) for row in rows if row[1] == day), (term, day)


@pytest.fixture
def folder(make_tables):
    # Day texts of the worked example; 'gain' also matches 'again'.
    texts = {"2014-09-20": "gain", "2014-09-22": "loss loss gain", "2014-09-23": "flat again",
             "2014-09-24": "gain gain rally", "2014-09-25": "crash loss", "2014-09-27": "gain rally",
             "2014-10-01": "rally gain loss"}
    news = [(i, "IDX", "archive", d(day), text, None, None) for i, (day, text) in enumerate(texts.items())]
    counts = [("IDX", "IDX/ngram/part-00000", 0, "((20140924,gain),2)"),
              ("IDX", "IDX/ngram/part-00000", 1, "((20140922,loss),1)"),
              ("IDX", "IDX/ngram/part-00000", 2, "((20140924,rally),1)"),
              ("IDX", "IDX/ngram/part-00001", 0, "((20140924,gain),7)"),
              ("IDX", "IDX/ngram/part-00000", 3, "((20141001,gain),3)")]
    pvalues = [("IDX", "('crash', 0.01)"), ("IDX", "('gain', 0.9)"), ("IDX", "(loss,0.05)"),
               ("IDX", "('rally', 0.4)"), ("IDX", "('caf\\xc3\\xa9', 0.5)"), ("IDX", "n/a"), ("IDX", "")]
    return make_tables(index_days=index_rows(), news_items=news, count_lines=counts, pvalue_lines=pvalues)


def test_texts_without_terms_write_nothing(spark):
    rng = random.Random(5)
    # Made-up words; no two neighbours are the wanted ones.
    texts = [("S", d("2014-09-01"), " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(40))) for _ in range(1000)]
    pieces = spark.createDataFrame(texts, "symbol string, news_date date, text string")
    vocab = spark.createDataFrame([("S", "stock market"), ("S", "gain")], "symbol string, term string")
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))

    def written():
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))
    before = written()
    assert selection.term_days(vocab, pieces).count() == 0
    assert written() - before < 20_000


def test_contingency_of_gain(spark, folder):
    rows = terms.term_contingency(spark, folder).where(F.col("term") == "gain").collect()
    cells = {r["label"]: (r["present"], r["absent"]) for r in rows}
    assert cells == {"UP": (1, 1), "UNCHANGE": (1, 0), "DOWN": (1, 2)}
    chi = {r["term"]: r["p_value"] for r in terms.term_selection(spark, folder).collect()}
    assert chi["gain"] == pytest.approx(0.907354, abs=1e-6)


def test_selection_and_vectors(spark, folder):
    sel = {r["term"] for r in terms.select_terms(spark, folder).collect()}
    assert sel == {"gain", "rally"}
    vocab = {r["term"]: r["idx"] for r in terms.index_vocabulary(spark, folder).collect()}
    assert vocab == {"caf\\xc3\\xa9": 0, "crash": 1, "gain": 2, "loss": 3, "rally": 4}
    vec = {r["news_date"]: (r["size"], list(r["indices"]), list(r["values"]))
           for r in terms.term_vectors(spark, folder).collect()}
    # First count wins for the repeated (day, term): 2, not 2 + 7.
    assert vec[d("2014-09-24")] == (5, [2, 4], [2.0, 1.0])
    matrix = terms.fill_term_matrix(spark, folder).where(F.col("news_date") == d("2014-09-24")).collect()
    assert sorted((r["term"], r["x"]) for r in matrix) == [
        ("caf\\xc3\\xa9", 0), ("crash", 0), ("gain", 2), ("loss", 0), ("rally", 1)]
    shares = {r["term"]: r["share"] for r in terms.normalize_term_counts(spark, folder).collect()
              if r["news_date"] == d("2014-09-24")}
    assert shares == pytest.approx({"gain": 2 / 3, "rally": 1 / 3})


def test_term_model(spark, folder):
    model = terms.train_term_nb(spark, folder).collect()
    # One training day (09-24, label of 09-25: UP); V = 5 vocabulary terms.
    assert {r["label"] for r in model} == {"UP"}
    up = {r["term"]: r for r in model}
    assert up["gain"]["log_theta"] == pytest.approx(math.log(3 / 8))
    assert up["crash"]["log_theta"] == pytest.approx(math.log(1 / 8))
    assert up["gain"]["log_prior"] == pytest.approx(0.0)
    fc = terms.term_model_forecast(spark, folder).collect()
    assert [(r["news_date"], r["predicted"]) for r in fc] == [(d("2014-10-01"), "UP")]


def test_keyword_bags_keep_empty_days(spark, folder):
    bags = {r["news_date"]: (r["label"], [tuple(t) for t in r["terms"]])
            for r in terms.label_keyword_bags(spark, folder).collect()}
    assert bags[d("2014-09-22")] == ("DOWN", [])
    assert bags[d("2014-09-24")] == ("UP", [("gain", 2), ("gain", 7), ("rally", 1)])


def test_options(spark, folder):
    # As-of presence: Saturday 09-27 now counts for UP, so gain is present twice there.
    rows = terms.term_contingency(spark, folder, alignment="asof").where(F.col("term") == "gain").collect()
    cells = {r["label"]: (r["present"], r["absent"]) for r in rows}
    assert cells["UP"] == (2, 0)
    model = terms.train_term_nb(spark, folder, vocabulary="selected").collect()
    assert {r["term"] for r in model} == {"gain", "rally"}
    up = {r["term"]: r["log_theta"] for r in model}
    assert up["gain"] == pytest.approx(math.log(3 / 5))


def test_term_model_accuracy_holds_out_latest_days(spark, folder):
    rows = terms.term_model_accuracy(spark, folder, holdout=0.5).collect()
    # One labelled model day (09-24): it is held out, so nothing trains.
    assert [(r["symbol"], r["train_days"], r["test_days"], r["correct"]) for r in rows] == [("IDX", 0, 1, 0)]


def test_word_matching_beside_substrings(spark, folder):
    """'gain' stands inside 'again' on one day, which is a trading day."""
    found = {r["term"]: r for r in terms.compare_word_matching(spark, folder).collect()}
    scores = {r["term"]: r["p_value"] for r in terms.term_selection(spark, folder).collect()}
    assert found.keys() == scores.keys()
    assert (found["gain"]["substring_days"], found["gain"]["word_days"]) == (6, 5)
    assert {t: r["p_substring"] for t, r in found.items()} == scores
    assert (found["loss"]["substring_days"], found["loss"]["p_word"]) == (3, found["loss"]["p_substring"])
    assert found["loss"]["changed"] is False


def test_packs_take_less_space_than_texts_and_lose_none():
    rng = random.Random(3)
    words = ["gains", "losses", "rally", "markets", "falling", "über", "株価"]
    rows = [(rng.choice(["A", "B"]), rng.choice([None, date(1969, 12, 30), date(2020, 1, 1), date(2020, 5, 9)]),
             " ".join(rng.choices(words, k=40)), n) for n in range(2000)]
    schema = pa.schema([("symbol", pa.string()), ("news_date", pa.date32()), ("text", pa.string()), ("seed", pa.int64())])
    batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in part], schema) for part in (rows[:700], [], rows[700:])]
    packs = list(selection._pack(iter(batches)))
    found = [tuple(row.values()) for batch in selection._unpack(iter(packs)) for row in batch.to_pylist()]
    assert sorted(found, key=lambda row: row[3]) == rows
    assert sum(batch.nbytes for batch in packs) < sum(len(text.encode()) for _, _, text, _ in rows) / 2
