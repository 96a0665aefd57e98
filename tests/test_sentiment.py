"""Lexicon scoring, the sentiment naive Bayes model and the forecast on a worked example."""

from __future__ import annotations

import math

import pytest

from newsbeat.plans import counts, sentiment
from tests.conftest import d
from tests.test_market import index_rows

# Made-up lexicon; the repeats and conflicts are deliberate.
LEXICON = [("gain", 2.0), ("rally", 3.0), ("loss", -2.0), ("crash", -4.0), ("flat", 0.0),
           ("gain", 2.0), ("Gain", 5.0), ("boom", 3.0), ("boom", 4.0), ("meh", None)]

DAY_TEXTS = {"20140920": "gain", "20140922": "loss loss gain", "20140923": "flat again",
             "20140924": "gain gain rally", "20140925": "crash loss", "20140927": "gain rally",
             "20141001": "rally gain loss"}


def count_rows():
    rows = []
    for day, text in DAY_TEXTS.items():
        words = text.split()
        for w in sorted(set(words)):
            rows.append(("IDX", "IDX/unigram/part-00000", len(rows), f"(({day},{w}),{words.count(w)})"))
    # Malformed lines that must be set aside.
    for bad in ["not a record", "((20140931,gain),1)", "((20140924,gain),1) ", "((2014-09-24,gain),1)",
                "((20140924,gain),n/a)", ""]:
        rows.append(("IDX", "IDX/unigram/part-00001", len(rows), bad))
    # Sums shard of the MapReduce variant.
    for line in ["20140922 loss\t2", "20140922 gain\t1", "20140923 flat\t1", "20140923 again\t1",
                 "20140922 stock market\t5", "20140924 unknown\t3", "2014-09-24 gain\t1", "20140925 crash\tn/a"]:
        rows.append(("IDX", "IDX/sums/part-r-00000", len(rows), line))
    return rows


@pytest.fixture
def folder(make_tables):
    return make_tables(index_days=index_rows(), sentiment_words=LEXICON, count_lines=count_rows())


def test_lexicon_rejects_conflicts(spark, folder):
    lex = {r["term"]: r["weight"] for r in counts.load_lexicon(spark, folder).collect()}
    assert lex == {"gain": 2.0, "rally": 3.0, "loss": -2.0, "crash": -4.0, "flat": 0.0, "Gain": 5.0}
    assert [r["term"] for r in counts.lexicon_rejects(spark, folder).collect()] == ["boom"]


def test_malformed_count_lines_are_rejected(spark, folder):
    assert counts.scan_term_counts(spark, folder).count() == 14
    assert counts.term_count_rejects(spark, folder).count() == 6


def test_daily_scores(spark, folder):
    got = {r["news_date"].strftime("%Y%m%d"): (r["positive"], r["negative"])
           for r in sentiment.daily_sentiment(spark, folder).collect()}
    assert got == {"20140920": (2, 0), "20140922": (2, 4), "20140923": (0, 0), "20140924": (7, 0),
                   "20140925": (0, 6), "20140927": (5, 0), "20141001": (5, 2)}
    pct = {r["news_date"].strftime("%Y%m%d"): (r["pos_pct"], r["neg_pct"])
           for r in sentiment.quantize_sentiment(spark, folder).collect()}
    assert pct == {"20140920": (100, 0), "20140922": (33, 66), "20140923": (0, 0), "20140924": (100, 0),
                   "20140925": (0, 100), "20140927": (100, 0), "20141001": (71, 28)}
    net = {r["news_date"].strftime("%Y%m%d"): r["net"] for r in sentiment.net_sentiment(spark, folder).collect()}
    assert net["20140922"] == -2


def test_signed_sums_of_tab_lines(spark, folder):
    got = {r["news_date"].strftime("%Y%m%d"): (r["positive"], r["negative"])
           for r in sentiment.sentiment_sums(spark, folder).collect()}
    assert got == {"20140922": (2, -4), "20140923": (0, 0)}


def test_model_parameters(spark, folder):
    model = {r["label"]: r for r in sentiment.train_sentiment_nb(spark, folder).collect()}
    assert set(model) == {"UP", "UNCHANGE", "DOWN"}
    assert model["UP"]["log_prior"] == pytest.approx(math.log(3 / 8))
    assert model["UP"]["theta_positive"] == pytest.approx(math.log(13 / 14))
    assert model["UP"]["theta_negative"] == pytest.approx(math.log(1 / 14))
    assert model["DOWN"]["theta_negative"] == pytest.approx(math.log(11 / 14))


def test_forecast(spark, folder):
    rows = sentiment.forecast_next_day(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["news_date"], r["positive"], r["negative"]) == (d("2014-10-01"), 5.0, 2.0)
    assert r["predicted"] == "UNCHANGE"
    assert r["strategy"] == "make a Strangle(short put and short call)"


def test_zero_features_tie_goes_to_up(spark, folder):
    preds = {r["news_date"]: r["predicted"] for r in sentiment.predict_direction(spark, folder).collect()}
    assert preds[d("2014-09-23")] == "UP"


def test_split_and_examples(spark, folder):
    parts = {r["news_date"]: r["part"] for r in sentiment.split_labelled_days(spark, folder).collect()}
    assert parts[d("2014-09-20")] == "predict" and parts[d("2014-10-01")] == "predict"
    assert sum(p == "train" for p in parts.values()) == 5
    ex = {r["news_date"]: (r["code"], list(r["features"])) for r in sentiment.training_examples(spark, folder).collect()}
    assert ex[d("2014-09-25")] == (3, [0.0, 6.0])
    colors = {r["label"]: r["color"] for r in sentiment.sentiment_by_outcome(spark, folder).collect()}
    assert colors == {"UP": "red", "UNCHANGE": "green", "DOWN": "blue"}


def test_report_row(spark, folder):
    rows = sentiment.investment_report(spark, folder, k=3).collect()
    assert len(rows) == 1
    assert [p["trade_date"] for p in rows[0]["prices"]] == [d("2014-09-29"), d("2014-09-30"), d("2014-10-01")]
    assert [s["news_date"] for s in rows[0]["sentiment"]] == [d("2014-09-25"), d("2014-09-27"), d("2014-10-01")]


def test_share_model_predicts_a_class(spark, folder):
    rows = sentiment.share_model_forecast(spark, folder).collect()
    assert [r["symbol"] for r in rows] == ["IDX"] and rows[0]["predicted"] in {"UP", "UNCHANGE", "DOWN"}


def test_price_text_rounds_half_up(spark):
    from pyspark.sql import functions as F

    from newsbeat.operators.report import price_text
    df = spark.createDataFrame([(2.675,), (1234.5,), (None,), (0.005,)], "p double")
    assert [r[0] for r in df.select(price_text(F.col("p"))).collect()] == ["2.68", "1234.50", None, "0.01"]


def test_holdout_accuracy_matches_a_manual_split(spark, folder):
    # Five labelled days; with holdout 0.4 the two latest are tested.
    rows = sentiment.sentiment_model_accuracy(spark, folder, holdout=0.4).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["train_days"], r["test_days"]) == (3, 2)
    assert 0 <= r["correct"] <= 2 and r["accuracy"] == r["correct"] / 2


def test_accuracy_on_generated_tables_is_a_share(spark, data_root):
    rows = sentiment.sentiment_model_accuracy(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(0.0 <= r["accuracy"] <= 1.0 and r["test_days"] > 0 for r in rows)
