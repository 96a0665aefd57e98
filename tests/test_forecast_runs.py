"""Whole forecast runs against plain Python on invented tables."""

from __future__ import annotations

import datetime
import math
import random
import re
import statistics
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from newsbeat.operators.backtest import SizeTree
from newsbeat.plans import counts, news, quotes, sentiment, terms
from newsbeat.sources.lines import parse_pvalues
from newsbeat.streaming import news_stream
from newsbeat.streaming.common import read_stream
from tests.conftest import SCHEMAS, d, ts

LEXICON = {"gain": 2.0, "rally": 3.0, "loss": -2.0, "crash": -4.0, "flat": 0.0}
FILLERS = ["the", "stock", "market", "bank", "again"]
START = d("2014-03-03")


def index_table(rng, symbols=("AAA", "BBB"), days=25):
    rows = []
    for symbol in symbols:
        for i in range(days):
            if rng.random() < 0.7:
                rows.append((symbol, START + datetime.timedelta(i), rng.choice([None, 0.0, *[round(rng.gauss(0, 5), 1)] * 8]), 100.0 + i))
    return rows + rows[:3]


def naive_bayes(train, day):
    """Most likely class of ``day`` ({feature: value}) from ``train`` [(label, {feature: value})], over the features of ``day``."""
    classes, best = Counter(label for label, _ in train), {}
    for label, n in classes.items():
        sums = Counter()
        for own, features in train:
            sums.update(features if own == label else {})
        total = sum(sums.values()) + len(day)
        best[label] = math.log((n + 1) / (len(train) + len(classes))) + sum(
            x * math.log((sums[f] + 1) / total) for f, x in day.items())
    top = max(best.values(), default=0)
    return next((c for c in ("UP", "UNCHANGE", "DOWN") if c in best and best[c] >= top - 1e-9), None)


def labels_of(rows, rate, upto=None):
    """{symbol: ([trade dates], [labels])} of the rows up to a day."""
    out = {}
    by_symbol = defaultdict(dict)
    for symbol, day, change, _ in rows:
        if upto is None or day <= upto:
            by_symbol[symbol][day] = change
    for symbol, days in by_symbol.items():
        known = [x for x in days.values() if x is not None]
        limit = round(rate * statistics.pstdev(known), 9) if known else None
        label = lambda x: None if x is None else "UNCHANGE" if abs(x) < limit else "UP" if x > 0 else "DOWN"
        dates = sorted(days)
        out[symbol] = (dates, [label(days[day]) for day in dates])
    return out


def next_label(labels, symbol, day):
    dates, own = labels.get(symbol, ([], []))
    at = bisect_right(dates, day)
    return own[at] if 0 < at < len(dates) else None


def articles(rng, n, symbols=("AAA", "BBB", "NEW")):
    text = lambda k: " ".join(rng.choice([*LEXICON, *FILLERS]) for _ in range(k))
    return [(i, rng.choice(symbols), "search", START + datetime.timedelta(rng.randint(-4, 29)), text(3).title(),
             rng.choice([None, "", text(6), text(9) + ", 1.5%"]), ts("2014-09-01 00:00:00") + datetime.timedelta(minutes=i))
            for i in range(n)]


def word_scores(texts):
    words = [w for text in texts for w in re.findall(r"[^\W\d_]+", (text or "").lower())]
    weights = [LEXICON.get(w, 0) for w in words]
    return len(words), float(sum(w for w in weights if w > 0)), float(-sum(w for w in weights if w < 0))


def test_replay_equals_rerunning_on_cut_off_tables(spark, make_tables):
    rng = random.Random(5)
    prices = index_table(rng)
    lines = [(symbol, f"{symbol}/unigram/part-0", i, f"(({START + datetime.timedelta(i):%Y%m%d},{word}),{rng.randint(1, 4)})")
             for symbol in ("AAA", "BBB", "NEW") for i in range(-3, 28) if rng.random() < 0.8
             for word in rng.sample([*LEXICON, "stock"], 2)]
    lexicon = list(LEXICON.items())
    folder = make_tables(index_days=prices, count_lines=lines, sentiment_words=lexicon)
    found = {(r["symbol"], r["news_date"]): r for r in sentiment.replay_forecasts(spark, folder, rate=0.5).collect()}
    daily = {(r["symbol"], r["news_date"]): {"p": r["positive"], "n": r["negative"]}
             for r in sentiment.daily_sentiment(spark, folder).collect()}
    assert found.keys() == daily.keys()
    final = labels_of(prices, 0.5)
    for (symbol, day), scores in daily.items():
        then = labels_of(prices, 0.5, day)
        train = [(next_label(then, s, other), features) for (s, other), features in daily.items() if s == symbol and other <= day]
        train = [(label, features) for label, features in train if label]
        actual, predicted = next_label(final, symbol, day), naive_bayes(train, scores)
        row = found[symbol, day]
        assert tuple(row)[2:] == (len(train), predicted, actual, None if None in (actual, predicted) else actual == predicted)
    assert {r["predicted"] for r in found.values()} == {"UP", "UNCHANGE", "DOWN", None}

    # The forecast job itself, run on what was known on one day.
    day = max(news_day for symbol, news_day in found if symbol == "AAA" and news_day < d("2014-03-20"))
    folder = make_tables(index_days=[r for r in prices if r[1] <= day], sentiment_words=lexicon,
                         count_lines=[r for r in lines if r[3][2:10] <= f"{day:%Y%m%d}"])
    rerun = {(r["symbol"], r["news_date"]): r["predicted"] for r in sentiment.forecast_next_day(spark, folder, rate=0.5).collect()}
    assert rerun["AAA", day] == found["AAA", day]["predicted"]


def test_size_tree():
    rng, tree, rows = random.Random(1), SizeTree(20, 1), []
    for _ in range(200):
        rows.append((rng.randrange(20), rng.randrange(9)))
        tree.add(*rows[-1])
        place = rng.randrange(21)
        assert tree.from_place(place)[0] == sum(n for at, n in rows if at >= place)


def test_streamed_sentiment_survives_batches_and_restarts(spark, tmp_path):
    rows = articles(random.Random(2), 90)
    source, lexicon = str(tmp_path / "articles"), spark.createDataFrame(list(LEXICON.items()), "term string, weight double")
    frame = lambda part: spark.createDataFrame(part, SCHEMAS["news_items"]).coalesce(1).write.mode("append").parquet(source)
    for i in range(0, 60, 20):
        frame(rows[i:i + 20])
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    news_stream.score_articles(spark, source, lexicon, store, checkpoint, max_files_per_trigger=1)
    # A late file arrives after a stop, and its batch is written twice, once without being finished.
    frame(rows[60:])
    late = spark.createDataFrame(rows[60:], SCHEMAS["news_items"])
    news_stream.add_sentiment(late, lexicon, store, 3)
    late.selectExpr("symbol", "news_date", "1L AS words", "1D AS positive", "1D AS negative", "4L AS batch", "'cut off' AS attempt").write.mode(
        "append").parquet(f"{store}/sums")
    news_stream.score_articles(spark, source, lexicon, store, checkpoint)
    texts = defaultdict(list)
    for row in rows:
        texts[row[1], row[3]] += row[4:6]
    expected = {key: word_scores(own) for key, own in texts.items()}
    got = {(r["symbol"], r["news_date"]): (r["words"], r["positive"], r["negative"]) for r in news_stream.read_news_sentiment(spark, store).collect()}
    assert got == expected
    assert read_stream(spark, source, late.schema).isStreaming


def test_index_table_feeds_the_forecast(spark, make_tables, tmp_path):
    """Made-up quotes: a board left standing over a holiday, a rejected price and a late record."""
    line = lambda slot, at, price, name="Index A": (slot, ts(at), ts(at), f"{name},{price},0,0.0%,{at[11:16]},")
    rows = [line(1, "2014-09-01 09:00:00", "10.5", "\N{ZERO WIDTH NO-BREAK SPACE}Index A"), line(1, "2014-09-01 17:00:00", "11"),
            line(1, "2014-09-03 09:00:00", "12"), line(1, "2014-09-03 18:00:00", "1e3"), line(1, "2014-09-03 17:00:00", "-12.25"),
            line(1, "2014-09-05 17:00:00", "13", "Index B"), line(1, "2014-09-08 09:00:00", "14"), line(1, "2014-09-08 10:00:00", "14"),
            line(2, "2014-09-01 09:00:00", "7")]
    rows.insert(2, (1, ts("2014-09-02 09:00:00"), ts("2014-09-02 09:00:00"), rows[1][3]))
    folder = make_tables(quote_lines=rows)
    found = quotes.build_index_table(spark, folder, str(tmp_path / "index_days.parquet")).collect()
    assert sorted((r["slot"], str(r["trade_date"]), r["rise_or_down"], r["index_price"]) for r in found if r["slot"] == 1) == [
        (1, "2014-09-01", None, 11.0), (1, "2014-09-03", -23.25, -12.25), (1, "2014-09-08", 26.25, 14.0)]
    assert {r["symbol"] for r in found} == {"Index A"} and len(found) == 4
    table = spark.read.parquet(str(tmp_path / "index_days.parquet"))
    assert table.columns == ["symbol", "trade_date", "rise_or_down", "index_price"] and table.count() == 4


def page(entries, feed="archive"):
    return "<ul>" + "".join(f"<li class=result><h3>{title}</h3><div class='field typography'>{summary or ''}</div><p class=value>{day:%B} {day.day}, {day.year}</p></li>"
                            for *_, day, title, summary, _ in entries) + "</ul>"


def test_forecast_from_pages(spark, make_tables, tmp_path):
    rng = random.Random(11)
    prices, rows = index_table(rng), articles(rng, 240)
    pages = [(i, "archive", symbol, f"https://a.example/{i}", ts("2014-09-01 00:00:00"), page([r for r in rows if r[1] == symbol and r[0] % 7 == i % 7]))
             for i, symbol in enumerate(s for s in ("AAA", "BBB", "NEW") for _ in range(7))]
    folder = make_tables(fetched_pages=pages, index_days=prices, sentiment_words=list(LEXICON.items()))
    out = str(tmp_path / "run")
    found = {r["symbol"]: tuple(r)[1:6] for r in sentiment.forecast_from_pages(spark, folder, out, rate=0.5).collect()}
    texts, number = defaultdict(list), Counter()
    for row in rows:
        texts[row[1], row[3]] += row[4:6]
        number[row[1], row[3]] += 1
    scores = {key: dict(zip("pn", word_scores(own)[1:])) for key, own in texts.items()}
    labels, expected = labels_of(prices, 0.5), {}
    for symbol in ("AAA", "BBB", "NEW"):
        own = {day: (next_label(labels, s, day), features) for (s, day), features in scores.items() if s == symbol}
        day = max(day for day, (label, _) in own.items() if label is None)
        train = [(label, features) for label, features in own.values() if label]
        expected[symbol] = (day, number[symbol, day], own[day][1]["p"], own[day][1]["n"], naive_bayes(train, own[day][1]))
    assert found == expected and expected["NEW"][-1] is None and expected["AAA"][-1]
    assert spark.read.parquet(f"{out}/news").count() == len(rows)
    assert spark.read.parquet(f"{out}/word_counts").where("term = 'gain'").agg({"n": "sum"}).first()[0] == sum(
        re.findall(r"\w+", f"{r[4]} {r[5]}".lower()).count("gain") for r in rows)
    again = sentiment.forecast_from_pages(spark, make_tables(fetched_pages=pages[::-1], index_days=prices, sentiment_words=list(LEXICON.items())), rate=0.5)
    assert {r["symbol"]: tuple(r)[1:6] for r in again.collect()} == expected


def test_forecast_from_terms(spark, make_tables, tmp_path):
    rng = random.Random(4)
    prices, rows = index_table(rng), articles(rng, 160)
    grams = ["gain", "loss", "crash the", "Stock", "caf\N{LATIN SMALL LETTER E WITH ACUTE}", "a\\b", "nowhere", ""]
    lines = [(symbol, f"{symbol}/ngram/part-{part}", i, f"(({START + datetime.timedelta(i):%Y%m%d},{term}),{rng.randint(1, 5)})")
             for part, term in enumerate(grams) for symbol in ("AAA", "BBB", "NEW") for i in range(29) if rng.random() < 0.6]
    folder = make_tables(news_items=rows, index_days=prices, count_lines=lines)
    out = str(tmp_path / "run")
    found = {r["symbol"]: tuple(r)[1:] for r in terms.forecast_from_terms(spark, folder, out).collect()}
    scores = {(r["symbol"], r["term"]): r["p_value"] for r in terms.term_selection(spark, folder).collect()}
    labels = labels_of(prices, 0.5)
    for symbol in ("AAA", "BBB", "NEW"):
        vocabulary = [t for s, t in scores if s == symbol]
        selected = {t for t in vocabulary if scores[symbol, t] > 0.05 and t.isascii() and "\\" not in t}
        cells = defaultdict(lambda: dict.fromkeys(vocabulary, 0))
        for s, _, _, line in lines:
            day, term, n = re.fullmatch(r"\(\((\d+),(.*)\),(\d+)\)", line).groups()
            if s == symbol and term in selected:
                cells[datetime.datetime.strptime(day, "%Y%m%d").date()][term] = int(n)
        own = {day: (next_label(labels, symbol, day), x) for day, x in cells.items()}
        train = [(label, x) for label, x in own.values() if label]
        day = max((day for day, (label, _) in own.items() if not label), default=None)
        assert found[symbol] == (len(vocabulary), len(selected), len(train), day, naive_bayes(train, own[day][1]) if day else None)
    assert found["AAA"][2] > 3 and found["AAA"][4]
    saved = spark.read.text(f"{out}/pvalues").withColumnRenamed("value", "line")
    assert parse_pvalues(saved)[0].count() == len(scores)
