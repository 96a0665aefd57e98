"""News leads, crawl resumption and word sets against plain Python."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newsbeat.operators.crawl import latest_links, resume_points
from newsbeat.operators.leads import lead_lag
from newsbeat.operators.word_sets import word_sets
from newsbeat.plans import news, terms
from newsbeat.session import ensure_checkpoint_dir
from tests.conftest import d, ts


def test_sentiment_leads_by_one_day(spark):
    moves = [3.0, -1.0, 4.0, -1.0, 5.0, -9.0, 2.0]
    days = spark.createDataFrame([("P", d(f"2014-09-{i + 1:02}"), x) for i, x in enumerate(moves)],
                                 "symbol string, trade_date date, rise_or_down double")
    # News of one day counts towards the next and equals the change of the day after that.
    daily = spark.createDataFrame([("N", d(f"2014-09-{i + 1:02}"), 10 + moves[i + 2], 10.0) for i in range(5)]
                                  + [("C", d(f"2014-09-{i + 1:02}"), 1.0, 0.0) for i in range(5)] + [("Z", d("2020-01-01"), 1.0, 0.0)],
                                  "symbol string, news_date date, positive double, negative double")
    found = {(r.news_symbol, r.lag): (r.days, r.correlation) for r in lead_lag(daily, days).collect()}
    assert len(found) == 33 and found["N", 1] == (5, pytest.approx(1.0)) and abs(found["N", 0][1]) < 1
    assert found["C", 0] == (5, None) and found["Z", 0] == (0, None) and found["N", 5] == (1, None)


def followed(links):
    """``next_url -> (pages, latest fetch)`` by walking every chain."""
    out = {}
    for url, (at, _) in links.items():
        seen, here = set(), url
        while here in links and here not in seen:
            seen.add(here)
            here = links[here][1]
        if here is not None and here not in links:
            pages, latest = out.get(here, (0, at))
            out[here] = (pages + 1, max(latest, at))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_crawl_resumes_where_chains_end(spark, seed):
    rng = random.Random(seed)
    n = 120
    at = lambda i: ts(f"2014-09-{1 + i % 28:02}T00:00:00")
    # A long chain, then random links: branches, circles, missing ends.
    links = {f"u{i}": (at(rng.randrange(99)), f"u{i + 1}") for i in range(37)}
    links |= {f"v{i}": (at(rng.randrange(99)), rng.choice([None, f"u{rng.randrange(40)}", *[f"v{rng.randrange(n + 30)}"] * 4]))
              for i in range(n)}
    df = spark.createDataFrame([(u, t, to) for u, (t, to) in links.items()], "url string, fetched_at timestamp, next_url string")
    assert {r.next_url: (r.pages, r.last_fetched_at) for r in resume_points(df).collect()} == followed(links)
    assert resume_points(df.where("false")).collect() == []


def test_latest_fetch_decides(spark):
    rows = [("a", ts("2014-09-01"), 1, "b"), ("a", ts("2014-09-02"), 2, "c"), ("a", ts("2014-09-02"), 3, None), (None, ts("2014-09-03"), 4, "x")]
    df = spark.createDataFrame(rows, "url string, fetched_at timestamp, page_id bigint, next_url string")
    assert [tuple(r) for r in latest_links(df).collect()] == [("a", ts("2014-09-02"), None)]


def test_stored_pages_lead_to_unfetched_ones(spark, data_root):
    fetched = {r.url for r in spark.read.parquet(f"{data_root}/sf0.01/fetched_pages.parquet").where("feed = 'search'").collect()}
    found = news.resume_crawl(spark, f"{data_root}/sf0.01").collect()
    assert found and not {r.next_url for r in found} & fetched


def test_word_sets_equal_counting_all_subsets(spark):
    rng = random.Random(4)
    articles = [(sorted({w for w in "abcdef" if rng.random() < 0.45}), rng.choice(["UP", "UNCHANGE", "DOWN"])) for _ in range(60)]
    totals, held = Counter(label for _, label in articles), {}
    for words, label in articles:
        for size in range(2, len(words) + 1):
            for terms_ in itertools.combinations(words, size):
                held.setdefault(" ".join(terms_), Counter())[label] += 1
    expected = {}
    for terms_, by in held.items():
        if sum(by.values()) >= 6:
            cells = [(max(by[k], 1), max(totals[k] - by[k], 1)) for k in totals]
            columns, total = [sum(c) for c in zip(*cells)], sum(map(sum, cells))
            chi2 = sum((o - sum(row) * c / total) ** 2 / (sum(row) * c / total) for row in cells for o, c in zip(row, columns))
            expected[terms_] = (sum(by.values()), by["UP"], by["UNCHANGE"], by["DOWN"], pytest.approx(math.exp(-chi2 / 2)))
    df = spark.createDataFrame(articles, "words array<string>, label string")
    assert {r[0]: tuple(r)[1:] for r in word_sets(df, 0.1).collect()} == expected
    assert word_sets(df.where("false"), 0.1).collect() == []


def test_sets_of_many_words(spark):
    # More frequent words than one integer can mark.
    words = [f"w{i:03}" for i in range(150)]
    articles = [([a, b, c], "UP") for a, b, c in zip(words, words[50:], words[100:])] * 2
    df = spark.createDataFrame(articles, "words array<string>, label string")
    found = {r.terms: r.articles for r in word_sets(df, 0.02).collect()}
    assert found == {" ".join(part): 2 for a, _ in articles for k in (2, 3) for part in itertools.combinations(a, k)}


def test_articles_are_counted_as_bits(spark):
    # Made-up articles. What is written for them takes a bit for each word, not a row.
    df = spark.range(0, 20_000, 1, 2).select(F.expr("filter(array('a', 'b', 'c'), (w, i) -> id % (i + 2) = 0)").alias("words"), F.lit("UP").alias("label"))
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    assert {r.terms: r.articles for r in word_sets(df, 0.05).collect()} == {"a b": 3334, "a c": 5000, "b c": 1667, "a b c": 1667}
    (marks,) = [path for path in set(folder.iterdir()) - before if "article-marks" in path.name]
    assert spark.read.parquet(str(marks)).count() == 2


def test_frequent_sets_of_stored_news(spark, data_root):
    found = {r.terms: r.articles for r in terms.mine_word_sets(spark, f"{data_root}/sf0.01", min_share=0.02).collect()}
    for terms_, n in found.items():
        words = terms_.split(" ")
        assert words == sorted(words) and all(n <= found[" ".join(part)] for k in range(2, len(words))
                                              for part in itertools.combinations(words, k))
