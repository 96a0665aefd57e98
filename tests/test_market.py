"""Index-day labels, thresholds and the two news-day alignments on a worked example."""

from __future__ import annotations

import pytest

from newsbeat.plans import market
from tests.conftest import d

# One index; the changes have mean 0 and population standard deviation 4.
DAYS = [("2014-09-22", 3.0, 103.0), ("2014-09-23", -2.0, 101.0), ("2014-09-24", 0.0, 101.0),
        ("2014-09-25", 7.0, 108.0), ("2014-09-26", -6.0, 102.0), ("2014-09-29", 2.0, 104.0),
        ("2014-09-30", 1.0, 105.0), ("2014-10-01", -5.0, 100.0)]
NEWS_DATES = ["2014-09-20", "2014-09-22", "2014-09-23", "2014-09-24", "2014-09-25", "2014-09-27", "2014-10-01"]


def index_rows(extra=()):
    rows = [("IDX", d(t), x, p) for t, x, p in DAYS]
    return rows + list(extra)


def news_rows():
    return [(i, "IDX", "search", d(t), "t", "s", None) for i, t in enumerate(NEWS_DATES)]


@pytest.fixture
def folder(make_tables):
    # Odd rows: an exact repeat, and a conflicting copy of a day with a lower
    # price, which must lose to the first copy.
    odd = [("IDX", d("2014-09-22"), 3.0, 103.0), ("IDX", d("2014-09-23"), 50.0, 90.0)]
    return make_tables(index_days=index_rows(odd), news_items=news_rows())


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_threshold_uses_population_deviation(spark, folder):
    assert market.move_threshold(spark, folder, 0.5).collect()[0]["threshold"] == 2.0
    assert market.move_threshold(spark, folder, 0.1).collect()[0]["threshold"] == pytest.approx(0.4)


@pytest.mark.parametrize("rate,expected", [
    (0.5, ["UP", "DOWN", "UNCHANGE", "UP", "DOWN", "UP", "UNCHANGE", "DOWN"]),
    (0.1, ["UP", "DOWN", "UNCHANGE", "UP", "DOWN", "UP", "UP", "DOWN"]),
])
def test_labels(spark, folder, rate, expected):
    rows = sorted(market.label_moves(spark, folder, rate).collect(), key=lambda r: r["trade_date"])
    assert [r["label"] for r in rows] == expected


def test_zero_change_with_zero_threshold_is_down(spark, make_tables):
    folder = make_tables(index_days=[("Z", d("2014-01-02"), 0.0, 1.0), ("Z", d("2014-01-03"), 0.0, 1.0),
                                     ("Z", d("2014-01-06"), None, 1.0)])
    labels = {r["trade_date"]: r["label"] for r in market.label_moves(spark, folder).collect()}
    assert labels == {d("2014-01-02"): "DOWN", d("2014-01-03"): "DOWN", d("2014-01-06"): None}


def test_next_trading_label_skips_gaps(spark, folder):
    rows = by_key(market.next_trading_label(spark, folder), "trade_date")
    assert rows[(d("2014-09-26"),)]["next_date"] == d("2014-09-29")
    assert rows[(d("2014-10-01"),)]["next_date"] is None


def test_alignments(spark, folder):
    exact = {r["news_date"]: r["label"] for r in market.align_exact(spark, folder).collect()}
    asof = {r["news_date"]: r["label"] for r in market.align_asof(spark, folder).collect()}
    assert exact == {d("2014-09-20"): None, d("2014-09-22"): "DOWN", d("2014-09-23"): "UNCHANGE",
                     d("2014-09-24"): "UP", d("2014-09-25"): "DOWN", d("2014-09-27"): None,
                     d("2014-10-01"): None}
    assert asof == {d("2014-09-20"): None, d("2014-09-22"): "DOWN", d("2014-09-23"): "UNCHANGE",
                    d("2014-09-24"): "UP", d("2014-09-25"): "DOWN", d("2014-09-27"): "UP",
                    d("2014-10-01"): None}


def test_asof_label_always_comes_from_a_later_day(spark, data_root):
    rows = market.align_asof(spark, f"{data_root}/sf0.01").where("label_date is not null").collect()
    assert rows and all(r["label_date"] > r["news_date"] for r in rows)


def test_class_totals_give_early_news_the_second_day_label(spark, folder):
    totals = {r["label"]: r["days"] for r in market.class_day_totals(spark, folder).collect()}
    assert totals == {"UP": 2, "UNCHANGE": 1, "DOWN": 3}


def test_recent_prices_and_lookup(spark, folder):
    recent = market.recent_prices(spark, folder, k=3).collect()
    assert sorted((r["rank"], r["trade_date"]) for r in recent) == [
        (1, d("2014-10-01")), (2, d("2014-09-30")), (3, d("2014-09-29"))]
    lookup = market.next_day_label_lookup(spark, folder, "2014-09-24").collect()
    assert [(r["symbol"], r["label"]) for r in lookup] == [("IDX", "UP")]
    assert market.next_day_label_lookup(spark, folder, "2014-09-27").count() == 0
