"""What a daily forecast could have learned by each past day.

A day's threshold comes from all changes so far, so every new trading day can change
the labels of all earlier ones, and the training sums of one day cannot be carried over
to the next. They are range sums instead: over the days already followed by a trading
day, split by whether that day's change reaches the threshold of the moment. A binary
indexed tree over the sizes of changes answers each in logarithmic time.

One index is one group. Its rows are days, so a group is bounded by the calendar
whatever the volume of news.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.operators.bayes import pair_sums
from newsbeat.operators.market import DOWN, UNCHANGE, UP


class SizeTree:
    """Sums of rows added at places ``0 .. size - 1``, over all places from a given one on."""

    def __init__(self, size: int, width: int):
        self.sums = np.zeros((size + 1, width))

    def add(self, place: int, row: np.ndarray) -> None:
        at = len(self.sums) - 1 - place
        while at < len(self.sums):
            self.sums[at] += row
            at += at & -at

    def from_place(self, place: int) -> np.ndarray:
        at, total = len(self.sums) - 1 - place, np.zeros(self.sums.shape[1])
        while at > 0:
            total += self.sums[at]
            at -= at & -at
        return total


def _days(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int32()).to_numpy()


def _sums_by_day(prices: pa.Table, news: pa.Table) -> pa.Table:
    """For each news day of one index, days and scores per class among the days with a label by then."""
    prices, news = prices.sort_by("trade_date"), news.sort_by("news_date")
    traded, dates = _days(prices["trade_date"]), _days(news["news_date"])
    change = prices["rise_or_down"].to_numpy().astype(float)
    threshold = prices["threshold"].to_numpy().astype(float)
    scores = np.stack([np.ones(len(dates)), news["positive"].to_numpy(), news["negative"].to_numpy()], axis=1)
    following = np.searchsorted(traded, dates, side="right")  # the first trading day after each news day
    sizes = np.sort(np.abs(change[~np.isnan(change)]))
    up, down, every = SizeTree(len(sizes), 3), SizeTree(len(sizes), 3), np.zeros(3)
    out, learned = np.zeros((len(dates), 9)), 0
    for i, after in enumerate(following):
        while following[learned] < after:
            moved = change[following[learned]]
            if following[learned] > 0 and not np.isnan(moved):  # news before the first trading day has no label
                (up if moved > 0 else down).add(int(np.searchsorted(sizes, abs(moved))), scores[learned])
                every += scores[learned]
            learned += 1
        if every[0]:
            place = int(np.searchsorted(sizes, threshold[after - 1]))
            rising, falling = up.from_place(place), down.from_place(place)
            out[i] = np.concatenate([rising, every - rising - falling, falling])
    names = [name for label in (UP, UNCHANGE, DOWN) for name in pair_sums(label)]
    return pa.table({"symbol": news["symbol"], "news_date": news["news_date"], "positive": news["positive"],
                     "negative": news["negative"], **{name: out[:, i] for i, name in enumerate(names)}})


def sums_known_by_day(daily: DataFrame, days: DataFrame, rate: float) -> DataFrame:
    """Each row of ``daily`` with the training sums of a pair model as they stood on that day.

    ``daily``: ``symbol, news_date, positive, negative``. ``days``: one row per index and
    trading day with ``rise_or_down``. Later rows of either never change a day's sums.
    """
    so_far = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices = days.select("symbol", "trade_date", "rise_or_down",
                         F.round(F.stddev_pop("rise_or_down").over(so_far) * F.lit(rate), 9).alias("threshold"))
    sums = ", ".join(f"{name} double" for label in (UP, UNCHANGE, DOWN) for name in pair_sums(label))
    return (prices.groupBy("symbol").cogroup(daily.select("symbol", "news_date", "positive", "negative").groupBy("symbol"))
            .applyInArrow(_sums_by_day, f"symbol string, news_date date, positive double, negative double, {sums}"))
