"""Move alerts against plain Python over whole series, in one batch, in several and after a stop."""

from __future__ import annotations

import datetime
import random
import statistics

import pytest

from newsbeat.streaming.quote_stream import stream_move_alerts, stream_quote_cleaning
from tests.conftest import SCHEMAS, ts


def expected_alerts(records, rate=0.5):
    """``(slot, day) -> first alert`` from judged records ``(slot, fetched_at, price)`` in order."""
    out, closes = {}, {}
    for slot, at, price in records:
        days = closes.setdefault(slot, {})
        earlier = [days[k] for k in sorted(days) if k < at.date()]
        changes = [b - a for a, b in zip(earlier, earlier[1:])]
        if len(changes) >= 2 and (slot, at.date()) not in out:
            threshold = rate * statistics.pstdev(changes)
            if round(threshold, 9) > 0 and round(abs(price - earlier[-1]), 9) >= round(threshold, 9):
                out[slot, at.date()] = (at, price, earlier[-1], pytest.approx(threshold), "UP" if price > earlier[-1] else "DOWN")
        days[at.date()] = price
    return out


@pytest.fixture
def quotes_by_day():
    # Invented prices of two instruments, five a day.
    rng, rows, prices = random.Random(3), [], {1: 100.0, 2: 50.0}
    for day in range(12):
        for slot in prices:
            for n in range(5):
                at = ts("2014-09-01T09:00:00") + datetime.timedelta(days=day, hours=n)
                prices[slot] = round(prices[slot] + rng.choice([-2, -1, 1, 2, 3]) / 10, 1)
                rows.append((slot, at, at, f"Future{slot},{prices[slot]},0.1,0.1%,{at:%H:%M},"))
    # A price without digits and a late record count nowhere.
    at = ts("2014-09-12T15:00:00")
    rows += [(1, at, at, "Future1,n/a,0.1,0.1%,15:00,"), (2, ts("2014-09-03T09:30:00"), at, "Future2,999.0,0.1,0.1%,09:30,")]
    return rows


def found(df):
    rows = df.collect()
    out = {(r.slot, r.trade_date): (r.fetched_at, r.price, r.previous_close, r.threshold, r.direction) for r in rows}
    assert len(out) == len(rows)
    return out


def test_alerts_do_not_depend_on_batches(spark, tmp_path, quotes_by_day):
    expected = expected_alerts([(slot, at, float(line.split(",")[1])) for slot, at, _, line in quotes_by_day[:-2]])
    folder, store = str(tmp_path / "data"), [str(tmp_path / "alerts"), str(tmp_path / "checkpoint")]
    assert expected
    # Parts end in the middle of a day; every run goes on where the last one stopped.
    for part in (quotes_by_day[:47], quotes_by_day[47:48], quotes_by_day[48:]):
        spark.createDataFrame(part, SCHEMAS["quote_lines"]).coalesce(1).write.mode("append").parquet(f"{folder}/quote_lines.parquet")
        resumed = found(stream_move_alerts(spark, folder, *store))
    assert resumed == expected
    assert found(stream_move_alerts(spark, folder, *store)) == expected


def test_alerts_of_stored_quotes(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    judged = stream_quote_cleaning(spark, data_dir).where("status IN ('kept', 'unchanged')").orderBy("slot", "fetched_at")
    prices = [(r.slot, r.fetched_at, r.fields[1]) for r in judged.collect()]
    numbers = [(slot, at, float(p)) for slot, at, p in prices if p.lstrip("-").replace(".", "").isdigit()]
    got, expected = found(stream_move_alerts(spark, data_dir)), expected_alerts(numbers)
    assert got.keys() == expected.keys()
