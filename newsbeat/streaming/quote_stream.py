"""Streaming quote ingest and stateful quote-series cleaning.

Ingest is stateless per page: each newly arrived quote page becomes board
records, appended per slot; the checkpoint makes every page count exactly once.

Cleaning is stateful per series. Records of a slot are judged in arrival order
against a small state (first name, previous record, last kept price, number of
kept warm-up records, greatest fetch time seen), kept in Spark's state store by
``applyInPandasWithState``. Each micro-batch hands a slot only its new records,
so the work per call is bounded by the batch, not by the series' history;
``max_files_per_trigger`` bounds the batch.

Move alerts judge the same way and also keep each slot's last close and running
deviation of its daily changes, so an alert is out as soon as its record is in.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsbeat.functions import quotes as q
from newsbeat.operators import quotes
from newsbeat.plans.quotes import QUOTE_FEED, assemble
from newsbeat.session import scratch_dir
from newsbeat.sources.tables import table_path
from newsbeat.streaming.common import read_stream, run_to_parquet

LATE = "late"

STATE_SCHEMA = ("first_name string, prev_text string, last_price string, warm int, "
                "max_fetched timestamp")
WATCH_SCHEMA = (STATE_SCHEMA + ", day int, price double, previous_close double, changes int, mean double, "
                "squares double, alerted boolean")
ALERT_SCHEMA = ("slot bigint, day int, name string, fetched_at timestamp, price double, previous_close double, "
                "threshold double, direction string")
OUTPUT_SCHEMA = "slot bigint, fetched_at timestamp, fields array<string>, status string"

_PRICE = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_TIME_OK = re.compile(f"{q.HHMM}|{q.MONTH_DAY}")


def _six_fields(name: str) -> bool:
    return "ML" in name or "BC" in name or name in q.SIX_FIELD_BONDS


def _valid_time(time: str | None) -> bool:
    return time is not None and (time == "close" or _TIME_OK.search(time) is not None)


class SeriesJudge:
    """Verdicts on one slot's records in arrival order; its attributes are the state between batches."""

    def __init__(self, first_name: str | None = None, prev_text: str | None = None, last_price: str | None = None,
                 warm: int = 0, max_fetched: pd.Timestamp | None = None):
        self.first_name, self.prev_text, self.last_price = first_name, prev_text, last_price
        self.warm, self.max_fetched = warm, max_fetched

    def state(self) -> tuple:
        return self.first_name, self.prev_text, self.last_price, self.warm, self.max_fetched

    def judge(self, fetched_at: pd.Timestamp, line: str) -> tuple[list[str], str]:
        """The record's fields and its status."""
        text = line[1:] if line.startswith(q.BOM) else line
        fields = (text[:-1] if text.endswith(",") else text).split(",")
        if self.max_fetched is not None and fetched_at < self.max_fetched:
            return fields, LATE
        self.max_fetched = fetched_at
        if self.first_name is None:
            self.first_name = fields[0]
        repeat, self.prev_text = text == self.prev_text, text
        return fields, quotes.REPEAT if repeat else self._judge_fields(fields)

    def _judge_fields(self, fields: list[str]) -> str:
        name, price = fields[0], (fields[1] if len(fields) > 1 else None)
        if len(fields) != (6 if _six_fields(name) else 5):
            return quotes.WIDTH
        if self.warm < 2:
            self.warm += 1
        elif not _valid_time(fields[-1]):
            return quotes.TIME
        elif name != self.first_name:
            return quotes.NAME
        elif price is not None and price == self.last_price:
            return quotes.UNCHANGED
        self.last_price = price
        return quotes.KEPT


class MoveWatch:
    """Watches one slot's prices for moves that are large by its own past; its attributes are the state between batches.

    A day's close is its last price. The threshold is a share of the population deviation of
    all changes between closes of earlier days, kept as their number, mean and sum of squares.
    """

    def __init__(self, day: int | None = None, price: float | None = None, previous_close: float | None = None,
                 changes: int = 0, mean: float = 0.0, squares: float = 0.0, alerted: bool = False):
        self.day, self.price, self.previous_close = day, price, previous_close
        self.changes, self.mean, self.squares, self.alerted = changes, mean, squares, alerted

    def state(self) -> tuple:
        return self.day, self.price, self.previous_close, self.changes, self.mean, self.squares, self.alerted

    def _close_day(self) -> None:
        if self.previous_close is not None:
            change = self.price - self.previous_close
            self.changes += 1
            before = change - self.mean
            self.mean += before / self.changes
            self.squares += before * (change - self.mean)
        self.previous_close, self.alerted = self.price, False

    def see(self, day: int, price: float, rate: float) -> float | None:
        """The threshold that this price is the first of its day to reach, or None."""
        if self.day is not None and day != self.day:
            self._close_day()
        self.day, self.price = day, price
        if self.alerted or self.changes < 2:
            return None
        threshold = rate * math.sqrt(self.squares / self.changes)
        if not 0 < round(threshold, 9) <= round(abs(price - self.previous_close), 9):
            return None
        self.alerted = True
        return threshold


def _in_arrival_order(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """A slot's new records; they come unsorted, so one micro-batch of them is held."""
    return pd.concat(list(batches), ignore_index=True).sort_values(["arrived_at", "fetched_at"], kind="stable")


def judge_records(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Judge one slot's newly arrived records in arrival order, carrying state across batches."""
    judge, new = SeriesJudge(*(state.get if state.exists else ())), _in_arrival_order(batches)
    judged = [judge.judge(fetched_at, line) for fetched_at, line in zip(new["fetched_at"], new["line"])]
    state.update(judge.state())
    yield pd.DataFrame({"slot": key[0], "fetched_at": list(new["fetched_at"]), "fields": [fields for fields, _ in judged],
                        "status": [status for _, status in judged]})


def watch_moves(rate: float) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Function that gives a slot's new alerts at the threshold ``rate``, carrying state across batches."""
    def alerts(key, batches, state):
        kept = state.get if state.exists else ()
        judge, watch, new, out = SeriesJudge(*kept[:5]), MoveWatch(*kept[5:]), _in_arrival_order(batches), []
        for fetched_at, day, line in zip(new["fetched_at"], new["day"], new["line"]):
            fields, status = judge.judge(fetched_at, line)
            if status in (quotes.KEPT, quotes.UNCHANGED) and len(fields) > 1 and _PRICE.fullmatch(fields[1]):
                price = float(fields[1])
                if (threshold := watch.see(int(day), price, rate)) is not None:
                    close = watch.previous_close
                    out.append((key[0], int(day), fields[0], fetched_at, price, close, threshold, "UP" if price > close else "DOWN"))
        state.update(judge.state() + watch.state())
        yield pd.DataFrame(out, columns=["slot", "day", "name", "fetched_at", "price", "previous_close", "threshold", "direction"])
    return alerts


def clean_stream(records: DataFrame) -> DataFrame:
    """Stateful verdicts of a stream of ``(slot, fetched_at, arrived_at, line)`` records."""
    return (records.select("slot", "fetched_at", "arrived_at", "line")
            .groupBy("slot")
            .applyInPandasWithState(judge_records, OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def alert_stream(records: DataFrame, rate: float = 0.5) -> DataFrame:
    """The first record of each slot and UTC day whose distance from the previous close reaches the slot's threshold."""
    day = F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int")
    alerts = (records.select("slot", "fetched_at", "arrived_at", "line", day.alias("day")).groupBy("slot")
              .applyInPandasWithState(watch_moves(rate), ALERT_SCHEMA, WATCH_SCHEMA, "append", GroupStateTimeout.NoTimeout))
    return alerts.select("slot", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("trade_date"), "name", "fetched_at",
                         "price", "previous_close", "threshold", "direction")


def _read_records(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    source = table_path(data_dir, "quote_lines")
    schema = spark.read.parquet(source).select("slot", "fetched_at", "arrived_at", "line").schema
    return read_stream(spark, source, schema, max_files_per_trigger)


def stream_move_alerts(spark: SparkSession, data_dir: str, store: str | None = None, checkpoint: str | None = None,
                       rate: float = 0.5, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch stored quote records as a stream and return all alerts raised so far.

    With the same ``store`` and ``checkpoint``, a later run goes on where the last one stopped.
    """
    work = None if store and checkpoint else scratch_dir(spark, "move-alerts")
    store = store or f"{work}/alerts"
    alerts = alert_stream(_read_records(spark, data_dir, max_files_per_trigger), rate)
    run_to_parquet(alerts, store, checkpoint or f"{work}/checkpoint")
    return spark.read.schema(alerts.schema).parquet(store)


def stream_quote_cleaning(spark: SparkSession, data_dir: str, store: str | None = None, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge every stored quote record as a stream and return the verdicts."""
    work = None if store and checkpoint else scratch_dir(spark, "quote-cleaning")
    store = store or f"{work}/verdicts"
    checkpoint = checkpoint or f"{work}/checkpoint"
    # Partitioned by verdict: kept records append under status=kept, and each
    # reject lands under its reason.
    run_to_parquet(clean_stream(_read_records(spark, data_dir, max_files_per_trigger)), store, checkpoint,
                   partition_by=["status"])
    return spark.read.parquet(store).select("slot", "fetched_at", "fields", "status")


def ingest_pages(spark: SparkSession, source: str, store: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Append the board records of newly arrived quote pages, partitioned by slot."""
    schema = spark.read.parquet(source).schema
    pages = read_stream(spark, source, schema, max_files_per_trigger)
    records = assemble(pages.where(F.col("feed") == QUOTE_FEED)).select(
        "page_id", "slot", "fetched_at", "fields", "status")
    run_to_parquet(records, store, checkpoint, partition_by=["slot"])


def stream_quote_ingest(spark: SparkSession, data_dir: str, store: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream stored quote pages into quote records and return all records written."""
    work = None if store and checkpoint else scratch_dir(spark, "quote-ingest")
    store = store or f"{work}/records"
    checkpoint = checkpoint or f"{work}/checkpoint"
    ingest_pages(spark, table_path(data_dir, "fetched_pages"), store, checkpoint)
    return spark.read.parquet(store).select("page_id", F.col("slot").cast("int"), "fetched_at", "fields", "status")
