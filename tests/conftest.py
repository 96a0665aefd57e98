"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest

from newsbeat.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="newsbeat-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="newsbeat-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def normalize(value):
    """Comparable form of a result value: rounded floats, naive UTC datetimes, tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, data_dir: str, tables) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


SCHEMAS = {
    "index_days": "symbol string, trade_date date, rise_or_down double, index_price double",
    "sentiment_words": "term string, weight double",
    "pvalue_lines": "symbol string, line string",
    "count_lines": "symbol string, shard string, line_no bigint, line string",
    "news_items": ("item_id bigint, symbol string, feed string, news_date date, title string, "
                   "summary string, stored_at timestamp"),
    "fetched_pages": "page_id bigint, feed string, symbol string, url string, fetched_at timestamp, html string",
    "quote_lines": "slot bigint, fetched_at timestamp, arrived_at timestamp, line string",
}


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write small hand-made tables as a data folder and return its path."""
    def make(**tables):
        folder = str(tmp_path / "data")
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
                f"{folder}/{name}.parquet")
        return folder
    return make


def d(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)
