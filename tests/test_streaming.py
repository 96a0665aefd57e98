"""Streaming jobs equal their batch twins across micro-batches and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsbeat.operators import quotes as quote_ops
from newsbeat.operators.corpus import build_daily_corpus
from newsbeat.plans import quotes
from newsbeat.streaming import news_stream, quote_stream
from tests.conftest import rows_of, ts
from tests.test_quotes import BOARD, SERIES, series_rows


def split_to_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one folder each, and return the folders."""
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def copy_into(spark, paths, source):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(source)


def test_daily_news_stream_equals_batch_after_restart(spark, data_root, tmp_path):
    items = spark.read.parquet(f"{data_root}/sf0.001/news_items.parquet")
    parts = split_to_files(items, str(tmp_path / "parts"), 4)
    source, store, ckpt = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    copy_into(spark, parts[:2], source)
    news_stream.bucket_articles(spark, source, store, ckpt, max_files_per_trigger=1)
    # Restart with more input, including old-dated articles, on the same checkpoint.
    copy_into(spark, parts[2:], source)
    news_stream.bucket_articles(spark, source, store, ckpt, max_files_per_trigger=1)
    news_stream.bucket_articles(spark, source, store, ckpt)
    assert rows_of(news_stream.read_daily_news(spark, store)) == rows_of(build_daily_corpus(items))


def test_daily_news_stream_reads_a_table_of_many_files(spark, data_root, tmp_path):
    items = spark.read.parquet(f"{data_root}/sf0.001/news_items.parquet")
    items.repartition(3).write.parquet(str(tmp_path / "data/news_items.parquet"))
    assert rows_of(news_stream.stream_daily_news(spark, str(tmp_path / "data"))) == rows_of(build_daily_corpus(items))


def test_quote_cleaning_stream_equals_batch(spark, tmp_path):
    schema = "slot bigint, fetched_at timestamp, arrived_at timestamp, line string"
    rows = series_rows()
    df = spark.createDataFrame(rows, schema)
    source, store, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    from newsbeat.streaming.common import run_to_parquet
    # Records arrive in three chunks, each chunk after the previous one; the
    # query is restarted from its checkpoint for every chunk.
    for chunk in (rows[:2], rows[2:6], rows[6:]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(source)
        stream = quote_stream.clean_stream(spark.readStream.schema(df.schema).parquet(source))
        run_to_parquet(stream, store, ckpt)
    got = {r["fetched_at"]: r["status"] for r in spark.read.parquet(store).collect()}
    want = {r["fetched_at"]: r["status"] for r in quote_ops.clean_quote_series(quote_ops.parse_records(df)).collect()}
    assert got == want
    assert sorted(got.values()) == sorted(s for _, s in SERIES)


def test_late_record_is_flagged(spark, tmp_path):
    rows = [(1, ts("2014-09-01 09:00:00"), ts("2014-09-01 09:00:01"), "A,1,1,1%,09:00,"),
            (1, ts("2014-09-01 09:20:00"), ts("2014-09-01 09:20:01"), "A,2,1,1%,09:20,"),
            (1, ts("2014-09-01 09:10:00"), ts("2014-09-01 11:00:00"), "A,3,1,1%,09:10,"),
            (1, ts("2014-09-01 09:40:00"), ts("2014-09-01 11:30:00"), "A,3,1,1%,09:40,")]
    df = spark.createDataFrame(rows, "slot bigint, fetched_at timestamp, arrived_at timestamp, line string")
    source, store, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    df.coalesce(1).write.parquet(source)
    from newsbeat.streaming.common import run_to_parquet
    run_to_parquet(quote_stream.clean_stream(spark.readStream.schema(df.schema).parquet(source)), store, ckpt)
    got = [r["status"] for r in sorted(spark.read.parquet(store).collect(), key=lambda r: r["fetched_at"])]
    assert got == ["kept", "late", "kept", "kept"]


def test_quote_ingest_stream_equals_batch(spark, make_tables, tmp_path):
    pages = [(i, "quote", None, "https://quotes.example/board", ts(f"2014-09-01 09:{i:02d}:00"), BOARD)
             for i in range(6)] + [(9, "search", "IDX", "https://s.example/", ts("2014-09-01 10:00:00"), "<ol></ol>")]
    folder = make_tables(fetched_pages=pages)
    all_pages = spark.read.parquet(f"{folder}/fetched_pages.parquet")
    parts = split_to_files(all_pages, str(tmp_path / "parts"), 3)
    source, store, ckpt = str(tmp_path / "src"), str(tmp_path / "rec"), str(tmp_path / "ckpt")
    for p in parts:
        copy_into(spark, [p], source)
        quote_stream.ingest_pages(spark, source, store, ckpt, max_files_per_trigger=1)
    got = rows_of(spark.read.parquet(store).select("page_id", F.col("slot").cast("int"), "fetched_at", "fields", "status"))
    assert got == rows_of(quotes.assemble_quotes(spark, folder))
