"""Writers and readers round-trip every row exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsbeat.operators.corpus import build_daily_corpus
from newsbeat.plans import counts, sentiment, terms
from newsbeat.sinks.files import write_named_files
from newsbeat.sources import lines
from newsbeat.sources.files import read_daily_news, read_quote_files
from tests.conftest import rows_of


def _read_lines(spark, path, kind_col=None):
    df = spark.read.text(path)
    shard = F.concat_ws("/", F.col("symbol"), F.col(kind_col) if kind_col else F.lit("ngram"), F.lit("part"))
    return df.select("symbol", shard.alias("shard"), F.lit(0).cast("bigint").alias("line_no"),
                     F.col("value").alias("line"))


def test_ngram_count_lines_round_trip(spark, data_root, tmp_path):
    out = str(tmp_path / "counts")
    written = terms.count_ngrams(spark, f"{data_root}/sf0.001", out_dir=out)
    back, rejects = lines.parse_term_counts(_read_lines(spark, out, "kind"))
    assert rejects.count() == 0
    got = rows_of(back.select("symbol", "news_date", "term", "n"))
    assert got == rows_of(written.select("symbol", "news_date", "term", "n"))


def test_pvalue_lines_round_trip(spark, data_root, tmp_path):
    out = str(tmp_path / "pvalues")
    written = terms.term_selection(spark, f"{data_root}/sf0.001", out_dir=out)
    raw = spark.read.text(out).select("symbol", F.col("value").alias("line"))
    back, rejects = lines.parse_pvalues(raw)
    assert rejects.count() == 0
    assert rows_of(back) == rows_of(written.select("symbol", "term", "p_value"))


def test_sentiment_sums_lines(spark, data_root, tmp_path):
    out = str(tmp_path / "sums")
    sums = sentiment.sentiment_sums(spark, f"{data_root}/sf0.01", out_dir=out)
    back = spark.read.text(out).select(
        "symbol", F.split("value", "\t").alias("f"))
    got = sorted((r["symbol"], r["f"][0], float(r["f"][1]), float(r["f"][2])) for r in back.collect())
    want = sorted((r["symbol"], r["news_date"].strftime("%Y%m%d"), r["positive"], r["negative"])
                  for r in sums.collect())
    assert got == want
    # Replaces the previous output rather than appending to it.
    sentiment.sentiment_sums(spark, f"{data_root}/sf0.01", out_dir=out)
    assert spark.read.text(out).count() == len(want)


def test_merged_shard_lines_read_back_by_term_scan(spark, data_root, tmp_path):
    out = str(tmp_path / "merged")
    merged = counts.merge_count_shards(spark, f"{data_root}/sf0.001", out_dir=out)
    back, _ = lines.parse_term_counts(_read_lines(spark, out))
    tuple_keys = merged.where(F.col("key").rlike(r"^\(\d{8},.*\)$"))
    assert back.count() == tuple_keys.where(
        F.try_to_date(F.regexp_extract("key", r"^\((\d{8}),", 1), "yyyyMMdd").isNotNull()).count()


def test_daily_news_files_round_trip(spark, data_root, tmp_path):
    corpus = build_daily_corpus(spark.read.parquet(f"{data_root}/odd/news_items.parquet"))
    root = str(tmp_path / "daily")
    write_named_files(corpus.withColumn("relpath", F.concat_ws(
        "/", "symbol", F.concat(F.date_format("news_date", "yyyyMMdd"), F.lit(".txt")))), root, "relpath", "text")
    assert rows_of(read_daily_news(spark, root)) == rows_of(corpus.drop("n_articles"))


def test_quote_files_round_trip(spark, data_root, tmp_path):
    quotes = spark.read.parquet(f"{data_root}/odd/quote_lines.parquet")
    root = str(tmp_path / "quotes")
    write_named_files(quotes.select(F.concat(F.col("slot").cast("string"), F.lit(".csv")).alias("relpath"),
                                    F.concat("line", F.lit("\n")).alias("content"), "fetched_at"),
                      root, "relpath", "content", order=["fetched_at"])
    from pyspark.sql import Window
    from newsbeat.functions.quotes import record_fields
    want = quotes.select("slot", F.row_number().over(Window.partitionBy("slot").orderBy("fetched_at"))
                         .cast("bigint").alias("line_no"), record_fields(F.col("line")).alias("fields"))
    assert rows_of(read_quote_files(spark, root)) == rows_of(want)


def test_sorted_lines_follow_part_file_order(spark, data_root, tmp_path):
    import glob
    import os

    out = str(tmp_path / "sorted")
    counts.merge_count_shards(spark, f"{data_root}/sf0.01", out_dir=out)
    folders = glob.glob(os.path.join(out, "symbol=*"))
    assert folders
    for folder in folders:
        keys = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
            with open(part, encoding="utf-8") as fh:
                keys += [line.rstrip("\n").rsplit(",", 1)[0][1:] for line in fh if line.strip()]
        assert [k.encode() for k in keys] == sorted(k.encode() for k in keys)


def test_daily_news_store_round_trip(spark, data_root, tmp_path):
    from newsbeat.plans import news

    out = str(tmp_path / "store")
    search = news.ingest_search_news(spark, f"{data_root}/odd", out_dir=out)
    archive = news.ingest_archive_news(spark, f"{data_root}/odd", out_dir=out)
    back = spark.read.parquet(out).select("page_id", "pos", "symbol", "news_date", "title", "summary")
    # Appends keep both feeds and every repeat.
    assert rows_of(back) == rows_of(search.unionByName(archive))


def test_quote_series_store_round_trip(spark, data_root, tmp_path):
    from newsbeat.plans import quotes as quote_jobs

    out = str(tmp_path / "quotes")
    verdicts = quote_jobs.clean_quote_series(spark, f"{data_root}/odd", out_dir=out)
    kept = verdicts.where("status = 'kept'")
    lines = spark.read.text(f"{out}/series")
    assert sorted((r["slot"], r["value"]) for r in lines.select("slot", "value").collect()) == sorted(
        (r["slot"], ",".join(r["fields"]) + ",") for r in kept.collect())
    rejects = spark.read.parquet(f"{out}/rejects")
    assert sorted((r["slot"], r["fetched_at"], r["reason"]) for r in rejects.collect()) == sorted(
        (r["slot"], r["fetched_at"], r["status"]) for r in verdicts.where("status <> 'kept'").collect())


def test_forecast_and_its_rejects_round_trip(spark, data_root, tmp_path):
    data_dir, out, rejects_out = f"{data_root}/sf0.001", str(tmp_path / "forecast"), str(tmp_path / "rejects")
    written = sentiment.forecast_next_day(spark, data_dir, out_dir=out, rejects_out=rejects_out)
    assert written.count() > 0
    assert rows_of(written) == rows_of(sentiment.forecast_next_day(spark, data_dir))
    rejects = spark.read.parquet(rejects_out)
    expected = counts.term_count_rejects(spark, data_dir).where(F.col("shard").contains("unigram"))
    assert rejects.count() > 0
    assert rows_of(rejects.select("shard", "line_no", "line")) == rows_of(expected.select("shard", "line_no", "line"))
