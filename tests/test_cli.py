"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from newsbeat.__main__ import jobs, main


def test_lists_jobs():
    names = set(jobs())
    assert {"forecast_next_day", "term_selection", "clean_quote_series", "stream_daily_news"} <= names
    assert not any(name.startswith("_") for name in names)


def test_writes_result(spark, data_root, tmp_path):
    out = str(tmp_path / "labels")
    main(["label_moves", f"{data_root}/sf0.001", "--out", out])
    df = spark.read.parquet(out)
    assert df.columns == ["symbol", "trade_date", "rise_or_down", "label"] and df.count() > 0
