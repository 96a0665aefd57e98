"""Quote-series cleaning rules, the board-page collector and the previous-row helper."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from newsbeat.operators.series import previous_in_series, series_scan
from newsbeat.plans import quotes
from tests.conftest import ts

# One made-up series in arrival order and the expected verdicts.
SERIES = [("Alpha,100,1,1.00%,09:00,", "kept"), ("Alpha,100,1,1.00%,09:00,", "repeat"),
          ("Alpha,100,1,1.00%,09:05,", "kept"), ("Alpha,100,1,1.00%,09:10,", "unchanged"),
          ("Alpha,101,2,2.00%,n/a,", "time"), ("Beta,55,1,1.85%,09:20,", "name"),
          ("Alpha,101,2,2.00%,9/24,", "kept"), ("Alpha,100,1,1.00%,close,", "kept"),
          ("Alpha,100,0.00%,close,", "width")]


def series_rows():
    rows = []
    for i, (line, _) in enumerate(SERIES):
        t = ts(f"2014-09-{1 + i // 3:02d} 09:{(i % 3) * 20:02d}:00")
        rows.append((7, t, t, ("﻿" + line) if i == 0 else line))
    return rows


def test_clean_series_verdicts(spark, make_tables):
    folder = make_tables(quote_lines=series_rows())
    got = [r["status"] for r in sorted(quotes.clean_quote_series(spark, folder).collect(),
                                       key=lambda r: r["fetched_at"])]
    assert got == [s for _, s in SERIES]


def test_single_rules(spark, make_tables):
    folder = make_tables(quote_lines=series_rows())
    valid = [r["valid"] for r in sorted(quotes.validate_quote_time(spark, folder).collect(), key=lambda r: r[1])]
    assert valid == [True, True, True, True, False, True, True, True, True]
    ident = sorted(quotes.check_series_identity(spark, folder).collect(), key=lambda r: r["fetched_at"])
    assert [r["mismatch"] for r in ident].count(True) == 1 and ident[0]["first_name"] == "Alpha"
    kept = quotes.drop_repeated_quotes(spark, folder).collect()
    assert len(kept) == len(SERIES) - 1
    assert any(r["line"].startswith("﻿") for r in kept)
    dropped = [r["dropped"] for r in sorted(quotes.drop_unchanged_prices(spark, folder).collect(),
                                            key=lambda r: r["fetched_at"])]
    # Records 1 and 2 are the warm-up; 3, 4 and 9 repeat the last kept price.
    assert dropped == [False, False, True, True, False, False, False, False, True]
    script = {r["name"]: r["script"] for r in quotes.flag_leading_script(spark, folder).collect()}
    assert script == {"Alpha": "latin", "Beta": "latin"}


def test_time_forms(spark):
    from newsbeat.functions.quotes import valid_quote_time
    cases = {"x09:30y": True, "13/45": True, "9:30": False, "24:00": False, "Close": False,
             "n/a": False, "close": True, "23:59": True, "12/31": True, "0/5": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", valid_quote_time(F.col("t")).alias("v")).collect()}
    assert got == cases


# Made-up quote board page: one ordinary row, one needing the change repair, a
# six-field bond row, a row with an extra attribute (ignored) and a short row.
BOARD = """<html><head><script>var t = "<p>x</p>"; render("</p>");</script></head><body>
<table class="board"><tr class="head"><th>Name</th></tr><tr class="row1">
<td>Alpha</td>
<td>100</td>
<td>1</td>
<td>1.00%</td>
<td>09:00</td>
</tr><tr class="row2">
<td>股指 Sep</td>
<td>200</td>
<td>0.00%</td>
<td>09:00</td>
</tr><tr class="row1">
<td>ML Bond 10Y</td>
<td>99.5</td>
<td>0.10</td>
<td>0.10%</td>
<td>2.5</td>
<td>09:00</td>
</tr><tr class="row1" id="x1"><td>ignored</td></tr><tr class="row2">
<td>Q &amp; A</td>
<td>5</td>
</tr></table></body></html>"""


def test_board_page_to_records(spark, make_tables):
    pages = [(1, "quote", None, "https://quotes.example/board?page=1", ts("2014-09-01 09:00:00"), BOARD),
             (2, "quote", None, "https://quotes.example/board?page=1", ts("2014-09-01 09:20:00"), BOARD),
             (3, "quote", None, "https://quotes.example/board?page=2", ts("2014-09-01 09:20:00"), "<html></html>")]
    folder = make_tables(fetched_pages=pages)
    rows = {r["pos"]: r["text"] for r in quotes.extract_quote_rows(spark, folder).where("page_id = 1").collect()}
    assert len(rows) == 4 and rows[1] == "\nAlpha\n100\n1\n1.00%\n09:00\n"
    tokens = {r["pos"]: list(r["tokens"]) for r in quotes.repair_missing_change(spark, folder).where("page_id = 1").collect()}
    assert tokens[2] == ["股指 Sep", "200", "0", "0.00%", "09:00"]
    assert tokens[4] == ["Q & A", "5"]
    widths = {r["pos"]: r["width"] for r in quotes.classify_quote_width(spark, folder).where("page_id = 1").collect()}
    assert widths == {1: 5, 2: 5, 3: 6, 4: 5}
    status = {(r["page_id"], r["slot"]): r["status"] for r in quotes.assemble_quotes(spark, folder).collect()}
    assert status[(1, 1)] == "kept" and status[(1, 4)] == "width" and status[(1, 3)] == "kept"
    collected = {(r["page_id"], r["slot"]): r["status"] for r in quotes.collect_quotes(spark, folder).collect()}
    # The second snapshot repeats the first field for field.
    assert collected[(2, 1)] == "repeat" and collected[(1, 1)] == "kept" and collected[(2, 4)] == "width"


def test_series_scan_equals_whole_series_windows(spark):
    rng = random.Random(3)
    rows = []
    for s in range(4):
        t = 0
        for _ in range(rng.randint(1, 60)):
            t += rng.randint(1, 20000)
            rows.append((s, t, rng.choice("abc"), rng.random() < 0.6))
    df = spark.createDataFrame(rows, "s int, t long, v string, e boolean")
    got = series_scan(df, ["s"], ["t"], F.floor(F.col("t") / 86400), ["v"], eligible=F.col("e"),
                      count_col="n_before", first_values=True)
    w = Window.partitionBy("s").orderBy("t")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    masked = F.when(F.col("e"), F.col("v"))
    want = df.select("s", "t", "v", "e",
                     F.last(masked, ignorenulls=True).over(before).alias("prev_v"),
                     F.first(masked, ignorenulls=True).over(
                         w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first_v"),
                     F.count(masked).over(before).alias("n_before"))
    cols = ["s", "t", "v", "e", "prev_v", "first_v", "n_before"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    lagged = previous_in_series(df, ["s"], ["t"], F.floor(F.col("t") / 86400), ["v"])
    plain = df.withColumn("prev_v", F.lag("v").over(w))
    assert sorted(map(tuple, lagged.collect())) == sorted(map(tuple, plain.collect()))
