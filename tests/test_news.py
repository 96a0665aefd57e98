"""Search and archive page extraction, stop rows, date parsing and ingest."""

from __future__ import annotations

from pyspark.sql import functions as F

from newsbeat.plans import news
from tests.conftest import d, ts

# Made-up search page: the second result's CJK headline stops the page; the
# third result is cut off; the fourth result is unclosed.
SEARCH = """<html><head><script>var t = "<li class=\\"g\\">x</li>";</script></head><body><ol id="rso">
<li class="g"><h3 class="r"><a href="/u1">Shares rally &amp; gain</a></h3><div class="s"><span class="f">Wire - 3 hours ago</span><div class="st">A broad café gain</div></div></li>
<li class="g"><h3> é股市 update</h3><span class="f">Wire - 4 hours ago</span><div class="st">Stop row</div></li>
<li class="g"><h3>Late loss</h3><span class="f">Wire - Sep 4, 2014</span><div class="st">Cut off</div></li>
<li class="g"><h3>No close</h3><span class="f">Channel 90 - 5 minutes ago</span>
</ol><table id="nav"><tr><td class="b"><a href="/search?q=X&amp;start=0">Previous</a></td><td class="b"><a href="/search?q=X&amp;start=20">Next</a></td></tr></table></body></html>"""

ARCHIVE = """<html><body><ul class="results">
<li class="result"><h3> Flat day </h3><div class="field typography"> Little moved</div><p class="value">September 23, 2014</p></li>
<li class="result"><h3>Bad date</h3><div class="field typography">x</div><p class="value">September 31, 2014</p></li>
<li class="result"><p class="value">September 23, 2014</p></li>
<li class="result"><h3>After stop</h3><p class="value">September 24, 2014</p></li>
</ul></body></html>"""

FETCHED = ts("2014-09-24 01:00:00")


def pages():
    return [(1, "search", "IDX", "https://search.example/search?q=X&start=10", FETCHED, SEARCH),
            (2, "search", "IDX", "https://search.example/search?q=X&start=10", FETCHED, SEARCH),
            (3, "archive", "IDX", "https://archive.example/search?q=X&page=2", FETCHED, ARCHIVE),
            (4, "search", "IDX", "https://search.example/search?q=Y", FETCHED, "<ol id=\"rso\"></ol>")]


def test_extract_search(spark, make_tables):
    folder = make_tables(fetched_pages=pages())
    rows = {(r["page_id"], r["pos"]): r for r in news.extract_search_news(spark, folder).collect()}
    assert len(rows) == 8
    first = rows[(1, 1)]
    assert (first["title"], first["byline"], first["summary"]) == ("Shares rally & gain", "Wire - 3 hours ago",
                                                                   "A broad café gain")
    assert rows[(1, 4)]["title"] == "No close" and rows[(1, 4)]["summary"] is None
    links = {r["page_id"]: r["next_url"] for r in news.extract_next_links(spark, folder).collect()}
    assert links == {1: "https://search.example/search?q=X&start=20", 2: "https://search.example/search?q=X&start=20"}


def test_extract_accepts_other_markup(spark):
    from newsbeat.operators.pages import extract_next_links, extract_search_news

    html = ("<ol><li id='r1' class='x g'><h3 class=\"r\">Rates &mdash; up</h3><ul><li>inner</li></ul>"
            "<span title='t' class='f y'>Wire - Sep 4, 2014</span><div class=\"st\" id=\"s\">Summary</div></li></ol>"
            "<td class='b left'><a href='/p'>back</a></td><td width='1' class=\"b\"><a class='n' href='/n?a=1&amp;b=2'>next</a></td>")
    pages = spark.createDataFrame([(1, "IDX", "https://s.example/q", ts("2014-09-05 00:00:00"), html)],
                                  "page_id bigint, symbol string, url string, fetched_at timestamp, html string")
    row = extract_search_news(pages).first()
    assert (row.title, row.byline, row.summary) == ("Rates — up", "Wire - Sep 4, 2014", "Summary")
    assert extract_next_links(pages).first().next_url == "https://s.example/n?a=1&b=2"


def test_far_relative_dates_in_any_time_zone(spark):
    from newsbeat.operators.news import relative_date

    df = spark.sql("SELECT timestamp_seconds(1411516800) AS f, explode(array('Wire 20140924 - 5 minutes ago', "
                   "'Wire - 0 days ago', 'Wire 99999999999999 - 5 minutes ago')) AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = [r[0] for r in df.select(relative_date(F.col("b"), F.col("f"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [d("1976-06-08"), d("2014-09-23"), None]


def test_extract_archive_and_stop_rows(spark, make_tables):
    folder = make_tables(fetched_pages=pages())
    rows = {r["pos"]: r for r in news.extract_archive_news(spark, folder).collect()}
    assert rows[1]["title"] == "Flat day" and rows[1]["summary"] == "Little moved"
    assert rows[3]["title"] is None
    kept = {(r["page_id"], r["pos"]) for r in news.take_until_stop_row(spark, folder).collect()}
    assert kept == {(1, 1), (2, 1), (3, 1), (3, 2)}
    no_cjk = {(r["page_id"], r["pos"]) for r in news.drop_cjk_headlines(spark, folder).collect()}
    assert (1, 3) in no_cjk and (1, 2) not in no_cjk


def test_dates(spark, make_tables):
    folder = make_tables(fetched_pages=pages())
    absolute = {(r["page_id"], r["pos"]): r["news_date"] for r in news.parse_absolute_dates(spark, folder).collect()}
    assert absolute[(1, 3)] == d("2014-09-04") and absolute[(3, 1)] == d("2014-09-23")
    assert absolute[(3, 2)] is None and absolute[(1, 1)] is None
    relative = {(r["page_id"], r["pos"]): r["news_date"] for r in news.resolve_relative_dates(spark, folder).collect()}
    assert relative[(1, 1)] == d("2014-09-23") and relative[(1, 2)] == d("2014-09-23")
    assert relative[(1, 4)] == d("2014-09-23")


def test_relative_arithmetic(spark):
    from pyspark.sql import functions as F

    from newsbeat.operators.news import relative_date
    cases = {"Wire - 30 minutes ago": "2014-09-24", "Wire - 3 hours ago": "2014-09-23",
             "Wire - 1 hour ago": "2014-09-22", "Wire - 2 days ago": "2014-09-21",
             "Channel 90 - 5 minutes ago": "2014-09-23", "junk": None,
             # Title-casing starts a word after a digit: "3Hours" and "2Minutes" keep their units.
             "Wire - 3hours ago": "2014-09-23", "Wire - 2minutes ago": "2014-09-24",
             "Wire 7 - xhours ago": "2014-09-16",
             "Wire - 30 MINUTES AGO": "2014-09-24"}
    df = spark.createDataFrame([(k, FETCHED) for k in cases], "b string, f timestamp")
    got = {r["b"]: (str(r["x"]) if r["x"] else None)
           for r in df.select("b", relative_date(F.col("b"), F.col("f")).alias("x")).collect()}
    assert got == cases


def test_ingest(spark, make_tables):
    folder = make_tables(fetched_pages=pages())
    search = {(r["page_id"], r["pos"]): r for r in news.ingest_search_news(spark, folder).collect()}
    assert set(search) == {(1, 1), (2, 1)}
    assert search[(1, 1)]["summary"] == "A broad caf gain" and search[(1, 1)]["news_date"] == d("2014-09-23")
    archive = [(r["pos"], r["news_date"]) for r in news.ingest_archive_news(spark, folder).collect()]
    assert archive == [(1, d("2014-09-23"))]
    assert news.union_sources(spark, folder).count() == 3


def test_calendar_units_option(spark):
    from pyspark.sql import functions as F

    from newsbeat.operators.news import relative_date_calendar
    cases = {"Wire - 30 minutes ago": "2014-09-24", "Wire - 3 hours ago": "2014-09-23",
             "Wire - 1 hour ago": "2014-09-24", "Wire - 2 days ago": "2014-09-22",
             "Channel 90 - 5 minutes ago": "2014-09-24", "Wire - Sep 4, 2014": None}
    df = spark.createDataFrame([(k, FETCHED) for k in cases], "b string, f timestamp")
    got = {r["b"]: (str(r["x"]) if r["x"] else None)
           for r in df.select("b", relative_date_calendar(F.col("b"), F.col("f")).alias("x")).collect()}
    assert got == cases
