"""Queries without an SQL statement, checked against plain sequential Python on the odd tables."""

from __future__ import annotations

import datetime
import html
import re
from collections import defaultdict
from html.parser import HTMLParser

import duckdb
import pytest

from newsbeat.functions.quotes import SIX_FIELD_BONDS
from newsbeat.plans import news, quotes
from newsbeat.streaming import quote_stream

TIME = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]|(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])")


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _width(name):
    return 6 if ("ML" in name or "BC" in name or name in SIX_FIELD_BONDS) else 5


def _judge(seq):
    """Sequential cleaning verdicts of one series: ``seq`` holds (key, fields, comparable)."""
    out, prev, first, warm, last_price = {}, None, None, 0, None
    for key, f, c in seq:
        first = f[0] if first is None else first
        repeat, prev = prev is not None and c == prev, c
        price = f[1] if len(f) > 1 else None
        if repeat:
            out[key] = "repeat"
        elif len(f) != _width(f[0]):
            out[key] = "width"
        elif warm < 2:
            warm, last_price, out[key] = warm + 1, price, "kept"
        elif not (f[-1] == "close" or TIME.search(f[-1])):
            out[key] = "time"
        elif f[0] != first:
            out[key] = "name"
        elif price == last_price:
            out[key] = "unchanged"
        else:
            last_price, out[key] = price, "kept"
    return out


def test_collector_matches_sequential_rules(spark, odd):
    recs = quotes.assemble(quotes.inputs.fetched_pages(spark, odd, "quote")).collect()
    series, want = defaultdict(list), {}
    for r in recs:
        key = (r["page_id"], r["slot"])
        if r["status"] == "width":
            want[key] = "width"
        else:
            series[(r["url"], r["slot"])].append(((r["fetched_at"], r["page_id"]), key, list(r["fields"])))
    for rows in series.values():
        want.update(_judge([(key, f, tuple(f)) for _, key, f in sorted(rows)]))
    got = {(r["page_id"], r["slot"]): r["status"] for r in quotes.collect_quotes(spark, odd).collect()}
    assert got == want


def test_stream_cleaning_matches_sequential_rules(spark, odd):
    by_slot, want = defaultdict(list), {}
    for r in spark.read.parquet(f"{odd}/quote_lines.parquet").collect():
        by_slot[r["slot"]].append(r)
    for slot, rows in by_slot.items():
        newest, seq = None, []
        for r in sorted(rows, key=lambda r: (r["arrived_at"], r["fetched_at"])):
            if newest is not None and r["fetched_at"] < newest:
                want[(slot, r["fetched_at"])] = "late"
                continue
            newest = r["fetched_at"]
            text = r["line"][1:] if r["line"].startswith("﻿") else r["line"]
            body = text[:-1] if text.endswith(",") else text
            seq.append(((slot, r["fetched_at"]), body.split(","), text))
        want.update(_judge(seq))
    got = {(r["slot"], r["fetched_at"]): r["status"] for r in quote_stream.stream_quote_cleaning(spark, odd).collect()}
    assert got == want and "late" in want.values()


class _Items(HTMLParser):
    """Independent extraction of list items with their first matching elements."""

    def __init__(self, item_class, fields):
        super().__init__(convert_charrefs=True)
        self.item_class, self.fields = item_class, fields
        self.items, self.cur, self.capture, self.depth, self.in_script = [], None, None, 0, False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "script":
            self.in_script = True
        elif self.in_script:
            return
        elif tag == "li" and a.get("class") == self.item_class:
            self.cur = {k: None for k in self.fields}
            self.items.append(self.cur)
        elif self.cur is not None:
            for key, (t, cls) in self.fields.items():
                if tag == t and (cls is None or a.get("class") == cls) and self.cur[key] is None and not self.capture:
                    self.capture, self.depth, self.cur[key] = key, 0, ""
                    return
            if self.capture and tag == self.fields[self.capture][0]:
                self.depth += 1

    def handle_endtag(self, tag):
        if tag == "script":
            self.in_script = False
        elif self.capture and tag == self.fields[self.capture][0]:
            if self.depth == 0:
                self.capture = None
            else:
                self.depth -= 1
        if tag in ("ol", "ul"):
            self.cur = None

    def handle_data(self, data):
        if self.capture and not self.in_script:
            self.cur[self.capture] += data


def test_page_extraction_matches_html_parser(spark, odd):
    pages = duckdb.connect().execute(f"select page_id, feed, html from '{odd}/fetched_pages.parquet'").fetchall()
    want_s, want_a = {}, {}
    for pid, feed, body in pages:
        if feed == "search":
            p = _Items("g", {"title": ("h3", None), "byline": ("span", "f"), "summary": ("div", "st")})
            p.feed(body)
            want_s.update({(pid, i + 1): (it["title"], it["byline"], it["summary"]) for i, it in enumerate(p.items)})
        elif feed == "archive":
            p = _Items("result", {"title": ("h3", None), "summary": ("div", "field typography"),
                                  "date_text": ("p", "value")})
            p.feed(body)
            want_a.update({(pid, i + 1): (it["title"].strip() if it["title"] is not None else None,
                                          it["summary"].lstrip() if it["summary"] is not None else None,
                                          it["date_text"]) for i, it in enumerate(p.items)})
    got_s = {(r["page_id"], r["pos"]): (r["title"], r["byline"], r["summary"])
             for r in news.extract_search_news(spark, odd).collect()}
    got_a = {(r["page_id"], r["pos"]): (r["title"], r["summary"], r["date_text"])
             for r in news.extract_archive_news(spark, odd).collect()}
    assert got_s == want_s and got_a == want_a


def test_dates_match_python_reading(spark, odd):
    rows = news.extract_search_news(spark, odd).select("page_id", "pos", "byline", "fetched_at").collect()

    def relative(byline, fetched):
        m = re.search(r"\d+", byline or "")
        if not m:
            return None
        n, seg = int(m.group()), byline.title()[-9:-4]
        step = (datetime.timedelta(minutes=n) if seg == "nutes" else datetime.timedelta(hours=n)
                if seg == "Hours" else datetime.timedelta(days=n + 1))
        return (fetched - step).date()

    def absolute(byline):
        if byline is None or not re.search(r"\d{4}$", byline):
            return None
        try:
            return datetime.datetime.strptime(byline.rsplit("-", 1)[-1].strip(), "%b %d, %Y").date()
        except ValueError:
            return None

    def ends4(b):
        return b is not None and re.search(r"\d{4}$", b)
    want_rel = {(r[0], r[1]): relative(r[2], r[3]) for r in rows if not ends4(r[2])}
    got_rel = {(r[0], r[1]): r[2] for r in news.resolve_relative_dates(spark, odd).collect()}
    assert got_rel == want_rel
    want_abs = {(r[0], r[1]): absolute(r[2]) for r in rows}
    got_abs = {(r[0], r[1]): r[3] for r in news.parse_absolute_dates(spark, odd).collect() if r[2] == "search"}
    assert got_abs == want_abs


def test_board_records_match_plain_scan(spark, odd):
    pages = duckdb.connect().execute(f"select page_id, html from '{odd}/fetched_pages.parquet' where feed='quote'").fetchall()
    want = {}
    for pid, body in pages:
        pos, i = 0, 0
        while (i := body.find("<tr", i)) >= 0:
            j = body.find(">", i)
            if body[i:j + 1] in ('<tr class="row1">', '<tr class="row2">'):
                pos += 1
                ends = [k for k in (body.find("</tr>", j), body.find("<tr ", j), body.find("<tr>", j),
                                    body.find("</table>", j)) if k >= 0]
                text = html.unescape(re.sub(r"<[^>]*>", "", body[j + 1:min(ends)]))
                toks = [t for t in re.split(r"[\n,]", text) if t != ""]
                width = _width(toks[0]) if toks else None
                if (len(toks) > 2 and toks[2] == "0.00%" and width == 5
                        and re.match(r"[一-龥A-Za-z]", toks[0])):
                    toks = toks[:2] + ["0"] + toks[2:]
                want[(pid, pos)] = (toks, "kept" if width is not None and len(toks) == width else "width")
            i = j
    got = {(r["page_id"], r["slot"]): (list(r["fields"]), r["status"]) for r in quotes.assemble_quotes(spark, odd).collect()}
    assert got == want
