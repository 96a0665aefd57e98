"""The element parser on unclosed, nested and oddly written markup."""

from __future__ import annotations

import pytest

from newsbeat.functions.html import ItemParser
from newsbeat.operators.pages import (ARCHIVE_ENTRY, ARCHIVE_FIELDS, LISTS, PAGING_CELL, PAGING_FIELDS, SEARCH_FIELDS,
                                      SEARCH_RESULT, extract_search_news)


def items(html, item=SEARCH_RESULT, fields=SEARCH_FIELDS, lists=LISTS):
    parser = ItemParser(item, lists, fields)
    parser.feed(html)
    parser.close()
    return [tuple(None if t is None else "".join(t) for t in record.values()) for record in parser.records]


CASES = {
    "an advert after a closed result is not part of it":
        ("<ol><li class=g><h3>A</h3></li><li class=ad><span class=f>Ad</span><div class=st>buy</div></li><li class=g><h3>B</h3></li></ol>",
         [("A", None, None), ("B", None, None)]),
    "an unclosed result ends with its list":
        ("<ul><li class=g><h3>A</h3></ul><div class=st>footer</div>", [("A", None, None)]),
    "an unclosed result ends at the next one":
        ("<ol><li class=g><h3>A</h3><li class='x g'><div class=st>B</div></ol>", [("A", None, None), (None, None, "B")]),
    "a list in a result does not end it":
        ("<ol><li class=g><h3>A</h3><ul><li>one</li><li>two</ul><div class=st>B</div></li></ol>", [("A", None, "B")]),
    "a summary goes on after elements inside it":
        ("<li class=g><div class=st>a <div>b</div> c<ul><li>d</li></ul> e</div> f</li>", [(None, None, "a b c" + "d e")]),
    "entities of all kinds are decoded once":
        ("<li class=g><h3>&#233;&#8212;&copy;&pound;&#x27;&amp;lt; R&D</h3></li>", [("é—©£'&lt; R&D", None, None)]),
    "the first match counts, and text is not trimmed":
        ("<li class=g><h3> A <b>b</b>\n</h3><h3>C</h3><span class='f g'></span><span class=f>x</span></li>", [(" A b\n", "", None)]),
    "markup in scripts is not read":
        ("<script>'<li class=g>x</li>'</script><li class=g><h3>A<script>if (a</b) '</h3>'</script>B</h3></li>", [("AB", None, None)]),
    "an unclosed element ends with the one around it":
        ("<li class=g><div><span class=f>by</div><div class=st>text</li><p>after</p>", [(None, "by", "text")]),
    "end tags without a start are passed over":
        ("<div><ol><li class=g></div></span><h3>A</h3></b></li></ol></div>", [("A", None, None)]),
    "the end of a list without a start ends its results":
        ("<li class=g><h3>A</h3></ol><div class=st>footer</div>", [("A", None, None)]),
    "nothing": ("", []),
}


@pytest.mark.parametrize("name", CASES)
def test_search_results(name):
    html, expected = CASES[name]
    assert items(html) == expected


def test_archive_entries():
    html = ("<ul><li class=result><h3>A</h3><div class='typography wide field'>a<p class=value>May 1, 2014<p>more</div></li>"
            "<li class=result><div class=field>no</div><p class=value>May 2, 2014</ul><p class=value>footer</p>")
    assert items(html, ARCHIVE_ENTRY, ARCHIVE_FIELDS) == [("A", "aMay 1, 2014more", "May 1, 2014"), (None, None, "May 2, 2014")]


def test_paging_cells():
    html = "<table><tr><td class=b><a name=x></a><a href='/a?b=1&amp;c=&#233;'>back</a><td class=b>none<tr><td class='b n'><a href=/d>on</a></table>"
    assert items(html, PAGING_CELL, PAGING_FIELDS, ("tr", "table")) == [("/a?b=1&c=é",), (None,), ("/d",)]


def test_null_and_long_pages(spark):
    long_page = "<ol>" + "<li class=g><h3>A</h3><div class=st>" * 2000 + "<b>" * 2000
    pages = spark.createDataFrame([(1, "S", None, None), (2, "S", None, long_page)],
                                  "page_id bigint, symbol string, fetched_at timestamp, html string")
    assert [r["page_id"] for r in extract_search_news(pages).collect()] == [2] * 2000
