"""Record extraction from stored crawler pages.

Board rows have a flat layout and are cut out by a regular expression inside Spark.
News results, archive entries and paging cells hold nested, often unclosed markup and
go through the element parser of :mod:`newsbeat.functions.html`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.html import Element, page_items
from newsbeat.functions.text import html_text

# Board rows: a <tr> whose only attribute is class="row1" or "row2"; an
# unclosed row ends at the next row or the end of the table.
QUOTE_ROW = r'(?s)<tr class="row[12]">(.*?)(?=</tr>|<tr[\s>]|</table>)'

LISTS = ("ul", "ol")
SEARCH_RESULT = Element("li", ("g",))
SEARCH_FIELDS = {"title": Element("h3"), "byline": Element("span", ("f",)), "summary": Element("div", ("st",))}
ARCHIVE_ENTRY = Element("li", ("result",))
ARCHIVE_FIELDS = {"title": Element("h3"), "summary": Element("div", ("field", "typography")),
                  "date_text": Element("p", ("value",))}
PAGING_CELL = Element("td", ("b",))
PAGING_FIELDS = {"href": Element("a", (), "href")}

WS_EDGES = r"(?U)^\s+|\s+$"
WS_LEAD = r"(?U)^\s+"


def strip(text: Column) -> Column:
    """Remove leading and trailing white space (newlines and Unicode spaces too)."""
    return F.regexp_replace(text, WS_EDGES, "")


def lstrip(text: Column) -> Column:
    return F.regexp_replace(text, WS_LEAD, "")


def _explode_matches(pages: DataFrame, pattern: str, keep: list[str]) -> DataFrame:
    return (pages.select(*keep, F.posexplode(F.regexp_extract_all("html", F.lit(pattern), 1)))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("frag")))


def extract_quote_rows(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Text of each board row: ``(*keep, pos, text)``; newlines kept, nothing trimmed.

    ``keep`` names page columns carried along, so no join back to the pages is
    needed (which also keeps the extraction usable on a stream).
    """
    rows = _explode_matches(pages, QUOTE_ROW, list(keep))
    return rows.select(*keep, "pos", html_text(F.col("frag")).alias("text"))


def _items(pages: DataFrame, item: Element, fields: dict[str, Element]) -> DataFrame:
    keep = ["page_id", "symbol", "fetched_at"]
    return (pages.select(*keep, F.posexplode(page_items(F.col("html"), item, LISTS, fields)))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), "col.*"))


def extract_search_news(pages: DataFrame) -> DataFrame:
    """Title, byline and summary of each search result (null where an element is missing)."""
    return _items(pages, SEARCH_RESULT, SEARCH_FIELDS)


def extract_archive_news(pages: DataFrame) -> DataFrame:
    """Stripped title, left-stripped summary and date text of each archive entry."""
    return (_items(pages, ARCHIVE_ENTRY, ARCHIVE_FIELDS)
            .withColumn("title", strip(F.col("title"))).withColumn("summary", lstrip(F.col("summary"))))


def absolute_url(href: Column, page_url: Column) -> Column:
    """``href`` resolved against the scheme and host of ``page_url``."""
    origin = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    scheme = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    return (F.when(href.isNull(), F.lit(None).cast("string"))
            .when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("/"), F.concat(origin, href))
            .otherwise(F.concat(origin, F.lit("/"), href)))


def extract_next_links(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Absolute next-page URL from the second ``td.b`` cell of each search page that has one."""
    cells = page_items(F.col("html"), PAGING_CELL, ("tr", "table"), PAGING_FIELDS)
    with_cells = pages.select(*{*keep, "url"}, cells.alias("cells")).where(F.size("cells") >= 2)
    return with_cells.select(*keep, absolute_url(F.col("cells")[1].href, F.col("url")).alias("next_url"))
