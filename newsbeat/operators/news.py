"""News ingest from extracted search and archive rows: stop rows, dates, cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions.text import is_cjk_headline, strip_accented
from newsbeat.operators.pages import strip

SEARCH, ARCHIVE = "search", "archive"
FOUR_DIGITS_END = r"\d{4}\z"

# Any larger number of minutes, hours or days leads to before the year 1.
FARTHEST = 10 ** 11


def search_stop(title: Column) -> Column:
    """A search row stops its page when its headline starts with a CJK ideograph."""
    return F.coalesce(is_cjk_headline(title), F.lit(False))


def archive_stop(title: Column) -> Column:
    """An archive row stops its page when it has no title."""
    return title.isNull()


def take_until_stop_row(rows: DataFrame, stop: Column) -> DataFrame:
    """Rows positioned before their page's first stop row (all rows if none).

    The window is per page, and a page's results are bounded by the page.
    """
    page = Window.partitionBy("page_id")
    first_stop = F.min(F.when(stop, F.col("pos"))).over(page)
    return (rows.withColumn("_stop", first_stop)
            .where(F.col("_stop").isNull() | (F.col("pos") < F.col("_stop")))
            .drop("_stop"))


def stop_rows_union(search: DataFrame, archive: DataFrame) -> DataFrame:
    """Both feeds cut at their stop rows, in one layout with ``byline_or_date``."""
    s = take_until_stop_row(search, search_stop(F.col("title"))).select(
        "page_id", F.lit(SEARCH).alias("feed"), "pos", "title",
        F.col("byline").alias("byline_or_date"), "summary")
    a = take_until_stop_row(archive, archive_stop(F.col("title"))).select(
        "page_id", F.lit(ARCHIVE).alias("feed"), "pos", "title",
        F.col("date_text").alias("byline_or_date"), "summary")
    return s.unionByName(a)


def drop_cjk_headlines(search: DataFrame) -> DataFrame:
    """Search rows without a CJK headline; later rows of the page stay."""
    return search.where(~search_stop(F.col("title")))


def search_absolute_date(byline: Column) -> Column:
    """``Publisher - Sep 4, 2014`` style bylines; null unless the byline ends in four digits."""
    part = strip(F.substring_index(byline, "-", -1))
    return F.when(byline.rlike(FOUR_DIGITS_END), F.try_to_date(part, "MMM d, yyyy"))


def archive_absolute_date(date_text: Column) -> Column:
    """``September 23, 2014`` style archive dates."""
    return F.try_to_date(strip(date_text), "MMMM d, yyyy")


def _utc_date(seconds: Column) -> Column:
    """The UTC day of a moment in seconds since 1970, in any session time zone; null before the year 1."""
    days = F.floor(seconds / F.lit(86400))
    return F.when(days >= F.lit(-719162), F.date_from_unix_date(days.try_cast("int")))


def relative_date(byline: Column, fetched_at: Column) -> Column:
    """Publication day of ``N minutes/hours/days ago`` bylines, counted back from the fetch time.

    N is the first digit run anywhere in the byline. The unit is read from the
    five characters ending four before the end of the title-cased byline:
    ``nutes`` subtracts N minutes, ``Hours`` N hours, anything else N + 1 days
    (so ``1 hour ago`` lands two days back). This legacy arithmetic is the
    default so that dates match those already stored; see
    :func:`relative_date_calendar` for the corrected reading.
    Title-casing starts a word at every cased letter that follows an uncased
    character (a space, a digit, punctuation), so the test is made on the raw
    byline: the segment reads ``hours`` with its first letter starting a word,
    or ``nutes`` with its first letter inside a word.
    """
    n = F.regexp_extract(byline, r"(\d+)", 1).try_cast("bigint")
    size = F.length(byline)
    seg = F.when(size >= 9, F.lower(F.substring(byline, size - 8, 5)))
    before = F.when(size >= 10, F.substring(byline, size - 9, 1)).otherwise(F.lit(""))
    word_start = ~before.rlike(r"[\p{Lu}\p{Ll}\p{Lt}]")
    n = F.when(n < F.lit(FARTHEST), n)
    secs = (F.when((seg == "nutes") & ~word_start, n * 60)
            .when((seg == "hours") & word_start, n * 3600))
    back = F.coalesce(secs, (n + 1) * 86400)
    return _utc_date(F.unix_seconds(fetched_at) - back)


def relative_date_calendar(byline: Column, fetched_at: Column) -> Column:
    """Corrected reading of ``N minutes/hours/days ago``: the number before the unit, exact units.

    ``1 hour ago`` is one hour back and ``2 days ago`` two days; a byline without
    such a phrase gives null.
    """
    pattern = r"(?i)(\d+)\s+(minute|hour|day)s?\s+ago"
    n = F.regexp_extract(byline, pattern, 1).try_cast("bigint")
    unit = F.lower(F.regexp_extract(byline, pattern, 2))
    n = F.when(n < F.lit(FARTHEST), n)
    unit_seconds = F.when(unit == "minute", 60).when(unit == "hour", 3600).when(unit == "day", 86400)
    return _utc_date(F.unix_seconds(fetched_at) - n * unit_seconds)


def parse_absolute_dates(search: DataFrame, archive: DataFrame) -> DataFrame:
    s = search.select("page_id", "pos", F.lit(SEARCH).alias("feed"),
                      search_absolute_date(F.col("byline")).alias("news_date"))
    a = archive.select("page_id", "pos", F.lit(ARCHIVE).alias("feed"),
                       archive_absolute_date(F.col("date_text")).alias("news_date"))
    return s.unionByName(a)


def resolve_relative_dates(search: DataFrame, units: str = "legacy") -> DataFrame:
    """Publication days of relative bylines.

    ``units="legacy"`` keeps the legacy arithmetic (see
    :func:`relative_date`); ``units="calendar"`` reads the phrase correctly.
    """
    resolve = relative_date if units == "legacy" else relative_date_calendar
    return (search.where(F.coalesce(~F.col("byline").rlike(FOUR_DIGITS_END), F.lit(True)))
            .select("page_id", "pos", resolve(F.col("byline"), F.col("fetched_at")).alias("news_date")))


def ingest_search(search: DataFrame) -> DataFrame:
    """Search articles up to the stop row, dated, summaries cleaned; undated rows dropped."""
    kept = take_until_stop_row(search, search_stop(F.col("title")))
    date = F.coalesce(search_absolute_date(F.col("byline")),
                      F.when(~F.col("byline").rlike(FOUR_DIGITS_END),
                             relative_date(F.col("byline"), F.col("fetched_at"))))
    return (kept.select("page_id", "pos", "symbol", date.alias("news_date"), "title",
                        strip_accented(F.col("summary")).alias("summary"))
            .where(F.col("news_date").isNotNull()))


def ingest_archive(archive: DataFrame) -> DataFrame:
    """Archive articles up to the first untitled entry, dated; undated rows dropped."""
    kept = take_until_stop_row(archive, archive_stop(F.col("title")))
    return (kept.select("page_id", "pos", "symbol", archive_absolute_date(F.col("date_text")).alias("news_date"),
                        "title", "summary")
            .where(F.col("news_date").isNotNull()))


def union_sources(search_articles: DataFrame, archive_articles: DataFrame) -> DataFrame:
    """Both feeds as one article set; every row kept (UNION ALL)."""
    return (search_articles.withColumn("feed", F.lit(SEARCH))
            .unionByName(archive_articles.withColumn("feed", F.lit(ARCHIVE)))
            .select("feed", "page_id", "pos", "symbol", "news_date", "title", "summary"))
