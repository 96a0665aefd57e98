"""Daily news corpus and n-gram counting over stored articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.functions.text import letter_runs, strip_accented

TITLE, SUMMARY = "title", "summary"


def build_daily_corpus(news: DataFrame) -> DataFrame:
    """One text per (symbol, news_date): its articles in arrival order.

    Articles are ordered by ``stored_at`` then ``item_id``; each renders as
    ``title\\nsummary\\n`` (a null summary as empty) and a search-feed article
    that is not the day's first is preceded by one more newline. Repeated
    articles are included again. This is an export layout: its size per row
    grows with a day's news, so matching and counting run on articles instead.
    """
    arts = F.array_sort(F.collect_list(F.struct(
        "stored_at", "item_id", "feed", "title", F.coalesce("summary", F.lit("")).alias("summary"))))
    rendered = F.transform(arts, lambda a, i: F.concat(
        F.when((a["feed"] == "search") & (i > 0), F.lit("\n")).otherwise(F.lit("")),
        a["title"], F.lit("\n"), a["summary"], F.lit("\n")))
    return (news.groupBy("symbol", "news_date")
            .agg(F.count(F.lit(1)).alias("n_articles"), F.array_join(rendered, "").alias("text")))


def article_pieces(news: DataFrame, lower: bool = True) -> DataFrame:
    """Titles and summaries as separate pieces ``(symbol, news_date, item_id, part, text)``.

    A term without newlines occurs in a day's corpus text exactly when it
    occurs in one of these pieces, so per-day work can run on pieces, whose size
    does not grow with the day.
    """
    def piece(col: str):
        text = F.lower(F.col(col)) if lower else F.col(col)
        return F.struct(F.lit(col).alias("part"), text.alias("text"))
    return (news.select("symbol", "news_date", "item_id",
                        F.explode(F.array(piece(TITLE), piece(SUMMARY))).alias("p"))
            .select("symbol", "news_date", "item_id", "p.part", "p.text")
            .where(F.col("text").isNotNull()))


def count_ngrams(news: DataFrame) -> DataFrame:
    """Unigram and bigram counts per (symbol, news_date, term).

    Title and summary are tokenised separately into lower-case letter runs;
    bigrams join adjacent tokens with one space and never cross a title,
    summary or article. Articles are shuffled by index and day before they are cut into
    grams, which take many times their space, so that each day is counted where it lies.
    """
    # A fixed number, since the shuffled texts are small beside the work on them.
    tasks = int(news.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = article_pieces(news.repartition(tasks, "symbol", "news_date")).withColumn("toks", letter_runs(F.col("text")))
    n = F.size("toks")
    pairs = F.zip_with(F.slice("toks", 1, F.greatest(n - 1, F.lit(0))),
                       F.slice("toks", 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    grams = F.concat(
        F.transform("toks", lambda t: F.struct(t.alias("term"), F.lit(1).alias("gram"))),
        F.transform(F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>")),
                    lambda t: F.struct(t.alias("term"), F.lit(2).alias("gram"))))
    return (pieces.select("symbol", "news_date", F.explode(grams).alias("g"))
            .groupBy("symbol", "news_date", F.col("g.term").alias("term"), F.col("g.gram").alias("gram"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("symbol", "news_date", "term", F.col("gram").cast("int"), "n"))


def strip_summary_accents(news: DataFrame) -> DataFrame:
    """Summaries with the twelve accented letters deleted; titles untouched."""
    return news.select("item_id", "title", strip_accented(F.col("summary")).alias("summary"))
