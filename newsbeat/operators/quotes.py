"""Quote-series records: parsing, repeat removal, validation and the cleaning verdict.

A series is the records of one board row (``slot``) in time order. The rules
compare each record with its predecessor or with the last kept record; all of
them reduce to previous-row lookups (see :mod:`newsbeat.operators.series`) and
per-series minima, so a busy series is spread over many tasks:

- *repeat*: the record equals the previous record, whatever that one's fate;
- *width*: the field count differs from the instrument's width (5 or 6);
- the first two remaining records are kept (warm-up);
- *time*: the time field is not a valid time;
- *name*: the name differs from the series' first name;
- *unchanged*: the price text equals that of the last kept record. Once the
  other rules have run, the last kept price before a record is the price of
  the previous record that survived them (a record dropped as unchanged has
  that same price), so one more previous-row lookup decides it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.functions import quotes as q
from newsbeat.functions.text import leading_script
from newsbeat.operators.series import series_scan

# An amount without sign +, exponent, spaces or separators.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"

KEPT, REPEAT, WIDTH, TIME, NAME, UNCHANGED = "kept", "repeat", "width", "time", "name", "unchanged"


def time_bucket(ts: str = "fetched_at") -> Column:
    """Hour of a record: the unit of work of the series scans."""
    return F.date_trunc("hour", F.col(ts))


def parse_records(quote_lines: DataFrame) -> DataFrame:
    """Stored records with ``text`` (BOM removed), ``fields``, ``name``, ``price`` and ``time``."""
    fields = q.record_fields(F.col("line"))
    return (quote_lines
            .withColumn("text", q.record_text(F.col("line")))
            .withColumn("fields", fields)
            .withColumn("name", q.field_name(F.col("fields")))
            .withColumn("price", q.field_price(F.col("fields")))
            .withColumn("time", q.field_time(F.col("fields"))))


def drop_repeated_quotes(records: DataFrame) -> DataFrame:
    """Records that do not repeat their predecessor (A, B, A keeps all three)."""
    prev = series_scan(records, ["slot"], ["fetched_at"], time_bucket(), ["text"])
    return prev.where(F.col("prev_text").isNull() | (F.col("text") != F.col("prev_text"))).drop("prev_text")


def validate_quote_time(records: DataFrame) -> DataFrame:
    return records.select("slot", "fetched_at", "time", q.valid_quote_time(F.col("time")).alias("valid"))


def check_series_identity(records: DataFrame) -> DataFrame:
    """Each record with its series' first name and whether its own name differs."""
    scanned = series_scan(records, ["slot"], ["fetched_at"], time_bucket(), ["name"], first_values=True)
    return scanned.select("slot", "fetched_at", "name", F.col("first_name"),
                          (F.col("name") != F.col("first_name")).alias("mismatch"))


def flag_leading_script(records: DataFrame) -> DataFrame:
    return records.select("slot", "fetched_at", "name", leading_script(F.col("name")).alias("script"))


def drop_unchanged_prices(records: DataFrame, warmup: int = 2) -> DataFrame:
    """Flag records whose price text equals the last kept record's, after the warm-up."""
    scanned = series_scan(records, ["slot"], ["fetched_at"], time_bucket(), ["price"], count_col="_before")
    dropped = (F.col("_before") >= warmup) & F.coalesce(F.col("price") == F.col("prev_price"), F.lit(False))
    return scanned.select("slot", "fetched_at", "price", dropped.alias("dropped"))


def judge_series(records: DataFrame, series: list[str], order: list[str], compare: str,
                 width_first: bool = False, warmup: int = 2) -> DataFrame:
    """Cleaning verdict ``status`` of every record.

    ``records`` has the series and order columns plus ``fields``, ``name``,
    ``price``, ``time`` and the ``compare`` column used for repeats. With
    ``width_first`` records of the wrong width are set aside before repeats are
    judged (the page collector); otherwise repeats are judged on all records.
    Three chained series scans decide everything; no branch of the plan is
    computed twice.
    """
    bucket = F.date_trunc("hour", F.col(order[0]))
    base = records.withColumn(
        "bad_width", F.coalesce(F.size("fields") != q.quote_width(F.col("name")), F.lit(True)))
    considered = ~F.col("bad_width") if width_first else F.lit(True)
    # 1. repeats, and the series' first name
    s1 = series_scan(base.withColumn("_cmp", F.col(compare)), series, order, bucket, ["_cmp", "name"],
                     eligible=considered, first_values=True)
    s1 = (s1.withColumn("repeat", considered & F.coalesce(F.col("_cmp") == F.col("prev__cmp"), F.lit(False)))
          .drop("_cmp", "prev__cmp", "prev_name", "first__cmp"))
    # 2. the warm-up: the first records that are neither repeats nor too short or long
    remaining = ~F.col("repeat") & ~F.col("bad_width")
    s2 = series_scan(s1, series, order, bucket, [], eligible=remaining, count_col="_before")
    s2 = (s2.withColumn("warm", remaining & (F.col("_before") < warmup))
          .withColumn("bad_time", ~q.valid_quote_time(F.col("time")))
          .withColumn("bad_name", F.coalesce(F.col("name") != F.col("first_name"), F.lit(False))))
    # 3. unchanged prices against the previous surviving record
    survives = remaining & (F.col("warm") | (~F.col("bad_time") & ~F.col("bad_name")))
    s3 = series_scan(s2, series, order, bucket, ["price"], eligible=survives)
    unchanged = survives & ~F.col("warm") & F.coalesce(F.col("price") == F.col("prev_price"), F.lit(False))
    verdict = (F.when(F.col("repeat"), REPEAT).when(F.col("bad_width"), WIDTH)
               .when(F.col("warm"), KEPT).when(F.col("bad_time"), TIME).when(F.col("bad_name"), NAME)
               .when(unchanged, UNCHANGED).otherwise(KEPT))
    return s3.withColumn("status", verdict).select(*records.columns, "status")


def clean_quote_series(records: DataFrame) -> DataFrame:
    """Verdict of every stored quote record: kept, repeat, width, time, name or unchanged."""
    judged = judge_series(records.select("slot", "fetched_at", "text", "fields", "name", "price", "time"),
                          ["slot"], ["fetched_at"], "text")
    return judged.select("slot", "fetched_at", "fields", "status")


def closing_levels(judged: DataFrame) -> DataFrame:
    """Daily index table of judged series: ``slot, symbol, trade_date, rise_or_down, index_price``.

    ``judged`` has ``slot, fetched_at, name, price, status``. A day's level is the price
    of its latest record that was kept or unchanged and has a plain number as price, and
    the change is the difference to the series' level before, however long ago. Days
    without such a record have no row. ``symbol`` is the name in the series' earliest record.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    priced = F.col("status").isin(KEPT, UNCHANGED) & F.col("price").rlike(PLAIN_NUMBER)
    names = judged.groupBy("slot").agg(F.min_by("name", "fetched_at").alias("symbol"))
    closes = (judged.where(priced).groupBy("slot", day.alias("trade_date"))
              .agg(F.max_by("price", "fetched_at").cast("double").alias("index_price")))
    in_time = Window.partitionBy("slot").orderBy("trade_date")
    return (closes.withColumn("rise_or_down", F.col("index_price") - F.lag("index_price").over(in_time)).join(names, "slot")
            .select("slot", "symbol", "trade_date", "rise_or_down", "index_price"))
