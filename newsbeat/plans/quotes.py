"""Quote collector jobs: board pages to records, and the cleaning of quote series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.functions import quotes as q
from newsbeat.operators import pages, quotes
from newsbeat.operators.partitioning import materialize
from newsbeat.plans import inputs
from newsbeat.sinks.files import write_lines, write_table

QUOTE_FEED = "quote"


def _quote_pages(spark, data_dir):
    return inputs.fetched_pages(spark, data_dir, QUOTE_FEED)


def board_rows(page_df: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Tokens, name and width of every board row of quote pages."""
    rows = pages.extract_quote_rows(page_df, keep)
    tokens = F.array_remove(F.split(F.col("text"), "[\n,]", -1), "")
    return (rows.withColumn("tokens", tokens)
            .withColumn("name", F.get(F.col("tokens"), 0))
            .withColumn("width", q.quote_width(F.col("name"))))


def assemble(page_df: DataFrame) -> DataFrame:
    """Board rows as series records: ``slot`` = row position; status ``kept`` or ``width``."""
    rows = (board_rows(page_df, ("page_id", "url", "fetched_at"))
            .withColumn("fields", q.repair_missing_change(F.col("tokens"), F.col("width"))))
    status = F.when(F.size("fields") == F.col("width"), quotes.KEPT).otherwise(quotes.WIDTH)
    return (rows.select("page_id", "url", F.col("pos").alias("slot"), "fetched_at", "fields",
                    F.coalesce(status, F.lit(quotes.WIDTH)).alias("status")))


def extract_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every board row of stored quote pages."""
    return pages.extract_quote_rows(_quote_pages(spark, data_dir))


def tokenize_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return board_rows(_quote_pages(spark, data_dir)).select("page_id", "pos", "tokens")


def classify_quote_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return board_rows(_quote_pages(spark, data_dir)).select("page_id", "pos", "name", "width")


def repair_missing_change(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = board_rows(_quote_pages(spark, data_dir))
    return rows.select("page_id", "pos", q.repair_missing_change(F.col("tokens"), F.col("width")).alias("tokens"))


def assemble_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per board row of every quote page, with status kept or width."""
    return assemble(_quote_pages(spark, data_dir)).select("page_id", "slot", "fetched_at", "fields", "status")


def collect_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole collector: board pages to records, each (url, slot) series cleaned.

    With ``out_dir``, kept records are appended to per-series CSV-layout folders
    (``series/url=…/slot=…``) and rejects to ``rejects/`` with reason and
    fetch time.
    """
    recs = assemble(_quote_pages(spark, data_dir))
    wide = (recs.withColumn("name", F.get(F.col("fields"), 0))
            .withColumn("price", F.get(F.col("fields"), 1))
            .withColumn("time", F.get(F.col("fields"), F.size("fields") - 1))
            .drop("status"))
    out = quotes.judge_series(wide, ["url", "slot"], ["fetched_at", "page_id"], "fields", width_first=True)
    out = out.select("page_id", "url", "slot", "fetched_at", "fields", "status")
    if out_dir:
        _write_series(out, out_dir, ["url", "slot"])
    return out


def _write_series(verdicts: DataFrame, out_dir: str, series: list[str]) -> None:
    kept = verdicts.where(F.col("status") == quotes.KEPT)
    line = F.concat(F.array_join("fields", ","), F.lit(","))
    write_lines(kept.select(*series, "fetched_at", line.alias("line")), f"{out_dir}/series",
                partition_by=series, sort_by=["fetched_at"], mode="append")
    write_table(verdicts.where(F.col("status") != quotes.KEPT)
                .select(*series, "fetched_at", "fields", F.col("status").alias("reason")),
                f"{out_dir}/rejects", partition_by=["reason"], mode="append")


def _records(spark, data_dir):
    return quotes.parse_records(inputs.quote_lines(spark, data_dir))


def drop_repeated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records that do not repeat the record before them."""
    return quotes.drop_repeated_quotes(_records(spark, data_dir)).select("slot", "fetched_at", "line")


def validate_quote_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.validate_quote_time(_records(spark, data_dir))


def check_series_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.check_series_identity(_records(spark, data_dir))


def flag_leading_script(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.flag_leading_script(_records(spark, data_dir))


def drop_unchanged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.drop_unchanged_prices(_records(spark, data_dir))


def build_index_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closing level and change of every collected quote series and trading day.

    With ``out_dir`` the table is replaced there in the layout of ``index_days``, so that
    forecasts can run on collected prices. Series of the same name keep their own rows.
    """
    records = _records(spark, data_dir)
    judged = quotes.judge_series(records.select("slot", "fetched_at", "text", "fields", "name", "price", "time"),
                                 ["slot"], ["fetched_at"], "text")
    table = quotes.closing_levels(judged)
    if out_dir:
        table = materialize(table, "index-table")
        write_table(table.select("symbol", "trade_date", "rise_or_down", "index_price"), out_dir)
    return table


def clean_quote_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdict of every stored quote record; optionally kept records appended
    per slot and rejects written with their reason."""
    out = quotes.clean_quote_series(_records(spark, data_dir))
    if out_dir:
        _write_series(out, out_dir, ["slot"])
    return out


# DuckDB statement of the time check over the raw table, used as a test oracle.
VALIDATE_QUOTE_TIME_SQL = r"""
WITH recs AS (
  SELECT slot, fetched_at,
         string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), ',$', ''), ',') AS fields
  FROM quote_lines
)
SELECT slot, fetched_at, fields[len(fields)] AS time,
       coalesce(fields[len(fields)] = 'close'
                OR regexp_matches(fields[len(fields)], '([01][0-9]|2[0-3]):[0-5][0-9]')
                OR regexp_matches(fields[len(fields)], '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])'), false) AS valid
FROM recs
"""

_RECORDS_CTE = r"""
WITH recs AS (
  SELECT slot, fetched_at, line, regexp_replace(line, '^' || chr(65279), '') AS text,
         string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), ',$', ''), ',') AS fields
  FROM quote_lines
), parsed AS (
  SELECT *, fields[1] AS name, fields[2] AS price, fields[len(fields)] AS time,
         CASE WHEN contains(fields[1], 'ML') OR contains(fields[1], 'BC')
                   OR fields[1] IN ('JP全球政府債', 'JP新興政府債', 'JP歐盟政府債', 'JP英國政府債', 'JP法國政府債', 'JP德國政府債')
              THEN 6 ELSE 5 END AS width,
         coalesce(fields[len(fields)] = 'close'
                  OR regexp_matches(fields[len(fields)], '([01][0-9]|2[0-3]):[0-5][0-9]')
                  OR regexp_matches(fields[len(fields)], '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])'), false) AS valid
  FROM recs
)"""

DROP_REPEATED_QUOTES_SQL = _RECORDS_CTE + """
SELECT slot, fetched_at, line FROM (
  SELECT *, lag(text) OVER (PARTITION BY slot ORDER BY fetched_at) AS prev FROM parsed)
WHERE prev IS NULL OR text <> prev
"""

CHECK_SERIES_IDENTITY_SQL = _RECORDS_CTE + """
SELECT slot, fetched_at, name, first_name, name <> first_name AS mismatch FROM (
  SELECT *, first_value(name) OVER (PARTITION BY slot ORDER BY fetched_at) AS first_name FROM parsed)
"""

FLAG_LEADING_SCRIPT_SQL = _RECORDS_CTE + """
SELECT slot, fetched_at, name,
       CASE WHEN regexp_matches(name, '^[一-龥]') THEN 'cjk'
            WHEN regexp_matches(name, '^[A-Za-z]') THEN 'latin' ELSE 'other' END AS script
FROM parsed
"""

DROP_UNCHANGED_PRICES_SQL = _RECORDS_CTE + """
SELECT slot, fetched_at, price,
       row_number() OVER w > 2 AND coalesce(price = lag(price) OVER w, false) AS dropped
FROM parsed WINDOW w AS (PARTITION BY slot ORDER BY fetched_at)
"""

CLEAN_QUOTE_SERIES_SQL = _RECORDS_CTE + """,
r1 AS (
  SELECT *, coalesce(text = lag(text) OVER w, false) AS is_repeat, len(fields) <> width AS bad_width,
         first_value(name) OVER w AS first_name
  FROM parsed WINDOW w AS (PARTITION BY slot ORDER BY fetched_at)
), r2 AS (
  SELECT *, NOT is_repeat AND NOT bad_width AS remaining FROM r1
), r3 AS (
  SELECT *, remaining AND coalesce(sum(CASE WHEN remaining THEN 1 ELSE 0 END) OVER (
              PARTITION BY slot ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 2 AS warm
  FROM r2
), r4 AS (
  SELECT *, remaining AND (warm OR (valid AND name = first_name)) AS survives FROM r3
), r5 AS (
  SELECT *, last_value(CASE WHEN survives THEN price END IGNORE NULLS) OVER (
              PARTITION BY slot ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_price
  FROM r4
)
SELECT slot, fetched_at, fields,
       CASE WHEN is_repeat THEN 'repeat' WHEN bad_width THEN 'width' WHEN warm THEN 'kept'
            WHEN NOT valid THEN 'time' WHEN name <> first_name THEN 'name'
            WHEN coalesce(price = prev_price, false) THEN 'unchanged' ELSE 'kept' END AS status
FROM r5
"""
