"""Jobs over count and p-value files: parsing, merging and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsbeat.operators import counts as ops
from newsbeat.plans import inputs
from newsbeat.sinks.files import write_lines
from newsbeat.sources import lexicon as lexicon_source
from newsbeat.sources import lines
from newsbeat.sources.tables import read_table


def scan_term_counts(spark: SparkSession, data_dir: str, rejects_out: str | None = None) -> DataFrame:
    """Typed rows of tuple-form count lines; malformed lines optionally written aside."""
    rows, rejects = inputs.term_counts(spark, data_dir)
    if rejects_out:
        rejects.write.mode("overwrite").parquet(rejects_out)
    return rows


def term_count_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuple-form count lines that do not parse, with shard and line number."""
    return inputs.term_counts(spark, data_dir)[1]


def scan_count_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(key, n)`` rows of every count line, the key kept opaque."""
    return lines.parse_opaque_counts(inputs.count_lines(spark, data_dir))[0]


def count_shard_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_opaque_counts(inputs.count_lines(spark, data_dir))[1]


def scan_term_counts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of tab-form lines of sums shards; malformed lines skipped."""
    return lines.parse_tab_counts(inputs.count_lines(spark, data_dir))[0]


def scan_term_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of p-value lines; see :func:`pvalue_rejects` for the rest."""
    return inputs.pvalues(spark, data_dir)[0]


def pvalue_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.pvalues(spark, data_dir)[1]


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per lexicon term; conflicting terms left out."""
    return inputs.lexicon(spark, data_dir)


def lexicon_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon terms rejected for carrying different weights."""
    words = read_table(spark, data_dir, "sentiment_words").select("term", "weight")
    return lexicon_source.load_lexicon(words)[1]


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed count per (symbol, news_date, term) over unigram and n-gram shards."""
    return ops.merge_counts(inputs.term_counts(spark, data_dir)[0])


def overflowing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed counts beyond bigint, which ``merge_counts`` gives as null, with their exact totals."""
    return ops.overflowing_counts(inputs.term_counts(spark, data_dir)[0])


def first_count_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """First n-gram count read per (symbol, news_date, term)."""
    return ops.first_count_per_term(inputs.ngram_counts(spark, data_dir))


def distinct_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct n-gram terms per symbol."""
    return ops.distinct_vocabulary(inputs.ngram_counts(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sketch-based number of distinct n-gram terms per symbol."""
    return ops.approx_vocabulary_size(inputs.ngram_counts(spark, data_dir), rsd)


def daily_term_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's unigram (term, n) pairs as one sorted list."""
    return ops.daily_term_bags(inputs.unigram_counts(spark, data_dir))


def merge_count_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total per (symbol, opaque key); optionally saved as key-sorted ``(KEY,n)`` lines per symbol."""
    merged = ops.merge_count_shards(scan_count_shards(spark, data_dir))
    if out_dir:
        write_lines(merged.withColumn("line", ops.count_line()), out_dir,
                    partition_by=["symbol"], sort_by=["key"])
    return merged


def sort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged keys in (symbol, key) order, numbered over the whole output."""
    return ops.sort_counts(merge_count_shards(spark, data_dir))


# DuckDB statements of the same results over the raw tables, used as test oracles.
TERM_COUNTS_CTE = r"""
WITH parsed AS (
  SELECT symbol, shard, line_no, regexp_extract(shard, '^[^/]*/([^/]+)/', 1) AS kind,
         regexp_full_match(line, '(?s)\(\((\d{8}),(.*)\),(\d+)\)') AS ok,
         regexp_extract(line, '(?s)^\(\((\d{8}),(.*)\),(\d+)\)$', 1) AS d,
         regexp_extract(line, '(?s)^\(\((\d{8}),(.*)\),(\d+)\)$', 2) AS term,
         regexp_extract(line, '(?s)^\(\((\d{8}),(.*)\),(\d+)\)$', 3) AS n_text
  FROM count_lines
), term_counts AS (
  SELECT symbol, shard, line_no, kind, CAST(try_strptime(d, '%Y%m%d') AS DATE) AS news_date, term,
         TRY_CAST(n_text AS BIGINT) AS n
  FROM parsed
  WHERE ok AND kind IN ('unigram', 'ngram') AND try_strptime(d, '%Y%m%d') IS NOT NULL
    AND TRY_CAST(n_text AS BIGINT) IS NOT NULL
)"""

SCAN_TERM_COUNTS_SQL = TERM_COUNTS_CTE + """
SELECT symbol, shard, line_no, news_date, term, n FROM term_counts
"""

MERGE_COUNTS_SQL = TERM_COUNTS_CTE + """
SELECT symbol, news_date, term, CAST(sum(n) AS BIGINT) AS n FROM term_counts GROUP BY ALL
"""

FIRST_COUNT_PER_TERM_SQL = TERM_COUNTS_CTE + """
SELECT symbol, news_date, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, news_date, term ORDER BY shard, line_no) AS rn
  FROM term_counts WHERE kind = 'ngram') WHERE rn = 1
"""

DISTINCT_VOCABULARY_SQL = TERM_COUNTS_CTE + """
SELECT DISTINCT symbol, term FROM term_counts WHERE kind = 'ngram'
"""

LOAD_LEXICON_SQL = """
SELECT term, min(weight) AS weight FROM sentiment_words WHERE weight IS NOT NULL
GROUP BY term HAVING count(DISTINCT weight) = 1
"""

OPAQUE_COUNTS_CTE = r"""
WITH opaque AS (
  SELECT symbol, shard, line_no,
         regexp_extract(line, '(?s)^\((.*),(\d+)\)$', 1) AS key,
         TRY_CAST(regexp_extract(line, '(?s)^\((.*),(\d+)\)$', 2) AS BIGINT) AS n
  FROM count_lines WHERE regexp_full_match(line, '(?s)\((.*),(\d+)\)')
)"""

SCAN_COUNT_SHARDS_SQL = OPAQUE_COUNTS_CTE + """
SELECT symbol, shard, line_no, key, n FROM opaque WHERE n IS NOT NULL
"""

MERGE_COUNT_SHARDS_SQL = OPAQUE_COUNTS_CTE + """
SELECT symbol, key, CAST(sum(n) AS BIGINT) AS n FROM opaque WHERE n IS NOT NULL GROUP BY ALL
"""

TAB_COUNTS_CTE = r"""
WITH tab AS (
  SELECT symbol, shard, line_no,
         CAST(try_strptime(regexp_extract(line, '^(\d{8}) ([^ \t]+)\t(\d+)$', 1), '%Y%m%d') AS DATE) AS news_date,
         regexp_extract(line, '^(\d{8}) ([^ \t]+)\t(\d+)$', 2) AS term,
         TRY_CAST(regexp_extract(line, '^(\d{8}) ([^ \t]+)\t(\d+)$', 3) AS BIGINT) AS n
  FROM count_lines
  WHERE regexp_extract(shard, '^[^/]*/([^/]+)/', 1) = 'sums' AND regexp_full_match(line, '(\d{8}) ([^ \t]+)\t(\d+)')
)"""

SCAN_TERM_COUNTS_TSV_SQL = TAB_COUNTS_CTE + """
SELECT symbol, shard, line_no, news_date, term, n FROM tab WHERE news_date IS NOT NULL AND n IS NOT NULL
"""

PVALUES_CTE = r"""
WITH pv_raw AS (
  SELECT symbol, line,
         regexp_full_match(line, '(?s)\(''(.*)'', ([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\)') AS quoted,
         regexp_full_match(line, '\(([^''",()]*),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\)') AS bare
  FROM pvalue_lines
), pv_parsed AS (
  SELECT symbol,
         CASE WHEN quoted THEN regexp_extract(line, '(?s)^\(''(.*)'', ([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\)$', 1)
              WHEN bare THEN regexp_extract(line, '^\(([^''",()]*),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\)$', 1) END AS term,
         TRY_CAST(CASE WHEN quoted THEN regexp_extract(line, '(?s)^\(''(.*)'', ([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\)$', 2)
                       WHEN bare THEN regexp_extract(line, '^\(([^''",()]*),([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\)$', 2) END AS DOUBLE) AS p_value
  FROM pv_raw
), pvalues AS (
  SELECT symbol, term, p_value FROM pv_parsed WHERE term IS NOT NULL AND p_value IS NOT NULL AND isfinite(p_value)
)"""

SCAN_TERM_PVALUES_SQL = PVALUES_CTE + """
SELECT symbol, term, p_value FROM pvalues
"""

DAILY_TERM_BAGS_SQL = TERM_COUNTS_CTE + """
SELECT symbol, news_date, list_sort(list({'term': term, 'n': n})) AS terms
FROM term_counts WHERE kind = 'unigram' GROUP BY symbol, news_date
"""

SORT_COUNTS_SQL = MERGE_COUNT_SHARDS_SQL.replace(
    "SELECT symbol, key, CAST(sum(n) AS BIGINT) AS n FROM opaque WHERE n IS NOT NULL GROUP BY ALL",
    """, merged AS (SELECT symbol, key, CAST(sum(n) AS BIGINT) AS n FROM opaque WHERE n IS NOT NULL GROUP BY ALL)
SELECT symbol, key, n, row_number() OVER (ORDER BY symbol, key) AS rank FROM merged""")
