"""Scans over long ordered series without one task per series.

A window partitioned by series alone puts a whole series into one task; one
busy series can hold a large share of all rows. Here each series is cut into
buckets (for example one per day of its time axis) that never go backwards
along the order. Windows over (series, bucket) answer each question inside a
bucket; one summary row per bucket, taken from the same windowed rows, carries
the answer across buckets through a window over the (few) buckets of a series.
The results equal those of plain windows over whole series.

:func:`series_scan` gives, for every row:

- ``prev_<v>``: ``v`` of the previous *eligible* row of its series;
- ``<count_col>``: how many eligible rows come before it;
- ``first_<v>``: ``v`` of the first eligible row of the series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_scan(df: DataFrame, series: list[str], order: list[str], bucket: Column, values: list[str],
                eligible: Column | None = None, count_col: str | None = None,
                first_values: bool = False, prefix: str = "prev_") -> DataFrame:
    """Previous eligible values, eligible counts and series-first values per row.

    ``order`` must be unique within a series and ``bucket`` must not decrease
    along it (e.g. a truncation of the ordering timestamp).
    """
    b, e = "_nb_bucket", "_nb_elig"
    keyed = df.withColumn(b, bucket).withColumn(e, F.coalesce(eligible if eligible is not None else F.lit(True),
                                                              F.lit(False)))
    packed = F.when(F.col(e), F.struct(*[F.col(v).alias(v) for v in values]))
    w = Window.partitionBy(*series, b).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inner = (keyed
             .withColumn("_nb_prev", F.last(packed, ignorenulls=True).over(before))
             .withColumn("_nb_cnt", F.count(packed).over(before))
             .withColumn("_nb_blast", F.last(packed, ignorenulls=True).over(whole))
             .withColumn("_nb_bfirst", F.first(packed, ignorenulls=True).over(whole))
             .withColumn("_nb_bcnt", F.count(packed).over(whole))
             .withColumn("_nb_rn", F.row_number().over(w)))

    per_bucket = inner.where(F.col("_nb_rn") == 1).select(*series, b, "_nb_blast", "_nb_bfirst", "_nb_bcnt")
    wb = Window.partitionBy(*series).orderBy(b)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = per_bucket.select(
        *series, b,
        F.last("_nb_blast", ignorenulls=True).over(earlier).alias("_nb_carry"),
        F.coalesce(F.sum("_nb_bcnt").over(earlier), F.lit(0)).alias("_nb_ccnt"),
        F.first("_nb_bfirst", ignorenulls=True).over(all_buckets).alias("_nb_sfirst"))

    out = inner.join(carry, series + [b], "left")
    prev = F.coalesce(F.col("_nb_prev"), F.col("_nb_carry"))
    for v in values:
        out = out.withColumn(prefix + v, prev[v])
        if first_values:
            out = out.withColumn("first_" + v, F.col("_nb_sfirst")[v])
    if count_col:
        out = out.withColumn(count_col, (F.col("_nb_cnt") + F.col("_nb_ccnt")).cast("bigint"))
    return out.drop(b, e, "_nb_prev", "_nb_cnt", "_nb_blast", "_nb_bfirst", "_nb_bcnt", "_nb_rn",
                    "_nb_carry", "_nb_ccnt", "_nb_sfirst")


def previous_in_series(df: DataFrame, series: list[str], order: list[str], bucket: Column,
                       values: list[str], prefix: str = "prev_") -> DataFrame:
    """``prefix + v``: ``v`` of the previous row of the same series (a bucketed ``lag``)."""
    return series_scan(df, series, order, bucket, values, prefix=prefix)
