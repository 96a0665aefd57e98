"""Distributed global ordering with positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.operators.partitioning import materialize


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in the total order of ``order_cols``.

    A window without partitions would pull every row into one task. Instead the
    rows are range-partitioned and sorted by Spark, each row gets its position
    inside its partition, and a per-partition row count (one row per partition)
    supplies the offsets. The sorted rows are checkpointed first, so the count
    and the final pass see the same partition boundaries, and lineage is cut.
    """
    mid = "_nb_mid"
    pid = "_nb_pid"
    ordered = (df.orderBy(*order_cols)
               .withColumn(pid, F.spark_partition_id())
               .withColumn(mid, F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position within its partition in the lower 33.
    local_pos = F.col(mid) - F.shiftleft(F.col(pid).cast("bigint"), 33)
    sizes = ordered.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        pid,
        (F.sum("_n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # One row per partition: a bound set by the plan, not by the data.
    offsets = F.broadcast(offsets.fillna(0, subset=["_off"]))
    return (ordered.join(offsets, pid)
            .withColumn(rank_col, (F.col("_off") + local_pos + 1).cast("bigint"))
            .drop(pid, mid, "_off"))
