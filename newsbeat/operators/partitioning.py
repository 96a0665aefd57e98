"""Data placement helpers: size-checked broadcasts, spreading small inputs, shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.session import scratch_dir

# Row bound under which a dimension-like side is broadcast. Calendars, per-index
# thresholds, class totals and lexicons sit far below it; anything larger goes
# through a shuffle join, where adaptive execution can still pick a broadcast
# from run-time sizes.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of ``df``. Beyond the bound
    the DataFrame is returned unchanged and the join shuffles instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it has fewer.

    Large inputs arrive in many file splits and pass through unchanged. A small
    input stored as one file (one split) would otherwise run its row-heavy work,
    such as regular-expression extraction or n-gram expansion, in a single task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return a DataFrame reading it.

    Used where several branches of a plan read the same costly table, and to
    cut long lineages. Columnar files are cheaper to write and read back than a
    row-serialised RDD checkpoint, and they live in the (shared) checkpoint
    folder, so the result survives the loss of any executor.
    """
    path = scratch_dir(df.sparkSession, f"materialized-{name}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
