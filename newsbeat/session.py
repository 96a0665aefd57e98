"""Spark session defaults and shared scratch space.

All jobs run on one ``SparkSession``. The defaults here suit both a laptop and a
cluster: adaptive execution re-plans joins and shuffle partition counts at run
time (and splits skewed join partitions), timestamps are read in UTC, and the
web UI stays off.

Intermediate tables go to the folder named by ``spark.checkpoint.dir``, so any
executor can read what another wrote. On a cluster that setting must name shared
storage: :func:`ensure_checkpoint_dir` raises when it is unset, and creates a
temporary folder only for a local master, where driver and tasks share one disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "newsbeat",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults.

    ``master`` and ``shuffle_partitions`` are left to the cluster when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


# Scratch folders this process created, so that they can be removed again.
_scratch: list[str] = []


def is_local_master(master: str) -> bool:
    """Whether driver and tasks run in one process and so share one disk."""
    return master == "local" or master.startswith("local[")


def choose_checkpoint_dir(configured: str | None, master: str) -> str:
    """The configured folder, or a temporary one where the master is local."""
    if configured:
        return configured
    if is_local_master(master):
        return tempfile.mkdtemp(prefix="newsbeat-checkpoint-")
    raise ValueError(f"spark.checkpoint.dir is unset on master {master!r}: set it to a folder that the driver "
                     "and all executors share, since intermediate tables are written there")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one if none is set yet."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(choose_checkpoint_dir(spark.conf.get("spark.checkpoint.dir", None), context.master))
    return context.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh, unique folder under the checkpoint folder; the first write creates it."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _scratch.append(path)
    return path


def remove_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders this process made, once no result that reads them is needed any more.

    Returns how many folders were deleted.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    removed = 0
    while _scratch:
        path = hadoop(_scratch.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed
