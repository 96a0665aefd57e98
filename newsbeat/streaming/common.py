"""Shared plumbing of the Structured Streaming jobs.

Each job reads a file source, transforms it, and appends to a file sink under
a checkpoint. The file sink's metadata log and the checkpoint make the output
exactly-once across stops and restarts; ``availableNow`` processes everything
present and then stops, which is how a scheduled incremental run works.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whichever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(place) and system.getFileStatus(place).isDirectory()


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files: ``path`` is a folder, or one file (or file-name glob) in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not is_folder(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_parquet(df: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None,
                   output_mode: str = "append") -> None:
    """Run a streaming DataFrame until its available input is processed."""
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _finish(writer.start())


def run_batches(df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand each micro-batch and its number to ``process`` until the available input is processed.

    After a stop, the last batch may come again under the same number.
    """
    _finish(df.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
