"""Writers for the layouts the jobs exchange.

Parquet is the default between stages; the text layouts exist for tools that
read these established text layouts. Every writer takes the output folder
as an argument and writes through Spark, so output is produced by the
executors in parallel and committed atomically per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a ``line`` column as text files, optionally partitioned into folders.

    With ``sort_by``, rows are range-partitioned on the folder and sort columns
    and sorted within each task, so every folder's part files are sorted and
    follow each other in name order; a large folder is split over many tasks
    instead of landing in one. Without it, each task writes its own rows.
    """
    df = lines
    cols = list(partition_by or [])
    if sort_by:
        df = df.repartitionByRange(*(cols + sort_by)).sortWithinPartitions(*(cols + sort_by))
    writer = df.select(*(cols + ["line"])).write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", cluster_by: list[str] | None = None) -> None:
    """Write a Parquet table, optionally partitioned into folders.

    ``cluster_by`` range-partitions the rows on the folder columns plus these
    columns first, so each folder gets few files and a large folder is still
    split over several tasks.
    """
    if partition_by and cluster_by:
        df = df.repartitionByRange(*(list(partition_by) + list(cluster_by)))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def term_count_line(date_col: str = "news_date", term_col: str = "term", n_col: str = "n"):
    """``((YYYYMMDD,term),n)``, the tuple layout of unigram and n-gram count files."""
    return F.concat(F.lit("(("), F.date_format(date_col, "yyyyMMdd"), F.lit(","), F.col(term_col),
                    F.lit("),"), F.col(n_col).cast("string"), F.lit(")"))


def pvalue_line(term_col: str = "term", p_col: str = "p_value"):
    """``('term', p)``, the quoted layout of p-value files."""
    return F.concat(F.lit("('"), F.col(term_col), F.lit("', "), F.col(p_col).cast("string"), F.lit(")"))


def _write_partition_files(root: str, rows) -> None:
    """Write rows sorted by ``relpath`` as one file per path, streaming line by line."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        filesystem, base = pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    elif "://" in root:
        filesystem, base = pafs.FileSystem.from_uri(root)
    else:
        filesystem, base = pafs.LocalFileSystem(), root
    current, stream = None, None
    try:
        for row in rows:
            if row["relpath"] != current:
                if stream is not None:
                    stream.close()
                current = row["relpath"]
                target = f"{base.rstrip('/')}/{current}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                stream = filesystem.open_output_stream(target)
            stream.write(row["content"].encode("utf-8"))
    finally:
        if stream is not None:
            stream.close()


def write_named_files(df: DataFrame, root: str, relpath: str, content: str,
                      order: list[str] | None = None) -> None:
    """Write one file per distinct ``relpath`` under ``root``, holding the ``content``
    values in ``order``, concatenated.

    Rows are clustered by file and sorted inside each task, then streamed to the
    file without gathering a file's rows in memory. Files are replaced whole.
    """
    ordered = (df.select(F.col(relpath).alias("relpath"), F.col(content).alias("content"), *(order or []))
               .repartition("relpath")
               .sortWithinPartitions("relpath", *(order or [])))
    ordered.select("relpath", "content").foreachPartition(lambda rows: _write_partition_files(root, rows))
