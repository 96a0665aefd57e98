"""Shards of bounded size by extendible hashing.

A row's shard is named by the first bits of its hash. One bucket holds everything
at first; a bucket whose bytes exceed the limit splits on the next bit, and only
such buckets do, so growing data splits single shards and leaves the others as
they are. The directory has one entry for each prefix of the deepest bucket's
length and tells how many bits name the bucket, so a row finds its shard by one
array access and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.frames import free_name
from newsbeat.operators.partitioning import materialize

#: Counted for each row besides its text, so that empty texts fill a shard too.
ROW_BYTES = 16


def _prefix(hashed: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(hashed, 64 - bits)


def oversized_buckets(bins: DataFrame, byte_limit: int, bits: int) -> DataFrame:
    """``(depth, bucket)`` of every prefix of up to ``bits`` bits whose rows exceed the limit: the buckets that split.

    ``bins`` has the bytes of each prefix of ``bits`` bits in use.
    """
    return (bins.select(F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"), "prefix", "bytes")
            .groupBy("depth", F.expr(f"shiftright(prefix, {bits} - depth)").alias("bucket"))
            .agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > byte_limit).select("depth", "bucket"))


def directory(oversized: DataFrame, length: int, bits: int) -> DataFrame:
    """One row whose array has, for each prefix of ``length`` bits, the bits that name its bucket.

    The number is negative where a bucket of all ``bits`` bits still exceeds the
    limit. ``length`` is that of the deepest bucket, so the array's size follows
    the number of shards and never exceeds ``2 ** bits``.
    """
    root = oversized.sparkSession.range(1).selectExpr("0 AS depth", "0L AS bucket")
    halves = oversized.where(F.col("depth") < bits).select(
        (F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("bucket") * 2, F.col("bucket") * 2 + 1)).alias("bucket"))
    leaves = root.unionByName(halves).join(oversized, ["depth", "bucket"], "left_anti")
    overfull = oversized.where(F.col("depth") == bits).select((-F.col("depth")).alias("depth"), "bucket")
    span = F.expr(f"shiftleft(1L, {length} - abs(depth))")
    entries = leaves.unionByName(overfull).select(
        F.explode(F.sequence(F.col("bucket") * span, (F.col("bucket") + 1) * span - 1)).alias("prefix"),
        F.col("depth").cast("tinyint").alias("depth"))
    return entries.agg(F.array_sort(F.collect_list(F.struct("prefix", "depth"))).alias("e")).select("e.depth")


def assign_shards(docs: DataFrame, byte_limit: int = 64 << 20, bits: int = 20,
                  key_columns: tuple[str, ...] = ("doc_id", "text"), text_column: str = "text",
                  shard_column: str = "shard") -> DataFrame:
    """``docs`` with the name of each row's shard, no shard having more than ``byte_limit`` bytes of text.

    A shard is named ``s`` and the hash bits that its rows share. Rows that no
    further bit can part, such as very many copies of one row, or the rows of
    buckets that are too large after ``bits`` bits, overflow into numbered pages
    of their bucket, each within the limit. ``bits`` bounds the directory; with
    the defaults, buckets hold 64 TB before they need pages. A single text over the limit has a page of its own.

    Null and empty texts count ``ROW_BYTES`` bytes, and null keys hash like any
    value. An empty table gives an empty result. A column of ``docs`` that is
    named like ``shard_column`` is kept, and the shard's gets underscores before it.
    """
    if not 1 <= bits <= 20:
        raise ValueError("bits must be from 1 to 20")
    shard = free_name(docs, shard_column)
    hashed = F.xxhash64(*key_columns)
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("bigint") + ROW_BYTES
    bins = materialize(docs.groupBy(_prefix(hashed, bits).alias("prefix")).agg(F.sum(size).alias("bytes")), "bins")
    oversized = materialize(oversized_buckets(bins, byte_limit, bits), "oversized")
    deepest = oversized.agg(F.max("depth")).first()[0]
    length = 1 if deepest is None else min(bits, deepest + 1)
    depth = F.get(directory(oversized, length, bits).scalar(), _prefix(hashed, length).cast("int")).cast("int")
    name = F.concat(F.lit("s"), F.substring(F.lpad(F.bin(_prefix(hashed, bits)), bits, "0"), F.lit(1), F.abs(depth)))
    # Rows of a page have consecutive numbers within one partition and sizes up to one power of two,
    # so as many as fit at that size never exceed the limit.
    power = F.ceil(F.log2(size)).cast("int")
    rows = F.greatest(F.lit(1), F.floor(F.lit(byte_limit) / F.pow(F.lit(2.0), power))).cast("bigint")
    page = F.concat_ws("-", name, power, F.floor(F.monotonically_increasing_id() / rows).cast("bigint"))
    return docs.withColumn(shard, F.when(depth < 0, page).otherwise(name))


def write_shards(sharded: DataFrame, path: str, shard_column: str = "shard") -> None:
    """Write each shard to a folder of its own, its rows brought together first."""
    sharded.hint("rebalance", shard_column).write.partitionBy(shard_column).parquet(path)
