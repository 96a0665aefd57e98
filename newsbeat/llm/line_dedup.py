"""Removal of lines that several documents share.

Shared lines are looked up, not joined. The hashes of all distinct lines are split
into shards, and each shard gets a minimal perfect hash: a function that numbers its
keys without gaps and without storing them. The numbers index compact arrays of
fingerprints, document counts and first documents; the counts tell which lines are
shared. Lines travel to
their shard as hashes only, and probe its arrays there. A shard that a very common
line makes too busy is copied, and its probes are dealt among the copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.frames import free_name
from newsbeat.llm.near_duplicates import row_key
from newsbeat.llm.words import mix
from newsbeat.operators.partitioning import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Lines that probe one copy of a shard.
GROUP_LINES = 100_000

#: Levels of a perfect hash; keys that collide in all of them are listed.
LEVELS = 40

#: Stands for a missing document id: larger than all others.
NO_ID = (1 << 63) - 1

SHARD = "shard int, keys int, levels array<binary>, rest binary, fingerprints binary, counts binary, firsts binary"


def _slots(keys: np.ndarray, level: int, left: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1)) % np.uint64(2 * left + 1)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Levels of a minimal perfect hash of distinct keys, and the keys that no level places.

    A level has a bit for each slot that exactly one remaining key falls into.
    """
    levels = []
    while len(keys) and len(levels) < LEVELS:
        slot = _slots(keys, len(levels), len(keys))
        alone = np.bincount(slot, minlength=2 * len(keys) + 1) == 1
        levels.append(alone)
        keys = keys[~alone[slot]]
    return levels, np.sort(keys)


def places(keys: np.ndarray, levels: list[np.ndarray], rest: np.ndarray, total: int) -> np.ndarray:
    """Each key's number from 0 to ``total - 1``; keys outside the hashed set get any number or -1."""
    out, open_keys, base, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0, total
    for i, alone in enumerate(levels):
        slot = _slots(keys[open_keys], i, left)
        hit, rank = alone[slot], np.cumsum(alone)
        out[open_keys[hit]] = base + rank[slot[hit]] - 1
        open_keys, base, left = open_keys[~hit], base + int(rank[-1]), left - int(rank[-1])
    if len(rest):
        at = np.minimum(np.searchsorted(rest, keys[open_keys]), len(rest) - 1)
        hit = rest[at] == keys[open_keys]
        out[open_keys[hit]] = base + at[hit]
    return out


def _column(table: pa.Table, name: str, kind=np.int64) -> np.ndarray:
    return table[name].combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).view(kind)


def _build_shard(table: pa.Table) -> pa.Table:
    """A shard's perfect hash and the arrays that it indexes."""
    keys = _column(table, "key", np.uint64)
    levels, rest = perfect_hash(keys)
    order = np.argsort(places(keys, levels, rest, len(keys)), kind="stable")
    return pa.table({
        "shard": pa.array([table["shard"][0].as_py()], pa.int32()), "keys": pa.array([len(keys)], pa.int32()),
        "levels": pa.array([[np.packbits(level).tobytes() for level in levels]], pa.list_(pa.binary())),
        "rest": [rest.tobytes()], "fingerprints": [_column(table, "fingerprint")[order].tobytes()],
        "counts": [np.minimum(_column(table, "count")[order], (1 << 31) - 1).astype(np.int32).tobytes()],
        "firsts": [_column(table, "first")[order].tobytes()]})


def _probe(lines: pa.Table, shards: pa.Table, least_documents: int) -> pa.Table:
    """The lines that, by the shard's arrays, are shared and stand in an earlier document."""
    dropped = np.zeros(len(lines), dtype=bool)
    if len(lines) and len(shards):
        shard = shards.to_pylist()[0]
        total, levels, left = shard["keys"], [], shard["keys"]
        for packed in shard["levels"]:
            levels.append(np.unpackbits(np.frombuffer(packed, np.uint8), count=2 * left + 1).astype(bool))
            left -= int(np.count_nonzero(levels[-1]))
        at = places(_column(lines, "key", np.uint64), levels, np.frombuffer(shard["rest"], np.uint64), total)
        known = (at >= 0) & (np.frombuffer(shard["fingerprints"], np.int64)[at] == _column(lines, "fingerprint"))
        shared = np.frombuffer(shard["counts"], np.int32)[at] >= least_documents
        dropped = known & shared & (np.frombuffer(shard["firsts"], np.int64)[at] != _column(lines, "doc"))
    return lines.select(["row_key", "line"]).filter(pa.array(dropped))


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def repeated_lines(docs: DataFrame, least_length: int = 10, least_documents: int = 2,
                   group_lines: int = GROUP_LINES) -> DataFrame:
    """``(row_key, lines)``: for each row of ``docs (doc_id, text)`` the places of shared lines that an earlier document has."""
    text = F.coalesce("text", F.lit(""))
    key = line_key(F.col("value"))
    lines = (docs.select(row_key().alias("row_key"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
                         F.posexplode(F.split(text, "\n")).alias("line", "value"))
             .where(F.length(key) >= least_length)
             .select("row_key", "doc", "line", F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("fingerprint")))
    lines = materialize(lines, "lines")
    n_shards = max(1, lines.count() // group_lines)
    lines = lines.withColumn("shard", F.pmod("fingerprint", F.lit(n_shards)).cast("int"))
    distinct = (lines.select("shard", "key", "fingerprint", "doc").distinct().groupBy("shard", "key", "fingerprint")
                .agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("count")))
    shards = materialize(distinct.groupBy("shard").applyInArrow(_build_shard, SHARD), "shards")
    # Written first, so that Spark knows the size of this short list when it plans the joins.
    busy = materialize(lines.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / (2 * group_lines)).cast("int").alias("copies"))
                       .where("copies > 1"), "busy-shards")
    copies = F.coalesce("copies", F.lit(1))
    shards = shards.join(busy, "shard", "left").withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop("copies")
    dealt = (lines.join(busy, "shard", "left")
             .withColumn("copy", F.pmod(F.monotonically_increasing_id(), copies).cast("int")).drop("copies"))
    found = (dealt.groupBy("shard", "copy").cogroup(shards.groupBy("shard", "copy"))
             .applyInArrow(lambda own, shard: _probe(own, shard, least_documents), "row_key bigint, line int"))
    return found.groupBy("row_key").agg(F.collect_set("line").alias("lines"))


def _without_lines(texts: pa.Array, lines: pa.Array) -> pa.Array:
    """The text without the given lines, and how many it had and lost."""
    kept, had, lost = [], [], []
    for text, dropped in zip(texts, lines):
        parts = (text.as_py() or "").split("\n")
        dropped = set(dropped.as_py() or ())
        kept.append("\n".join(p for i, p in enumerate(parts) if i not in dropped) if dropped else text.as_py() or "")
        had.append(len(parts))
        lost.append(len(dropped))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(had, pa.int64()), pa.array(lost, pa.int64())],
                                      ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, least_length: int = 10, least_documents: int = 2, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from the text, and a struct ``lines`` with ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z. One of at least ``least_length`` characters that at least
    ``least_documents`` documents hold stays only in the document with the smallest
    id, in all its places there. Other lines stay in order. An empty table stays empty.

    A null text counts as an empty one, which has one empty line. Rows with the
    same id are one document; rows without an id count together as the last
    document. Columns of ``docs`` keep their names, and ``lines`` gets underscores
    before its name if it is taken.
    """
    key, result, places_column = free_name(docs, "line_row_key"), free_name(docs, "lines"), free_name(docs, "line_places")
    dropped = repeated_lines(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")),
                             least_length, least_documents)
    dropped = dropped.select(F.col("row_key").alias(key), F.col("lines").alias(places_column))
    joined = docs.withColumn(key, row_key(id_column, text_column)).join(dropped, key, "left")
    without_lines = F.arrow_udf(_without_lines, "struct<text:string, n_lines:bigint, n_dropped:bigint>")
    done = joined.withColumn(result, without_lines(F.col(text_column), F.col(places_column)))
    return done.select(*[F.col(result).text.alias(c) if c == text_column else F.col(c) for c in docs.columns],
                       F.struct(F.col(result).n_lines.alias("n_lines"), F.col(result).n_dropped.alias("n_dropped")).alias(result))
