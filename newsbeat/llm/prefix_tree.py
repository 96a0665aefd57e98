"""The tree of conversation beginnings, with what sharing them saves.

Conversations that start alike share a path from the root. Identical ones are
collapsed first into one weighted sequence, and only one of them is expanded into its
beginnings. A sequence that is a beginning of another ends inside the tree; an
anti-join leaves those that end in leaves. Sums over subtrees need no walk through the
tree: each node's value is put on one sequence through it and summed from that
sequence's end towards its start.

A node is named by its depth and two 64-bit hashes of all turns up to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.operators.partitioning import materialize

NODE = ["depth", "a", "b"]

#: SHA-256 of no text.
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _paths(turns: DataFrame) -> DataFrame:
    """Every conversation's nodes: ``conv_id``, the node, the hashes ``up_a`` and ``up_b`` before it, and its ``words``."""
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("depth", F.row_number().over(in_order).cast("bigint")).select(
        "conv_id", "turn", "role", "text", "depth", F.xxhash64("depth", "role", "text").alias("own_a"),
        F.xxhash64(F.lit("second"), "text", "role", "depth").alias("own_b"))
    hashed = placed.withColumn("a", F.bit_xor("own_a").over(so_far)).withColumn("b", F.bit_xor("own_b").over(so_far))
    return hashed.select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"),
                         F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"),
                         F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, comma-joined; rows come sorted by node and id, and only one id is held at a time."""
    node, digest, done = None, None, []
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in NODE], axis=1)
        ids = batch.column("conv_id").to_pylist()
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])) if len(keys) else []
        for low, high in zip(starts, [*starts[1:], len(keys)]):
            part = ",".join(map(str, ids[low:high])).encode()
            if node is not None and (keys[low] == node).all():
                digest.update(b"," + part)
                continue
            if node is not None:
                done.append((*node.tolist(), digest.hexdigest()))
            node, digest = keys[low], hashlib.sha256(part)
        if len(done) > 10_000:
            yield _rows(done)
            done = []
    if node is not None:
        done.append((*node.tolist(), digest.hexdigest()))
    yield _rows(done)


def _rows(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], row)) for row in done], schema=pa.schema(
        [*((name, pa.int64()) for name in NODE), ("ends_sha256", pa.string())]))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, from the empty one at depth 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` lists
    further ids in ``conv_id``, those without turns. Other columns are not read. A
    conversation belongs to a node if it starts with the node's turns. ``conv_id`` is
    the smallest one that does, ``parent_conv_id`` that of the node above. ``n_convs``,
    ``n_children`` and ``n_leaves`` count conversations, nodes right below and childless
    nodes in the subtree. ``saved_tokens`` sums over the subtree the words of each
    node's last turn times the conversations that need not repeat it. ``ends_sha256``
    is the digest of the ids that end at the node, ascending and comma-joined.

    A turn without a number comes first, and those with the same number are ordered by
    role and text; repeated turns stay. Missing roles and texts are empty. Turns without
    ``conv_id`` are left out. Without any conversation there is no node.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    paths = materialize(_paths(turns), "paths")
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    if conversations is not None:
        last = last.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
                                .join(last, "conv_id", "left_anti")
                                .withColumn("end", F.struct(*[F.lit(0).cast("bigint").alias(name) for name in NODE])))
    ends = materialize(last.select("conv_id", "end.*"), "ends")

    # Identical conversations become one sequence, expanded once.
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    rising = paths.select("conv_id", *NODE, "up_a", "up_b", "words")
    root = sequences.select("conv_id", *[F.lit(0).cast("bigint").alias(name) for name in (*NODE, "up_a", "up_b", "words")])
    inner = rising.join(sequences.select("conv_id"), "conv_id", "left_semi").select((F.col("depth") - 1).alias("depth"),
                                                                  F.col("up_a").alias("a"), F.col("up_b").alias("b")).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.select("conv_id", "weight").join(leaves, "conv_id", "left")
    expanded = materialize(rising.unionByName(root).join(weighted, "conv_id"), "sequences")
    nodes = materialize(expanded.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"), F.first("words").alias("words")), "nodes")

    # A node's saving stands on the sequence of its smallest conversation, once.
    saved = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    subtree = (expanded.select("conv_id", *NODE).join(saved, ["conv_id", "depth"], "left")
               .withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(below))
               .groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens")))

    above = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").select(*above).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    digests = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        _digest, "depth bigint, a bigint, b bigint, ends_sha256 string")
    return (nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(children, NODE, "left")
            .join(subtree, NODE).join(digests, NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
