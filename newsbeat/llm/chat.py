"""Chat texts from logged conversations.

Loggers often store a conversation again after every turn, so the log holds many
snapshots that are mere beginnings of a longer one. Each turn gets a rolling hash
of all turns up to it; a conversation whose last hash is found before the end of
another is such a beginning and is removed by an anti-join. What remains is
rendered with role marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsbeat.operators.partitioning import materialize

#: Turns rendered together. Longer conversations make several rows.
PART_TURNS = 512

#: Opens and closes a turn.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _with_earlier(turns: DataFrame, total: Column, name: str) -> DataFrame:
    """``turns`` with ``total`` over the conversation's stretches before the turn's own as ``name``."""
    before = Window.partitionBy("conversation").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    combine = F.bit_xor if name == "so_far" else F.sum
    stretches = turns.groupBy("conversation", "stretch").agg(total.alias("own")).select(
        "conversation", "stretch", F.coalesce(combine("own").over(before), F.lit(0)).alias(name))
    return turns.join(stretches, ["conversation", "stretch"])


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each turn with its place ``n`` in the conversation and the hash ``prefix`` of all turns up to it.

    Turns are counted and hashed within stretches of turn numbers first, and the
    stretches' totals added, so that a conversation with very many turns is spread
    over many tasks. The hash of a set of placed turns is the exclusive-or of their
    hashes; it depends on places alone, not on how turns are numbered.
    """
    stretch = Window.partitionBy("conversation", "stretch").orderBy("turn", "role", "text")
    placed = _with_earlier(turns.withColumn("place", F.row_number().over(stretch)), F.count(F.lit(1)), "earlier")
    placed = placed.withColumn("n", F.col("earlier") + F.col("place"))
    hashed = placed.withColumn("hash", F.xxhash64("n", "role", "text")).withColumn(
        "inside", F.bit_xor("hash").over(stretch.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return _with_earlier(hashed, F.bit_xor("hash"), "so_far").select(
        "conversation", "role", "text", "n", F.col("so_far").bitwiseXOR(F.col("inside")).alias("prefix"))


def neutral(text: Column) -> Column:
    """Text whose own role marks no longer read as marks."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def format_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each part of each maximal conversation: ``conv_id``, ``part``, ``n_turns`` and the rendered ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read. A conversation that another one begins with is dropped, and of equal
    ones the smallest id stays. Each ``part_turns`` turns make a part, numbered from 0,
    so that no row grows without bound; the texts of a conversation's parts join in
    order. Turn numbers give the order only and may have gaps. An empty table gives
    no rows.

    Exactly repeated turns count once. Several texts with one turn number keep the
    order of role and text. A turn without ``conv_id`` is a conversation of its own,
    and one without a number comes first. Missing roles become ``user``, missing
    texts are empty. Role marks inside texts are broken up.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    # Without an id, a turn is known by its content.
    turns = turns.withColumn("conversation", F.struct(
        "conv_id", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("own")))
    starts = turns.groupBy("conversation").agg(F.min("turn").alias("start"))
    stretch = F.floor((F.col("turn") - F.col("start")) / part_turns)
    turns = turns.join(starts, "conversation").withColumn("stretch", F.coalesce(stretch, F.lit(0)))
    hashed = materialize(_prefix_hashes(turns), "turns")

    last = hashed.groupBy("conversation").agg(F.max(F.struct("n", "prefix")).alias("end"))
    whole = last.groupBy("end").agg(F.min("conversation").alias("conversation")).select("conversation", "end.*")
    inner = (hashed.select("conversation", "n", "prefix").join(last, "conversation").where("n < end.n")
             .select("n", "prefix").distinct())
    maximal = whole.join(inner, ["n", "prefix"], "left_anti").select("conversation")

    turn = F.concat(F.lit(OPEN), F.col("role"), F.lit("\n"), neutral(F.col("text")), F.lit(CLOSE + "\n"))
    part = F.floor((F.col("n") - 1) / part_turns).cast("int").alias("part")
    rendered = hashed.join(maximal, "conversation", "left_semi").groupBy("conversation", part).agg(
        F.count(F.lit(1)).alias("n_turns"), F.array_sort(F.collect_list(F.struct("n", turn.alias("turn")))).alias("turns"))
    return rendered.select("conversation.conv_id", "part", "n_turns", F.array_join("turns.turn", "").alias("text"))
