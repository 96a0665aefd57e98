"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent and normalised. At
exponent 1 sources keep their shares; towards 0 small sources gain weight. The
exponent is found by bisection, so that the mixture reaches a wanted entropy or
repeats no source more often than allowed. A source then gives whole passes over
its documents and, for the rest of its budget, the first blocks of one more
permutation of its blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from newsbeat.llm.frames import free_name
from newsbeat.operators.partitioning import materialize

#: Blocks of a source; a partial pass ends between two of them.
BLOCKS = 4096

#: Halvings evaluated by one pass over the sources, and passes.
LEVELS, PASSES = 6, 5


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of its tokens; at least 1, so that every row has a weight."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.greatest(words, F.lit(1)).cast("bigint")


def _powers(alphas: list[float]) -> list[Column]:
    """For each exponent the sum of powered shares and the sum needed for the entropy, exact whatever the order."""
    out = []
    for i, alpha in enumerate(alphas):
        powered = F.pow("share", F.lit(alpha))
        out += [F.sum(powered.cast("decimal(30,18)")).cast("double").alias(f"z{i}"),
                F.sum((powered * alpha * F.log("share")).cast("decimal(30,18)")).cast("double").alias(f"l{i}")]
    return out


def _bisect(shares: DataFrame, too_flat) -> tuple[float, float]:
    """The exponents just below and above the point up to which ``too_flat(exponent, z, l)`` holds.

    The sources are never gathered: each pass over them evaluates all midpoints
    of several halvings in one aggregation.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        steps = 2 ** LEVELS
        alphas = [low + (high - low) * i / steps for i in range(steps + 1)]
        row = shares.agg(*_powers(alphas)).first()
        flat = sum(too_flat(a, row[2 * i], row[2 * i + 1]) for i, a in enumerate(alphas))
        low, high = alphas[max(0, flat - 1)], alphas[min(flat, steps)]
        if low == high or not flat:
            return low, low if not flat else high
    return low, high


def fit_exponent(sources: DataFrame, entropy: float | None = None, max_repetition: float | None = None,
                 budget: int | None = None) -> float:
    """The exponent from 0 to 1 at which the mixture of ``sources (tokens)`` meets its target.

    ``entropy`` is in nats: the largest exponent whose mixture has at least this
    entropy, or 0 if none has. ``max_repetition`` bounds the passes over any
    source in a mixture of ``budget`` tokens, or of one pass over the largest
    source: the smallest exponent within it, or 1 if none is. With both, the
    repetition limit wins.
    """
    total, fewest, most = sources.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not total or fewest == most:
        return 1.0
    shares = sources.select((F.col("tokens") / F.lit(float(total))).alias("share"))
    found = 0.0
    if entropy is not None:
        # H = log z - (sum of p^a * a * log p) / z, which falls as the exponent grows.
        found = _bisect(shares, lambda alpha, z, l: math.log(z) - l / z >= entropy)[0]
    if max_repetition is not None:
        def too_often(alpha: float, z: float, _: float) -> bool:
            scale = budget / (total * z) if budget else (most / total) ** (1 - alpha)
            return (fewest / total) ** (alpha - 1) * scale > max_repetition
        found = max(found, _bisect(shares, too_often)[1])
    return found


def _position(seed: int, source: str, epoch: Column, block: Column) -> Column:
    """A block's place in its source's permutation for one pass, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), source, epoch.cast("int"), block.cast("int")), 11) / F.lit(2.0 ** 53)


def plan_mixture(docs: DataFrame, entropy: float | None = None, max_repetition: float | None = 2.0,
                 budget: int | None = None, seed: int = 0, source_column: str = "source",
                 text_column: str = "text", id_column: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """One row for each source: its tokens, weight, whole passes and where its last, partial pass ends.

    Without a ``budget`` of tokens, the mixture is the smallest that reads every
    document at least once. A partial pass takes whole blocks while more than half
    of a block is left to take.
    """
    tokens = word_count(F.col(text_column)) if tokens is None else tokens
    blocks = materialize(
        docs.groupBy(F.col(source_column).alias("source"), _block(id_column, text_column).alias("block"))
        .agg(F.sum(tokens).alias("tokens")), "blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = fit_exponent(sources, entropy, max_repetition, budget)
    total = sources.agg(F.sum("tokens").cast("double").alias("all"), F.max("tokens").cast("double").alias("most")).first()
    everything, most = total["all"] or 1.0, total["most"] or 1.0
    powered = F.pow(F.col("tokens") / everything, F.lit(exponent))
    norm = sources.agg(F.sum(powered.cast("decimal(30,18)")).cast("double")).first()[0] or 1.0
    # The largest source is repeated least, so one pass over it sets the smallest whole mixture.
    budget = budget if budget is not None else most / ((most / everything) ** exponent / norm)
    plan = sources.withColumn("weight", powered / norm).withColumn(
        "passes", F.round(F.col("weight") * budget / F.col("tokens"), 9))
    plan = plan.withColumn("whole", F.floor("passes").cast("int"))
    part = blocks.join(plan.select(F.col("source").alias("s"), "whole", (F.col("passes") - F.col("whole")).alias("rest"),
                                   F.col("tokens").alias("all")), F.col("source").eqNullSafe(F.col("s")))
    part = part.withColumn("at", _position(seed, "source", F.col("whole"), F.col("block")))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("at", "block")) - F.col("tokens") / 2
    last = (part.withColumn("before", before).where(F.col("before") < F.col("rest") * F.col("all"))
            .groupBy("source").agg(F.max("at").alias("last")))
    return materialize(
        plan.join(last.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
        .select("source", "tokens", "weight", "passes", "whole", F.coalesce("last", F.lit(-1.0)).alias("last")), "mixture")


def _block(id_column: str, text_column: str) -> Column:
    return F.pmod(F.xxhash64(id_column, text_column), F.lit(BLOCKS)).cast("int")


def mix_sources(docs: DataFrame, seed: int = 0, source_column: str = "source", text_column: str = "text",
                id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` repeated to the weights of :func:`plan_mixture`, with ``epoch`` and ``position``.

    ``epoch`` numbers the passes over a source. ``position``, from 0 to 1, spreads
    each source evenly over the mixture, in a new permutation of its blocks for
    each pass: in order of position, every part of the mixture has the target
    weights. A row's text and values never change.

    Rows without a source form a source of their own. Null and empty texts count
    as one token. Repeated rows are repeated alike. An empty table gives an empty
    result. Columns of ``docs`` named like the new ones stay, and the new ones get
    underscores before their names.
    """
    plan = plan_mixture(docs, seed=seed, source_column=source_column, text_column=text_column, id_column=id_column,
                        **options)
    names = {c: free_name(docs, f"mixture_{c}") for c in plan.columns}
    plan = plan.select(*[F.col(c).alias(n) for c, n in names.items()])
    epoch, position, block = free_name(docs, "epoch"), free_name(docs, "position"), free_name(docs, "mixture_block")
    whole, last = F.col(names["whole"]), F.col(names["last"])
    joined = docs.withColumn(block, _block(id_column, text_column)).join(
        plan, F.col(source_column).eqNullSafe(F.col(names["source"])))
    extra = (_position(seed, source_column, whole, F.col(block)) <= last).cast("int")
    times = whole + extra
    repeated = joined.where(times > 0).withColumn(epoch, F.explode(F.sequence(F.lit(0), times - 1)))
    at = (F.col(epoch) + _position(seed, source_column, F.col(epoch), F.col(block))) / F.col(names["passes"])
    return repeated.withColumn(position, at).select(*docs.columns, epoch, position)
