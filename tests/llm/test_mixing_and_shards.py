"""Source mixtures meet their targets, and shards their limit."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from newsbeat.llm.mixing import fit_exponent, mix_sources, plan_mixture, word_count
from newsbeat.llm.sharding import assign_shards, write_shards
from tests.llm.conftest import SCHEMA, prose


@pytest.fixture(scope="module")
def sources(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 20), "en", rng.choices(["web", "news", "books", None], [80, 15, 4, 1])[0]) for i in range(6000)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


def test_exponent_meets_entropy(spark):
    tokens = [1000, 200, 30]
    alpha = fit_exponent(spark.createDataFrame([(t,) for t in tokens], "tokens bigint"), entropy=0.9)
    powered = [(t / sum(tokens)) ** alpha for t in tokens]
    assert -sum(p / sum(powered) * math.log(p / sum(powered)) for p in powered) == pytest.approx(0.9, abs=1e-6)


def test_mixture_has_target_weights_throughout(sources):
    plan = {r.source: r for r in plan_mixture(sources).collect()}
    assert max(r.passes for r in plan.values()) <= 2 + 1e-6 and min(r.passes for r in plan.values()) >= 1 - 1e-6
    mixed = mix_sources(sources).withColumn("tokens", word_count(F.col("text")))
    assert mixed.groupBy("doc_id").count().agg(F.min("count"), F.max("count"), F.count("*")).first() == (1, 2, 6000)
    for part in ("position < 0.5", "position >= 0.5"):
        found = {r.source: r.n for r in mixed.where(part).groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
        for source in ("web", "news", "books"):
            assert found[source] / sum(found.values()) == pytest.approx(plan[source].weight, rel=0.25)


def test_budget_takes_part_of_a_source(sources):
    mixed = mix_sources(sources, max_repetition=None, budget=30_000)
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == pytest.approx(30_000, rel=0.05)


def test_only_full_buckets_split(sources, tmp_path):
    sharded = assign_shards(sources, byte_limit=60_000).persist()
    size = {r.shard: r.n for r in sharded.groupBy("shard").agg(F.sum(F.octet_length("text") + 16).alias("n")).collect()}
    assert sharded.count() == 6000 and max(size.values()) <= 60_000 and len(size) > 4
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    parents = {}
    for name, n in size.items():
        parents[name[:-1]] = parents.get(name[:-1], 0) + n
    deepest = max(map(len, names))
    assert all(n > 60_000 for parent, n in parents.items() if len(parent) == deepest - 1)
    write_shards(sharded, str(tmp_path / "shards"))
    assert sources.sparkSession.read.parquet(str(tmp_path / "shards")).count() == 6000


def test_copies_overflow_into_pages(spark):
    copies = spark.range(3000).select(F.lit(1).alias("doc_id"), F.lit("same text").alias("text"))
    size = assign_shards(copies, byte_limit=10_000).groupBy("shard").agg(F.sum(F.octet_length("text") + 16).alias("n"))
    assert size.agg(F.max("n") <= 10_000, F.sum("n") == 3000 * 25).first() == (True, True)
