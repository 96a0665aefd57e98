"""Corpus preparation from raw documents to shards, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before it kept. :func:`run` writes every stage's result as Parquet and reads
it again, so a stage can be inspected and lost executors never cost more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsbeat.llm.decontamination import drop_leaking
from newsbeat.llm.fertility import drop_unfit
from newsbeat.llm.mixing import mix_sources
from newsbeat.llm.near_duplicates import drop_near_duplicates
from newsbeat.llm.sharding import assign_shards
from newsbeat.operators.partitioning import materialize
from newsbeat.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short and repetitive texts and those outside their language's usual token measures."""
    return drop_unfit(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark, up to a fifth of their words edited."""
    return drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Raise small sources towards equal weight by repeating their documents, up to twice."""
    return mix_sources(docs).select(*docs.columns)


def split_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name each document's shard of at most 64 MB."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mixture", mix_to_weights),
    ("shards", split_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
