"""Jobs that apply the corpus operators to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm import fertility
from newsbeat.llm.chat import format_conversations
from newsbeat.llm.decontamination import leaked_items
from newsbeat.llm.grading import fit_grades, grade
from newsbeat.llm.language_model import score_texts, train_language_model
from newsbeat.llm.line_dedup import drop_repeated_lines
from newsbeat.llm.mixing import mix_sources
from newsbeat.llm.near_duplicates import near_duplicates
from newsbeat.llm.sanitising import KINDS, sanitise
from newsbeat.llm.sharding import assign_shards
from newsbeat.llm.token_files import read_checksums, write_token_files
from newsbeat.session import scratch_dir
from newsbeat.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles; the smallest id of each is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=2).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept")


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base text counts, tokeniser measures and the quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged, measures, fit = fertility.judge(docs, keep=["doc_id"])
    m = judged.select("doc_id", f"{measures}.*", fertility.base_failed(measures).alias("base_failed"), fit)
    return m.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    m[fit].alias("kept"), "n_tokens", "chars_per_token", "byte_share", "entropy")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, those of small sources repeated up to twice, placed to mix at the target weights."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the names of their shards of at most 64 MB."""
    return assign_shards(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document and benchmark item that a passage of the document repeats, with the word edits between them."""
    docs = read_table(spark, data_dir, "documents")
    leaks = leaked_items(read_table(spark, data_dir, "benchmark"), F.col("text"))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document, and the SHA-256 of its text without lines that an earlier document has."""
    done = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "lines.*", F.sha2(F.encode("text", "utf-8"), 256).alias("kept_sha256"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest version of every logged conversation, rendered with role marks."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and return each one's place, size and checksum as read back from them."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_checksums(spark, path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with the terms that give it away."""
    found = sanitise(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s.kind != "term")
    return found.select("doc_id", *[of_kind(kind) for kind in KINDS if kind != "term"],
                        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), of_kind("term"))


def expected_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade and its chance of the best one: good and not toxic.

    A document's rating has a point for quality and one for not being toxic.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratings = read_table(spark, data_dir, "labels").selectExpr("doc_id", "quality + 1 - toxic AS grade")
    graded = docs.select("doc_id", grade(fit_grades(docs, ratings, n_grades=3), F.col("text")).alias("g"))
    best = F.col("g.tail")[1]
    return graded.select("doc_id", F.col("g.expected").alias("expected_grade"), best.alias("best_chance"),
                         (best >= 0.5).alias("kept"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a language model trained on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
