"""Every document operator takes odd rows, empty tables and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsbeat.llm.decontamination import drop_leaking
from newsbeat.llm.fertility import drop_unfit, judge
from newsbeat.llm.grading import fit_grades, select_by_grade
from newsbeat.llm.line_dedup import drop_repeated_lines
from newsbeat.llm.mixing import mix_sources
from newsbeat.llm.near_duplicates import drop_near_duplicates, near_duplicates
from newsbeat.llm.sanitising import sanitise
from newsbeat.llm.sharding import assign_shards
from newsbeat.llm.token_files import read_checksums, write_token_files
from tests.llm.conftest import CLASHING


def leaking(docs):
    items = docs.sparkSession.createDataFrame([(1, None), (2, ""), (3, "a question of at least five words")],
                                              "item_id bigint, text string")
    return drop_leaking(docs, items)


def graded(docs):
    none = docs.sparkSession.createDataFrame([], "doc_id bigint, grade int")
    return select_by_grade(docs, fit_grades(docs, none, 3), 1, chance=0.0)


KEEP_ALL = {"sanitise": sanitise, "drop_repeated_lines": drop_repeated_lines, "assign_shards": assign_shards,
            "leaking": leaking, "graded": graded, "judge": lambda docs: judge(docs)[0], "near_duplicates": near_duplicates}


@pytest.mark.parametrize("name", KEEP_ALL)
def test_rows_stay(odd_docs, name):
    done = KEEP_ALL[name](odd_docs)
    assert done.count() == odd_docs.count()
    if name != "near_duplicates":
        assert done.columns[:len(odd_docs.columns)] == odd_docs.columns
        assert done.select(*CLASHING).distinct().collect() == [CLASHING]


@pytest.mark.parametrize("name", [*KEEP_ALL, "mix_sources", "drop_unfit", "drop_near_duplicates"])
def test_empty_table(odd_docs, name):
    operator = KEEP_ALL.get(name) or {"mix_sources": mix_sources, "drop_unfit": drop_unfit,
                                      "drop_near_duplicates": drop_near_duplicates}[name]
    assert operator(odd_docs.where("false")).collect() == []


def test_all_rows_are_mixed(odd_docs):
    assert mix_sources(odd_docs).where("epoch = 'epoch' AND _epoch = 0").count() == odd_docs.count()


def test_only_copies_with_words_go(odd_docs):
    assert drop_near_duplicates(odd_docs).groupBy("doc_id").count().where(F.col("doc_id").isin(1, 2, 3, 4, 5)).count() == 4


def test_empty_table_of_tokens(spark, odd_docs, tmp_path):
    write_token_files(odd_docs.where("false"), str(tmp_path / "none"))
    assert read_checksums(spark, str(tmp_path / "none")).collect() == []
