"""Physical-plan checks: native expressions only, no all-pairs joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from newsbeat.plans import sentiment, terms, quotes, counts

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sentiment.forecast_next_day, sentiment.investment_report,
                                 terms.match_terms_in_news, terms.term_selection, terms.train_term_nb,
                                 quotes.clean_quote_series, quotes.collect_quotes, counts.merge_counts])
def test_no_python_or_all_pairs_nodes(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert not [node for node in FORBIDDEN if node in text]


def test_flagship_scans_only_needed_columns(spark, data_root):
    text = plan_text(sentiment.forecast_next_day(spark, f"{data_root}/sf0.001"))
    # The count lines' line numbers and the fetch tables are never read.
    assert "line_no" not in text
    assert "fetched_pages" not in text and "news_items" not in text


def test_articles_are_shuffled_before_they_become_ngrams(spark, data_root):
    # A plan is printed from its last step to its first.
    text = plan_text(terms.count_ngrams(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in text[:text.index("Generate explode(concat")]


def steps_above(text: str, step: str) -> list[str]:
    """The lines of the plan's steps that the rows of ``step`` pass afterwards."""
    lines, above = text.splitlines(), []
    at = next(i for i, line in enumerate(lines) if step in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-*("))
    last = depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < last:
            above.append(line)
            last = depth(line)
    return above


@pytest.mark.parametrize("job", [terms.match_terms_in_news, terms.term_contingency, terms.term_chi_square,
                                 terms.term_selection, terms.compare_word_matching])
def test_days_of_a_term_get_rows_only_where_they_are_counted(spark, data_root, job):
    above = steps_above(plan_text(job(spark, f"{data_root}/sf0.001")), "Generate explode(filter")
    assert not [line for line in above if "Exchange hashpartitioning" in line]


@pytest.mark.parametrize("job", [terms.term_chi_square, terms.term_contingency])
def test_news_texts_are_shuffled_in_packs(spark, data_root, job):
    shuffles = re.findall(r"Exchange rangepartitioning\(.*\n.*", plan_text(job(spark, f"{data_root}/sf0.001")))
    assert shuffles and all("MapInArrow" in step and "pack#" in step for step in shuffles)


@pytest.mark.parametrize("job", [terms.term_contingency, terms.compare_word_matching])
def test_counting_days_of_terms_reads_the_vocabulary_once(spark, data_root, job):
    assert len(re.findall(r"FileScan parquet \[symbol#\d+,term#\d+\]", plan_text(job(spark, f"{data_root}/sf0.001")))) == 1


def test_term_model_rows_are_not_shuffled_for_each_class(spark, data_root):
    assert not re.search(r"hashpartitioning\(symbol#\d+, label#\d+, term#\d+", plan_text(terms.train_term_nb(spark, f"{data_root}/sf0.001")))
