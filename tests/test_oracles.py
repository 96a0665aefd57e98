"""Each SQL-stated query equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from newsbeat.plans import counts, market, quotes, sentiment, terms
from tests.conftest import duckdb_rows, rows_of

TABLES = ("index_days", "sentiment_words", "pvalue_lines", "count_lines", "news_items",
          "fetched_pages", "quote_lines")

CASES = {
    "move_threshold": (market.move_threshold, market.MOVE_THRESHOLD_SQL),
    "label_moves": (market.label_moves, market.LABEL_MOVES_SQL),
    "next_trading_label": (market.next_trading_label, market.NEXT_TRADING_LABEL_SQL),
    "align_asof": (market.align_asof, market.ALIGN_ASOF_SQL),
    "align_exact": (market.align_exact, market.ALIGN_EXACT_SQL),
    "recent_prices": (market.recent_prices, market.RECENT_PRICES_SQL),
    "scan_term_counts": (counts.scan_term_counts, counts.SCAN_TERM_COUNTS_SQL),
    "merge_counts": (counts.merge_counts, counts.MERGE_COUNTS_SQL),
    "first_count_per_term": (counts.first_count_per_term, counts.FIRST_COUNT_PER_TERM_SQL),
    "distinct_vocabulary": (counts.distinct_vocabulary, counts.DISTINCT_VOCABULARY_SQL),
    "load_lexicon": (counts.load_lexicon, counts.LOAD_LEXICON_SQL),
    "scan_count_shards": (counts.scan_count_shards, counts.SCAN_COUNT_SHARDS_SQL),
    "merge_count_shards": (counts.merge_count_shards, counts.MERGE_COUNT_SHARDS_SQL),
    "scan_term_counts_tsv": (counts.scan_term_counts_tsv, counts.SCAN_TERM_COUNTS_TSV_SQL),
    "daily_sentiment": (sentiment.daily_sentiment, sentiment.DAILY_SENTIMENT_SQL),
    "sentiment_sums": (sentiment.sentiment_sums, sentiment.SENTIMENT_SUMS_SQL),
    "build_daily_corpus": (terms.build_daily_corpus, terms.BUILD_DAILY_CORPUS_SQL),
    "count_ngrams": (terms.count_ngrams, terms.COUNT_NGRAMS_SQL),
    "strip_accented_chars": (terms.strip_accented_chars, terms.STRIP_ACCENTED_CHARS_SQL),
    "validate_quote_time": (quotes.validate_quote_time, quotes.VALIDATE_QUOTE_TIME_SQL),
    "class_day_totals": (market.class_day_totals, market.CLASS_DAY_TOTALS_SQL),
    "next_day_label_lookup": (market.next_day_label_lookup, market.NEXT_DAY_LABEL_LOOKUP_SQL),
    "sentiment_shares": (sentiment.sentiment_shares, sentiment.SENTIMENT_SHARES_SQL),
    "quantize_sentiment": (sentiment.quantize_sentiment, sentiment.QUANTIZE_SENTIMENT_SQL),
    "net_sentiment": (sentiment.net_sentiment, sentiment.NET_SENTIMENT_SQL),
    "news_lead_lag": (sentiment.news_lead_lag, sentiment.NEWS_LEAD_LAG_SQL),
    "recent_sentiment": (sentiment.recent_sentiment, sentiment.RECENT_SENTIMENT_SQL),
    "join_lexicon": (sentiment.join_lexicon, sentiment.JOIN_LEXICON_SQL),
    "split_labelled_days": (sentiment.split_labelled_days, sentiment.SPLIT_LABELLED_DAYS_SQL),
    "latest_unlabelled_day": (sentiment.latest_unlabelled_day, sentiment.LATEST_UNLABELLED_DAY_SQL),
    "training_examples": (sentiment.training_examples, sentiment.TRAINING_EXAMPLES_SQL),
    "sentiment_by_outcome": (sentiment.sentiment_by_outcome, sentiment.SENTIMENT_BY_OUTCOME_SQL),
    "train_sentiment_nb": (sentiment.train_sentiment_nb, sentiment.TRAIN_SENTIMENT_NB_SQL),
    "predict_direction": (sentiment.predict_direction, sentiment.PREDICT_DIRECTION_SQL),
    "forecast_next_day": (sentiment.forecast_next_day, sentiment.FORECAST_NEXT_DAY_SQL),
    "train_share_nb": (sentiment.train_share_nb, sentiment.TRAIN_SHARE_NB_SQL),
    "share_model_forecast": (sentiment.share_model_forecast, sentiment.SHARE_MODEL_FORECAST_SQL),
    "format_report_values": (sentiment.format_report_values, sentiment.FORMAT_REPORT_VALUES_SQL),
    "scan_term_pvalues": (counts.scan_term_pvalues, counts.SCAN_TERM_PVALUES_SQL),
    "daily_term_bags": (counts.daily_term_bags, counts.DAILY_TERM_BAGS_SQL),
    "sort_counts": (counts.sort_counts, counts.SORT_COUNTS_SQL),
    "match_terms_in_news": (terms.match_terms_in_news, terms.MATCH_TERMS_IN_NEWS_SQL),
    "term_contingency": (terms.term_contingency, terms.TERM_CONTINGENCY_SQL),
    "term_chi_square": (terms.term_chi_square, terms.TERM_CHI_SQUARE_SQL),
    "term_selection": (terms.term_selection, terms.TERM_CHI_SQUARE_SQL),
    "drop_escaped_terms": (terms.drop_escaped_terms, terms.DROP_ESCAPED_TERMS_SQL),
    "select_terms": (terms.select_terms, terms.SELECT_TERMS_SQL),
    "index_vocabulary": (terms.index_vocabulary, terms.INDEX_VOCABULARY_SQL),
    "keep_selected_counts": (terms.keep_selected_counts, terms.KEEP_SELECTED_COUNTS_SQL),
    "fill_term_matrix": (terms.fill_term_matrix, terms.FILL_TERM_MATRIX_SQL),
    "normalize_term_counts": (terms.normalize_term_counts, terms.NORMALIZE_TERM_COUNTS_SQL),
    "train_term_nb": (terms.train_term_nb, terms.TRAIN_TERM_NB_SQL),
    "term_model_forecast": (terms.term_model_forecast, terms.TERM_MODEL_FORECAST_SQL),
    "drop_repeated_quotes": (quotes.drop_repeated_quotes, quotes.DROP_REPEATED_QUOTES_SQL),
    "check_series_identity": (quotes.check_series_identity, quotes.CHECK_SERIES_IDENTITY_SQL),
    "flag_leading_script": (quotes.flag_leading_script, quotes.FLAG_LEADING_SCRIPT_SQL),
    "drop_unchanged_prices": (quotes.drop_unchanged_prices, quotes.DROP_UNCHANGED_PRICES_SQL),
    "clean_quote_series": (quotes.clean_quote_series, quotes.CLEAN_QUOTE_SERIES_SQL),
    "label_keyword_bags": (terms.label_keyword_bags, terms.LABEL_KEYWORD_BAGS_SQL),
    "term_vectors": (terms.term_vectors, terms.TERM_VECTORS_SQL),
    "recommend_strategy": (sentiment.recommend_strategy, sentiment.RECOMMEND_STRATEGY_SQL),
    "vocabulary_overlap": (terms.vocabulary_overlap, terms.VOCABULARY_OVERLAP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got = rows_of(job(spark, data_dir))
    want = duckdb_rows(sql, data_dir, TABLES)
    assert len(got) == len(want)
    assert got == want
