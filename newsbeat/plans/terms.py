"""Term jobs: corpus, n-grams, chi-square selection, term vectors and the term model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsbeat.functions.text import letter_runs
from newsbeat.operators import bayes, corpus, features, market, selection, word_sets
from newsbeat.operators import counts as count_ops
from newsbeat.operators.partitioning import bounded_broadcast, materialize
from newsbeat.plans import inputs
from newsbeat.plans.counts import PVALUES_CTE, TERM_COUNTS_CTE
from newsbeat.plans.market import asof_cte, labels_cte
from newsbeat.plans.sql import with_ctes
from newsbeat.session import scratch_dir
from newsbeat.sinks.files import pvalue_line, term_count_line, write_lines, write_table

SELECTION_RATE = 0.5   # threshold rate of the term model and chi-square test
# Characters that saved p-value lines hold as they are; a backslash marks escaped ones.
PRINTABLE_ASCII = r"^[\x20-\x5B\x5D-\x7E]*\z"
ALPHA = 0.05           # p-value threshold of term selection


def build_daily_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index's news of a day concatenated in arrival order."""
    return corpus.build_daily_corpus(inputs.news_items(spark, data_dir))


def strip_accented_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored news with the twelve accented letters deleted from summaries."""
    return corpus.strip_summary_accents(inputs.news_items(spark, data_dir))


def count_ngrams(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unigram and bigram counts per index and day.

    With ``out_dir`` the counts are also written as ``((YYYYMMDD,term),n)``
    lines under ``symbol=<S>/kind=unigram`` and ``kind=ngram`` folders.
    """
    counts = corpus.count_ngrams(inputs.news_items(spark, data_dir))
    if out_dir:
        lines = counts.select("symbol", F.when(F.col("gram") == 1, "unigram").otherwise("ngram").alias("kind"),
                              term_count_line().alias("line"))
        write_lines(lines, out_dir, partition_by=["symbol", "kind"], sort_by=["line"])
    return counts


def _vocabulary(spark, data_dir):
    return count_ops.distinct_vocabulary(inputs.ngram_counts(spark, data_dir))


def _stored_vocabulary(spark, data_dir):
    """The vocabulary as a stored table, sorted since terms that begin alike compress well side by side."""
    return materialize(_vocabulary(spark, data_dir).sortWithinPartitions("symbol", "term"), "vocabulary")


def match_terms_in_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, term, news_date) where an n-gram term occurs in that day's lower-cased news."""
    pieces = corpus.article_pieces(inputs.news_items(spark, data_dir))
    return selection.match_terms(_stored_vocabulary(spark, data_dir), pieces)


def term_contingency(spark: SparkSession, data_dir: str, rate: float = SELECTION_RATE,
                     alignment: str = "exact") -> DataFrame:
    """Present / absent news days per term and next-day class.

    By default presence uses exact-date labels (so non-trading days are never
    present) while the class totals use as-of labels, the established test layout;
    ``alignment="asof"`` uses as-of labels for presence too.
    """
    labels = inputs.labels(spark, data_dir, rate)
    days = materialize(inputs.news_days(spark, data_dir), "news-days")
    vocab = _stored_vocabulary(spark, data_dir)
    pieces = corpus.article_pieces(inputs.news_items(spark, data_dir))
    matches = selection.term_days(vocab, pieces, confirm=False)
    if alignment == "asof":
        exact = market.align_asof(days, labels).select("symbol", "news_date", "label")
    else:
        exact = market.align_exact(days, labels)
    totals = market.class_day_totals(days, labels)
    return selection.term_contingency(vocab, matches, exact, totals)


def term_chi_square(spark: SparkSession, data_dir: str, rate: float = SELECTION_RATE,
                    alignment: str = "exact") -> DataFrame:
    """Chi-square statistic and p-value per (symbol, term)."""
    return selection.term_chi_square(term_contingency(spark, data_dir, rate, alignment))


def term_selection(spark: SparkSession, data_dir: str, rate: float = SELECTION_RATE,
                   out_dir: str | None = None) -> DataFrame:
    """Chi-square p-value of every n-gram term; optionally saved as ``('term', p)`` lines per symbol."""
    scores = term_chi_square(spark, data_dir, rate)
    if out_dir:
        write_lines(scores.withColumn("line", pvalue_line()), out_dir,
                    partition_by=["symbol"], sort_by=["term"])
    return scores


def compare_word_matching(spark: SparkSession, data_dir: str, rate: float = SELECTION_RATE,
                          alpha: float = ALPHA) -> DataFrame:
    """Each term's test by whole-word presence beside the substring rule.

    A term that often stands inside longer words owes its p-value to them. Returns the
    news days with the term by either rule, both p-values, and whether only one of them is
    above ``alpha``, so that the choice of rule decides the term's selection.
    """
    labels = inputs.labels(spark, data_dir, rate)
    days = materialize(inputs.news_days(spark, data_dir), "news-days")
    vocab = _stored_vocabulary(spark, data_dir)
    found = selection.term_days(vocab, corpus.article_pieces(inputs.news_items(spark, data_dir)), confirm=False)
    tested = selection.class_presence(vocab, found, market.align_exact(days, labels), market.class_day_totals(days, labels),
                                      {"substring": "true", "word": "as_word"})
    return (tested.select("symbol", "term", "substring_days", "word_days", selection.presence_p_value("substring").alias("p_substring"),
                          selection.presence_p_value("word").alias("p_word"))
            .withColumn("changed", (F.col("p_substring") > alpha) != (F.col("p_word") > alpha)))


def drop_escaped_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.drop_escaped_terms(inputs.pvalues(spark, data_dir)[0])


def select_terms(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    return selection.select_terms(inputs.pvalues(spark, data_dir)[0], alpha)


def keep_selected_counts(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    kept = selection.keep_selected_counts(inputs.ngram_counts(spark, data_dir),
                                          select_terms(spark, data_dir, alpha))
    return kept.select("shard", "line_no", "symbol", "news_date", "term", "n")


def label_keyword_bags(spark: SparkSession, data_dir: str, alpha: float = ALPHA,
                       rate: float = SELECTION_RATE) -> DataFrame:
    """Per day: n-gram pairs whose term has a p-value above ``alpha``, plus the exact-date label."""
    counts = inputs.ngram_counts(spark, data_dir)
    pv = inputs.pvalues(spark, data_dir)[0]
    passing = pv.where(F.col("p_value") > alpha)
    days = counts.select("symbol", "news_date").distinct()
    exact = market.align_exact(days, inputs.labels(spark, data_dir, rate))
    return selection.label_keyword_bags(counts, passing, exact)


def index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector position of every p-value term of each index."""
    return features.index_vocabulary(inputs.pvalues(spark, data_dir)[0])


class TermModelInputs:
    """Vocabulary, selected cells and model days of the term model, built once."""

    def __init__(self, spark: SparkSession, data_dir: str, alpha: float = ALPHA, rate: float = SELECTION_RATE,
                 vocabulary: str = "all", pvalues: DataFrame | None = None):
        # The saved p-values unless the caller has fresh ones.
        pv = inputs.pvalues(spark, data_dir)[0] if pvalues is None else pvalues
        self.selected = selected = selection.select_terms(pv, alpha)
        # By default vectors span every saved term, rejected ones as zero
        # columns; vocabulary="selected" keeps only the selected terms.
        self.vocabulary = selected if vocabulary == "selected" else pv.select("symbol", "term").distinct()
        kept = selection.keep_selected_counts(inputs.ngram_counts(spark, data_dir), selected)
        self.cells = count_ops.first_count_per_term(kept).withColumnRenamed("n", "x")
        self.days = kept.select("symbol", "news_date").distinct()
        self.labelled = market.align_asof(self.days, inputs.labels(spark, data_dir, rate))
        self.train_days = self.labelled.where(F.col("label").isNotNull())


def fill_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TermModelInputs(spark, data_dir)
    return features.fill_term_matrix(t.days, t.vocabulary, t.cells)


def normalize_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TermModelInputs(spark, data_dir)
    return features.normalize_term_counts(t.cells)


def term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TermModelInputs(spark, data_dir)
    return features.term_vectors(t.days, features.index_vocabulary(t.vocabulary), t.cells)


def mine_word_sets(spark: SparkSession, data_dir: str, min_share: float = 0.05, rate: float = SELECTION_RATE) -> DataFrame:
    """Sentiment words that often stand in one article together, tested against the next day's move.

    The sentiment lexicon is small and fixed, so it is looked up by a join that Spark may broadcast.
    """
    news = inputs.news_items(spark, data_dir).select("symbol", "news_date", "title", "summary")
    labelled = market.align_asof(news, inputs.labels(spark, data_dir, rate)).where(F.col("label").isNotNull())
    text = F.lower(F.concat_ws("\n", "title", "summary"))
    words = materialize(labelled.select(F.monotonically_increasing_id().alias("article"), "label",
                                        F.array_distinct(letter_runs(text)).alias("words")), "labelled-articles")
    weighted = inputs.lexicon(spark, data_dir).where("weight <> 0").select(F.col("term").alias("word"))
    found = (words.select("article", F.explode("words").alias("word")).join(weighted, "word")
             .groupBy("article").agg(F.collect_list("word").alias("found")))
    articles = words.select("article", "label").join(found, "article", "left")
    none = F.array().cast("array<string>")
    return word_sets.word_sets(articles.select("label", F.coalesce("found", none).alias("words")), min_share)


def train_term_nb(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  vocabulary: str = "all") -> DataFrame:
    """Term naive Bayes model as a table, one row per (symbol, class, vocabulary term)."""
    t = TermModelInputs(spark, data_dir, vocabulary=vocabulary)
    model = bayes.train_term_nb(t.train_days, t.cells, t.vocabulary)
    if out_dir:
        model.write.mode("overwrite").parquet(out_dir)
    return model


def term_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term-model forecast for each index's latest unlabelled day with selected counts."""
    t = TermModelInputs(spark, data_dir)
    model = bayes.train_term_nb(t.train_days, t.cells, t.vocabulary)
    target = (t.labelled.where(F.col("label").isNull())
              .groupBy("symbol").agg(F.max("news_date").alias("news_date")))
    return bayes.predict_terms(model, target, t.cells).select("symbol", "news_date", "predicted")


def forecast_from_terms(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        alpha: float = ALPHA, rate: float = SELECTION_RATE) -> DataFrame:
    """The whole term-model run: test all n-gram terms, train on those selected and forecast each index's latest open day.

    Terms with a p-value above ``alpha`` that hold only printable ASCII without a
    backslash are selected, as if the p-values had been saved and read again; the others
    stay in the vocabulary. Returns one row per index with a vocabulary; ``predicted`` is
    null without an open day or a training day. The run's ``pvalues`` lines per symbol and its ``model``
    table are written under ``out_dir``, or a scratch folder.
    """
    out_dir = out_dir or scratch_dir(spark, "term-model")
    scores = materialize(term_selection(spark, data_dir, rate), "term-scores")
    write_lines(scores.withColumn("line", pvalue_line()), f"{out_dir}/pvalues", partition_by=["symbol"], sort_by=["term"])
    # Other characters are saved in escaped form, which a selection leaves out.
    saved = scores.withColumn("p_value", F.when(F.col("term").rlike(PRINTABLE_ASCII), F.col("p_value")))
    t = TermModelInputs(spark, data_dir, alpha, rate, pvalues=saved)
    cells = materialize(t.cells, "term-cells")
    days = materialize(market.align_asof(cells.select("symbol", "news_date").distinct(), inputs.labels(spark, data_dir, rate)),
                       "term-days")
    # The scores hold each term once.
    write_table(bayes.train_term_nb(days.where("label IS NOT NULL"), cells, scores.select("symbol", "term")), f"{out_dir}/model")
    model = spark.read.parquet(f"{out_dir}/model")
    by_symbol = days.groupBy("symbol").agg(F.count("label").alias("training_days"),
                                           F.max(F.when(F.col("label").isNull(), F.col("news_date"))).alias("news_date"))
    open_days = by_symbol.where("news_date IS NOT NULL").select("symbol", "news_date")
    open_cells = cells.join(F.broadcast(open_days), ["symbol", "news_date"], "left_semi")
    # One day's terms of each index: few, so the model is not shuffled for them.
    asked = bounded_broadcast(open_cells.select("symbol", "term").distinct())
    predicted = bayes.predict_terms(model.join(asked, ["symbol", "term"], "left_semi"), open_days, open_cells)
    sizes = saved.groupBy("symbol").agg(F.count(F.lit(1)).alias("vocabulary"), F.count_if(F.col("p_value") > alpha).alias("selected"))
    return (sizes.join(by_symbol, "symbol", "left").join(predicted, ["symbol", "news_date"], "left")
            .select("symbol", "vocabulary", "selected",
                    F.coalesce("training_days", F.lit(0)).alias("training_days"), "news_date", "predicted"))


def term_model_accuracy(spark: SparkSession, data_dir: str, holdout: float = 0.2) -> DataFrame:
    """Held-out accuracy of the term model per index.

    Each index's labelled model days are ordered by date; the latest
    ``holdout`` share is held out, the model is trained on the earlier days
    and scored on the held-out ones. Returns ``symbol, train_days, test_days,
    correct, accuracy``; an index with no earlier day has a null prediction,
    which counts as wrong.
    """
    t = TermModelInputs(spark, data_dir)
    by_date = Window.partitionBy("symbol").orderBy("news_date")
    ranked = (t.train_days.select("symbol", "news_date", "label")
              .withColumn("_pos", F.row_number().over(by_date))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))))
    is_test = F.col("_pos") > F.floor(F.col("_n") * (1 - holdout))
    train, test = ranked.where(~is_test), ranked.where(is_test)
    model = bayes.train_term_nb(train.select("symbol", "news_date", "label"), t.cells, t.vocabulary)
    predicted = bayes.predict_terms(model, test, t.cells)
    scored = test.join(predicted, ["symbol", "news_date"], "left")
    train_counts = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("train_days"))
    return (scored.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("test_days"),
                 F.count_if(F.col("predicted") == F.col("label")).alias("correct"))
            .join(train_counts, "symbol", "left")
            .select("symbol", F.coalesce("train_days", F.lit(0)).alias("train_days"), "test_days", "correct",
                    (F.col("correct") / F.col("test_days")).alias("accuracy")))


def vocabulary_overlap(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Per index: saved p-value terms, n-gram count terms, and how many coincide.

    The term model only sees counts of selected p-value terms, so this tells
    whether a term model can be trained at all for an index. Returns
    ``symbol, pvalue_terms, selected_terms, ngram_terms, shared_terms,
    shared_selected_terms``.
    """
    pv = inputs.pvalues(spark, data_dir)[0].select("symbol", "term").distinct()
    selected = selection.select_terms(inputs.pvalues(spark, data_dir)[0], alpha).withColumn("_sel", F.lit(True))
    ngram = _vocabulary(spark, data_dir).withColumn("_ngram", F.lit(True))
    both = (pv.withColumn("_pv", F.lit(True))
            .join(selected, ["symbol", "term"], "full")
            .join(ngram, ["symbol", "term"], "full"))
    return (both.groupBy("symbol")
            .agg(F.count_if(F.col("_pv")).alias("pvalue_terms"),
                 F.count_if(F.col("_sel")).alias("selected_terms"),
                 F.count_if(F.col("_ngram")).alias("ngram_terms"),
                 F.count_if(F.col("_pv") & F.col("_ngram")).alias("shared_terms"),
                 F.count_if(F.col("_sel") & F.col("_ngram")).alias("shared_selected_terms")))


# DuckDB statements of the same results over the raw tables, used as test oracles.
BUILD_DAILY_CORPUS_SQL = """
SELECT symbol, news_date, CAST(count(*) AS BIGINT) AS n_articles,
       string_agg(piece, '' ORDER BY stored_at, item_id) AS text
FROM (
  SELECT symbol, news_date, stored_at, item_id,
         CASE WHEN feed = 'search'
                   AND row_number() OVER (PARTITION BY symbol, news_date ORDER BY stored_at, item_id) > 1
              THEN chr(10) ELSE '' END || title || chr(10) || coalesce(summary, '') || chr(10) AS piece
  FROM news_items)
GROUP BY symbol, news_date
"""

COUNT_NGRAMS_SQL = r"""
WITH pieces AS (
  SELECT symbol, news_date, regexp_extract_all(lower(title), '\p{L}+') AS toks FROM news_items
  UNION ALL
  SELECT symbol, news_date, regexp_extract_all(lower(summary), '\p{L}+') FROM news_items WHERE summary IS NOT NULL
), grams AS (
  SELECT symbol, news_date, unnest(toks) AS term, 1 AS gram FROM pieces
  UNION ALL
  SELECT symbol, news_date, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])), 2
  FROM pieces WHERE len(toks) >= 2
)
SELECT symbol, news_date, term, CAST(gram AS INTEGER) AS gram, CAST(count(*) AS BIGINT) AS n
FROM grams GROUP BY ALL
"""

STRIP_ACCENTED_CHARS_SQL = """
SELECT item_id, title, translate(summary, 'àäíçõôéèóüăâ', '') AS summary FROM news_items
"""

_CORPUS_CTE = """
corpus AS (
  SELECT symbol, news_date,
         lower(string_agg(piece, '' ORDER BY stored_at, item_id)) AS text
  FROM (
    SELECT symbol, news_date, stored_at, item_id,
           CASE WHEN feed = 'search'
                     AND row_number() OVER (PARTITION BY symbol, news_date ORDER BY stored_at, item_id) > 1
                THEN chr(10) ELSE '' END || title || chr(10) || coalesce(summary, '') || chr(10) AS piece
    FROM news_items)
  GROUP BY symbol, news_date
),
vocab AS (SELECT DISTINCT symbol, term FROM term_counts WHERE kind = 'ngram'),
matches AS (
  SELECT v.symbol, v.term, c.news_date FROM vocab v JOIN corpus c USING (symbol)
  WHERE length(v.term) > 0 AND contains(c.text, v.term)
)"""

MATCH_TERMS_IN_NEWS_SQL = with_ctes(TERM_COUNTS_CTE, _CORPUS_CTE) + """
SELECT symbol, term, news_date FROM matches
"""

_CONTINGENCY_CTE = with_ctes(TERM_COUNTS_CTE, _CORPUS_CTE, labels_cte(0.5)) + """,
news_days AS (SELECT DISTINCT symbol, news_date FROM news_items),
exact AS (
  SELECT n.symbol, n.news_date, x.next_label AS label
  FROM news_days n LEFT JOIN (
    SELECT symbol, trade_date, lead(label) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_label FROM labels) x
  ON x.symbol = n.symbol AND x.trade_date = n.news_date
)""" + asof_cte("aligned", "news_days") + """,
second AS (
  SELECT symbol, label AS second_label FROM (
    SELECT symbol, label, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn FROM labels)
  WHERE rn = 2
),
classed AS (
  SELECT a.symbol, CASE WHEN a.news_date < f.first_day THEN s.second_label ELSE a.label END AS label
  FROM aligned a JOIN firsts f USING (symbol) LEFT JOIN second s USING (symbol)
),
totals AS (SELECT symbol, label, count(*) AS days FROM classed WHERE label IS NOT NULL GROUP BY ALL),
grid AS (SELECT v.symbol, v.term, l.label FROM vocab v, (SELECT unnest(['UP', 'UNCHANGE', 'DOWN']) AS label) l),
present AS (
  SELECT m.symbol, m.term, e.label, count(*) AS present
  FROM matches m JOIN exact e USING (symbol, news_date) WHERE e.label IS NOT NULL GROUP BY ALL
),
contingency AS (
  SELECT g.symbol, g.term, g.label, CAST(coalesce(p.present, 0) AS BIGINT) AS present,
         CAST(coalesce(t.days, 0) - coalesce(p.present, 0) AS BIGINT) AS absent
  FROM grid g LEFT JOIN present p USING (symbol, term, label) LEFT JOIN totals t USING (symbol, label)
),
chi AS (
  SELECT symbol, term,
         greatest(max(present) FILTER (label = 'UP'), 1)::DOUBLE AS a1, greatest(max(absent) FILTER (label = 'UP'), 1)::DOUBLE AS b1,
         greatest(max(present) FILTER (label = 'UNCHANGE'), 1)::DOUBLE AS a2, greatest(max(absent) FILTER (label = 'UNCHANGE'), 1)::DOUBLE AS b2,
         greatest(max(present) FILTER (label = 'DOWN'), 1)::DOUBLE AS a3, greatest(max(absent) FILTER (label = 'DOWN'), 1)::DOUBLE AS b3
  FROM contingency GROUP BY symbol, term
),
chi2 AS (
  SELECT symbol, term,
         (a1 - (a1 + b1) * (a1 + a2 + a3) / (a1 + a2 + a3 + b1 + b2 + b3)) ** 2 / ((a1 + b1) * (a1 + a2 + a3) / (a1 + a2 + a3 + b1 + b2 + b3))
       + (b1 - (a1 + b1) * (b1 + b2 + b3) / (a1 + a2 + a3 + b1 + b2 + b3)) ** 2 / ((a1 + b1) * (b1 + b2 + b3) / (a1 + a2 + a3 + b1 + b2 + b3))
       + (a2 - (a2 + b2) * (a1 + a2 + a3) / (a1 + a2 + a3 + b1 + b2 + b3)) ** 2 / ((a2 + b2) * (a1 + a2 + a3) / (a1 + a2 + a3 + b1 + b2 + b3))
       + (b2 - (a2 + b2) * (b1 + b2 + b3) / (a1 + a2 + a3 + b1 + b2 + b3)) ** 2 / ((a2 + b2) * (b1 + b2 + b3) / (a1 + a2 + a3 + b1 + b2 + b3))
       + (a3 - (a3 + b3) * (a1 + a2 + a3) / (a1 + a2 + a3 + b1 + b2 + b3)) ** 2 / ((a3 + b3) * (a1 + a2 + a3) / (a1 + a2 + a3 + b1 + b2 + b3))
       + (b3 - (a3 + b3) * (b1 + b2 + b3) / (a1 + a2 + a3 + b1 + b2 + b3)) ** 2 / ((a3 + b3) * (b1 + b2 + b3) / (a1 + a2 + a3 + b1 + b2 + b3))
         AS chi2
  FROM chi
)"""

TERM_CONTINGENCY_SQL = _CONTINGENCY_CTE + """
SELECT symbol, term, label, present, absent FROM contingency
"""

TERM_CHI_SQUARE_SQL = _CONTINGENCY_CTE + """
SELECT symbol, term, chi2, exp(-chi2 / 2) AS p_value FROM chi2
"""

DROP_ESCAPED_TERMS_SQL = PVALUES_CTE + r"""
SELECT symbol, term, p_value FROM pvalues WHERE NOT contains(term, '\')
"""

SELECT_TERMS_SQL = PVALUES_CTE + r"""
SELECT DISTINCT symbol, term FROM pvalues WHERE NOT contains(term, '\') AND p_value > 0.05
"""

INDEX_VOCABULARY_SQL = PVALUES_CTE + """
SELECT symbol, term, CAST(row_number() OVER (PARTITION BY symbol ORDER BY term) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT symbol, term FROM pvalues)
"""

_TERM_MODEL_CTE = with_ctes(TERM_COUNTS_CTE, PVALUES_CTE, labels_cte(0.5)) + r""",
vocab AS (SELECT DISTINCT symbol, term FROM pvalues),
selected AS (SELECT DISTINCT symbol, term FROM pvalues WHERE NOT contains(term, '\') AND p_value > 0.05),
kept AS (SELECT c.* FROM term_counts c SEMI JOIN selected s USING (symbol, term) WHERE c.kind = 'ngram'),
cells AS (
  SELECT symbol, news_date, term, n AS x FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, news_date, term ORDER BY shard, line_no) AS rn FROM kept)
  WHERE rn = 1
),
model_days AS (SELECT DISTINCT symbol, news_date FROM kept)""" + asof_cte("lab", "model_days") + """,
vsize AS (SELECT symbol, count(*) AS v FROM vocab GROUP BY symbol),
pc AS (SELECT symbol, label, count(*) AS n_c FROM lab WHERE label IS NOT NULL GROUP BY ALL),
priors AS (
  SELECT symbol, label,
         ln((n_c + 1) / (sum(n_c) OVER (PARTITION BY symbol) + count(*) OVER (PARTITION BY symbol))) AS log_prior
  FROM pc
),
sums AS (
  SELECT c.symbol, l.label, c.term, sum(c.x) AS s_cj
  FROM cells c JOIN lab l USING (symbol, news_date) WHERE l.label IS NOT NULL GROUP BY ALL
),
class_sums AS (SELECT symbol, label, sum(s_cj) AS s_c FROM sums GROUP BY ALL),
model AS (
  SELECT p.symbol, p.label, v.term, p.log_prior,
         ln((coalesce(s.s_cj, 0) + 1) / (coalesce(cs.s_c, 0) + z.v)) AS log_theta
  FROM priors p JOIN vocab v USING (symbol) JOIN vsize z USING (symbol)
  LEFT JOIN sums s ON s.symbol = p.symbol AND s.label = p.label AND s.term = v.term
  LEFT JOIN class_sums cs ON cs.symbol = p.symbol AND cs.label = p.label
)"""

KEEP_SELECTED_COUNTS_SQL = _TERM_MODEL_CTE + """
SELECT shard, line_no, symbol, news_date, term, n FROM kept
"""

FILL_TERM_MATRIX_SQL = _TERM_MODEL_CTE + """
SELECT d.symbol, d.news_date, v.term, CAST(coalesce(c.x, 0) AS BIGINT) AS x
FROM model_days d JOIN vocab v USING (symbol)
LEFT JOIN cells c ON c.symbol = d.symbol AND c.news_date = d.news_date AND c.term = v.term
"""

NORMALIZE_TERM_COUNTS_SQL = _TERM_MODEL_CTE + """
SELECT symbol, news_date, term, x / sum(x) OVER (PARTITION BY symbol, news_date) AS share
FROM cells WHERE x <> 0
"""

TRAIN_TERM_NB_SQL = _TERM_MODEL_CTE + """
SELECT symbol, label, term, log_prior, log_theta FROM model
"""

TERM_MODEL_FORECAST_SQL = _TERM_MODEL_CTE + f""",
target AS (SELECT symbol, max(news_date) AS news_date FROM lab WHERE label IS NULL GROUP BY symbol),
scored AS (
  SELECT t.symbol, t.news_date, p.label,
         p.log_prior + coalesce((SELECT sum(c.x * m.log_theta) FROM cells c JOIN model m
                                   ON m.symbol = c.symbol AND m.term = c.term
                                 WHERE c.symbol = t.symbol AND c.news_date = t.news_date AND m.label = p.label), 0) AS score
  FROM target t LEFT JOIN priors p USING (symbol)
)
SELECT symbol, news_date, label AS predicted FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY score DESC NULLS LAST,
                                        CASE label WHEN 'UP' THEN 3 WHEN 'UNCHANGE' THEN 2 WHEN 'DOWN' THEN 1 ELSE 0 END DESC) AS rn
  FROM scored) WHERE rn = 1
"""

LABEL_KEYWORD_BAGS_SQL = with_ctes(TERM_COUNTS_CTE, PVALUES_CTE, labels_cte(0.5)) + """,
ngram AS (SELECT * FROM term_counts WHERE kind = 'ngram'),
passing AS (SELECT DISTINCT symbol, term FROM pvalues WHERE p_value > 0.05),
bag_days AS (SELECT DISTINCT symbol, news_date FROM ngram),
nxt AS (SELECT symbol, trade_date, lead(label) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_label
        FROM labels),
bags AS (
  SELECT d.symbol, d.news_date,
         coalesce(list_sort(list({'term': c.term, 'n': c.n}) FILTER (WHERE c.term IS NOT NULL)), []) AS terms
  FROM bag_days d LEFT JOIN (SELECT n.* FROM ngram n SEMI JOIN passing p USING (symbol, term)) c
    ON c.symbol = d.symbol AND c.news_date = d.news_date
  GROUP BY d.symbol, d.news_date
)
SELECT b.symbol, b.news_date, x.next_label AS label, b.terms
FROM bags b LEFT JOIN nxt x ON x.symbol = b.symbol AND x.trade_date = b.news_date
"""

TERM_VECTORS_SQL = _TERM_MODEL_CTE + """,
idx AS (SELECT symbol, term, row_number() OVER (PARTITION BY symbol ORDER BY term) - 1 AS idx FROM vocab)
SELECT d.symbol, d.news_date, CAST(z.v AS INTEGER) AS size,
       coalesce(list(CAST(i.idx AS INTEGER) ORDER BY i.idx) FILTER (WHERE c.x <> 0), []) AS indices,
       coalesce(list(CAST(c.x AS DOUBLE) ORDER BY i.idx) FILTER (WHERE c.x <> 0), []) AS values
FROM model_days d JOIN vsize z USING (symbol)
LEFT JOIN cells c ON c.symbol = d.symbol AND c.news_date = d.news_date
LEFT JOIN idx i ON i.symbol = c.symbol AND i.term = c.term
GROUP BY d.symbol, d.news_date, z.v
"""

VOCABULARY_OVERLAP_SQL = with_ctes(TERM_COUNTS_CTE, PVALUES_CTE) + r""",
pv AS (SELECT DISTINCT symbol, term, true AS in_pv FROM pvalues),
sel AS (SELECT DISTINCT symbol, term, true AS in_sel FROM pvalues WHERE NOT contains(term, '\') AND p_value > 0.05),
ng AS (SELECT DISTINCT symbol, term, true AS in_ng FROM term_counts WHERE kind = 'ngram'),
allterms AS (SELECT symbol, term FROM pv UNION SELECT symbol, term FROM ng)
SELECT a.symbol,
       CAST(count(pv.in_pv) AS BIGINT) AS pvalue_terms,
       CAST(count(sel.in_sel) AS BIGINT) AS selected_terms,
       CAST(count(ng.in_ng) AS BIGINT) AS ngram_terms,
       CAST(count(*) FILTER (WHERE pv.in_pv AND ng.in_ng) AS BIGINT) AS shared_terms,
       CAST(count(*) FILTER (WHERE sel.in_sel AND ng.in_ng) AS BIGINT) AS shared_selected_terms
FROM allterms a LEFT JOIN pv USING (symbol, term) LEFT JOIN sel USING (symbol, term) LEFT JOIN ng USING (symbol, term)
GROUP BY a.symbol
"""
