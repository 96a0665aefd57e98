"""Sentiment scoring, the sentiment models, the forecast and the report.

The flagship, :func:`forecast_next_day`, is one lazy plan: parse unigram count
lines, join the lexicon, sum per news day, look up each day's next-day label in
the calendar, train one naive Bayes model per index with a grouped aggregation,
and score the latest unlabelled day. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsbeat.operators import backtest, bayes, corpus, leads, market, report, sentiment
from newsbeat.operators.partitioning import materialize
from newsbeat.plans import inputs, news
from newsbeat.plans.counts import TAB_COUNTS_CTE, TERM_COUNTS_CTE
from newsbeat.plans.market import INDEX_DAYS_CTE, asof_cte, labels_cte
from newsbeat.plans.sql import with_ctes
from newsbeat.sinks.files import write_lines, write_table
from newsbeat.sources import lines

FORECAST_RATE = 0.1   # threshold rate of the sentiment forecast
SHARE_RATE = 0.5      # threshold rate of the percentage model


def join_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram count rows with their lexicon weight and weighted contribution."""
    return sentiment.join_lexicon(inputs.unigram_counts(spark, data_dir), inputs.lexicon(spark, data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and absolute negative lexicon sums per index and news day."""
    return sentiment.daily_sentiment(inputs.unigram_counts(spark, data_dir), inputs.lexicon(spark, data_dir))


def news_lead_lag(spark: SparkSession, data_dir: str, most_lag: int = 5) -> DataFrame:
    """How each index's news sentiment goes along with every index's changes some index days earlier or later."""
    return leads.lead_lag(daily_sentiment(spark, data_dir), inputs.index_days(spark, data_dir), most_lag)


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_shares(daily_sentiment(spark, data_dir))


def quantize_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.quantize_sentiment(sentiment_shares(spark, data_dir))


def net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.net_sentiment(daily_sentiment(spark, data_dir))


def recent_sentiment(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    return sentiment.recent_sentiment(daily_sentiment(spark, data_dir), k)


def sentiment_sums(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Signed daily sums from tab-form sums shards.

    With ``out_dir`` the previous output is replaced by per-symbol, date-sorted
    ``YYYYMMDD<TAB>positive<TAB>negative`` lines.
    """
    tab = lines.parse_tab_counts(inputs.count_lines(spark, data_dir))[0]
    sums = sentiment.sentiment_sums(tab, inputs.lexicon(spark, data_dir))
    if out_dir:
        write_lines(sentiment.sentiment_tsv_line(sums), out_dir,
                    partition_by=["symbol"], sort_by=["news_date"])
    return sums


def labelled_days(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE) -> DataFrame:
    """Daily sentiment with each day's as-of next-day label."""
    daily = daily_sentiment(spark, data_dir)
    return market.align_asof(daily, inputs.labels(spark, data_dir, rate))


def split_labelled_days(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE) -> DataFrame:
    """Every sentiment day in part ``train`` (label known) or ``predict``."""
    return labelled_days(spark, data_dir, rate).select(
        "symbol", "news_date", "label",
        F.when(F.col("label").isNotNull(), "train").otherwise("predict").alias("part"))


def _latest_open_day(days: DataFrame) -> DataFrame:
    """Per symbol, the newest day without a label, with its scores."""
    return (days.where(F.col("label").isNull())
            .groupBy("symbol")
            .agg(F.max_by(F.struct("news_date", "positive", "negative"), "news_date").alias("d"))
            .select("symbol", "d.news_date", "d.positive", "d.negative"))


def latest_unlabelled_day(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE) -> DataFrame:
    """Each index's newest sentiment day without a next-day label, the day to forecast."""
    return _latest_open_day(labelled_days(spark, data_dir, rate))


def training_examples(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE) -> DataFrame:
    """Labelled days with features ``[positive, negative]`` and class code 1/2/3."""
    return (labelled_days(spark, data_dir, rate).where(F.col("label").isNotNull())
            .select("symbol", "news_date", "label", bayes.class_code(F.col("label")).alias("code"),
                    F.array("positive", "negative").alias("features")))


def sentiment_by_outcome(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE) -> DataFrame:
    """Scatter points of labelled days coloured by next-day class."""
    return (labelled_days(spark, data_dir, rate).where(F.col("label").isNotNull())
            .select("symbol", "news_date", "positive", "negative", "label",
                    report.class_color(F.col("label")).alias("color")))


def train_sentiment_nb(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE) -> DataFrame:
    """Per-index naive Bayes parameters on raw (positive, negative) scores."""
    days = labelled_days(spark, data_dir, rate).where(F.col("label").isNotNull())
    return bayes.train_pair_nb(days)


def predict_direction(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE) -> DataFrame:
    """The sentiment model's most likely class for every sentiment day."""
    days = labelled_days(spark, data_dir, rate)
    model = bayes.train_pair_nb(days.where(F.col("label").isNotNull()))
    return bayes.predict_pair(model, days.select("symbol", "news_date", "positive", "negative"))


def forecast_next_day(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE,
                      out_dir: str | None = None, rejects_out: str | None = None) -> DataFrame:
    """Per index: forecast direction and option strategy for its latest unlabelled day.

    Trains on the days with a next-day label and scores the newest day without
    one. An index with no such day has no row; one with no training day gets a
    null forecast. With ``out_dir`` the forecast table is replaced there, and with
    ``rejects_out`` the malformed count lines that it leaves out.
    """
    if rejects_out:
        write_table(inputs.term_counts(spark, data_dir, (lines.UNIGRAM,))[1], rejects_out)
    days = labelled_days(spark, data_dir, rate)
    model = bayes.train_pair_nb(days.where(F.col("label").isNotNull()))
    target = _latest_open_day(days)
    predicted = bayes.predict_pair(model, target)
    forecast = (target.join(predicted, ["symbol", "news_date"], "left")
                .select("symbol", "news_date", "positive", "negative", "predicted",
                        report.strategy(F.col("predicted")).alias("strategy")))
    if out_dir:
        write_table(forecast, out_dir)
        return spark.read.parquet(out_dir)
    return forecast


def replay_forecasts(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE) -> DataFrame:
    """The forecast of every past news day with only what was known that day, beside the move that followed.

    Threshold, labels and model of a day come from index days and news up to it, so
    later data never changes ``predicted``, which is null without training days.
    ``actual`` is the label of the next trading day over the whole price history.
    """
    daily = daily_sentiment(spark, data_dir)
    known = backtest.sums_known_by_day(daily, inputs.index_days(spark, data_dir), rate)
    days = sum((F.col(bayes.pair_sums(label)[0]) for label in market.CLASSES), F.lit(0)).cast("bigint")
    replayed = known.select("symbol", "news_date", days.alias("training_days"), bayes.predict_from_sums().alias("predicted"))
    return (market.align_asof(replayed, inputs.labels(spark, data_dir, rate))
            .select("symbol", "news_date", "training_days", "predicted", F.col("label").alias("actual"),
                    (F.col("predicted") == F.col("label")).alias("hit")))


def forecast_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        rate: float = FORECAST_RATE) -> DataFrame:
    """The whole daily run: stored news pages to dated articles, word counts and each index's forecast.

    Returns one row per index with a scored day that has no next trading day yet: the
    latest such day, its articles and scores, and the forecast, null without training
    days. With ``out_dir`` the dated articles are appended to the daily news store
    ``news``, and ``word_counts`` and ``forecast`` are replaced.
    """
    articles = materialize(news.union_sources(spark, data_dir).where("symbol IS NOT NULL"), "articles")
    daily = materialize(sentiment.article_sentiment(articles, inputs.lexicon(spark, data_dir)), "article-sentiment")
    days = market.align_asof(daily.drop("words"), inputs.labels(spark, data_dir, rate))
    target = (_latest_open_day(days)
              .join(articles.groupBy("symbol", "news_date").agg(F.count(F.lit(1)).alias("articles")), ["symbol", "news_date"]))
    sums = bayes.sum_pairs(days.where("label IS NOT NULL"))
    forecast = (target.join(sums, "symbol", "left").withColumn("predicted", bayes.predict_from_sums())
                .select("symbol", "news_date", "articles", "positive", "negative", "predicted",
                        report.strategy(F.col("predicted")).alias("strategy")))
    if out_dir:
        write_table(articles, f"{out_dir}/news", partition_by=["symbol", "news_date"], mode="append", cluster_by=["page_id", "pos"])
        words = corpus.count_ngrams(articles.withColumn("item_id", F.col("page_id"))).where("gram = 1").drop("gram")
        write_table(words, f"{out_dir}/word_counts")
        write_table(forecast, f"{out_dir}/forecast")
        return spark.read.parquet(f"{out_dir}/forecast")
    return forecast


def recommend_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy text of each index's forecast."""
    return report.recommend_strategy(forecast_next_day(spark, data_dir))


def format_report_values(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Display forms of the recent price series."""
    return report.format_report_values(market.recent_prices(inputs.index_days(spark, data_dir), k))


def investment_report(spark: SparkSession, data_dir: str, k: int = 30,
                      out_dir: str | None = None) -> DataFrame:
    """One report row per forecast index: strategy plus recent price and sentiment series."""
    forecast = forecast_next_day(spark, data_dir)
    prices = (market.recent_prices(inputs.index_days(spark, data_dir), k)
              .groupBy("symbol")
              .agg(F.array_sort(F.collect_list(F.struct("trade_date", "index_price"))).alias("prices")))
    recent = (sentiment.recent_sentiment(daily_sentiment(spark, data_dir), k)
              .groupBy("symbol")
              .agg(F.array_sort(F.collect_list(F.struct("news_date", "positive", "negative"))).alias("sentiment")))
    empty_prices = F.array().cast("array<struct<trade_date:date,index_price:double>>")
    empty_sent = F.array().cast("array<struct<news_date:date,positive:double,negative:double>>")
    out = (forecast.select("symbol", "predicted", "strategy")
           .join(prices, "symbol", "left").join(recent, "symbol", "left")
           .select("symbol", "predicted", "strategy",
                   F.coalesce("prices", empty_prices).alias("prices"),
                   F.coalesce("sentiment", empty_sent).alias("sentiment")))
    if out_dir:
        write_table(out, out_dir)
    return out


def share_model_days(spark: SparkSession, data_dir: str, rate: float = SHARE_RATE) -> DataFrame:
    """Percentage features of each sentiment day with its as-of label."""
    pct = quantize_sentiment(spark, data_dir)
    return market.align_asof(pct, inputs.labels(spark, data_dir, rate))


def train_share_nb(spark: SparkSession, data_dir: str, rate: float = SHARE_RATE) -> DataFrame:
    """Per-index naive Bayes parameters on truncated sentiment percentages."""
    days = share_model_days(spark, data_dir, rate).where(F.col("label").isNotNull())
    return bayes.train_pair_nb(days, "pos_pct", "neg_pct")


def share_model_forecast(spark: SparkSession, data_dir: str, pos_pct: float = 90,
                         neg_pct: float = 10, rate: float = SHARE_RATE) -> DataFrame:
    """Each index's predicted direction for one percentage pair, default (90, 10)."""
    return bayes.predict_pair_point(train_share_nb(spark, data_dir, rate), pos_pct, neg_pct)


def sentiment_model_accuracy(spark: SparkSession, data_dir: str, rate: float = FORECAST_RATE,
                             holdout: float = 0.2) -> DataFrame:
    """Held-out accuracy of the sentiment model per index.

    Each index's labelled days are ordered by date; the latest ``holdout``
    share is held out, the model is trained on the earlier days and scored on
    the held-out ones, so no future day informs a prediction it is tested on.
    Returns ``symbol, train_days, test_days, correct, accuracy``.
    """
    days = labelled_days(spark, data_dir, rate).where(F.col("label").isNotNull())
    by_date = Window.partitionBy("symbol").orderBy("news_date")
    per_symbol = Window.partitionBy("symbol")
    ranked = (days.withColumn("_pos", F.row_number().over(by_date))
              .withColumn("_n", F.count(F.lit(1)).over(per_symbol)))
    test_flag = F.col("_pos") > F.floor(F.col("_n") * (1 - holdout))
    train = ranked.where(~test_flag)
    test = ranked.where(test_flag)
    model = bayes.train_pair_nb(train)
    predicted = bayes.predict_pair(model, test.select("symbol", "news_date", "positive", "negative"))
    scored = test.join(predicted, ["symbol", "news_date"], "left")
    train_counts = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("train_days"))
    return (scored.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("test_days"),
                 F.count_if(F.col("predicted") == F.col("label")).alias("correct"))
            .join(train_counts, "symbol", "left")
            .select("symbol", F.coalesce("train_days", F.lit(0)).alias("train_days"), "test_days", "correct",
                    (F.col("correct") / F.col("test_days")).alias("accuracy")))


# DuckDB statements of the same results over the raw tables, used as test oracles.
LEXICON_CTE = """
lexicon AS (
  SELECT term, min(weight) AS weight FROM sentiment_words WHERE weight IS NOT NULL
  GROUP BY term HAVING count(DISTINCT weight) = 1
)"""

DAILY_SENTIMENT_SQL = TERM_COUNTS_CTE + "," + LEXICON_CTE + """
SELECT c.symbol, c.news_date,
       CAST(coalesce(sum(CASE WHEN l.weight > 0 THEN l.weight * c.n END), 0) AS DOUBLE) AS positive,
       CAST(abs(coalesce(sum(CASE WHEN l.weight < 0 THEN l.weight * c.n END), 0)) AS DOUBLE) AS negative
FROM term_counts c LEFT JOIN lexicon l USING (term)
WHERE c.kind = 'unigram'
GROUP BY c.symbol, c.news_date
"""

SENTIMENT_SUMS_SQL = TAB_COUNTS_CTE + "," + LEXICON_CTE + """
SELECT c.symbol, c.news_date,
       CAST(coalesce(sum(CASE WHEN l.weight > 0 THEN l.weight * c.n END), 0) AS DOUBLE) AS positive,
       CAST(coalesce(sum(CASE WHEN l.weight < 0 THEN l.weight * c.n END), 0) AS DOUBLE) AS negative
FROM tab c JOIN lexicon l USING (term)
WHERE c.news_date IS NOT NULL AND c.n IS NOT NULL
GROUP BY c.symbol, c.news_date
"""

DAILY_CTE = """
daily AS (
  SELECT c.symbol, c.news_date,
         CAST(coalesce(sum(CASE WHEN l.weight > 0 THEN l.weight * c.n END), 0) AS DOUBLE) AS positive,
         CAST(abs(coalesce(sum(CASE WHEN l.weight < 0 THEN l.weight * c.n END), 0)) AS DOUBLE) AS negative
  FROM term_counts c LEFT JOIN lexicon l USING (term)
  WHERE c.kind = 'unigram'
  GROUP BY c.symbol, c.news_date
)"""


def _labelled_days_cte(rate: float) -> str:
    return with_ctes(TERM_COUNTS_CTE, LEXICON_CTE, DAILY_CTE, labels_cte(rate)) + asof_cte("lab", "daily")


def _nb_cte(source: str, f1: str, f2: str) -> str:
    return f""",
pc AS (SELECT symbol, label, count(*) AS n_c, sum({f1}) AS s1, sum({f2}) AS s2
       FROM {source} WHERE label IS NOT NULL GROUP BY symbol, label),
model AS (
  SELECT symbol, label,
         ln((n_c + 1) / (sum(n_c) OVER (PARTITION BY symbol) + count(*) OVER (PARTITION BY symbol))) AS log_prior,
         ln((s1 + 1) / (s1 + s2 + 2)) AS theta_positive,
         ln((s2 + 1) / (s1 + s2 + 2)) AS theta_negative
  FROM pc
)"""


TIE_SQL = "CASE label WHEN 'UP' THEN 3 WHEN 'UNCHANGE' THEN 2 WHEN 'DOWN' THEN 1 ELSE 0 END"

SENTIMENT_SHARES_SQL = with_ctes(TERM_COUNTS_CTE, LEXICON_CTE, DAILY_CTE) + """
SELECT symbol, news_date,
       CASE WHEN positive + negative = 0 THEN 0.0 ELSE positive / (positive + negative) END AS pos_share,
       CASE WHEN positive + negative = 0 THEN 0.0 ELSE negative / (positive + negative) END AS neg_share
FROM daily
"""

QUANTIZE_SENTIMENT_SQL = with_ctes(TERM_COUNTS_CTE, LEXICON_CTE, DAILY_CTE) + """
SELECT symbol, news_date,
       CAST(floor(CASE WHEN positive + negative = 0 THEN 0.0 ELSE positive / (positive + negative) END * 100) AS INTEGER) AS pos_pct,
       CAST(floor(CASE WHEN positive + negative = 0 THEN 0.0 ELSE negative / (positive + negative) END * 100) AS INTEGER) AS neg_pct
FROM daily
"""

NET_SENTIMENT_SQL = with_ctes(TERM_COUNTS_CTE, LEXICON_CTE, DAILY_CTE) + """
SELECT symbol, news_date, CAST(floor(positive) - floor(negative) AS BIGINT) AS net FROM daily
"""

NEWS_LEAD_LAG_SQL = with_ctes(TERM_COUNTS_CTE, LEXICON_CTE, DAILY_CTE, INDEX_DAYS_CTE) + """,
placed AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS place FROM days),
dated AS (
  SELECT d.symbol AS news_symbol, p.symbol AS price_symbol, d.positive - d.negative AS net,
         (SELECT min(q.place) FROM placed q WHERE q.symbol = p.symbol AND q.trade_date > d.news_date) AS place
  FROM daily d JOIN placed p ON p.place = 1 AND p.trade_date <= d.news_date
),
nets AS (SELECT news_symbol, price_symbol, place, sum(net) AS net FROM dated WHERE place IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT n.symbol AS news_symbol, p.symbol AS price_symbol, CAST(l.lag AS INTEGER) AS lag
  FROM (SELECT DISTINCT symbol FROM daily) n, (SELECT DISTINCT symbol FROM days) p, range(-5, 6) l(lag)
)
SELECT news_symbol, price_symbol, lag, count(x.rise_or_down) AS days,
       CASE WHEN min(n.net) FILTER (x.rise_or_down IS NOT NULL) < max(n.net) FILTER (x.rise_or_down IS NOT NULL)
             AND min(x.rise_or_down) < max(x.rise_or_down) THEN corr(n.net, x.rise_or_down) END AS correlation
FROM grid g LEFT JOIN nets n USING (news_symbol, price_symbol)
LEFT JOIN placed x ON x.symbol = g.price_symbol AND x.place = n.place + g.lag
GROUP BY ALL
"""

RECENT_SENTIMENT_SQL = with_ctes(TERM_COUNTS_CTE, LEXICON_CTE, DAILY_CTE) + """
SELECT * FROM (
  SELECT symbol, news_date, positive, negative,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY news_date DESC) AS INTEGER) AS rank
  FROM daily) WHERE rank <= 30
"""

JOIN_LEXICON_SQL = with_ctes(TERM_COUNTS_CTE, LEXICON_CTE) + """
SELECT c.shard, c.line_no, c.symbol, c.news_date, c.term, c.n, l.weight, l.weight * c.n AS contribution
FROM term_counts c JOIN lexicon l USING (term) WHERE c.kind = 'unigram'
"""

SPLIT_LABELLED_DAYS_SQL = _labelled_days_cte(0.1) + """
SELECT symbol, news_date, label, CASE WHEN label IS NULL THEN 'predict' ELSE 'train' END AS part FROM lab
"""

LATEST_UNLABELLED_DAY_SQL = _labelled_days_cte(0.1) + """
SELECT symbol, news_date, positive, negative FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY news_date DESC) AS rn FROM lab WHERE label IS NULL)
WHERE rn = 1
"""

TRAINING_EXAMPLES_SQL = _labelled_days_cte(0.1) + """
SELECT symbol, news_date, label,
       CAST(CASE label WHEN 'UP' THEN 1 WHEN 'UNCHANGE' THEN 2 WHEN 'DOWN' THEN 3 END AS INTEGER) AS code,
       [positive, negative] AS features
FROM lab WHERE label IS NOT NULL
"""

SENTIMENT_BY_OUTCOME_SQL = _labelled_days_cte(0.1) + """
SELECT symbol, news_date, positive, negative, label,
       CASE label WHEN 'UP' THEN 'red' WHEN 'UNCHANGE' THEN 'green' WHEN 'DOWN' THEN 'blue' END AS color
FROM lab WHERE label IS NOT NULL
"""

TRAIN_SENTIMENT_NB_SQL = _labelled_days_cte(0.1) + _nb_cte("lab", "positive", "negative") + """
SELECT symbol, label, log_prior, theta_positive, theta_negative FROM model
"""

PREDICT_DIRECTION_SQL = _labelled_days_cte(0.1) + _nb_cte("lab", "positive", "negative") + f""",
scored AS (
  SELECT d.symbol, d.news_date, m.label,
         m.log_prior + d.positive * m.theta_positive + d.negative * m.theta_negative AS score
  FROM lab d JOIN model m USING (symbol)
)
SELECT symbol, news_date, label AS predicted FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, news_date ORDER BY score DESC, {TIE_SQL} DESC) AS rn
  FROM scored) WHERE rn = 1
"""

FORECAST_NEXT_DAY_SQL = _labelled_days_cte(0.1) + _nb_cte("lab", "positive", "negative") + f""",
target AS (
  SELECT symbol, news_date, positive, negative FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY news_date DESC) AS rn FROM lab WHERE label IS NULL)
  WHERE rn = 1
),
pred AS (
  SELECT symbol, label AS predicted FROM (
    SELECT t.symbol, m.label,
           row_number() OVER (PARTITION BY t.symbol
                              ORDER BY m.log_prior + t.positive * m.theta_positive + t.negative * m.theta_negative DESC,
                                       {TIE_SQL} DESC) AS rn
    FROM target t JOIN model m USING (symbol))
  WHERE rn = 1
)
SELECT t.symbol, t.news_date, t.positive, t.negative, p.predicted,
       CASE p.predicted WHEN 'UP' THEN 'short a put or long a call'
                        WHEN 'UNCHANGE' THEN 'make a Strangle(short put and short call)'
                        WHEN 'DOWN' THEN 'short a call or buy a put' END AS strategy
FROM target t LEFT JOIN pred p USING (symbol)
"""

_SHARE_DAYS = """,
pct AS (
  SELECT symbol, news_date,
         CAST(floor(CASE WHEN positive + negative = 0 THEN 0.0 ELSE positive / (positive + negative) END * 100) AS INTEGER) AS pos_pct,
         CAST(floor(CASE WHEN positive + negative = 0 THEN 0.0 ELSE negative / (positive + negative) END * 100) AS INTEGER) AS neg_pct
  FROM daily
)"""

TRAIN_SHARE_NB_SQL = (with_ctes(TERM_COUNTS_CTE, LEXICON_CTE, DAILY_CTE, labels_cte(0.5)) + _SHARE_DAYS
                      + asof_cte("lab", "pct") + _nb_cte("lab", "pos_pct", "neg_pct") + """
SELECT symbol, label, log_prior, theta_positive, theta_negative FROM model
""")

SHARE_MODEL_FORECAST_SQL = (with_ctes(TERM_COUNTS_CTE, LEXICON_CTE, DAILY_CTE, labels_cte(0.5)) + _SHARE_DAYS
                            + asof_cte("lab", "pct") + _nb_cte("lab", "pos_pct", "neg_pct") + f"""
SELECT symbol, label AS predicted FROM (
  SELECT symbol, label, row_number() OVER (PARTITION BY symbol
                                           ORDER BY log_prior + 90 * theta_positive + 10 * theta_negative DESC,
                                                    {TIE_SQL} DESC) AS rn
  FROM model) WHERE rn = 1
""")

FORMAT_REPORT_VALUES_SQL = INDEX_DAYS_CTE + """
SELECT symbol, trade_date, strftime(trade_date, '%Y/%m/%d') AS date_text,
       CAST(CAST(CAST(CAST(index_price AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(38, 2)) AS VARCHAR) AS price_text
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rank FROM days)
WHERE rank <= 30
"""

RECOMMEND_STRATEGY_SQL = FORECAST_NEXT_DAY_SQL.replace(
    "SELECT t.symbol, t.news_date, t.positive, t.negative, p.predicted,",
    "SELECT t.symbol, p.predicted,")
