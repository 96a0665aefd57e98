"""newsbeat: news-driven market-direction analytics on Spark.

The package relates financial news to stock-index moves. It parses stored count
files, p-value files, quote series and crawled web pages; labels each trading day
UP, UNCHANGE or DOWN; aligns news days with the next trading day's label; scores
daily sentiment against a lexicon; selects terms with a chi-square test; and
trains multinomial naive Bayes models for many indexes at once, ending in a
forecast and report table.

Layout:

- ``sources``   readers and line parsers for the stored inputs
- ``sinks``     writers for the text and table layouts the jobs exchange
- ``functions`` column expressions (text, dates, quote fields, statistics)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     whole jobs taking ``(spark, data_dir)``, one per query
- ``streaming`` Structured Streaming twins of the incremental jobs
"""

from newsbeat.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
