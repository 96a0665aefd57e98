"""Term selection: terms found in news, contingency tables, chi-square.

Matching a vocabulary of terms against day texts by substring is a theta join, which
Spark can only run as a nested loop. :func:`term_days` reads every text once beside a
Bloom filter of all terms, and joins the parts that pass with the terms themselves. So
only parts that are terms, and few others, are shuffled, and the join is exact.

A frequent term is found on most days, so a row for each day would take more space than
the texts. Texts are therefore gathered by index and day first, and what is found is
shuffled as one row for a term and ``SPAN`` days, with a bit for each day. The texts are
most of what is shuffled, so they travel in packs, sorted and compressed together. What is
found is sorted too, since neighbours that begin alike compress well.

Pieces are article titles and summaries. A term holds no newline, so it occurs in a
day's corpus text exactly when it occurs in one of that day's pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.functions import substrings
from newsbeat.functions.stats import chi_square_3x2, chi_square_p_2df
from newsbeat.operators.market import CLASSES, DOWN, UNCHANGE, UP
from newsbeat.operators.partitioning import bounded_broadcast

#: Days that share a row while they are shuffled: the bits of a bigint.
SPAN = 64

#: Rows that a task gathers before it passes them on.
_GATHERED = 1 << 19

#: Bytes of texts that a task sorts together, and the texts of a pack.
_SORTED, _PACKED = 1 << 26, 1024


def _term_filter(vocabulary: DataFrame, n_terms: int) -> np.ndarray:
    """The Bloom filter of ``vocabulary (seed, term)``: about a word of 64 bits for each term, up to a bound."""
    size = min(n_terms, substrings.MOST_WORDS)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, bits = substrings.term_bits(batch["term"], batch["seed"].to_numpy(), size)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(bits.view(np.int64))], ["place", "bits"])

    marked = (vocabulary.select("seed", "term").mapInArrow(mark, "place int, bits bigint")
              .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    words = np.zeros(size, dtype=np.uint64)
    words[marked["place"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return words


def _as_rows(gathered: dict[tuple[str, str, int | None], int]) -> pa.RecordBatch:
    """Sorted rows of ``(symbol, term, span)``, with bits for all days and for those on which the term is only inside words.

    ``gathered`` holds the bits of all days, and above them those of days with the term as a word.
    """
    symbols, terms, spans = zip(*gathered)
    days, word_days = (np.array(part, dtype=np.uint64).view(np.int64) for part in zip(*[(b & (1 << SPAN) - 1, b >> SPAN) for b in gathered.values()]))
    return pa.RecordBatch.from_arrays([pa.array(symbols, pa.string()), pa.array(terms, pa.string()), pa.array(spans, pa.int32()), pa.array(days), pa.array(days ^ word_days)],
                                      ["symbol", "term", "span", "days", "inside_days"]).sort_by([("symbol", "ascending"), ("term", "ascending")])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs of rows that are near each other by index and day, with the index and day of the first one."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))

    def packs(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).sort_by([("symbol", "ascending"), ("news_date", "ascending")]).combine_chunks()
        packed = []
        for start in range(0, len(rows), _PACKED):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write_table(rows.slice(start, _PACKED))
            packed.append(sink.getvalue().to_pybytes())
        first = rows.take(np.arange(0, len(rows), _PACKED)).combine_chunks()
        return pa.RecordBatch.from_arrays([*(first[name].combine_chunks() for name in ("symbol", "news_date")), pa.array(packed, pa.binary())],
                                          ["symbol", "news_date", "pack"])

    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += batch.nbytes
        if size >= _SORTED:
            yield packs(held)
            held, size = [], 0
    if held:
        yield packs(held)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that :func:`_pack` put together, pack by pack."""
    for batch in batches:
        for pack in batch["pack"]:
            yield from pa.ipc.open_stream(pack.as_buffer())


def term_days(vocabulary: DataFrame, pieces: DataFrame, confirm: bool = True) -> DataFrame:
    """Distinct ``(symbol, term, news_date)`` where a piece of that day contains the term, and whether ``as_word``.

    ``vocabulary``: ``symbol, term``, best a stored table, since it is read several times.
    ``pieces``: ``symbol, news_date, text``, already normalised, e.g. lower-cased. A term is
    there as a word if at least one occurrence, overlapping ones included, has no letter
    right before or after it. Empty terms never match. The rows of a term lie in one partition.
    Without ``confirm`` there are also rows of a few parts that are no terms. That saves a shuffle
    of the vocabulary where the caller joins the rows with it anyway.
    """
    spark = vocabulary.sparkSession
    vocab = vocabulary.where(F.length("term") > 0).select("symbol", "term", F.xxhash64("symbol").alias("seed"))
    # Few lengths: they grow with the longest term, not with the vocabulary.
    n_terms, lengths = vocab.agg(F.count(F.lit(1)), F.collect_set(F.length("term"))).first()
    if not n_terms:
        return vocab.select("symbol", "term", F.lit(None).cast("date").alias("news_date"), F.lit(False).alias("as_word"))
    lengths, words = set(lengths), spark.sparkContext.broadcast(_term_filter(vocab, n_terms))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[tuple[str, str, int | None], int] = {}
        for batch in _unpack(batches):
            symbols = batch["symbol"].to_pylist()
            days = [(None, 1) if day is None else (day // SPAN, 1 << day % SPAN) for day in batch["news_date"].cast(pa.int32()).to_pylist()]
            for found in substrings.possible_terms(batch["text"], batch["seed"].to_numpy(), lengths, words.value):
                for of, term, as_word in found:
                    span, bit = days[of]
                    key = symbols[of], term, span
                    gathered[key] = gathered.get(key, 0) | (bit | bit << SPAN if as_word else bit)
                if len(gathered) > _GATHERED:
                    yield _as_rows(gathered)
                    gathered = {}
        if gathered:
            yield _as_rows(gathered)

    # A fixed number of tasks, since the texts are small beside the work on them. A day with very many texts may be split.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    near = (pieces.where(F.col("text").isNotNull()).select("symbol", "news_date", "text", F.xxhash64("symbol").alias("seed"))
            .mapInArrow(_pack, "symbol string, news_date date, pack binary")
            .repartitionByRange(tasks, "symbol", "news_date", F.xxhash64("pack")))
    found = near.mapInArrow(find, "symbol string, term string, span int, days bigint, inside_days bigint").repartition("symbol", "term")
    if confirm:
        found = found.join(vocab, ["symbol", "term"], "left_semi")
    spans = (found.groupBy("symbol", "term", "span")
             .agg(F.bit_or("days").alias("days"), F.bit_or(F.col("days").bitwiseXOR(F.col("inside_days"))).alias("word_days")))
    places = F.array(*[F.lit(place) for place in range(SPAN)])
    return (spans.select("*", F.explode(F.filter(places, lambda place: F.getbit("days", place) == 1)).alias("place"))
            .select("symbol", "term", F.date_from_unix_date(F.col("span") * SPAN + F.col("place")).alias("news_date"),
                    (F.getbit("word_days", F.col("place")) == 1).alias("as_word")))


def match_terms(vocabulary: DataFrame, pieces: DataFrame) -> DataFrame:
    """Distinct ``(symbol, term, news_date)`` where the term is a substring of a piece of that day."""
    return term_days(vocabulary, pieces).select("symbol", "term", "news_date")


def class_presence(vocabulary: DataFrame, matches: DataFrame, exact_labels: DataFrame, totals: DataFrame,
                   rules: dict[str, str]) -> DataFrame:
    """One row per (symbol, term): days with the term by each rule, and the class totals.

    ``rules`` names conditions on rows of ``matches``, of which those of other terms are dropped. For each there are ``<rule>_days``, all
    days that meet it, and ``<rule>_<class>``, those of a class, beside ``total_<class>``.
    The other inputs are those of :func:`term_contingency`.
    """
    counts = [F.count_if(met if c is None else met & (F.col("label") == c)).alias(f"{rule}_{c or 'days'}")
              for rule, met in ((rule, F.expr(condition)) for rule, condition in rules.items()) for c in (None, *CLASSES)]
    # Both have few rows for each index, and the matches stay where they are.
    present = matches.join(bounded_broadcast(exact_labels), ["symbol", "news_date"], "left").groupBy("symbol", "term").agg(*counts)
    tot = bounded_broadcast(totals.groupBy("symbol").pivot("label", list(CLASSES)).agg(F.first("days")))
    wide = vocabulary.select("symbol", "term").distinct().join(present, ["symbol", "term"], "left").join(tot, "symbol", "left")
    return wide.select("symbol", "term", *[F.coalesce(name, F.lit(0)).alias(name) for name in present.columns[2:]],
                       *[F.coalesce(c, F.lit(0)).alias(f"total_{c}") for c in CLASSES])


def term_contingency(vocabulary: DataFrame, matches: DataFrame, exact_labels: DataFrame,
                     totals: DataFrame) -> DataFrame:
    """Days with and without each term per class, three rows per (symbol, term).

    ``matches``: ``symbol, term, news_date``. ``exact_labels``: ``symbol,
    news_date, label`` of the news days (exact-date alignment, so non-trading
    days are never present). ``totals``: ``symbol, label, days``.
    absent = class total - present.
    """
    wide = class_presence(vocabulary, matches, exact_labels, totals, {"present": "true"})
    rows = F.array(*[F.struct(F.lit(c).alias("label"), F.col(f"present_{c}").alias("present"),
                              (F.col(f"total_{c}") - F.col(f"present_{c}")).alias("absent")) for c in CLASSES])
    return (wide.select("symbol", "term", F.explode(rows).alias("r"))
            .select("symbol", "term", "r.label", "r.present", "r.absent"))


def presence_p_value(rule: str) -> Column:
    """The p-value of a rule of :func:`class_presence`, as :func:`term_chi_square` gives it."""
    return chi_square_p_2df(chi_square_3x2([(F.col(f"{rule}_{c}"), F.col(f"total_{c}") - F.col(f"{rule}_{c}"))
                                            for c in (UP, UNCHANGE, DOWN)]))


def term_chi_square(contingency: DataFrame) -> DataFrame:
    """Chi-square statistic and p-value of each term's 3x2 table (zero cells floored to 1)."""
    wide = (contingency.groupBy("symbol", "term")
            .agg(*[F.max(F.when(F.col("label") == c, F.col(k))).alias(f"{k}_{c}")
                   for c in (UP, UNCHANGE, DOWN) for k in ("present", "absent")]))
    chi2 = chi_square_3x2([(F.coalesce(F.col(f"present_{c}"), F.lit(0)),
                            F.coalesce(F.col(f"absent_{c}"), F.lit(0))) for c in (UP, UNCHANGE, DOWN)])
    return (wide.select("symbol", "term", chi2.alias("chi2"))
            .withColumn("p_value", chi_square_p_2df(F.col("chi2"))))


def drop_escaped_terms(pvalues: DataFrame) -> DataFrame:
    """P-value rows whose term holds no backslash (escaped non-ASCII terms removed)."""
    return pvalues.where(~F.col("term").contains("\\"))


def select_terms(pvalues: DataFrame, alpha: float = 0.05, keep: str = "insignificant") -> DataFrame:
    """Distinct (symbol, term) kept by p-value.

    The default keeps ``p > alpha`` strictly: terms *without* a significant
    association, which is what the term models are trained on by default.
    ``keep="significant"`` keeps ``p <= alpha`` instead.
    """
    cond = F.col("p_value") > alpha if keep == "insignificant" else F.col("p_value") <= alpha
    return drop_escaped_terms(pvalues).where(cond).select("symbol", "term").distinct()


def keep_selected_counts(counts: DataFrame, selected: DataFrame) -> DataFrame:
    """Count rows whose (symbol, term) is selected; a row appears at most once."""
    return counts.join(selected.select("symbol", "term"), ["symbol", "term"], "left_semi").select(*counts.columns)


def label_keyword_bags(counts: DataFrame, passing: DataFrame, exact_labels: DataFrame) -> DataFrame:
    """Per day: the (term, n) pairs whose term passes, sorted, plus the exact-date label.

    Days whose list empties keep an empty list.
    """
    flagged = counts.join(passing.select("symbol", "term").distinct().withColumn("_keep", F.lit(True)),
                          ["symbol", "term"], "left")
    bags = (flagged.groupBy("symbol", "news_date")
            .agg(F.array_sort(F.collect_list(F.when(F.col("_keep"), F.struct("term", "n")))).alias("terms")))
    return (bags.join(exact_labels.select("symbol", "news_date", "label"), ["symbol", "news_date"], "left")
            .select("symbol", "news_date", "label", "terms"))
