"""Personal data and the terms that give it away.

Addresses, card and phone numbers follow fixed patterns. A name or a customer
number does not, but it gives a person away if it appears in texts with the same
address again and again and hardly anywhere else. The corpus tells how strongly: the
pointwise mutual information of a term and a protected value, as a share of all
the information that the value carries, is 1 if the term occurs only with the
value and 0 if both are independent. Terms above a threshold are generalised
(``Meier`` to ``M.``, ``A-4711`` to ``A-####``), or removed where the general form
gives the value away as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.frames import free_name
from newsbeat.llm.near_duplicates import row_key
from newsbeat.llm.words import in_slices
from newsbeat.operators.partitioning import materialize

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")

#: Terms that a task counts before it hands the counts on.
COUNTED = 200_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behind change no match; they keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_](?:[\w'’-]*[^\W_])?")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def protected_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers, ordered by start and kind."""
    spans = [Span(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                spans.append(Span(m.start(), 1, m.end()))
        for kind, pattern, fewest, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = _NOT_DIGIT.sub("", m[0])
                if fewest <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                    spans.append(Span(m.start(), kind, m.end()))
    return sorted(spans)


def general_form(term: str) -> str:
    """The term with its digits masked, or without digits its first letter."""
    masked = _DIGIT.sub("#", term)
    return masked if masked != term else f"{term[0]}."


def terms(text: str, spans: list[Span]) -> set[str]:
    """The words outside the protected ``spans`` of a text, and their general forms."""
    parts, upto = [], 0
    for span in spans:
        parts.append(text[upto:span.start])
        upto = max(upto, span.end)
    words = list(set(_WORD.findall("\n".join([*parts, text[upto:]]))))
    # All words at once; a call of general_form for each takes far longer.
    masked = _DIGIT.sub("#", "\n".join(words)).split("\n") if words else []
    return {*words, *(form if form != word else f"{word[0]}." for word, form in zip(words, masked))}


@in_slices
def _protected_values(texts: pa.Array) -> pa.Array:
    """The distinct protected values and the terms of each text that has such values, as a list of one."""
    rows = []
    for text in texts:
        text = text.as_py() or ""
        spans = protected_spans(text)
        rows.append([{"protected": list({text[s.start:s.end].lower() for s in spans}), "terms": list(terms(text, spans))}]
                    if spans else [])
    return pa.array(rows, pa.list_(pa.struct([("protected", pa.list_(pa.string())), ("terms", pa.list_(pa.string()))])))


@in_slices
def _terms(texts: pa.Array) -> pa.Array:
    return pa.array([list(terms(text, protected_spans(text))) for text in (t.as_py() or "" for t in texts)],
                    pa.list_(pa.string()))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms with the number of texts that have them; a term may come several times."""
    counts = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    for batch in batches:
        for text in batch.column(0):
            text = text.as_py() or ""
            counts.update(terms(text, protected_spans(text)))
            if len(counts) >= COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def disclosing_terms(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """The terms of ``docs (row_key, text)`` that disclose, as ``(term, disclosure)``.

    A term discloses if its information about some protected value reaches the
    share ``threshold`` of that value's, over at least ``support`` different texts
    that have both, wherever they stand. Copies of one text are no further evidence.
    """
    protected_values = F.arrow_udf(_protected_values, "array<struct<protected:array<string>, terms:array<string>>>")
    found = materialize(docs.select(F.xxhash64("text").alias("copy"), F.explode(protected_values("text")).alias("v"))
                        .select("copy", "v.*"), "protected-values")
    values = found.select("copy", F.explode("protected").alias("value")).groupBy("value", "copy").agg(F.count(F.lit(1)).alias("n"))
    n_values = materialize(values.groupBy("value").agg(F.sum("n").alias("n_value"), F.count(F.lit(1)).alias("texts"))
                           .where(F.col("texts") >= support).drop("texts"), "value-counts")
    values = materialize(values.join(n_values, "value"), "repeated-values")
    n_terms = (docs.select("text").mapInArrow(_count_terms, "term string, n bigint")
               .groupBy("term").agg(F.sum("n").alias("n_term")).where(F.col("n_term") >= support))
    n_docs = F.lit(float(docs.count()))
    # A term in more texts than this stays below the threshold even if it is in all of the value's.
    most = n_docs * F.pow(F.col("n_value") / n_docs, F.lit(threshold)) * (1 + 1e-9)
    held = (found.join(values.select("copy").distinct(), "copy", "left_semi").dropDuplicates(["copy"])
            .select("copy", F.explode("terms").alias("term")).join(n_terms, "term"))
    both = (held.join(values, "copy").where(F.col("n_term") <= most)
            .groupBy("value", "term", "n_value", "n_term").agg(F.sum("n").alias("both"), F.count(F.lit(1)).alias("texts"))
            .where(F.col("texts") >= support))
    information = F.log(n_docs / F.col("n_value"))
    shared = F.log(n_docs * F.col("both") / (F.col("n_value") * F.col("n_term")))
    return materialize(both.where(information > 0).groupBy("term").agg(F.max(shared / information).alias("disclosure"))
                       .where(F.col("disclosure") >= threshold), "disclosing")


def _clean(texts: pa.Array, disclosing: pa.Array) -> pa.Array:
    """Each text with its spans replaced, and the spans."""
    rows = []
    for text, known in zip(texts, disclosing):
        text, known = text.as_py() or "", set(known.as_py() or ())
        spans = protected_spans(text)
        if known:
            taken, at = [(s.start, s.end) for s in spans], 0
            for m in _WORD.finditer(text):
                if m[0] not in known:
                    continue
                while at < len(taken) and taken[at][1] <= m.start():
                    at += 1
                if at == len(taken) or m.end() <= taken[at][0]:
                    spans.append(Span(m.start(), 4, m.end()))
            spans.sort()
        parts, upto = [], 0
        for span in spans:
            if span.end <= upto:
                continue
            general = general_form(text[span.start:span.end]) if span.kind == 4 else f"[{KINDS[span.kind]}]"
            parts += [text[upto:span.start], "" if general in known else general]
            upto = span.end
        rows.append({"text": "".join(parts) + text[upto:],
                     "spans": [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans]})
    return pa.array(rows, pa.struct([("text", pa.string()), ("spans", pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]))


def sanitise(docs: DataFrame, threshold: float = 0.9, support: int = 3, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in the text, and ``spans``, an array of ``(kind, start, end)`` in the old text.

    Places count code points, ends are exclusive, and spans are ordered by start
    and kind. E-mail and IP addresses, card and phone numbers are replaced by
    their kind in brackets, and disclosing terms (see :func:`disclosing_terms`) by
    a general form or nothing.

    A null or empty text has no spans and becomes an empty one. Repeated rows are
    treated alike. An empty table gives an empty result. A column of ``docs`` that
    is named ``spans`` is kept, and the new one gets underscores before its name.
    """
    key, known, done, spans = (free_name(docs, name) for name in ("sanitised_row", "disclosing", "sanitised", "spans"))
    keyed = docs.select(row_key(id_column, text_column).alias("row_key"), F.col(text_column).alias("text"))
    disclosing = disclosing_terms(keyed, threshold, support)
    held = keyed.select("row_key", F.explode(F.arrow_udf(_terms, "array<string>")("text")).alias("term"))
    # Written first, so that its size is known when the join is planned and texts need not move to a few rows.
    found = materialize(held.join(disclosing, "term").groupBy("row_key").agg(F.collect_set("term").alias(known))
                        .withColumnRenamed("row_key", key), "disclosing-rows")
    clean = F.arrow_udf(_clean, "struct<text:string, spans:array<struct<kind:string, start:bigint, end:bigint>>>")
    joined = docs.withColumn(key, row_key(id_column, text_column)).join(found, key, "left")
    joined = joined.withColumn(done, clean(F.col(text_column), F.col(known)))
    return joined.select(*[F.col(done).text.alias(c) if c == text_column else F.col(c) for c in docs.columns],
                         F.col(done).spans.alias(spans))
