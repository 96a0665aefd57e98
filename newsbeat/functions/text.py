"""Text column expressions: letter runs, script tests, accent deletion, HTML text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve precomposed accented letters the search-news cleaner deletes.
ACCENTED_LETTERS = "àäíçõôéèóüăâ"

# A maximal run of Unicode letters; digits, punctuation and spaces separate runs.
LETTER_RUN = r"\p{L}+"

# CJK ideographs recognised as a leading character (U+4E00 to U+9FA5).
CJK_FIRST = "^[一-龥]"
ASCII_LETTER_FIRST = "^[A-Za-z]"


def letter_runs(text: Column) -> Column:
    """Array of the maximal letter runs of ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(LETTER_RUN), 0)


def strip_accented(text: Column) -> Column:
    """Delete (not replace) every occurrence of the twelve accented letters."""
    return F.translate(text, ACCENTED_LETTERS, "")


def starts_with_cjk(text: Column) -> Column:
    return text.rlike(CJK_FIRST)


def starts_with_ascii_letter(text: Column) -> Column:
    return text.rlike(ASCII_LETTER_FIRST)


def leading_script(text: Column) -> Column:
    """``cjk``, ``latin`` or ``other`` from the first character only."""
    return (F.when(starts_with_cjk(text), "cjk")
            .when(starts_with_ascii_letter(text), "latin")
            .otherwise("other"))


def is_cjk_headline(title: Column) -> Column:
    """True when the title starts with a CJK ideograph once accents and spaces are deleted."""
    return starts_with_cjk(F.replace(strip_accented(title), F.lit(" "), F.lit("")))


# Entities with their characters; ``&amp;`` is last so that nothing is decoded twice.
BASIC_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def html_text(fragment: Column) -> Column:
    """Text of a fragment of flat HTML: tags removed, the basic entities decoded, nothing trimmed."""
    out = F.regexp_replace(fragment, r"<[^>]*>", "")
    for entity, char in BASIC_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out
