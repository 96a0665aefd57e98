"""Column expressions for quote-board fields and quote-series records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsbeat.functions.text import starts_with_ascii_letter, starts_with_cjk

# Bond indexes that carry a sixth (yield) field although their names hold
# neither "ML" nor "BC".
SIX_FIELD_BONDS = ("JP全球政府債", "JP新興政府債", "JP歐盟政府債", "JP英國政府債", "JP法國政府債", "JP德國政府債")

# A valid quote time: "close", or HH:MM (00-23:00-59), or M/D (1-12 / 1-31),
# found anywhere in the field.
HHMM = r"([01][0-9]|2[0-3]):[0-5][0-9]"
MONTH_DAY = r"(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])"

BOM = "﻿"


def record_text(line: Column) -> Column:
    """A stored record without one leading BOM."""
    return F.regexp_replace(line, "^" + BOM, "")


def record_fields(line: Column) -> Column:
    """Fields of a stored record: leading BOM and one trailing comma dropped, split on commas."""
    return F.split(F.regexp_replace(record_text(line), ",$", ""), ",", -1)


def field_name(fields: Column) -> Column:
    return F.get(fields, 0)


def field_price(fields: Column) -> Column:
    return F.get(fields, 1)


def field_time(fields: Column) -> Column:
    return F.get(fields, F.size(fields) - 1)


def quote_width(name: Column) -> Column:
    """6 for names with ``ML`` or ``BC`` (case-sensitive) or a listed bond index, else 5."""
    six = name.contains("ML") | name.contains("BC") | name.isin(*SIX_FIELD_BONDS)
    return F.when(name.isNull(), F.lit(None).cast("int")).when(six, F.lit(6)).otherwise(F.lit(5))


def valid_quote_time(time: Column) -> Column:
    """``close`` exactly, or an HH:MM or M/D anywhere in the field."""
    return F.coalesce((time == "close") | time.rlike(HHMM) | time.rlike(MONTH_DAY), F.lit(False))


def needs_change_repair(tokens: Column, width: Column) -> Column:
    """Five-field instrument with a CJK or ASCII-letter name and ``0.00%`` as third token."""
    name = F.get(tokens, 0)
    return F.coalesce(
        (F.get(tokens, 2) == "0.00%") & (starts_with_cjk(name) | starts_with_ascii_letter(name)) & (width == 5),
        F.lit(False))


def repair_missing_change(tokens: Column, width: Column) -> Column:
    """Insert ``0`` before the third token where the change field is missing."""
    return F.when(needs_change_repair(tokens, width), F.array_insert(tokens, 3, F.lit("0"))).otherwise(tokens)
