"""Closed-form statistics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_3x2(cells: list[tuple[Column, Column]]) -> Column:
    """Pearson chi-square of a 3x2 table given as three (present, absent) rows.

    Every zero cell is raised to one first and the margins are taken
    afterwards; ``E = row total * column total / grand total``. No continuity
    correction applies to a table with two degrees of freedom.
    """
    floored = [(F.greatest(a, F.lit(1)).cast("double"), F.greatest(b, F.lit(1)).cast("double"))
               for a, b in cells]
    rows = [a + b for a, b in floored]
    col0 = floored[0][0] + floored[1][0] + floored[2][0]
    col1 = floored[0][1] + floored[1][1] + floored[2][1]
    total = col0 + col1
    terms = []
    for (a, b), r in zip(floored, rows):
        for o, c in ((a, col0), (b, col1)):
            e = r * c / total
            terms.append((o - e) * (o - e) / e)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def chi_square_p_2df(chi2: Column) -> Column:
    """Upper-tail p-value of chi-square with two degrees of freedom: ``exp(-chi2 / 2)``."""
    return F.exp(-chi2 / 2)
