"""Composition of the DuckDB oracle statements kept beside the jobs."""

from __future__ import annotations


def with_ctes(*parts: str) -> str:
    """Join ``WITH ...`` fragments into one ``WITH`` clause (no trailing query)."""
    bodies = []
    for part in parts:
        text = part.strip()
        if text.upper().startswith("WITH "):
            text = text[5:]
        bodies.append(text.strip().lstrip(","))
    return "WITH " + ",\n".join(bodies)
