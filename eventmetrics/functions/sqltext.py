"""Composition of reference SQL texts (DuckDB dialect) from named parts."""

from __future__ import annotations


def with_views(views: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body`` for the given (name, sql) pairs, in order."""
    ctes = ",\n".join(f"{name} AS ({sql.strip()})" for name, sql in views)
    body = body.strip()
    if body[:4].upper() == "WITH":
        body = f"SELECT * FROM ({body}) AS q"
    return f"WITH {ctes}\n{body}"


# Expressions shared by the reference SQL texts: UTC calendar day of an instant
# and the arm label with NULL shown as 'unknown'.
UTC_DAY = "CAST(timezone('UTC', {0}) AS DATE)"
ARM_LABEL = "coalesce({0}, 'unknown')"
