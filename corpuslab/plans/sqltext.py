"""Shared fragments for the reference SQL kept beside each job (DuckDB dialect).

The jobs run on Spark; these fragments let tests restate a job's result in
plain SQL over the same tables, registered as views under their names.
"""

from __future__ import annotations

from corpuslab.functions.text import TOKEN_PATTERN


def sql_literal(value: str) -> str:
    """A single-quoted SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


# DuckDB needs no possessive quantifiers, and has none.
TOKEN_RE = sql_literal(TOKEN_PATTERN.replace("++", "+").replace("*+", "*"))


def lower_sql(expr: str) -> str:
    """Full Unicode lowercasing as the JVM does it, for DuckDB.

    DuckDB maps ``İ`` to a bare ``i`` and never produces final sigma, so both
    are spelled out: ``İ`` becomes ``i`` + U+0307 and a ``σ`` ending a word
    becomes ``ς``.
    """
    return (f"regexp_replace(lower(replace({expr}, 'İ', 'i' || chr(775))), "
            f"'(\\p{{L}})σ(\\P{{L}}|$)', '\\1ς\\2', 'g')")


def stoplist_sql(lists: tuple[str, ...]) -> str:
    names = ", ".join(sql_literal(x) for x in lists)
    return (f"SELECT DISTINCT lower(trim(term)) AS term FROM stop_terms "
            f"WHERE list_name IN ({names}) AND trim(term) <> ''")


def tokens_sql(text_expr: str) -> str:
    """DuckDB list of tokens of ``text_expr`` (null text gives an empty list)."""
    return f"coalesce(regexp_extract_all({text_expr}, {TOKEN_RE}), [])"
