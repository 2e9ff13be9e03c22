"""Fragments for writing reference SQL (DuckDB dialect) next to each operator.

The fragments spell out the same rules as the Spark expressions, so a query and
its reference SQL can be compared row by row in tests.
"""

from __future__ import annotations

# Same white-space class as functions.text.WHITESPACE_CLASS, in RE2 syntax.
_WS = r"[\s\v\x{1C}-\x{1F}\x{85}\p{Z}]"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def standardize(expr: str) -> str:
    return f"CASE WHEN {expr} = '' THEN NULL ELSE {trim(expr)} END"


def blank_null(expr: str) -> str:
    return f"NULLIF({trim(expr)}, '')"


def decimal(expr: str) -> str:
    t = trim(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) + 0.0 END"
    )
