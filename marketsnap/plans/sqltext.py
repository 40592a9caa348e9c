"""DuckDB spellings of the column functions, for writing each query's result as plain SQL.

The SQL states a query's result independently of the DataFrame code (windows and
row-level joins where the Spark plan aggregates), so tests can compare the two.
"""

from __future__ import annotations

from marketsnap.functions.market import DOLLAR_QUOTES
from marketsnap.functions.numbers import DECIMAL_TEXT
from marketsnap.functions.text import WORD_DELIMITERS

WS = r"[\s\pZ\x{0085}\x{000B}]"
_DELIMS = r"\s\pZ\x{0085}\x{000B}" + "".join("\\" + ch for ch in WORD_DELIMITERS)
_PIECE = f"[^{_DELIMS}]*[{_DELIMS}]|[^{_DELIMS}]+"
DOLLARS = ", ".join(f"'{q}'" for q in DOLLAR_QUOTES)


def sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def trim(x: str) -> str:
    return f"regexp_replace({x}, {sql_str(f'^{WS}+|{WS}+$')}, '', 'g')"


def norm(x: str) -> str:
    return f"lower({trim(x)})"


def upper_trim(x: str) -> str:
    return f"upper({trim(x)})"


def title(x: str) -> str:
    pieces = f"regexp_extract_all({x}, {sql_str(_PIECE)})"
    return (f"CASE WHEN ({x}) IS NULL THEN NULL ELSE array_to_string(list_transform({pieces}, "
            f"lambda p: upper(p[1:1]) || lower(p[2:])), '') END")


def slug_words(x: str) -> str:
    return f"replace(replace({x}, '-', ' '), '_', ' ')"


def num(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, {sql_str(DECIMAL_TEXT)}) THEN CAST({t} AS DOUBLE) END)"


def is_number(x: str) -> str:
    return f"regexp_full_match({trim(x)}, {sql_str(DECIMAL_TEXT)})"


def strict(x: str) -> str:
    t = trim(x)
    return (f"(CASE WHEN ({x}) IS NULL OR {t} IN ('None', 'nan') THEN NULL "
            f"WHEN regexp_full_match({t}, {sql_str(DECIMAL_TEXT)}) THEN CAST({t} AS DOUBLE) "
            f"ELSE CAST(error('PARSE_ERROR') AS DOUBLE) END)")


def bad_number(x: str) -> str:
    t = trim(x)
    return f"(({x}) IS NOT NULL AND {t} NOT IN ('None', 'nan') AND NOT regexp_full_match({t}, {sql_str(DECIMAL_TEXT)}))"


def second(ts: str) -> str:
    """Batch second as UTC wall time."""
    return f"date_trunc('second', {ts} AT TIME ZONE 'UTC')"


def local(wall_utc: str) -> str:
    """UTC wall time to America/Sao_Paulo wall time."""
    return f"(({wall_utc}) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'"


def is_dollar(x: str) -> str:
    return f"({norm(x)} IN ({DOLLARS}))"
