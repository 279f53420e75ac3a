"""DuckDB SQL equivalents of the column expressions, used by the reference queries in tests.

Numbers are parsed as decimals with 20 integer and 18 fractional digits.
"""

from __future__ import annotations

from tallyhouse.functions.text import MISSING_TOKENS

WHITESPACE_CLASS = r"\pZ\t-\r\x1c-\x1f\x85"


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g')"


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"


def number(expr: str) -> str:
    return f"CASE WHEN {is_number(expr)} THEN TRY_CAST({expr} AS DECIMAL(38,18)) END"


def integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc({number(expr)}) AS {sql_type})"


def money(expr: str) -> str:
    return f"TRY_CAST(round({number(expr)}, 2) AS DECIMAL(10,2))"


def round_to_cents(expr: str, precision: int = 10) -> str:
    """Round a double to cents using its string representation rather than its binary value."""
    return f"TRY_CAST(round(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38,18)), 2) AS DECIMAL({precision},2))"


def parse_date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def pct_change(current: str, previous: str) -> str:
    """Compute the percent change using integer cents, because DuckDB divides decimals as doubles."""
    change = f"(({current} - {previous}) * 100)::HUGEINT"
    base = f"nullif({previous} * 100, 0)::HUGEINT"
    basis_points = f"(20000 * abs({change}) + abs({base})) // (2 * abs({base}))"
    return f"((sign({change}) * sign({base}) * ({basis_points}))::DECIMAL(30,0) * 0.01)::DECIMAL(20,2)"
