"""Parse numbers from raw strings without losing precision.

A valid number has an optional sign, ASCII digits with an optional decimal point, an optional exponent,
and optional surrounding whitespace: `7.0`, `007`, ` 7`, `1.5e2`. Anything else is invalid.

Parsing avoids intermediate doubles and fixed-precision decimals, which would conflate nearby values.
Each number is split into its sign, digits and decimal point position and truncated as a string, so it
is exact at any length. Each function first tries a fast path for the plain format nearly all rows use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.schemas import MONEY

NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_NO_EXPONENT_PATTERN = r"^\s*[+-]?\d+(?:\.\d*)?\s*\z"
_PLAIN_INTEGER_PATTERN = r"^\s*[+-]?\d+(?:\.0*)?\s*\z"

# An integer with this many digits overflows every target type, so digit strings are capped here.
_OVERFLOW_DIGITS = 20


def is_number(column: str) -> Column:
    """Check whether the string is a valid number. Returns null for null input."""
    return expr(_matches_sql(column, NUMBER_PATTERN))


def is_negative(column: str) -> Column:
    """Check whether the string is a negative number of any magnitude: `-0.001` is, but `-0.0` is not."""
    return expr(_matches_sql(column, rf"^(?=\s*-[0.]*[1-9]){NUMBER_PATTERN}"))


def to_integer(column: str, sql_type: str = "bigint") -> Column:
    """Parse a number and truncate toward zero. Returns null if it is invalid or overflows `sql_type`."""
    return expr(f"""try_cast(CASE
            WHEN {_matches_sql(column, _NO_EXPONENT_PATTERN)} THEN substring_index(`{column}`, '.', 1)
            ELSE {_parse_number_sql(column, lambda text: _scaled_integer_sql(text, 0))}
        END AS {sql_type})""")


def to_exact_integer(column: str) -> Column:
    """Parse a bigint. Returns null if invalid, out of range or fractional: `7.0` parses, `7.5` does not."""

    def exact_integer_sql(text: str) -> str:
        return f"IF({_canonical_key_sql(text, whole=False)} = {_canonical_key_sql(text, whole=True)}, {_scaled_integer_sql(text, 0)}, NULL)"

    return expr(f"""try_cast(CASE
            WHEN {_matches_sql(column, _PLAIN_INTEGER_PATTERN)} THEN substring_index(`{column}`, '.', 1)
            ELSE {_parse_number_sql(column, exact_integer_sql)}
        END AS bigint)""")


def to_money(column: str) -> Column:
    """Parse a number and round to cents, half away from zero. Returns null if invalid or out of range."""
    return expr(f"""try_cast(CASE
            WHEN {_matches_sql(column, _NO_EXPONENT_PATTERN)} THEN `{column}`
            ELSE concat({_parse_number_sql(column, lambda text: _scaled_integer_sql(text, 3))}, 'e-3')
        END AS {MONEY})""")


def number_key(column: str, *, whole: bool = False) -> Column:
    """Return a number's canonical string for use as a grouping or join key, or null if it is invalid.

    `7`, `007` and `0.7e1` share a key. With `whole`, the number is first truncated toward zero, so
    `7.5` shares it too. A number whose exponent has over 37 digits matches only identical strings.
    """
    return expr(rf"""CASE
            WHEN `{column}` RLIKE r'^[1-9]\d*\z'
                THEN concat(trim(TRAILING '0' FROM `{column}`), 'e', octet_length(`{column}`))
            ELSE {_parse_number_sql(column, lambda text: _canonical_key_sql(text, whole=whole))}
        END""")


def _parse_number_sql(column: str, build_sql: Callable[[str], str]) -> str:
    """Apply the `build_sql` expression to a number in any valid format, yielding null if it is invalid.

    The SQL lambda excludes the expression from code generation. If inlined, a few of these long, rarely
    needed expressions make the generated per-row method too large for the JVM to compile.
    """
    parsed_sql = f"IF({_matches_sql('_spelling', NUMBER_PATTERN)}, {build_sql('_spelling')}, NULL)"
    return f"get(transform(array(`{column}`), _spelling -> {parsed_sql}), 0)"


def _canonical_key_sql(column: str, *, whole: bool) -> str:
    digits = _significant_digits_sql(column)
    if whole:
        digits = f"substr({digits}, 1, {_integer_digit_count_sql(column, 0, f'length(`{column}`)')})"
    decimal_position = f"coalesce(string({_decimal_position_sql(column, 'decimal(37,0)')}), `{column}`)"
    key = f"concat({_sign_sql(column)}, trim(TRAILING '0' FROM {digits}), 'e', {decimal_position})"
    return f"regexp_replace({key}, '(?s)^-?e.*', '0')"


def _matches_sql(column: str, pattern: str) -> str:
    return f"`{column}` RLIKE r'{pattern}'"


def _sign_sql(column: str) -> str:
    return f"IF({_matches_sql(column, r'^\s*-')}, '-', '')"


def _significant_digits_sql(column: str) -> str:
    """Build SQL that extracts the mantissa's digits without leading zeros."""
    return rf"regexp_replace(`{column}`, r'^[^1-9eE]*|[eE].*|\D', '')"


def _decimal_position_sql(column: str, sql_type: str) -> str:
    """Build SQL for the decimal point's offset in the significant digits: 3 for `1.5e2`, -1 for `0.015`."""
    exponent = rf"try_cast(regexp_extract(concat(`{column}`, 'e0'), r'[eE]([+-]?\d+)') AS {sql_type})"
    return rf"(length({_significant_digits_sql(column)}) - length(regexp_extract(`{column}`, r'\.(\d*)')) + {exponent})"


def _integer_digit_count_sql(column: str, scale: int, max_digits: int | str) -> str:
    return f"int(least(greatest({_decimal_position_sql(column, 'double')} + {scale}, 0), {max_digits}))"


def _scaled_integer_sql(column: str, scale: int) -> str:
    """Build SQL for the number times `10**scale`, truncated toward zero, as a string."""
    length = _integer_digit_count_sql(column, scale, _OVERFLOW_DIGITS)
    return f"concat({_sign_sql(column)}, '0', rpad({_significant_digits_sql(column)}, {length}, '0'))"
