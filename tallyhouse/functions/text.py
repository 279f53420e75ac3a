"""Expressions for handling missing values, whitespace and email addresses in raw strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    replace,
    when,
)

# Placeholders that spreadsheets and CSV exporters use for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (the highest code point is U+3000) and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same set as a regex character class. If listed, non-ASCII characters are tested one by one in Java.
_WHITESPACE_CLASS = r"\p{Z}\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85"

# An address has the form X@Y.Z, where each part is non-empty and contains no '@' or whitespace.
_EMAIL_PART = f"[^@{_WHITESPACE_CLASS}]+"
EMAIL_PATTERN = rf"^{_EMAIL_PART}@{_EMAIL_PART}\.{_EMAIL_PART}\n?\z"


def null_if_missing(column: str) -> Column:
    """Replace strings that exactly match a missing-value token with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"IF(`{column}` IN ({tokens}), NULL, `{column}`)")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Plain `trim` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or only whitespace. Never returns null."""
    return coalesce(strip(text), lit("")) == ""


def normalize_label(text: Column | str) -> Column:
    """Strip and lowercase a manually entered label for comparison."""
    return lower(strip(text))


def is_label(column: str, labels: Sequence[str]) -> Column:
    """Check whether the string is one of the ASCII `labels`, ignoring case and surrounding whitespace."""
    padding = f"[{_WHITESPACE_CLASS}]*"
    return col(column).rlike(
        rf"^{padding}(?i:{'|'.join(map(re.escape, labels))}){padding}\z"
    )


def is_email(column: str) -> Column:
    """Check whether the untrimmed string looks like an email address. Allows one trailing newline."""
    return col(column).rlike(EMAIL_PATTERN)


def to_single_line(text: Column | str) -> Column:
    """Format a postal address on one line, replacing each newline with a comma and a space."""
    return replace(text, lit("\n"), lit(", "))


def to_csv_record(columns: list[str]) -> Column:
    """Serialize columns as a CSV record with minimal quoting. Nulls become empty fields."""

    def format_csv_field(column: str) -> Column:
        text = coalesce(col(column).cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *map(format_csv_field, columns))
