"""Row-level validation rules for each table, in evaluation order.

A row is rejected for the first rule that it fails. The duplicate check precedes the content checks,
so later occurrences of an id are rejected even when the first occurrence is invalid.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, when

from tallyhouse.functions.numbers import is_negative
from tallyhouse.functions.text import is_blank, is_email, is_label

# Valid order statuses.
ORDER_STATUSES = ("completed", "pending", "cancelled", "shipped")


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a row with `reason` when `fails(column)` is true. A null result passes."""

    reason: str
    column: str
    fails: Callable[[str], Column]


def duplicate_flag_name(column: str) -> str:
    """Return the name of the flag that is true when an earlier row has the same value in `column`."""
    return f"_repeats_{column}"


def parent_flag_name(column: str) -> str:
    """Return the name of the flag that is true when `column` references an accepted parent, otherwise null."""
    return f"_has_parent_{column}"


def is_repeat(column: str) -> Column:
    return col(duplicate_flag_name(column))


def is_orphan(column: str) -> Column:
    return isnull(parent_flag_name(column))


def is_malformed_email(column: str) -> Column:
    return ~is_email(column)


def is_invalid_status(column: str) -> Column:
    """Check for a null or unknown status, ignoring case and surrounding whitespace. The stored value is unchanged."""
    return isnull(column) | ~is_label(column, ORDER_STATUSES)


ORPHAN_RULES = (
    Rule("Orphan customer_id", "customer_id", is_orphan),
    Rule("Orphan product_id", "product_id", is_orphan),
)

RULES = {
    "customers": (
        Rule("Null customer_id", "customer_id", isnull),
        Rule("Duplicate customer_id", "customer_id", is_repeat),
        Rule("Null or empty email", "email", is_blank),
        Rule("Malformed email", "email", is_malformed_email),
    ),
    "products": (
        Rule("Null product_id", "product_id", isnull),
        Rule("Duplicate product_id", "product_id", is_repeat),
        Rule("Null category", "category", is_blank),
        Rule("Negative price", "price", is_negative),
    ),
    "orders": (
        Rule("Null order_id", "order_id", isnull),
        Rule("Duplicate order_id", "order_id", is_repeat),
        Rule("Null quantity", "quantity", isnull),
        Rule("Invalid status", "status", is_invalid_status),
        Rule("Negative total_amount", "total_amount", is_negative),
        *ORPHAN_RULES,
    ),
}


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason for the first rule that a row fails, or null if all rules pass."""
    return coalesce(*(when(rule.fails(rule.column), rule.reason) for rule in rules))
