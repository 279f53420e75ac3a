"""Exact monetary arithmetic. Rounding is half away from zero, and overflow returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, try_mod, zeroifnull

from tallyhouse.schemas import MONEY_TOTAL


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null values, or null if there are none."""
    return F.sum(amount).try_cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null values, or zero if there are none."""
    return zeroifnull(F.sum(amount)).try_cast(MONEY_TOTAL)


def pct_change(current: Column, previous: Column) -> Column:
    """Return the percent change to two decimals, or null if either input is null or `previous` is zero."""
    # Decimal division rounds, and double rounding can give the wrong result near a tie. Truncating the
    # quotient to thousandths of a percent first makes the division exact.
    scaled_change = (current - previous) * 100_000
    thousandths = try_divide(scaled_change - try_mod(scaled_change, previous), previous)
    return (thousandths / 1000).try_cast(MONEY_TOTAL)
