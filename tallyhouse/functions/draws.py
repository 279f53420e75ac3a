"""Deterministic pseudorandom column expressions.

Each value is a hash of the seed, a label and the row ID. Unlike `rand`, it is unaffected by row
order, partitioning and task retries. Different labels produce independent values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.schemas import MONEY

_RESOLUTION = 2**53


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generate reproducible random values for rows identified by `id_column`."""

    seed: int
    id_column: str

    def integer(self, label: str, low: int, high: Column | int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        row_hash = xxhash64(lit(f"{self.seed}:{label}"), self.id_column)
        return pmod(row_hash, lit(high) - low + 1) + low

    def uniform(self, label: str) -> Column:
        """Return a uniformly distributed value in [0, 1)."""
        return self.integer(label, 0, _RESOLUTION - 1) / _RESOLUTION

    def chance(self, label: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(label) < probability

    def money(self, label: str, low: int, high: int) -> Column:
        """Return a random amount with cent precision between `low` and `high`, inclusive."""
        return (self.integer(label, low * 100, high * 100) / 100).cast(MONEY)

    def choice(self, label: str, options: Sequence[str]) -> Column:
        """Return a random element of `options`."""
        return lit(list(options))[self.integer(label, 0, len(options) - 1)]
