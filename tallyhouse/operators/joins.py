"""Equi-joins for skewed data, where a hot key such as a guest account may dominate a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.sizing import (
    SAMPLED_ROWS_PER_SLICE,
    Sampler,
    fits_broadcast,
    sample_for_slices,
)

SALT_COLUMN = "_salt"
SALT_COUNT = "_salt_count"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | Sampler | None = None,
) -> DataFrame:
    """Join `facts` to a table with few rows per `key`, handling skew. The result matches a plain join.

    The lookup table is broadcast if it is small enough. Otherwise fact rows with hot keys, including
    null, are salted, and only the lookup rows for those keys are replicated.

    Hot key detection scans the key column before the join. If `facts` is expensive to compute, pass
    a cheaper DataFrame with the same keys, or a sampler of them, as `keys_from`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched copies of lookup rows"
        )
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    hot_keys = _collect_hot_keys(facts if keys_from is None else keys_from, key)
    if hot_keys is None:
        return facts.join(lookup, key, how)
    return (
        add_salt(facts, hot_keys, key)
        .join(replicate_per_salt(lookup, hot_keys, key), [key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def skewed_many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, *, keep_left: bool = False
) -> DataFrame:
    """Perform an inner or left join in which both sides may have hot keys.

    Hot keys in `right` are salted, and each matching left row is replicated once per salt.
    """
    non_null_right = right.filter(isnotnull(key))
    how = "left" if keep_left else "inner"
    if fits_broadcast(right):
        return left.join(broadcast(right), key, how)
    if (hot_keys := _collect_hot_keys(non_null_right, key)) is None:
        return lookup_join(left, right, key, how)
    salted_key = struct(key, SALT_COLUMN)
    matched = lookup_join(
        replicate_per_salt(left, hot_keys, key)
        .withColumn("_share", salted_key)
        .drop(SALT_COLUMN),
        add_salt(non_null_right, hot_keys, key)
        .withColumn("_share", salted_key)
        .drop(key, SALT_COLUMN),
        "_share",
    ).drop("_share")
    if not keep_left:
        return matched
    unmatched = lookup_join(
        left, non_null_right.select(key).distinct(), key, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on the shared `keys`, using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def find_hot_keys(source: DataFrame | Sampler, key: str) -> DataFrame:
    """Return the keys estimated to fill at least two slices, with a salt count of one per slice.

    There are at most half as many hot keys as slices, so the result is safe to broadcast.
    """
    salt_count = floor(count("*") / SAMPLED_ROWS_PER_SLICE).alias(SALT_COUNT)
    sample = (
        sample_for_slices(source.select(key))
        if isinstance(source, DataFrame)
        else source()
    )
    return sample.groupBy(key).agg(salt_count).filter(col(SALT_COUNT) > 1)


def add_salt(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Assign each row one of its key's salts. The assignment is deterministic across task retries."""
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), col(SALT_COUNT))
    joined = null_safe_join(df, broadcast(hot_keys), [key], "left")
    return joined.withColumn(SALT_COLUMN, zeroifnull(salt)).drop(SALT_COUNT)


def replicate_per_salt(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Replicate each row once per salt of its key."""
    salts = sequence(lit(0), coalesce(col(SALT_COUNT), lit(1)) - 1)
    return (
        df.join(broadcast(hot_keys), key, "left")
        .withColumn(SALT_COLUMN, explode(salts))
        .drop(SALT_COUNT)
    )


def _collect_hot_keys(source: DataFrame | Sampler, key: str) -> DataFrame | None:
    """Collect hot keys to the driver so both join sides see the same set. Return None if it is empty."""
    hot_keys = find_hot_keys(source, key)
    collected = hot_keys.toArrow()
    return (
        hot_keys.sparkSession.createDataFrame(collected) if collected.num_rows else None
    )
