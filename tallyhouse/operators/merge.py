"""Stacking, merging and comparing tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, struct, when

from tallyhouse.operators.sizing import fits_broadcast


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames, with columns lined up by name and null where a frame lacks one."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def pair_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key, with its other columns as structs `old` and `new`, null where absent.

    `key` must be unique on each side, which also means that this join cannot be skewed.
    """
    values = struct(*(column for column in old.columns if column != key))
    old, new = old.select(key, values.alias("old")), new.select(
        key, values.alias("new")
    )
    if fits_broadcast(old) or not fits_broadcast(new):
        return old.join(new, key, "full")
    # A full join shuffles both sides. When a small table meets a large one, most of that can stay put.
    keys = broadcast(new.select(key))
    touched = old.join(keys, key, "left_semi")
    untouched = old.join(keys, key, "left_anti")
    return stack([touched.join(new, key, "full"), untouched])


def upsert(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """`target` after each incoming row has replaced the row with its key, or been inserted.

    `merge_action` says what happened to a row: 'inserted', 'updated', 'unchanged' if an equal row
    came in, or 'kept' if none did. For updated rows, the struct `replaced` has the earlier values.
    """
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        pair_versions(target, incoming, key)
        .withColumns({"row": coalesce(new, old), "merge_action": action})
        .select(key, "row.*", "merge_action", when(old != new, old).alias("replaced"))
    )


def differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The keys that were 'added', 'removed' or 'changed', with the names of the changed columns."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed = [
        when(~old[column].eqNullSafe(new[column]), column)
        for column in before.columns
        if column != key
    ]
    return (
        pair_versions(before, after, key)
        .filter(~old.eqNullSafe(new))
        .select(
            key,
            change_type.alias("change_type"),
            when(change_type == "changed", concat_ws(",", *changed)).alias(
                "changed_columns"
            ),
        )
    )
