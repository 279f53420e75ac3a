"""Select the first, last or top-k rows of each group.

Every operator here reduces groups before the shuffle, so no task receives an entire large group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    max_by,
    min_by,
    row_number,
    struct,
)

from tallyhouse.operators.joins import null_safe_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_cols` ascending with nulls first."""
    return _select_one_per_key(df, keys, order_cols, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_cols` ascending with nulls first."""
    return _select_one_per_key(df, keys, order_cols, max_by)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the rows ranked at most `k` in their group, by `value_col` descending with nulls last.

    Ties are kept, so the number of rows per group is unbounded. Each group is therefore reduced to
    its top `k` values first, which are then joined back to the input.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc_nulls_last(value_col))
    top_values = (
        df.select(
            *group_cols, value_col, row_number().over(rank_window).alias(rank_col)
        )
        .filter(col(rank_col) <= k)
        .groupBy(*group_cols, value_col)
        .agg(F.min(rank_col).cast("bigint").alias(rank_col))
    )
    # Without groups there are at most `k` values to broadcast. Otherwise Spark picks the join by size.
    return null_safe_join(
        df,
        top_values if group_cols else broadcast(top_values),
        [*group_cols, value_col],
    )


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)
