"""Skew-tolerant window functions for groups of any size.

A plain window sends each group to one task. That becomes a bottleneck when a guest account or one
payment method holds a third of the table, or when the whole table is ranked. This module range
partitions large groups into slices, using sampled boundaries. Spark's window functions run within
each slice, and a small broadcast table propagates counts, sums and edge values between slices. Rows
are shuffled once, small groups are not split, and the results match those of a plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.joins import find_hot_keys, null_safe_join
from tallyhouse.operators.sizing import (
    SAMPLED_ROWS_PER_SLICE,
    Sampler,
    fits_one_task,
    sample_for_slices,
)
from tallyhouse.scratch import materialize

# Band and slice ids increase with the sort order and are unique across split groups. Even bands lie
# between two boundaries and odd bands hold rows equal to a boundary, so ties always share a band.
# Each band is one slice, unless it has enough ties to need several.
BAND = "_band"
SLICE = "_slice"
# A group's first band id. Null for unsplit groups, whose band and slice ids are negative.
FIRST_BAND = "_first_band"


def descending(column: str, *, nulls_first: bool = False) -> list[Column]:
    """Return sort keys for `ordered_groups` that sort a numeric column in descending order."""
    value = col(column)
    return [-value] if nulls_first else [value.isNull(), -value]


def ordered_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sampler: Sampler | None = None,
) -> OrderedGroups:
    """Prepare `df` for window functions partitioned by `group_cols` and ordered by `order_cols`.

    Null keys form their own group, and empty `group_cols` means the whole table. Sorting is ascending
    with nulls first; see `descending`. The keys are scanned before the shuffle, so `df` should be
    materialized or cheap to compute, unless `sampler` supplies the columns the keys are derived from.
    """
    sort_names = [
        key if isinstance(key, str) else f"_sort_{index}"
        for index, key in enumerate(order_cols)
    ]
    derived_keys = [
        key.alias(name)
        for name, key in zip(sort_names, order_cols)
        if isinstance(key, Column)
    ]
    if not group_cols:
        # Always 0. A literal would be constant-folded, leaving the joins below without a join key.
        derived_keys.append(pmod(F.hash(*order_cols), lit(1)).alias("_whole_table"))
    df, group_cols, order_cols = (
        df.select("*", *derived_keys),
        list(group_cols) or ["_whole_table"],
        sort_names,
    )

    if not fits_one_task(df):
        sample = (
            sampler().select("*", *derived_keys)
            if sampler
            else sample_for_slices(df.select(*group_cols, *order_cols))
        )
        if (boundaries := _find_boundaries(sample, group_cols, order_cols)).num_rows:
            return OrderedGroups(
                _assign_slices(df, group_cols, order_cols, boundaries),
                group_cols,
                order_cols,
                is_cut=True,
            )
    return OrderedGroups(df, group_cols, order_cols, is_cut=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Builder that adds window columns over sorted groups. Chained calls share one shuffle."""

    rows: DataFrame
    group: list[str]
    order: list[str]
    is_cut: bool

    def select(self, *columns: Column | str) -> DataFrame:
        """Return a DataFrame with the given input and window columns."""
        return self.rows.select(*columns)

    def row_number(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group. Ties get consecutive numbers."""
        return self._count(name, F.row_number(), SLICE, count("*"))

    def rank(self, name: str) -> OrderedGroups:
        """Add the rank within each group. Ties share a rank and leave a gap."""
        return self._count(name, F.rank(), BAND, count("*"))

    def dense_rank(self, name: str) -> OrderedGroups:
        """Add the dense rank within each group. Ties share a rank and leave no gap."""
        return self._count(
            name, F.dense_rank(), BAND, count_distinct(struct(*self.order))
        )

    def running_sum(self, name: str, value: Column | str) -> OrderedGroups:
        """Add the cumulative sum through the current row and its ties. Null until the first non-null value."""
        total = F.sum(F.sum(value))
        carry_aggs = {
            "_before": total.over(self._earlier(BAND)),
            "_with_ties": when(col(BAND) % 2 == 1, total.over(self._across(BAND))),
        }
        preceding_sum = col("_before")
        local_sum = F.sum(value).over(self._within())
        running_total = coalesce(
            col("_with_ties"), preceding_sum + local_sum, preceding_sum, local_sum
        )
        return self._add({name: running_total}, BAND, carry_aggs)

    def neighbors(
        self, *, previous: Mapping[str, str], following: Mapping[str, str] | None = None
    ) -> OrderedGroups:
        """Add one-row lag (`previous`) and lead (`following`) columns, as {output name: source column}.

        Tied rows must have equal values in the source columns, or the result is nondeterministic.
        """
        columns, carry_aggs = {}, {}
        directions = ((previous, lag, max_by), (following or {}, lead, min_by))
        for column_mapping, shift_func, edge_func in directions:
            for name, column in column_mapping.items():
                # Wrap in a struct to distinguish a null value from a missing neighbour.
                value = struct(col(column).alias("value"))
                edge_value = edge_func(value, struct(*self.order))
                carry_aggs[f"_edge_{name}"] = shift_func(edge_value).over(
                    self._across(SLICE)
                )
                columns[name] = coalesce(
                    shift_func(value).over(self._within()), f"_edge_{name}"
                ).value
        return self._add(columns, SLICE, carry_aggs)

    def fill_down(self, values: Mapping[str, Column]) -> OrderedGroups:
        """Forward-fill each named expression with its last non-null value up to the current row."""
        running_window = self._within().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns, carry_aggs = {}, {}
        for name, value in values.items():
            last_in_slice = max_by(value, when(value.isNotNull(), struct(*self.order)))
            carry_aggs[f"_last_{name}"] = last(last_in_slice, True).over(
                self._earlier(SLICE)
            )
            columns[name] = coalesce(
                last(value, True).over(running_window), f"_last_{name}"
            )
        return self._add(columns, SLICE, carry_aggs)

    def _count(
        self, name: str, rank_expr: Column, range_col: str, count_expr: Column
    ) -> OrderedGroups:
        group_rank = rank_expr.over(self._within()).cast("bigint") + zeroifnull(
            "_before"
        )
        return self._add(
            {name: group_rank},
            range_col,
            {"_before": F.sum(count_expr).over(self._earlier(range_col))},
        )

    def _add(
        self, columns: dict[str, Column], range_col: str, carry_aggs: dict[str, Column]
    ) -> OrderedGroups:
        """Add `columns`, which may reference the `carry_aggs` computed per `range_col` (band or slice).

        The aggregate table has about two rows per boundary, so it is safe to broadcast.
        """
        if self.is_cut:
            carry_df = (
                self.rows.filter(isnotnull(FIRST_BAND))
                .groupBy(*self.group, range_col)
                .agg(*(value.alias(name) for name, value in carry_aggs.items()))
                .drop(*self.group)
            )
            df = self.rows.join(broadcast(carry_df), range_col, "left")
        else:
            df = self.rows.withColumns(dict.fromkeys(carry_aggs, lit(None)))
        return replace(self, rows=df.withColumns(columns).drop(*carry_aggs))

    def _within(self) -> WindowSpec:
        partition_cols = [*self.group, FIRST_BAND, SLICE] if self.is_cut else self.group
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _across(self, range_col: str) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(range_col)

    def _earlier(self, range_col: str) -> WindowSpec:
        return self._across(range_col).rowsBetween(Window.unboundedPreceding, -1)


def _find_boundaries(
    sample: DataFrame, group_cols: list[str], order_cols: list[str]
) -> pa.Table:
    """Return the sorted range boundaries of each large group, at most one per slice.

    They are collected to the driver so that every later use sees the same values. A sort value that
    fills several slices is repeated once per slice.
    """
    step = SAMPLED_ROWS_PER_SLICE
    sorted_keys = sort_array(collect_list(struct(*order_cols)))
    return (
        sample.groupBy(*group_cols)
        .agg(
            F.filter(sorted_keys, lambda _, index: index % step == step - 1).alias(
                "_cuts"
            )
        )
        .filter(size("_cuts") > 0)
        .withColumn(
            "_repeats", expr("size(filter(_cuts, (cut, i) -> cut = get(_cuts, i + 1)))")
        )
        .toArrow()
    )


def _assign_slices(
    source: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    boundaries: pa.Table,
) -> DataFrame:
    """Add `FIRST_BAND`, `BAND` and `SLICE` using a binary search over each group's boundaries."""
    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    has_duplicates = pc.sum(boundaries["_repeats"]).as_py() > 0
    first_bands = [
        2 * (max_boundaries + 1) * index for index in range(boundaries.num_rows)
    ]
    boundaries = boundaries.drop_columns("_repeats").append_column(
        FIRST_BAND, [first_bands]
    )
    df = source.withColumn("_position", struct(*order_cols))
    df = null_safe_join(
        df, broadcast(df.sparkSession.createDataFrame(boundaries)), group_cols, "left"
    )

    # Keep the band non-nullable, or joins would add a null filter that re-evaluates the search.
    band_sql = f"coalesce({FIRST_BAND} + 2 * _below + int(get(_cuts, _below) <=> _position), -2)"
    df = _count_preceding_boundaries(df, "_below", "<", max_boundaries).withColumn(
        BAND, expr(band_sql)
    )
    if not has_duplicates:
        return df.select(*source.columns, FIRST_BAND, BAND, col(BAND).alias(SLICE))
    return _distribute_ties(
        _count_preceding_boundaries(df, "_through", "<=", max_boundaries), source
    )


def _distribute_ties(banded: DataFrame, source: DataFrame) -> DataFrame:
    """Distribute rows equal to a duplicated boundary across one slice per occurrence."""

    def assign_slices_by(salt: Column) -> DataFrame:
        offset = zeroifnull(pmod(salt, expr("greatest(_through - _below, 1)")))
        return banded.select(
            *source.columns, FIRST_BAND, BAND, (col(BAND) + 2 * offset).alias(SLICE)
        )

    row_hash = xxhash64(*source.columns)
    if find_hot_keys(source.select(row_hash.alias("content")), "content").isEmpty():
        return assign_slices_by(row_hash)
    # Exact duplicates differ only in row order, which is nondeterministic. Materialize the slice
    # assignments so that they are consistent across readers and task retries.
    return materialize(assign_slices_by(monotonically_increasing_id()), "slices")


def _count_preceding_boundaries(
    df: DataFrame, name: str, comparison: str, max_boundaries: int
) -> DataFrame:
    """Count the boundaries before each row. One projection per step keeps the search in generated code."""
    df = df.withColumn(name, lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        condition = f"get(_cuts, {name} | {2**bit - 1}) {comparison} _position"
        df = df.withColumn(name, expr(f"{name} | IF({condition}, {2**bit}, 0)"))
    return df
