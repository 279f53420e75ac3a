"""Tests that sliced windows match native Spark windows and split large groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    dense_rank,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    lag,
    lead,
    rank,
    row_number,
    when,
)

from tallyhouse.operators.windows import SLICE, descending, ordered_groups
from tallyhouse.scratch import materialize
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import literal_table
from tests.support import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 6000


@pytest.fixture(scope="module", params=["few ties", "many ties", "many copies"])
def rows(request, spark):
    """Return a skewed DataFrame with about half of its rows in the 'hot' or null group."""
    rng = random.Random(4)
    records = []
    for index in range(ROW_COUNT):
        group = rng.choice(
            ["hot", "hot", None, *(f"g{rng.randrange(400)}" for _ in range(3))]
        )
        value = None if rng.random() < 0.005 else rng.randrange(-900, 900)
        if request.param != "few ties":
            value = rng.choice([value, 7, 7, None])
        records.append((group, value, 0 if request.param == "many copies" else index))
    return materialize(
        literal_table(spark, records, "g string, v int, serial int").repartition(3),
        "rows",
    )


@pytest.fixture(params=[["g"], []], ids=["per group", "whole table"])
def group(request):
    return request.param


def test_ranking_functions_match_native_window(rows, group):
    sliced = (
        ordered_groups(rows, group, descending("v"))
        .row_number("n")
        .rank("r")
        .dense_rank("d")
    )
    window = Window.partitionBy(group).orderBy(desc_nulls_last("v"))
    expected = [function().over(window) for function in (row_number, rank, dense_rank)]
    assert sliced.is_cut
    assert_rows(
        sliced.select(*group, "v", "n", "r", "d"),
        collect_rows(rows.select(*group, "v", *expected)),
    )


def test_running_sum_matches_native_window(rows, group):
    sliced = ordered_groups(rows, group, ["v"]).running_sum("total", "v")
    expected_df = rows.withColumn(
        "total", F.sum("v").over(Window.partitionBy(group).orderBy("v"))
    )
    assert_rows(sliced.select(*rows.columns, "total"), collect_rows(expected_df))


def test_neighbors_match_native_lag_and_lead(rows, group):
    sliced = ordered_groups(rows, group, descending("v", nulls_first=True))
    sliced = sliced.neighbors(previous={"before": "v"}, following={"after": "v"})
    window = Window.partitionBy(group).orderBy(desc_nulls_first("v"))
    expected_df = rows.select(
        *group, "v", lag("v").over(window), lead("v").over(window)
    )
    assert_rows(
        sliced.select(*group, "v", "before", "after"), collect_rows(expected_df)
    )


def test_forward_fills_across_all_null_slices(spark):
    marker = when(col("id").isin(700, 701, 4000), col("id"))
    filled = ordered_groups(spark.range(ROW_COUNT), [], ["id"]).fill_down(
        {"last": marker}
    )
    expected = [
        (n, max((m for m in (700, 701, 4000) if m <= n), default=None))
        for n in range(ROW_COUNT)
    ]
    assert_rows(filled.select("id", "last"), expected)


def test_slice_size_is_bounded(rows, group):
    slice_sizes_df = (
        ordered_groups(rows, group, ["v"]).rows.groupBy(*group, SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < ROW_COUNT / 10


def test_slice_count_scales_with_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        numbered_df = (
            ordered_groups(spark.range(100_000), [], ["id"]).row_number("n").rows
        )
        mismatches, slice_count = numbered_df.agg(
            expr("count_if(n != id + 1)"), count_distinct(SLICE)
        ).first()
    assert mismatches == 0
    assert slice_count > 1500
