"""Tests for joins, row selection, merges, struct flattening and connected components."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import (
    SALT_COLUMN,
    find_hot_keys,
    lookup_join,
    skewed_many_to_many_join,
    add_salt,
)
from tallyhouse.operators.merge import diff_tables, upsert
from tallyhouse.operators.nested import flatten_structs
from tallyhouse.operators.selection import first_per_key, last_per_key, top_k_per_group
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import literal_table
from tests.support import assert_rows, collect_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table with hot keys 1, 2 and null. Key 2 has no match in the joined tables."""
    return spark.range(4000).selectExpr(
        "id", "array(1, 2, NULL, id % 301)[id % 4] AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, facts, how):
    lookup_rows = [
        (1, "one"),
        (1, "again"),
        (None, "null"),
        *((k, str(k)) for k in range(3, 200)),
    ]
    lookup_df = literal_table(spark, lookup_rows, "k long, label string")
    assert_rows(
        lookup_join(facts, lookup_df, "k", how),
        collect_rows(facts.join(lookup_df, "k", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_many_to_many_join_matches_plain_join(spark, as_if_large, facts, how):
    right_df = spark.range(500).selectExpr(
        "array(1, 7, NULL, id)[id % 4] AS k", "id % 50 AS other"
    )
    joined_df = skewed_many_to_many_join(facts, right_df, "k", keep_left=how == "left")
    assert_rows(joined_df, collect_rows(facts.join(right_df, "k", how)))


def test_salting_splits_every_hot_key(facts):
    hot_keys_df = find_hot_keys(facts, "k")
    assert {key for key, _ in collect_rows(hot_keys_df)} == {1, 2, None}
    max_group_size = (
        add_salt(facts, hot_keys_df, "k")
        .groupBy("k", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 4000 / 16


def test_lookup_join_rejects_join_type_that_would_duplicate_rows(facts):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, facts, "k", "full")


def test_only_inputs_known_to_be_small_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000).join(spark.range(1000), "id").distinct())
    assert not fits_broadcast(spark.range(10**9).filter("id < 5"))


@pytest.mark.parametrize(
    "value", ["repeat('x', 20000)", "array(struct(repeat('x', 20000)))"]
)
def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark, value):
    materialized_df = materialize(
        spark.range(5000).selectExpr("id", f"{value} AS value"), "compressible"
    )
    assert fits_broadcast(materialized_df.select("id")) and not fits_broadcast(
        materialized_df
    )


def test_first_and_last_per_key_return_entire_rows(spark):
    data = [("a", None, "x"), ("a", 2, None), (None, 1, "y"), (None, 3, "z")]
    data = literal_table(spark, data, "k string, at int, v string")
    assert_rows(first_per_key(data, ["k"], ["at"]), [("a", None, "x"), (None, 1, "y")])
    assert_rows(last_per_key(data, ["k"], ["at"]), [("a", 2, None), (None, 3, "z")])


def test_top_k_keeps_ties_and_ranks_nulls_last(spark):
    rows = [
        *(("a", v) for v in (9, 8, 7, 7, 6)),
        *((None, v) for v in (5, 5, None, None)),
    ]
    top_k_df = top_k_per_group(
        literal_table(spark, rows, "g string, v int"), ["g"], "v", 3, "rank"
    )
    expected = [
        ("a", 9, 1),
        ("a", 8, 2),
        *[("a", 7, 3), (None, 5, 1), (None, None, 3)] * 2,
    ]
    assert_rows(top_k_df, expected)


def test_upsert_and_diff_use_null_safe_equality(spark):
    schema = "id int, a string, b string"
    old_df = literal_table(
        spark, [(1, None, None), (2, "x", "y"), (3, "x", None)], schema
    )
    new_df = literal_table(
        spark, [(1, None, None), (2, "x", None), (4, None, None)], schema
    )
    assert_rows(
        upsert(old_df, new_df, "id").drop("replaced"),
        [
            (1, None, None, "unchanged"),
            (2, "x", None, "updated"),
            (3, "x", None, "kept"),
            (4, None, None, "inserted"),
        ],
    )
    expected = [(2, "changed", "b"), (3, "removed", None), (4, "added", None)]
    assert_rows(diff_tables(old_df, new_df, "id"), expected)


def test_upsert_merges_small_batch_into_large_table(spark):
    target_df = spark.range(2_000_000).withColumn("v", lit("old"))
    updates_df = literal_table(
        spark, [(-1, "a"), (5, "old"), (6, None)], "id long, v string"
    )
    merged_df = upsert(target_df, updates_df, "id")
    expected = [("inserted", 1), ("unchanged", 1), ("updated", 1), ("kept", 1_999_998)]
    assert_rows(merged_df.groupBy("merge_action").count(), expected)


def test_flattening_is_depth_first(spark):
    nested_df = spark.sql(
        """SELECT named_struct('z', named_struct('a.b', 1), 'y', 2) AS s, 3 AS __v,
        CAST(NULL AS struct<x: int>) AS n"""
    )
    flat_df = flatten_structs(nested_df)
    assert flat_df.columns == ["s__z__a.b", "s__y", "__v", "n__x"]
    assert_rows(flat_df, [(1, 2, 3, None)])


@pytest.mark.parametrize("max_remaining", [0, 20, 1000])
def test_connected_components_of_chain_star_and_pair(spark, max_remaining):
    chain = random.Random(5).sample(range(2**62, 2**62 + 1000), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in range(1, 50)),
        (-1, -2),
        (-2, -1),
        (99, 99),
    ]
    labels_df = connected_components(
        literal_table(spark, edges, "x long, y long"), max_remaining
    )
    components = collect_rows(
        labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    )
    assert sorted(nodes for _, nodes in components) == [
        [-2, -1],
        list(range(50)),
        sorted(chain),
    ]
