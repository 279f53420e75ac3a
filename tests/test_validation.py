"""Tests for row-level validation, type casting, constraints and data quality metrics."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from statistics import mean

import pytest

from tallyhouse.functions.text import MISSING_TOKENS
from tallyhouse.quality.dead_letters import dead_letters, sample_dead_letters
from tallyhouse.quality.diagnostics import find_frequent_keys
from tallyhouse.quality.validation import validate_delivery
from tallyhouse.schemas import WAREHOUSE
from tallyhouse.sources.tables import read_raw_tables, read_table
from tests.deliveries import make_raw_delivery
from tests.support import assert_rows, collect_rows, sample_data_dir

CASES = {
    "customers": [
        ({}, None),
        ({"customer_id": None}, "Null customer_id"),
        ({"customer_id": "NA", "email": None}, "Null customer_id"),
        ({"customer_id": " 01.0"}, "Duplicate customer_id"),
        ({"customer_id": "70", "email": "a@b"}, "Malformed email"),
        ({"customer_id": "7e1"}, "Duplicate customer_id"),
        ({"email": "\t\xa0"}, "Null or empty email"),
        ({"email": " a@b.c"}, "Malformed email"),
        ({"email": "1@shop.example"}, None),
        ({"customer_id": "C-1"}, None),
        ({"customer_id": "c-1"}, None),
        ({"customer_id": "C-1"}, "Duplicate customer_id"),
        ({"customer_id": "80.9"}, None),
        ({"customer_id": "9007199254740992"}, None),
    ],
    "products": [
        ({}, None),
        ({"product_id": ""}, "Null product_id"),
        ({"product_id": "1", "price": "-1"}, "Duplicate product_id"),
        ({"category": "NA", "price": "-1"}, "Null category"),
        ({"category": "\N{IDEOGRAPHIC SPACE}"}, "Null category"),
        ({"price": "-0.001"}, "Negative price"),
        ({"price": "-0.0"}, None),
        ({"price": "call us"}, None),
        ({"price": None}, None),
    ],
    "orders": [
        ({}, None),
        ({"order_id": "nan"}, "Null order_id"),
        ({"order_id": "1.0", "quantity": None}, "Duplicate order_id"),
        ({"quantity": None, "status": "???", "customer_id": "999"}, "Null quantity"),
        ({"status": None}, "Invalid status"),
        ({"status": "canceled", "total_amount": "-1"}, "Invalid status"),
        ({"status": " Completed\xa0", "quantity": "two", "total_amount": "tbd"}, None),
        ({"total_amount": "-1e-9", "customer_id": "999"}, "Negative total_amount"),
        ({"customer_id": None, "product_id": None}, "Orphan customer_id"),
        ({"customer_id": "70"}, "Orphan customer_id"),
        ({"customer_id": "C-1"}, "Orphan customer_id"),
        ({"customer_id": "80"}, None),
        ({"customer_id": "80.9"}, "Orphan customer_id"),
        ({"customer_id": "9007199254740993"}, "Orphan customer_id"),
        ({"product_id": "6"}, "Orphan product_id"),
    ],
}


@pytest.fixture(scope="module")
def sample_verdicts(spark, tmp_path_factory):
    raw_tables = read_raw_tables(spark, sample_data_dir("sf0.01"))
    return validate_delivery(raw_tables, str(tmp_path_factory.mktemp("verdicts")))


def test_rejection_reason_comes_from_first_failing_rule(spark):
    overrides = {
        table: [override for override, _ in cases] for table, cases in CASES.items()
    }
    for table, result in validate_delivery(
        make_raw_delivery(spark, **overrides)
    ).items():
        expected = enumerate((reason for _, reason in CASES[table]), start=1)
        assert_rows(result.rows.select("line_no", "rejection_reason"), expected)


def test_failed_casts_become_null_without_dropping_rows(spark):
    orders = [
        {
            "order_id": "9007199254740993.0",
            "quantity": "-2.5",
            "total_amount": "12.345",
        },
        {
            "order_id": "A-1",
            "quantity": "4e9",
            "order_date": "2026-02-30",
            "total_amount": "1e12",
        },
    ]
    assert_rows(
        validate_delivery(make_raw_delivery(spark, orders=orders))["orders"].typed(),
        [
            (
                1,
                9007199254740993,
                1,
                1,
                -2,
                date(2026, 1, 15),
                "completed",
                Decimal("12.35"),
            ),
            (2, None, 1, 1, None, None, "completed", None),
        ],
    )


def test_accepted_rows_pass_revalidation(sample_verdicts):
    revalidated = validate_delivery(
        {name: result.accepted() for name, result in sample_verdicts.items()}
    )
    assert dead_letters(revalidated.values()).isEmpty()


def test_validated_rows_are_partitioned_by_outcome(sample_verdicts):
    orders = sample_verdicts["orders"]
    partition_dirs = {path.split("/")[-2] for path in orders.rows.inputFiles()}
    assert partition_dirs == {"outcome=accepted", "outcome=rejected"}
    assert orders.accepted().count() + orders.rejected().count() == orders.rows.count()


def test_dead_letter_sample_is_uniform_per_reason_and_deterministic(sample_verdicts):
    dead_letters_df = dead_letters(sample_verdicts.values())
    groups, raw_ids = defaultdict(list), {}
    for row in dead_letters_df.sort("line_no").collect():
        groups[row.rejection_reason].append(row.line_no)
        raw_ids[row.source_table, row.line_no] = row[WAREHOUSE[row.source_table].key]

    sample = collect_rows(sample_dead_letters(dead_letters_df))
    assert Counter(row[2] for row in set(sample)) == {
        r: min(20, len(g)) for r, g in groups.items()
    }
    for table, line_no, reason, raw_id, size in sample:
        assert (raw_id, size) == (raw_ids[table, line_no], len(groups[reason]))
    relative_ranks = [
        groups[reason].index(line_no) / size for _, line_no, reason, _, size in sample
    ]
    assert 0.4 < mean(relative_ranks) < 0.6
    assert_rows(sample_dead_letters(dead_letters_df.repartition(5)), sample)
    assert set(collect_rows(sample_dead_letters(dead_letters_df, seed=7))) != set(
        sample
    )


def test_frequent_keys_match_exact_counts(spark):
    columns = ["customer_id", "product_id"]
    orders_df = read_table(spark, sample_data_dir("sf0.01"), "orders_raw").repartition(
        4
    )
    keys = collect_rows(orders_df.select(columns))
    expected = [
        (column, key, count, len(keys))
        for column, values in zip(columns, zip(*keys))
        for key, count in Counter(values).items()
        if key not in (None, *MISSING_TOKENS) and count >= 0.005 * len(keys)
    ]
    assert len(expected) > 5
    assert_rows(find_frequent_keys(orders_df, columns), expected)


def test_frequent_key_threshold_is_inclusive(spark):
    keys_df = spark.range(1000).selectExpr(
        "IF(id < 5, 'x', IF(id < 400, 'NA', string(id))) AS k"
    )
    assert_rows(find_frequent_keys(keys_df, ["k"]), [("k", "x", 5, 1000)])
