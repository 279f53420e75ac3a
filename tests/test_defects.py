"""Tests that injected defects match their configured rates, are labelled correctly, and are deterministic."""

from collections import Counter
from math import sqrt

import pytest

from tallyhouse.quality import defects, queries
from tallyhouse.sources.deliveries import read_delivered_table
from tallyhouse.sources.tables import read_shop_tables
from tests.support import assert_rows, collect_rows, sample_data_dir


@pytest.fixture(scope="module")
def shop(spark):
    return read_shop_tables(spark, sample_data_dir("sf0.01"))


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def assert_rates(defect_counts: Counter, row_count: int, **rates: float):
    for defect, rate in rates.items():
        assert abs(defect_counts[defect] - row_count * rate) <= 4 * sqrt(
            row_count * rate
        ), defect


def test_customer_defects_match_labels_and_rates(shop):
    source = collect_by_id(shop["customers"])
    corrupted = collect_by_id(defects.corrupt_customers(shop["customers"]))
    assert corrupted.keys() == source.keys()
    for key, row in corrupted.items():
        if row.id_defect:
            assert (
                row.customer_id < key and corrupted[row.customer_id].id_defect is None
            )
        else:
            assert row.customer_id == key
        expected_emails = {
            None: source[key].email,
            "null": None,
            "malformed": f"user{key}",
        }
        assert row.email == expected_emails[row.email_defect]
        assert row.address == (
            source[key].address and source[key].address.replace("\n", ", ")
        )
    defect_counts = Counter(
        label
        for row in corrupted.values()
        for label in (row.id_defect, row.email_defect)
    )
    assert_rates(defect_counts, len(source), duplicate=0.03, null=0.05, malformed=0.03)


def test_product_defects_match_labels_and_rates(shop):
    source = collect_by_id(shop["products"])
    corrupted = collect_by_id(defects.corrupt_products(shop["products"]))
    defect_counts = Counter()
    for key, row in corrupted.items():
        name_source_ids = (
            [other_id for other_id in source if other_id < key]
            if row.name_reused
            else [key]
        )
        assert row.name in {source[source_id].name for source_id in name_source_ids}
        assert row.category == (None if row.category_nulled else source[key].category)
        assert (
            -50 <= row.price <= -1
            if row.price_negated
            else row.price == source[key].price
        )
        defect_counts.update(
            name=row.name_reused, category=row.category_nulled, price=row.price_negated
        )
    assert_rates(defect_counts, len(source), name=0.04, category=0.05, price=0.05)


def test_order_defects_match_labels_and_rates(shop):
    source = collect_by_id(shop["orders"])
    corrupted = collect_by_id(defects.corrupt_orders(**shop))
    max_customer_id = max(collect_by_id(shop["customers"]))
    max_product_id = max(collect_by_id(shop["products"]))
    defect_checks = {
        "customer_id": lambda value: 1 <= value - max_customer_id <= 200,
        "product_id": lambda value: 1 <= value - max_product_id <= 100,
        "quantity": lambda value: value is None,
        "status": lambda value: value in defects.INVALID_STATUSES,
        "total_amount": lambda value: -500 <= value <= -1,
    }
    defect_counts = Counter()
    for key, row in corrupted.items():
        corrupted_columns = row.defects.split(",")
        defect_counts.update(corrupted_columns)
        for column, check in defect_checks.items():
            assert (
                check(row[column])
                if column in corrupted_columns
                else row[column] == source[key][column]
            )
    assert_rates(
        defect_counts, len(source), customer_id=0.04, product_id=0.04, total_amount=0.03
    )
    assert_rates(defect_counts, len(source), quantity=0.05, status=0.05)


def test_row_with_lowest_id_never_becomes_a_duplicate(shop):
    rates = defects.DefectRates(duplicate_customer_id=1)
    corrupted = collect_by_id(defects.corrupt_customers(shop["customers"], rates=rates))
    min_id = min(corrupted)
    assert corrupted.pop(min_id).id_defect is None
    assert {(row.customer_id, row.id_defect) for row in corrupted.values()} == {
        (min_id, "duplicate")
    }


def test_defects_do_not_depend_on_partitioning(shop, request):
    expected = collect_rows(defects.corrupt_customers(shop["customers"]))
    request.getfixturevalue("as_if_large")
    assert_rows(
        defects.corrupt_customers(shop["customers"].repartition(5, "name")), expected
    )


def test_delivery_preserves_source_order(spark, tmp_path):
    corrupted_df = queries.inject_customer_defects(
        spark, sample_data_dir("sf0.001"), str(tmp_path)
    )
    delivered_df = read_delivered_table(spark, str(tmp_path / "delivery"), "customers")
    expected = [
        str(row.customer_id) for row in corrupted_df.sort("source_id").collect()
    ]
    assert [
        row.customer_id for row in delivered_df.sort("line_no").collect()
    ] == expected
