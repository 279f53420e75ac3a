"""Tests for the physical plan properties that queries need to run at scale."""

import re

import pytest

from tallyhouse.cli import discover_queries
from tallyhouse.plans.warehouse_load import load_warehouse
from tallyhouse.schemas import WAREHOUSE
from tests.deliveries import write_csv_delivery
from tests.support import recorded_plans, sample_data_dir

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query_name: str) -> str:
        discover_queries()[query_name](spark, sample_data_dir("sf0.01")).explain(
            "formatted"
        )
        plan = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)
        return plan

    return explain


def test_revenue_report_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("revenue_by_category")
    assert "EqualTo(status,completed)" in plan
    assert "struct<product_id:bigint,status:string,total_amount:decimal(10,2)>" in plan
    assert "struct<product_id:bigint,category:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "spending_rank",
        "product_price_rank",
        "rank_in_method",
        "order_sequence",
        "cart_export_fill_down",
    ],
)
def test_large_groups_are_split_across_partitions(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"hashpartitioning\([^)]*_slice", plan)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name", ["conform_orders", "customer_orders", "customer_payments_left"]
)
def test_joins_on_hot_keys_are_salted(plan_of, name):
    assert re.search(r"hashpartitioning\([^)]*_salt", plan_of(name))


@pytest.mark.parametrize(
    "name", ["top_customers", "top_ranked_spenders", "top_products_by_category"]
)
def test_top_k_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(
        r"TakeOrderedAndProject|row_number\(\), \d, Partial", plan_of(name)
    )


def test_feed_pages_are_parsed_once_and_not_shuffled(plan_of):
    plan = plan_of("cart_totals_check")
    assert plan.count("from_json(") == 1
    assert "EqualTo(feed,carts)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("validate_orders", "orders_raw", 3),
        ("dead_letter_export", "customers_raw", 3),
        ("users_json_to_csv", "feed_pages", 1),
        ("carts_json_to_csv", "feed_pages", 1),
    ],
)
def test_input_scan_count_is_bounded(spark, name, table, most):
    with recorded_plans(spark) as plans:
        discover_queries()[name](spark, sample_data_dir("sf0.01")).toArrow()
    assert 1 <= sum(f"{table}.parquet" in plan for plan in plans) <= most


def test_load_scans_each_file_once(spark, tmp_path, store):
    with recorded_plans(spark) as plans:
        load_warehouse(write_csv_delivery(tmp_path / "in"), store)
    assert sum("Scan text" in plan for plan in plans) == len(WAREHOUSE)
