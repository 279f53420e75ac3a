"""Tests for warehouse loads, reports, merges and replays, including reruns and failure recovery."""

from pathlib import Path

import pytest

from tallyhouse.plans import merges, restatement
from tallyhouse.plans.analysis_run import SOURCE_TABLES, run_analysis
from tallyhouse.plans.file_import import import_files
from tallyhouse.plans.incremental_load import load_increment
from tallyhouse.plans.replay import RECOVERED_ORDERS, replay_orphans
from tallyhouse.plans.shop_database import describe_shop_database, set_up_shop_database
from tallyhouse.plans.warehouse_load import load_raw_tables, compute_control_totals
from tallyhouse.schemas import ANALYSIS_DATABASE, IMPORTED
from tallyhouse.sources.tables import read_table, read_shop_tables
from tests.deliveries import make_raw_delivery
from tests.support import (
    Stopped,
    assert_rows,
    collect_rows,
    sample_data_dir,
    make_failing_store,
)

EXPECTED_REPORT = """\
=== Revenue by Product Category ===
category,total_revenue
"Home, Décor",25.50

=== Top 5 Customers by Spend ===
customer_id,name,total_spent
1,"Ana ""A""
Lee",25.50

=== Orders Count by Status ===
status,order_count
completed,3
Completed,1

=== Month-over-Month Revenue Change ===
month,monthly_revenue,prev_month_revenue,revenue_change_pct
2026-01,10.00,,
2026-03,15.50,10.00,55.00
"""


def test_failed_load_preserves_existing_tables_and_can_be_retried(spark, store):
    load_raw_tables(
        make_raw_delivery(spark, customers=[{}, {}, {}], orders=[{}, {"status": ""}]),
        store,
    )
    valid_delivery = make_raw_delivery(
        spark, orders=[{"order_id": "8"}, {"order_id": "9"}]
    )
    with pytest.raises(Stopped):
        load_raw_tables(valid_delivery, make_failing_store("orders", store))
    assert store.read("customers").count() == 3

    load_raw_tables(valid_delivery, store)
    assert_rows(
        compute_control_totals(store),
        [
            ("customers", 1, 1, None),
            ("products", 1, 1, 5),
            ("orders", 2, 2, 20),
            ("dead_letters", 0, None, None),
        ],
    )


def test_order_merge_recovers_from_failure_and_is_idempotent(spark, store):
    load_raw_tables(make_raw_delivery(spark, orders=[{}, {}]), store)
    orders = [
        {"total_amount": None},
        {"status": "???"},
        {},
        {"order_id": "3.5", "total_amount": "1"},
    ]
    delivery = make_raw_delivery(spark, orders=orders)
    with pytest.raises(Stopped):
        merges.merge_orders(delivery, make_failing_store("dead_letters", store))
    for order_1_action, order_3_action in [
        ("updated", "inserted"),
        ("unchanged", "unchanged"),
    ]:
        merges.merge_orders(delivery, store)
        stored_df = store.read("orders").select(
            "order_id", "total_amount", "merge_action"
        )
        assert_rows(
            stored_df,
            [(1, None, order_1_action), (2, 10, "kept"), (3, 10, order_3_action)],
        )
        assert store.read("dead_letters").count() == 1


def test_customer_merge_rejects_duplicate_emails_and_enables_orphan_replay(
    spark, store
):
    orphans = [
        {"customer_id": "3"},
        {"customer_id": "3", "product_id": "9"},
        {"customer_id": "4"},
    ]
    load_raw_tables(make_raw_delivery(spark, orders=[*orphans, {"status": ""}]), store)
    emails = ["new@shop.example", "1@shop.example", "x@shop.example", "x@shop.example"]
    delivery = make_raw_delivery(
        spark, customers=[{"email": email} for email in emails]
    )
    merges.merge_customers(delivery["customers"], store)
    assert_rows(
        store.read("customers").select("customer_id", "email"),
        [(1, emails[0]), (3, emails[2])],
    )

    for expected_count in (3, 2):
        assert (
            replay_orphans(
                store, store.read_all(["customers", "products"])
            ).rows.count()
            == expected_count
        )
        assert_rows(
            store.read(RECOVERED_ORDERS).select("order_id", "quantity"), [(1, 1)]
        )
    assert_rows(
        store.read("dead_letters").select("line_no", "rejection_reason"),
        [
            (2, merges.EMAIL_IN_USE),
            (4, merges.EMAIL_IN_USE),
            (2, "Orphan product_id"),
            (3, "Orphan customer_id"),
            (4, "Invalid status"),
        ],
    )


def test_restatement_updates_only_changed_months_and_is_idempotent(spark, store):
    orders = [{"order_date": day} for day in ("2026-01-05", "2026-02-05", None)]
    load_raw_tables(make_raw_delivery(spark, orders=orders), store)
    restatement.init_monthly_revenue(store)
    updated_orders = [
        orders[0],
        {"order_date": "2026-03-05"},
        {"order_date": None, "total_amount": "4"},
    ]
    delivery = make_raw_delivery(spark, orders=updated_orders)
    assert_rows(
        merges.merge_and_restate(delivery, store),
        [
            ("2026-01", 1, 10, 1, 10, False),
            ("2026-02", 1, 10, 0, 0, True),
            ("2026-03", 0, 0, 1, 10, True),
            (None, 1, 10, 1, 4, True),
        ],
    )
    assert merges.merge_and_restate(delivery, store).filter("restated").isEmpty()
    current_df = restatement.read_current_monthly_revenue(store)
    recomputed_df = restatement.aggregate_monthly_revenue(store.read("orders"))
    assert_rows(
        current_df.filter("orders > 0").drop("revision"), collect_rows(recomputed_df)
    )
    assert store.read(restatement.MONTHLY_REVENUE).count() == 6


def test_monthly_revenue_is_updated_by_merge_replay_and_full_load(spark, store):
    def collect_monthly_revenue():
        return collect_rows(
            restatement.read_current_monthly_revenue(store).select("orders", "revenue")
        )

    load_raw_tables(make_raw_delivery(spark, customers=[{}, {}]), store)
    restatement.init_monthly_revenue(store)
    merges.merge_orders(
        make_raw_delivery(spark, orders=[{}, {}, {"customer_id": "2"}]), store
    )
    assert collect_monthly_revenue() == [(2, 20)]
    replay_orphans(store, store.read_all(["customers", "products"]))
    assert collect_monthly_revenue() == [(3, 30)]
    load_raw_tables(make_raw_delivery(spark, orders=[{"total_amount": "7"}]), store)
    assert collect_monthly_revenue() == [(1, 7)]


@pytest.mark.parametrize(
    ("enforce", "expected"),
    [
        (
            False,
            [
                ("customers", 1, 0, 3, 1, 10),
                ("products", 0, 1, 1, 0, 10),
                ("orders", 1, 0, 2, 0, 20),
                ("replay", 0, 1, 2, 0, 15),
            ],
        ),
        (
            True,
            [
                ("customers", 0, 0, 2, 1, 10),
                ("products", 0, 1, 1, 0, 10),
                ("orders", 0, 0, 1, 1, 10),
                ("replay", 0, 0, 1, 0, 10),
            ],
        ),
    ],
)
def test_incremental_load_reports_or_rejects_constraint_violations(
    spark, store, enforce, expected
):
    load_raw_tables(make_raw_delivery(spark, customers=[{}, {}]), store)
    delivery = make_raw_delivery(
        spark,
        customers=[{"customer_id": "3", "email": "3@shop.example", "name": "x" * 5000}],
        products=[{"price": "6"}],
        orders=[{"customer_id": "2", "total_amount": "5"}, {"customer_id": "3"}],
    )
    result = load_increment(delivery, store, enforce=enforce)
    assert result.writes["customers"].broken == {"length:name": 1}
    assert result.writes["orders"].broken == (
        {"reference:customer_id": 1} if enforce else {}
    )
    assert_rows(result.summary, expected)


def test_rerunning_shop_database_setup_replaces_tables(spark, tmp_path):
    tables = read_shop_tables(
        spark, sample_data_dir("sf0.001"), list(ANALYSIS_DATABASE)
    )
    listings = []
    for _ in range(2):
        set_up_shop_database(tables, "set_up_twice", str(tmp_path / "it's here"))
        listings.append(
            sorted(collect_rows(describe_shop_database(spark, "set_up_twice")))
        )
    assert listings[0] == listings[1]
    assert_rows(spark.table("set_up_twice.payments"), collect_rows(tables["payments"]))


def test_analysis_overwrites_partial_output_of_failed_run(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "order_stage"))
    (tmp_path / "notes.txt").write_text("not a result")
    tables = {
        name: read_table(spark, sample_data_dir("sf0.001"), name)
        for name in SOURCE_TABLES
    }
    row_counts = {
        name: count
        for name, count, _ in collect_rows(run_analysis(tables, str(tmp_path)))
    }
    assert row_counts["order_stage"] == tables["shop_orders"].count()
    assert {path.name for path in tmp_path.iterdir()} == {*row_counts, "notes.txt"}


def test_import_preserves_text_and_fails_atomically_on_invalid_value(tmp_path, store):
    def write_products_csv(price: str) -> None:
        content = (
            f'"product_id","title","price","category"\r\n"1"," NA","{price}",""\r\n'
        )
        Path(tmp_path, "new_products.csv").write_bytes(content.encode("utf-8-sig"))

    specs = {"new_products": IMPORTED["new_products"]}
    write_products_csv("2.50")
    profile_df = import_files(str(tmp_path), store, specs).drop("table_name")
    assert_rows(
        profile_df,
        [
            ("product_id", 1, 0, 1, None),
            ("title", 1, 0, 1, 3),
            ("price", 1, 0, 1, None),
            ("category", 1, 1, 0, 0),
        ],
    )
    write_products_csv("free")
    with pytest.raises(Exception, match="new_products.csv"):
        import_files(str(tmp_path), store, specs)
    assert_rows(store.read("new_products"), [(1, " NA", 2.5, None)])
