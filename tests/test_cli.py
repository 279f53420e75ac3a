"""End-to-end tests for the command-line interface."""

import csv
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.quality.defects import DEFAULT_RATES
from tallyhouse.schemas import IMPORTED
from tallyhouse.streaming.totals import CUSTOMER_TOTALS
from tests.deliveries import write_csv_delivery
from tests.support import assert_rows, collect_rows, sample_data_dir, table

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args) -> int:
    return main(["--verbose", *map(str, args)])


def test_generate_load_and_report(tmp_path, store):
    delivery_dir = tmp_path / "delivery"
    report_path = tmp_path / "report.csv"
    assert run_cli("generate", delivery_dir, "--customers", 2000, "--orders", 4000) == 0
    assert run_cli("load", delivery_dir, store.root) == 0
    assert run_cli("report", report_path, "--warehouse", store.root) == 0

    reason_counts = dict(
        collect_rows(store.read("dead_letters").groupBy("rejection_reason").count())
    )
    assert len(reason_counts) == 10
    assert reason_counts["Duplicate customer_id"] == pytest.approx(
        2000 * DEFAULT_RATES.duplicate_customer_id, 0.4
    )
    assert reason_counts["Null quantity"] == pytest.approx(
        4000 * DEFAULT_RATES.null_quantity, 0.25
    )
    assert report_path.read_text().count("=== ") == 4
    [(first_day, last_day)] = collect_rows(
        store.read("orders").selectExpr("min(order_date)", "max(order_date)")
    )
    assert 355 < (last_day - first_day).days <= 365 and last_day <= date.today()


def test_blocked_load_fails_and_reports_violation(tmp_path, store, capsys, caplog):
    assert (
        run_cli(
            "load",
            write_csv_delivery(tmp_path / "in", orders=[{"order_date": "soon"}]),
            store.root,
        )
        == 1
    )
    assert "1 row(s) of orders break date:order_date" in caplog.text
    assert "soon" in capsys.readouterr().out


def test_merge_then_replay(tmp_path, store):
    run_cli(
        "load",
        write_csv_delivery(tmp_path / "first", orders=[{"customer_id": "2"}]),
        store.root,
    )
    later_delivery = write_csv_delivery(
        tmp_path / "later", customers=[{}, {}], orders=[{"order_id": "5"}]
    )
    run_cli("merge", later_delivery, store.root, "--table", "customers")
    run_cli("merge", later_delivery, store.root, "--table", "orders")
    run_cli("replay", store.root)
    assert_rows(
        store.read("orders").select("order_id", "customer_id"), [(1, 2), (5, 1)]
    )


def test_fetch_appends_only_newly_fetched_records(tmp_path, store, monkeypatch):
    def fake_fetch(request):
        return 200, '[{"id": 1, "title": " Mug"}]'

    monkeypatch.setattr("tallyhouse.cli.http_fetcher", lambda: fake_fetch)
    (tmp_path / "urls.txt").write_text("https://shop.example/products\n\n")
    for _ in range(2):
        run_cli("fetch", tmp_path / "urls.txt", store.root)
    assert_rows(store.read("new_products"), [(1, "Mug", None, None)] * 2)


def test_flattened_documents_can_be_imported(tmp_path, store, capsys):
    def flatten(feed: str, document) -> Path:
        (tmp_path / f"{feed}.json").write_text(
            json.dumps(document, indent=2), encoding="utf-8-sig"
        )
        run_cli("flatten", tmp_path / f"{feed}.json", tmp_path, "--feed", feed)
        return tmp_path / f"{feed}.csv"

    flatten("users", [{"id": 4, "name": {"firstname": "Ana"}}]).rename(
        tmp_path / "new_customers.csv"
    )
    cart = {"id": 1, "userId": 4, "products": [{"id": 7}, {"id": 8}]}
    carts_dir = flatten("carts", {"carts": [cart], "skip": 0})
    # Simulate a spreadsheet export: drop page and row numbers and use the feed's original field names.
    csv_text = (
        next(carts_dir.glob("part-*"))
        .read_text()
        .replace(",page_", ",")
        .replace("userid", "userId")
    )
    with open(
        tmp_path / "orders_new.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
            row[2:] for row in csv.reader(csv_text.splitlines())
        )
    (tmp_path / "new_payments.csv").write_text(
        "payment_id,order_id,customer_id,amount,method,status\n"
    )
    (tmp_path / "new_products.csv").write_text("product_id,name,price,category\n")
    assert main(["import", str(tmp_path), store.root]) == 2
    assert "new_products.csv has the columns" in capsys.readouterr().err

    (tmp_path / "new_products.csv").write_text("product_id,title,price,category\n")
    run_cli("import", tmp_path, store.root)
    assert_rows(
        store.read("new_customers").select("id", "name__firstname"), [(4, "Ana")]
    )
    assert_rows(
        store.read("orders_new").select(
            "line_no", "file_name", "carts__userid", "page_skip"
        ),
        [(1, "orders_new.csv", 4, 0), (2, "orders_new.csv", None, None)],
    )


def test_imported_and_loaded_tables_can_be_queried(spark, tmp_path, store):
    records = {
        "new_customers": "4,,,,,,,,,,Ana,Lee,,\n",
        "new_payments": "1,1,4,2.50,Cash,\n2,1,4,5,Cash,\n",
    }
    for name, spec in IMPORTED.items():
        (tmp_path / f"{name}.csv").write_text(
            ",".join(spec.columns) + "\n" + records.get(name, "")
        )
    run_cli("import", tmp_path, store.root)
    run_cli("load", write_csv_delivery(tmp_path / "in"), store.root)
    for name, expected in {
        "customer_total_paid": ("Ana", "Lee", 7.5),
        "revenue_by_category": ("Home", 10),
    }.items():
        run_cli("query", name, store.root, "--output-dir", tmp_path / "out")
        assert_rows(spark.read.parquet(f"{tmp_path}/out/{name}.parquet"), [expected])


def test_follow_processes_only_new_files_on_restart(spark, tmp_path, store):
    for payment_id in (1, 2):
        batch_df = table(
            spark, "new_payments", [(payment_id, 1, 7, Decimal(150), "Cash", None)]
        )
        batch_df.write.mode("append").parquet(
            str(tmp_path / "inbox" / "new_payments.parquet")
        )
        run_cli("follow", "customer_totals", tmp_path / "inbox", store.root)
    assert_rows(CUSTOMER_TOTALS.read(store), [(7, 2, 300, True)])


def test_query_writes_parquet_result_and_sorted_csv(spark, tmp_path):
    run_cli(
        "query",
        "completed_orders_sorted",
        sample_data_dir("sf0.1"),
        "--output-dir",
        tmp_path,
    )
    files = sorted((tmp_path / "completed_orders").glob("part-*"))
    rows = (
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    )
    result_count = spark.read.parquet(
        str(tmp_path / "completed_orders_sorted.parquet")
    ).count()
    assert [int(row["sort_position"]) for row in rows] == list(
        range(1, result_count + 1)
    )
