"""Tests for the streaming jobs. Each batch is a separate run, so it also exercises a restart."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.quality.validation import accepted_keys, validate_parents
from tallyhouse.session import session_settings
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import totals
from tallyhouse.streaming.order_validation import (
    follow_order_validation,
    read_routed_orders,
)
from tallyhouse.streaming.payment_match import (
    follow_payment_matches,
    read_payment_matches,
)
from tallyhouse.streaming.runtime import KeyedTable, read_file_stream
from tests.deliveries import make_raw_delivery
from tests.support import Stopped, assert_rows, collect_rows, table


class Inbox:
    def __init__(self, spark, base_dir: Path, name: str):
        self.spark = spark
        self.name = name
        self.folder = base_dir / name
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), name)

    def receive(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            str(self.folder)
        )


class CrashAfterPublishStore(TableStore):
    """Simulate a worst-case crash: the output is published, but Spark will replay the batch."""

    def publish(self, **changes):
        super().publish(**changes)
        raise Stopped


@pytest.fixture
def inbox(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield partial(Inbox, spark, tmp_path)


def run_job(job, store):
    job(store).awaitTermination()


def run_with_crash_and_restart(job, store):
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_job(job, CrashAfterPublishStore(store.spark, store.root))
    run_job(job, store)


def make_raw_order(line_no, order_id, status="completed", customer="1", total="5"):
    return (
        line_no,
        order_id,
        customer,
        "1",
        "1",
        "2026-01-01",
        status,
        total,
        datetime(2026, 1, 2),
    )


def test_detects_duplicate_ids_across_batches_and_crashes(spark, inbox, store):
    orders = inbox("orders_raw")
    parent_keys = accepted_keys(validate_parents(make_raw_delivery(spark)))
    job = partial(follow_order_validation, orders.stream, parent_keys)
    orders.receive(
        make_raw_order(11, "007"),
        make_raw_order(12, "8", "???"),
        make_raw_order(13, "7"),
        make_raw_order(14, "NA"),
    )
    run_job(job, store)
    orders.receive(make_raw_order(1, "7.0"), make_raw_order(15, "8"))
    orders.receive(make_raw_order(16, "9", customer="2"), make_raw_order(17, "A"))
    run_with_crash_and_restart(job, store)
    assert_rows(
        read_routed_orders(store),
        [
            (11, "007", None),
            (12, "8", "Invalid status"),
            (13, "7", "Duplicate order_id"),
            (14, None, "Null order_id"),
            (1, "7.0", "Duplicate order_id"),
            (15, "8", "Duplicate order_id"),
            (16, "9", "Orphan customer_id"),
            (17, "A", None),
        ],
    )


def test_late_order_updates_monthly_revenue_exactly_once(spark, inbox, store):
    def make_order(order_id, order_date, total):
        return (order_id, 1, 1, 1, order_date, "completed", total)

    orders = inbox("shop_orders")
    products_df = table(spark, "shop_products", [(1, "Mug", None, None)])
    job = partial(totals.follow_category_revenue, orders.stream, products_df)
    orders.receive(
        make_order(1, date(2020, 1, 1), Decimal(2)),
        make_order(2, date(2026, 5, 1), None),
    )
    run_job(job, store)
    orders.receive(
        make_order(3, date(2020, 1, 9), Decimal(3)), make_order(4, None, Decimal(1))
    )
    run_with_crash_and_restart(job, store)
    expected = [("2020-01", None, 2, 5), ("2026-05", None, 1, None), (None, None, 1, 1)]
    assert_rows(store.read(totals.CATEGORY_REVENUE), expected)


def test_redelivered_payments_are_deduplicated_and_refunds_clear_flag(inbox, store):
    payments = inbox("new_payments")
    job = partial(totals.follow_customer_totals, payments.stream)
    payment = (1, None, 5, Decimal(250), "Cash", None)
    null_payment = (None,) * 6
    payments.receive(payment, null_payment)
    run_job(job, store)
    assert_rows(
        totals.CUSTOMER_TOTALS.read(store), [(5, 1, 250, True), (None, 1, None, False)]
    )
    payments.receive(payment, null_payment, (1, None, 5, Decimal(-50), "Cash", None))
    run_with_crash_and_restart(job, store)
    assert_rows(
        totals.CUSTOMER_TOTALS.read(store), [(5, 2, 200, False), (None, 1, None, False)]
    )


def test_daily_defects_count_every_defect_in_a_row(inbox, store):
    orders = inbox("orders_raw")
    for order in (
        make_raw_order(1, "NA", "???", total="-1"),
        make_raw_order(2, "2", total=None),
    ):
        orders.receive(order)
        run_job(partial(totals.follow_daily_defects, orders.stream), store)
    assert_rows(
        totals.DAILY_DEFECTS.read(store), [(date(2026, 1, 2), 2, 1, 0, 1, 1, 0.5, 2)]
    )


def test_job_with_trigger_interval_keeps_running(inbox, store):
    orders = inbox("orders_raw")
    query = totals.follow_daily_defects(orders.stream, store, interval="1 second")
    try:
        for line_no in (1, 2):
            orders.receive(make_raw_order(line_no, "1"))
            query.processAllAvailable()
            assert_rows(
                totals.DAILY_DEFECTS.read(store).select("line_count"), [(line_no,)]
            )
    finally:
        query.stop()


def test_out_of_order_page_does_not_overwrite_newer_data(inbox, store):
    pages = inbox("feed_pages")
    for page_id, year in enumerate((2026, 2025)):
        body = f'[{{"id": 1, "title": " {year} "}}]'
        page = (page_id, "products", "u", datetime(year, 1, 1), 200)
        pages.receive((*page, body), (*page, body[:-1]))
        run_job(partial(totals.follow_product_feed, pages.stream), store)
    assert_rows(
        totals.LATEST_PRODUCTS.read(store),
        [(1, "2026", None, None, datetime(2026, 1, 1), 2)],
    )


def test_compaction_removes_superseded_rows(inbox, store):
    payments = inbox("new_payments")
    counts = KeyedTable("counts", ["method"], batches_per_rewrite=2)
    for method in ("Cash", None, "Cash"):
        payments.receive((1, 1, 1, None, method, None))
        counts.follow(
            payments.stream.groupBy("method").count(), store, None
        ).awaitTermination()
    assert store.read("counts").count() == 2
    assert_rows(counts.read(store), [("Cash", 2), (None, 1)])


def test_payments_match_regardless_of_arrival_order(spark, inbox, store):
    def make_order(order_id, order_date):
        return (order_id, None, None, None, order_date, None, None)

    def make_payment(payment_id, order_id, payment_date):
        return (payment_id, order_id, 1, payment_date, None)

    orders = inbox("shop_orders")
    payments = inbox("shop_payments")
    skewed_payments = [
        make_payment(key, 2, date(2026, 1, 31)) for key in range(100, 300)
    ]
    job = partial(follow_payment_matches, orders.stream, payments.stream)

    orders.receive(make_order(1, date(1965, 1, 1)), make_order(9, None))
    payments.receive(
        make_payment(1, 1, date(1965, 1, 1)),
        make_payment(2, 2, date(2025, 12, 31)),
        *skewed_payments[:90],
    )
    run_job(job, store)
    # Later runs request a different salt count but must keep the one the state was built with.
    job = partial(job, salts=3)
    orders.receive(make_order(2, date(2026, 1, 1)), make_order(3, date(2026, 6, 1)))
    run_job(job, store)
    payments.receive(*skewed_payments[90:150])
    run_job(job, store)
    payments.receive(
        *skewed_payments[150:],
        make_payment(3, 2, date(2026, 2, 1)),
        make_payment(4, 3, date(2026, 6, 2)),
    )
    run_job(job, store)
    expected = [(1, 0), (4, 1), *((key, 30) for key in range(100, 300))]
    assert_rows(
        read_payment_matches(store).select("payment_id", "days_to_pay"), expected
    )


def test_initially_empty_stream_distributes_later_hot_key_across_tasks(
    spark, inbox, store
):
    orders = inbox("shop_orders")
    payments = inbox("shop_payments")
    job = partial(follow_payment_matches, orders.stream, payments.stream)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    run_job(job, store)
    orders.receive((1, None, None, None, date(2026, 1, 1), None, None))
    payments.receive(*((key, 1, 5, date(2026, 1, 2), None) for key in range(400)))
    run_job(job, store)
    rows_per_task = [
        count
        for _, count in collect_rows(
            read_payment_matches(store).groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 200


def test_match_window_is_thirty_calendar_days_across_dst_change(spark, inbox, store):
    orders = inbox("shop_orders")
    payments = inbox("shop_payments")
    orders.receive((1, None, None, None, date(2026, 2, 13), None, None))
    payments.receive(
        (1, 1, 5, date(2026, 3, 15), None), (2, 1, 5, date(2026, 3, 16), None)
    )
    job = partial(follow_payment_matches, orders.stream, payments.stream)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        run_job(job, store)
    assert_rows(
        read_payment_matches(store).select("payment_id", "days_to_pay"), [(1, 30)]
    )


def test_rows_are_buffered_and_matched_exactly_once_across_crashes(inbox, store):
    orders = inbox("shop_orders")
    payments = inbox("shop_payments")
    job = partial(follow_payment_matches, orders.stream, payments.stream)
    run_job(job, store)
    assert_rows(read_payment_matches(store), [])
    orders.receive(
        *((key, None, None, None, date(2026, 1, 1), None, None) for key in range(50))
    )
    payments.receive(
        (1, 1, 5, date(2026, 1, 1), None), (2, 50, 5, date(2026, 1, 31), None)
    )
    run_with_crash_and_restart(job, store)
    orders.receive((50, None, None, None, date(2026, 1, 1), None, None))
    payments.receive((3, 1, 5, date(2026, 1, 31), None))
    run_with_crash_and_restart(job, store)
    assert_rows(
        read_payment_matches(store).select("payment_id", "days_to_pay"),
        [(1, 0), (2, 30), (3, 30)],
    )
    assert store.read("waiting").count() == 54


def test_state_is_evicted_only_after_both_streams_advance(inbox, store):
    orders = inbox("shop_orders")
    payments = inbox("shop_payments")
    job = partial(
        follow_payment_matches, orders.stream, payments.stream, batches_per_rewrite=0
    )
    order_dates = {1: date(2025, 12, 31), 2: date(2026, 1, 1), 3: date(2026, 6, 1)}
    orders.receive(
        *((key, None, None, None, day, None, None) for key, day in order_dates.items())
    )
    run_job(job, store)
    for key in (1, 2):
        payments.receive((key, 2, 5, date(2026, 1, 31), None))
        run_job(job, store)
    assert_rows(
        read_payment_matches(store).select("payment_id", "days_to_pay"),
        [(1, 30), (2, 30)],
    )
    state_df = store.read("waiting").select("order_id", "payment_id")
    assert_rows(state_df, [(2, None), (3, None), (2, 1), (2, 2)])
