"""Match a stream of payments to a stream of orders.

Rows are buffered in a state table, and each micro-batch is joined to the date range of that table it can
match. A stream-stream join would have to fix its join keys before knowing which orders are hot keys,
and would therefore keep several salted copies of every order in its state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_diff,
    date_from_unix_date,
    date_sub,
    expr,
    greatest,
    isnotnull,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import (
    SALT_COLUMN,
    SALT_COUNT,
    replicate_per_salt,
    find_hot_keys,
    add_salt,
)
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import literal_table
from tallyhouse.streaming.runtime import append_batch, read_batches, start

MATCHES = "payment_matches"
MATCH_SCHEMA = """payment_id bigint, order_id bigint, customer_id bigint, order_date date,
    payment_date date, amount int, days_to_pay int"""

# State table of buffered orders (null `payment_date`) and payments (null `order_date`).
PENDING_ROWS = "waiting"


def follow_payment_matches(
    orders: DataFrame,
    payments: DataFrame,
    store: TableStore,
    within_days: int = 30,
    interval: str | None = None,
    salts: int = 8,
    batches_per_rewrite: int = 32,
) -> StreamingQuery:
    """Append, exactly once, each payment made 0 to `within_days` days after its order date.

    Each stream must arrive in date order, but either may run ahead of the other. The state table is
    compacted periodically, evicting rows whose match window has closed in the slower stream.

    Any order, such as a clearing order, may become a hot key with a large share of all payments. Hot keys
    are detected per batch, and their payments are spread across at least `salts` salt values.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch():
            return
        staged = store.draft(PENDING_ROWS, batch)
        pending_df = (
            store.read(PENDING_ROWS) if PENDING_ROWS in store else staged.rows.limit(0)
        )
        matches = _find_new_matches(staged.rows, pending_df, within_days, salts)
        append_batch(store, {MATCHES: matches}, batch_id, along={PENDING_ROWS: staged})
        if len(store.folders(PENDING_ROWS)) > batches_per_rewrite:
            store.publish(
                replace={
                    PENDING_ROWS: _drop_expired_rows(
                        store.read(PENDING_ROWS), within_days
                    )
                }
            )

    order_events = orders.select("order_id", "customer_id", "order_date")
    payment_events = payments.select("payment_id", "order_id", "payment_date", "amount")
    events = union_by_name(
        [
            order_events.dropna(subset="order_date"),
            payment_events.dropna(subset="payment_date"),
        ]
    )
    return start(
        events.dropna(subset="order_id").writeStream.foreachBatch(process_batch),
        store,
        interval,
    )


def read_payment_matches(store: TableStore) -> DataFrame:
    """Return the matches from all committed batches."""
    if store.last_batch() < 0:
        return literal_table(store.spark, [], MATCH_SCHEMA)
    return read_batches(store, MATCHES).drop("batch_id")


def _find_new_matches(
    batch_df: DataFrame, pending_df: DataFrame, within_days: int, salts: int
) -> DataFrame:
    """Return the matches whose order or payment is in the current batch."""
    min_order_date, max_order_date, min_payment_date, max_payment_date = _date_bounds(
        batch_df
    )

    def build_join_side(
        date_col: str, min_date: Column, max_date: Column, *columns: str
    ) -> DataFrame:
        new = batch_df.filter(isnotnull(date_col)).withColumn("is_new", lit(True))
        in_range = pending_df.filter(
            col(date_col).between(min_date, max_date)
        ).withColumn("is_new", lit(False))
        return union_by_name([new, in_range]).select(
            "order_id", date_col, *columns, col("is_new").alias(f"new_{date_col}")
        )

    orders = build_join_side(
        "order_date",
        date_sub(min_payment_date, within_days),
        max_payment_date,
        "customer_id",
    )
    payments = build_join_side(
        "payment_date",
        min_order_date,
        date_add(max_order_date, within_days),
        "payment_id",
        "amount",
    )
    return (
        _salted_join(payments, orders, salts)
        .withColumn("days_to_pay", date_diff("payment_date", "order_date"))
        .filter(
            col("days_to_pay").between(0, within_days)
            & expr("new_order_date OR new_payment_date")
        )
        .select(StructType.fromDDL(MATCH_SCHEMA).names)
    )


def _salted_join(payments: DataFrame, orders: DataFrame, salts: int) -> DataFrame:
    """Join on a salted key to spread payments across all tasks, replicating only the hot orders.

    The few hot keys are collected to the driver so that both sides use the same set. The merge hint keeps
    Spark from broadcasting the payments, which would reintroduce the skew.
    """
    hot_keys = find_hot_keys(payments, "order_id").withColumn(
        SALT_COUNT, greatest(SALT_COUNT, lit(salts))
    )
    hot_keys = hot_keys.sparkSession.createDataFrame(
        hot_keys.toArrow(), hot_keys.schema
    )
    salted = add_salt(payments, hot_keys, "order_id").repartition(
        get_shuffle_partitions(payments), "order_id", SALT_COLUMN
    )
    return salted.join(
        replicate_per_salt(orders, hot_keys, "order_id").hint("merge"),
        ["order_id", SALT_COLUMN],
    )


def _drop_expired_rows(pending_df: DataFrame, within_days: int) -> DataFrame:
    """Drop rows that no future row can match. Nothing expires until both streams have produced data."""
    _, max_order_date, _, max_payment_date = _date_bounds(pending_df)
    expiry_date = coalesce(date_add("order_date", within_days), "payment_date")
    is_expired = (expiry_date < max_order_date) & (expiry_date < max_payment_date)
    return pending_df.filter(~is_expired.eqNullSafe(True))


def _date_bounds(df: DataFrame) -> list[Column]:
    """Return the min and max order date, then the min and max payment date. Missing bounds are null."""
    bounds = (
        unix_date(agg_fn(column))
        for column in ("order_date", "payment_date")
        for agg_fn in (F.min, F.max)
    )
    return [date_from_unix_date(lit(day)) for day in df.agg(*bounds).first()]
