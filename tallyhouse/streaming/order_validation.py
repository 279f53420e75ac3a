"""Validate a stream of raw orders using the same rules as the batch load."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, isnull, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import union_by_name
from tallyhouse.quality.dead_letters import DEAD_LETTERS, dead_letters
from tallyhouse.quality.rules import duplicate_flag_name
from tallyhouse.quality.validation import (
    KEY,
    ValidationResult,
    apply_rules,
    normalize_missing_values,
    cast_to_schema,
    normalize_id,
    make_key_sampler,
    flag_parent_matches,
)
from tallyhouse.schemas import ORDERS
from tallyhouse.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.runtime import append_batch, read_batches, start

CLEAN_ORDERS = "clean_orders"

# Sentinel `first_line` for an id seen in an earlier batch. It never equals a real line number.
_IN_EARLIER_BATCH = -(2**63)


def follow_order_validation(
    raw_orders: DataFrame,
    parent_keys: Mapping[str, DataFrame],
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each order exactly once: typed to `clean_orders` if valid, otherwise raw to `dead_letters`.

    A stateful aggregation tracks the first occurrence of each id. Each micro-batch receives its own rows
    plus the aggregate rows for their ids, so its cost does not grow with the stream's history.
    Duplicates of an id are combined map-side before the shuffle.
    """
    parent_keys = {name: materialize(keys, name) for name, keys in parent_keys.items()}
    keyed_orders = normalize_missing_values(raw_orders, ORDERS).withColumn(
        KEY, normalize_id(ORDERS.key)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _cached(batch_df):
            # State is committed only when a batch is fully consumed, so consume replayed batches too.
            batch_df.count()
            if batch_id <= store.last_batch():
                return
            orders = batch_df.filter(isnull("first_line")).drop("first_line")
            flagged = _flag_duplicates(
                orders, batch_df.filter("copies > 1").select(KEY, "first_line")
            )
            flagged = flag_parent_matches(
                flagged, ORDERS, parent_keys, make_key_sampler(orders, ORDERS)
            )
            result = apply_rules(flagged, ORDERS)
            with _cached(result.rows):
                append_batch(store, _build_outputs(result), batch_id)

    writer = union_by_name(
        [keyed_orders, _aggregate_first_lines(keyed_orders)]
    ).writeStream.outputMode("update")
    return start(writer.foreachBatch(process_batch), store, interval)


def read_routed_orders(store: TableStore) -> DataFrame:
    """Return every processed order with its raw id and rejection reason, which is null for valid orders."""
    clean = read_batches(store, CLEAN_ORDERS).selectExpr(
        "line_no", "raw_order_id AS order_id"
    )
    rejected = read_batches(store, DEAD_LETTERS.name).select(
        "line_no", "order_id", "rejection_reason"
    )
    return union_by_name([clean, rejected])


def _aggregate_first_lines(keyed_orders: DataFrame) -> DataFrame:
    """Compute each id's running row count (`copies`) and `first_line`.

    In a streaming query, `current_timestamp()` is the micro-batch timestamp.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    first_line = when(is_new, F.min("line_no")).otherwise(_IN_EARLIER_BATCH)
    return (
        keyed_orders.withColumn("batch_time", current_timestamp())
        .groupBy(KEY)
        .agg(first_line.alias("first_line"), count("*").alias("copies"))
    )


def _flag_duplicates(orders: DataFrame, first_lines: DataFrame) -> DataFrame:
    joined = lookup_join(orders, first_lines, KEY, "left")
    return joined.withColumn(
        duplicate_flag_name(ORDERS.key), col("line_no") != col("first_line")
    )


def _build_outputs(result: ValidationResult) -> dict[str, DataFrame]:
    clean = cast_to_schema(
        result.accepted(), ORDERS, col(ORDERS.key).alias("raw_order_id")
    )
    return {CLEAN_ORDERS: clean, DEAD_LETTERS.name: dead_letters([result])}


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
