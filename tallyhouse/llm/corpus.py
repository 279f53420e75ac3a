"""Shared Spark helpers for corpus operators: reading document IDs and text, and sizing shards.

Operators select only the columns they need, so other input columns never collide with internal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import get_broadcast_threshold, get_shuffle_partitions
from tallyhouse.operators.windows import ordered_groups
from tallyhouse.scratch import materialize

# Per-row memory overhead in addition to the text, so that empty texts also count toward shard size.
ROW_OVERHEAD_BYTES = 64
# Below this shard size, task overhead outweighs the processing cost.
MIN_SHARD_BYTES = 2**18
# Beyond this many shards per shuffle partition, each task processes several shards sequentially.
TASKS_PER_PARTITION = 4
# Broadcasting this many integers (a few hundred MB as a hash table) is cheaper than shuffling the texts.
MAX_BROADCAST_INTEGERS = 2**23


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 sequences replaced."""
    return make_valid_utf8(text_or_empty())


def select_text_rows(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(document_id(), valid_utf8_text().alias("text"))


def document_key() -> Column:
    """Return a key that identifies a document despite null or duplicate IDs. Sorts by ID, nulls first."""
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash"))


def estimate_text_shards(docs_df: DataFrame, shard_bytes: int) -> int:
    """Estimate the shard count from the text size of `docs_df`; see `estimate_shard_count`."""
    return estimate_shard_count(docs_df, octet_length(text_or_empty()), shard_bytes)


def estimate_shard_count(df: DataFrame, row_bytes: Column, shard_bytes: int) -> int:
    """Estimate a shard count that limits shards to about `shard_bytes` and leaves no task idle."""
    total_bytes = (
        df.agg(F.sum(row_bytes.cast("bigint") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return max(
        total_bytes // shard_bytes + 1,
        min(get_shuffle_partitions(df), total_bytes // MIN_SHARD_BYTES),
    )


def hash_shard_id(n_shards: int, *columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(n_shards)).cast("int")


def group_by_shard(df: DataFrame, shard_column: str, n_shards: int) -> GroupedData:
    """Partition and group directly by an integer shard ID. Hash partitioning would cause task skew."""
    n_tasks = min(n_shards, TASKS_PER_PARTITION * get_shuffle_partitions(df))
    return df.repartitionById(n_tasks, shard_column).groupBy(shard_column)


def join_integer_table(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a large `df` to a materialized integer table, which is counted and broadcast if small enough."""
    if (
        get_broadcast_threshold(df) >= 0
        and lookup_df.count() * len(lookup_df.columns) <= MAX_BROADCAST_INTEGERS
    ):
        return df.join(broadcast(lookup_df), join_key, how)
    return lookup_join(df, lookup_df, join_key, how)


def exclude_doc_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df` whose `doc_id` is not in `excluded_df`, preserving all columns."""
    keyed_df = docs_df.select(document_id(), struct("*").alias("row"))
    excluded_ids_df = materialize(excluded_df.select("doc_id"), "dropped")
    return join_integer_table(keyed_df, excluded_ids_df, "doc_id", "left_anti").select(
        "row.*"
    )


def iter_broadcast_blocks(
    df: DataFrame, row_bytes: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect `df` incrementally as Arrow tables small enough to broadcast. Yields at least one table.

    The total size is computed first. If several blocks are needed, rows are split by cumulative size,
    so a block exceeds `block_bytes` by at most one row.
    """
    if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= block_bytes:
        yield df.toArrow()
        return
    cumulative_df = ordered_groups(df, [], df.columns).running_sum("_bytes", row_bytes)
    block_id_expr = expr(f"_bytes div {block_bytes} AS _block")
    blocks_df = materialize(cumulative_df.select(*df.columns, block_id_expr), "blocks")
    for (block_id,) in sorted(blocks_df.select("_block").distinct().collect()):
        yield blocks_df.filter(col("_block") == block_id).drop("_block").toArrow()
