"""Corpus-wide aggregation of each shard's hash keys, for workloads with a key every few bytes.

One row per key would shuffle several times the corpus size. Instead, each shard deduplicates its keys
and sends one packed request per bucket (a range of the key space). Each bucket reduces its keys and
replies to every request. Even a hot key is sent at most once per shard.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyhouse.llm.arrays import (
    to_binary_array,
    factorize,
    flatten_bytes,
    run_start_mask,
)
from tallyhouse.llm.corpus import group_by_shard

ShardMapper = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
KeyReducer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def reduce_across_shards(
    shards: GroupedData,
    mapper: ShardMapper,
    reducer: KeyReducer,
    value_type: type,
    n_buckets: int,
) -> DataFrame:
    """Reduce by key across `shards`. Cogroup the result with `shards` and decode it with `read_replies`.

    `mapper(table)` returns a shard's sorted distinct keys and a value for each. `reducer(group_ids, values)`
    returns one byte per entry in a bucket, where equal keys have the same group ID. Within a bucket,
    keys are compared on only 32 bits, so callers must tolerate occasional hash collisions.
    """

    def map_shard(shard_table):
        keys, values = mapper(shard_table)
        routing_columns, offsets = address(
            shard_table["shard"][0].as_py(), keys, n_buckets
        )
        payload = {"keys": keys.astype(np.uint32), "values": values.astype(value_type)}
        return pa.table(
            routing_columns
            | {name: to_binary_array(array, offsets) for name, array in payload.items()}
        )

    def reduce_bucket(requests):
        keys, offsets = unpack_arrays(requests["keys"], np.uint32)
        results = reducer(
            factorize(keys)[0], unpack_arrays(requests["values"], value_type)[0]
        )
        return build_replies(requests, offsets, verdicts=results.astype(np.uint8))

    requests_df = shards.applyInArrow(
        map_shard, "shard int, bucket int, keys binary, values binary"
    )
    buckets = group_by_shard(requests_df, "bucket", n_buckets)
    return buckets.applyInArrow(reduce_bucket, "shard int, bucket int, verdicts binary")


def address(
    shard_id: int, keys: np.ndarray, n_buckets: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Range-partition sorted keys into requests, returning their `shard` and `bucket` columns and offsets."""
    bucket_ids = ((keys >> 32) * np.uint64(n_buckets) >> 32).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    routing_columns = {
        "shard": np.full(len(starts), shard_id, np.int32),
        "bucket": bucket_ids[starts],
    }
    return routing_columns, np.append(starts, len(keys))


def unpack_arrays(
    column: pa.ChunkedArray, value_type: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column of packed arrays into their concatenated values and row offsets."""
    data, offsets = flatten_bytes(column)
    return data.view(value_type), offsets // np.dtype(value_type).itemsize


def build_replies(
    requests: pa.Table, offsets: np.ndarray, **payload: np.ndarray
) -> pa.Table:
    """Pack one value per entry into replies for the shards that sent `requests`."""
    packed = {
        name: to_binary_array(values, offsets) for name, values in payload.items()
    }
    return pa.table(
        {"shard": requests["shard"], "bucket": requests["bucket"], **packed}
    )


def read_replies(
    replies: pa.Table, column: str = "verdicts", value_type: type = np.uint8
) -> np.ndarray:
    """Unpack a shard's reply values in the same order as the keys it sent."""
    return unpack_arrays(replies.sort_by("bucket")[column].drop_null(), value_type)[0]
