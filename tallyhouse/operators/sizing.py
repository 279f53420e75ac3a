"""Size estimation and sampling for choosing join and sort strategies."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# A callable that returns a sample drawn by `sample_for_slices`.
Sampler = Callable[[], DataFrame]

# Large groups are split into slices, each a fraction of an average shuffle partition.
SLICES_PER_PARTITION = 4
MAX_SLICES = 25_000
SAMPLED_ROWS_PER_SLICE = 40

# By default, adaptive query execution (AQE) coalesces shuffle partitions to at least this size.
MIN_TASK_BYTES = 2**20

# The broadcast threshold applies to on-disk size. Uncompressed, a broadcast may be this many times as large.
MAX_EXPANSION_FACTOR = 8


def sample_for_slices(df: DataFrame) -> DataFrame:
    """Return a random sample in which every `SAMPLED_ROWS_PER_SLICE` rows represent one slice.

    The sample size scales with the number of shuffle partitions rather than the input, up to about
    a million rows. The sample only affects partitioning, never results.
    """
    sample_size = (
        min(get_shuffle_partitions(df) * SLICES_PER_PARTITION, MAX_SLICES)
        * SAMPLED_ROWS_PER_SLICE
    )
    return df.sample(sample_size / max(df.count(), sample_size), seed=0)


def make_cached_sampler(df: DataFrame) -> Sampler:
    """Return a sampler that caches `sample_for_slices` on first use, so joins and sorts can share it."""
    return cache(
        lambda: df.sparkSession.createDataFrame(
            sample_for_slices(df).toArrow(), df.schema
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` reads no more than `spark.sql.autoBroadcastJoinThreshold`, and unpacks to a small table.

    Spark's own estimate for a derived frame multiplies sizes at each join, so it would never call a
    validated key set small. Files can be compressed a hundredfold, so what they hold is measured.
    """
    threshold = get_broadcast_threshold(df)
    if estimate_input_bytes(df) > threshold:
        return False
    if not df.inputFiles():
        return True
    row_size_sql = " + ".join(
        _uncompressed_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    [(uncompressed_bytes,)] = (
        df.coalesce(1).selectExpr(f"zeroifnull(sum({row_size_sql}))").collect()
    )
    return uncompressed_bytes <= MAX_EXPANSION_FACTOR * threshold


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input of `df` is small enough for AQE to coalesce it into one partition."""
    sql_conf = _get_sql_conf(df)
    if not (
        sql_conf.adaptiveExecutionEnabled()
        and sql_conf.coalesceShufflePartitionsEnabled()
    ):
        return False
    return estimate_input_bytes(df) <= min(MIN_TASK_BYTES, get_broadcast_threshold(df))


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes. Negative if broadcasting is disabled."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the tables that `df` reads. Sources of unknown size count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def _uncompressed_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's uncompressed size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _uncompressed_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _uncompressed_size_sql("item", data_type.elementType)
        return f"8L + zeroifnull(aggregate({value_sql}, 0L, (so_far, item) -> so_far + {element_size_sql}))"
    if isinstance(data_type, (StringType, BinaryType, MapType)):
        return f"8L + zeroifnull(octet_length(string({value_sql})))"
    return "8L"


def _get_sql_conf(df: DataFrame):
    """Return the typed JVM SQLConf, since the public `conf` returns sizes as strings like '10MB'."""
    return df.sparkSession._jconf
