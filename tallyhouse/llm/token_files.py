"""Store token ids as Parquet list columns, laid out for selective reads.

    <path>/tokens/part-*.parquet   doc_id, shard, offset, n_tokens, ids; ascending by doc_id
    <path>/shards/part-*.parquet   shard, start, n_tokens: each shard's position in the token stream

Column pruning skips `ids` when only document ids and token counts are read. Row groups and pages are
kept small, and Parquet's page indexes cover the sorted `doc_id` and `offset`, so a filter on documents
or on a range of the stream reads only the matching pages. Spark's own writer commits the files, so
task retries leave no orphaned files.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.arrays import rechunk_batches, to_list_array
from tallyhouse.llm.corpus import select_text_rows
from tallyhouse.llm.tokenizer import ENCODE_BYTES, load_tokenizer, get_worker_encoder
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import ordered_groups
from tallyhouse.scratch import materialize

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
SHARDS_SCHEMA = "shard int, start bigint, n_tokens bigint"
CHECKSUMS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

# Broadcast the shard start offsets for up to this many shards (about 50 MB as a hash table).
MAX_BROADCAST_SHARDS = 2_000_000


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids. Dictionary encoding suits natural text; delta suits ids close in value."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_documents: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            # With version 2 pages, integers without a dictionary are delta-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    layout: StorageLayout = StorageLayout(),
) -> TokenFiles:
    """Tokenize each text without truncation, append `eos_id`, and write to the new directory `path`.

    A null or empty text yields just `eos_id`. Null ids sort first, and rows with the same id are all
    written, ordered by text hash. Other columns are ignored, and empty input gives empty tables. The
    shard table is written last, so its presence marks the directory as complete.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(spark, tokenizer_path)

    def encode_batches(batches):
        encoder = get_worker_encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        n_tokens_written = 0
        for batch in rechunk_batches(batches, ENCODE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": n_tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
            )
            n_tokens_written += len(ids)

    # Sort before encoding, because texts are smaller to shuffle than their token ids.
    # Salt with the input partition id so that a heavily duplicated row can span several shards.
    sort_keys = ["doc_id", xxhash64("text")]
    texts = select_text_rows(docs).withColumn("task", spark_partition_id())
    sorted_texts = (
        texts.repartitionByRange(*sort_keys, "task")
        .sortWithinPartitions(*sort_keys)
        .drop("task")
    )
    sorted_texts.mapInArrow(encode_batches, TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    files = TokenFiles(spark, path)
    shard_sizes = materialize(
        files.stored().groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")),
        "shards",
    )
    shard_ends = ordered_groups(shard_sizes, [], ["shard"]).running_sum(
        "end", "n_tokens"
    )
    shard_ends.select(
        "shard", expr("end - n_tokens AS start"), "n_tokens"
    ).write.parquet(f"{path}/shards")
    return files


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by `write_tokens`."""

    spark: SparkSession
    path: str

    def stored(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def shards(self) -> DataFrame:
        return self.spark.read.schema(SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` in the token stream, `n_tokens` and `ids`. Filter or select to read less."""
        return self._with_starts(self.stored())

    def stream_range(self, start: int, end: int) -> DataFrame:
        """Return `doc_id`, `start` and `ids` for the document slices within [start, end) of the token stream."""
        overlapping_shards = self.shards().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        bounds = overlapping_shards.agg(
            F.min("shard"), F.min("start"), F.max("shard"), F.max("start")
        ).fillna(-1)
        first_shard, first_start, last_shard, last_start = bounds.first()
        shard, offset = col("shard"), col("offset")
        # The first document may begin before the range. This lookup does not read the `ids` column.
        preceding_docs = self.stored().filter(
            (shard == first_shard) & (offset <= start - first_start)
        )
        first_offset = preceding_docs.agg(F.max("offset")).first()[0] or 0
        docs = self._with_starts(
            self.stored()
            .filter(shard.between(first_shard, last_shard))
            .filter((shard > first_shard) | (offset >= first_offset))
            .filter((shard < last_shard) | (offset < end - last_start))
        )
        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        sliced_ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return docs.filter(slice_length > 0).select(
            "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
        )

    def checksums(self) -> DataFrame:
        """Return `documents` with `ids` replaced by `ids_crc32`, their CRC-32 as little-endian 32-bit integers."""

        def compute_checksums(batches):
            for batch in batches:
                ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
                bounds = pairwise(batch["ids"].offsets.to_pylist())
                crcs = [zlib.crc32(ids[start:end]) for start, end in bounds]
                yield batch.drop_columns("ids").append_column(
                    "ids_crc32", pa.array(crcs, pa.int64())
                )

        return self.documents().mapInArrow(compute_checksums, CHECKSUMS_SCHEMA)

    def _with_starts(self, docs: DataFrame) -> DataFrame:
        shard_starts = self.shards().select("shard", "start")
        if shard_starts.count() <= MAX_BROADCAST_SHARDS:
            docs = docs.join(broadcast(shard_starts), "shard")
        else:
            docs = lookup_join(docs, shard_starts, "shard")
        return docs.select("doc_id", expr("start + offset AS start"), "n_tokens", "ids")
