"""Shared streaming utilities: the file source, query startup and table sinks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.selection import last_per_key
from tallyhouse.schemas import DATA_FOLDER
from tallyhouse.session import session_settings
from tallyhouse.sources.store import StagedTable, TableStore
from tallyhouse.sources.tables import write_table

FILES_PER_BATCH = 1000

_STREAM_SETTINGS = {
    # Deduplication state never expires, so it must be able to outgrow the heap, and a batch
    # should checkpoint only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job here waits for a watermark to emit rows, so no-data micro-batches produce no output.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files in `folder`, oldest first, using the declared schema of `table`."""
    reader = spark.readStream.schema(DATA_FOLDER[table].schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows, however far apart they arrive.

    Unlike a batch `distinct`, streaming deduplication does no partial aggregation before the shuffle.
    Each Arrow batch is therefore deduplicated map-side, so a heavily duplicated row cannot overload one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def start(
    writer: DataStreamWriter, store: TableStore, interval: str | None
) -> StreamingQuery:
    """Start a query, or resume it from the checkpoint in `store`. Each query needs its own store.

    With a trigger `interval` such as '1 minute' the query keeps running. Without one it processes
    all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(store.spark, _STREAM_SETTINGS):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{store.root}/progress"
        )


def append_batch(
    store: TableStore,
    outputs: Mapping[str, DataFrame],
    batch_id: int,
    along: Mapping[str, StagedTable] | None = None,
) -> None:
    """Atomically append one batch to several tables. A replayed batch overwrites its earlier output.

    The tables are partitioned by batch and the store records only the last committed batch id, so
    the cost does not grow with the number of batches. Staged tables in `along` are appended to
    the store's own tables in the same commit.
    """
    for name, df in outputs.items():
        write_table(df, f"{store.root}/{name}/batch_id={batch_id}")
    store.publish(append=along, batch_id=batch_id)


def read_batches(store: TableStore, name: str) -> DataFrame:
    """Read the committed batches of a table written by `append_batch`."""
    is_committed = col("batch_id") <= store.last_batch()
    return store.spark.read.parquet(f"{store.root}/{name}").filter(is_committed)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, upserted from a streaming aggregate.

    Each batch appends only its changed rows, and readers take the latest row per key, so
    replaying a batch is idempotent. The table is compacted periodically to remove
    superseded rows.
    """

    name: str
    keys: Sequence[str]
    batches_per_rewrite: int = 32

    def follow(
        self, aggregate: DataFrame, store: TableStore, interval: str | None
    ) -> StreamingQuery:
        def upsert_batch(changes: DataFrame, batch_id: int) -> None:
            store.publish(
                append={self.name: changes.withColumn("batch_id", lit(batch_id))}
            )
            if len(store.folders(self.name)) > self.batches_per_rewrite:
                store.publish(replace={self.name: self._latest(store)})

        writer = aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return start(writer, store, interval)

    def read(self, store: TableStore) -> DataFrame:
        return self._latest(store).drop("batch_id")

    def _latest(self, store: TableStore) -> DataFrame:
        return last_per_key(store.read(self.name), self.keys, ["batch_id"])
