"""Exact deduplication with a cuckoo-filter index of live digests.

Texts are hash-partitioned into buckets by SHA-256 digest. Each bucket has a filter, stored keys and
content. An incoming text is new if it misses the filter; hits are verified against the bucket's content.
A filter that overflows is rebuilt at twice the size from the stored keys.

A map-side combine limits skew: a text that makes up a third of the corpus is shuffled to its bucket once
per task. `find_exact_duplicates` builds a one-off index; `DigestIndex` persists it across batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, sha2, struct, unhex

from tallyhouse.llm.arrays import rechunk_batches
from tallyhouse.llm.corpus import (
    group_by_shard,
    document_id,
    hash_shard_id,
    estimate_text_shards,
    text_or_empty,
    exclude_doc_ids,
)
from tallyhouse.llm.cuckoo import CuckooFilter, FilterFullError
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import literal_table

BUCKET_BYTES = 8 * 2**20
# How much text a task combines at once, and how much duplicated text it retains to merge with later batches.
COMBINE_BUFFER_BYTES = 8 * 2**20
RETAINED_BYTES = 4 * 2**20

# A serialized bucket has one row per key, plus one row containing only the filter's `slots`.
BUCKET_SCHEMA = "bucket int, digest binary, keep_id bigint, copies bigint, text binary, slots binary"
INCOMING_SCHEMA = (
    "bucket int, digest binary, keep_id bigint, copies bigint, text binary"
)
KEY_COLUMNS = ["bucket", "digest", "keep_id", "copies"]


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's `digest` for each row.

    Texts of any length are compared byte for byte, with null treated as empty. The largest id in each
    duplicate group is kept, and all of the group's rows with that id are marked `kept`. Null ids sort
    lowest. Other columns are ignored, and empty input produces empty output.
    """
    n_buckets = estimate_text_shards(docs, bucket_bytes)
    incoming = group_by_shard(_prepare_incoming(docs, n_buckets), "bucket", n_buckets)
    indexed = incoming.applyInArrow(
        lambda key, rows: IndexBucket(key).admit(rows).to_table(), BUCKET_SCHEMA
    )
    keys = indexed.filter(isnotnull("digest")).select("digest", "keep_id", "copies")
    # Rebalance to avoid one small file per bucket, since the keys are far smaller than the texts.
    keys = materialize(keys.hint("rebalance"), "keys")
    doc_digests = materialize(docs.select(document_id(), _digest_column()), "digests")
    return lookup_join(doc_digests, keys, "digest").select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one full row per distinct text: the one with the largest id, even if it is duplicated."""
    dedup_results = materialize(find_exact_duplicates(docs), "verdicts")
    if (
        dedup_results.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .isEmpty()
    ):
        return exclude_doc_ids(docs, dedup_results.filter("NOT kept"))

    # Duplicate or null ids cannot identify a row, so the full rows must be shuffled to deduplicate them.
    keys_to_keep = dedup_results.filter("kept").select(
        struct("doc_id", "digest").alias("key")
    )
    keyed_docs = docs.select(
        struct(document_id(), _digest_column()).alias("key"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed_docs.withColumn("turn", row_number).filter("turn = 1")
    return deduplicated.join(keys_to_keep.distinct(), "key", "left_semi").select(
        "row.*"
    )


class DigestIndex:
    """An index of distinct texts, persisted in `store`. Every update is published atomically.

    `n_buckets` is fixed when the index is created. Choose it so that the largest batch has a few
    megabytes of text per bucket. Texts, ids and edge cases are handled as in `find_exact_duplicates`.
    """

    def __init__(self, store: TableStore, n_buckets: int = 1024):
        self.store = store
        if "layout" not in store:
            layout = literal_table(store.spark, [[n_buckets]], "n_buckets bigint")
            empty_df = store.spark.createDataFrame([], BUCKET_SCHEMA)
            tables = {
                "layout": layout,
                "content": _select_content(empty_df),
                **_split_keys_and_filters(empty_df),
            }
            store.publish(replace=tables)
        self.n_buckets = store.read("layout").first().n_buckets

    def insert(self, docs: DataFrame) -> None:
        """Upsert the texts of `docs`. Only new texts are appended; existing content is not rewritten."""
        updated = self._change(
            docs,
            lambda key, stored, rows: IndexBucket(key, stored).admit(rows).to_table(),
        )
        self.store.publish(
            replace=_split_keys_and_filters(updated),
            append={"content": _select_content(updated)},
        )

    def delete(self, docs: DataFrame) -> None:
        """Delete the texts of `docs` so that they count as new again. Texts not in the index are ignored."""
        updated = self._change(
            docs,
            lambda key, stored, rows: IndexBucket(key, stored).forget(rows).to_table(),
        )
        live_digests = updated.select("digest").dropna()
        content = _select_content(
            self.store.read("content").join(live_digests, "digest", "left_semi")
        )
        self.store.publish(
            replace={"content": content, **_split_keys_and_filters(updated)}
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id` and `group_size` for each row whose text is in the index."""
        queries = materialize(
            docs.select(document_id(), _digest_column(), _binary_text_column()), "asked"
        )
        candidates = self._content_of_hits(queries).join(
            self.store.read("keys"), "digest"
        )
        candidates = candidates.select(
            "digest", col("text").alias("known"), "keep_id", "copies"
        )
        matched = lookup_join(queries, candidates, "digest").filter("text = known")
        return matched.select("doc_id", "keep_id", col("copies").alias("group_size"))

    def _change(self, docs: DataFrame, update_fn) -> DataFrame:
        """Apply `update_fn` to each bucket and its incoming rows. Stored text is fetched only for filter hits."""
        incoming = materialize(_prepare_incoming(docs, self.n_buckets), "arrivals")
        keys = self.store.read("keys").join(
            self._content_of_hits(incoming), "digest", "left"
        )
        stored = keys.unionByName(self.store.read("filters"), allowMissingColumns=True)
        cogrouped = stored.groupBy("bucket").cogroup(incoming.groupBy("bucket"))
        return materialize(cogrouped.applyInArrow(update_fn, BUCKET_SCHEMA), "buckets")

    def _content_of_hits(self, queries: DataFrame) -> DataFrame:
        """Return the stored `digest` and `text` for the queried digests that hit the cuckoo filters."""

        def probe(filters, digests):
            cuckoo_filter = CuckooFilter(*filters["slots"].to_pylist())
            hits = [
                digest
                for digest in digests["digest"].to_pylist()
                if digest in cuckoo_filter
            ]
            return pa.table({"digest": pa.array(hits, pa.binary())})

        digests = queries.select(_bucket_column(self.n_buckets), "digest").distinct()
        cogrouped = (
            self.store.read("filters")
            .groupBy("bucket")
            .cogroup(digests.groupBy("bucket"))
        )
        hits = materialize(cogrouped.applyInArrow(probe, "digest binary"), "hits")
        return (
            self.store.read("content")
            .join(hits, "digest", "left_semi")
            .select("digest", "text")
        )


@dataclass
class IndexEntry:
    """The entry for one digest. `text` is set only if it is in this run's input or was fetched for a filter hit."""

    keep_id: int | None
    copies: int
    text: bytes | None
    is_new: bool = False


class IndexBucket:
    """The in-memory state of one index bucket within a task."""

    def __init__(self, key: tuple[pa.Scalar], stored: pa.Table | None = None):
        self.number = key[0].as_py()
        self.filter = CuckooFilter()
        self.entries: dict[bytes, IndexEntry] = {}
        if stored is not None:
            self.filter = CuckooFilter(*stored["slots"].drop_null().to_pylist())
            self.entries = dict(
                _iter_entries(stored.filter(pc.is_valid(stored["digest"])))
            )

    def admit(self, rows: pa.Table) -> IndexBucket:
        for digest, incoming in _iter_entries(rows):
            if existing := self._verified(digest, incoming.text):
                existing.keep_id = max(
                    {existing.keep_id, incoming.keep_id} - {None}, default=None
                )
                existing.copies += incoming.copies
                continue
            incoming.is_new = True
            self.entries[digest] = incoming
            try:
                self.filter.add(digest)
            except FilterFullError:
                self.filter = CuckooFilter.holding(
                    self.entries, 2 * self.filter.n_nests
                )
        return self

    def forget(self, rows: pa.Table) -> IndexBucket:
        for digest, entry in _iter_entries(rows):
            if self._verified(digest, entry.text):
                del self.entries[digest]
                self.filter.remove(digest)
        return self

    def to_table(self) -> pa.Table:
        """Serialize the bucket to `BUCKET_SCHEMA` rows, including text only for new keys."""
        rows = [
            (
                self.number,
                digest,
                entry.keep_id,
                entry.copies,
                entry.text if entry.is_new else None,
                None,
            )
            for digest, entry in self.entries.items()
        ]
        rows.append((self.number, None, None, None, None, bytes(self.filter)))
        types = [
            pa.int32(),
            pa.binary(),
            pa.int64(),
            pa.int64(),
            pa.binary(),
            pa.binary(),
        ]
        return pa.table(
            list(map(pa.array, zip(*rows), types)), [*KEY_COLUMNS, "text", "slots"]
        )

    def _verified(self, digest: bytes, text: bytes) -> IndexEntry | None:
        """Return the entry after verifying its text, or None on a filter miss or false positive."""
        if digest not in self.filter or (entry := self.entries.get(digest)) is None:
            return None
        if entry.text != text:
            raise ValueError(
                f"The content stored for digest {digest.hex()} is not the text that has it"
            )
        return entry


def _iter_entries(rows: pa.Table) -> Iterator[tuple[bytes, IndexEntry]]:
    columns = (
        rows[name].to_pylist() for name in ("digest", "keep_id", "copies", "text")
    )
    return ((digest, IndexEntry(*values)) for digest, *values in zip(*columns))


def _prepare_incoming(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Convert `docs` to `INCOMING_SCHEMA` rows, combining duplicates within each task."""
    rows = docs.select(
        _digest_column(),
        document_id().alias("keep_id"),
        expr("1L AS copies"),
        _binary_text_column(),
    )
    return rows.select(_bucket_column(n_buckets), "*").mapInArrow(
        _combine_duplicates, INCOMING_SCHEMA
    )


def _combine_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine duplicates map-side, retaining the most frequent until the task ends and emitting other rows."""
    retained = []
    for batch in rechunk_batches(batches, COMBINE_BUFFER_BYTES):
        rows = pa.Table.from_batches([*retained, batch])
        groups = rows.group_by(["bucket", "digest", "text"], use_threads=False)
        combined = groups.aggregate([("keep_id", "max"), ("copies", "sum")])
        combined = combined.rename_columns(
            {"keep_id_max": "keep_id", "copies_sum": "copies"}
        )
        combined = (
            combined.select(batch.schema.names)
            .cast(batch.schema)
            .sort_by([("copies", "descending")])
        )
        within_limit = pc.less_equal(
            pc.cumulative_sum(pc.binary_length(combined["text"])), RETAINED_BYTES
        )
        n_retained = pc.sum(
            pc.and_(within_limit, pc.greater(combined["copies"], 1)), min_count=0
        ).as_py()
        retained = combined[:n_retained].to_batches()
        yield from combined[n_retained:].to_batches()
    yield from retained


def _split_keys_and_filters(buckets: DataFrame) -> dict[str, DataFrame]:
    return {
        "keys": buckets.filter(isnotnull("digest")).select(KEY_COLUMNS),
        "filters": buckets.filter(isnotnull("slots")).select("bucket", "slots"),
    }


def _select_content(buckets: DataFrame) -> DataFrame:
    return buckets.filter(isnotnull("text")).select("bucket", "digest", "text")


def _binary_text_column() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _digest_column() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _bucket_column(n_buckets: int) -> Column:
    return hash_shard_id(n_buckets, "digest").alias("bucket")
