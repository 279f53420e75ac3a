"""Exact substring deduplication: remove long byte strings seen in an earlier document by merging suffix indexes.

A *window* is a string of `min_bytes` bytes. Duplicate windows are the intervals of a merged
Burrows-Wheeler transform (BWT) whose common prefix has that length. A global merge would shuffle the
corpus once per byte of the window, so the windows are first partitioned to keep every merge local:

1. A window's *anchor* (minimizer) is the minimum hash among its substrings of half its length. Equal
   windows have equal anchors. Consecutive windows with the same anchor form a *fragment*.
2. A global count finds the anchors that occur more than once. Only their fragments can contain duplicates.
3. Each document shard sends its distinct candidate fragments to their anchor's bucket. To avoid skew,
   the fragments of a hot anchor are split into single windows, each partitioned by its own hash.
4. Each bucket indexes its fragments in small chunks, merges their BWTs by interleave refinement,
   and finds the earliest document of each repeated interval.
5. The document shards remove the ranges that the buckets report.

Hashes only decide where bytes are compared, so a collision costs time but never changes the result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    octet_length,
    sha2,
    unhex,
)

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    to_binary_array,
    sliding_uint64_view,
    split_by_size,
    factorize,
    flatten_bytes,
    min_by_group,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from tallyhouse.llm.bwt import encode_collection, find_repeated_intervals, transform
from tallyhouse.llm.census import (
    address,
    read_replies,
    reduce_across_shards,
    build_replies,
    unpack_arrays,
)
from tallyhouse.llm.corpus import (
    ROW_OVERHEAD_BYTES,
    group_by_shard,
    document_id,
    hash_shard_id,
    estimate_shard_count,
    text_or_empty,
)
from tallyhouse.llm.words import hash_ranges
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

SHARD_BYTES = 8 * 2**20
HOT_ANCHOR_FRAGMENTS = 4096

# Chunk sizes, in bytes of text, that keep the working arrays in the CPU cache.
SCAN_BYTES = 2**15
TRANSFORM_BYTES = 2**15
MERGE_BYTES = 2**17

LONE, SHARED, CROWDED = range(3)
MAX_DOC_ID = np.iinfo(np.int64).max

FRAGMENTS_SCHEMA = (
    "shard int, bucket int, data binary, lengths binary, lanes binary, doc_ids binary"
)
REPEATS_SCHEMA = "shard int, bucket int, starts binary, ends binary"
RESULT_SCHEMA = """key binary, doc_id bigint, n_bytes bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, kept binary"""


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    shard_bytes: int = SHARD_BYTES,
    crowded_fragments: int = HOT_ANCHOR_FRAGMENTS,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` byte
    ranges (end exclusive) and the `kept` bytes. `kept` is binary, since a range may split a UTF-8
    character. Duplicates are detected on the original input and never span document boundaries.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicates within a
    document, or among rows with the same id, are kept. Null ids sort last. Texts are never truncated,
    other columns are ignored, and empty input gives empty output. The keyword-only arguments tune
    performance and do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(document_id(), text_or_empty().cast("binary").alias("text"))
    if not _duplicate_bytes_may_exceed(texts, shard_bytes):
        unkeyed = texts.withColumn("key", lit(None).cast("binary"))
        return _remove_repeats(unkeyed, min_bytes, shard_bytes, crowded_fragments).drop(
            "key"
        )

    # Identical rows would overload their shard, so deduplicate them first and join the results back.
    hash_input = concat(format_string("%s ", "doc_id").cast("binary"), "text")
    keyed = texts.withColumn("key", unhex(sha2(hash_input, 256)))
    distinct_texts = materialize(keyed.distinct(), "distinct_texts")
    results = _remove_repeats(distinct_texts, min_bytes, shard_bytes, crowded_fragments)
    return lookup_join(
        keyed.select("key"), materialize(results, "kept_texts"), "key"
    ).drop("key")


def _duplicate_bytes_may_exceed(texts: DataFrame, max_bytes: int) -> bool:
    """Return whether the duplicate rows of any (id, text length) pair total more than `max_bytes`."""
    counts = texts.groupBy("doc_id", octet_length("text").alias("length")).count()
    return not counts.filter(
        (col("count") - 1) * (col("length") + ROW_OVERHEAD_BYTES) > max_bytes
    ).isEmpty()


def _remove_repeats(
    texts: DataFrame, min_bytes: int, shard_bytes: int, crowded_fragments: int
) -> DataFrame:
    """Return a `RESULT_SCHEMA` row for each `doc_id` and binary `text`, passing `key` through unchanged."""
    n_shards = estimate_shard_count(texts, octet_length("text"), shard_bytes)
    sharded_texts = texts.withColumn("shard", hash_shard_id(n_shards, "doc_id", "text"))
    # All three consumers below reuse this single shuffle of the texts.
    shards = group_by_shard(sharded_texts, "shard", n_shards)

    def count_anchors(rows):
        return Shard(rows, min_bytes).tally_anchors()

    def classify_anchors(anchor_ids, counts):
        totals = np.bincount(anchor_ids, counts)[anchor_ids]
        return np.select(
            [totals == 1, totals <= crowded_fragments], [LONE, SHARED], CROWDED
        )

    def partition_fragments(rows, replies):
        return Shard(rows, min_bytes).send_fragments(replies, n_shards)

    def find_duplicates(messages):
        return _search_bucket(messages, min_bytes)

    def remove_duplicates(rows, replies):
        return Shard(rows, min_bytes).cut(replies)

    anchors = reduce_across_shards(
        shards, count_anchors, classify_anchors, np.uint16, n_shards
    )
    fragments = shards.cogroup(group_by_shard(anchors, "shard", n_shards)).applyInArrow(
        partition_fragments, FRAGMENTS_SCHEMA
    )
    duplicates = group_by_shard(fragments, "bucket", n_shards).applyInArrow(
        find_duplicates, REPEATS_SCHEMA
    )
    replies = duplicates.unionByName(anchors, allowMissingColumns=True)
    return shards.cogroup(group_by_shard(replies, "shard", n_shards)).applyInArrow(
        remove_duplicates, RESULT_SCHEMA
    )


class Fragments(NamedTuple):
    """Byte ranges within a shard, each with the hash used as its partition key."""

    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> Fragments:
        return Fragments(*(column[selection] for column in self))


class Shard:
    """The concatenated documents of one shard, sorted so that task retries see the same order."""

    def __init__(self, rows: pa.Table, min_bytes: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.min_bytes = min_bytes
        self.doc_ids = self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        self.data, self.offsets = flatten_bytes(self.rows["text"])
        self.fragments = _find_fragments(self.data, self.offsets, min_bytes)

    def tally_anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor and its approximate distinct fragment count, which is 1 only if it occurs once."""
        starts, lengths, anchors = self.fragments
        order = np.argsort(anchors)
        group_starts = np.flatnonzero(run_start_mask(anchors[order]))
        uint64_view = sliding_uint64_view(self.data)
        # Fingerprinting just the two ends of a fragment is accurate enough to estimate a bucket's load.
        fingerprints = (
            mix64(uint64_view[starts] + anchors)
            + uint64_view[np.maximum(starts + lengths - 8, starts)]
        )
        is_first_occurrence = run_start_mask(
            np.maximum.accumulate(factorize(fingerprints)[0])
        )
        distinct_counts = np.add.reduceat(
            is_first_occurrence[order], group_starts, dtype=np.int64
        )
        is_repeated = np.diff(group_starts, append=len(order)) > 1
        return anchors[order[group_starts]], np.clip(
            distinct_counts, 1 + is_repeated, np.iinfo(np.uint16).max
        )

    def send_fragments(self, replies: pa.Table, n_buckets: int) -> pa.Table:
        """Pack the distinct candidates, each with its smallest `doc_id` in this shard, into per-bucket messages."""
        candidates, content_ids, contents = self._candidates(replies)
        keys = np.empty(len(contents), np.uint64)
        keys[content_ids] = candidates.keys
        data, offsets = flatten_bytes(contents)
        routing_columns, bounds = address(
            self.rows["shard"][0].as_py(), keys, n_buckets
        )
        columns = {
            "lengths": np.diff(offsets).astype(np.int32),
            "lanes": keys.astype(np.uint16),
            "doc_ids": min_by_group(
                content_ids,
                self.doc_ids[self._rows_at(candidates.starts)],
                len(contents),
            ),
        }
        packed = {
            name: to_binary_array(values, bounds) for name, values in columns.items()
        }
        return pa.table(
            {
                **routing_columns,
                "data": to_binary_array(data, offsets[bounds]),
                **packed,
            }
        )

    def cut(self, replies: pa.Table) -> pa.Table:
        """Remove the duplicate ranges and return one result row per document in this shard."""
        row_indices, starts, ends = self._removed_ranges(replies)
        range_offsets = np.searchsorted(row_indices, np.arange(len(self.offsets)))
        cumulative_removed = lengths_to_offsets(ends - starts)[range_offsets]
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        kept_bytes = self.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        spans = pa.record_batch(
            {
                "start": starts - self.offsets[row_indices],
                "end": ends - self.offsets[row_indices],
            }
        )
        return pa.table(
            {
                "key": self.rows["key"],
                "doc_id": self.rows["doc_id"],
                "n_bytes": np.diff(self.offsets),
                "n_removed": np.diff(cumulative_removed),
                "removed": to_list_array(spans.to_struct_array(), range_offsets),
                "kept": to_binary_array(kept_bytes, self.offsets - cumulative_removed),
            }
        )

    def _removed_ranges(
        self, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start and end of each maximal range to remove, sorted by position."""
        candidates, content_ids, contents = self._candidates(replies)
        row_indices = self._rows_at(candidates.starts)
        # A reply applies to this shard's earliest document with the fragment. Later ones duplicate all of it.
        is_duplicate = (
            self.doc_ids[row_indices]
            > min_by_group(content_ids, self.doc_ids[row_indices], len(contents))[
                content_ids
            ]
        )
        starts = np.where(
            is_duplicate, 0, read_replies(replies, "starts", np.int32)[content_ids]
        )
        ends = np.where(
            is_duplicate,
            candidates.lengths,
            read_replies(replies, "ends", np.int32)[content_ids],
        )
        nonempty = np.flatnonzero(starts < ends)
        nonempty = nonempty[np.argsort(candidates.starts[nonempty])]
        row_indices = row_indices[nonempty]
        fragment_starts = candidates.starts[nonempty]
        starts = fragment_starts + starts[nonempty]
        ends = fragment_starts + ends[nonempty]
        is_range_start = run_start_mask(row_indices)
        is_range_start[1:] |= starts[1:] > ends[:-1]
        return (
            row_indices[is_range_start],
            starts[is_range_start],
            ends[np.roll(is_range_start, -1)],
        )

    def _candidates(self, replies: pa.Table) -> tuple[Fragments, np.ndarray, pa.Array]:
        """Return the candidate duplicate fragments sorted by key, their content ids and the distinct contents."""
        anchor_states = read_replies(replies)[
            np.unique(self.fragments.keys, return_inverse=True)[1]
        ]
        hot_fragments = self.fragments.take(anchor_states == CROWDED)
        parts = [self.fragments.take(anchor_states == SHARED)]
        for start, end in split_by_size(hot_fragments.lengths, MERGE_BYTES):
            starts = concat_ranges(
                hot_fragments.starts[start:end],
                hot_fragments.lengths[start:end] - self.min_bytes + 1,
            )
            lengths = np.full(len(starts), self.min_bytes)
            parts.append(
                Fragments(starts, lengths, hash_ranges(self.data, starts, lengths))
            )
        candidates = Fragments(*map(np.concatenate, zip(*parts)))
        # Replies arrive in this order, so use a stable sort to break ties identically on every machine.
        candidates = candidates.take(np.argsort(candidates.keys, kind="stable"))

        byte_indices = np.arange(2 * self.min_bytes)
        windows = sliding_window_view(
            np.pad(self.data, (0, len(byte_indices))), len(byte_indices)
        )
        chunks = []
        for start, end in split_by_size(candidates.lengths, MERGE_BYTES):
            starts, lengths, _ = candidates.take(slice(start, end))
            chunks.append(
                to_binary_array(
                    windows[starts][byte_indices < lengths[:, None]],
                    lengths_to_offsets(lengths),
                )
            )
        encoded = (
            pa.chunked_array(chunks, pa.binary()).dictionary_encode().combine_chunks()
        )
        return candidates, encoded.indices.to_numpy(), encoded.dictionary

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _find_fragments(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> Fragments:
    """Split each text's windows into runs that share an anchor, with at most `min_bytes` windows per run."""
    n_windows = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    run_lengths = np.column_stack([n_windows, np.diff(offsets) - n_windows]).ravel()
    is_window_start = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[offsets[:-1] + n_windows] = True

    uint64_view = sliding_uint64_view(np.pad(data, (0, min_bytes)))
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data), SCAN_BYTES):
        end = min(start + SCAN_BYTES, len(data))
        window_anchors = _compute_window_anchors(
            uint64_view[start : end + min_bytes], min_bytes
        )[: end - start]
        is_boundary[start:end] |= run_start_mask(window_anchors)
        anchors.append(
            window_anchors[
                np.flatnonzero(is_boundary[start:end] & is_window_start[start:end])
            ]
        )
    bounds = np.flatnonzero(is_boundary)
    is_window_run = is_window_start[bounds[:-1]]
    starts = bounds[:-1][is_window_run]
    ends = bounds[1:][is_window_run]

    # Only periodic text, such as a row of dashes, keeps the same anchor for more than `min_bytes` windows.
    n_parts = (ends - starts - 1) // min_bytes + 1
    run_indices = lengths_to_parent_indices(n_parts)
    starts = starts[run_indices] + concat_ranges(0, n_parts) * min_bytes
    lengths = np.minimum(ends[run_indices] - starts, min_bytes) + min_bytes - 1
    return Fragments(starts, lengths, mix64(np.concatenate(anchors))[run_indices])


def _compute_window_anchors(uint64_view: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute the anchor of the window at each position from a sliding 8-byte view of the data."""
    anchor_bytes = (min_bytes + 1) // 2
    n_hashes = len(uint64_view) - anchor_bytes + 1
    hashes = np.ones(n_hashes, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes += (
            uint64_view[offset : offset + n_hashes]
            & LOW_BYTE_MASKS[min(anchor_bytes - offset, 8)]
        )
        hashes *= GOLDEN_GAMMA
    width = 1
    target_width = min_bytes - anchor_bytes + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _search_bucket(messages: pa.Table, min_bytes: int) -> pa.Table:
    """For each fragment in the bucket, find the byte range that duplicates an earlier document."""
    lengths, bounds = unpack_arrays(messages["lengths"], np.int32)
    doc_ids = unpack_arrays(messages["doc_ids"], np.int64)[0]
    encoded = to_binary_array(
        flatten_bytes(messages["data"])[0], lengths_to_offsets(lengths)
    ).dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    contents = encoded.dictionary
    min_doc_ids = min_by_group(content_ids, doc_ids, len(contents))

    # Equal windows share a sub-bucket (the `lanes` column), so the merge can run a few sub-buckets at a time.
    sub_buckets = min_by_group(
        content_ids, unpack_arrays(messages["lanes"], np.uint16)[0], len(contents)
    )
    order = np.argsort(sub_buckets, kind="stable")
    sub_bucket_offsets = np.append(
        np.flatnonzero(run_start_mask(sub_buckets[order])), len(order)
    )
    data, offsets = flatten_bytes(contents.take(order))
    starts = np.empty(len(order), np.int32)
    ends = np.empty(len(order), np.int32)
    for chunk_start, chunk_end in split_by_size(
        np.diff(offsets[sub_bucket_offsets]), MERGE_BYTES
    ):
        start = sub_bucket_offsets[chunk_start]
        end = sub_bucket_offsets[chunk_end]
        indices = order[start:end]
        starts[indices], ends[indices] = _find_repeated_ranges(
            data, offsets[start : end + 1], min_doc_ids[indices], min_bytes
        )

    is_duplicate = doc_ids > min_doc_ids[content_ids]
    starts = np.where(is_duplicate, 0, starts[content_ids])
    ends = np.where(is_duplicate, lengths, ends[content_ids])
    return build_replies(messages, bounds, starts=starts, ends=ends)


def _find_repeated_ranges(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the range each fragment duplicates from earlier documents' fragments.

    All windows of a fragment overlap, so its duplicate bytes form a single, possibly empty, range.
    """
    symbols = encode_collection(data[offsets[0] : offsets[-1]], offsets - offsets[0])
    sizes = np.diff(offsets) + 1
    symbol_offsets = lengths_to_offsets(sizes)
    bwts, suffix_arrays = [], []
    for start, end in split_by_size(sizes, TRANSFORM_BYTES):
        bwt, suffix_array = transform(
            symbols[symbol_offsets[start] : symbol_offsets[end]]
        )
        bwts.append(bwt)
        suffix_arrays.append(suffix_array + symbol_offsets[start])

    bwt_rows, interval_ids = find_repeated_intervals(bwts, min_bytes)
    positions = np.concatenate(suffix_arrays)[bwt_rows]
    fragment_ids = np.searchsorted(symbol_offsets, positions, "right") - 1
    is_duplicate = (
        doc_ids[fragment_ids]
        > min_by_group(interval_ids, doc_ids[fragment_ids], len(bwt_rows))[interval_ids]
    )
    fragment_ids, window_starts = fragment_ids[is_duplicate], (
        positions - symbol_offsets[fragment_ids]
    )[is_duplicate].astype(np.int32)
    ends = np.zeros(len(sizes), np.int32)
    np.maximum.at(ends, fragment_ids, window_starts + min_bytes)
    return np.minimum(min_by_group(fragment_ids, window_starts, len(sizes)), ends), ends
