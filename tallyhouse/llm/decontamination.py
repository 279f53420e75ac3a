"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct shingles that appear in a document. MinHash estimates
Jaccard similarity instead, which approaches zero when one set is much larger than the other. Following
Zhu, Nargesian, Pu and Miller, "LSH Ensemble" (VLDB 2016), items are therefore partitioned by size, and
each partition converts the containment threshold into its own Jaccard bound.

For each partition, a document is split into blocks of the partition's maximum item size b. An item with
q shingles and containment t collides with some block under one MinHash function with probability at least
t * q / (q + b), wherever those shingles occur in the document. Each partition uses enough hash functions
to keep the false negative rate below `miss_rate`. Candidates are then verified against the full text.

The index is broadcast, so documents are scanned without a shuffle.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    col,
    octet_length,
    size,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import (
    find_sorted_matches,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    text_chunk_ranges,
)
from tallyhouse.llm.corpus import (
    iter_broadcast_blocks,
    select_text_rows,
    valid_utf8_text,
)
from tallyhouse.llm.words import Words, hash_shingles, split_words
from tallyhouse.scratch import materialize

MISS_RATE = 1e-6
# Maximum benchmark text per broadcast index. Larger benchmarks are processed one block at a time.
INDEX_BYTES = 32 * 2**20
# Index overhead per item, excluding its text: about a hundred keys.
ITEM_BYTES = 256
MIN_BLOCK_SIZE = 16
# About one in this many flags is set in a partition's prefilter, so it rejects most probes.
FLAGS_PER_KEY = 32
MAX_FLAG_BITS = 26

MATCHES_SCHEMA = "array<struct<item_id: bigint, containment: double>>"


class IndexPartition(NamedTuple):
    """Sorted MinHash keys for items with the same shingle width and at most `block` shingles."""

    block: int
    n_functions: int
    keys: np.ndarray
    items: np.ndarray
    flags: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    miss_rate: float = MISS_RATE,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return `doc_id` and `matches` for each row of `docs`, given a benchmark with `item_id` and `text`.

    `matches` lists the id and containment of each item with containment of at least `threshold`, sorted by
    id. Words are case-insensitive runs of letters and digits. An item shorter than one shingle must occur
    as a phrase. Documents and items with null text or no words never match. Texts are never truncated.
    Duplicate items count once, while duplicate documents and null ids are preserved. Other columns are
    ignored, and an empty benchmark produces no matches.
    """
    matched = _with_matches(
        select_text_rows(docs),
        benchmark,
        threshold,
        shingle_words,
        miss_rate,
        index_bytes,
    )
    return matched.drop("text")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the rows of `docs`, with all columns, for which `find_contamination` finds no match."""
    rows = docs.select(struct("*").alias("row"), valid_utf8_text().alias("text"))
    matched = _with_matches(
        rows, benchmark, threshold, shingle_words, MISS_RATE, INDEX_BYTES
    )
    return matched.filter(size("matches") == 0).select("row.*")


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    width: int,
    miss_rate: float,
    index_bytes: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = benchmark.select(
        col("item_id").cast("bigint"), valid_utf8_text().alias("text")
    ).distinct()
    docs = docs.withColumn("matches", array().cast(MATCHES_SCHEMA))
    for block_id, block in enumerate(
        iter_broadcast_blocks(items, octet_length("text") + ITEM_BYTES, index_bytes)
    ):
        if block_id:
            docs = materialize(docs, "matches")
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(block, threshold, width, miss_rate)
        )
        docs = docs.withColumn(
            "matches",
            sort_array(array_union("matches", _search_index(index, threshold))),
        )
    return docs


def _build_index(
    items: pa.Table, threshold: float, shingle_words: int, miss_rate: float
) -> list[tuple]:
    """Build one (width, item ids, shingle hashes, offsets, partitions) entry per shingle width in use.

    The index uses plain tuples so that executors can unpickle it without this package.
    """
    words = split_words(items["text"])
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, shingle_words)
    index = []
    for width in np.unique(widths[widths > 0]).tolist():
        item_indices = np.flatnonzero(widths == width)
        hashes = words.hashes[
            concat_ranges(words.offsets[item_indices], n_words[item_indices])
        ]
        hashes, offsets = _deduplicate_hashes(
            *hash_shingles(hashes, lengths_to_offsets(n_words[item_indices]), width)
        )
        sizes = np.diff(offsets)
        block_sizes = np.maximum(1 << np.frexp(sizes - 1)[1], MIN_BLOCK_SIZE)
        partitions = []
        for block_size in np.unique(block_sizes).tolist():
            members = np.flatnonzero(block_sizes == block_size)
            min_size = sizes[members].min()
            collision_prob = threshold * min_size / (min_size + block_size)
            n_functions = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            member_hashes = hashes[concat_ranges(offsets[members], sizes[members])]
            partitions.append(
                tuple(
                    _build_partition(
                        members, member_hashes, sizes[members], block_size, n_functions
                    )
                )
            )
        index.append(
            (
                width,
                items["item_id"].take(item_indices).combine_chunks(),
                hashes,
                offsets,
                partitions,
            )
        )
    return index


def _build_partition(
    item_indices: np.ndarray,
    hashes: np.ndarray,
    sizes: np.ndarray,
    block_size: int,
    n_functions: int,
) -> IndexPartition:
    hashes32 = hashes.astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1]
    minhashes = np.stack(
        [
            np.minimum.reduceat(hashes32 * factor, starts)
            for factor in _minhash_multipliers(n_functions)
        ]
    )
    keys = (np.arange(n_functions)[:, None] << 32 | minhashes).ravel()
    flags = np.zeros(
        2 ** min((len(keys) * FLAGS_PER_KEY).bit_length(), MAX_FLAG_BITS), bool
    )
    flags[minhashes.ravel() & (len(flags) - 1)] = True
    order = np.argsort(keys)
    key_items = np.tile(item_indices.astype(np.int32), n_functions)
    return IndexPartition(block_size, n_functions, keys[order], key_items[order], flags)


def _search_index(index: Broadcast[list[tuple]], threshold: float) -> Column:
    """Return a column of the matches for `text` in a broadcast index."""

    def search_chunk(texts):
        words = split_words(texts)
        results = [(np.zeros(0, np.int64), pa.array([], pa.int64()), np.zeros(0))]
        results += [
            _search_by_shingle_width(words, threshold, *entry) for entry in index.value
        ]
        doc_indices, item_ids, containment = zip(*results)
        doc_indices = np.concatenate(doc_indices)
        containment = np.concatenate(containment)
        matches = pa.record_batch(
            {"item_id": pa.concat_arrays(item_ids), "containment": containment}
        )
        match_offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(texts))
        )
        return to_list_array(
            matches.to_struct_array().take(np.argsort(doc_indices)), match_offsets
        )

    @arrow_udf(MATCHES_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [search_chunk(texts[start:end]) for start, end in text_chunk_ranges(texts)]
        )

    return search("text")


def _search_by_shingle_width(
    words: Words,
    threshold: float,
    width: int,
    item_ids: pa.Array,
    item_hashes: np.ndarray,
    item_offsets: np.ndarray,
    partitions: list[tuple],
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the document index, item id and exact containment of each candidate that meets the threshold."""
    hashes, offsets = hash_shingles(words.hashes, words.offsets, width)
    candidates = [
        _find_candidate_pairs(hashes, offsets, IndexPartition(*partition))
        for partition in partitions
    ]
    doc_indices, item_indices = np.divmod(np.unique(np.concatenate(candidates)), 2**32)

    containment = np.zeros(len(doc_indices))
    group_starts = np.flatnonzero(run_start_mask(doc_indices)).tolist()
    for start, end in zip(group_starts, [*group_starts[1:], len(doc_indices)]):
        doc_hashes = np.sort(
            hashes[offsets[doc_indices[start]] : offsets[doc_indices[start] + 1]]
        )
        item_starts = item_offsets[item_indices[start:end]]
        sizes = item_offsets[item_indices[start:end] + 1] - item_starts
        candidate_hashes = item_hashes[concat_ranges(item_starts, sizes)]
        in_doc = (
            doc_hashes.take(np.searchsorted(doc_hashes, candidate_hashes), mode="clip")
            == candidate_hashes
        )
        containment[start:end] = (
            np.bincount(lengths_to_parent_indices(sizes), in_doc) / sizes
        )
    matched = np.flatnonzero(containment >= threshold)
    return (
        doc_indices[matched],
        item_ids.take(item_indices[matched]),
        containment[matched],
    )


def _find_candidate_pairs(
    hashes: np.ndarray, offsets: np.ndarray, partition: IndexPartition
) -> np.ndarray:
    """Return bit-packed (document, item) pairs where a document block and the item share a MinHash value."""
    n_blocks = -(-np.diff(offsets) // partition.block)
    doc_indices = lengths_to_parent_indices(n_blocks)
    hashes32 = hashes.astype(np.uint32)
    starts = offsets[doc_indices] + concat_ranges(0, n_blocks) * partition.block

    pairs = []
    for function_id, factor in enumerate(_minhash_multipliers(partition.n_functions)):
        minhashes = np.minimum.reduceat(hashes32 * factor, starts)
        hits = np.flatnonzero(
            partition.flags.take(minhashes & (len(partition.flags) - 1))
        )
        probe_docs, probe_hashes = np.divmod(
            np.unique(doc_indices[hits] << 32 | minhashes[hits]), 2**32
        )
        probe_indices, key_indices = find_sorted_matches(
            partition.keys, function_id << 32 | probe_hashes
        )
        pairs.append(probe_docs[probe_indices] << 32 | partition.items[key_indices])
    return np.concatenate(pairs)


def _deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each sequence and the updated offsets."""
    parent_indices = lengths_to_parent_indices(np.diff(offsets))
    hashes = hashes[np.lexsort((hashes, parent_indices))]
    run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(parent_indices))
    return hashes[run_starts], np.searchsorted(run_starts, offsets)


def _minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers. Each permutes the 32-bit shingle hashes, defining one MinHash function."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1
