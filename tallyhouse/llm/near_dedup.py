"""Cluster near-duplicates by weighted Jaccard similarity, using BagMinHash LSH and exact verification.

Documents with the same bag (multiset) of shingles form one node. Nodes with the same band hash share a
*bucket*. Buckets are resolved without enumerating all their pairs:

1. Compare every member with the bucket's most central member, its *pivot*. This connects near-duplicate
   groups of any size and resolves each bucket whose other members end up in one cluster.
2. In the remaining buckets, count the shingles exclusive to each node's cluster. This bounds the weight
   of any matching node, which safely prunes members that share only boilerplate.
3. Compare the remaining candidates exactly, in blocks of bounded size.

Every pair in a bucket is therefore compared, transitively connected, or proven dissimilar.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    lit,
    size,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    rechunk_batches,
    flatten_bytes,
    min_by_group,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
)
from tallyhouse.llm.bag_minhash import compute_signatures
from tallyhouse.llm.census import read_replies, reduce_across_shards
from tallyhouse.llm.corpus import (
    group_by_shard,
    join_integer_table,
    hash_shard_id,
    estimate_shard_count,
    select_text_rows,
    exclude_doc_ids,
)
from tallyhouse.llm.words import hash_ranges, hash_shingles, split_words
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.scratch import materialize

# Upper and lower bounds on the target shingles per comparison block. Small inputs use smaller blocks.
BLOCK_WEIGHT = 2**18
SMALLEST_BLOCK_WEIGHT = 2**14
# Minimum weight per node when sizing blocks, which also bounds the number of nodes per block.
LEAST_WEIGHT = 2**8
MATRIX_COLUMNS = 2**11
SHARD_BYTES = 8 * 2**20
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-12

# Min and max ids of the clusters containing a shingle. The max is bitwise inverted so both reduce with min.
HOLDERS = np.dtype([("least", np.int64), ("greatest", np.int64)])


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings. The default bands miss 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5

    def reached[Values: (Column, np.ndarray)](
        self, overlap: Values, weight: Values, other_weight: Values
    ) -> Values:
        threshold = self.threshold - TOLERANCE
        return overlap * (1 + threshold) >= threshold * (weight + other_weight)

    def heaviest_partner(self, overlap: Column, weight: Column) -> Column:
        """Return the maximum `other_weight` that still meets the threshold."""
        return floor(overlap / (self.threshold - TOLERANCE)) + overlap - weight


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the minimum id in its near-duplicate cluster) and `kept` for each row.

    Words are case-insensitive runs of letters and digits, and shingles are weighted by frequency. Texts
    are never truncated. A text with too few words is a single shingle, and one with no words matches only
    identical text, treating null as empty. Rows with the same id share a cluster. Rows with a null id have
    no cluster and are kept. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_text_rows(docs)
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    with_ids = sketches.filter(isnotnull("doc_id"))
    sketch_aggs = [first(name).alias(name) for name in ("weight", "bands")]
    nodes = materialize(
        with_ids.groupBy("bag").agg(F.min("doc_id").alias("node"), *sketch_aggs),
        "nodes",
    )
    duplicates = lookup_join(
        with_ids.select("bag", "doc_id"), nodes.select("bag", "node"), "bag"
    )
    duplicates = materialize(
        duplicates.filter("node != doc_id").select("node", "doc_id"), "copies"
    )

    clusters = _find_clusters(nodes, duplicates, texts, similarity).withColumnRenamed(
        "node", "doc_id"
    )
    cluster_id = coalesce("class_id", "doc_id")
    return lookup_join(sketches.select("doc_id"), clusters, "doc_id", "left").select(
        "doc_id",
        cluster_id.alias("class_id"),
        cluster_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` marks as kept, with all their columns."""
    return exclude_doc_ids(
        docs, find_near_duplicates(docs, similarity).filter("NOT kept")
    )


def build_shingle_bags(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes with repeats, text offsets, and each distinct hash's start."""
    words = split_words(texts)
    counts = np.diff(words.offsets)
    padding = np.maximum(width - counts, 0)
    data, offsets = flatten_bytes(texts)
    pad_values = np.zeros(len(counts), np.uint64)
    pad_values[counts == 0] = hash_ranges(
        data, offsets[:-1][counts == 0], np.diff(offsets)[counts == 0]
    )
    padded = np.insert(
        words.hashes,
        np.repeat(words.offsets[1:], padding),
        np.repeat(pad_values, padding),
    )

    hashes, offsets = hash_shingles(padded, lengths_to_offsets(counts + padding), width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1]] = True
    return hashes, offsets, np.flatnonzero(is_run_start)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's `bag` digest, `weight` (shingle count) and `bands` (one hash per LSH band)."""

    def sketch_batches(batches):
        for batch in rechunk_batches(batches):
            hashes, offsets, run_starts = build_shingle_bags(
                batch["text"], similarity.shingle_words
            )
            weights = np.diff(run_starts, append=len(hashes))
            n_slots = similarity.bands * similarity.band_slots
            signatures = compute_signatures(
                hashes[run_starts],
                weights,
                np.searchsorted(run_starts, offsets),
                n_slots,
            )
            bands = np.tile(np.arange(similarity.bands, dtype=np.uint64), len(batch))
            for values in signatures.reshape(-1, similarity.band_slots).T:
                bands = mix64(bands * GOLDEN_GAMMA + values)
            bags = (hashes[start:end] for start, end in pairwise(offsets.tolist()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bag": [hashlib.sha256(bag).digest()[:16] for bag in bags],
                    "weight": np.diff(offsets),
                    "bands": to_list_array(
                        bands.view(np.int64),
                        np.arange(len(batch) + 1) * similarity.bands,
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id bigint, bag binary, weight bigint, bands array<bigint>"
    )


def _bags_to_sets(texts: DataFrame, width: int) -> DataFrame:
    """Convert each bag to a set by numbering repeated shingles, which preserves intersection sizes."""

    def number_occurrences(batches):
        for batch in rechunk_batches(batches):
            hashes, offsets, run_starts = build_shingle_bags(batch["text"], width)
            occurrence = np.arange(len(hashes)) - np.repeat(
                run_starts, np.diff(run_starts, append=len(hashes))
            )
            shingle_sets = to_list_array(hashes.view(np.int64) + occurrence, offsets)
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_sets})

    return texts.mapInArrow(number_occurrences, "node bigint, shingles array<bigint>")


def _find_clusters(
    nodes: DataFrame, edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster nodes using the known `edges` plus every similar pair that shares a bucket."""
    members = _get_bucket_members(nodes)
    candidate_ids = materialize(
        members.select(col("node").alias("doc_id")).distinct(), "wanted"
    )
    candidate_texts = join_integer_table(texts, candidate_ids, "doc_id", "left_semi")
    bags = materialize(_bags_to_sets(candidate_texts, similarity.shingle_words), "bags")
    members = members.filter("node != pivot")
    edges = edges.union(_verify(members, bags, similarity))
    clusters = _label_clusters(edges)

    unresolved = _get_unresolved_members(members, clusters)
    if unresolved.isEmpty():
        return clusters
    new_edges = _compare_in_blocks(
        _prune_by_similarity_bound(unresolved, bags, similarity), bags, similarity
    )
    return clusters if new_edges.isEmpty() else _label_clusters(edges.union(new_edges))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `node`, `weight` and `pivot` for the members of each `bucket` with more than one node.

    The pivot is the member whose buckets have the largest total size, as it likely matches the most nodes.
    """
    banded = nodes.select(explode("bands").alias("bucket"), "node", "weight")
    bucket_sizes = materialize(
        banded.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    members = materialize(join_integer_table(banded, bucket_sizes, "bucket"), "members")
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    most_central = expr("max_by(node, (company, node)) AS pivot")
    pivots = members.join(centrality, "node").groupBy("bucket").agg(most_central)
    return materialize(lookup_join(members.drop("count"), pivots, "bucket"), "members")


def _verify(
    candidates: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `pivot`) pairs whose exact similarity meets the threshold."""
    pairs = materialize(candidates.select("node", "pivot").distinct(), "candidates")
    with_node_bag = join_integer_table(bags, pairs, "node")
    # Skewed join key: a node has at most one pivot per band, but a pivot may pair with a third of all nodes.
    with_both_bags = lookup_join(
        with_node_bag, bags.toDF("pivot", "others"), "pivot", keys_from=pairs
    )
    overlap = size(array_intersect("shingles", "others"))
    similar = with_both_bags.filter(
        similarity.reached(overlap, size("shingles"), size("others"))
    )
    return materialize(similar.select("node", "pivot"), "links")


def _label_clusters(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with a `class_id`: the minimum node id in its connected component."""
    components = connected_components(edges)
    labels = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return materialize(
        lookup_join(components, labels, "component").drop("component"), "classes"
    )


def _get_unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the labeled members of buckets spanning multiple clusters, merging buckets that share a pivot."""
    members = members.join(clusters, "node", "left").withColumn(
        "class_id", coalesce("class_id", "node")
    )
    members = materialize(members, "members")
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("class_id") < F.max("class_id")).alias("mixed")
    )
    unresolved = lookup_join(
        members, bucket_flags.filter("mixed"), "bucket", "left_semi"
    )
    return materialize(unresolved.drop("bucket").distinct(), "unsettled")


def _prune_by_similarity_bound(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could match another member if all their non-exclusive shingles overlapped."""
    weights = _with_exclusive_weights(
        materialize(members.select("node", "class_id", "weight").distinct(), "nodes"),
        bags,
    )
    max_match_weight = similarity.heaviest_partner(
        col("weight") - col("own_weight"), col("weight")
    )
    bounds = weights.groupBy("node").agg(F.max(max_match_weight).alias("heaviest"))
    members = materialize(members.join(bounds, "node"), "weighed")

    # Checking the Pareto frontier is enough: a lower weight with an equal or higher bound dominates.
    preceding = (
        Window.partitionBy("pivot")
        .orderBy("weight")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        members.groupBy("pivot", "weight")
        .agg(F.max("heaviest").alias("heaviest"))
        .withColumn("outdone", F.max("heaviest").over(preceding) >= col("heaviest"))
        .filter("outdone IS NOT TRUE")
        .groupBy("pivot")
        .agg(collect_list(struct("weight", "heaviest")).alias("offers"))
    )
    can_match = expr(
        "exists(offers, offer -> offer.weight <= heaviest AND weight <= offer.heaviest)"
    )
    return materialize(
        lookup_join(members, frontier, "pivot").filter(can_match).drop("offers"),
        "borderline",
    )


def _compare_in_blocks(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between clusters by comparing each pivot's members with those outside its largest cluster."""
    load = F.sum(greatest("weight", lit(LEAST_WEIGHT))).alias("load")
    load_per_partition = (
        members.agg(load).first().load or 0
    ) // get_shuffle_partitions(members)
    block_weight = min(max(load_per_partition, SMALLEST_BLOCK_WEIGHT), BLOCK_WEIGHT)
    cluster_loads = members.groupBy("pivot", "class_id").agg(load)
    plans = cluster_loads.groupBy("pivot").agg(
        expr("max_by(class_id, (load, class_id)) AS largest"),
        ceil((F.sum("load") - F.max("load")) / block_weight).alias("n_left"),
        ceil(F.sum("load") / block_weight).alias("n_right"),
    )
    planned = materialize(
        lookup_join(members, plans.filter("n_left > 0"), "pivot"), "planned"
    )
    hashed = join_integer_table(bags, planned, "node").withColumn(
        "draw", xxhash64("node")
    )
    # Pair left block i with right block j. The right side has all members; the left omits the largest cluster.
    right_blocks = "transform(sequence(0, n_left - 1), i -> (i, pmod(draw, n_right) AS j, false AS is_left))"
    left_blocks = "transform(sequence(0, n_right - 1), j -> (pmod(draw, n_left) AS i, j, true AS is_left))"
    block_expr = f"inline(IF(class_id = largest, {right_blocks}, concat({left_blocks}, {right_blocks})))"

    def compare_block(rows):
        left = rows.filter(rows["is_left"])
        right = rows.filter(pc.invert(rows["is_left"]))
        bags = [side["shingles"].combine_chunks() for side in (left, right)]
        left_weights, right_weights = (
            pc.list_value_length(side).to_numpy() for side in bags
        )
        left_idx, right_idx = np.nonzero(
            similarity.reached(
                _count_overlaps(*bags), left_weights[:, None], right_weights
            )
        )
        edges = pa.table(
            {
                "node": left["class_id"].take(left_idx),
                "other": right["class_id"].take(right_idx),
            }
        )
        return (
            edges.filter(pc.field("node") != pc.field("other"))
            .group_by(edges.schema.names)
            .aggregate([])
        )

    blocks = hashed.selectExpr("pivot", "class_id", "shingles", block_expr).groupBy(
        "pivot", "i", "j"
    )
    return materialize(
        blocks.applyInArrow(compare_block, "node bigint, other bigint"), "links"
    )


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying indicator matrices."""
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())

    def iter_indicator_matrices(sets):
        columns = pc.index_in(sets.flatten(), pa.array(common)).fill_null(-1).to_numpy()
        rows = lengths_to_parent_indices(pc.list_value_length(sets).to_numpy())
        for start in range(0, len(common), MATRIX_COLUMNS):
            chunk_idx = np.flatnonzero(
                (columns >= start) & (columns < start + MATRIX_COLUMNS)
            )
            matrix = np.zeros(
                (len(sets), min(len(common) - start, MATRIX_COLUMNS)), np.float32
            )
            matrix[rows[chunk_idx], columns[chunk_idx] - start] = 1
            yield matrix

    products = (
        a @ b.T
        for a, b in zip(iter_indicator_matrices(left), iter_indicator_matrices(right))
    )
    return sum(products, np.zeros((len(left), len(right))))


def _with_exclusive_weights(nodes: DataFrame, bags: DataFrame) -> DataFrame:
    """Add `own_weight`: a lower bound on how many of a node's shingles occur in no other cluster in `nodes`."""
    n_shards = estimate_shard_count(nodes, col("weight") * 8, SHARD_BYTES)
    sharded = join_integer_table(bags, nodes, "node").withColumn(
        "shard", hash_shard_id(n_shards, "node")
    )
    shards = group_by_shard(sharded, "shard", n_shards)
    columns = nodes.columns

    def flatten_shingles(rows):
        lists = rows["shingles"].combine_chunks()
        keys, key_idx = np.unique(
            lists.flatten().to_numpy().view(np.uint64), return_inverse=True
        )
        return (
            keys,
            key_idx,
            lengths_to_parent_indices(pc.list_value_length(lists).to_numpy()),
        )

    def compute_cluster_bounds(rows):
        keys, key_idx, row_idx = flatten_shingles(rows)
        cluster_ids = rows["class_id"].to_numpy()[row_idx]
        bounds = [
            min_by_group(key_idx, values, len(keys))
            for values in (cluster_ids, ~cluster_ids)
        ]
        return keys, np.rec.fromarrays(bounds, dtype=HOLDERS)

    def is_exclusive(keys, bounds):
        min_id, inverted_max_id = (
            min_by_group(keys, bounds[name], len(keys)) for name in HOLDERS.names
        )
        return (min_id == ~inverted_max_id)[keys]

    def count_exclusive_shingles(rows, replies):
        _, key_idx, row_idx = flatten_shingles(rows)
        exclusive_counts = np.bincount(
            row_idx, read_replies(replies)[key_idx], len(rows)
        ).astype(np.int64)
        return rows.select(columns).append_column("own_weight", [exclusive_counts])

    replies = group_by_shard(
        reduce_across_shards(
            shards, compute_cluster_bounds, is_exclusive, HOLDERS, n_shards
        ),
        "shard",
        n_shards,
    )
    return shards.cogroup(replies).applyInArrow(
        count_exclusive_shingles, f"{nodes.schema.toDDL()}, own_weight bigint"
    )
