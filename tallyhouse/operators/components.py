"""Connected components, by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
merges every node into the member of its neighbourhood with the lowest hash. The graph shrinks by a
constant factor in expectation, so even a long chain needs only O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# At or below this edge count, union-find in a single task is faster than further contraction.
MAX_REMAINING_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_remaining: int = MAX_REMAINING_EDGES
) -> DataFrame:
    """Label each `node` with a `component`, which is the id of one of that component's nodes.

    `edges` must have two non-null bigint columns; direction and duplicates are ignored. Nodes with
    only self-loops are omitted. Every iteration is materialized to scratch storage, so losing an
    executor costs at most one iteration.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    label_mappings = []
    while True:
        label_mappings.append(_choose_representatives(edges, seed=len(label_mappings)))
        edges = _normalize_edges(
            _relabel(
                _relabel(edges, "a", label_mappings[-1]), "b", label_mappings[-1], edges
            )
        )
        edge_count = edges.count()
        if edge_count <= max_remaining:
            break
    if edge_count:
        label_mappings.append(_union_find_remaining_edges(edges))

    # Compose the mappings in reverse order, so that only one join involves every node.
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = materialize(_relabel(mapping, "component", labels), "components")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a < b").distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    priority = {endpoint: xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(priority["a"] < priority["b"], col("a"))
        .otherwise(col("b"))
        .alias("offer"),
        least(*priority.values()).alias("priority"),
    )
    representatives = candidates.groupBy("node").agg(
        min_by("offer", "priority").alias("component")
    )
    return materialize(representatives, "representatives")


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = lookup_join(df, lookup, column, "left", keys_from=keys_from)
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)


def _union_find_remaining_edges(edges: DataFrame) -> DataFrame:
    """Run union-find in a single task. The caller must check that `edges` is small enough."""

    def union_find(batches):
        import pyarrow as pa

        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        yield pa.record_batch(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )

    labels = edges.coalesce(1).mapInArrow(union_find, "node bigint, component bigint")
    return materialize(labels, "remainder")
