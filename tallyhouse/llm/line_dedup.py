"""Deduplicate runs of lines by winnowing, using only built-in Spark functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
A *window* is `min_lines` consecutive lines, or fewer totalling at least `min_bytes`, since a paragraph is
often a single line. The minimum line hash in each window is a fingerprint, so identical runs spanning a
window are guaranteed to share one. Positions are joined on fingerprints that occur more than once, then
extended backward and forward to every window that selected them. Identical windows form a match, and the
overlapping matches of successive fingerprints cover the entire repeated run.

Windows are compared by grouping, and only the earliest position in each group is joined back. This finds
every earlier occurrence without generating pairs, even for a footer that appears on a third of all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import document_key, text_or_empty
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

TRIM_CHARS = " \t\r"
# About one short paragraph. Headings and common phrases, which recur without being copied, are shorter.
MIN_BYTES = 200


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` or `min_bytes`, keeping the first by `doc_id`, then line.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines`, and the sorted, zero-based
    `removed_lines`. Runs are detected on the original input. Lines are trimmed of spaces, tabs and carriage
    returns before being measured and compared by 64-bit hash. Blank lines are preserved and do not
    break a run.

    Null text is treated as empty and has one blank line. Texts are never truncated. Null ids sort first,
    and different texts with the same id are ordered by hash. Duplicate rows count as one document, but
    each is returned. Other columns are ignored, and empty input produces empty output.
    """
    if min_lines < 1 or min_bytes < 1:
        raise ValueError("min_lines and min_bytes must be positive")
    keyed_docs = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    fingerprints = materialize(winnow(keyed_docs, min_lines, min_bytes), "fingerprints")
    counts = fingerprints.groupBy("fingerprint").count()
    repeated = materialize(
        counts.filter("count > 1").select("fingerprint"), "repeated_fingerprints"
    )
    seeds = lookup_join(fingerprints, repeated, "fingerprint", "left_semi")

    runs = materialize(_extend_to_windows(seeds, min_lines, min_bytes), "line_runs")
    first_occurrences = runs.groupBy("run").agg(
        F.min("place").alias("origin"), F.max("place").alias("last")
    )
    first_occurrences = materialize(
        first_occurrences.filter("origin < last").drop("last"), "line_origins"
    )
    duplicate_runs = lookup_join(runs, first_occurrences, "run").filter(
        "place > origin"
    )
    duplicate_lines = duplicate_runs.select(
        "place.key", explode("numbers").alias("number")
    )
    removals = duplicate_lines.groupBy("key").agg(
        sort_array(collect_set("number")).alias("removed")
    )

    removed = coalesce("removed", array()).alias("removed_lines")
    lines = lookup_join(keyed_docs, removals, "key", "left").select(
        "key.doc_id", _split_lines().alias("lines"), removed
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    n_lines = size("lines").cast("bigint").alias("n_lines")
    return lines.select("doc_id", text.alias("text"), n_lines, "removed_lines")


def winnow(docs: DataFrame, min_lines: int, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Fingerprint each (`key`, `text`) row by selecting the rightmost minimum line hash in every window.

    Each fingerprint includes the lines its windows cover (`stretch`) and its one-based position in them (`at`).
    """

    def build_line_metadata(line, index):
        trimmed = btrim(line, lit(TRIM_CHARS))
        fields = xxhash64(trimmed).alias("hash"), octet_length(trimmed).alias("bytes")
        return when(trimmed != "", struct(*fields, index.alias("number")))

    def count_neighbors(index, direction, predicate):
        """Count consecutive lines in `direction` whose hashes satisfy `predicate`, up to `min_lines - 1`."""
        neighbors = (
            get("lines", index + direction * step).hash for step in range(1, min_lines)
        )
        stop_offsets = (
            when(other.isNull() | ~predicate(other), offset)
            for offset, other in enumerate(neighbors)
        )
        return coalesce(*stop_offsets, lit(min_lines - 1))

    def build_candidate(line, index):
        n_before = count_neighbors(index, -1, lambda other: other >= line.hash)
        n_after = count_neighbors(index, 1, lambda other: other > line.hash)
        span = F.slice("lines", index - n_before + 1, n_before + n_after + 1)
        return struct(
            line.hash.alias("fingerprint"),
            span.alias("stretch"),
            (n_before + 1).alias("at"),
        )

    lines = docs.select(
        "key",
        _evaluate_once(
            array_compact(transform(_split_lines(), build_line_metadata))
        ).alias("lines"),
    )
    candidates = transform("lines", build_candidate)
    fingerprints = F.filter(
        candidates,
        lambda candidate: _meets_window_size(candidate.stretch, min_lines, min_bytes),
    )
    return lines.select("key", _evaluate_once(fingerprints).alias("chosen")).select(
        "key", inline("chosen")
    )


def _extend_to_windows(seeds: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Expand each fingerprint to its windows, returning the `run` key, start position (`place`) and line `numbers`."""
    seed_pos = col("at")
    first = col("first")
    last = col("last")
    max_last = least(size("stretch"), first + min_lines - 1)
    windows = (
        seeds.withColumn("first", explode(sequence(lit(1), seed_pos)))
        .withColumn("last", explode(sequence(seed_pos, max_last)))
        .withColumn("lines", F.slice("stretch", first, last - first + 1))
        .filter(_meets_window_size(col("lines"), min_lines, min_bytes))
    )
    return windows.select(
        struct("fingerprint", xxhash64("lines.hash").alias("lines")).alias("run"),
        struct("key", get("lines", 0).number.alias("number")).alias("place"),
        col("lines.number").alias("numbers"),
    )


def _meets_window_size(lines: Column, min_lines: int, min_bytes: int) -> Column:
    n_bytes = aggregate(lines, lit(0), lambda acc, line: acc + line.bytes)
    return (size(lines) >= min_lines) | (n_bytes >= min_bytes)


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row explode so that the optimizer cannot inline it at every use."""
    return explode_outer(array(value))


def _split_lines() -> Column:
    return split("text", "\n")
