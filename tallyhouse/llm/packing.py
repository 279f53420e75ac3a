"""Plan training batches that minimize padding for a given number of length buckets.

Documents are split into sequences of at most `max_length` tokens, and each sequence is padded to its
bucket's length. Bucket boundaries are chosen by dynamic programming over the length histogram, which has
at most `max_length` rows. Each bucket's sequences are then batched up to the token budget.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    get,
    least,
    lit,
    sequence,
    xxhash64,
)

from tallyhouse.llm.arrays import rechunk_batches
from tallyhouse.llm.corpus import document_id, select_text_rows
from tallyhouse.llm.tokenizer import ENCODE_BYTES, load_tokenizer, get_worker_encoder
from tallyhouse.operators.windows import ordered_groups
from tallyhouse.scratch import materialize


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id` and `n_tokens` per row, including one end token, so null or empty text counts as 1."""
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(batches):
        encoder = get_worker_encoder(tokenizer)
        for batch in rechunk_batches(batches, ENCODE_BYTES):
            offsets = encoder.encode(batch["text"])[1]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets) + 1}
            )

    return select_text_rows(docs).mapInArrow(
        count_batch_tokens, "doc_id bigint, n_tokens bigint"
    )


def plan_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign every token of the documents in `lengths` (`doc_id`, `n_tokens`) to a batch.

    Returns one row per sequence: `doc_id`, its `start` and `n_tokens` within the document, `bucket`,
    `padded_length`, `batch_id` and its `slot` in the batch. Batch ids are contiguous from 0. A batch holds
    at most `token_budget` tokens including padding, and only a bucket's last batch can be partial.

    Long documents are split, never truncated. Sequences are assigned in a deterministic shuffled order;
    duplicate rows and null ids are treated like any other row. A null or non-positive length produces no
    sequences. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and a sequence of max_length must fit the token budget"
        )
    total = col("n_tokens").cast("bigint")
    starts = explode(sequence(lit(0), total - 1, lit(max_length))).alias("start")
    chunks = lengths.filter(total > 0).select(
        document_id(), starts, total.alias("total")
    )
    length = least(col("total") - col("start"), lit(max_length)).alias("n_tokens")
    sequences = materialize(chunks.select("doc_id", "start", length), "sequences")

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_buckets(histogram, n_buckets) or [max_length]
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_counts = [0] * len(boundaries)
    for n_tokens, count in histogram.items():
        bucket_counts[bisect_left(boundaries, n_tokens)] += count
    batch_offsets = list(
        accumulate(
            (-(-n // size) for n, size in zip(bucket_counts, batch_sizes)), initial=0
        )
    )

    def get_bucket_value(values):
        return get(lit(values).cast("array<bigint>"), "bucket")

    bucket = F.size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    sort_keys = [xxhash64("doc_id", "start"), "doc_id", "start", "n_tokens"]
    numbered = ordered_groups(
        sequences.withColumn("bucket", bucket), ["bucket"], sort_keys
    ).row_number("nth")
    position = col("nth") - 1
    batch_size = get_bucket_value(batch_sizes)
    return numbered.select(
        *sequences.columns,
        "bucket",
        get_bucket_value(boundaries).alias("padded_length"),
        (
            get_bucket_value(batch_offsets) + call_function("div", position, batch_size)
        ).alias("batch_id"),
        (position % batch_size).alias("slot"),
    )


def find_optimal_buckets(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most `n_buckets` ascending bucket lengths that minimize total padding.

    `histogram` maps each length to its sequence count. The search takes O(distinct lengths * buckets) time.
    """
    lengths = sorted(histogram)
    if len(lengths) <= n_buckets:
        return lengths
    cum_counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    # cost[j]: minimum token count, including padding, for the j shortest lengths using the buckets so far.
    cost = [0, *(length * count for length, count in zip(lengths, cum_counts[1:]))]
    splits = []
    for _ in range(n_buckets - 1):
        cost, split = _add_bucket(cost, lengths, cum_counts)
        splits.append(split)
    ends = [len(lengths)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return sorted({lengths[end - 1] for end in ends if end})


def _add_bucket(
    cost: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Return each prefix's minimum cost with one more bucket, and the start index of its last bucket.

    Uses the convex hull trick. Starting at index i costs `cost[i] - cum_counts[i] * length`, a line in
    `length`, plus a term independent of i. Lengths ascend, so one pass over the lower envelope is enough.
    """

    def eval_line(i, length):
        return cost[i] - cum_counts[i] * length

    def is_redundant(left, middle, right):
        """Return whether the right line intersects the left one no later than the middle one does."""
        right_crossing = (cost[right] - cost[left]) * (
            cum_counts[middle] - cum_counts[left]
        )
        middle_crossing = (cost[middle] - cost[left]) * (
            cum_counts[right] - cum_counts[left]
        )
        return right_crossing <= middle_crossing

    new_cost, split, envelope = [0], [0], deque()
    for j, length in enumerate(lengths):
        while len(envelope) > 1 and is_redundant(envelope[-2], envelope[-1], j):
            envelope.pop()
        envelope.append(j)
        while len(envelope) > 1 and eval_line(envelope[1], length) <= eval_line(
            envelope[0], length
        ):
            envelope.popleft()
        new_cost.append(eval_line(envelope[0], length) + cum_counts[j + 1] * length)
        split.append(envelope[0])
    return new_cost, split
