import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.packing import count_tokens, find_optimal_buckets, plan_batches
from tallyhouse.sources.tables import literal_table
from tests.llm.corpora import documents, edge_case_rows, sample_rows
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_rows, collect_rows, sample_data_dir


def lengths_table(spark, rows):
    extended_rows = [(*row, "extra", "extra", "extra") for row in rows]
    return literal_table(
        spark,
        extended_rows,
        "doc_id bigint, n_tokens int, bucket string, start string, total string",
    )


def padded_size(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 9) | st.just(10**15), min_size=1, max_size=11
    ),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = find_optimal_buckets(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_plan_batches_handles_edge_case_lengths(spark):
    lengths_df = lengths_table(
        spark, [(1, 23), (2, 2), (2, 2), (None, 9), (3, 0), (4, None), (5, -1)]
    )
    plan_df = plan_batches(lengths_df, max_length=10, n_buckets=2, token_budget=20)
    assert_rows(
        plan_df.select("doc_id", "start", "n_tokens", "padded_length"),
        [
            (1, 0, 10, 10),
            (1, 10, 10, 10),
            (1, 20, 3, 3),
            (2, 0, 2, 3),
            (2, 0, 2, 3),
            (None, 0, 9, 10),
        ],
    )
    assert_rows(
        plan_df.select("bucket", "batch_id", "slot"),
        [(0, 0, 0), (0, 0, 1), (0, 0, 2), (1, 1, 0), (1, 1, 1), (1, 2, 0)],
    )


def test_batches_are_full_within_budget_and_deterministic_with_skewed_lengths(
    spark, as_if_large
):
    rng = random.Random(0)
    lengths_df = lengths_table(
        spark,
        [
            (n, 40 if n % 3 == 0 else int(rng.lognormvariate(4, 1)) + 1)
            for n in range(3000)
        ],
    )
    rows = collect_rows(plan_batches(lengths_df, 256, 6, 1000))
    assert_rows(plan_batches(lengths_df.repartition(5), 256, 6, 1000), rows)

    batches = defaultdict(list)
    for *_, padded_len, batch_id, slot in rows:
        batches[batch_id, padded_len].append(slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(slots) == list(range(len(slots))) and len(slots) * padded_len <= 1000
        for (_, padded_len), slots in batches.items()
    )
    partial_batches = Counter(
        padded_len
        for (_, padded_len), slots in batches.items()
        if len(slots) < 1000 // padded_len
    )
    assert set(partial_batches.values()) <= {1}
    histogram = Counter(row[2] for row in rows)
    assert sum(row[4] for row in rows) == padded_size(
        histogram, find_optimal_buckets(histogram, 6)
    )


def test_token_counts_match_reference_on_edge_cases(spark):
    doc_ids, texts = zip(*edge_case_rows())
    assert_rows(
        count_tokens(documents(spark, edge_case_rows())),
        zip(doc_ids, map(len, reference_token_ids(texts))),
    )


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert plan_batches(count_tokens(documents(spark, []))).count() == 0
    with pytest.raises(ValueError):
        plan_batches(lengths_table(spark, []), max_length=10, token_budget=9)


def test_query_batches_every_token_of_sample_documents(spark):
    doc_ids, texts = zip(*sample_rows())
    totals_df = (
        queries.length_bucket_batches(spark, sample_data_dir("sf0.01"))
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert_rows(totals_df, zip(doc_ids, map(len, reference_token_ids(texts))))
