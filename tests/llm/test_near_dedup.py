import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import near_dedup, queries
from tallyhouse.llm.arrays import mix64, lengths_to_offsets
from tallyhouse.llm.bag_minhash import compute_signatures
from tallyhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text, sample_rows
from tests.support import assert_rows, sample_data_dir


def count_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(
        tuple(words[i : i + 5]) or text or "" for i in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force(rows, threshold=0.8):
    bags = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    clusters, inverted_index = {doc_id: {doc_id} for doc_id, _ in bags}, defaultdict(
        set
    )
    for i, (doc_id, bag) in enumerate(bags):
        for candidate in set().union(*(inverted_index[shingle] for shingle in bag)):
            other_id, other_bag = bags[candidate]
            if (
                other_id not in clusters[doc_id]
                and weighted_jaccard(bag, other_bag) >= threshold
            ):
                merged = clusters[doc_id] | clusters[other_id]
                clusters |= dict.fromkeys(merged, merged)
        for shingle in bag:
            inverted_index[shingle].add(i)
    cluster_ids = {doc_id: min(members) for doc_id, members in clusters.items()}
    return [
        (doc_id, cluster_ids.get(doc_id), cluster_ids.get(doc_id) == doc_id)
        for doc_id, _ in rows
    ]


def sign(bags, size):
    elements = mix64(np.array([element for bag in bags for element in bag], np.uint64))
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return compute_signatures(
        elements, weights, lengths_to_offsets([len(bag) for bag in bags]), size
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (dict.fromkeys(range(1, 91), 1), dict.fromkeys(range(11, 101), 1)),
        ({1: 3}, {1: 7}),
        ({1: 5, 2: 1, 3: 11}, {1: 6, 2: 9, 4: 2}),
        ({1: 1_000_000, 2: 300_001}, {1: 700_003, 2: 500_000, 3: 1}),
        ({1: 2}, {2: 2}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    size = 20_000
    similarity = weighted_jaccard(Counter(one), Counter(other))
    first, second = sign([one, other], size)
    assert (
        abs((first == second).mean() - similarity)
        <= 4 * (similarity * (1 - similarity) / size) ** 0.5
    )


def test_signatures_are_independent_of_batching():
    bags = [
        {n: 1 + n % 5 for n in range(1, size + 1)}
        for size in (1, 2, 30, 20_000, *range(3, 60))
    ]
    assert (sign(bags, 64) == np.concatenate([sign([bag], 64) for bag in bags])).all()


def test_similarity_counts_repeated_shingles_and_threshold_is_inclusive(spark):
    words = generate_text(1, 104).split()
    phrase = generate_text(2, 8) + " "
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84]).upper()),
        (3, ", ".join(words[21:])),
    ]
    rows += [(4, phrase * 10), (5, phrase * 11), (6, phrase * 30)]
    expected = [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (4, 4, True),
        (5, 4, False),
        (6, 6, True),
    ]
    assert_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_no_matches_are_missed_in_partially_similar_lsh_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 2000)
    monkeypatch.setattr(near_dedup, "MATRIX_COLUMNS", 64)
    texts = [generate_text(1, 200)]
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], 3, step))
    texts += [
        apply_random_edits(generate_text(2, 120), 1 + seed % 3, seed)
        for seed in range(100, 160)
    ]
    texts += [
        apply_random_edits(
            apply_random_edits(generate_text(3, 150), 3, group_seed),
            1,
            9 * group_seed + n,
        )
        for group_seed in range(30, 45)
        for n in range(3)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows(
        find_near_duplicates(
            documents(spark, rows), SimilarityConfig(bands=12, band_slots=1)
        ),
        brute_force(rows),
    )


def test_edge_cases_and_hot_buckets_need_few_comparisons(
    spark, as_if_large, monkeypatch
):
    comparison_counts = []
    original_verify = near_dedup._verify

    def verify_spy(candidates, *args):
        comparison_counts.append(candidates.select("node", "pivot").distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    texts = [generate_text(1, 40)] * 300 + [
        apply_random_edits(generate_text(2, 150), 1, seed) for seed in range(300)
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(1000 + seed, 25)}"
        for seed in range(300)
    ] + ["Hi there", "hi, there", "?", "!"]
    rows = [*edge_case_rows(), *enumerate(texts, 1000)]
    assert_rows(find_near_duplicates(documents(spark, rows)), brute_force(rows))
    assert sum(comparison_counts) < 10 * len(rows)


def test_drops_near_duplicates_and_preserves_schema(spark):
    docs = documents(
        spark,
        [
            (2, generate_text(1, 99)),
            (1, generate_text(1, 100)),
            (None, generate_text(1, 100)),
            (3, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(deduped_df.select("doc_id"), [(1,), (None,), (3,)])


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_documents(spark):
    assert_rows(
        queries.near_dedup(spark, sample_data_dir("sf0.01")), brute_force(sample_rows())
    )
