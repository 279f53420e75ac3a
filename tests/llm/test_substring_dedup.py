import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm import bwt, queries
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import documents, edge_case_rows, generate_text, sample_rows
from tests.support import assert_rows, sample_data_dir


def brute_force(rows, min_length):
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank)
    for doc_id, rank, data in docs:
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank:
                mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield doc_id, len(data), mask.count(1), spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def run_substring_dedup(spark, rows, min_length, **options):
    result = remove_repeated_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    return sorted(
        ((*row[:3], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result),
        key=repr,
    )


def encode_symbols(strings):
    return bwt.encode_collection(
        np.frombuffer(b"".join(strings), np.uint8),
        lengths_to_offsets([len(s) for s in strings]),
    )


STRINGS = st.lists(
    st.lists(st.sampled_from([0, 97, 98, 255]), max_size=25).map(bytes),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4))
def test_interleave_refinement_yields_merged_bwt_and_lcp_array(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (string[offset:], i, offset)
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )

    merged = bwt.Interleave(
        [bwt.transform(encode_symbols(shard))[0] for shard in shards]
    )
    lcp = np.zeros(len(suffixes), int)
    while not merged.opens.all():
        merged.refine()
        lcp += ~merged.opens

    assert merged.symbols[merged.rows].tolist() == [
        strings[i][offset - 1] + 1 if offset else 0 for _, i, offset in suffixes
    ]
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]


def test_removes_substrings_seen_in_earlier_documents(spark):
    rows = [
        (1, "abcdef abcdef"),
        (2, "xabcdx"),
        (3, "xabcx"),
        (4, "abc"),
        (5, "cdefabcd"),
        (6, "dxxa"),
    ]
    assert run_substring_dedup(spark, rows, 4) == [
        (1, 13, 0, (), b"abcdef abcdef"),
        (2, 6, 4, ((1, 5),), b"xx"),
        (3, 5, 4, ((0, 4),), b"x"),
        (4, 3, 0, (), b"abc"),
        (5, 8, 8, ((0, 8),), b""),
        (6, 4, 0, (), b"dxxa"),
    ]


@pytest.mark.parametrize(
    ("length", "crowded"), [(1, 4096), (7, 3), (50, 4096), (50, 2), (120, 5)]
)
def test_random_overlapping_texts_match_brute_force(spark, length, crowded):
    rng = random.Random(length)
    sources = [
        generate_text(1, 80),
        generate_text(2, 80),
        "-" * 400,
        "ab" * 200,
        "é漢😀" * 60,
        "\0" * 200,
    ]

    def sample_fragment():
        source = rng.choice(sources)
        start = rng.randrange(150)
        end = start + rng.choice([24, 25, 49, 50, 51, 130, 300])
        return source[start:end] + rng.choice(["", "x", "yz"])

    rows = [
        (
            rng.randrange(10**6),
            "".join(sample_fragment() for _ in range(rng.randrange(5))),
        )
        for _ in range(250)
    ]
    actual = run_substring_dedup(
        spark, rows, length, shard_bytes=9000, crowded_fragments=crowded
    )
    assert actual == sorted(brute_force(rows, length), key=repr)


def test_edge_case_rows_and_frequent_passage_match_brute_force(spark):
    passage = generate_text(3, 40)
    rows = [
        *edge_case_rows(),
        (2**62 + 1, edge_case_rows()[-1][1][5000:900_000]),
        (None, passage),
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 5)} {passage} {doc_id}")
        for doc_id in range(10, 200)
    ]
    assert run_substring_dedup(spark, rows, 50) == sorted(
        brute_force(rows, 50), key=repr
    )


def test_duplicate_rows_exceeding_shard_size_are_all_returned(spark):
    passage = generate_text(3, 40)
    rows = [
        (5, passage),
        (5, f"{passage}!"),
        (7, passage),
        (None, passage),
        (None, None),
        (None, ""),
    ] * 40
    assert run_substring_dedup(spark, rows, 50, shard_bytes=2000) == sorted(
        brute_force(rows, 50), key=repr
    )


def test_heavily_duplicated_row_is_spread_across_partitions(
    as_if_large, several_shards, flood
):
    result_df = remove_repeated_substrings(flood, 5, shard_bytes=2000)
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.doc_id, row.n_removed) for row in rows) == {
        (0, 0): 1,
        (1, 13): 3000,
    }
    assert max(Counter(row.task for row in rows).values()) < 1500


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, generate_text(1, 50))]],
    ids=["empty", "null", "unique"],
)
def test_input_without_duplicates(spark, rows):
    assert run_substring_dedup(spark, rows, 50) == list(brute_force(rows, 50))


def test_query_on_sample_documents_matches_brute_force_with_one_file_scan(spark):
    result_df = queries.substring_dedup(spark, sample_data_dir("sf0.01"))
    expected = brute_force(sample_rows(), 50)
    assert_rows(
        result_df,
        [
            (*counts, len(spans), hashlib.sha256(deduped).hexdigest())
            for *counts, spans, deduped in expected
        ],
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
