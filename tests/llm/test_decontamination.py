import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpora import documents, edge_case_rows, generate_text, sample_rows
from tests.support import assert_rows, sample_data_dir

ITEMS_SCHEMA = "item_id bigint, text string"


def get_shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    width = width or min(len(words), 5)
    return width, {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, items, threshold):
    item_shingles = [(item_id, *get_shingles(text, 0)) for item_id, text in set(items)]
    for doc_id, text in rows:
        doc_shingles = {
            width: get_shingles(text, width)[1]
            for width in {width for _, width, _ in item_shingles if width}
        }
        overlaps = {
            (item_id, len(shingles & doc_shingles[width]) / len(shingles))
            for item_id, width, shingles in item_shingles
            if width
        }
        yield doc_id, sorted(
            (match for match in overlaps if match[1] >= threshold), key=repr
        )


def matches(spark, rows, items, threshold=0.8, **options):
    result = find_contamination(
        documents(spark, rows),
        documents(spark, items, ITEMS_SCHEMA),
        threshold,
        **options,
    )
    return sorted(
        (
            (row.doc_id, sorted(map(tuple, row.matches), key=repr))
            for row in result.collect()
        ),
        key=repr,
    )


@pytest.mark.parametrize(("threshold", "index_bytes"), [(0.8, 2**20), (0.3, 9000)])
def test_full_partial_and_split_overlaps_match_brute_force(
    spark, threshold, index_bytes
):
    rng = random.Random(0)
    items = [
        (i, generate_text(i, n_words))
        for i, n_words in enumerate([2, 4, 5, 6, 14, 20, 21, 37, 70, 600] * 2)
    ]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].upper().split()
        words = words[
            : max(1, round(len(words) * rng.choice([0.3, 0.6, 0.8, 0.9, 1, 1])))
        ]
        words.insert(
            len(words) // 2, generate_text(doc_id + 2000, rng.choice([0, 0, 1, 300]))
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1000, rng.choice([0, 9, 2000]))} {', '.join(words)}",
            )
        )
    expected = sorted(brute_force(rows, items, threshold), key=repr)
    assert 50 < sum(bool(doc_matches) for _, doc_matches in expected) < 280
    assert matches(spark, rows, items, threshold, index_bytes=index_bytes) == expected


def test_edge_case_documents_and_items(spark):
    suffix = " ".join(edge_case_rows()[-1][1].split()[-8:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, suffix),
        (None, generate_text(904, 12)),
        (3, None),
        (4, "?!"),
        (5, generate_text(903, 9)),
    ]
    result = matches(spark, edge_case_rows(), items)
    assert (2**62, [(1, 1.0), (2, 1.0)]) in result
    assert result == sorted(brute_force(edge_case_rows(), items, 0.8), key=repr)


def test_finds_very_long_item_among_many_short_documents(spark):
    rows = [
        (0, generate_text(0, 90_000)),
        *((i, generate_text(i, 6)) for i in range(1, 3000)),
    ]
    assert [row for row in matches(spark, rows, [(1, rows[0][1])]) if row[1]] == [
        (0, [(1, 1.0)])
    ]


def test_empty_input(spark):
    assert matches(spark, [], [(1, "a b c")]) == []
    assert matches(spark, [(1, "a b c")], []) == [(1, [])]
    assert matches(spark, [(1, None)], [(1, "a b c")]) == [(1, [])]


def test_decontaminate_preserves_clean_rows_and_schema(spark):
    docs = documents(
        spark, [(1, generate_text(1, 90)), (1, generate_text(2, 90)), (None, None)]
    )
    clean_df = decontaminate(
        docs, documents(spark, [(7, generate_text(1, 15))], ITEMS_SCHEMA)
    )
    assert clean_df.dtypes == docs.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"), [(1, generate_text(2, 90)), (None, None)]
    )


def test_query_matches_brute_force_on_sample_documents(spark):
    expected = list(
        brute_force(sample_rows(), sample_rows("benchmark", ["item_id", "text"]), 0.8)
    )
    result = queries.benchmark_contamination(spark, sample_data_dir("sf0.01")).select(
        "doc_id", "contaminated", "n_items"
    )
    assert any(doc_matches for _, doc_matches in expected)
    assert_rows(
        result,
        [
            (doc_id, bool(doc_matches), len(doc_matches))
            for doc_id, doc_matches in expected
        ],
    )
