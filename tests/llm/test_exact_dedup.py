import hashlib

import pyarrow as pa
import pytest

from tallyhouse.llm.cuckoo import CuckooFilter, FilterFullError
from tallyhouse.llm.exact_dedup import (
    IndexBucket,
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tallyhouse.scratch import materialize
from tests.llm.corpora import documents, edge_case_rows
from tests.support import Stopped, assert_rows, make_failing_store


def digest(value) -> bytes:
    return hashlib.sha256(str(value).encode()).digest()


def brute_force(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, digest(text or "")


def make_digest_table(*pairs):
    return pa.Table.from_pylist(
        [
            {"digest": key, "keep_id": 1, "copies": 1, "text": text}
            for key, text in pairs
        ]
    )


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    cuckoo = CuckooFilter(bytes(CuckooFilter.holding([digest(n) for n in range(7000)])))
    assert len(bytes(cuckoo)) == 2 * 8192
    for n in range(0, 7000, 2):
        cuckoo.remove(digest(n))
    assert all(digest(n) in cuckoo for n in range(1, 7000, 2))
    assert sum(digest(n) in cuckoo for n in range(0, 40_000, 2)) < 10


def test_full_filter_raises_and_index_bucket_resizes_it():
    with pytest.raises(FilterFullError):
        cuckoo = CuckooFilter()
        for n in range(65):
            cuckoo.add(digest(n))
    bucket = IndexBucket((pa.scalar(0),)).admit(
        make_digest_table(*((digest(n), b"%d" % n) for n in range(900)))
    )
    assert bucket.filter.n_nests == 256 and all(
        digest(n) in bucket.filter for n in range(900)
    )


def test_false_positive_is_not_counted_as_duplicate_or_deleted():
    # Digests crafted to collide on both fingerprint and cuckoo filter bucket.
    first, second, third = (bytes(31) + bytes([n]) for n in range(3))
    bucket = IndexBucket((pa.scalar(0),)).admit(
        make_digest_table((first, b"a"), (second, b"b"), (first, b"a"))
    )
    assert [entry.copies for entry in bucket.entries.values()] == [2, 1]
    bucket.forget(make_digest_table((third, b"c"), (first, b"a")))
    assert list(bucket.entries) == [second] and second in bucket.filter
    with pytest.raises(ValueError, match="not the text"):
        bucket.admit(make_digest_table((second, b"other")))


def test_edge_cases_and_hot_key_match_brute_force(spark, as_if_large):
    rows = [
        *edge_case_rows(),
        (7, edge_case_rows()[-1][1]),
        (1, "a"),
        (2, "A"),
        (3, "a "),
        (4, "a"),
    ]
    rows += [(n, "hot" if n % 3 == 0 else f"text {n % 250}") for n in range(1000, 1600)]
    assert_rows(find_exact_duplicates(documents(spark, rows)), brute_force(rows))


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (2, "b"),
            (3, "b"),
            (None, "c"),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"), [(2, "a"), (3, "b"), (None, "c"), (5, "")]
    )


def test_duplicates_with_distinct_ids_are_dropped_without_a_shuffle(spark):
    deduped_df = drop_exact_duplicates(
        materialize(documents(spark, [(1, "a"), (2, "a"), (3, "b")]), "docs")
    )
    assert_rows(deduped_df.select("doc_id", "text"), [(2, "a"), (3, "b")])
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_persisted_index_reflects_inserts_and_deletes(spark, store):
    DigestIndex(store, 2).insert(
        documents(spark, [(n, f"text {n % 150}") for n in range(300)] + [(300, None)])
    )
    index = DigestIndex(store)
    index.insert(documents(spark, [(1000 + n, f"text {n}") for n in range(149, 700)]))
    index.delete(documents(spark, [(0, "text 1"), (0, "text 2"), (0, "unknown")]))
    index.insert(documents(spark, [(5, "text 2")]))
    with pytest.raises(Stopped):
        DigestIndex(make_failing_store("filters", store)).delete(
            documents(spark, [(0, "text 0")])
        )

    lookup_docs = documents(
        spark,
        list(
            enumerate(
                ["text 0", "text 1", "text 2", "text 149", "text 699", "", "unknown"]
            )
        ),
    )
    assert_rows(
        index.lookup(lookup_docs),
        [(0, 150, 2), (2, 5, 1), (3, 1149, 3), (4, 1699, 1), (5, 300, 1)],
    )
    assert store.read("content").count() == store.read("keys").count() == 700
