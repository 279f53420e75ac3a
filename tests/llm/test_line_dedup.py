import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm import queries
from tallyhouse.llm.line_dedup import MIN_BYTES, remove_repeated_lines, winnow
from tests.llm.corpora import documents, generate_text, sample_rows
from tests.support import assert_rows, recorded_plans, sample_data_dir


def brute_force(rows, length, min_bytes=MIN_BYTES):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        non_blank = [
            (line_no, content)
            for line_no, line in enumerate(lines)
            if (content := line.strip(" \t\r"))
        ]
        removed = set()
        for size in range(1, length + 1):
            for start in range(len(non_blank) - size + 1):
                line_numbers, run = zip(*non_blank[start : start + size])
                if run in seen and (
                    size == length or len("".join(run).encode()) >= min_bytes
                ):
                    removed.update(line_numbers)
                seen.add(run)
        remaining_lines = (
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, "\n".join(remaining_lines), len(lines), sorted(removed)


def run_line_dedup(spark, rows, length=3, min_bytes=MIN_BYTES):
    result = remove_repeated_lines(documents(spark, rows), length, min_bytes)
    return sorted(map(tuple, result.collect()), key=repr)


def test_removes_repeated_runs_and_handles_edge_cases(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\n b\r\n\nc\nd\ny"),
        (3, "a\nb\nz"),
        (4, "k\nk\nk\nk\nk"),
    ]
    rows += [(5, None), (6, ""), (7, "p\nq\nr"), (None, "p\nq\nr")]
    assert run_line_dedup(spark, rows) == [
        (1, "a\nb\nc\nd", 4, []),
        (1, "a\nb\nc\nd", 4, []),
        (2, "x\n\ny", 6, [1, 3, 4]),
        (3, "a\nb\nz", 3, []),
        (4, "k", 5, [1, 2, 3, 4]),
        (5, "", 1, []),
        (6, "", 1, []),
        (7, "", 3, [0, 1, 2]),
        (None, "p\nq\nr", 3, []),
    ]


def test_removes_repeated_paragraph_and_adjacent_repeated_lines(spark):
    paragraph = generate_text(1, 51)
    at_threshold = "é" * 100
    too_short = "x" * 199
    rows = [
        (1, f"title\n{paragraph}\nend\n{at_threshold}\nrule\n{too_short}"),
        (2, f"one\n{paragraph}\ntwo"),
        (3, f"title\n{paragraph}\nthree\nend"),
        (4, f"  {too_short}  \nfour\n{at_threshold}"),
    ]
    assert run_line_dedup(spark, rows) == [
        (*rows[0], 6, []),
        (2, "one\ntwo", 3, [1]),
        (3, "three\nend", 4, [0, 1]),
        (4, f"  {too_short}  \nfour", 3, [2]),
    ]


@pytest.mark.parametrize(
    ("length", "size"), [(1, MIN_BYTES), (3, MIN_BYTES), (6, MIN_BYTES), (5, 8)]
)
def test_low_cardinality_lines_match_brute_force_without_python_udfs(
    spark, as_if_large, length, size
):
    rng = random.Random(length)
    lines = ["a", "a ", "b", "c", "d", "é😀", "", "footer 1\nfooter 2\nfooter 3"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for n in rng.sample(range(10**12), 300)
    ]
    with recorded_plans(spark) as plans:
        assert run_line_dedup(spark, rows, length, size) == sorted(
            brute_force(rows, length, size), key=repr
        )
    assert not re.search("Python|Pandas|InArrow", "".join(plans))


def test_very_long_texts(spark):
    lines = [f"line {line_no}" for line_no in range(100_000)]
    rows = [(1, "\n".join(lines[:70_000])), (2, "\n".join(lines[30_000:]))]
    assert run_line_dedup(spark, rows) == list(brute_force(rows, 3))


def test_winnowing_density_is_about_two_over_window_size_plus_one(spark):
    docs = documents(spark, [(1, "\n".join(map(str, range(6000))))]).select(
        "key", "text"
    )
    assert winnow(docs, 5).count() == pytest.approx(2000, rel=0.05)


def test_heavily_duplicated_row_is_spread_across_partitions(
    as_if_large, several_shards, flood
):
    result = (
        remove_repeated_lines(flood).withColumn("task", spark_partition_id()).collect()
    )
    assert Counter((row.doc_id, row.text) for row in result) == {
        (0, "one\ntwo\nthree"): 1,
        (1, ""): 3000,
    }
    assert max(Counter(row.task for row in result).values()) < 1500


def test_empty_input(spark):
    assert run_line_dedup(spark, []) == []


def test_query_matches_brute_force_on_sample_documents(spark):
    expected = [
        (n, n_lines, len(removed), text)
        for n, text, n_lines, removed in brute_force(sample_rows(), 3)
    ]
    assert_rows(queries.line_dedup(spark, sample_data_dir("sf0.01")), expected)
