"""Secret scanning tests. All keys, passwords, accounts and hosts are synthetic."""

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import DETECTORS, find_secrets
from tests.llm.corpora import documents, edge_case_rows, sample_rows
from tests.support import assert_rows, recorded_plans

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
OPAQUE_TOKEN = "Example0" * 5
HEX_TOKEN = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    ACCESS_KEY,
    ACCESS_KEY[:-1],
    OPAQUE_TOKEN,
    HEX_TOKEN,
    HEX_TOKEN[:23],
    "token=",
    "TOKEN: ",
    "Api_Key'= \"",
    "pwd=x!y",
    "user=ann",
    "abcdef",
]
TEXT_FRAGMENTS += [
    "https://db.example.org/x",
    "ftp://ann:hush@example.org",
    "host=db:5",
    " ",
    " ",
    "\n",
    "\n\n",
    "😀é",
    "-" * 45 + " ",
]


def find_strong_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force(text, max_distance):
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    candidates = [
        (
            detector,
            *match.span(1),
            sum(offset <= match.start(1) for offset in paragraph_breaks),
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.A)
        if len(match[1]) >= detector.min_length
    ]
    strong_starts = {start for detector, start, *_ in candidates if detector.strong}
    candidates = [
        span for span in candidates if span[0].strong or span[1] not in strong_starts
    ]
    for detector, start, end, paragraph in sorted(candidates, key=lambda span: span[1]):
        is_linked = any(
            (other_detector.role == "secret") != (detector.role == "secret")
            and other_paragraph == paragraph
            and max(start - other_end, other_start - end) <= max_distance
            for other_detector, other_start, other_end, other_paragraph in candidates
        )
        if detector.strong or is_linked:
            yield detector.kind, detector.role, start, end, detector.strong, is_linked


def run_secret_scan(spark, rows, max_distance=200):
    results = find_secrets(documents(spark, rows), max_distance).collect()
    return sorted(
        ((row.doc_id, list(map(tuple, row.spans))) for row in results), key=repr
    )


def generate_documents(count):
    rng = random.Random(0)
    return [
        (10_000 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))))
        for i in range(count)
    ]


def test_weak_matches_require_a_nearby_complementary_match(spark):
    texts = [
        f"😀 {ACCESS_KEY} {OPAQUE_TOKEN}",
        f"{ACCESS_KEY}\n\n{OPAQUE_TOKEN}",
        f"{ACCESS_KEY}{' ' * 200}{OPAQUE_TOKEN}",
        f"{ACCESS_KEY}{' ' * 201}{OPAQUE_TOKEN}",
        "user=ann host=db",
        "user=ann pwd=x!y",
        f"token = '{HEX_TOKEN}'",
        "token=token: abcdefgh",
    ]
    results = run_secret_scan(spark, list(enumerate(texts)))
    assert [[(span[0], *span[2:4]) for span in spans] for _, spans in results] == [
        [("access", 2, 22), ("opaque", 23, 63)],
        [("access", 0, 20)],
        [("access", 0, 20), ("opaque", 220, 260)],
        [("access", 0, 20)],
        [],
        [("account", 5, 8), ("password", 13, 16)],
        [("assign", 9, 41), ("hex", 9, 41)],
        [],
    ]


def test_random_and_edge_case_rows_match_brute_force_without_python_udfs(
    spark, as_if_large
):
    rows = [
        *generate_documents(400),
        *(
            (doc_id, text and f"{text} {ACCESS_KEY}")
            for doc_id, text in edge_case_rows()
        ),
    ]
    rows += [(1, f"user=ann pwd=x!y {HEX_TOKEN}\n" * 300), (2, "f" * 300_000)]
    with recorded_plans(spark) as plans:
        assert run_secret_scan(spark, rows, 40) == sorted(
            ((doc_id, list(brute_force(text or "", 40))) for doc_id, text in rows),
            key=repr,
        )
    assert not re.search("Python|Pandas|InArrow", "".join(plans))


def test_empty_input(spark):
    assert run_secret_scan(spark, []) == []


def test_query_counts_and_hashes_strong_spans(spark, tmp_path):
    rows = [*sample_rows(), *generate_documents(400), (-1, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans = find_strong_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(queries.secret_scan(spark, str(tmp_path)).drop("spans"), expected)


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f"😀 token = '{HEX_TOKEN}'", "user=ann PASSWORD: abcdef", "password=abcde"]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        queries.secret_scan(spark, str(tmp_path)).select("doc_id", "n_assign", "spans"),
        [
            (0, 1, "assign:2:43,hex:11:43"),
            (1, 1, "account:5:8,assign:9:25"),
            (2, 0, ""),
        ],
    )
