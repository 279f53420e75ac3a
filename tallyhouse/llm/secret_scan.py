"""Detect credentials, including those whose parts look harmless alone, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are always
reported. A weak match, such as a username, URL or short password, is reported only if a complementary
part is nearby in the same paragraph: a secret for an identifier or endpoint, and either for a secret.

Texts are scanned once, and only offsets are shuffled. Proximity is checked with a binned range join using
bins of width `reach`, so runtime stays linear in text length even for a dump full of keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.corpus import document_key, text_or_empty
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
STRONG, WEAK = True, False


@dataclass(frozen=True)
class Detector:
    """A regex rule that finds leftmost, non-overlapping matches of `context` followed by `value`.

    Neither pattern may contain a capturing group. Values shorter than `min_length` are dropped. The span
    covers the value, plus the context with `whole_match`; length and proximity checks always use the value.
    """

    kind: str
    role: str
    strong: bool
    context: str
    value: str
    min_length: int = 1
    whole_match: bool = False

    @property
    def pattern(self) -> str:
        return f"{self.context}({self.value})"


def assignment_pattern(names: str) -> str:
    """Build a case-insensitive context regex that matches an assignment to any of `names`."""
    return rf"""(?i:{names})["']?\x20*[:=]\x20*["']?"""


# Spans with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        STRONG,
        assignment_pattern("password|passwd|secret|token|api_?key"),
        r"[\w+/.=-]+",
        6,
    ),
    Detector("access", IDENTIFIER, STRONG, "", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, STRONG, "", "[0-9a-f]{24,}"),
    Detector(
        "password",
        SECRET,
        WEAK,
        assignment_pattern("pass(?:word|wd)?|pwd|secret|_key"),
        r"""[^\s"',;]+""",
        3,
    ),
    Detector(
        "opaque",
        SECRET,
        WEAK,
        r"(?<![\w+/])",
        r"(?=[A-Za-z+/]*+\d)(?!/)[A-Za-z0-9+/]{32,}={0,2}",
    ),
    Detector(
        "account",
        IDENTIFIER,
        WEAK,
        assignment_pattern("user(?:_?name)?|login|client_?id"),
        r"[\w.@+-]+",
        2,
    ),
    Detector("url", ENDPOINT, WEAK, "://", r"""[^\s"'<>/?#]+"""),
    Detector("url_password", SECRET, WEAK, r"://[^\s/:@]*+:", r"[^\s/@]++(?=@)"),
    Detector(
        "host",
        ENDPOINT,
        WEAK,
        assignment_pattern("host(?:name)?|server|endpoint"),
        r"[\w.-]++(?!://)(?::\d+)?",
    ),
)

PARAGRAPH_BREAK = Detector("break", "break", WEAK, "", r"\n[\x20\t\r]*\n")


def find_secrets(
    docs: DataFrame, reach: int = 200, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return `doc_id` and `spans` for each row, with spans sorted by start offset, then `detectors` order.

    A span has `kind`, `role`, `start` and `end` (code points, end exclusive), `strong`, and `linked`:
    whether a complementary part is within `reach` code points, with no blank line between. A weak
    match is suppressed by a strong match whose value starts at the same offset.

    Null and empty texts have no spans, and texts are never truncated. Rows with duplicate or null ids are
    scanned independently. Other columns are ignored, and empty input produces empty output.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    all_detectors = [*detectors, PARAGRAPH_BREAK]
    matches = array(*(_match_lengths(detector) for detector in all_detectors)).alias(
        "matches"
    )
    scanned = materialize(
        docs.select(document_key().alias("key"), matches), "secret_matches"
    )
    parts = materialize(_locate_matches(scanned, all_detectors), "secret_parts")

    findings = (
        _link_nearby_matches(parts, reach)
        .filter("strong OR linked")
        .withColumn("start", expr("start - lead_in"))
    )
    span = struct("kind", "role", "start", "end", "strong", "linked").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "detector", span))).span
    spans_by_doc = findings.groupBy("key").agg(sorted_spans.alias("spans"))
    joined = lookup_join(scanned.select("key"), spans_by_doc, "key", "left")
    return joined.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def _match_lengths(detector: Detector) -> Column:
    """Return each match's `advance` (end offset relative to the previous match's end), value `length` and
    `lead_in` (length of the context included in its span), or null if there are no matches.
    """
    text = text_or_empty()
    pattern = lit(detector.pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def compute_lengths(segment):
        advance = F.length(segment.gap) + F.length(segment.match)
        length = F.length(segment.value)
        context_length = (
            F.length(segment.match) - length if detector.whole_match else lit(0)
        )
        return struct(
            advance.alias("advance"),
            length.alias("length"),
            context_length.alias("lead_in"),
        )

    return when(text.rlike(detector.pattern), transform(segments, compute_lengths))


def _locate_matches(scanned: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match with its detector attributes, offsets and paragraph index."""

    def get_detector_attr(name):
        return get(
            lit([getattr(detector, name) for detector in detectors]), "detector"
        ).alias(name)

    has_matches = exists(F.slice("matches", 1, len(detectors) - 1), isnotnull)
    matched_docs = scanned.filter(has_matches).distinct()
    by_detector = matched_docs.select(
        "key", posexplode("matches").alias("detector", "all")
    )
    exploded = by_detector.select(
        "key", "detector", posexplode("all").alias("nth", "match")
    )
    end = F.sum("match.advance").over(
        Window.partitionBy("key", "detector").orderBy("nth")
    )
    spans = exploded.select(
        "key", "detector", "match.length", "match.lead_in", end.alias("end")
    )
    spans = spans.filter(col("length") >= get_detector_attr("min_length"))
    spans = spans.select("*", *map(get_detector_attr, ("kind", "role", "strong")))
    spans = spans.withColumn("start", col("end") - col("length"))

    is_break = col("kind") == PARAGRAPH_BREAK.kind
    doc_window = Window.partitionBy("key").orderBy("start")
    is_suppressed = col("strong") < F.max("strong").over(doc_window.rangeBetween(0, 0))
    annotated = spans.withColumns(
        {"paragraph": count_if(is_break).over(doc_window), "outranked": is_suppressed}
    )
    return annotated.filter(~is_break & ~col("outranked")).drop("length", "outranked")


def _link_nearby_matches(parts: DataFrame, reach: int) -> DataFrame:
    """Add `linked`: whether a complementary part is within `reach` code points in the same paragraph."""

    def explode_bins(margin):
        low = col("start") - margin
        high = col("end") + margin
        bins = explode(sequence(floor(low / reach), floor(high / reach))).alias("bin")
        return parts.select("*", (col("role") == SECRET).alias("is_secret"), bins)

    complements = explode_bins(0).select(
        "key",
        "paragraph",
        "bin",
        (~col("is_secret")).alias("is_secret"),
        col("start").alias("other_start"),
        col("end").alias("other_end"),
    )
    keys_match = [
        col(f"part.{name}") == col(f"other.{name}") for name in complements.columns[:4]
    ]
    in_range = [
        col("other_start") <= col("end") + reach,
        col("start") <= col("other_end") + reach,
    ]
    matched = (
        explode_bins(reach)
        .alias("part")
        .join(complements.alias("other"), keys_match + in_range, "left_semi")
    )
    join_keys = ["key", "detector", "start"]
    linked = matched.select(*join_keys, lit(True).alias("linked")).distinct()
    return parts.join(linked, join_keys, "left").fillna({"linked": False})
