"""Queries that run the corpus operators on a data directory's `documents`, `benchmark` and `pages` tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.packing import count_tokens, plan_batches
from tallyhouse.llm.secret_scan import DETECTORS, find_secrets
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.token_files import write_tokens
from tallyhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tallyhouse.scratch import output_path
from tallyhouse.sources.tables import literal_table

END_TOKEN_ID = 2
N_FOLDS, HELD_OUT_FOLD = 4, 2
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum containment."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and the remaining text's digest."""
    return remove_repeated_substrings(read_corpus(spark, data_dir), 50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    groups = find_exact_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to every training sequence."""
    return plan_batches(count_tokens(read_corpus(spark, data_dir)))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all spans as kind:start:end.

    A strong finding spans its whole match, so an assignment's span starts at the variable name.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detectors = [
        replace(detector, whole_match=detector.strong) for detector in DETECTORS
    ]
    return find_secrets(read_corpus(spark, data_dir), detectors=detectors).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids, then read back its location, length and checksum."""
    path = output_path(spark, output_dir, "token_files")
    return write_tokens(read_corpus(spark, data_dir), path, END_TOKEN_ID).checksums()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained on all but the held-out fold."""
    docs = read_corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == HELD_OUT_FOLD
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page as allowed or blocked according to `URL_RULES`."""
    rules = literal_table(spark, URL_RULES, "verdict string, host string, path string")
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line or paragraph-sized runs of lines from each document."""
    return remove_repeated_lines(read_corpus(spark, data_dir), 3).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("bigint").alias("n_removed"),
        "text",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, marking the smallest id in each cluster as kept."""
    return find_near_duplicates(read_corpus(spark, data_dir))
