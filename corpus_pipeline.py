"""From raw documents to a plan of training batches, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last
are row filters: they preserve every input column, including extra ones, and return empty output for
empty input. Null text is treated as an empty string, and text is never truncated.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.language import filter_by_language_score, train_language_model
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.packing import count_tokens, plan_batches
from tallyhouse.llm.queries import read_corpus
from tallyhouse.scratch import materialize
from tallyhouse.session import build_session

# With full documents, Spark's default of 10,000 rows per Arrow batch creates off-heap and Python worker
# buffers large enough to cause memory pressure on a small executor.
ARROW_BATCH_BYTES = "4m"


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or for which no labelled language outscores the rest.

    The model is trained on rows with a `lang` label and scores labelled and unlabelled rows alike.
    """
    _limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id even if that row is repeated."""
    _limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, plus all rows with a null id."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row whose own text contains an item from the data directory's `benchmark` table."""
    _limit_arrow_batch_size(spark)
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens, plus an end-of-document token, to positions in training batches."""
    _limit_arrow_batch_size(spark)
    return plan_batches(count_tokens(docs))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size. The setting is not restored because stage results are evaluated lazily."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the plan of batches")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
