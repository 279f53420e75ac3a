"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.tables import literal_table
from tests.support import sample_data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """shard bucket key row digest keep_id kept class_id node matches match removed lines start
    n_tokens score draw count found host path rule spans ids offset""".split()


def documents(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal ones."""
    return (
        literal_table(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, varied enough that two texts share no phrase by chance."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éö"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return null and empty texts, null and duplicate ids, a duplicate row, mixed scripts and a very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (None, generate_text(903, 30)),
        (None, None),
        (904, generate_text(904, 30)),
        (904, generate_text(904, 30)),
        (905, generate_text(905, 30)),
        (905, generate_text(906, 30)),
        (-(2**62), "漢字 😀 ελληνικά \x00 é " * 9),
        (2**62, generate_text(907, 170_000)),
    ]


def sample_rows(
    name: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(
        f"{sample_data_dir('sf0.01')}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
