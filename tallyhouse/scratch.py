"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str | None, str] = {}
_run_folders_lock = threading.Lock()


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Its contents are deleted when the application exits."""
    return f"{_get_run_folder(spark)}/{unique_name(prefix)}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output `name`: under `output_dir` if given, otherwise in scratch space."""
    return f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. Parquet also enables downstream column pruning
    and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_run_folder(spark: SparkSession) -> str:
    """Return this run's folder under the cluster's checkpoint directory, creating it on first use."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    with _run_folders_lock:
        if checkpoint_dir not in _run_folders:
            parent = checkpoint_dir or f"file://{tempfile.gettempdir()}"
            folder = SharedPath(spark, parent) / unique_name("tallyhouse")
            folder.make_temporary_folder()
            _run_folders[checkpoint_dir] = str(folder)
        return _run_folders[checkpoint_dir]
