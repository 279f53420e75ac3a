"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder deletes its contents first, so a failed job loses the table, and a
merge cannot read the table it replaces. This store always writes rows to a new folder, then commits
a release by writing a small manifest that lists the current folders:

    <root>/releases/0000000007.json
    <root>/orders/5f0c2a9e41b7/part-00000....parquet

A failed job leaves only unreferenced folders. Nothing is ever deleted, so concurrent readers are safe
and cleanup is left to the storage's retention policy. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import SharedPath


@dataclass(frozen=True)
class StagedTable:
    """Data written to the store but not yet published, so that it can be validated first."""

    folder: str
    rows: DataFrame


class TableStore:
    """A set of versioned Parquet tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._releases = SharedPath(spark, f"{root}/releases")
        self._last_seen = max(
            (int(name.removesuffix(".json")) for name in self._releases.names()),
            default=0,
        )

    def __contains__(self, name: str) -> bool:
        return name in self._current()["tables"]

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later releases do not affect the returned DataFrame."""
        return self.read_all([name])[name]

    def read_all(self, names: list[str]) -> dict[str, DataFrame]:
        """Read several tables from the same release."""
        tables = self._current()["tables"]
        if missing := [name for name in names if name not in tables]:
            raise LookupError(f"{self.root} holds no table {', '.join(missing)}")
        dfs = {}
        for name in names:
            schema = StructType.fromJson(tables[name]["schema"])
            dfs[name] = self.spark.read.schema(schema).parquet(
                *self._paths(tables[name])
            )
        return dfs

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet folders, for tools that read them directly."""
        return self._paths(self._current()["tables"][name])

    def last_batch(self) -> int:
        """Return the last published `batch_id`, or -1 if there is none."""
        return self._current()["batch_id"]

    def publish(
        self,
        *,
        replace: Mapping[str, DataFrame | StagedTable] | None = None,
        append: Mapping[str, DataFrame | StagedTable] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Write the given tables in order, then commit all changes atomically.

        Streaming jobs pass `batch_id` to detect already committed batches after a restart.
        """
        release = self._current()
        tables = release["tables"]
        for name, data in (replace or {}).items():
            staged = data if isinstance(data, StagedTable) else self.draft(name, data)
            tables[name] = {
                "schema": staged.rows.schema.jsonValue(),
                "folders": [staged.folder],
            }
        for name, source in (append or {}).items():
            data = source.rows if isinstance(source, StagedTable) else source
            metadata = tables.setdefault(
                name, {"schema": data.schema.jsonValue(), "folders": []}
            )
            stored_schema = StructType.fromJson(metadata["schema"]).simpleString()
            if data.schema.simpleString() != stored_schema:
                raise ValueError(
                    f"Cannot append {data.schema.simpleString()} to {name}: {stored_schema}"
                )
            metadata["folders"].append(
                source.folder
                if isinstance(source, StagedTable)
                else self.stage(name, data)
            )
        if batch_id is not None:
            release["batch_id"] = batch_id
        release["number"] += 1
        self._release_file(release["number"]).create(json.dumps(release).encode())

    def draft(self, name: str, df: DataFrame) -> StagedTable:
        """Stage `df` without publishing it, and return it as a `StagedTable`."""
        folder = self.stage(name, df)
        return StagedTable(
            folder, self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")
        )

    def stage(self, name: str, df: DataFrame) -> str:
        """Write `df` to a new, unpublished folder and return its path relative to `root`."""
        folder = f"{name}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def _current(self) -> dict:
        """Load the latest release. Scanning from the last one seen keeps this fast in long-running streams."""
        version = self._last_seen
        while self._release_file(version + 1).exists():
            version += 1
        self._last_seen = version
        if version == 0:
            return {"number": 0, "batch_id": -1, "tables": {}}
        return json.loads(self._release_file(version).read_bytes())

    def _release_file(self, version: int) -> SharedPath:
        return self._releases / f"{version:010d}.json"

    def _paths(self, metadata: dict) -> list[str]:
        return [f"{self.root}/{folder}" for folder in metadata["folders"]]
