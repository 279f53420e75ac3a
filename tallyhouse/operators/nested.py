"""Flatten nested structs into top-level columns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

PATH_SEPARATOR = "__"


def flatten_structs(df: DataFrame, separator: str = PATH_SEPARATOR) -> DataFrame:
    """Return one column per leaf field, depth first, named by its path. Null structs yield null values."""
    leaf_cols = [
        col(".".join(f"`{field_name}`" for field_name in path)).alias(
            separator.join(path)
        )
        for path in _leaf_paths(df.schema)
    ]
    return df.select(leaf_cols)


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _leaf_paths(field.dataType))
        else:
            yield (field.name,)
