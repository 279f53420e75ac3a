"""Builders for small raw deliveries, with each row given as overrides of a valid template row."""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import literal_table

# All names and addresses are synthetic. `{n}` is the row's line number.
VALID_ROW_TEMPLATES = {
    "customers": {
        "customer_id": "{n}",
        "name": "Ana",
        "email": "{n}@shop.example",
        "address": "Here",
    },
    "products": {"product_id": "{n}", "name": "Mug", "category": "Home", "price": "5"},
    "orders": {
        "order_id": "{n}",
        "customer_id": "1",
        "product_id": "1",
        "quantity": "1.0",
        "order_date": "2026-01-15",
        "status": "completed",
        "total_amount": "10",
    },
}


def make_raw_delivery(
    spark: SparkSession, **overrides: list[dict]
) -> dict[str, DataFrame]:
    """Build the three raw tables. A table omitted from `overrides` gets a single valid row."""
    return {
        table: literal_table(
            spark,
            [
                (n, *record)
                for n, record in enumerate(_build_records(table, overrides), start=1)
            ],
            ", ".join(["line_no long", *(f"{column} string" for column in template)]),
        )
        for table, template in VALID_ROW_TEMPLATES.items()
    }


def write_csv_delivery(folder: Path, **overrides: list[dict]) -> str:
    """Write the three raw tables as CSV files in `folder`. See `make_raw_delivery` for `overrides`."""
    folder.mkdir()
    for table, template in VALID_ROW_TEMPLATES.items():
        with open(
            folder / f"{table}_raw.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                [list(template), *_build_records(table, overrides)]
            )
    return str(folder)


def _build_records(table: str, overrides: dict[str, list[dict]]) -> list[list]:
    return [
        [
            override.get(column, default.format(n=n))
            for column, default in VALID_ROW_TEMPLATES[table].items()
        ]
        for n, override in enumerate(overrides.get(table, [{}]), start=1)
    ]
