"""Full load of raw CSV deliveries into typed warehouse tables and a dead-letter table.

Invalid rows are quarantined and accepted rows are loaded. A constraint violation in the accepted rows
means the validation rules missed a problem, so the load is blocked and the warehouse is left unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_distinct, lit

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.merge import union_by_name
from tallyhouse.plans.restatement import build_ledger_appends
from tallyhouse.quality.constraints import audit_constraints, find_offenders
from tallyhouse.quality.dead_letters import (
    DEAD_LETTERS,
    dead_letters,
    export_dead_letters,
    read_exported_dead_letters,
)
from tallyhouse.quality.validation import ValidationResult, validate_delivery
from tallyhouse.schemas import MONEY, WAREHOUSE
from tallyhouse.scratch import scratch_path
from tallyhouse.session import in_background, run_concurrently
from tallyhouse.sources.deliveries import read_delivery
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import literal_table

log = logging.getLogger(__name__)

# Row-level validation rejects every orphan, so accepted rows cannot violate a foreign key.
_SPECS_WITHOUT_FOREIGN_KEYS = {
    name: replace(spec, references={}) for name, spec in WAREHOUSE.items()
}


@dataclass(frozen=True)
class LoadResult:
    """The result of a full load. `broken` maps each violated (table, constraint) to its violation count."""

    warehouse: TableStore
    verdicts: Mapping[str, ValidationResult]
    broken: Mapping[tuple[str, str], int]

    @property
    def published(self) -> bool:
        return not self.broken

    def summary(self) -> DataFrame:
        """Count rows read, loaded and rejected, per table and in total, from the written output."""
        count_sources = [
            (validation.rows, "rows_read") for validation in self.verdicts.values()
        ]
        count_sources.append(
            (read_latest_dead_letter_export(self.warehouse), "rows_rejected")
        )
        if self.published:
            for name, df in read_warehouse(self.warehouse).items():
                count_sources.append(
                    (df.withColumn("source_table", lit(name)), "rows_loaded")
                )
        zero_counts_df = literal_table(
            self.warehouse.spark,
            [(name, 0, 0, 0) for name in WAREHOUSE],
            "source_table string, rows_read int, rows_loaded int, rows_rejected int",
        )
        indicator_dfs = (
            df.selectExpr("source_table", f"1 AS {metric}")
            for df, metric in count_sources
        )
        sum_exprs = (
            F.sum(metric).alias(metric) for metric in zero_counts_df.columns[1:]
        )
        totals_df = (
            union_by_name([zero_counts_df, *indicator_dfs])
            .rollup("source_table")
            .agg(*sum_exprs)
            .fillna("total")
        )
        return totals_df.sort(
            array_position(lit([*WAREHOUSE, "total"]), col("source_table"))
        )

    def offenders(self) -> DataFrame:
        """Return the accepted rows whose constraint violations block the load."""
        accepted_tables = {
            name: validation.accepted() for name, validation in self.verdicts.items()
        }
        return find_offenders(accepted_tables, _SPECS_WITHOUT_FOREIGN_KEYS)

    def gate_report(self) -> DataFrame:
        """Return each table's accepted row count, violation count, publish status and stored row count."""
        report_rows = []
        for name, validation in self.verdicts.items():
            violation_count = sum(
                count for (table, _), count in self.broken.items() if table == name
            )
            stored_count = (
                self.warehouse.read(name).count() if name in self.warehouse else 0
            )
            report_rows.append(
                (
                    name,
                    validation.accepted().count(),
                    violation_count,
                    self.published,
                    stored_count,
                )
            )
        return literal_table(
            self.warehouse.spark,
            report_rows,
            "table_name string, rows_accepted long, violations long, published boolean, row_count long",
        )


def load_warehouse(input_dir: str, warehouse: TableStore) -> LoadResult:
    """Overwrite the warehouse tables with the accepted rows of the CSV delivery in `input_dir`."""
    return load_raw_tables(read_delivery(warehouse.spark, input_dir), warehouse)


def load_raw_tables(
    raw_tables: Mapping[str, DataFrame], warehouse: TableStore
) -> LoadResult:
    """Validate the raw tables, export the dead letters, and publish if all constraint checks pass."""
    validations = validate_delivery(
        raw_tables, scratch_path(warehouse.spark, "verdicts")
    )
    dead_letters_df = dead_letters(validations.values())
    accepted_tables = {
        name: validation.accepted() for name, validation in validations.items()
    }
    with in_background(
        warehouse.spark,
        export_dead_letters,
        dead_letters_df,
        dead_letter_export_path(warehouse),
    ):
        audit_rows = audit_constraints(
            accepted_tables, _SPECS_WITHOUT_FOREIGN_KEYS
        ).collect()
    violations = {
        (table, constraint): count for table, constraint, count in audit_rows if count
    }
    for (table, constraint), count in violations.items():
        log.warning("Load blocked: %d row(s) of %s break %s", count, table, constraint)
    if not violations:
        tables = {
            name: validation.typed().drop("line_no")
            for name, validation in validations.items()
        }
        tables[DEAD_LETTERS.name] = dead_letters_df
        staged_tables = run_concurrently(
            warehouse.spark, lambda name: warehouse.draft(name, tables[name]), tables
        )
        warehouse.publish(
            replace=staged_tables,
            append=build_ledger_appends(warehouse, staged_tables["orders"].rows),
        )
    return LoadResult(warehouse, validations, violations)


def read_warehouse(warehouse: TableStore) -> dict[str, DataFrame]:
    """Read customers, products and orders from one consistent snapshot."""
    tables = warehouse.read_all(list(WAREHOUSE))
    return {name: df.select(*WAREHOUSE[name].columns) for name, df in tables.items()}


def dead_letter_export_path(warehouse: TableStore) -> str:
    """Return the path of the latest delivery's dead-letter CSV export, written even if the load is blocked."""
    return f"{warehouse.root}/dead_letters_csv"


def read_latest_dead_letter_export(warehouse: TableStore) -> DataFrame:
    return read_exported_dead_letters(
        warehouse.spark, dead_letter_export_path(warehouse)
    )


def compute_control_totals(warehouse: TableStore) -> DataFrame:
    """Compute each table's row count, distinct id count and monetary total, plus the dead-letter count."""
    metrics = []
    for name, df in read_warehouse(warehouse).items():
        spec = WAREHOUSE[name]
        money_columns = [
            column for column, sql_type in spec.columns.items() if sql_type == MONEY
        ]
        metrics.append(
            df.agg(
                lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                count_distinct(spec.key).alias("distinct_ids"),
                *(money_sum(column).alias("money_total") for column in money_columns),
            )
        )
    dead_letter_count_df = read_latest_dead_letter_export(warehouse).agg(
        lit(DEAD_LETTERS.name).alias("table_name"),
        F.count("source_table").alias("row_count"),
    )
    return union_by_name([*metrics, dead_letter_count_df])
