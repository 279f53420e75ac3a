"""The write-audit-publish path shared by all merges into warehouse tables.

The merged table is staged and audited, then published atomically with the revenue ledger and the
dead letters, so an interrupted write changes nothing. The stored table's `merge_action` column
records how the last write affected each row.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.merge import upsert
from tallyhouse.plans.restatement import build_ledger_appends
from tallyhouse.quality.constraints import broken_constraints
from tallyhouse.schemas import ORDERS, TableSpec
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """The result of a write. `broken` maps each constraint the merged table violates to its violation count."""

    table: str
    broken: Mapping[str, int]
    published: bool


def merge_rows(
    warehouse: TableStore,
    spec: TableSpec,
    incoming_df: DataFrame,
    *,
    enforce: bool,
    replace: Mapping[str, DataFrame] | None = None,
    append: Mapping[str, DataFrame] | None = None,
) -> WriteResult:
    """Upsert typed rows with unique ids, publishing the `replace` and `append` tables in the same commit.

    Rows that violate a constraint are stored and reported. With `enforce`, they block the commit instead.
    """
    existing_df = warehouse.read(spec.name).select(*spec.columns)
    staged_table = warehouse.draft(
        spec.name, upsert(existing_df, incoming_df, spec.key).drop("replaced")
    )
    parent_tables = warehouse.read_all(
        [name for name in spec.references.values() if name in warehouse]
    )
    violations = broken_constraints(staged_table.rows, spec, parent_tables)
    for constraint, count in violations.items():
        log.warning("%d row(s) of %s break %s", count, spec.name, constraint)
    if enforce and violations:
        return WriteResult(spec.name, violations, published=False)
    ledger_appends = (
        build_ledger_appends(warehouse, staged_table.rows)
        if spec.name == ORDERS.name
        else {}
    )
    warehouse.publish(
        replace={spec.name: staged_table, **(replace or {})},
        append={**ledger_appends, **(append or {})},
    )
    return WriteResult(spec.name, violations, published=True)
