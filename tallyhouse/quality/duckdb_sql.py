"""The data-quality queries stated in plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from collections.abc import Mapping

from tallyhouse.functions.duckdb_sql import (
    WHITESPACE_CLASS,
    parse_date,
    integer,
    is_number,
    money,
    null_if_missing,
    number,
    strip,
)
from tallyhouse.schemas import ANALYSIS_DATABASE, WAREHOUSE, TableSpec

INVALID_STATUS = f"coalesce(lower({strip('status')}), '') NOT IN ('completed', 'pending', 'cancelled', 'shipped')"


def _select_fields_sql(table: str, source: str) -> str:
    fields = ", ".join(f"{null_if_missing(c)} AS {c}" for c in WAREHOUSE[table].columns)
    return f"SELECT line_no, {fields} FROM {source}"


def _is_duplicate(column: str) -> str:
    same_id = f"coalesce(({number(column)})::VARCHAR, '?' || {column})"
    return f"row_number() OVER (PARTITION BY {same_id} ORDER BY line_no) > 1"


def is_orphan(column: str, parents: str) -> str:
    ids = f"SELECT trunc({number(column)})::DECIMAL(38,18) FROM {parents}"
    return f"NOT coalesce({number(column)} IN ({ids}), false)"


def build_validation_ctes(customers: str = "customers_raw") -> str:
    """Defines, per table, `<table>_text`, `<table>_judged`, `<table>_accepted` and `<table>_typed`."""
    return rf"""
    WITH customers_text AS ({_select_fields_sql("customers", customers)}),
    products_text AS ({_select_fields_sql("products", "products_raw")}),
    orders_text AS ({_select_fields_sql("orders", "orders_raw")}),
    customers_judged AS (
        SELECT 'customers' AS source_table, CASE
            WHEN customer_id IS NULL THEN 'Null customer_id'
            WHEN {_is_duplicate("customer_id")} THEN 'Duplicate customer_id'
            WHEN coalesce({strip("email")}, '') = '' THEN 'Null or empty email'
            WHEN NOT regexp_full_match(email, '[^@{WHITESPACE_CLASS}]+@[^@{WHITESPACE_CLASS}]+\.[^@{WHITESPACE_CLASS}]+\n?')
                THEN 'Malformed email'
        END AS rejection_reason, * FROM customers_text),
    products_judged AS (
        SELECT 'products' AS source_table, CASE
            WHEN product_id IS NULL THEN 'Null product_id'
            WHEN {_is_duplicate("product_id")} THEN 'Duplicate product_id'
            WHEN coalesce({strip("category")}, '') = '' THEN 'Null category'
            WHEN {number("price")} < 0 THEN 'Negative price'
        END AS rejection_reason, * FROM products_text),
    customers_accepted AS (SELECT * FROM customers_judged WHERE rejection_reason IS NULL),
    products_accepted AS (SELECT * FROM products_judged WHERE rejection_reason IS NULL),
    orders_judged AS (
        SELECT 'orders' AS source_table, CASE
            WHEN order_id IS NULL THEN 'Null order_id'
            WHEN {_is_duplicate("order_id")} THEN 'Duplicate order_id'
            WHEN quantity IS NULL THEN 'Null quantity'
            WHEN {INVALID_STATUS} THEN 'Invalid status'
            WHEN {number("total_amount")} < 0 THEN 'Negative total_amount'
            WHEN {is_orphan("customer_id", "customers_accepted")} THEN 'Orphan customer_id'
            WHEN {is_orphan("product_id", "products_accepted")} THEN 'Orphan product_id'
        END AS rejection_reason, * FROM orders_text),
    orders_accepted AS (SELECT * FROM orders_judged WHERE rejection_reason IS NULL),
    all_judged AS (
        SELECT * FROM customers_judged
        UNION ALL BY NAME SELECT * FROM products_judged
        UNION ALL BY NAME SELECT * FROM orders_judged),
    customers_typed AS (
        SELECT line_no, {integer("customer_id")} AS customer_id, name, email, address
        FROM customers_accepted),
    products_typed AS (
        SELECT line_no, {integer("product_id")} AS product_id, name, category,
            {money("price")} AS price
        FROM products_accepted),
    orders_typed AS (
        SELECT line_no, {integer("order_id")} AS order_id, {integer("customer_id")} AS customer_id,
            {integer("product_id")} AS product_id, {integer("quantity", "INT")} AS quantity,
            {parse_date("order_date")} AS order_date, status, {money("total_amount")} AS total_amount
        FROM orders_accepted)
    """


def _violation_conditions(spec: TableSpec, stage: str) -> dict[str, str]:
    """Per constraint, the condition under which a row breaks it."""
    identities = {
        spec.key: f"trunc({number(spec.key)})",
        **{column: column for column in spec.unique},
    }
    tests = {f"not_null:{spec.key}": f"{spec.key} IS NULL"}
    for column, value in identities.items():
        later = f"row_number() OVER (PARTITION BY {value} ORDER BY line_no) > 1"
        tests[f"unique:{column}"] = f"{value} IS NOT NULL AND {later}"
    for column, sql_type in spec.columns.items():
        if sql_type in ("int", "bigint"):
            tests[f"integer:{column}"] = (
                f"{column} IS NOT NULL AND {integer(column, sql_type)} IS NULL"
            )
        elif sql_type == "date":
            tests[f"date:{column}"] = (
                f"{column} IS NOT NULL AND {parse_date(column)} IS NULL"
            )
        elif sql_type != "string":
            tests[f"decimal:{column}"] = f"abs(round({number(column)}, 2)) >= 100000000"
    for column, limit in spec.max_lengths.items():
        tests[f"length:{column}"] = f"length({column}) > {limit}"
    for column, parent in spec.references.items():
        cut = f"trunc({number(column)})"
        ids = f"SELECT {cut} AS id FROM {parent}_{stage} WHERE id IS NOT NULL"
        tests[f"reference:{column}"] = f"{cut} IS NOT NULL AND {cut} NOT IN ({ids})"
    return tests


def _violation_queries(stage: str, specs: Mapping[str, TableSpec]) -> dict[str, str]:
    """For the labels of each constraint, its offending rows in the `<table>_<stage>` tables."""
    return {
        f"'{table}' AS table_name, '{name}' AS constraint_name": f"""(
            SELECT line_no, {name.partition(":")[2]} AS value, {test} AS broken FROM {table}_{stage})
            WHERE broken"""
        for table, spec in specs.items()
        for name, test in _violation_conditions(spec, stage).items()
    }


def violation_counts_sql(stage: str, specs: Mapping[str, TableSpec] = WAREHOUSE) -> str:
    """The violations of each constraint in the `<table>_<stage>` tables."""
    return " UNION ALL ".join(
        f"SELECT {labels}, count(*) AS violations FROM {rows}"
        for labels, rows in _violation_queries(stage, specs).items()
    )


VERDICTS = build_validation_ctes()

VALIDATE_CUSTOMERS = f"""{VERDICTS}
    SELECT line_no, customer_id, email, rejection_reason FROM customers_judged"""

VALIDATE_PRODUCTS = f"""{VERDICTS}
    SELECT line_no, product_id, category, price, rejection_reason FROM products_judged"""

VALIDATE_ORDERS = (
    f"{VERDICTS} SELECT line_no, order_id, rejection_reason FROM orders_judged"
)

CONFORM_ORDERS = f"{VERDICTS} SELECT * FROM orders_typed"

DEAD_LETTER_EXPORT = f"""{VERDICTS}
    SELECT * EXCLUDE (line_no) FROM all_judged WHERE rejection_reason IS NOT NULL"""

CONSTRAINT_AUDIT = f"{VERDICTS} {violation_counts_sql('text')}"

CONSTRAINT_OFFENDERS = VERDICTS + " UNION ALL ".join(
    f"SELECT table_name, line_no, constraint_name, value FROM (SELECT {labels}, * FROM {rows})"
    for labels, rows in _violation_queries("text", WAREHOUSE).items()
)

_SHOP_AS_TEXT = ", ".join(
    f"{table}_text AS (SELECT row_number() OVER () AS line_no, COLUMNS(*)::VARCHAR FROM shop_{table})"
    for table in ANALYSIS_DATABASE
)

SHOP_CONSTRAINT_AUDIT = (
    f"WITH {_SHOP_AS_TEXT} {violation_counts_sql('text', ANALYSIS_DATABASE)}"
)

REJECTION_REASON_COUNTS = f"""{VERDICTS},
    rules AS (
        SELECT source_table, unnest(reasons) AS rejection_reason,
            generate_subscripts(reasons, 1)::INT AS rule_no
        FROM (VALUES
            ('customers', ['Null customer_id', 'Duplicate customer_id', 'Null or empty email',
                'Malformed email']),
            ('products', ['Null product_id', 'Duplicate product_id', 'Null category',
                'Negative price']),
            ('orders', ['Null order_id', 'Duplicate order_id', 'Null quantity', 'Invalid status',
                'Negative total_amount', 'Orphan customer_id', 'Orphan product_id'])
        ) listed(source_table, reasons)),
    stops AS (
        SELECT source_table, coalesce(rule_no, 99) AS stop
        FROM all_judged LEFT JOIN rules USING (source_table, rejection_reason))
    SELECT source_table, rule_no, rejection_reason,
        count(*) FILTER (stop >= rule_no) AS rows_checked,
        count(*) FILTER (stop = rule_no) AS rows_rejected,
        rows_rejected / nullif(rows_checked, 0) AS reject_rate
    FROM rules LEFT JOIN stops USING (source_table)
    GROUP BY source_table, rule_no, rejection_reason"""

ORPHAN_ORDER_CAUSES = VERDICTS + " UNION ALL ".join(f"""
    SELECT '{parent}' AS parent_table, cause, count(*) AS order_rows,
        count(DISTINCT coalesce(({number(column)})::VARCHAR, {column})) AS distinct_keys
    FROM (
        SELECT {column}, CASE
            WHEN {column} IS NULL THEN 'missing'
            WHEN NOT {is_number(column)} THEN 'unreadable'
            WHEN NOT {is_orphan(column, f"{parent}_accepted")} THEN 'matched'
            WHEN NOT {is_orphan(column, f"{parent}_judged")} THEN 'parent rejected'
            ELSE 'unknown' END AS cause
        FROM orders_text)
    GROUP BY cause""" for column, parent in WAREHOUSE["orders"].references.items())

RAW_COLUMN_PROFILE = VERDICTS + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS missing_count,
        count(*) FILTER ({strip(column)} = '') AS blank_count,
        count(*) FILTER ({is_number(column)}) AS number_count,
        count(DISTINCT {column}) AS distinct_count, max(length({column}))::INT AS max_length
    FROM {table}_text""" for table, spec in WAREHOUSE.items() for column in spec.columns
)
