"""What the jobs must leave behind, stated in plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from tallyhouse.analytics import duckdb_sql as analytics
from tallyhouse.functions.duckdb_sql import parse_date, integer, money
from tallyhouse.plans.analysis_run import ANALYSES
from tallyhouse.quality.duckdb_sql import VERDICTS, is_orphan
from tallyhouse.schemas import WAREHOUSE


def _report_section_sql(
    number: int, title: str, query: str, header: str, order: str
) -> str:
    texts = [f"coalesce({column}::VARCHAR, '')" for column in header.split(",")]
    fields = ", ".join(
        rf"""if(regexp_matches({text}, '[",\r\n]'), '"' || replace({text}, '"', '""') || '"', {text})"""
        for text in texts
    )
    return f"""
    SELECT {number} AS section_no, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT ['=== {title} ===', '{header}']
            || coalesce(list(concat_ws(',', {fields}) ORDER BY {order}), [])
            || {"['']" if number < 4 else "[]"} AS lines
        FROM ({query}))"""


def _null_counts_sql(source: str) -> str:
    """Counts a relation's rows and null values, whatever its columns."""
    return f"""
        SELECT count(*) AS row_count, coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT AS null_cells
        FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM {source})"""


def _incoming_rows_sql(table: str) -> str:
    key = WAREHOUSE[table].key
    return f"""(
        SELECT * FROM {table}_typed WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_no) = 1)"""


def _upsert_sql(table: str, incoming: str, target: str = "shop") -> str:
    key = WAREHOUSE[table].key
    same = " AND ".join(
        f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in WAREHOUSE[table].columns
    )
    return f"""
        SELECT n.* EXCLUDE (line_no),
            CASE WHEN o.{key} IS NULL THEN 'inserted' WHEN {same} THEN 'unchanged' ELSE 'updated' END
                AS merge_action
        FROM {incoming} n LEFT JOIN {target}_{table} o ON n.{key} = o.{key}
        UNION ALL
        SELECT *, 'kept' FROM {target}_{table} WHERE {key} NOT IN (SELECT {key} FROM {incoming})"""


def _differences(table: str) -> str:
    key, *others = WAREHOUSE[table].columns
    changed = ", ".join(
        f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in others
    )
    return f"""
        SELECT '{table}' AS table_name, coalesce(n.{key}, o.{key}) AS row_id,
            CASE WHEN o.{key} IS NULL THEN 'added' WHEN n.{key} IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
            CASE WHEN change_type = 'changed' THEN concat_ws(',', {changed}) END AS changed_columns
        FROM {_incoming_rows_sql(table)} n FULL JOIN shop_{table} o ON n.{key} = o.{key}
        WHERE changed_columns IS DISTINCT FROM ''"""


SALES_REPORT_EXPORT = " UNION ALL ".join(
    [
        _report_section_sql(
            1,
            "Revenue by Product Category",
            analytics.REVENUE_BY_CATEGORY,
            "category,total_revenue",
            "total_revenue DESC NULLS FIRST, category NULLS LAST",
        ),
        _report_section_sql(
            2,
            "Top 5 Customers by Spend",
            analytics.TOP_CUSTOMERS,
            "customer_id,name,total_spent",
            "total_spent DESC NULLS FIRST, customer_id",
        ),
        _report_section_sql(
            3,
            "Orders Count by Status",
            analytics.ORDER_STATUS_COUNTS,
            "status,order_count",
            "order_count DESC, status NULLS LAST",
        ),
        _report_section_sql(
            4,
            "Month-over-Month Revenue Change",
            analytics.MONTHLY_REVENUE_CHANGE,
            "month,monthly_revenue,prev_month_revenue,revenue_change_pct",
            "month NULLS LAST",
        ),
    ]
)

ANALYSIS_SCRIPT_RUN = " UNION ALL ".join(
    f"""SELECT '{name}' AS result_name, *
    FROM ({_null_counts_sql(f"({getattr(analytics, name.upper())})")})"""
    for name in (analysis.__name__ for group in ANALYSES.values() for analysis in group)
)

SHOP_DATABASE_SETUP = """
    SELECT 'customers' AS table_name, 'customer_id,name,email,address' AS column_names,
        count(*) AS row_count, 0::BIGINT AS orphan_rows
    FROM shop_customers
    UNION ALL SELECT 'products', 'product_id,name,category,price', count(*), 0 FROM shop_products
    UNION ALL SELECT 'orders', 'order_id,customer_id,order_date,status', count(*),
        count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers))
    FROM shop_orders
    UNION ALL SELECT 'payments', 'payment_id,order_id,amount,payment_date,method', count(*),
        count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders))
    FROM shop_payments"""

DATABASE_LOAD = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, *,
        (SELECT coalesce(sum(length(concat({texts}))), 0)::BIGINT FROM shop_{table}) AS text_length,
        (SELECT sum({money})::DECIMAL(20,2) FROM shop_{table}) AS money_total
    FROM ({_null_counts_sql(f"shop_{table}")})"""
    for table, texts, money in [
        ("customers", "name, email, address", "NULL::INT"),
        ("products", "name, category", "price"),
        ("orders", "status", "total_amount"),
    ]
)

ORDERS_UPSERT = VERDICTS + _upsert_sql("orders", _incoming_rows_sql("orders"))

CUSTOMERS_UPSERT = f"""{VERDICTS},
    incoming AS {_incoming_rows_sql("customers")},
    allowed AS (
        SELECT * FROM incoming i
        WHERE NOT EXISTS (
                FROM shop_customers s WHERE s.email = i.email AND s.customer_id <> i.customer_id)
            AND NOT EXISTS (FROM incoming e WHERE e.email = i.email AND e.line_no < i.line_no))
    {_upsert_sql("customers", "allowed")}"""

WAREHOUSE_REFRESH_DIFF = VERDICTS + " UNION ALL ".join(map(_differences, WAREHOUSE))

MONTHLY_REVENUE_RESTATEMENT = f"""{VERDICTS},
    both_sides AS (
        SELECT * FROM shop_orders
        UNION ALL BY NAME SELECT * FROM ({_upsert_sql("orders", _incoming_rows_sql("orders"))}))
    SELECT strftime(order_date, '%Y-%m') AS month,
        count(*) - count(merge_action) AS old_orders,
        coalesce(sum(total_amount) FILTER (merge_action IS NULL), 0)::DECIMAL(20,2) AS old_revenue,
        count(merge_action) AS new_orders,
        coalesce(sum(total_amount) FILTER (merge_action IS NOT NULL), 0)::DECIMAL(20,2)
            AS new_revenue,
        old_orders <> new_orders OR old_revenue <> new_revenue AS restated
    FROM both_sides WHERE status = 'completed' GROUP BY month"""

DEAD_LETTER_REPLAY = f"""{VERDICTS},
    known_customers AS (
        SELECT customer_id FROM customers_accepted
        UNION SELECT customer_id::VARCHAR FROM shop_customers),
    known_products AS (
        SELECT product_id FROM products_accepted
        UNION SELECT product_id::VARCHAR FROM shop_products)
    SELECT line_no, order_id, rejection_reason AS old_reason,
        CASE WHEN {is_orphan("customer_id", "known_customers")} THEN 'Orphan customer_id'
            WHEN {is_orphan("product_id", "known_products")} THEN 'Orphan product_id'
        END AS new_reason
    FROM orders_judged WHERE rejection_reason LIKE 'Orphan %'"""


def _write_summary_sql(write: str, table: str, orders: str) -> str:
    spec = WAREHOUSE[table]
    violations = [
        *(
            f"count({column}) - count(DISTINCT {column})"
            for column in (spec.key, *spec.unique)
        ),
        *(
            f"count(*) FILTER (length({column}) > {limit})"
            for column, limit in spec.max_lengths.items()
        ),
        *(
            f"count({key}) FILTER ({key} NOT IN (SELECT {key} FROM after_{parent}))"
            for key, parent in spec.references.items()
        ),
    ]
    return f"""
        SELECT '{write}' AS write_name, count(*) FILTER (merge_action = 'inserted') AS rows_inserted,
            count(*) FILTER (merge_action = 'updated') AS rows_updated, count(*) AS row_count,
            {" + ".join(violations)} AS violations,
            (SELECT coalesce(sum(total_amount), 0)::DECIMAL(20,2) FROM {orders} WHERE status = 'completed')
                AS completed_revenue
        FROM after_{write}"""


_RECOVERED = f"""(
    SELECT * FROM (
        SELECT line_no, {integer("order_id")} AS order_id, {integer("customer_id")} AS customer_id,
            {integer("product_id")} AS product_id, {integer("quantity", "INT")} AS quantity,
            {parse_date("order_date")} AS order_date, status, {money("total_amount")} AS total_amount
        FROM orders_text
        WHERE line_no IN (SELECT line_no FROM ({DEAD_LETTER_REPLAY}) WHERE new_reason IS NULL))
    WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1)"""

WAREHOUSE_INCREMENTAL_LOAD = f"""{VERDICTS},
    after_customers AS MATERIALIZED ({CUSTOMERS_UPSERT}),
    after_products AS MATERIALIZED ({_upsert_sql("products", _incoming_rows_sql("products"))}),
    after_orders AS MATERIALIZED ({_upsert_sql("orders", _incoming_rows_sql("orders"))}),
    stored_orders AS (SELECT * EXCLUDE (merge_action) FROM after_orders),
    recovered AS MATERIALIZED {_RECOVERED},
    after_replay AS MATERIALIZED ({_upsert_sql("orders", "recovered", "stored")})
    {_write_summary_sql("customers", "customers", "shop_orders")}
    UNION ALL {_write_summary_sql("products", "products", "shop_orders")}
    UNION ALL {_write_summary_sql("orders", "orders", "after_orders")}
    UNION ALL {_write_summary_sql("replay", "orders", "after_replay")}"""
