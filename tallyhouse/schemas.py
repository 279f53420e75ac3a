"""Column, type and constraint definitions for all tables. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, SQL types and constraints.

    Where constraints are checked, the first column is the primary key. `references` maps each
    foreign key column to its parent table.
    """

    name: str
    columns: Mapping[str, str]
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.columns.items()
        )


def _index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


def _raw(spec: TableSpec, **extra_columns: str) -> TableSpec:
    """Build a table's raw spec: all source columns are strings, and `line_no` preserves file order."""
    string_columns = dict.fromkeys(spec.columns, "string")
    return TableSpec(
        f"{spec.name}_raw", {"line_no": "bigint", **string_columns, **extra_columns}
    )


CUSTOMERS = TableSpec(
    "customers",
    {"customer_id": "bigint", "name": "string", "email": "string", "address": "string"},
    unique=("email",),
    max_lengths={"name": 100, "email": 255, "address": 255},
)
PRODUCTS = TableSpec(
    "products",
    {"product_id": "bigint", "name": "string", "category": "string", "price": MONEY},
    max_lengths={"name": 255, "category": 100},
)
ORDERS = TableSpec(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "order_date": "date",
        "status": "string",
        "total_amount": MONEY,
    },
    max_lengths={"status": 50},
    references={"customer_id": "customers", "product_id": "products"},
)
PAYMENTS = TableSpec(
    "payments",
    {
        "payment_id": "bigint",
        "order_id": "bigint",
        "amount": "int",
        "payment_date": "date",
        "method": "string",
    },
    max_lengths={"method": 20},
    references={"order_id": "orders"},
)

# Both databases list tables in load order: parent tables before child tables.
WAREHOUSE = _index_by_name(CUSTOMERS, PRODUCTS, ORDERS)
ANALYSIS_DATABASE = _index_by_name(
    replace(CUSTOMERS, max_lengths={"name": 100, "email": 100, "address": 255}),
    replace(PRODUCTS, max_lengths={"name": 100, "category": 50}),
    TableSpec(
        "orders",
        {
            "order_id": "bigint",
            "customer_id": "bigint",
            "order_date": "date",
            "status": "string",
        },
        max_lengths={"status": 20},
        references={"customer_id": "customers"},
    ),
    PAYMENTS,
)

# Tables from external sources. They have no constraints; `__` separates the parts of a flattened JSON path.
IMPORTED = _index_by_name(
    TableSpec(
        "new_customers",
        {
            "id": "bigint",
            "address__geolocation__lat": "string",
            "address__geolocation__long": "string",
            "address__city": "string",
            "address__street": "string",
            "address__number": "bigint",
            "address__zipcode": "string",
            "email": "string",
            "username": "string",
            "password": "string",
            "name__firstname": "string",
            "name__lastname": "string",
            "phone": "string",
            "__v": "bigint",
        },
    ),
    TableSpec(
        "new_payments",
        {
            "payment_id": "bigint",
            "order_id": "bigint",
            "customer_id": "bigint",
            "amount": MONEY,
            "method": "string",
            "status": "string",
        },
    ),
    TableSpec(
        "new_products",
        {
            "product_id": "bigint",
            "title": "string",
            "price": MONEY,
            "category": "string",
        },
    ),
    TableSpec(
        "orders_new",
        {
            "line_no": "bigint",
            "file_name": "string",
            "carts__id": "bigint",
            "carts__products__id": "bigint",
            "carts__products__title": "string",
            "carts__products__price": "double",
            "carts__products__quantity": "bigint",
            "carts__products__total": "double",
            "carts__products__discountpercentage": "double",
            "carts__products__discountedtotal": "double",
            "carts__products__thumbnail": "string",
            "carts__total": "double",
            "carts__discountedtotal": "double",
            "carts__userid": "bigint",
            "carts__totalproducts": "bigint",
            "carts__totalquantity": "bigint",
            "page_total": "bigint",
            "page_skip": "bigint",
            "page_limit": "bigint",
        },
    ),
)

FEED_PAGES = TableSpec(
    "feed_pages",
    {
        "page_id": "bigint",
        "feed": "string",
        "url": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
)

# All tables that a data folder may contain, each stored as `<name>.parquet`.
DATA_FOLDER = _index_by_name(
    _raw(CUSTOMERS),
    _raw(PRODUCTS),
    _raw(ORDERS, received_at="timestamp"),
    *(
        replace(spec, name=f"shop_{spec.name}")
        for spec in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)
    ),
    *IMPORTED.values(),
    FEED_PAGES,
)
