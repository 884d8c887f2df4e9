"""The data model: schemas and constraints for the flat feed and the four normalized tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# An order reference is "PO" followed by digits; a base invoice reference adds a prefix such as "INV_".
REF_WIDTH = 12
ORDER_PREFIX_WIDTH = 2
INVOICE_PREFIX_WIDTH = 4

# Amounts are stored in whole currency units.
AMOUNT_TYPE = "decimal(10,0)"
TOTAL_TYPE = "decimal(20,0)"

# The text columns of the feed, in file order.
FEED_COLUMNS = (
    "order_ref",
    "order_date",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "order_total_amount",
    "order_description",
    "order_status",
    "order_line_amount",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)
FEED_AMOUNT_COLUMNS = ("order_total_amount", "order_line_amount", "invoice_amount")
FEED_DATE_COLUMNS = ("order_date", "invoice_date")

FEED_TEXT_SCHEMA = ", ".join(f"{name} string" for name in FEED_COLUMNS)
FEED_SCHEMA = f"src_row bigint, {FEED_TEXT_SCHEMA}"
UPDATE_SCHEMA = (
    f"update_id bigint, changed_at timestamp, received_at timestamp, {FEED_TEXT_SCHEMA}"
)
EXTRACT_SCHEMA = "line_no bigint, file_name string, line_text string"

# For each row, the update with the highest version wins, regardless of arrival order or batch.
VERSION_COLUMNS = ("changed_at", "update_id")

# Declared column widths: characters for text, digits for amounts.
_COLUMN_WIDTHS = {
    "supplier_name": 50,
    "contact_name": 50,
    "address": 200,
    "contact_number": 50,
    "email": 50,
    "total_amount": 10,
    "ord_description": 200,
    "ord_status": 10,
    "line_description": 200,
    "line_status": 10,
    "line_amount": 10,
    "inv_status": 10,
    "inv_hold_reason": 100,
    "inv_amount": 10,
    "inv_description": 200,
}


def column_widths(ref_width: int = REF_WIDTH) -> dict[str, int]:
    """Return the maximum width of each stored column that has a limit."""
    return {
        **_COLUMN_WIDTHS,
        "order_ref": ref_width,
        "inv_reference": INVOICE_PREFIX_WIDTH + ref_width,
    }


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Columns and constraints of a stored table.

    Foreign key columns have the same names as the primary key columns they reference in ``parents``.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]
    amount: str | None = None
    parents: tuple[TableSpec, ...] = ()
    audit_prefix: str = ""

    @property
    def columns(self) -> tuple[str, ...]:
        """The business columns, in table order."""
        return tuple(self.types)

    @property
    def values(self) -> tuple[str, ...]:
        """The business columns, excluding the primary key."""
        return tuple(name for name in self.types if name not in self.key)

    @property
    def audit_columns(self) -> tuple[str, str]:
        """The names of the load timestamp and load user columns."""
        return f"{self.audit_prefix}created_date", f"{self.audit_prefix}created_by"

    def schema(self, amount_type: str = AMOUNT_TYPE) -> str:
        """Return the schema as a DDL string, including the audit columns."""
        loaded_at, loaded_by = self.audit_columns
        types = {**self.types, loaded_at: "timestamp", loaded_by: "string"}
        if self.amount:
            types[self.amount] = amount_type
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


SUPPLIERS = TableSpec(
    name="suppliers",
    types={
        "supplier_id": "bigint",
        "supplier_name": "string",
        "contact_name": "string",
        "address": "string",
        "contact_number": "string",
        "email": "string",
    },
    key=("supplier_id",),
    required=(
        "supplier_id",
        "supplier_name",
        "contact_name",
        "address",
        "contact_number",
    ),
)

ORDERS = TableSpec(
    name="orders",
    types={
        "order_ref": "string",
        "supplier_id": "bigint",
        "order_date": "date",
        "total_amount": AMOUNT_TYPE,
        "ord_description": "string",
        "ord_status": "string",
    },
    key=("order_ref",),
    required=("order_ref", "supplier_id"),
    amount="total_amount",
    parents=(SUPPLIERS,),
)

INVOICES = TableSpec(
    name="invoices",
    types={
        "inv_seq": "bigint",
        "inv_reference": "string",
        "inv_ref_pay": "bigint",
        "inv_date": "date",
        "inv_status": "string",
        "inv_hold_reason": "string",
        "inv_amount": AMOUNT_TYPE,
        "inv_description": "string",
    },
    key=("inv_seq", "inv_reference"),
    required=("inv_seq", "inv_reference"),
    amount="inv_amount",
    audit_prefix="inv_",
)

ORDER_LINES = TableSpec(
    name="order_lines",
    types={
        "ord_line_seq": "bigint",
        "order_ref": "string",
        "order_ref_line_id": "bigint",
        "line_description": "string",
        "line_status": "string",
        "line_amount": AMOUNT_TYPE,
        "inv_seq": "bigint",
        "inv_reference": "string",
    },
    key=("ord_line_seq", "order_ref", "order_ref_line_id"),
    required=("ord_line_seq", "order_ref", "order_ref_line_id"),
    amount="line_amount",
    parents=(ORDERS, INVOICES),
)

TABLE_SPECS = (SUPPLIERS, ORDERS, ORDER_LINES, INVOICES)


TableSource = DataFrame | Callable[[], DataFrame]


class Tables:
    """The four normalized tables.

    A table can be passed as a callable, which is evaluated lazily on first access.
    """

    def __init__(
        self,
        suppliers: TableSource,
        orders: TableSource,
        order_lines: TableSource,
        invoices: TableSource,
    ):
        self._sources = {
            "suppliers": suppliers,
            "orders": orders,
            "order_lines": order_lines,
            "invoices": invoices,
        }

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if callable(source := self._sources[spec.name]):
            self._sources[spec.name] = source()
        return self._sources[spec.name]

    @property
    def suppliers(self) -> DataFrame:
        """One row per distinct set of supplier details."""
        return self[SUPPLIERS]

    @property
    def orders(self) -> DataFrame:
        """One row per order header."""
        return self[ORDERS]

    @property
    def order_lines(self) -> DataFrame:
        """One row per order line."""
        return self[ORDER_LINES]

    @property
    def invoices(self) -> DataFrame:
        """One row per invoiced line."""
        return self[INVOICES]

    def with_specs(self) -> list[tuple[TableSpec, DataFrame]]:
        """Return a (spec, DataFrame) pair for each table."""
        return [(spec, self[spec]) for spec in TABLE_SPECS]

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {spec.name: self[spec] for spec in TABLE_SPECS}

    def replace(self, **tables: TableSource) -> Tables:
        """Return a copy with the given tables replaced."""
        return Tables(**self._sources | tables)


@dataclass(frozen=True)
class LoadStamp:
    """The audit timestamp and user shared by all rows in a load."""

    at: datetime
    by: str

    @classmethod
    def now(cls, spark: SparkSession) -> LoadStamp:
        """Create a stamp from the current UTC time and Spark user."""
        return cls(datetime.now(UTC), spark.sparkContext.sparkUser())

    def apply(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Set the audit columns of ``spec`` on every row."""
        loaded_at, loaded_by = spec.audit_columns
        return df.withColumns({loaded_at: F.lit(self.at), loaded_by: F.lit(self.by)})
