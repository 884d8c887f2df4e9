"""A 14-row sample feed with five-character order references, small enough to verify every result by hand.

All companies, people, phone numbers and typos are synthetic test data.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import FEED_SCHEMA, LoadStamp
from tests.support import create_df

REF_WIDTH = 5
STAMP = LoadStamp(datetime(2020, 12, 18, 9, 30, tzinfo=UTC), "CLERK")

_SUPPLIER_COLUMNS = (
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
)
_ALPHA = (
    "ALPHA-TECH co.ltd",
    "Ann Lee",
    "1 Port Rd",
    "s78.4 i266, 2o2 6OOO",
    "a@example.com",
)
_ALPHA_RETYPED = (
    "ALPHA-TECH co.ltd",
    "Ann Lee",
    "1 Port Rd",
    "5784 1266,202.6000",
    "a@example.com",
)
_BETA = ("BETA STORES", "Bo Ray", "2 Hill St", "4I2 33S0", None)
_ONEIL = ("O'NEIL & SONS", "Cy Dee", "3 Bay Ave", "12345", "c@example.com")
_ZETA = ("ZETA", "Di Fox", "4 Mill Ln", "6001234", "d@example.com")


def _make_header(supplier: tuple, *values: str | None) -> dict:
    columns = ("order_ref", "order_date", "order_total_amount", "order_status")
    return dict(zip(_SUPPLIER_COLUMNS + columns, supplier + values, strict=True))


def _make_line(supplier: tuple, *values: str | None) -> dict:
    invoice_columns = (
        "invoice_reference",
        "invoice_date",
        "invoice_status",
        "invoice_amount",
    )
    columns = ("order_ref", "order_line_amount", *invoice_columns)
    return dict(zip(_SUPPLIER_COLUMNS + columns, supplier + values, strict=False))


ROWS = [
    _make_header(_ALPHA, "PO001", "03-JAN-2017", "10,000", "Closed"),
    _make_line(
        _ALPHA, "PO001-1", "S,OOO", "INV_PO001.1", "10-JAN-2017", "Paid", "5,000"
    ),
    _make_line(
        _ALPHA_RETYPED,
        "PO001-2",
        "3,000",
        "INV_PO001.02",
        "15-02-2017",
        "PAID",
        "3,ooo",
    ),
    _make_line(
        _ALPHA, "PO001-10", "2,000", "INV_PO001.1", "31-02-2017", "paid", "2,000"
    ),
    _make_header(_BETA, "PO002", "01-01-2017", "2S,000", "Open"),
    _make_line(
        _BETA, "PO002-1", "I5,000", "INV_PO002", "20-MAR-2017", "Pending", "15,000"
    ),
    _make_line(
        _BETA, "PO002-1", "10,000", "INV_PO002.1", "21-MAR-2017", "Paid", "9,999.50"
    ),
    _make_header(_ONEIL, "PO003", "31-AUG-2017", "25,000", "Open"),
    _make_line(
        _ONEIL, "PO003-1", "20,000", "INV_PO003.1", "05-SEP-2017", "Pending", "20,000"
    ),
    _make_line(_ONEIL, "PO003-2", "5,000"),
    _make_header(_ZETA, "PO004", "01-SEP-2017", "700", "Open"),
    _make_header(_ALPHA, "PO005", "15-06-2017", None, "Open"),
    _make_line(_ALPHA, "PO005-1", "400", "INV_PO004.1", "20-JUN-2017", None, "400"),
    _make_line(_BETA, "PO000-1", "50", "INV_PO002.9", "20-JUN-2017", "Paid", "50"),
]


def feed(spark: SparkSession, overrides: dict[int, dict] | None = None) -> DataFrame:
    """Build the sample feed DataFrame, applying column ``overrides`` keyed by ``src_row``."""
    rows = [
        {"src_row": row_number} | row | (overrides or {}).get(row_number, {})
        for row_number, row in enumerate(ROWS, start=1)
    ]
    return create_df(spark, FEED_SCHEMA, rows)
