"""Joins between orders, lines and invoices. Any of them can be skewed by a single order or invoice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.references import extract_invoice_order_ref
from orderloom.functions.text import has_status
from orderloom.model import INVOICES, REF_WIDTH
from orderloom.operators import HotKeys, hot_keys, lookup


def is_pending(status_col: str = "inv_status") -> Column:
    """Return whether an invoice is pending. The result is never null."""
    return has_status(status_col, "PENDING")


def with_referenced_order(invoices: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Add ``order_ref``, the order reference extracted from ``inv_reference``."""
    return invoices.withColumn(
        "order_ref", extract_invoice_order_ref("inv_reference", ref_width)
    )


def find_line_hot_keys(lines: DataFrame) -> list[HotKeys]:
    """Find the hot order keys and hot invoice keys in stored lines, for jobs that join on both."""
    return hot_keys(lines, "order_ref", INVOICES.key)


def join_orders(
    df: DataFrame,
    orders: DataFrame,
    *columns: str,
    how: str = "inner",
    hot: HotKeys | None = None
) -> DataFrame:
    """Join to ``orders`` on ``order_ref``, adding the given order ``columns``."""
    return lookup(df, orders.select("order_ref", *columns), "order_ref", how, hot)


def join_invoices(
    lines: DataFrame,
    invoices: DataFrame,
    *columns: str,
    how: str = "left",
    hot: HotKeys | None = None
) -> DataFrame:
    """Join each line to its linked invoice row, adding ``columns`` and ``has_invoice`` (true or null)."""
    invoice_lookup = invoices.select(
        *INVOICES.key, *columns, F.lit(True).alias("has_invoice")
    )
    # A sort-merge join sorts by the join keys in order. The reference goes first because it is
    # more selective and loads write rows sorted by it.
    return lookup(lines, invoice_lookup, ["inv_reference", "inv_seq"], how, hot)
