"""The inverse of the migration: denormalize the four tables back into the flat feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.display import format_feed_date
from orderloom.functions.references import build_invoice_reference
from orderloom.model import FEED_COLUMNS, INVOICES, Tables
from orderloom.operators import lookup
from orderloom.plans.billing.links import find_line_hot_keys, join_invoices, join_orders
from orderloom.plans.feed.suppliers import SUPPLIER_TO_FEED_COLUMN

# Placeholder that parses as a valid null amount but keeps the row from being classified as a header.
_NO_LINE_AMOUNT = ","


def flatten_to_feed(tables: Tables) -> DataFrame:
    """Return a header for every order that has a supplier and a row for each of its lines, in 17 text columns.

    The wide supplier columns are joined to the orders, not the lines, so they are never shuffled once per line.
    """
    suppliers = tables.suppliers.withColumnsRenamed(SUPPLIER_TO_FEED_COLUMN).select(
        "supplier_id", *SUPPLIER_TO_FEED_COLUMN.values()
    )
    orders = lookup(tables.orders, suppliers, "supplier_id", "inner")
    headers = orders.select(
        *SUPPLIER_TO_FEED_COLUMN.values(),
        "order_ref",
        format_feed_date("order_date").alias("order_date"),
        F.format_number("total_amount", 0).alias("order_total_amount"),
        F.col("ord_description").alias("order_description"),
        F.col("ord_status").alias("order_status"),
    )
    hot_orders, hot_invoices = find_line_hot_keys(tables.order_lines)
    lines_with_invoices = join_invoices(
        tables.order_lines, tables.invoices, *INVOICES.values, hot=hot_invoices
    )
    lines_with_suppliers = join_orders(
        lines_with_invoices, orders, *SUPPLIER_TO_FEED_COLUMN.values(), hot=hot_orders
    )
    # A reload numbers lines with duplicate references by position, and a join may have reordered them.
    lines = lines_with_suppliers.sortWithinPartitions(
        "order_ref", "ord_line_seq"
    ).select(
        *SUPPLIER_TO_FEED_COLUMN.values(),
        F.concat_ws("-", "order_ref", "order_ref_line_id").alias("order_ref"),
        F.col("line_description").alias("order_description"),
        F.col("line_status").alias("order_status"),
        F.coalesce(F.format_number("line_amount", 0), F.lit(_NO_LINE_AMOUNT)).alias(
            "order_line_amount"
        ),
        F.when(
            F.col("has_invoice"),
            build_invoice_reference("inv_reference", "inv_ref_pay"),
        ).alias("invoice_reference"),
        format_feed_date("inv_date").alias("invoice_date"),
        F.col("inv_status").alias("invoice_status"),
        F.col("inv_hold_reason").alias("invoice_hold_reason"),
        F.format_number("inv_amount", 0).alias("invoice_amount"),
        F.col("inv_description").alias("invoice_description"),
    )
    return headers.unionByName(lines, allowMissingColumns=True).select(*FEED_COLUMNS)
