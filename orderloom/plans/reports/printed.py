"""Reports as DataFrames of display-formatted values, in output order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.display import (
    format_long_date,
    format_money,
    format_period,
    title_case,
)
from orderloom.functions.phones import format_contact_numbers
from orderloom.functions.references import extract_order_number
from orderloom.functions.text import unicode_upper
from orderloom.model import REF_WIDTH, Tables
from orderloom.operators import lookup
from orderloom.plans.billing.invoices import invoice_totals
from orderloom.plans.billing.links import with_referenced_order
from orderloom.plans.billing.orders import with_action
from orderloom.plans.reports.ranking import get_nth_highest_order, with_invoice_list

_ORDER_COLUMNS = (
    "order_ref",
    "supplier_id",
    "order_date",
    "total_amount",
    "ord_status",
)


def order_invoice_summary(tables: Tables, ref_width: int = REF_WIDTH) -> DataFrame:
    """Return one row per order and matching base invoice reference, with totals and the required action.

    Rows are sorted by order date descending, nulls first. Orders not referenced by any invoice are excluded.
    """
    supplier_names = tables.suppliers.select(
        "supplier_id", title_case("supplier_name").alias("supplier_name")
    )
    orders = with_action(
        lookup(
            tables.orders.select(*_ORDER_COLUMNS),
            supplier_names,
            "supplier_id",
            "inner",
        ),
        tables,
        ref_width,
    )
    invoice_amounts = with_referenced_order(invoice_totals(tables.invoices), ref_width)
    return (
        invoice_amounts.join(orders, "order_ref")
        .orderBy(F.desc_nulls_first("order_date"), "order_ref", "inv_reference")
        .select(
            extract_order_number("order_ref", ref_width).alias("order_reference"),
            format_period("order_date").alias("order_period"),
            "supplier_name",
            format_money("total_amount").alias("order_total_amount"),
            F.col("ord_status").alias("order_status"),
            F.col("inv_reference").alias("invoice_reference"),
            format_money("invoice_total").alias("invoice_total_amount"),
            "action",
        )
    )


def nth_highest_order(tables: Tables, n: int) -> DataFrame:
    """Return the order with the ``n``-th highest total among those with a supplier, along with its invoices.

    Tied orders get distinct positions. The result is empty if ``n`` is out of range.
    """
    supplier_ids = tables.suppliers.select("supplier_id")
    orders = lookup(
        tables.orders.select(*_ORDER_COLUMNS), supplier_ids, "supplier_id", "left_semi"
    )
    return (
        with_invoice_list(get_nth_highest_order(orders, n), tables)
        .join(tables.suppliers, "supplier_id")
        .select(
            F.col("order_ref").alias("order_reference"),
            format_long_date("order_date").alias("order_date"),
            unicode_upper("supplier_name").alias("supplier_name"),
            format_money("total_amount").alias("order_total_amount"),
            F.col("ord_status").alias("order_status"),
            "invoice_references",
        )
    )


def supplier_order_totals(
    tables: Tables, date_from: date, date_to: date, legacy_phones: bool = False
) -> DataFrame:
    """Return contact details, order count and total amount for each supplier with orders in the date range.

    Both bounds are inclusive. Suppliers with the same name, contact and phone numbers are grouped into one row.
    """
    supplier_totals = (
        tables.orders.filter(
            F.col("order_date").between(date_from.isoformat(), date_to.isoformat())
        )
        .groupBy("supplier_id")
        .agg(F.count("*").alias("n_orders"), F.sum("total_amount").alias("amount"))
    )
    first_phone, second_phone = format_contact_numbers("contact_number", legacy_phones)
    return (
        supplier_totals.join(tables.suppliers, "supplier_id")
        .groupBy("supplier_name", "contact_name", "contact_number")
        .agg(F.sum("n_orders").alias("total_orders"), F.sum("amount").alias("amount"))
        .select(
            "supplier_name",
            F.col("contact_name").alias("supplier_contact_name"),
            first_phone.alias("contact_no_1"),
            second_phone.alias("contact_no_2"),
            "total_orders",
            format_money("amount").alias("order_total_amount"),
        )
    )


def format_orders(tables: Tables) -> DataFrame:
    """Apply report formatting to all orders. Names are formatted once per supplier, not per order."""
    supplier_names = tables.suppliers.select(
        "supplier_id",
        unicode_upper("supplier_name").alias("supplier_upper"),
        title_case("supplier_name").alias("supplier_title"),
    )
    return lookup(
        tables.orders.select(*_ORDER_COLUMNS), supplier_names, "supplier_id"
    ).select(
        "order_ref",
        format_money("total_amount").alias("order_total_amount"),
        format_period("order_date").alias("order_period"),
        format_long_date("order_date").alias("order_date_long"),
        "supplier_upper",
        "supplier_title",
    )


def split_contacts(suppliers: DataFrame) -> DataFrame:
    """Add columns for each supplier's two phone numbers, in both the current and legacy formats."""
    column_names = ("contact_no_1", "contact_no_2", "legacy_no_1", "legacy_no_2")
    phone_columns = format_contact_numbers("contact_number") + format_contact_numbers(
        "contact_number", legacy=True
    )
    return suppliers.withColumns(dict(zip(column_names, phone_columns, strict=True)))
