"""Order rankings by total descending, nulls first, with ties broken by order reference."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.model import INVOICES, Tables
from orderloom.operators import compacted, in_order, lookup, row_number, running_sum
from orderloom.plans.billing.orders import invoice_lists
from orderloom.sources.scratch import stage

# Ranks up to this limit use a per-task top-k; larger ranks assign row numbers to all orders instead.
_MAX_TOP_K = 100


def rank_orders(orders: DataFrame) -> DataFrame:
    """Rank orders by total, returning a row number (``position``) and a dense rank (``amount_rank``)."""
    totals = orders.select("order_ref", "total_amount")
    first_ref_per_total = totals.groupBy("total_amount").agg(
        F.min("order_ref").alias("leader")
    )
    # The dense rank increments at the first order of each distinct total.
    rank_increments = lookup(totals, first_ref_per_total, "total_amount").select(
        *totals.columns,
        (F.col("order_ref") == F.col("leader")).cast("int").alias("step")
    )
    return in_order(
        stage(rank_increments),
        by=_total_desc_sort_keys(),
        position=row_number(),
        n_steps=running_sum("step"),
    ).select(
        *totals.columns,
        "position",
        F.when(F.isnotnull("total_amount"), F.col("n_steps")).alias("amount_rank")
    )


def get_nth_highest_order(orders: DataFrame, n: int) -> DataFrame:
    """Return the order with the ``n``-th highest total, or an empty DataFrame if ``n`` is out of range."""
    if n < 1:
        return orders.limit(0)
    if n <= _MAX_TOP_K:
        return orders.orderBy(*_total_desc_sort_keys()).offset(n - 1).limit(1)
    ranked_orders = in_order(
        stage(orders), by=_total_desc_sort_keys(), position=row_number()
    )
    return ranked_orders.filter(F.col("position") == n).drop("position")


def top_orders_per_supplier(tables: Tables, n: int) -> DataFrame:
    """Return each supplier's top ``n`` orders by total, along with their invoice references."""
    orders = tables.orders.select(
        "supplier_id", "order_ref", "order_date", "total_amount"
    )
    if n <= _MAX_TOP_K:
        # Spark also applies the rank filter below within each task, before the window's shuffle.
        supplier_window = Window.partitionBy("supplier_id").orderBy(
            *_total_desc_sort_keys()
        )
        ranked_orders = orders.withColumn(
            "position", F.row_number().over(supplier_window)
        )
    else:
        ranked_orders = in_order(
            orders,
            per=["supplier_id"],
            by=_total_desc_sort_keys(),
            position=row_number(),
        )
    return with_invoice_list(
        ranked_orders.filter(F.col("position") <= n), tables
    ).select(
        "supplier_id",
        F.col("position").cast("int"),
        "order_ref",
        "order_date",
        "total_amount",
        "invoice_references",
    )


def with_invoice_list(selected_orders: DataFrame, tables: Tables) -> DataFrame:
    """Add ``invoice_references`` to the selected orders, using null for orders without invoices.

    The orders and their lines are staged so that Spark has accurate size statistics. When they are
    small, the line and invoice tables are scanned without a shuffle.
    """
    orders = stage(selected_orders)
    invoice_keys = tables.order_lines.select("order_ref", *INVOICES.key).dropna()
    lines = stage(
        compacted(
            lookup(invoice_keys, orders.select("order_ref"), "order_ref", "left_semi")
        )
    )
    return orders.join(invoice_lists(lines, tables.invoices), "order_ref", "left")


def _total_desc_sort_keys() -> list[Column]:
    return [F.negate("total_amount"), F.col("order_ref")]
