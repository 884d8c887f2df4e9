"""Order-level billing status and reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import coalesce_zero, total, sum_or_zero
from orderloom.functions.references import (
    build_invoice_reference,
    extract_invoice_order_ref,
)
from orderloom.functions.text import has_status
from orderloom.model import INVOICES, REF_WIDTH, TOTAL_TYPE, Tables
from orderloom.operators import (
    HotKeys,
    concatenate_sorted,
    hot_keys,
    in_order,
    lookup,
    running_sum,
)
from orderloom.plans.billing.links import (
    find_line_hot_keys,
    is_pending,
    join_invoices,
    with_referenced_order,
    join_orders,
)
from orderloom.sources.scratch import stage

TO_VERIFY = "To verify"
TO_FOLLOW_UP = "To follow up"
OK = "OK"


def required_action(has_uninvoiced_line: Column, has_pending_invoice: Column) -> Column:
    """Return the action an order requires. ``OK`` means nothing is outstanding, not that it is fully paid."""
    return (
        F.when(has_uninvoiced_line, TO_VERIFY)
        .when(has_pending_invoice, TO_FOLLOW_UP)
        .otherwise(OK)
    )


def with_action(
    orders: DataFrame, tables: Tables, ref_width: int = REF_WIDTH
) -> DataFrame:
    """Add ``action``, derived from each order's lines and the invoices that reference it.

    Only uninvoiced lines and pending invoices are shuffled, pre-aggregated to one row per order in each task.
    """
    uninvoiced = tables.order_lines.filter(F.isnull("inv_reference"))
    pending = with_referenced_order(tables.invoices.filter(is_pending()), ref_width)
    outstanding = (
        uninvoiced.select(
            "order_ref", F.lit(True).alias("uninvoiced"), F.lit(False).alias("pending")
        )
        .union(pending.select("order_ref", F.lit(False), F.lit(True)))
        .groupBy("order_ref")
        .agg(
            F.bool_or("uninvoiced").alias("uninvoiced"),
            F.bool_or("pending").alias("pending"),
        )
    )
    return orders.join(outstanding, "order_ref", "left").select(
        *orders.columns,
        required_action(F.col("uninvoiced"), F.col("pending")).alias("action"),
    )


def with_line_totals(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add counts and sums over each order's lines and their linked invoice rows.

    Adds ``n_lines``, ``line_total``, ``n_invoices``, ``invoice_total`` and ``n_price_differences``.
    Counts are 0 and sums are null when there are no matching rows.
    """
    lines = tables.order_lines.select("order_ref", "line_amount", *INVOICES.key)
    totals = (
        join_invoices(lines, tables.invoices, "inv_amount")
        .groupBy("order_ref")
        .agg(
            F.count("*").alias("n_lines"),
            total("line_amount").alias("line_total"),
            F.count("has_invoice").alias("n_invoices"),
            total("inv_amount").alias("invoice_total"),
            F.count_if(F.col("line_amount") != F.col("inv_amount")).alias(
                "n_price_differences"
            ),
        )
    )
    return orders.join(totals, "order_ref", "left").fillna(
        0, ["n_lines", "n_invoices", "n_price_differences"]
    )


def uninvoiced_line_counts(order_lines: DataFrame) -> DataFrame:
    """Count total and uninvoiced lines per order, including cancelled lines."""
    return order_lines.groupBy("order_ref").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.isnull("inv_reference")).alias("n_uninvoiced"),
    )


def invoice_status_counts(invoices: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Count paid, pending and other invoice rows per referenced order."""
    is_paid = has_status("inv_status", "PAID")
    return (
        with_referenced_order(invoices, ref_width)
        .groupBy("order_ref")
        .agg(
            F.count_if(is_paid).alias("n_paid"),
            F.count_if(is_pending()).alias("n_pending"),
            F.count_if(~is_paid & ~is_pending()).alias("n_other"),
        )
    )


def distinct_invoices(
    order_lines: DataFrame, invoices: DataFrame, hot_invoices: HotKeys | None = None
) -> DataFrame:
    """Return one row per order and full ``invoice_reference`` linked to its lines."""
    invoice_links = order_lines.select("order_ref", *INVOICES.key)
    invoiced_lines = join_invoices(
        invoice_links, invoices, "inv_ref_pay", how="inner", hot=hot_invoices
    )
    reference = build_invoice_reference("inv_reference", "inv_ref_pay")
    return invoiced_lines.select(
        "order_ref", reference.alias("invoice_reference")
    ).distinct()


def invoice_lists(order_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Concatenate each order's :func:`distinct_invoices` into a sorted, comma-separated string without truncation."""
    hot_orders, hot_invoices = find_line_hot_keys(
        order_lines.dropna(subset=INVOICES.key)
    )
    references = distinct_invoices(order_lines, invoices, hot_invoices).toDF(
        "order_ref", "invoice_references"
    )
    # Stage the references if there are hot orders, since splitting their lists scans the input three times.
    references = stage(references) if hot_orders.salts else references
    return concatenate_sorted(
        references,
        "invoice_references",
        per=["order_ref"],
        separator=",",
        hot=hot_orders,
    )


def match_order_amounts(tables: Tables) -> DataFrame:
    """Reconcile each order's stated total with the totals of its lines and their linked invoices."""
    orders = with_line_totals(
        tables.orders.select("order_ref", "supplier_id", "total_amount"), tables
    )
    line_total = coalesce_zero("line_total")
    invoice_total = coalesce_zero("invoice_total")
    order_total = F.col("total_amount")
    billing_status = (
        F.when(invoice_total > order_total, "over")
        .when(invoice_total < order_total, "under")
        .when(invoice_total == order_total, "exact")
        .otherwise("unknown")
    )
    return orders.select(
        "order_ref",
        "supplier_id",
        "total_amount",
        line_total.alias("line_total"),
        invoice_total.alias("invoice_total"),
        (line_total - order_total).cast(TOTAL_TYPE).alias("line_gap"),
        (invoice_total - order_total).cast(TOTAL_TYPE).alias("invoice_gap"),
        "n_price_differences",
        billing_status.alias("billing"),
    )


def cross_billed_lines(order_lines: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Return lines whose invoice references a different order, adding that order as ``named_order_ref``."""
    lines = order_lines.withColumn(
        "named_order_ref", extract_invoice_order_ref("inv_reference", ref_width)
    )
    return lines.filter(F.col("named_order_ref") != F.col("order_ref"))


def invoice_link_mismatches(tables: Tables, ref_width: int = REF_WIDTH) -> DataFrame:
    """Classify cross-billed lines by their referenced order: same supplier, other supplier or unknown order."""
    columns = (
        "order_ref",
        "ord_line_seq",
        "inv_reference",
        "line_amount",
        "named_order_ref",
    )
    lines = cross_billed_lines(tables.order_lines, ref_width).select(*columns)
    referenced_orders = tables.orders.select(
        F.col("order_ref").alias("named_order_ref"),
        F.col("supplier_id").alias("named_supplier_id"),
    )
    is_same_supplier = F.col("supplier_id") == F.col("named_supplier_id")
    kind = (
        F.when(is_same_supplier, "same_supplier")
        .when(~is_same_supplier, "other_supplier")
        .otherwise("unknown_order")
    )
    hot_orders, hot_referenced_orders = hot_keys(lines, "order_ref", "named_order_ref")
    lines_with_supplier = join_orders(
        lines, tables.orders, "supplier_id", how="left", hot=hot_orders
    )
    return lookup(
        lines_with_supplier,
        referenced_orders,
        "named_order_ref",
        hot=hot_referenced_orders,
    ).select(*columns, "supplier_id", "named_supplier_id", kind.alias("kind"))


def order_billing_progress(tables: Tables, ref_width: int = REF_WIDTH) -> DataFrame:
    """Compute cumulative billing per referenced order and day, flagging the first day it exceeds the order total.

    Invoices are aggregated by day first, so each window partition has at most one row per calendar day.
    """
    daily_totals = (
        with_referenced_order(
            tables.invoices.filter(F.isnotnull("inv_date")), ref_width
        )
        .groupBy("order_ref", "inv_date")
        .agg(sum_or_zero("inv_amount").alias("day_amount"))
        .join(tables.orders.select("order_ref", "total_amount"), "order_ref")
    )
    cumulative_window = (
        Window.partitionBy("order_ref")
        .orderBy("inv_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_overrun = (F.col("remaining") < 0).eqNullSafe(True)
    return (
        daily_totals.withColumn(
            "billed_to_date",
            F.sum("day_amount").over(cumulative_window).cast(TOTAL_TYPE),
        )
        .withColumn(
            "remaining",
            (F.col("total_amount") - F.col("billed_to_date")).cast(TOTAL_TYPE),
        )
        .withColumn(
            "first_overrun",
            is_overrun & (F.sum(is_overrun.cast("int")).over(cumulative_window) == 1),
        )
        .drop("total_amount")
    )


def open_commitments_daily(tables: Tables) -> DataFrame:
    """Compute the daily line count, order count and value of lines ordered but not yet invoiced.

    To avoid exploding lines into one row per day, each contributes a positive delta on its order date
    and a negative delta on its invoice date. The daily metrics are running sums of those deltas.
    """
    lines = tables.order_lines.filter(~has_status("line_status", "CANCELLED"))
    lines = join_invoices(
        lines.select("order_ref", "line_amount", *INVOICES.key),
        tables.invoices,
        "inv_date",
    )
    intervals = (
        lines.filter(F.isnull("has_invoice") | F.isnotnull("inv_date"))
        .groupBy("order_ref", "inv_date")
        .agg(
            F.count("*").alias("n_open_lines"),
            sum_or_zero("line_amount").alias("open_amount"),
        )
        .join(
            tables.orders.filter(F.isnotnull("order_date")).select(
                "order_ref", "order_date"
            ),
            "order_ref",
        )
        .filter(F.isnull("inv_date") | (F.col("inv_date") > F.col("order_date")))
    )
    # All lines of an order open on the same day, so the order stays open until its longest interval ends.
    longest_first = Window.partitionBy("order_ref").orderBy(
        F.desc_nulls_first("inv_date")
    )
    intervals = intervals.withColumn(
        "n_open_orders", (F.row_number().over(longest_first) == 1).cast("bigint")
    )

    metrics = ("n_open_lines", "n_open_orders", "open_amount")
    deltas = (
        intervals.select(
            *metrics, F.expr("stack(2, order_date, 1, inv_date, -1) AS (as_of, sign)")
        )
        .groupBy("as_of")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in metrics))
    )
    calendar = tables.orders.agg(
        F.explode(F.sequence(F.min("order_date"), F.max("order_date"))).alias("as_of")
    )
    daily_deltas = stage(
        calendar.join(deltas, "as_of", "left").select(
            "as_of", F.struct(*metrics).alias("change")
        )
    )
    running_sums = {name: running_sum(f"change.{name}") for name in metrics}
    return (
        in_order(daily_deltas, by=["as_of"], **running_sums)
        .withColumn("open_amount", coalesce_zero("open_amount"))
        .drop("change")
    )
