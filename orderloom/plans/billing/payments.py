"""Payment run proposals: select the pending invoices to pay, net of supplier credits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import coalesce_zero, sum_or_zero
from orderloom.functions.references import extract_invoice_order_ref
from orderloom.functions.text import has_status
from orderloom.model import AMOUNT_TYPE, INVOICES, REF_WIDTH, Tables
from orderloom.operators import hot_keys, in_order, lookup, running_sum
from orderloom.plans.billing.links import is_pending, with_referenced_order, join_orders
from orderloom.sources.scratch import intermediates, stage
from orderloom.sources.store import Release, Store

TOTALS = "payment_totals"
ITEMS = "payment_items"
BLOCKED = "blocked_invoices"
PAYABLE, CREDIT = "payable", "credit"

_PAYMENT_ITEM_COLUMNS = (
    "inv_reference",
    "inv_seq",
    "inv_amount",
    "supplier_id",
    "outcome",
)


def assess_pending_invoices(tables: Tables, ref_width: int = REF_WIDTH) -> DataFrame:
    """Three-way match pending invoice rows against orders and receipts, adding the supplier and ``outcome``.

    The outcome is the first that applies: ``incomplete`` if the order or amount is missing, ``held`` if
    there is a hold reason, ``credit`` if the amount is negative, ``unmatched`` if it exceeds the total of
    its received lines on the referenced order, and otherwise ``payable``.
    """
    is_same_order = extract_invoice_order_ref("inv_reference", ref_width) == F.col(
        "order_ref"
    )
    received_lines = tables.order_lines.filter(
        is_same_order & has_status("line_status", "RECEIVED")
    )
    received_totals = received_lines.groupBy(*INVOICES.key).agg(
        F.sum("line_amount").alias("received")
    )
    amount = F.col("inv_amount")
    outcome = (
        F.when(F.isnull("supplier_id") | amount.isNull(), "incomplete")
        .when(F.isnotnull("inv_hold_reason"), "held")
        .when(amount < 0, CREDIT)
        .when(amount > F.zeroifnull("received"), "unmatched")
        .otherwise(PAYABLE)
    )
    pending = with_referenced_order(tables.invoices.filter(is_pending()), ref_width)
    joined = join_orders(pending, tables.orders, "supplier_id", how="left").join(
        received_totals, list(INVOICES.key), "left"
    )
    return joined.withColumn("outcome", outcome).select(
        *_PAYMENT_ITEM_COLUMNS, "inv_date"
    )


def propose_payment_run(
    tables: Tables, output_path: str, ref_width: int = REF_WIDTH
) -> Release:
    """Publish a payment proposal to ``output_path``, replacing any previous one. Input tables are not modified.

    ``payment_totals`` contains each supplier's ``to_pay`` and ``unused_credit``, and ``payment_items``
    the underlying payable and credit rows. Credit is applied to the oldest invoices first and undated
    ones last. ``blocked_invoices`` lists the remaining pending rows for follow-up.
    """
    amount = F.col("inv_amount")
    outcome = F.col("outcome")
    with intermediates():
        pending = stage(assess_pending_invoices(tables, ref_width))
        total_credit = sum_or_zero(F.when(outcome == CREDIT, -amount)).alias("credit")
        eligible = pending.filter(outcome.isin(PAYABLE, CREDIT))
        supplier_balances = stage(
            eligible.groupBy("supplier_id").agg(
                total_credit, sum_or_zero(amount).alias("balance")
            )
        )

        payable = pending.filter(outcome == PAYABLE)
        (hot_suppliers,) = hot_keys(payable, "supplier_id")
        oldest_first = [F.isnull("inv_date"), "inv_date", "inv_reference", "inv_seq"]
        with_running_sum = in_order(
            payable,
            per=["supplier_id"],
            by=oldest_first,
            hot=hot_suppliers,
            so_far=running_sum("inv_amount"),
        )
        credit_applied = F.least(
            amount, _clamp_to_zero(F.col("credit") - F.col("so_far") + amount)
        )
        payable_items = _select_payment_items(
            lookup(
                with_running_sum, supplier_balances, "supplier_id", hot=hot_suppliers
            ),
            credit_applied,
            amount - credit_applied,
        )

        balance = F.col("balance")
        totals = coalesce_zero(_clamp_to_zero(balance)).alias("to_pay"), coalesce_zero(
            _clamp_to_zero(-balance)
        ).alias("unused_credit")
        datasets = {
            TOTALS: supplier_balances.select("supplier_id", *totals),
            ITEMS: payable_items.union(
                _select_payment_items(pending.filter(outcome == CREDIT))
            ),
            BLOCKED: _select_payment_items(
                pending.filter(~outcome.isin(PAYABLE, CREDIT))
            ),
        }
        return Store(pending.sparkSession, output_path).publish(datasets)


def _clamp_to_zero(amount: Column) -> Column:
    return F.greatest(amount, F.lit(0))


def _select_payment_items(
    df: DataFrame, credit_applied: Column | int = 0, pay_amount: Column | int = 0
) -> DataFrame:
    amounts = {"credit_applied": credit_applied, "pay_amount": pay_amount}
    return df.select(
        *_PAYMENT_ITEM_COLUMNS,
        *(F.lit(value).cast(AMOUNT_TYPE).alias(name) for name, value in amounts.items())
    )
