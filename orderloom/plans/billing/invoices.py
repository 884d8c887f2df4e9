"""Invoice totals, aging and audit checks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total, sum_or_zero
from orderloom.functions.text import normalize_text
from orderloom.model import REF_WIDTH, TOTAL_TYPE, Tables
from orderloom.operators import in_order, previous, running_sum
from orderloom.plans.billing.links import is_pending, with_referenced_order, join_orders
from orderloom.sources.scratch import stage


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Sum the billed amount per base invoice reference, including rows with duplicate payment numbers."""
    return invoices.groupBy("inv_reference").agg(
        total("inv_amount").alias("invoice_total")
    )


def duplicate_invoices(
    tables: Tables, within_days: int = 7, ref_width: int = REF_WIDTH
) -> DataFrame:
    """Find invoice rows whose supplier already billed the same amount within ``within_days`` days.

    The supplier comes from the referenced order. Each row is compared only with the previous one,
    so the cost stays linear even when a supplier bills the same amount millions of times.
    """
    columns = ("inv_reference", "inv_seq", "inv_amount", "inv_date")
    charges = tables.invoices.filter(
        F.isnotnull("inv_date") & (F.col("inv_amount") > 0)
    ).select(*columns)
    with_prior = in_order(
        stage(
            join_orders(
                with_referenced_order(charges, ref_width), tables.orders, "supplier_id"
            ).drop("order_ref")
        ),
        per=["supplier_id", "inv_amount"],
        by=["inv_date", "inv_reference", "inv_seq"],
        prior=previous("inv_reference", "inv_seq", "inv_date"),
    )
    return with_prior.select(
        "inv_reference",
        "inv_seq",
        "supplier_id",
        "inv_amount",
        "inv_date",
        F.col("prior.inv_reference").alias("prior_reference"),
        F.col("prior.inv_seq").alias("prior_seq"),
        F.datediff("inv_date", "prior.inv_date").alias("days_apart"),
    ).filter(F.col("days_apart") <= within_days)


def payment_number_gaps(invoices: DataFrame) -> DataFrame:
    """Find ranges of missing payment numbers between 1 and the maximum for each base invoice reference."""
    payments = stage(
        invoices.filter(F.col("inv_ref_pay") >= 1)
        .select("inv_reference", "inv_ref_pay")
        .distinct()
    )
    with_prior = in_order(
        payments,
        per=["inv_reference"],
        by=["inv_ref_pay"],
        prior=previous("inv_ref_pay"),
    )
    prior_number = F.zeroifnull("prior.inv_ref_pay")
    current_number = F.col("inv_ref_pay")
    return with_prior.filter(current_number - prior_number > 1).select(
        "inv_reference",
        (prior_number + 1).alias("gap_from"),
        (current_number - 1).alias("gap_to"),
        (current_number - prior_number - 1).alias("n_missing"),
    )


def pending_invoice_aging(
    tables: Tables, as_of: date, ref_width: int = REF_WIDTH
) -> DataFrame:
    """Sum pending amounts per supplier in 30-day aging buckets.

    Invoices with no matching referenced order are grouped under a null supplier.
    """
    age_days = F.datediff(F.lit(as_of.isoformat()).cast("date"), "inv_date")
    buckets = {
        "amount_0_30": age_days <= 30,
        "amount_31_60": age_days.between(31, 60),
        "amount_61_90": age_days.between(61, 90),
        "amount_over_90": age_days > 90,
        "amount_undated": age_days.isNull(),
    }
    pending = with_referenced_order(tables.invoices.filter(is_pending()), ref_width)
    return (
        join_orders(
            pending.select("order_ref", "inv_date", "inv_amount"),
            tables.orders,
            "supplier_id",
            how="left",
        )
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_pending"),
            *(
                sum_or_zero(F.when(in_bucket, F.col("inv_amount"))).alias(name)
                for name, in_bucket in buckets.items()
            ),
            F.min("inv_date").alias("oldest_date"),
        )
    )


def hold_reason_summary(tables: Tables, ref_width: int = REF_WIDTH) -> DataFrame:
    """Summarize invoice counts, held amount, supplier count and share of all holds per hold reason.

    Reasons are grouped ignoring case and leading or trailing spaces.
    """
    held_invoices = tables.invoices.filter(F.trim("inv_hold_reason") != "")
    normalized_holds = with_referenced_order(held_invoices, ref_width).select(
        "order_ref",
        normalize_text("inv_hold_reason").alias("reason"),
        is_pending().alias("pending"),
        "inv_amount",
    )
    return (
        join_orders(normalized_holds, tables.orders, "supplier_id", how="left")
        .groupBy("reason")
        .agg(
            F.count("*").alias("n_invoices"),
            F.count_if("pending").alias("n_pending"),
            sum_or_zero("inv_amount").alias("held_amount"),
            F.count_distinct("supplier_id").alias("n_suppliers"),
        )
        .withColumn(
            "share", F.col("n_invoices") / held_invoices.agg(F.count("*")).scalar()
        )
    )


def invoice_audit_sample(invoices: DataFrame, interval: int, start: int) -> DataFrame:
    """Draw a monetary-unit sample: the rows containing unit ``start`` and every ``interval``-th unit after it.

    Positive amounts are accumulated in key order, so the sample is reproducible, a row's selection
    probability grows with its amount, and every amount of at least ``interval`` is selected.
    """
    if not 1 <= start <= interval:
        raise ValueError("start must lie between 1 and the interval")
    charges = invoices.filter(F.col("inv_amount") > 0).select(
        "inv_reference", "inv_seq", "inv_amount"
    )

    # Decimal division is slow, so fall back to it only for sums that overflow a bigint.
    offset_from_start = F.col("cumulative_amount") - start
    remainder = F.coalesce(
        F.pmod(offset_from_start.try_cast("bigint"), F.lit(interval)),
        F.pmod(offset_from_start, F.lit(interval)).cast("bigint"),
    )
    n_hits = F.call_function(
        "div",
        F.col("inv_amount").cast("bigint") - remainder + (interval - 1),
        F.lit(interval),
    )
    return (
        in_order(
            charges,
            by=["inv_reference", "inv_seq"],
            cumulative_amount=running_sum("inv_amount"),
        )
        .withColumn("cumulative_amount", F.col("cumulative_amount").cast(TOTAL_TYPE))
        .withColumn("n_hits", n_hits)
        .filter(F.col("n_hits") > 0)
    )
