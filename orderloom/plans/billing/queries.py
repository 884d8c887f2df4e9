"""Billing queries over the stored tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.billing import invoices, orders, payments
from orderloom.sources.data_folder import stored_tables
from orderloom.sources.scratch import create_scratch_folder


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the billed amount per invoice reference."""
    return invoices.invoice_totals(stored_tables(spark, data_dir).invoices)


def invoice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct invoices linked to each order's lines."""
    tables = stored_tables(spark, data_dir)
    return orders.invoice_lists(tables.order_lines, tables.invoices)


def uninvoiced_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uninvoiced lines per order."""
    return orders.uninvoiced_line_counts(stored_tables(spark, data_dir).order_lines)


def invoice_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid, pending and other invoice rows per referenced order."""
    return orders.invoice_status_counts(stored_tables(spark, data_dir).invoices)


def order_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each order needs verification, follow-up or no action."""
    tables = stored_tables(spark, data_dir)
    return orders.with_action(tables.orders.select("order_ref"), tables)


def match_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's stated total with its lines and their invoices."""
    return orders.match_order_amounts(stored_tables(spark, data_dir))


def invoice_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose invoice references a different order."""
    return orders.invoice_link_mismatches(stored_tables(spark, data_dir))


def order_billing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily cumulative billing with each order's total."""
    return orders.order_billing_progress(stored_tables(spark, data_dir))


def open_commitments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily value of lines that are ordered but not yet invoiced."""
    return orders.open_commitments_daily(stored_tables(spark, data_dir))


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate invoices with the same supplier and amount within a week."""
    return invoices.duplicate_invoices(stored_tables(spark, data_dir))


def payment_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each invoice's payment number sequence."""
    return invoices.payment_number_gaps(stored_tables(spark, data_dir).invoices)


def pending_invoice_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each supplier's pending invoices by age as of 2017-12-31."""
    return invoices.pending_invoice_aging(
        stored_tables(spark, data_dir), as_of=date(2017, 12, 31)
    )


def hold_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the held amount and number of affected suppliers per hold reason."""
    return invoices.hold_reason_summary(stored_tables(spark, data_dir))


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary-unit sample with a sampling interval of 250,000."""
    return invoices.invoice_audit_sample(
        stored_tables(spark, data_dir).invoices, interval=250_000, start=125_000
    )


def propose_payment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a payment proposal and return every pending invoice row with its outcome and amount to pay."""
    proposal = payments.propose_payment_run(
        stored_tables(spark, data_dir), create_scratch_folder(spark, "proposal")
    )
    return proposal.read(payments.ITEMS).union(proposal.read(payments.BLOCKED))
