"""Report queries over the stored tables in a data directory. Text output is written to a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.reports import jobs, printed, ranking
from orderloom.sources.data_folder import stored_tables
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.text_files import read_lines

RANK = 3
PERIOD_START = date(2017, 1, 1)
PERIOD_END = date(2017, 8, 31)


def order_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each order with its distinct invoices, their totals and the required action, newest first."""
    return jobs.export_order_invoice_summary(
        stored_tables(spark, data_dir), create_scratch_folder(spark, "reports")
    )


def nth_highest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order with the third-highest total, along with its supplier and invoices."""
    return jobs.export_nth_highest_order(
        stored_tables(spark, data_dir), RANK, create_scratch_folder(spark, "reports")
    )


def supplier_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each supplier's contact details, order count and total amount for January through August 2017."""
    tables = stored_tables(spark, data_dir)
    return jobs.export_supplier_order_totals(
        tables, PERIOD_START, PERIOD_END, create_scratch_folder(spark, "reports")
    )


def export_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order and invoice summary as fixed-width text and return the numbered lines."""
    report_name = "order_invoice_summary"
    summary = printed.order_invoice_summary(stored_tables(spark, data_dir))
    output_dir = jobs.export_fixed_width(
        summary,
        jobs.FIELD_WIDTHS[report_name],
        create_scratch_folder(spark, "reports"),
        report_name,
    )
    return read_lines(spark, output_dir).select(
        "line_no", F.col("line_text").alias("line")
    )


def flatten_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables as CSV files in the flat feed layout and return the rows."""
    return jobs.export_feed(
        stored_tables(spark, data_dir), create_scratch_folder(spark, "export")
    )


def format_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with report formatting applied to amounts, dates and names."""
    return printed.format_orders(stored_tables(spark, data_dir))


def split_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's two phone numbers in both the current and legacy formats."""
    return printed.split_contacts(stored_tables(spark, data_dir).suppliers).select(
        "supplier_id", "contact_no_1", "contact_no_2", "legacy_no_1", "legacy_no_2"
    )


def rank_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by total amount."""
    return ranking.rank_orders(stored_tables(spark, data_dir).orders)


def top_orders_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's top three orders by total, along with their invoices."""
    return ranking.top_orders_per_supplier(stored_tables(spark, data_dir), RANK)
