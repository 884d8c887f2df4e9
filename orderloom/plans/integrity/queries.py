"""Validation queries for the draft tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import union_of
from orderloom.plans.billing.links import with_referenced_order
from orderloom.plans.integrity import archive, checks, drafts, jobs
from orderloom.sources.data_folder import QUERY_STAMP, draft_tables, stored_tables
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.store import Store


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing values in the draft's required columns."""
    return checks.check_not_null(draft_tables(spark, data_dir))


def check_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings and amounts in the draft that exceed their column widths."""
    return checks.check_widths(draft_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the draft."""
    return checks.check_primary_keys(draft_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draft orders that reference a missing supplier, and lines that reference a missing order or invoice."""
    return checks.check_foreign_keys(draft_tables(spark, data_dir))


def diff_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what publishing the draft would add, remove or change in the stored tables."""
    return drafts.diff_loads(
        stored_tables(spark, data_dir), draft_tables(spark, data_dir)
    )


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the stored tables with the valid draft rows and summarize all draft rows by outcome."""
    target_dir = create_scratch_folder(spark, "tables")
    jobs.import_tables(stored_tables(spark, data_dir), target_dir)
    return jobs.summarize_refresh_outcomes(
        jobs.refresh_tables(draft_tables(spark, data_dir), target_dir, QUERY_STAMP)
    )


def archive_settled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive settled orders dated before 2017 from a copy of the stored tables and return each order's location."""
    folders = {
        location: create_scratch_folder(spark, location)
        for location in ("live", "archive")
    }
    jobs.import_tables(stored_tables(spark, data_dir), folders["live"])
    blocked_orders = archive.archive_settled_orders(
        spark, **folders, cutoff=date(2017, 1, 1)
    )

    def summarize_orders(location: str) -> DataFrame:
        tables = Store(spark, folders[location]).tables()
        orders = tables.orders.select("order_ref", F.lit(location).alias("location"))
        for name, df in {
            "n_lines": tables.order_lines,
            "n_invoices": with_referenced_order(tables.invoices),
        }.items():
            orders = orders.join(
                df.groupBy("order_ref").agg(F.count("*").alias(name)),
                "order_ref",
                "left",
            )
        return orders.fillna(0)

    return union_of(map(summarize_orders, folders)).join(
        blocked_orders, "order_ref", "left"
    )
