"""Queries that merge a data folder's updates into a scratch copy of its stored tables."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import INVOICES, ORDERS, SUPPLIERS
from orderloom.plans.billing.orders import with_action, with_line_totals
from orderloom.plans.integrity.jobs import import_tables
from orderloom.plans.merge import jobs, paths
from orderloom.plans.merge.updates import UpdateMerge
from orderloom.plans.migration.rules import LINE_FIELDS
from orderloom.sources.data_folder import QUERY_STAMP, feed_updates, stored_tables
from orderloom.sources.scratch import create_scratch_folder


def upsert_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed supplier details, and return each supplier with its change type."""
    merged = jobs.upsert_suppliers(
        _build_merge(spark, data_dir), create_scratch_folder(spark, "tables")
    )
    return merged.select(*SUPPLIERS.columns, "change")


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and amended order headers, and return each order with its change type."""
    merged = jobs.upsert_orders(
        _build_merge(spark, data_dir), create_scratch_folder(spark, "tables")
    )
    return merged.select(*ORDERS.columns, "change")


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated order lines, and return each line with its change type."""
    merged = jobs.upsert_order_lines(
        _build_merge(spark, data_dir), create_scratch_folder(spark, "tables")
    )
    return merged.select(
        "order_ref", "ord_line_seq", "order_ref_line_id", *LINE_FIELDS, "change"
    )


def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new invoices and status changes, and return each invoice row with its change type."""
    merged = jobs.upsert_invoices(
        _build_merge(spark, data_dir), create_scratch_folder(spark, "tables")
    )
    return merged.select("inv_reference", "inv_seq", *INVOICES.values, "change")


def migrate_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all updates to all four tables at once, and summarize the result per order."""
    target = create_scratch_folder(spark, "tables")
    import_tables(stored_tables(spark, data_dir), target)
    tables = jobs.migrate_incrementally(
        feed_updates(spark, data_dir), target, QUERY_STAMP
    )
    orders = with_line_totals(
        tables.orders.select("order_ref", "supplier_id", "total_amount"), tables
    )
    return with_action(orders.drop("n_price_differences"), tables)


def supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated versions of each supplier's contact details."""
    return jobs.write_supplier_history(
        feed_updates(spark, data_dir), create_scratch_folder(spark, "history")
    )


def order_process_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each order process path found in the updates."""
    return paths.order_process_paths(feed_updates(spark, data_dir))


def _build_merge(spark: SparkSession, data_dir: str) -> UpdateMerge:
    return UpdateMerge(
        feed_updates(spark, data_dir), stored_tables(spark, data_dir), QUERY_STAMP
    )
