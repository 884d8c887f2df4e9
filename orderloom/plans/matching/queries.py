"""Queries that run record matching on the stored tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import ORDERS, SUPPLIERS
from orderloom.plans.matching import groups, jobs, names
from orderloom.sources.data_folder import stored_tables
from orderloom.sources.scratch import create_scratch_folder


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier with its identity group and that group's total order amount."""
    return groups.supplier_identity_groups(stored_tables(spark, data_dir))


def consolidate_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicates into the lowest ID. Return every supplier with its merge target, evidence and new order count."""
    release = jobs.deduplicate_suppliers(
        stored_tables(spark, data_dir), create_scratch_folder(spark, "tables")
    )
    evidence_cols = ("merged_into", "matched_with", "name_distance", "shared")
    merged = release.read(jobs.MERGED_SUPPLIERS).select(
        "supplier_id", "supplier_name", *evidence_cols
    )
    all_suppliers = merged.unionByName(
        release.table(SUPPLIERS).select("supplier_id", "supplier_name"),
        allowMissingColumns=True,
    )
    order_counts = (
        release.table(ORDERS)
        .groupBy("supplier_id")
        .count()
        .toDF("supplier_id", "n_orders")
    )
    return all_suppliers.join(order_counts, "supplier_id", "left").fillna(0, "n_orders")


def cross_billed_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of orders that are linked by invoices and must be reconciled together."""
    return groups.cross_billed_order_groups(stored_tables(spark, data_dir))


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of suppliers whose names are within an edit distance of two."""
    return names.similar_supplier_names(stored_tables(spark, data_dir).suppliers)
