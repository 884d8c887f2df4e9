"""Jobs that merge duplicate supplier records and publish the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import ORDERS, SUPPLIERS, Tables
from orderloom.operators import lookup
from orderloom.plans.matching.firms import match_suppliers
from orderloom.sources.scratch import intermediates, stage
from orderloom.sources.store import Release, Store

MERGED_SUPPLIERS = "merged_suppliers"
SUPPLIERS_FOR_REVIEW = "suppliers_for_review"


def deduplicate_suppliers(tables: Tables, target: str) -> Release:
    """Merge duplicates found by :func:`match_suppliers` and publish uncertain matches as ``suppliers_for_review``."""
    with intermediates():
        matches = match_suppliers(tables.suppliers)
        return consolidate_suppliers(tables, matches.merges, target, matches.for_review)


def consolidate_suppliers(
    tables: Tables, groups: DataFrame, target: str, for_review: DataFrame | None = None
) -> Release:
    """Publish the deduplicated suppliers, and the orders remapped to the surviving supplier records.

    ``groups`` maps suppliers, each at most once, to the ``group_id`` of the surviving record. Removed
    duplicates are archived in ``merged_suppliers``, with ``merged_into`` and any other columns of ``groups``.
    """
    merges = stage(
        groups.filter(F.col("supplier_id") != F.col("group_id")).withColumnRenamed(
            "group_id", "merged_into"
        )
    )
    suppliers = tables.suppliers.join(merges, "supplier_id", "left_anti")
    survivors = merges.select(F.col("merged_into").alias("supplier_id")).distinct()
    if missing := survivors.join(suppliers, "supplier_id", "left_anti").first():
        raise ValueError(
            f"cannot merge into supplier {missing.supplier_id}, which is missing or is merged itself"
        )

    orders = lookup(tables.orders, merges, "supplier_id")
    orders = orders.withColumn("supplier_id", F.coalesce("merged_into", "supplier_id"))
    datasets = {
        SUPPLIERS.name: suppliers,
        ORDERS.name: orders.select(*tables.orders.columns),
        MERGED_SUPPLIERS: tables.suppliers.join(merges, "supplier_id"),
    }
    return Store(groups.sparkSession, target).publish(
        datasets
        if for_review is None
        else datasets | {SUPPLIERS_FOR_REVIEW: for_review}
    )
