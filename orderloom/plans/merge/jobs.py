"""Jobs that apply a batch of updates.

An ``upsert_`` job publishes the merged table together with the tables it references, so foreign keys
hold in every release. It returns that table with a ``change`` column, which is also persisted.
Rejected updates go to ``update_rejects`` with their reasons, and the versions of applied updates go
to ``applied_versions``. All jobs are safe to rerun, including after an interruption.
"""

from pyspark.sql import DataFrame

from orderloom.model import (
    INVOICES,
    ORDER_LINES,
    ORDERS,
    REF_WIDTH,
    SUPPLIERS,
    TABLE_SPECS,
    LoadStamp,
    Tables,
)
from orderloom.plans.merge.history import supplier_history
from orderloom.plans.merge.updates import APPLIED_VERSIONS_SCHEMA, UpdateMerge
from orderloom.sources.scratch import intermediates
from orderloom.sources.store import Release, Store

REJECTS_DATASET = "update_rejects"
APPLIED_VERSIONS_DATASET = "applied_versions"


def prepare_merge(
    updates: DataFrame, target: str, stamp: LoadStamp, ref_width: int = REF_WIDTH
) -> UpdateMerge:
    """Prepare to merge ``updates`` into ``target``, using the versions applied there since the last full reload."""
    store = Store(updates.sparkSession, target)
    applied = None
    for release in reversed(store.releases()):
        if release.has(APPLIED_VERSIONS_DATASET):
            applied = store.spark.read.schema(APPLIED_VERSIONS_SCHEMA).parquet(
                release.path(APPLIED_VERSIONS_DATASET)
            )
        if applied is not None or all(release.has(spec.name) for spec in TABLE_SPECS):
            break
    return UpdateMerge(updates, store.tables(), stamp, ref_width, applied)


def upsert_suppliers(merge: UpdateMerge, target: str) -> DataFrame:
    """Publish the merged suppliers to ``target``."""
    return _publish(
        merge, target, merge.rejected_suppliers(), suppliers=merge.suppliers
    ).read(SUPPLIERS.name)


def upsert_orders(merge: UpdateMerge, target: str) -> DataFrame:
    """Publish the merged orders to ``target``."""
    rejects = merge.rejected_suppliers().union(merge.rejected_headers())
    return _publish(
        merge, target, rejects, suppliers=merge.suppliers, orders=merge.orders
    ).read(ORDERS.name)


def upsert_order_lines(merge: UpdateMerge, target: str) -> DataFrame:
    """Publish the merged lines to ``target``, leaving the invoices and the foreign keys to them unchanged."""
    tables = {
        "suppliers": merge.suppliers,
        "orders": merge.orders,
        "order_lines": merge.order_lines_with_stored_links,
    }
    return _publish(merge, target, merge.rejects(), **tables).read(ORDER_LINES.name)


def upsert_invoices(merge: UpdateMerge, target: str) -> DataFrame:
    """Publish the merged invoices to ``target``, with the merged lines referencing them."""
    return _publish(merge, target, merge.rejects(), **merge.tables().by_name()).read(
        INVOICES.name
    )


def migrate_incrementally(
    updates: DataFrame, target: str, stamp: LoadStamp, ref_width: int = REF_WIDTH
) -> Tables:
    """Apply ``updates`` to the four tables in ``target`` in a single release, and return the new tables."""
    with intermediates(), Store(updates.sparkSession, target).publishing() as release:
        merge = prepare_merge(updates, target, stamp, ref_width)
        tables = {
            name: df.drop("change") for name, df in merge.tables().by_name().items()
        }
        release.write(_build_datasets(merge, merge.rejects(), tables))
    return release.tables()


def write_supplier_history(updates: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return ``supplier_history``, the effective-dated versions of each supplier's details."""
    with intermediates():
        release = Store(updates.sparkSession, output_dir).publish(
            {"supplier_history": supplier_history(updates)}
        )
    return release.read("supplier_history")


def _build_datasets(
    merge: UpdateMerge, rejects: DataFrame, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    merged_specs = (spec for spec in TABLE_SPECS if spec.name in tables)
    return tables | {
        REJECTS_DATASET: rejects,
        APPLIED_VERSIONS_DATASET: merge.applied_versions(*merged_specs),
    }


def _publish(
    merge: UpdateMerge, target: str, rejects: DataFrame, **tables: DataFrame
) -> Release:
    return Store(rejects.sparkSession, target).publish(
        _build_datasets(merge, rejects, tables)
    )
