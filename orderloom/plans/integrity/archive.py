"""Archive settled orders from the live tables, keeping orders that share invoices together."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import has_status
from orderloom.model import (
    INVOICES,
    ORDER_LINES,
    ORDERS,
    REF_WIDTH,
    TABLE_SPECS,
    Tables,
)
from orderloom.operators import connected_components, hot_keys, lookup, union_of
from orderloom.plans.billing.links import (
    find_line_hot_keys,
    join_invoices,
    with_referenced_order,
    join_orders,
)
from orderloom.plans.billing.orders import OK, with_action
from orderloom.sources.scratch import intermediates, stage
from orderloom.sources.store import Store

_ARCHIVED_TABLE_SPECS = (ORDERS, ORDER_LINES, INVOICES)


class SplitOrderError(Exception):
    """Raised before publishing if archiving would separate an order from any of its lines or invoice rows."""


def archive_settled_orders(
    spark: SparkSession,
    live: str,
    archive: str,
    cutoff: date,
    ref_width: int = REF_WIDTH,
) -> DataFrame:
    """Move settled orders with their lines and invoices from the ``live`` folder to the ``archive`` folder.

    An order is settled if it is closed, dated before ``cutoff`` and has nothing uninvoiced or pending.
    Orders linked by invoice rows move only if all are settled; blocked settled orders are returned
    with the blocking order in ``blocked_by``. Suppliers are copied, not moved.

    The archive is upserted by primary key and published first. A failure between the two publishes
    therefore loses no data, and a rerun completes the move without creating duplicates.
    """
    source = Store(spark, live)
    target = Store(spark, archive)
    tables = source.tables()
    with intermediates() as scope:
        links = stage(_build_invoice_order_links(tables, ref_width))
        orders = stage(_with_blockers(tables, links, cutoff, ref_width))
        archivable_orders = orders.filter(F.isnull("blocked_by"))
        if not archivable_orders.isEmpty() or not target.has(ORDERS.name):
            to_archive, retained = _split_archive_and_live(
                tables, links, archivable_orders
            )
            with source.publishing() as live_release, target.publishing() as archive_release:
                archive_release.write(_upsert_into_archive(target, to_archive))
                live_release.write(
                    {spec.name: retained[spec] for spec in _ARCHIVED_TABLE_SPECS}
                )
                _raise_if_orders_split(
                    to_archive,
                    retained.replace(
                        **{
                            spec.name: live_release.table(spec)
                            for spec in _ARCHIVED_TABLE_SPECS
                        }
                    ),
                )
        return scope.result(
            orders.filter(F.col("settled") & F.isnotnull("blocked_by")).select(
                "order_ref", "blocked_by"
            )
        )


def _build_invoice_order_links(tables: Tables, ref_width: int) -> DataFrame:
    """Pair each invoice key with every existing order that it references or whose lines reference it."""
    hot_orders, hot_invoices = find_line_hot_keys(tables.order_lines)
    line_links = join_invoices(
        tables.order_lines, tables.invoices, how="left_semi", hot=hot_invoices
    )
    line_links = join_orders(line_links, tables.orders, how="left_semi", hot=hot_orders)
    reference_links = join_orders(
        with_referenced_order(tables.invoices, ref_width),
        tables.orders,
        how="left_semi",
    )
    return union_of(
        df.select(*INVOICES.key, "order_ref") for df in (line_links, reference_links)
    ).distinct()


def _with_blockers(
    tables: Tables, links: DataFrame, cutoff: date, ref_width: int
) -> DataFrame:
    """Return each order with a ``settled`` flag and its component's lowest unsettled order as ``blocked_by``."""
    first_orders = links.groupBy(*INVOICES.key).agg(F.min("order_ref").alias("b"))
    components = connected_components(
        lookup(links, first_orders, INVOICES.key).withColumnRenamed("order_ref", "a")
    )
    is_settled = (
        (F.col("order_date") < cutoff.isoformat())
        & has_status("ord_status", "CLOSED")
        & (F.col("action") == OK)
    )
    orders = stage(
        with_action(tables.orders, tables, ref_width)
        .join(components.withColumnRenamed("node", "order_ref"), "order_ref", "left")
        .withColumns(
            {
                "settled": is_settled.eqNullSafe(True),
                "component": F.coalesce("component", "order_ref"),
            }
        )
        .select("order_ref", "supplier_id", "settled", "component")
    )
    blockers = (
        orders.filter(~F.col("settled"))
        .groupBy("component")
        .agg(F.min("order_ref").alias("blocked_by"))
    )
    return lookup(orders, blockers, "component")


def _split_archive_and_live(
    tables: Tables, links: DataFrame, archivable_orders: DataFrame
) -> tuple[Tables, Tables]:
    """Split the tables into rows to archive with ``archivable_orders`` and rows to retain."""
    invoice_keys = stage(
        join_orders(links, archivable_orders, how="left_semi")
        .select(*INVOICES.key)
        .distinct()
    )
    (hot_orders,) = hot_keys(tables.order_lines, "order_ref")

    def filter_tables(how: str, suppliers: DataFrame) -> Tables:
        return Tables(
            suppliers,
            tables.orders.join(archivable_orders, "order_ref", how),
            join_orders(
                tables.order_lines, archivable_orders, how=how, hot=hot_orders
            ).select(*tables.order_lines.columns),
            tables.invoices.join(invoice_keys, list(INVOICES.key), how),
        )

    referenced_suppliers = tables.suppliers.join(
        archivable_orders.select("supplier_id").distinct(), "supplier_id", "left_semi"
    )
    return filter_tables("left_semi", referenced_suppliers), filter_tables(
        "left_anti", tables.suppliers
    )


def _upsert_into_archive(archive: Store, to_archive: Tables) -> dict[str, DataFrame]:
    if not archive.has(ORDERS.name):
        return to_archive.by_name()
    existing = archive.tables()
    return {
        spec.name: existing[spec]
        .join(to_archive[spec], list(spec.key), "left_anti")
        .unionByName(to_archive[spec])
        for spec in TABLE_SPECS
    }


def _raise_if_orders_split(to_archive: Tables, retained: Tables) -> None:
    """Raise ``SplitOrderError`` if a line and its order or invoice row would end up in different stores."""
    for parent in ORDER_LINES.parents:
        key_occurrences = union_of(
            df.select(
                *parent.key, F.lit(side).alias("side"), F.lit(is_parent).alias("held")
            )
            for side, tables in enumerate((to_archive, retained))
            for df, is_parent in ((tables[parent], True), (tables.order_lines, False))
        )
        is_split = (F.min("side") < F.max("side")) & F.bool_or("held")
        if (
            violation := key_occurrences.groupBy(*parent.key)
            .agg(is_split.alias("parted"))
            .filter("parted")
            .first()
        ):
            raise SplitOrderError(
                f"{parent.name} {violation[:-1]} and its lines would end up apart"
            )
