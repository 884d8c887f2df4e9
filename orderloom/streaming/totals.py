"""Incremental counts and sums over the latest version of each header or line.

A new version must retract the previous version's contribution, which a streaming aggregation cannot
do. Instead, each batch looks up the versions it replaces and applies deltas to the affected groups.
Groups are never recomputed from scratch, regardless of their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.amounts import parse_amount, sum_or_zero
from orderloom.functions.dates import parse_date
from orderloom.functions.references import extract_invoice_order_ref, extract_order_ref
from orderloom.functions.text import empty_as_null
from orderloom.model import AMOUNT_TYPE, REF_WIDTH, TOTAL_TYPE, VERSION_COLUMNS
from orderloom.plans.billing.links import is_pending
from orderloom.plans.billing.orders import required_action
from orderloom.plans.feed.cleansing import is_line
from orderloom.sources.store import Store
from orderloom.streaming.upserts import MicroBatch, KeyedTable, start_upserts

_VERSION_COLUMNS_DDL = "order_ref string, changed_at timestamp, update_id bigint"
_LINES = KeyedTable(
    "current_lines",
    ("order_ref",),
    f"{_VERSION_COLUMNS_DDL}, uninvoiced boolean, pending_for string",
    sorted_by="order_ref",
)
_HEADERS = KeyedTable(
    "current_headers",
    ("order_ref",),
    f"{_VERSION_COLUMNS_DDL}, supplier_name string, month_start date, amount {AMOUNT_TYPE}",
    sorted_by="order_ref",
)
_ACTIONS = KeyedTable(
    "order_actions",
    ("order_ref",),
    "order_ref string, n_lines bigint, n_uninvoiced bigint, n_pending bigint, action string",
    sorted_by="order_ref",
)
_TOTALS = KeyedTable(
    "supplier_totals",
    ("supplier_name", "month_start"),
    f"supplier_name string, month_start date, n_orders bigint, order_total {TOTAL_TYPE}",
    sorted_by="supplier_name",
)


def start_order_actions(
    updates: DataFrame,
    folder: str,
    interval: str | None = None,
    ref_width: int = REF_WIDTH,
) -> StreamingQuery:
    """Maintain each order's required action as its lines are added, invoiced and paid."""
    lines_df = updates.filter(is_line() & (F.col("order_ref") != "")).select(
        "order_ref",
        *VERSION_COLUMNS,
        empty_as_null("invoice_reference").isNull().alias("uninvoiced"),
        F.when(
            is_pending("invoice_status"),
            extract_invoice_order_ref("invoice_reference", ref_width),
        ).alias("pending_for"),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        changelog_df = _upsert_latest_versions(batch, _LINES, batch_df)
        sign = F.col("sign")
        line_deltas_df = changelog_df.select(
            extract_order_ref("order_ref", ref_width).alias("order_ref"),
            sign.alias("n_lines"),
            F.when(F.col("uninvoiced"), sign).alias("n_uninvoiced"),
        )
        pending_deltas_df = changelog_df.select(
            F.col("pending_for").alias("order_ref"), sign.alias("n_pending")
        ).dropna()
        counts_df = _group_with_stored_rows(
            batch,
            _ACTIONS,
            line_deltas_df.unionByName(pending_deltas_df, allowMissingColumns=True),
        ).agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_lines", "n_uninvoiced", "n_pending")
            )
        )
        actions_df = counts_df.withColumn(
            "action", required_action(F.col("n_uninvoiced") > 0, F.col("n_pending") > 0)
        )
        batch.upsert(
            _ACTIONS, actions_df, delete_if=F.col("n_lines") + F.col("n_pending") == 0
        )

    return start_upserts(lines_df, process_batch, folder, interval)


def read_order_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current order actions. Orders referenced only by invoices are excluded until they have a line."""
    return _ACTIONS.read(spark, Store(spark, folder).releases()).filter(
        F.col("n_lines") > 0
    )


def start_supplier_totals(
    updates: DataFrame,
    folder: str,
    interval: str | None = None,
    ref_width: int = REF_WIDTH,
) -> StreamingQuery:
    """Maintain order counts and totals per supplier and month as headers are added and updated."""
    headers_df = updates.filter(
        ~is_line() & F.length("order_ref").between(1, ref_width)
    ).select(
        "order_ref",
        *VERSION_COLUMNS,
        empty_as_null("supplier_name").alias("supplier_name"),
        F.trunc(parse_date("order_date"), "month").alias("month_start"),
        parse_amount("order_total_amount").alias("amount"),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        sign = F.col("sign")
        deltas_df = _upsert_latest_versions(batch, _HEADERS, batch_df).select(
            *_TOTALS.key,
            sign.alias("n_orders"),
            (sign * F.col("amount")).alias("order_total"),
        )
        totals_df = _group_with_stored_rows(batch, _TOTALS, deltas_df).agg(
            F.sum("n_orders").alias("n_orders"),
            sum_or_zero("order_total").alias("order_total"),
        )
        batch.upsert(_TOTALS, totals_df, delete_if=F.col("n_orders") == 0)

    return start_upserts(headers_df, process_batch, folder, interval)


def read_supplier_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current totals. Supplier-month groups with no remaining orders are omitted."""
    return _TOTALS.read(spark, Store(spark, folder).releases())


def _upsert_latest_versions(
    batch: MicroBatch, table: KeyedTable, updates_df: DataFrame
) -> DataFrame:
    """Upsert the latest version of each key in ``updates_df`` and return a changelog.

    New versions have ``sign`` 1, and the versions they replace have ``sign`` -1. Duplicate and stale
    updates are ignored and produce no changelog rows.
    """
    updates_df = batch.reuse(updates_df)
    version = F.struct(
        *VERSION_COLUMNS,
        *(
            name
            for name in updates_df.columns
            if name not in VERSION_COLUMNS + table.key
        ),
    )
    stored_df = batch.before(table, matching=updates_df.select(*table.key))
    changes_df = batch.reuse(
        updates_df.select(*table.key, version.alias("new"))
        .unionByName(
            stored_df.select(*table.key, version.alias("old")), allowMissingColumns=True
        )
        .groupBy(*table.key)
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .filter(F.isnull("old") | (F.col("new") > F.col("old")))
    )
    batch.upsert(table, changes_df.select(*table.key, "new.*"))
    changelog_df = changes_df.select(
        *table.key, F.explode(F.expr("map(1, new, -1, old)")).alias("sign", "version")
    )
    return changelog_df.filter(F.isnotnull("version")).select(
        *table.key, "version.*", "sign"
    )


def _group_with_stored_rows(
    batch: MicroBatch, table: KeyedTable, deltas_df: DataFrame
) -> GroupedData:
    """Union the deltas with the matching stored rows and group by the table's key."""
    stored_df = batch.before(table, matching=deltas_df.select(*table.key))
    return deltas_df.unionByName(stored_df, allowMissingColumns=True).groupBy(
        *table.key
    )
