"""Streaming event correlation: match lines to their headers and invoices to their payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import micros_between, whole_seconds_between
from orderloom.functions.references import extract_order_ref
from orderloom.functions.text import empty_as_null, has_status
from orderloom.model import REF_WIDTH
from orderloom.operators import lookup
from orderloom.plans.feed.cleansing import is_line
from orderloom.sources.store import Store
from orderloom.streaming.upserts import (
    MicroBatch,
    KeyedTable,
    build_key_range_filter,
    start_upserts,
)

HEADER_GRACE_PERIOD = timedelta(hours=1)
PAYMENT_TERM = timedelta(weeks=2)

_FIRST_HEADERS = KeyedTable(
    "first_headers",
    ("parent_ref",),
    "parent_ref string, first_header_at timestamp",
    sorted_by="parent_ref",
)
_UNMATCHED_LINES = KeyedTable(
    "unmatched_lines",
    ("update_id",),
    "update_id bigint, parent_ref string, changed_at timestamp, first_header_at timestamp",
    sorted_by="parent_ref",
)
_PAYMENTS = KeyedTable(
    "payments",
    ("invoice_reference", "paid_at"),
    "invoice_reference string, paid_at timestamp",
    sorted_by="invoice_reference",
)
_INVOICES = KeyedTable(
    "invoice_states",
    ("invoice_reference",),
    "invoice_reference string, pending_at timestamp, paid_at timestamp",
    sorted_by="invoice_reference",
)
_EVENT_TIME_CLOCK = KeyedTable("clock", (), "latest_change timestamp")


def start_unmatched_lines(
    updates: DataFrame,
    orders: DataFrame,
    folder: str,
    interval: str | None = None,
    ref_width: int = REF_WIDTH,
) -> StreamingQuery:
    """Maintain a table of lines whose order is not in ``orders`` and has no header by the end of the grace period.

    The one-hour grace period is measured in event time (when each update was entered), so a header
    delivered days late still removes its lines from the table.
    """
    parent_ref = F.when(is_line(), extract_order_ref("order_ref", ref_width)).otherwise(
        F.col("order_ref")
    )
    events_df = updates.select(
        "update_id",
        empty_as_null(parent_ref).alias("parent_ref"),
        "changed_at",
        is_line().alias("is_line"),
    )
    stored_orders_df = orders.select(F.col("order_ref").alias("parent_ref"))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df = batch.reuse(batch_df)
        headers_df = batch_df.filter(
            ~F.col("is_line") & F.isnotnull("parent_ref")
        ).select("parent_ref", "changed_at")
        first_headers_df = batch.reuse(
            batch.before(_FIRST_HEADERS, matching=batch_df.select("parent_ref"))
            .union(headers_df)
            .groupBy("parent_ref")
            .agg(F.min("first_header_at").alias("first_header_at"))
        )
        batch.upsert(_FIRST_HEADERS, first_headers_df)

        candidate_orders_df = stored_orders_df.filter(
            build_key_range_filter(batch_df, "parent_ref")
        )
        matched_orders_df = candidate_orders_df.join(
            batch_df.select("parent_ref").distinct(), "parent_ref", "left_semi"
        )
        new_lines_df = lookup(
            batch_df.filter("is_line"), matched_orders_df, "parent_ref", "left_anti"
        )
        stored_unmatched_df = batch.before(
            _UNMATCHED_LINES, matching=headers_df.select("parent_ref")
        ).withColumn("listed", F.lit(True))
        lines_df = (
            new_lines_df.unionByName(stored_unmatched_df, allowMissingColumns=True)
            .groupBy("update_id", "parent_ref", "changed_at")
            .agg(F.bool_or("listed").alias("listed"))
        )
        is_matched = F.isnotnull("first_header_at") & ~_exceeds_duration(
            HEADER_GRACE_PERIOD, "changed_at", "first_header_at"
        )
        changes_df = lookup(
            batch.reuse(lines_df), first_headers_df, "parent_ref"
        ).filter(F.col("listed") | ~is_matched)
        batch.upsert(_UNMATCHED_LINES, changes_df, delete_if=is_matched)

    return start_upserts(events_df, process_batch, folder, interval)


def read_unmatched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the currently unmatched lines, with the timestamp of their order's first header, if any."""
    return _UNMATCHED_LINES.read(spark, Store(spark, folder).releases())


def start_invoice_settlement(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the earliest pending time and the first payment at or after it for each full invoice reference.

    All payment times are retained because a late update can move the pending time before any of them.
    """
    is_invoiced = is_line() & (F.col("invoice_reference") != "")
    events_df = updates.select(
        "invoice_reference",
        "changed_at",
        (is_invoiced & has_status("invoice_status", "PENDING")).alias("pending"),
        (is_invoiced & has_status("invoice_status", "PAID")).alias("paid"),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df = batch.reuse(batch_df)
        event_times_df = batch.before(_EVENT_TIME_CLOCK).union(
            batch_df.select("changed_at")
        )
        batch.upsert(
            _EVENT_TIME_CLOCK,
            event_times_df.agg(F.max("latest_change").alias("latest_change")),
        )

        affected_keys_df = batch_df.filter(F.col("pending") | F.col("paid")).select(
            "invoice_reference"
        )
        payments_df = batch_df.filter("paid").select(
            "invoice_reference", F.col("changed_at").alias("paid_at")
        )
        batch.upsert(_PAYMENTS, payments_df.distinct())

        pending_df = batch.reuse(
            batch.before(_INVOICES, matching=affected_keys_df)
            .drop("paid_at")
            .union(batch_df.filter("pending").select("invoice_reference", "changed_at"))
            .groupBy("invoice_reference")
            .agg(F.min("pending_at").alias("pending_at"))
        )
        all_payments_df = batch.reuse(
            payments_df.union(batch.before(_PAYMENTS, matching=affected_keys_df))
        )
        settled_df = (
            lookup(all_payments_df, pending_df, "invoice_reference", "inner")
            .filter(F.col("paid_at") >= F.col("pending_at"))
            .groupBy("invoice_reference")
            .agg(F.min("paid_at").alias("paid_at"))
        )
        batch.upsert(
            _INVOICES, pending_df.join(settled_df, "invoice_reference", "left")
        )

    return start_upserts(events_df, process_batch, folder, interval)


def read_invoice_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Read all invoices that were ever pending, flagging those pending for more than two weeks as overdue.

    An unpaid invoice's age is computed from the feed's latest event time, so it can become overdue
    without its row being rewritten.
    """
    releases = Store(spark, folder).releases()
    max_event_time = _EVENT_TIME_CLOCK.read(spark, releases).scalar()
    return _INVOICES.read(spark, releases).withColumns(
        {
            "seconds_to_pay": whole_seconds_between("pending_at", "paid_at"),
            "overdue": _exceeds_duration(
                PAYMENT_TERM, "pending_at", F.coalesce("paid_at", max_event_time)
            ),
        }
    )


def _exceeds_duration(
    duration: timedelta, start: Column | str, end: Column | str
) -> Column:
    return micros_between(start, end) > duration // timedelta(microseconds=1)
