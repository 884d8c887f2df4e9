"""The full reload, run on a data folder. Tables are written to a scratch folder and read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import empty_as_null
from orderloom.model import INVOICES, ORDER_LINES, ORDERS, SUPPLIERS, TableSpec
from orderloom.operators import lookup, union_of
from orderloom.plans.billing.orders import with_line_totals
from orderloom.plans.integrity.jobs import import_tables, table_totals
from orderloom.plans.migration import jobs
from orderloom.plans.migration.load import FeedLoad
from orderloom.plans.reports.jobs import FIELD_WIDTHS
from orderloom.plans.reports.queries import PERIOD_END, PERIOD_START, RANK
from orderloom.sources.data_folder import (
    QUERY_STAMP,
    extract_lines,
    order_feed,
    stored_tables,
)
from orderloom.sources.feed import parse_extract
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.store import Store


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier table from the feed."""
    return _load(SUPPLIERS, spark, data_dir).select(*SUPPLIERS.columns)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's headers as typed orders."""
    return _load(ORDERS, spark, data_dir).select(*ORDERS.columns)


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's lines, numbered and linked to their invoices."""
    lines = _load(ORDER_LINES, spark, data_dir)
    return lines.select(
        "order_ref", "ord_line_seq", "order_ref_line_id", *ORDER_LINES.values
    )


def load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed invoice row per invoiced line of the feed."""
    return _load(INVOICES, spark, data_dir).select(
        "inv_reference", "inv_seq", *INVOICES.values
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row that a migration rejects or skips, with the reason."""
    rejects = jobs.quarantine_rejects(
        order_feed(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )
    return rejects.select(
        "src_row",
        "target",
        empty_as_null("order_ref").alias("order_ref"),
        "reason",
        "fatal",
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals that account for every feed row and amount."""
    return FeedLoad(order_feed(spark, data_dir)).control_totals()


def migrate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the feed, and summarize the written tables per order."""
    tables = jobs.migrate(
        order_feed(spark, data_dir), create_scratch_folder(spark, "tables"), QUERY_STAMP
    )
    orders = lookup(
        tables.orders,
        tables.suppliers.select("supplier_id", "supplier_name"),
        "supplier_id",
    )
    return with_line_totals(orders, tables).select(
        "order_ref",
        "supplier_id",
        "supplier_name",
        "order_date",
        "total_amount",
        "n_lines",
        "line_total",
        "n_invoices",
        "invoice_total",
        *ORDERS.audit_columns,
    )


def migrate_feed_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict reload of the feed, then retry it without the fatal rows.

    The target starts as a copy of the stored tables. Returns its control totals after each attempt.
    """
    target = create_scratch_folder(spark, "tables")
    import_tables(stored_tables(spark, data_dir), target)
    feed = order_feed(spark, data_dir)
    attempt_totals = []
    for attempt in (1, 2):
        outcome, n_fatal = "published", 0
        try:
            jobs.migrate(feed, target, QUERY_STAMP, strict=True)
        except jobs.LoadRejectedError as exc:
            outcome, n_fatal = "refused", exc.n_fatal
            feed = jobs.drop_fatal_rows(feed, exc.rejects)
        attempt_totals.append(
            table_totals(Store(spark, target).tables()).select(
                F.lit(attempt).alias("attempt"),
                "table_name",
                F.lit(outcome).alias("outcome"),
                F.lit(n_fatal).cast("bigint").alias("n_fatal"),
                "n_rows",
                "amount_total",
            )
        )
    return union_of(attempt_totals)


def migrate_files_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the raw extract to the three text reports, and return their lines."""
    release = jobs.migrate_and_report(
        parse_extract(extract_lines(spark, data_dir)),
        create_scratch_folder(spark, "run"),
        QUERY_STAMP,
        n=RANK,
        date_from=PERIOD_START,
        date_to=PERIOD_END,
    )
    return union_of(
        spark.read.text(release.path(name)).select(
            F.lit(name).alias("report"), F.col("value").alias("line")
        )
        for name in FIELD_WIDTHS
    )


def _load(spec: TableSpec, spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_table(
        spec,
        order_feed(spark, data_dir),
        create_scratch_folder(spark, "tables"),
        QUERY_STAMP,
    )
