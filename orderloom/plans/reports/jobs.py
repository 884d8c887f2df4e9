"""Jobs that export reports as text. An export replaces the previous one of the same name."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from orderloom.model import REF_WIDTH, Tables
from orderloom.plans.reports import printed
from orderloom.plans.reports.flatten import flatten_to_feed
from orderloom.session import run_concurrently
from orderloom.sources.feed import write_feed_csv
from orderloom.sources.scratch import stage, stage_in_order
from orderloom.sources.store import Release, Store
from orderloom.sources.text_files import write_fixed_width

# Field widths for each report, excluding the last field, which is not padded.
FIELD_WIDTHS = {
    "order_invoice_summary": (18, 13, 30, 22, 17, 20, 22),
    "nth_highest_order": (18, 21, 20, 25, 15),
    "supplier_order_totals": (30, 25, 25, 25, 10),
}


def export_fixed_width(
    report: DataFrame, widths: Sequence[int], output: str, name: str
) -> str:
    """Publish a report as fixed-width text, preserving row order, and return the folder containing the files."""
    with Store(report.sparkSession, output).publishing() as release:
        write_fixed_width(report, widths, release.path(name))
    return release.path(name)


def export_order_invoice_summary(
    tables: Tables, output: str, ref_width: int = REF_WIDTH
) -> DataFrame:
    """Publish the summary of orders and invoices as text, and return its rows."""
    return _export_report(
        "order_invoice_summary",
        printed.order_invoice_summary(tables, ref_width),
        output,
    )


def export_nth_highest_order(tables: Tables, n: int, output: str) -> DataFrame:
    """Publish the order with the ``n``-th highest total as text, and return its row."""
    return _export_report(
        "nth_highest_order", printed.nth_highest_order(tables, n), output
    )


def export_supplier_order_totals(
    tables: Tables,
    date_from: date,
    date_to: date,
    output: str,
    legacy_phones: bool = False,
) -> DataFrame:
    """Publish the suppliers' totals for a date range as text, and return the rows."""
    report = printed.supplier_order_totals(tables, date_from, date_to, legacy_phones)
    return _export_report("supplier_order_totals", report, output)


def export_all_reports(
    tables: Tables,
    output: str,
    *,
    n: int,
    date_from: date,
    date_to: date,
    ref_width: int = REF_WIDTH
) -> Release:
    """Publish the three reports in a single release."""
    report_builders = {
        "order_invoice_summary": partial(
            printed.order_invoice_summary, tables, ref_width
        ),
        "nth_highest_order": partial(printed.nth_highest_order, tables, n),
        "supplier_order_totals": partial(
            printed.supplier_order_totals, tables, date_from, date_to
        ),
    }
    spark = tables.orders.sparkSession
    with Store(spark, output).publishing() as release:

        def write_report(name: str) -> None:
            write_fixed_width(
                report_builders[name](), FIELD_WIDTHS[name], release.path(name)
            )

        run_concurrently(
            spark, [partial(write_report, name) for name in report_builders]
        )
    return release


def export_feed(tables: Tables, output: str) -> DataFrame:
    """Publish the tables as the CSV dataset ``feed``, in the flat layout, and return the rows."""
    feed = stage(flatten_to_feed(tables))
    with Store(feed.sparkSession, output).publishing() as release:
        write_feed_csv(feed, release.path("feed"))
    return feed


def _export_report(name: str, report: DataFrame, output: str) -> DataFrame:
    staged_report = stage_in_order(report)
    export_fixed_width(staged_report, FIELD_WIDTHS[name], output, name)
    return staged_report
