"""Command-line interface. Exits with status 1 if a load is rejected or a check finds violations."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import QUERIES
from orderloom.model import ORDERS, REF_WIDTH, LoadStamp
from orderloom.plans.billing import payments
from orderloom.plans.billing.orders import with_action
from orderloom.plans.feed.jobs import stage_extract
from orderloom.plans.integrity import jobs as integrity
from orderloom.plans.integrity.archive import archive_settled_orders
from orderloom.plans.integrity.checks import count_violations
from orderloom.plans.merge.jobs import migrate_incrementally
from orderloom.plans.migration import jobs as migration
from orderloom.plans.reports import jobs as reports
from orderloom.plans.reports.ranking import with_invoice_list
from orderloom.session import get_session
from orderloom.sources.data_folder import draft_tables, stored_tables
from orderloom.sources.feed import FEED_FORMATS, read_extract, read_feed, read_updates
from orderloom.sources.store import Store
from orderloom.streaming import intake, totals, tracking
from orderloom.streaming.source import read_update_stream

# Streaming job name -> (start function, output table reader, extra option names).
_STREAMS = {
    "ingest": (intake.start_feed_ingest, intake.read_cleaned_updates, ()),
    "health": (intake.start_feed_health, intake.read_feed_health, ()),
    "order-actions": (
        totals.start_order_actions,
        totals.read_order_actions,
        ("ref_width",),
    ),
    "supplier-totals": (
        totals.start_supplier_totals,
        totals.read_supplier_totals,
        ("ref_width",),
    ),
    "unmatched-lines": (
        tracking.start_unmatched_lines,
        tracking.read_unmatched_lines,
        ("ref_width", "orders"),
    ),
    "settlement": (
        tracking.start_invoice_settlement,
        tracking.read_invoice_settlement,
        (),
    ),
}

_ARGUMENT_SPECS = {
    "feed": {"help": "file or folder with the feed"},
    "updates": {"help": "Parquet file or folder with the updates"},
    "tables": {"help": "folder in which the four tables are published"},
    "output": {"help": "folder in which the result is published"},
    "archive": {"help": "folder in which the archived orders are published"},
    "data_dir": {"help": "data folder, laid out as the README describes"},
    "order_ref": {"help": "the order's reference"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(_STREAMS)},
    "--tables": {"help": "folder with the stored orders; needed by unmatched-lines"},
    "--output": {
        "help": "publish the whole result here instead of showing its first rows"
    },
    "--format": {
        "choices": FEED_FORMATS,
        "default": "csv",
        "help": "default: %(default)s",
    },
    "--strict": {
        "action": "store_true",
        "help": "change nothing if any row breaks a rule",
    },
    "--ref-width": {
        "type": int,
        "default": REF_WIDTH,
        "help": "length of an order reference; default: %(default)s",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it says otherwise; default: now",
    },
    "--user": {"help": "default: the user who runs the job"},
    "-n": {"type": int, "required": True, "help": "which highest order to report"},
    "--from": {
        "type": date.fromisoformat,
        "required": True,
        "dest": "date_from",
        "help": "first day, as YYYY-MM-DD",
    },
    "--to": {
        "type": date.fromisoformat,
        "required": True,
        "dest": "date_to",
        "help": "last day, as YYYY-MM-DD",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first order date to keep, as YYYY-MM-DD",
    },
    "--legacy-phones": {
        "action": "store_true",
        "help": "spell 8-digit numbers as older reports did",
    },
    "--every": {
        "help": "keep running with a batch every interval, like '5 minutes'; default: catch up and stop"
    },
    "--keep": {
        "type": int,
        "default": 2,
        "help": "versions of each dataset to keep; default: %(default)s",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting",
    },
}
_LOAD_OPTIONS = ("--ref-width", "--load-time", "--user")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = get_session(
        f"orderloom {args.command}",
        dict(setting.split("=", 1) for setting in args.conf),
    )
    try:
        return args.run(spark, args) or 0
    except (migration.LoadRejectedError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Migrate, validate and report purchase orders."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])

    add_command("stage", _stage, "feed", "output", "--format")
    add_command("dry-run", _dry_run, "feed", "output", "--format", "--ref-width")
    add_command(
        "migrate", _migrate, "feed", "tables", "--format", "--strict", *_LOAD_OPTIONS
    )
    add_command("merge", _merge, "updates", "tables", *_LOAD_OPTIONS)
    add_command("adopt", _adopt, "data_dir", "tables")
    add_command("refresh", _refresh, "data_dir", "tables", *_LOAD_OPTIONS)
    add_command("clear", _clear, "tables")
    add_command("archive", _archive, "tables", "archive", "--before", "--ref-width")
    add_command("payment-run", _payment_run, "tables", "output", "--ref-width")
    add_command("order", _order, "tables", "order_ref", "--ref-width")
    add_command("check", _check, "tables", "--ref-width")
    add_command("summary", _summary, "tables", "output", "--ref-width")
    add_command("nth-order", _nth_order, "tables", "output", "-n")
    add_command(
        "supplier-totals",
        _supplier_totals,
        "tables",
        "output",
        "--from",
        "--to",
        "--legacy-phones",
    )
    add_command("flatten", _flatten, "tables", "output")
    add_command(
        "run",
        _run,
        "feed",
        "output",
        "--format",
        "-n",
        "--from",
        "--to",
        *_LOAD_OPTIONS,
    )
    add_command(
        "stream",
        _stream,
        "stream",
        "updates",
        "output",
        "--tables",
        "--every",
        "--ref-width",
    )
    add_command("query", _query, "query", "data_dir", "--output")
    add_command("superseded", _superseded, "output", "--keep")
    return parser


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse raw feed files into a staging table and quarantine malformed lines."""
    extract = stage_extract(read_extract(spark, args.feed, args.format), args.output)
    print(
        f"{extract.records.count()} records, {extract.malformed.count()} malformed lines"
    )
    print(Store(spark, args.output).path("staged_feed"))


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the four tables with the contents of a full feed."""
    feed_df = _feed(spark, args, args.tables, args.strict)
    tables = migration.migrate(
        feed_df, args.tables, _stamp(spark, args), args.ref_width, args.strict
    )
    integrity.table_totals(tables).show()


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the rows that a migration would reject, without loading any tables."""
    rejects_df = migration.quarantine_rejects(
        _feed(spark, args, args.output), args.output, args.ref_width
    )
    rejects_df.groupBy("target", "reason", "fatal").count().show()
    print(Store(spark, args.output).path(migration.REJECTS_DATASET))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a batch of updates to the four tables."""
    tables = migrate_incrementally(
        read_updates(spark, args.updates),
        args.tables,
        _stamp(spark, args),
        args.ref_width,
    )
    integrity.table_totals(tables).show()


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the stored tables of a data folder unchanged."""
    integrity.table_totals(
        integrity.import_tables(
            stored_tables(spark, args.data_dir), args.tables
        ).tables()
    ).show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the four tables with the valid rows of a data folder's draft tables."""
    draft = draft_tables(spark, args.data_dir)
    integrity.summarize_refresh_outcomes(
        integrity.refresh_tables(
            draft, args.tables, _stamp(spark, args), args.ref_width
        )
    ).show()


def _clear(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the four tables with empty ones."""
    integrity.clear_tables(spark, args.tables)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move settled orders with their lines and invoices to an archive."""
    blocked_df = archive_settled_orders(
        spark, args.tables, args.archive, args.before, args.ref_width
    )
    integrity.table_totals(Store(spark, args.archive).tables()).show()
    print(
        f"{blocked_df.count()} settled orders stay because they share invoices with unsettled ones"
    )


def _payment_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Propose which pending invoices to pay, and list those that are blocked."""
    proposal = payments.propose_payment_run(
        Store(spark, args.tables).tables(), args.output, args.ref_width
    )
    print(
        *map(proposal.path, (payments.TOTALS, payments.ITEMS, payments.BLOCKED)),
        sep="\n",
    )


def _order(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one order with its invoices and the action to take."""
    tables = Store(spark, args.tables).tables()
    order_df = tables.orders.filter(tables.orders["order_ref"] == args.order_ref)
    with_invoice_list(with_action(order_df, tables, args.ref_width), tables).show(
        truncate=False, vertical=True
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count the violations of each constraint in the four tables."""
    violations = count_violations(Store(spark, args.tables).tables(), args.ref_width)
    for rule, count in violations.items():
        print(rule, count)
    return 1 if violations else 0


def _summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each order with its invoices and the action to take."""
    reports.export_order_invoice_summary(
        Store(spark, args.tables).tables(), args.output, args.ref_width
    )
    print(Store(spark, args.output).path("order_invoice_summary"))


def _nth_order(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the order with the Nth-highest total."""
    reports.export_nth_highest_order(
        Store(spark, args.tables).tables(), args.n, args.output
    )
    print(Store(spark, args.output).path("nth_highest_order"))


def _supplier_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each supplier's orders and total in a period."""
    tables = Store(spark, args.tables).tables()
    reports.export_supplier_order_totals(
        tables, args.date_from, args.date_to, args.output, args.legacy_phones
    )
    print(Store(spark, args.output).path("supplier_order_totals"))


def _flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the four tables as a CSV feed."""
    reports.export_feed(Store(spark, args.tables).tables(), args.output)
    print(Store(spark, args.output).path("feed"))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate a feed and export all three reports."""
    release = migration.migrate_and_report(
        read_extract(spark, args.feed, args.format),
        args.output,
        _stamp(spark, args),
        n=args.n,
        date_from=args.date_from,
        date_to=args.date_to,
        ref_width=args.ref_width,
    )
    print(*map(release.path, reports.FIELD_WIDTHS), sep="\n")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that maintains a table from incoming updates."""
    start_query, read_output, option_names = _STREAMS[args.stream]
    options = {"ref_width": args.ref_width} if "ref_width" in option_names else {}
    if "orders" in option_names:
        if not args.tables:
            raise SystemExit(f"{args.stream} needs --tables")
        options["orders"] = Store(spark, args.tables).table(ORDERS)
    updates_df = read_update_stream(spark, args.updates)
    start_query(
        updates_df, folder=args.output, interval=args.every, **options
    ).awaitTermination()
    read_output(spark, args.output).show(truncate=60)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded paths in an output folder without deleting them."""
    for path in Store(spark, args.output).superseded(args.keep):
        print(path)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data folder."""
    result_df = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        print(
            Store(spark, args.output).publish({args.query: result_df}).path(args.query)
        )
    else:
        result_df.show(truncate=60)


def _feed(
    spark: SparkSession, args: argparse.Namespace, output_dir: str, strict: bool = False
) -> DataFrame:
    """Read the feed to load. CSV is first staged in ``output_dir`` so that it is parsed only once."""
    if args.format == "parquet":
        return read_feed(spark, args.feed)
    extract = stage_extract(read_extract(spark, args.feed, args.format), output_dir)
    if strict:
        migration.raise_if_malformed(extract)
    return extract.records


def _stamp(spark: SparkSession, args: argparse.Namespace) -> LoadStamp:
    default_stamp = LoadStamp.now(spark)
    load_time = args.load_time or default_stamp.at
    return LoadStamp(
        load_time if load_time.tzinfo else load_time.replace(tzinfo=UTC),
        args.user or default_stamp.by,
    )
