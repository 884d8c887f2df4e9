"""Jobs that reload the stored tables from a full feed.

Every job writes a new release of its target folder and publishes it atomically. A job that is
interrupted or rejected leaves the existing tables in place, and is safe to rerun.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import (
    INVOICES,
    ORDER_LINES,
    ORDERS,
    REF_WIDTH,
    SUPPLIERS,
    TABLE_SPECS,
    LoadStamp,
    Tables,
    TableSpec,
)
from orderloom.operators import KeyFilter, compacted, spread_if_small
from orderloom.plans.feed.jobs import stage_extract
from orderloom.plans.integrity.checks import count_violations
from orderloom.plans.migration.load import FeedLoad
from orderloom.plans.reports.jobs import export_all_reports
from orderloom.sources.feed import Extract
from orderloom.sources.scratch import ScratchScope, intermediates, stage
from orderloom.sources.store import Release, Store

_log = logging.getLogger(__name__)

REJECTS_DATASET = "feed_rejects"


class LoadRejectedError(Exception):
    """Raised when a strict load finds invalid rows. The stored tables are left unchanged.

    ``broken_rules`` counts rows per ``table:reason``, ``n_fatal`` counts the rows that violate at
    least one rule, and ``rejects`` lists them with their raw text.
    """

    def __init__(self, broken_rules: dict[str, int], n_fatal: int, rejects: DataFrame):
        super().__init__(
            f"load refused: {n_fatal} feed rows break a rule ({_format_rule_counts(broken_rules)})"
        )
        self.broken_rules = broken_rules
        self.n_fatal = n_fatal
        self.rejects = rejects


class ConstraintViolationError(Exception):
    """Raised when newly written tables violate a constraint. The tables are not published."""


class TableInUseError(Exception):
    """Raised when a table cannot be reloaded on its own because stored rows reference its current ids."""


def migrate(
    feed: DataFrame,
    target: str,
    stamp: LoadStamp,
    ref_width: int = REF_WIDTH,
    strict: bool = False,
) -> Tables:
    """Replace the four tables in ``target`` with the contents of ``feed``, and return them.

    Rows that cannot be loaded go to the dataset ``feed_rejects`` with their reasons. With ``strict``,
    any reject other than an orphan raises :class:`LoadRejectedError` before anything is written. The
    written tables are checked against all constraints before they are published.
    """
    with intermediates() as scope, Store(
        feed.sparkSession, target
    ).publishing() as release:
        _log.info("assessing the feed")
        load = FeedLoad(feed, ref_width)
        if strict:
            _raise_if_fatal_rows(load.fatal_rejects(), scope)
        rejects = load.rejects()
        _log.info("numbering lines and invoices, and writing to %s", release.folder)
        stamped_tables = {
            spec.name: stamp.apply(df, spec) for spec, df in load.tables().with_specs()
        }
        release.write(stamped_tables | {REJECTS_DATASET: rejects})
        _log.info("checking the written tables")
        tables = release.tables()
        if violations := count_violations(tables, ref_width):
            raise ConstraintViolationError(_format_rule_counts(violations))
    return tables


def load_table(
    spec: TableSpec,
    feed: DataFrame,
    target: str,
    stamp: LoadStamp,
    ref_width: int = REF_WIDTH,
) -> DataFrame:
    """Replace one table in ``target`` and return it; rejected rows go to ``<table>_rejects``.

    A load reassigns ids and sequence numbers, so it raises :class:`TableInUseError` if ``target`` has a table
    that references this one. Any tables in ``target`` that this one depends on are reloaded with it.
    """
    store = Store(feed.sparkSession, target)
    existing = {other for other in TABLE_SPECS if store.has(other.name)}
    to_reload = {spec} | (existing & _ancestors(spec))
    if dependents := sorted(
        other.name for other in existing - to_reload if to_reload & set(other.parents)
    ):
        raise TableInUseError(
            f"{', '.join(dependents)} in {target} would refer to replaced rows; migrate the whole feed instead"
        )

    with intermediates():
        load = FeedLoad(feed, ref_width)
        get_rejects = {
            SUPPLIERS: load.rejected_suppliers,
            ORDERS: load.rejected_headers,
            ORDER_LINES: load.rejected_lines,
            INVOICES: lambda: load.rejected_lines().filter(
                F.col("invoice_reference") != ""
            ),
        }[spec]
        tables = {
            other.name: stamp.apply(getattr(load, other.name), other)
            for other in to_reload
        }
        return store.publish(
            tables | {f"{spec.name}_rejects": compacted(get_rejects())}
        ).table(spec)


def quarantine_rejects(
    feed: DataFrame, output: str, ref_width: int = REF_WIDTH
) -> DataFrame:
    """Dry-run a migration: publish and return the rows it would reject, without loading any tables."""
    with intermediates():
        return (
            Store(feed.sparkSession, output)
            .publish({REJECTS_DATASET: FeedLoad(feed, ref_width).rejects()})
            .read(REJECTS_DATASET)
        )


def drop_fatal_rows(feed: DataFrame, rejects: DataFrame) -> DataFrame:
    """Drop the fatal rows from a rejected feed so it can be resubmitted. The result still reads from ``feed``."""
    fatal_keys = rejects.filter("fatal").select("src_row")
    flagged = KeyFilter(fatal_keys).mark(spread_if_small(feed, "src_row"), "_suspect")
    false_positives = stage(
        flagged.filter("_suspect").join(fatal_keys, "src_row", "left_anti")
    )
    return (
        flagged.filter(~F.col("_suspect")).unionByName(false_positives).drop("_suspect")
    )


def raise_if_malformed(extract: Extract) -> None:
    """Raise :class:`LoadRejectedError` if an extract has malformed lines, which a strict load must not skip."""
    if n_malformed := extract.malformed.count():
        raise LoadRejectedError(
            {"extract:malformed_line": n_malformed}, n_malformed, extract.malformed
        )


def migrate_and_report(
    extract: Extract,
    output: str,
    stamp: LoadStamp,
    *,
    n: int,
    date_from: date,
    date_to: date,
    ref_width: int = REF_WIDTH,
) -> Release:
    """Run the full pipeline: stage an extract, migrate it, and export the three reports from the new tables.

    Everything is published in ``output``. Returns the release that holds the reports.
    """
    tables = migrate(stage_extract(extract, output).records, output, stamp, ref_width)
    return export_all_reports(
        tables, output, n=n, date_from=date_from, date_to=date_to, ref_width=ref_width
    )


def _ancestors(spec: TableSpec) -> set[TableSpec]:
    return set(spec.parents).union(*map(_ancestors, spec.parents))


def _raise_if_fatal_rows(fatal_rows: DataFrame, scope: ScratchScope) -> None:
    # The rollup gives one count per rule, plus the grand total under the null key.
    counts = dict(
        fatal_rows.rollup(F.concat_ws(":", "target", "reason"))
        .agg(F.count_distinct("src_row"))
        .collect()
    )
    if n_fatal := counts.pop(None, 0):
        raise LoadRejectedError(counts, n_fatal, scope.result(fatal_rows))


def _format_rule_counts(counts: dict[str, int]) -> str:
    return ", ".join(f"{rule} x {count}" for rule, count in sorted(counts.items()))
