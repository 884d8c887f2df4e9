"""Upsert one batch of updates into the four tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.references import invoice_base, extract_order_ref
from orderloom.model import (
    INVOICES,
    ORDER_LINES,
    ORDERS,
    REF_WIDTH,
    SUPPLIERS,
    TABLE_SPECS,
    VERSION_COLUMNS,
    LoadStamp,
    Tables,
    TableSpec,
)
from orderloom.operators import (
    HotKeys,
    compacted,
    hot_keys,
    in_order,
    latest_per_key,
    lookup,
    no_rows,
    row_number,
    union_of,
)
from orderloom.plans.feed.suppliers import (
    extract_valid_suppliers,
    supplier_reject_reason,
)
from orderloom.plans.migration import rules
from orderloom.session import run_concurrently, step
from orderloom.sources.scratch import stage

_LINE_BUSINESS_KEY = ["order_ref", "order_ref_line_id"]

# The version of the last applied update, per target table and business key (``identity``).
APPLIED_VERSIONS_SCHEMA = (
    "target string, identity string, changed_at timestamp, update_id bigint"
)


class _BatchHotKeys(NamedTuple):
    """The skewed supplier names, order references and invoice bases in the batch."""

    names: HotKeys
    orders: HotKeys
    bases: HotKeys


class UpdateMerge:
    """Upsert a batch of updates into the stored tables and report the rejected updates.

    Each merged table has an extra column ``change``: ``inserted``, ``updated`` or ``unchanged``.
    Nothing is deleted or renumbered, only inserted rows get the load stamp, and the merge is
    idempotent. Given the :meth:`applied_versions` of earlier merges, an update that is older than
    the one already applied to its row is skipped.

    Each step first resolves the batch against the stored keys into *changes*, one per row to update
    or insert. As long as the changes are small, the stored rows are joined to them without a shuffle.
    """

    def __init__(
        self,
        updates: DataFrame,
        stored: Tables,
        stamp: LoadStamp,
        ref_width: int = REF_WIDTH,
        applied: DataFrame | None = None,
    ):
        self._updates = updates
        self._stored = stored
        self._stamp = stamp
        self._ref_width = ref_width
        self._applied = (
            no_rows(updates.sparkSession, APPLIED_VERSIONS_SCHEMA)
            if applied is None
            else applied
        )

    @step
    def suppliers(self) -> DataFrame:
        """Upsert suppliers by name with their latest details. New suppliers get the next ids, in name order."""
        return self._apply(SUPPLIERS, self._supplier_changes)

    @step
    def orders(self) -> DataFrame:
        """Upsert orders. The latest valid header overwrites the stored values, even with nulls."""
        changes, missing_orders = self._side_by_side(
            lambda: self._order_changes, lambda: self._unstored_orders
        )
        return self._combine(
            ORDERS, changes, changes.join(missing_orders, "order_ref", "left_semi")
        )

    @step
    def order_lines(self) -> DataFrame:
        """Upsert order lines, linking each to the invoice row upserted by its latest update."""
        invoiced = self._billed_changes.withColumns(
            {"link": F.struct(*INVOICES.key), "inserted": F.col("new_line")}
        )
        uninvoiced = self._line_changes.filter(F.isnull("inv_reference"))
        return self._apply(
            ORDER_LINES, _to_order_lines(invoiced).union(_to_order_lines(uninvoiced))
        )

    @step
    def order_lines_with_stored_links(self) -> DataFrame:
        """Upsert order lines for use with the stored invoices: existing links are preserved, new lines have none."""
        return self._apply(ORDER_LINES, _to_order_lines(self._line_changes))

    @step
    def invoices(self) -> DataFrame:
        """Upsert invoices: update a line's invoice row if the invoice base matches, otherwise insert one."""
        changes = self._billed_changes.select(
            *INVOICES.columns, *VERSION_COLUMNS, "inserted"
        )
        updates = latest_per_key(
            changes.filter(~F.col("inserted")), INVOICES.key, VERSION_COLUMNS
        )
        return self._combine(INVOICES, updates, changes.filter("inserted"))

    def tables(self) -> Tables:
        """Return all four merged tables."""
        return Tables(
            *self._side_by_side(
                *(partial(getattr, self, spec.name) for spec in TABLE_SPECS)
            )
        )

    def applied_versions(self, *specs: TableSpec) -> DataFrame:
        """Return the version state for the next merge once ``specs`` are published. Invoices are versioned by line."""
        change_getters = {
            SUPPLIERS: lambda: self._supplier_changes,
            ORDERS: lambda: self._order_changes,
            ORDER_LINES: lambda: self._line_changes,
        }
        new_versions = union_of(
            change_getters[spec]().select(
                F.lit(spec.name).alias("target"), "identity", *VERSION_COLUMNS
            )
            for spec in specs
            if spec in change_getters
        )
        return self._applied.join(
            new_versions, ["target", "identity"], "left_anti"
        ).unionByName(new_versions)

    def rejects(self) -> DataFrame:
        """Return one quarantine record per rejected update and target table."""
        return union_of(
            [self.rejected_suppliers(), self.rejected_headers(), self.rejected_lines()]
        )

    def rejected_suppliers(self) -> DataFrame:
        """Return the updates with invalid supplier details or a name that matches multiple suppliers."""
        ambiguous = self._stored_directory.filter(F.col("n_namesakes") > 1)
        reason = F.coalesce(
            supplier_reject_reason(),
            F.when(F.isnotnull("n_namesakes"), "ambiguous_supplier"),
        )
        validated = lookup(
            self._updates, ambiguous, "supplier_name", hot=self._hot.names
        ).withColumn("reason", reason)
        return rules.build_rejects(
            validated.withColumn("raw", rules.raw_text_array()), SUPPLIERS.name
        ).distinct()

    def rejected_headers(self) -> DataFrame:
        """Return the invalid headers, deduplicating redelivered updates."""
        return rules.build_rejects(self._headers, ORDERS.name).distinct()

    def rejected_lines(self) -> DataFrame:
        """Return the invalid and orphan lines, deduplicating redelivered updates."""
        return rules.build_rejects(self._lines, ORDER_LINES.name).distinct()

    @step
    def _mentions(self) -> DataFrame:
        """Count the batch's rows by key. The result is staged so that Spark knows if it can be broadcast."""
        order_ref = extract_order_ref("order_ref", self._ref_width)
        base = invoice_base("invoice_reference", self._ref_width)
        return stage(
            self._updates.groupBy(
                "supplier_name",
                order_ref.alias("order_ref"),
                base.alias("inv_reference"),
            ).count()
        )

    @step
    def _hot(self) -> _BatchHotKeys:
        return _BatchHotKeys(
            *hot_keys(
                self._mentions,
                "supplier_name",
                "order_ref",
                "inv_reference",
                weight="count",
            )
        )

    def _side_by_side(self, *steps: Callable[[], object]) -> list:
        return run_concurrently(self._updates.sparkSession, steps)

    def _mentioned(self, key: str) -> DataFrame:
        return self._mentions.select(key).distinct()

    @step
    def _stored_directory(self) -> DataFrame:
        matched = lookup(
            self._stored.suppliers,
            self._mentioned("supplier_name"),
            "supplier_name",
            "left_semi",
        )
        return stage(rules.build_supplier_lookup(matched))

    @step
    def _unstored_orders(self) -> DataFrame:
        """Return the batch's order references that are missing from the stored table."""
        batch_refs = self._mentioned("order_ref")
        stored = self._stored.orders.join(batch_refs, "order_ref", "left_semi")
        return stage(batch_refs.join(stored, "order_ref", "left_anti"))

    @step
    def _supplier_changes(self) -> DataFrame:
        latest = self._latest(
            SUPPLIERS,
            extract_valid_suppliers(self._updates, *VERSION_COLUMNS),
            ["supplier_name"],
        )
        resolved = stage(
            latest.join(self._stored_directory, "supplier_name", "left")
            .filter(F.zeroifnull("n_namesakes") <= 1)
            .withColumn(
                "highest", self._stored.suppliers.agg(F.max("supplier_id")).scalar()
            )
        )
        return stage(
            _assign_sequence_numbers(resolved, "supplier_id", by=["supplier_name"])
        )

    @step
    def _headers(self) -> DataFrame:
        changes, hot = self._side_by_side(
            lambda: self._supplier_changes, lambda: self._hot
        )
        new_suppliers = changes.filter("inserted").select(
            "supplier_name", F.lit(1), "supplier_id"
        )
        supplier_lookup = self._stored_directory.union(new_suppliers)
        return stage(
            rules.assess_headers(
                self._updates, supplier_lookup, hot.names, self._ref_width
            )
        )

    @step
    def _order_changes(self) -> DataFrame:
        return stage(
            self._latest(ORDERS, rules.filter_accepted(self._headers), ["order_ref"])
        )

    @step
    def _lines(self) -> DataFrame:
        missing_orders = self._unstored_orders.join(
            self._order_changes, "order_ref", "left_anti"
        )
        return stage(
            rules.assess_lines(
                self._updates, missing_orders, self._hot.orders, self._ref_width
            )
        )

    @step
    def _stored_lines(self) -> DataFrame:
        """Return the stored lines of the batch's orders, keeping the highest ``ord_line_seq`` per business key."""
        stored = self._stored.order_lines.select(*ORDER_LINES.key, *INVOICES.key)
        return stage(
            lookup(stored, self._mentioned("order_ref"), "order_ref", "left_semi")
            .groupBy(*_LINE_BUSINESS_KEY)
            .agg(
                F.max("ord_line_seq").alias("ord_line_seq"),
                F.max_by(F.struct(*INVOICES.key), "ord_line_seq").alias("link"),
            )
        )

    @step
    def _stored_invoice_keys(self) -> DataFrame:
        stored = self._stored.invoices.select(*INVOICES.key)
        return stage(
            compacted(
                lookup(
                    stored,
                    self._mentioned("inv_reference"),
                    "inv_reference",
                    "left_semi",
                )
            )
        )

    @step
    def _line_changes(self) -> DataFrame:
        """Return the latest update for each line, with its ``ord_line_seq`` and stored invoice ``link``."""
        lines, stored_lines = self._side_by_side(
            lambda: rules.filter_accepted(self._lines), lambda: self._stored_lines
        )
        max_seq = stored_lines.groupBy("order_ref").agg(
            F.max("ord_line_seq").alias("highest")
        )
        latest = self._latest(
            ORDER_LINES,
            lookup(lines, max_seq, "order_ref", hot=self._hot.orders),
            _LINE_BUSINESS_KEY,
        )
        resolved = stage(latest.join(stored_lines, _LINE_BUSINESS_KEY, "left"))
        return _assign_sequence_numbers(
            resolved,
            "ord_line_seq",
            per=["order_ref"],
            by=["order_ref_line_id"],
            hot=self._hot.orders,
        )

    @step
    def _billed_changes(self) -> DataFrame:
        """Return the invoiced line changes, each with the key of its target invoice row."""
        changes, stored_keys = self._side_by_side(
            lambda: self._line_changes, lambda: self._stored_invoice_keys
        )
        same_base = F.col("link.inv_reference") == F.col("inv_reference")
        invoiced = (
            changes.filter(F.isnotnull("inv_reference"))
            .withColumnRenamed("inserted", "new_line")
            .withColumn("linked_seq", F.when(same_base, F.col("link.inv_seq")))
        )
        max_seq = stored_keys.groupBy("inv_reference").agg(
            F.max("inv_seq").alias("highest")
        )
        invoice_lookup = stored_keys.withColumn("linked_seq", F.col("inv_seq"))
        hot = self._hot.bases
        join_keys = ["inv_reference", "linked_seq"]
        # The join on the invoice key can only be skewed within a hot invoice base.
        invoiced = stage(invoiced) if hot.salts else invoiced
        joined = lookup(
            invoiced, invoice_lookup, join_keys, hot=None if hot.salts else hot
        )
        resolved = stage(lookup(joined, max_seq, "inv_reference", hot=hot))
        return _assign_sequence_numbers(
            resolved,
            "inv_seq",
            per=["inv_reference"],
            by=["order_ref", "ord_line_seq"],
            hot=hot,
        )

    def _latest(
        self, spec: TableSpec, updates: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return the latest update per business key, unless an earlier merge has applied a newer one."""
        latest = latest_per_key(updates, key_cols, VERSION_COLUMNS).withColumn(
            "identity", F.concat_ws("-", *key_cols)
        )
        version = F.struct(*VERSION_COLUMNS)
        applied = self._applied.filter(F.col("target") == spec.name).select(
            "identity", version.alias("applied")
        )
        leading_key = (
            F.col("identity")
            if spec is SUPPLIERS
            else extract_order_ref("identity", self._ref_width)
        )
        matched_versions = applied.join(
            self._mentioned(key_cols[0]), leading_key == F.col(key_cols[0]), "left_semi"
        )
        is_stale = (F.col("applied") > version).eqNullSafe(True)
        return (
            latest.join(matched_versions, "identity", "left")
            .filter(~is_stale)
            .drop("applied")
        )

    def _apply(self, spec: TableSpec, changes: DataFrame) -> DataFrame:
        return self._combine(
            spec, changes.filter(~F.col("inserted")), changes.filter("inserted")
        )

    def _combine(
        self, spec: TableSpec, updates: DataFrame, inserts: DataFrame
    ) -> DataFrame:
        """Apply ``updates`` to the stored rows with matching keys, then append ``inserts``."""
        new = F.col("new")
        is_changed = new.isNotNull() & reduce(
            or_, (~new[name].eqNullSafe(F.col(name)) for name in spec.values)
        )
        values = {
            name: F.when(new.isNotNull(), new[name]).otherwise(F.col(name))
            for name in spec.values
        }
        merged = (
            self._stored[spec]
            .join(
                updates.select(*spec.key, F.struct(*spec.values).alias("new")),
                list(spec.key),
                "left",
            )
            .withColumns(
                values
                | {"change": F.when(is_changed, "updated").otherwise("unchanged")}
            )
        )
        columns = (*spec.columns, *spec.audit_columns)
        return merged.select(*columns, "change").union(
            self._stamp.apply(inserts, spec).select(*columns, F.lit("inserted"))
        )


def _assign_sequence_numbers(
    df: DataFrame,
    seq_col: str,
    *,
    by: Sequence[str],
    per: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Flag rows with a null ``seq_col`` as ``inserted`` and number them from their group's ``highest`` + 1."""
    existing = df.filter(F.isnotnull(seq_col)).withColumn("inserted", F.lit(False))
    inserts = in_order(
        df.filter(F.isnull(seq_col)).drop(seq_col),
        per=per,
        by=by,
        hot=hot,
        **{seq_col: row_number()},
    )
    inserts = inserts.withColumns(
        {seq_col: F.col(seq_col) + F.zeroifnull("highest"), "inserted": F.lit(True)}
    )
    return existing.unionByName(inserts).drop("highest")


def _to_order_lines(changes: DataFrame) -> DataFrame:
    return changes.select(*ORDER_LINES.key, *rules.LINE_FIELDS, "link.*", "inserted")
