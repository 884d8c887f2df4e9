"""Normalize one full feed into the four tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.functions.references import extract_order_ref
from orderloom.model import INVOICES, ORDER_LINES, ORDERS, REF_WIDTH, SUPPLIERS, Tables
from orderloom.operators import (
    HotKeys,
    KeyFilter,
    compacted,
    hot_keys,
    in_order,
    lookup,
    missing_keys,
    row_number,
    spread_if_small,
    union_of,
)
from orderloom.plans.feed.cleansing import is_line
from orderloom.plans.feed.suppliers import (
    SUPPLIER_TO_FEED_COLUMN,
    supplier_reject_reason,
    supplier_fields,
)
from orderloom.plans.migration import rules
from orderloom.session import run_concurrently, step
from orderloom.sources.scratch import stage

# Lines are sorted lexicographically by reference, so "-10" comes before "-2". A line reference
# starts with its order reference, so this is also the global sort order across orders.
_LOAD_ORDER = ("line_ref", "src_row")


class FeedLoad:
    """Normalize a feed into tables, without audit columns, and report the rejected rows.

    Each step runs lazily and is staged. The feed is scanned three times in total:
    for supplier and order counts, for its headers and for its lines. Numbering depends on
    ``src_row``, which must be unique, and the values themselves, never the physical order of the feed.
    """

    def __init__(self, feed: DataFrame, ref_width: int = REF_WIDTH):
        self._feed = feed
        self.ref_width = ref_width

    @step
    def suppliers(self) -> DataFrame:
        """Return the distinct valid supplier records, numbered from 1 in name order."""
        valid_raw = self._census.filter(
            F.isnotnull("supplier_name") & F.isnull("reason")
        )
        deduped = stage(
            valid_raw.select(
                *(value.alias(name) for name, value in supplier_fields().items())
            ).distinct()
        )
        sort_keys = [
            "supplier_name",
            "contact_name",
            "address",
            "contact_number",
            F.isnull("email"),
            "email",
        ]
        return stage(
            in_order(deduped, by=sort_keys, supplier_id=row_number()).select(
                *SUPPLIERS.columns
            )
        )

    @step
    def orders(self) -> DataFrame:
        """Return the first valid header of each order. The total comes from the header, not a sum of lines."""
        headers = rules.filter_accepted(self._headers)
        first = F.min_by(F.struct(*ORDERS.values), "src_row").alias("first")
        deduped = (
            headers.filter("may_repeat")
            .groupBy("order_ref")
            .agg(first)
            .select("order_ref", "first.*")
        )
        orders = (
            headers.filter(~F.col("may_repeat"))
            .select(*ORDERS.columns)
            .unionByName(deduped)
        )
        # Sorting files by date lets date-range reports skip most Parquet pages.
        return orders.sortWithinPartitions("order_date")

    @step
    def order_lines(self) -> DataFrame:
        """Return the valid lines, numbered within their order and linked to their invoice rows."""
        lines, (hot, _) = rules.filter_accepted(self._lines), self._hot_groups
        all_lines = self._invoiced_lines.unionByName(
            lines.filter(F.isnull("inv_reference")), allowMissingColumns=True
        )
        numbered = in_order(
            all_lines,
            per=["order_ref"],
            by=_LOAD_ORDER,
            hot=hot,
            stored=lines,
            ord_line_seq=row_number(),
        )
        return numbered.select(*ORDER_LINES.columns)

    @step
    def invoices(self) -> DataFrame:
        """Return one row per invoiced line. Rows that share an invoice base are numbered, never merged."""
        return self._invoiced_lines.select(*INVOICES.columns)

    def tables(self) -> Tables:
        """Return all four tables."""
        return Tables(self.suppliers, self.orders, self.order_lines, self.invoices)

    def rejected_suppliers(self) -> DataFrame:
        """Return the feed rows with invalid supplier details."""
        return rules.build_rejects(self._census, SUPPLIERS.name)

    def rejected_headers(self) -> DataFrame:
        """Return the invalid and duplicate headers."""
        return rules.build_rejects(self._settled_headers, ORDERS.name)

    def rejected_lines(self) -> DataFrame:
        """Return the invalid and orphan lines."""
        return rules.build_rejects(self._lines, ORDER_LINES.name)

    def rejects(self) -> DataFrame:
        """Return one quarantine record per rejected feed row and target table."""
        steps = [self.rejected_suppliers, self.rejected_headers, self.rejected_lines]
        return compacted(union_of(run_concurrently(self._feed.sparkSession, steps)))

    def fatal_rejects(self) -> DataFrame:
        """Stage and return the quarantine records of the rows that violate a rule.

        Every row is validated. However, a rejected supplier or header already fails a strict
        load, so in that case the valid lines are not staged.
        """
        parent_rejects = union_of(
            run_concurrently(
                self._feed.sparkSession,
                [self.rejected_suppliers, self.rejected_headers],
            )
        )
        if parent_rejects.isEmpty():
            lines = self._lines
        else:
            # The explode blocks predicate pushdown; a pushed-down filter would parse each amount many times.
            lines = self._assessed_lines.withColumn(
                "reason", F.explode(F.array("reason"))
            )
        return stage(
            compacted(
                parent_rejects.unionByName(
                    rules.build_rejects(lines, ORDER_LINES.name)
                ).filter("fatal")
            )
        )

    def control_totals(self) -> DataFrame:
        """Return row counts and amount totals by row kind and outcome (``loaded``, ``rejected`` or ``orphan``)."""
        reason = F.col("reason")
        is_invoiced = F.isnotnull("inv_reference")
        lines = self._assessed_lines.select(
            F.when(is_invoiced, "invoiced_line").otherwise("line").alias("row_kind"),
            reason,
            F.col("line_amount").alias("amount"),
            F.when(is_invoiced, F.col("inv_amount")).alias("inv_amount"),
        )
        headers = self._settled_headers.select(
            F.lit("header"), reason, "total_amount", F.lit(None)
        )
        outcome = (
            F.when(reason.isNull(), "loaded")
            .when(reason == rules.ORPHAN, reason)
            .otherwise("rejected")
        )
        return (
            lines.union(headers)
            .groupBy("row_kind", outcome.alias("outcome"))
            .agg(
                F.count("*").alias("n_rows"),
                total("amount").alias("amount_total"),
                total("inv_amount").alias("invoice_total"),
            )
        )

    @step
    def _census(self) -> DataFrame:
        """Compute ``n_rows`` and ``n_headers`` per ``key``: a referenced order or a raw supplier record.

        Rows with invalid supplier details stay separate and keep their identifiers, ``reason`` and ``raw`` text.
        """
        feed = spread_if_small(self._feed, "order_ref").withColumn(
            "reason", supplier_reject_reason()
        )
        reject_cols = {name: F.col(name) for name in rules.row_id_columns(feed)} | {
            "raw": rules.raw_text_array()
        }
        keys = feed.select(
            (~is_line()).alias("is_header"),
            extract_order_ref("order_ref", self.ref_width).alias("order_ref"),
            *SUPPLIER_TO_FEED_COLUMN.values(),
            "reason",
            *(
                F.when(F.isnotnull("reason"), value).alias(name)
                for name, value in reject_cols.items()
            ),
        )
        _, order_col, *supplier_cols = keys.columns
        counts = keys.groupingSets(
            [[order_col], supplier_cols], order_col, *supplier_cols
        ).agg(F.count("*").alias("n_rows"), F.count_if("is_header").alias("n_headers"))
        return stage(counts.withColumn("key", F.coalesce("order_ref", "supplier_name")))

    @step
    def _hot_names_and_orders(self) -> HotKeys:
        return hot_keys(self._census, "key", weight="n_rows")[0]

    @step
    def _headers(self) -> DataFrame:
        """Validate the headers. Only rejects and possible duplicates (``may_repeat``) need their raw text."""
        duplicate_keys = self._census.filter(
            F.isnotnull("order_ref") & (F.col("n_headers") > 1)
        ).select("order_ref")
        steps = [
            lambda: self.suppliers,
            lambda: self._hot_names_and_orders,
            lambda: KeyFilter(duplicate_keys),
        ]
        suppliers, hot, duplicate_filter = run_concurrently(
            self._feed.sparkSession, steps
        )
        headers = rules.assess_headers(
            self._feed, rules.build_supplier_lookup(suppliers), hot, self.ref_width
        )
        raw = F.when(F.isnotnull("reason") | F.col("may_repeat"), F.col("raw"))
        return stage(
            duplicate_filter.mark(headers, "may_repeat").withColumn("raw", raw)
        )

    @step
    def _settled_headers(self) -> DataFrame:
        """Return the validated headers, marking all but the first valid one per order as duplicates."""
        is_candidate = F.isnull("reason") & F.col("may_repeat")
        candidates = self._headers.filter(is_candidate)
        first_rows = candidates.groupBy("order_ref").agg(
            F.min("src_row").alias("first_row"), F.count("*").alias("n")
        )
        resolved = lookup(
            candidates,
            stage(first_rows.filter(F.col("n") > 1)),
            "order_ref",
            hot=self._hot_names_and_orders,
        )
        resolved = resolved.withColumn(
            "reason", F.when(F.col("src_row") > F.col("first_row"), "duplicate_key")
        )
        return resolved.drop("first_row", "n").unionByName(
            self._headers.filter(~is_candidate)
        )

    @step
    def _assessed_lines(self) -> DataFrame:
        missing_orders = missing_keys(
            self._census, rules.filter_accepted(self._headers), "order_ref"
        )
        return rules.assess_lines(
            self._feed, missing_orders, self._hot_names_and_orders, self.ref_width
        )

    @step
    def _lines(self) -> DataFrame:
        return stage(self._assessed_lines)

    @step
    def _hot_groups(self) -> list[HotKeys]:
        """Find the hot orders and invoice bases. Uninvoiced lines have no base, so each gets a unique key."""
        base = F.coalesce("inv_reference", F.col("src_row").cast("string"))
        return hot_keys(
            rules.filter_accepted(self._lines).withColumn("base", base),
            "order_ref",
            "base",
        )

    @step
    def _invoiced_lines(self) -> DataFrame:
        """Return the valid invoiced lines, with ``inv_seq`` numbered per invoice base across orders."""
        invoiced, (_, hot) = (
            rules.filter_accepted(self._lines).filter(F.isnotnull("inv_reference")),
            self._hot_groups,
        )
        return in_order(
            invoiced,
            per=["inv_reference"],
            by=_LOAD_ORDER,
            hot=hot,
            inv_seq=row_number(),
        )
