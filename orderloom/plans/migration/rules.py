"""Validation and type conversion rules for feed rows, shared by full reloads and incremental merges.

A *validated* row has the typed values it would be stored with and a reject ``reason`` that is null if it
is valid. A row that may be quarantined also has its original text in the array ``raw``.
The columns that identify a row, such as ``src_row`` or ``update_id``, pass through.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.references import extract_order_ref
from orderloom.model import FEED_COLUMNS, INVOICES, ORDERS, REF_WIDTH, column_widths
from orderloom.operators import HotKeys, lookup, spread_if_small
from orderloom.plans.feed import cleansing

LINE_FIELDS = ("line_description", "line_status", "line_amount")

# A line without a stored order is skipped; this is the only non-fatal reject reason.
ORPHAN = "orphan"

_ROW_ID_COLUMNS = ("src_row", "file_name", "update_id", "changed_at", "received_at")


def build_supplier_lookup(suppliers: DataFrame) -> DataFrame:
    """Return the supplier count (``n_namesakes``) and lowest id for each exact ``supplier_name``."""
    return suppliers.groupBy("supplier_name").agg(
        F.count("*").alias("n_namesakes"), F.min("supplier_id").alias("supplier_id")
    )


def assess_headers(
    feed: DataFrame,
    supplier_lookup: DataFrame,
    hot_names: HotKeys,
    ref_width: int = REF_WIDTH,
) -> DataFrame:
    """Validate the feed's headers as orders, resolving suppliers against a :func:`build_supplier_lookup` result.

    Deduplicating order references is left to the caller.
    """
    headers = spread_if_small(feed.filter(~cleansing.is_line()), "order_ref")
    typed = (
        lookup(headers, supplier_lookup, "supplier_name", hot=hot_names)
        .transform(_with_raw_text)
        .transform(cleansing.clean_amounts, ["order_total_amount"])
        .transform(cleansing.clean_dates, ["order_date"])
        .withColumnsRenamed(
            {
                "order_total_amount": "total_amount",
                "order_description": "ord_description",
                "order_status": "ord_status",
            }
        )
    )
    reason = (
        F.when(F.isnull("order_ref"), "missing_value")
        .when(
            _exceeds_max_width(ref_width, "order_ref", "ord_description", "ord_status"),
            "too_long",
        )
        .when(F.col("order_total_amount_invalid"), "bad_amount")
        .when(F.isnull("n_namesakes") | F.isnull("supplier_name"), "unknown_supplier")
        .when(F.col("n_namesakes") > 1, "ambiguous_supplier")
    )
    return typed.select(
        *row_id_columns(feed), *ORDERS.columns, reason.alias("reason"), "raw"
    )


def assess_lines(
    feed: DataFrame,
    missing_orders: DataFrame,
    hot_orders: HotKeys,
    ref_width: int = REF_WIDTH,
) -> DataFrame:
    """Validate the feed's lines as order lines, each with its invoice fields.

    ``missing_orders`` lists the referenced orders that do not exist. In the result, ``order_ref``
    is the line's order and ``line_ref`` its original reference. Invoice fields are validated only if
    there is an ``inv_reference``.
    """
    lines = feed.filter(cleansing.is_line()).withColumn(
        "parent_ref", extract_order_ref("order_ref", ref_width)
    )
    missing_orders = missing_orders.select(
        F.col("order_ref").alias("parent_ref"), F.lit(True).alias("parent_missing")
    )
    typed = (
        lookup(
            spread_if_small(lines, "order_ref"),
            missing_orders,
            "parent_ref",
            hot=hot_orders,
        )
        .transform(_with_raw_text)
        .transform(cleansing.split_order_refs, ref_width)
        .transform(cleansing.split_invoice_refs, ref_width)
        .transform(cleansing.clean_amounts, ["order_line_amount", "invoice_amount"])
        .transform(cleansing.clean_dates, ["invoice_date"])
        .withColumnsRenamed(
            {
                "order_ref": "line_ref",
                "parent_ref": "order_ref",
                "line_id": "order_ref_line_id",
                "order_description": "line_description",
                "order_status": "line_status",
                "order_line_amount": "line_amount",
                "invoice_date": "inv_date",
                "invoice_status": "inv_status",
                "invoice_hold_reason": "inv_hold_reason",
                "invoice_amount": "inv_amount",
                "invoice_description": "inv_description",
            }
        )
    )
    is_invoiced = F.isnotnull("inv_reference")
    invoice_too_long = is_invoiced & _exceeds_max_width(
        ref_width, "inv_status", "inv_hold_reason", "inv_description"
    )
    reason = (
        F.when(F.col("parent_missing") | F.isnull("order_ref"), ORPHAN)
        .when(F.col("line_id_invalid") | F.col("inv_ref_pay_invalid"), "bad_reference")
        .when(
            F.col("order_line_amount_invalid")
            | (is_invoiced & F.col("invoice_amount_invalid")),
            "bad_amount",
        )
        .when(
            _exceeds_max_width(ref_width, "line_description", "line_status")
            | invoice_too_long,
            "too_long",
        )
    )
    columns = (
        "line_ref",
        "order_ref",
        "order_ref_line_id",
        *LINE_FIELDS,
        "inv_reference",
        *INVOICES.values,
    )
    raw_if_rejected = F.when(F.isnotnull("reason"), F.col("raw")).alias("raw")
    return typed.withColumn("reason", reason).select(
        *row_id_columns(feed), *columns, "reason", raw_if_rejected
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.isnull("reason")).drop("reason", "raw")


def build_rejects(validated: DataFrame, target_table: str) -> DataFrame:
    """Build quarantine records with the raw text and reason of each row rejected from ``target_table``."""
    return validated.filter(F.isnotnull("reason")).select(
        *row_id_columns(validated),
        F.lit(target_table).alias("target"),
        "reason",
        (F.col("reason") != ORPHAN).alias("fatal"),
        *(F.get("raw", index).alias(name) for index, name in enumerate(FEED_COLUMNS)),
    )


def row_id_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that identify the source feed row or update."""
    return [name for name in _ROW_ID_COLUMNS if name in df.columns]


def raw_text_array() -> Column:
    """Return the 17 text columns of a feed row as an array.

    A struct would push the code that Spark generates for a line past the JVM's compilation size limit.
    """
    return F.array(*FEED_COLUMNS)


def _with_raw_text(feed: DataFrame) -> DataFrame:
    return cleansing.empties_as_nulls(feed.withColumn("raw", raw_text_array()))


def _exceeds_max_width(ref_width: int, *columns: str) -> Column:
    widths = column_widths(ref_width)
    return reduce(or_, (F.length(name) > widths[name] for name in columns))
