"""Row-level feed cleansing. Except for deduplication, each step preserves all rows and any columns it does not replace."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import references
from orderloom.functions.amounts import is_invalid_amount, parse_amount
from orderloom.functions.dates import is_unreadable_date, parse_date
from orderloom.functions.phones import normalize_phones
from orderloom.functions.text import empty_as_null
from orderloom.model import (
    FEED_AMOUNT_COLUMNS,
    FEED_COLUMNS,
    FEED_DATE_COLUMNS,
    REF_WIDTH,
)


def is_line() -> Column:
    """Return whether a feed row is an order line rather than a header.

    Any row with a non-empty line amount is a line, even if the amount is invalid or just a comma.
    """
    amount = F.col("order_line_amount")
    return amount.isNotNull() & (amount != "")


def has_invalid_amount() -> Column:
    """Return whether any of the row's three amounts failed to parse. Use after :func:`clean_amounts`."""
    return reduce(or_, (F.col(f"{name}_invalid") for name in FEED_AMOUNT_COLUMNS))


def has_invalid_date() -> Column:
    """Return whether either of the row's dates is present but unparseable. Use before :func:`clean_dates`."""
    return reduce(or_, map(is_unreadable_date, FEED_DATE_COLUMNS))


def empties_as_nulls(feed: DataFrame) -> DataFrame:
    """Replace empty strings with null in the 17 string columns."""
    return feed.withColumns({name: empty_as_null(name) for name in FEED_COLUMNS})


def classify_feed(feed: DataFrame) -> DataFrame:
    """Add ``row_kind``: ``header``, ``line`` or ``invoiced_line``."""
    kind = (
        F.when(~is_line(), "header")
        .when(F.col("invoice_reference") != "", "invoiced_line")
        .otherwise("line")
    )
    return feed.withColumn("row_kind", kind)


def clean_amounts(
    rows: DataFrame, columns: Sequence[str] = FEED_AMOUNT_COLUMNS
) -> DataFrame:
    """Parse string ``columns`` as amounts in whole units, adding a ``<column>_invalid`` flag for each."""
    temp_columns = {name: f"_{name}" for name in columns}
    invalid_flags = {
        f"{name}_invalid": is_invalid_amount(name, temp_name)
        for name, temp_name in temp_columns.items()
    }
    return (
        rows.withColumns(
            {temp_name: parse_amount(name) for name, temp_name in temp_columns.items()}
        )
        .withColumns(
            invalid_flags
            | {name: F.col(temp_name) for name, temp_name in temp_columns.items()}
        )
        .drop(*temp_columns.values())
    )


def clean_dates(
    rows: DataFrame,
    columns: Sequence[str] = FEED_DATE_COLUMNS,
    other_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse string ``columns`` as dates. Unparseable values become null."""
    return rows.withColumns({name: parse_date(name, other_formats) for name in columns})


def clean_phones(feed: DataFrame) -> DataFrame:
    """Add ``contact_number``, the supplier's phone list with typos corrected and spacing normalized."""
    return feed.withColumn("contact_number", normalize_phones("supp_contact_number"))


def split_order_refs(feed: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Add ``parent_ref`` and ``order_no``, plus ``line_id`` and ``line_id_invalid`` for order lines."""
    parent_ref = references.extract_order_ref(empty_as_null("order_ref"), ref_width)
    return feed.withColumns(
        {
            "parent_ref": parent_ref,
            "order_no": references.extract_order_number(parent_ref, ref_width),
            "line_id": F.when(
                is_line(), references.extract_line_id("order_ref", ref_width)
            ),
        }
    ).withColumn("line_id_invalid", is_line() & F.isnull("line_id"))


def split_invoice_refs(feed: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Add ``inv_reference``, ``inv_order_ref``, ``inv_ref_pay`` and ``inv_ref_pay_invalid``.

    All four are null on a row without an invoice reference.
    """
    reference = empty_as_null("invoice_reference")
    return feed.withColumns(
        {
            "inv_reference": references.invoice_base(reference, ref_width),
            "inv_order_ref": empty_as_null(
                references.extract_invoice_order_ref(reference, ref_width)
            ),
            "inv_ref_pay": references.extract_payment_number(reference, ref_width),
            "inv_ref_pay_invalid": references.has_invalid_payment_suffix(
                reference, ref_width
            ),
        }
    )


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate on all 17 columns, keeping the first row and treating empty strings as null.

    Adds ``last_src_row`` and ``n_copies``. Duplicates are partially aggregated in each task before a single
    shuffle. A bitmask tracks which columns of the first row were empty strings, so it is restored exactly.
    """
    empty_mask = F.expr(
        " + ".join(
            f"IF({name} = '', {1 << bit}, 0)" for bit, name in enumerate(FEED_COLUMNS)
        )
    )
    deduplicated = (
        empties_as_nulls(feed.withColumn("empties", empty_mask))
        .groupBy(*FEED_COLUMNS)
        .agg(
            F.min("src_row").alias("src_row"),
            F.max("src_row").alias("last_src_row"),
            F.count("*").alias("n_copies"),
            F.min_by("empties", "src_row").alias("empties"),
        )
    )
    restore_exprs = (
        f"IF(getbit(empties, {bit}) = 1, '', {name}) AS {name}"
        for bit, name in enumerate(FEED_COLUMNS)
    )
    return deduplicated.selectExpr(
        "src_row", *restore_exprs, "last_src_row", "n_copies"
    )
