"""Extraction of the keys encoded in order, line and invoice references.

``PO0000000042`` is an order, ``PO0000000042-3`` is its line 3, ``INV_PO0000000042`` is an invoice base
that refers to the order, and ``INV_PO0000000042.2`` is payment 2 under that base. ``ref_width`` is the
length of an order reference.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import empty_as_null
from orderloom.model import INVOICE_PREFIX_WIDTH, ORDER_PREFIX_WIDTH, REF_WIDTH


def extract_order_ref(reference: Column | str, ref_width: int = REF_WIDTH) -> Column:
    """Extract the order reference from an order or line reference."""
    return F.substring(reference, 1, ref_width)


def extract_order_number(order_ref: Column | str, ref_width: int = REF_WIDTH) -> Column:
    """Parse the trailing digits of an order reference as a number, or return null if there are too few."""
    return _extract_number(order_ref, rf"([0-9]{{{ref_width - ORDER_PREFIX_WIDTH}}})\z")


def extract_line_id(line_ref: Column | str, ref_width: int = REF_WIDTH) -> Column:
    """Extract the line id from the ``-N`` suffix, or return null if it is missing or malformed."""
    return _parse_numeric_suffix("-", F.substr(line_ref, F.lit(ref_width + 1)))


def invoice_base(reference: Column | str, ref_width: int = REF_WIDTH) -> Column:
    """Return the invoice reference without its payment number."""
    return F.substring(reference, 1, INVOICE_PREFIX_WIDTH + ref_width)


def extract_invoice_order_ref(
    reference: Column | str, ref_width: int = REF_WIDTH
) -> Column:
    """Extract the order reference embedded in an invoice reference.

    That order may not exist, and may differ from the order that the line belongs to.
    """
    return F.substring(reference, INVOICE_PREFIX_WIDTH + 1, ref_width)


def extract_payment_number(
    reference: Column | str, ref_width: int = REF_WIDTH
) -> Column:
    """Extract the payment number from the ``.N`` suffix, or return null if it is missing or malformed."""
    return _parse_numeric_suffix(".", _invoice_suffix(reference, ref_width))


def has_invalid_payment_suffix(
    reference: Column | str, ref_width: int = REF_WIDTH
) -> Column:
    """Return whether the invoice base is followed by anything other than a dot and up to nine digits."""
    return ~_invoice_suffix(reference, ref_width).rlike(r"^(?:\.[0-9]{0,9})?\z")


def build_invoice_reference(base: Column | str, payment_number: Column | str) -> Column:
    """Build an invoice reference from its base, appending a dot and the payment number if it is not null."""
    return F.concat(base, F.coalesce(F.concat(F.lit("."), payment_number), F.lit("")))


def _invoice_suffix(reference: Column | str, ref_width: int) -> Column:
    return F.substr(reference, F.lit(INVOICE_PREFIX_WIDTH + ref_width + 1))


def _parse_numeric_suffix(separator: str, suffix: Column) -> Column:
    return F.when(
        suffix.rlike(rf"^[{separator}][0-9]{{1,9}}\z"),
        F.substring(suffix, 2, 9).cast("bigint"),
    )


def _extract_number(text: Column | str, pattern: str) -> Column:
    return empty_as_null(F.regexp_extract(text, pattern, 1)).try_cast("bigint")
