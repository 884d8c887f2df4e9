"""Normalization and formatting of supplier phone number lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import empty_as_null, repair_digits, remove_chars


def normalize_phones(text: Column | str) -> Column:
    """Repair look-alike letters and remove spaces and dots. Returns null if the result is empty."""
    return empty_as_null(remove_chars(repair_digits(text), " ."))


def format_contact_numbers(
    phones: Column | str, legacy: bool = False
) -> tuple[Column, Column]:
    """Split a phone list at the first comma and hyphenate both parts for display.

    A valid number has 7 or 8 characters; anything else is rendered as a single space. The ``legacy``
    format of older reports repeats the fourth of 8 characters: ``5784-41266`` instead of ``5784-1266``.
    """
    first = F.substring_index(phones, ",", 1)
    rest = remove_chars(F.substr(phones, F.length(first) + 1), ",")
    return _hyphenate(first, legacy), _hyphenate(rest, legacy)


def _hyphenate(number: Column, legacy: bool) -> Column:
    def join_parts(prefix_len: int, suffix_len: int) -> Column:
        return F.concat_ws(
            "-",
            F.substring(number, 1, prefix_len),
            F.substring(number, -suffix_len, suffix_len),
        )

    length = F.length(number)
    return (
        F.when(length == 7, join_parts(3, 4))
        .when(length == 8, join_parts(4, 5 if legacy else 4))
        .otherwise(" ")
    )
