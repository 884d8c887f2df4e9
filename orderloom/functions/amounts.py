"""Parsing of manually entered amounts, and monetary aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import repair_digits, remove_chars
from orderloom.model import AMOUNT_TYPE, TOTAL_TYPE

_NUMBER_PATTERN = (
    r"^ *+([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:E[+-]?[0-9]++)?) *+\z"
)


def parse_amount(text: Column | str) -> Column:
    """Parse an amount to whole units, rounding half away from zero: ``S,I00`` is 5100 and ``-12.5`` is -13.

    Commas are removed and look-alike letters repaired first. Returns null if the amount is missing,
    is not an ASCII decimal number, or exceeds ten digits.
    """
    number = F.regexp_extract(
        repair_digits(remove_chars(text, ",")), _NUMBER_PATTERN, 1
    )
    # The decimal cast expands exponents in full and hangs or fails on extreme ones, so handle those first.
    magnitude = F.abs(number.try_cast("double"))
    bounded_number = F.when(magnitude < 0.25, "0").when(magnitude < 1e11, number)
    return (
        F.when(number.isNull() | ~number.contains("E"), number)
        .otherwise(bounded_number)
        .try_cast(AMOUNT_TYPE)
    )


def is_invalid_amount(text: Column | str, amount: Column | str) -> Column:
    """Return whether ``text`` is non-empty, ignoring commas, but parsed to a null ``amount``. Never null."""
    return F.isnull(amount) & F.isnotnull(text) & (remove_chars(text, ",") != "")


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))
