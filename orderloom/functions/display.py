"""Report formatting for amounts, dates and names, independent of locale and time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.dates import MONTH_NAMES
from orderloom.functions.text import unicode_lower, unicode_upper

MONEY_WIDTH = 14


def format_money(amount: Column | str) -> Column:
    """Format an amount like ``-1,234.00``, right-aligned to 14 characters. Longer values are not truncated."""
    text = F.format_number(amount, 2)
    return F.lpad(text, F.greatest(F.length(text), F.lit(MONEY_WIDTH)), " ")


def format_period(date_col: Column | str) -> Column:
    """Format a date like ``JAN-17``."""
    return F.concat(
        _month_abbreviation(date_col), F.lit("-"), _zero_pad(F.year(date_col) % 100, 2)
    )


def format_long_date(date_col: Column | str) -> Column:
    """Like ``January 3,2017``."""
    return F.concat(
        _lookup_month_name(MONTH_NAMES, date_col),
        F.lit(" "),
        F.day(date_col),
        F.lit(","),
        format_year(date_col),
    )


def format_feed_date(date_col: Column | str) -> Column:
    """Format a date like ``03-JAN-2017``."""
    return F.concat(
        _zero_pad(F.day(date_col), 2),
        F.lit("-"),
        _month_abbreviation(date_col),
        F.lit("-"),
        format_year(date_col),
    )


def format_year(date_col: Column | str) -> Column:
    """Format a date like ``2017``."""
    return _zero_pad(F.year(date_col), 4)


def format_quarter(date_col: Column | str) -> Column:
    """Format a date like ``2017-Q1``."""
    return F.concat(format_year(date_col), F.lit("-Q"), F.quarter(date_col))


def format_month(date_col: Column | str) -> Column:
    """Format a date like ``2017-03``."""
    return F.concat(format_year(date_col), F.lit("-"), _zero_pad(F.month(date_col), 2))


def rollup_periods(date_col: Column | str, *labels: Column) -> Column:
    """Return a date's rollup periods: ``all`` plus ``labels``, or ``all`` plus ``undated`` if it is null."""
    undated_periods = F.array(F.lit("all"), F.lit("undated"))
    return F.when(F.isnull(date_col), undated_periods).otherwise(
        F.array(F.lit("all"), *labels)
    )


def title_case(name: Column | str) -> Column:
    """Capitalize each run of letters and digits: ``O'Neil-Tech Co.Ltd 24x7``.

    Spark's ``initcap`` starts a word only after a space, which would give ``O'neil-tech``.
    """
    lowercased = unicode_lower(name)
    prefix = F.regexp_extract(lowercased, r"^[^\p{L}\p{N}]*", 0)
    words = F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), 0)
    capitalized = F.transform(
        words,
        lambda word: F.concat(
            unicode_upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2))
        ),
    )
    return F.concat(prefix, F.array_join(capitalized, ""))


def format_fixed_width_line(fields: Sequence[str], widths: Sequence[int]) -> Column:
    """Concatenate columns into a fixed-width line, padding or truncating each to its width in characters.

    If the last width is omitted, the last field is neither padded nor truncated. Nulls and line
    breaks are rendered as spaces, so each row produces exactly one aligned line.
    """
    if len(fields) - len(widths) not in (0, 1) or any(width < 1 for width in widths):
        raise ValueError(
            f"cannot lay out {len(fields)} fields in the widths {list(widths)}"
        )
    string_cols = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    padded_cols = [
        F.rpad(text, width, " ")
        for text, width in zip(string_cols, widths, strict=False)
    ]
    line = F.concat(*padded_cols, *string_cols[len(widths) :])
    return F.replace(F.replace(line, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def _zero_pad(number: Column, width: int) -> Column:
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def _month_abbreviation(date_col: Column | str) -> Column:
    return _lookup_month_name([name[:3].upper() for name in MONTH_NAMES], date_col)


def _lookup_month_name(names: Sequence[str], date_col: Column | str) -> Column:
    return F.element_at(F.split(F.lit(" ".join(names)), " "), F.month(date_col))
