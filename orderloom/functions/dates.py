"""Parsing of manually entered day-first dates, and date arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# Day, month and year, separated by a single punctuation mark or space. Group 1 captures the month.
_DATE_PATTERN = r"^ *+[0-9]{1,2}[\p{Punct} ]([0-9]{1,2}|[A-Za-z]{3,9})[\p{Punct} ](?!0000)[0-9]{4} *+\z"

_MONTH_NUMBER_BY_NAME = {
    alias: number
    for number, name in enumerate(MONTH_NAMES, start=1)
    for alias in (name[:3].upper(), f"{number:02d}", str(number), name.upper())
}


def parse_date(text: Column | str, fallback_formats: Sequence[str] = ()) -> Column:
    """Read ``03-JAN-2017``, ``3 january 2017``, ``03/01/2017`` and the like; anything else is null.

    The year needs four digits and the day must exist. ``other_formats`` are Spark datetime
    patterns, tried in turn on what is not a day-first date.
    """
    month_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{name}:{number}" for name, number in _MONTH_NUMBER_BY_NAME.items()
            )
        )
    )
    month = F.try_element_at(
        month_map, F.upper(F.regexp_extract(text, _DATE_PATTERN, 1))
    )
    day = F.regexp_extract(text, "[0-9]+", 0)
    year = F.substring(F.rtrim(text), -4, 4)
    day_first_date = F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")
    return F.coalesce(
        day_first_date,
        *(F.try_to_date(F.trim(text), pattern) for pattern in fallback_formats),
    )


def is_unreadable_date(text: Column | str) -> Column:
    """Return whether ``text`` is non-empty but cannot be parsed as a date. Never null."""
    return F.isnotnull(text) & (F.octet_length(text) > 0) & parse_date(text).isNull()


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by 1."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two timestamps, independent of the session time zone."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, rounded down."""
    micros = micros_between(start, end)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(1_000_000)), F.lit(1_000_000)
    )
