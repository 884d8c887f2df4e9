"""Text normalization. Trimming removes only spaces, not other whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters mistyped for digits during manual data entry.
LOOKALIKE_DIGITS = {"S": "5", "O": "0", "I": "1"}


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, since the feed uses both for missing values. A space counts as a value."""
    return F.nullif(text, F.lit(""))


def remove_chars(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of each character in ``characters``."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def repair_digits(text: Column | str) -> Column:
    """Uppercase the text and replace look-alike letters with the corresponding digits."""
    text = F.upper(text)
    for letter, digit in LOOKALIKE_DIGITS.items():
        text = F.replace(text, F.lit(letter), F.lit(digit))
    return text


def has_lookalike(text: Column | str) -> Column:
    """Return whether the text contains a look-alike letter, ignoring case. False for null."""
    letters = "".join(LOOKALIKE_DIGITS)
    return F.coalesce(
        F.rlike(text, F.lit(f"[{letters}{letters.lower()}]")), F.lit(False)
    )


def unicode_upper(text: Column | str) -> Column:
    """Uppercase using Unicode case mapping. Spark's ``upper`` depends on the JVM locale for non-ASCII text."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def unicode_lower(text: Column | str) -> Column:
    """Lowercase using Unicode case mapping, independent of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text. Returns null if the result is empty."""
    return empty_as_null(unicode_lower(F.trim(text)))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Uppercase the text and keep only Unicode letters and digits. Returns null if the result is empty."""
    return empty_as_null(F.regexp_replace(unicode_upper(text), r"[^\p{L}\p{N}]+", ""))


def has_status(status: Column | str, expected: str) -> Column:
    """Return whether the uppercased status equals ``expected``, without trimming. False for null."""
    return F.upper(status).eqNullSafe(expected)
