"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A value that matches a known format and passes its validation is decoded as a mixed-radix number,
permuted under a secret key, and re-encoded in its original layout. A card number keeps a valid check
digit, and a date stays a valid date in the same format. Equal values get equal pseudonyms in every
document without a lookup table or a shuffle, and anyone with the key can reverse the mapping.

This is pseudonymization, not anonymization: frequencies and links between documents remain.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.expressions import let
from orderloom.llm.feistel import permute_within_class
from orderloom.llm.runtime import with_struct_fields

# The years 1900 to 2099 span 17 * 4,297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4_297)

# Supported date formats as (regex, Spark datetime pattern) pairs. The first one that parses a value is used.
_SHORT_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_FULL_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    (r"\d\d-\d\d-\d{4}", "dd-MM-yyyy"),
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    (rf"\d\d {_SHORT_MONTH_PATTERN} \d{{4}}", "dd MMM yyyy"),
    (rf"{_SHORT_MONTH_PATTERN} \d\d, \d{{4}}", "MMM dd, yyyy"),
    # The remaining formats are variable-length.
    (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    (rf"\d\d? {_FULL_MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
    (rf"{_FULL_MONTH_PATTERN} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    (rf"\d {_SHORT_MONTH_PATTERN} \d{{4}}", "d MMM yyyy"),
    (rf"{_SHORT_MONTH_PATTERN} \d, \d{{4}}", "MMM d, yyyy"),
)

_CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


class PiiFormat(NamedTuple):
    """Detection, validation and encoding rules for one type of PII.

    ``valid`` validates a match of ``pattern``, which must contain a digit or ``@``. ``read`` decodes a valid match
    into an array of mixed-radix digits, each a ``value`` and its ``radix``, and ``write`` encodes new digits in the
    original layout. ``trait`` is a predicate on the digits whose result the pseudonym must preserve.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    trait: Callable[[Column], Column] = lambda values: F.lit(False)


def _radix_digit(value: Column | int, radix: Column | int) -> Column:
    return F.struct(
        F.lit(value).cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def _split_chars(value: Column) -> Column:
    return F.split(value, "")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _strip_separators(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _restore_separators(original: Column, compact: Column) -> Column:
    """Reinsert the separators of ``original`` between the letters and digits of ``compact``."""
    return _interleave(F.split(original, "[0-9A-Za-z]"), _split_chars(compact))


def _interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators, values, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )


def _always_valid(_: Column) -> Column:
    return F.lit(True)


def _build_charwise_format(
    name: str,
    pattern: str,
    valid: Callable[[Column], Column] = _always_valid,
    head: str = "",
    tail: str = "",
    repair: Callable[[Column], Column] = lambda compact: compact,
) -> PiiFormat:
    """Build a format that maps digits to digits and ASCII letters to the same case, leaving other characters as is.

    The prefix matching ``head`` and the suffix matching ``tail`` are preserved; ``repair`` recomputes check digits.
    """

    def map_char_class(character: Column, func: Callable[[str], int]) -> Column:
        return F.coalesce(
            *(
                F.when(character.between(chars[0], chars[-1]), func(chars))
                for chars in _CHARACTER_CLASSES
            )
        )

    def base_code(character: Column) -> Column:
        return map_char_class(character, lambda chars: ord(chars[0]))

    def extract_affixes(value: Column) -> list[Column]:
        return [
            _strip_separators(F.regexp_extract(value, regex, 0))
            for regex in (f"^(?:{head})", f"(?:{tail})$")
        ]

    def extract_body(value: Column) -> Column:
        return F.regexp_extract_all(
            F.regexp_replace(value, f"^(?:{head})|(?:{tail})$", ""),
            F.lit("[0-9A-Za-z]"),
            0,
        )

    def decode(value: Column) -> Column:
        return F.transform(
            extract_body(value),
            lambda c: _radix_digit(F.ascii(c) - base_code(c), map_char_class(c, len)),
        )

    def encode(value: Column, places: Column) -> Column:
        body = F.array_join(
            F.zip_with(
                extract_body(value),
                places,
                lambda c, digit: F.char(base_code(c) + digit),
            ),
            "",
        )
        prefix, suffix = extract_affixes(value)
        return _restore_separators(value, let(F.concat(prefix, body, suffix), repair))

    return PiiFormat(name, pattern, valid, decode, encode)


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, string.digits, "0246813579"))
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(_split_chars(F.reverse(digits)), apply_weight),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _with_luhn_check_digit(digits: Column) -> Column:
    payload = F.left(digits, F.length(digits) - 1)
    return F.concat(
        payload,
        F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), 10).cast("string"),
    )


def _iban_remainder(compact: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    return F.aggregate(
        _split_chars(F.regexp_replace(compact, "^(....)(.*)", "$2$1")),
        F.lit(0),
        update_remainder,
    )


def _with_iban_check_digits(compact: Column) -> Column:
    check_digits = 98 - _iban_remainder(F.overlay(compact, F.lit("00"), 3))
    return F.overlay(compact, F.lpad(check_digits.cast("string"), 2, "0"), 3)


def _decode_ssn(value: Column) -> Column:
    """Decode an SSN into mixed-radix digits. Valid areas are 1-899 except 666, groups 1-99 and serials 1-9999."""
    area, group, serial = (
        F.split_part(value, F.lit("-"), F.lit(part)).cast("int") for part in (1, 2, 3)
    )
    return F.array(
        _radix_digit(area - 1 - (area > 666).cast("int"), 898),
        _radix_digit(group - 1, 99),
        _radix_digit(serial - 1, 9_999),
    )


def _encode_ssn(_: Column, places: Column) -> Column:
    return F.format_string(
        "%03d-%02d-%04d",
        places[0] + 1 + (places[0] >= 665).cast("int"),
        places[1] + 1,
        places[2] + 1,
    )


def _split_nanp_phone(value: Column) -> list[Column]:
    return [
        F.substring(_extract_digits(value), *part).cast("int")
        for part in ((-10, 3), (-7, 3), (-4, 4))
    ]


def _min_nanp_code(code: Column) -> Column:
    """Return the lower bound for an area code or exchange. Valid ones start at 200; mistyped lower ones map to 0-199."""
    return F.when(code >= 200, 200).otherwise(0)


def _decode_nanp_phone(value: Column) -> Column:
    *codes, line = _split_nanp_phone(value)
    area, exchange = (
        _radix_digit(
            code - _min_nanp_code(code), F.when(code >= 200, 800).otherwise(200)
        )
        for code in codes
    )
    return F.array(area, _radix_digit(line, 10_000), exchange)


def _encode_nanp_phone(value: Column, places: Column) -> Column:
    area, exchange, _ = _split_nanp_phone(value)
    digits = F.format_string(
        "1%03d%03d%04d",
        places[0] + _min_nanp_code(area),
        places[2] + _min_nanp_code(exchange),
        places[1],
    )
    return _restore_separators(value, F.right(digits, F.length(_extract_digits(value))))


def _min_octet(octet: Column) -> Column:
    return F.element_at(F.lit([0, 10, 100]), F.length(octet))


def _decode_ipv4(value: Column) -> Column:
    """Decode an address so that each octet keeps its length, staying within 0-9, 10-99 or 100-255."""
    radices = F.lit([10, 90, 156])
    return F.transform(
        F.split(value, r"\."),
        lambda o: _radix_digit(
            o.cast("int") - _min_octet(o), F.element_at(radices, F.length(o))
        ),
    )


def _encode_ipv4(value: Column, places: Column) -> Column:
    return F.array_join(
        F.zip_with(
            F.split(value, r"\."),
            places,
            lambda o, digit: (_min_octet(o) + digit).cast("string"),
        ),
        ".",
    )


def _parse_date(value: Column) -> Column:
    """Parse a date into ``day`` (days since 1900) and ``notation`` (its format), or null if no format applies."""

    def try_parse(pattern: str, date_format: str) -> Column:
        day = F.datediff(
            F.when(value.rlike(f"^{pattern}$"), F.try_to_date(value, date_format)),
            F.lit(_FIRST_DAY),
        )
        in_range = day.between(0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1)
        return F.when(
            in_range, F.struct(day.alias("day"), F.lit(date_format).alias("notation"))
        )

    return F.coalesce(*(try_parse(*format_spec) for format_spec in _DATE_FORMATS))


def _decode_date(value: Column) -> Column:
    low, high = _DAY_RADICES
    return let(
        _parse_date(value)["day"],
        lambda day: F.array(
            _radix_digit(day % low, low), _radix_digit(F.floor(day / low), high)
        ),
    )


def _date_from_digits(places: Column) -> Column:
    return F.date_add(F.lit(_FIRST_DAY), places[0] + _DAY_RADICES[0] * places[1])


def _encode_date(value: Column, places: Column) -> Column:
    return F.call_function(
        "date_format", _date_from_digits(places), _parse_date(value)["notation"]
    )


def _is_day_unambiguous(places: Column) -> Column:
    """Check for a day above 12. Only that marks 13/02/2020 as day-first, so it must not map to e.g. 04/05/1987."""
    return F.dayofmonth(_date_from_digits(places)) > 12


# Every value of every format matches this prefilter, which is much cheaper than the full patterns.
_PII_PREFILTER_PATTERN = "[0-9@]|A[KS]IA"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL_PATTERN = r"(?i:password|passwd|secret|token|api[_-]?key) ?[=:] ?[\"']?"

# If several formats match a value, the first one whose validation passes is used.
PII_FORMATS = (
    _build_charwise_format(
        "email",
        r"[0-9A-Za-z][\p{L}\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        tail=r"\.[A-Za-z]+",
    ),
    _build_charwise_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
        valid=lambda value: _iban_remainder(_strip_separators(value)) == 1,
        head="....",
        repair=_with_iban_check_digits,
    ),
    _build_charwise_format(
        "card",
        r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        valid=lambda value: _luhn_remainder(_extract_digits(value)) == 0,
        head=".",
        tail=".",
        repair=_with_luhn_check_digit,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        _decode_ssn,
        _encode_ssn,
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        _always_valid,
        _decode_nanp_phone,
        _encode_nanp_phone,
    ),
    _build_charwise_format(
        "phone",
        r"\+[1-9]\d{0,14}+(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{1,8}+(?!\d)){0,5}",
        valid=lambda value: F.length(_extract_digits(value)) >= 8,
        # Country codes are 1, 7, or begin with two other digits.
        head=r"\+(?:[17]|\d\D*\d)",
    ),
    PiiFormat(
        "ipv4",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        _decode_ipv4,
        _encode_ipv4,
    ),
    PiiFormat(
        "date",
        "|".join(dict.fromkeys(pattern for pattern, _ in _DATE_FORMATS)),
        lambda value: F.isnotnull(_parse_date(value)),
        _decode_date,
        _encode_date,
        _is_day_unambiguous,
    ),
    _build_charwise_format(
        "credential",
        rf"(?:AKIA|ASIA)[0-9A-Z]{{16}}|{_SECRET_LABEL_PATTERN}(?=[A-Za-z_-]{{0,255}}\d)[\w-]{{8,256}}",
        head=f"AKIA|ASIA|{_SECRET_LABEL_PATTERN}",
    ),
)


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymize valid matches of ``formats`` in ``text`` and add ``pii_kinds``, their format names in text order.

    All other text is unchanged, including matches that fail validation. Null text stays null and has no
    PII kinds. Only dates without leading zeros or with a full month name can change length.
    The key derived from ``secret`` appears in the query plan, so event logs are as sensitive as the secret.
    """
    return with_struct_fields(
        docs, _replace_pii(F.col("text"), secret, formats, inverse=False)
    )


def pseudonymize_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Return the text produced by :func:`pseudonymize` as a column expression."""
    return _replace_pii(text, secret, formats, inverse=False)["text"]


def depseudonymize_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Reverse :func:`pseudonymize`. All values are restored, but a date's leading zeros or month name may differ."""
    return _replace_pii(text, secret, formats, inverse=True)["text"]


def _replace_pii(
    text: Column, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not secret or not formats:
        raise ValueError("a secret and at least one format are needed")
    key = hashlib.sha256(secret.encode()).hexdigest()
    format_names = F.lit([fmt.name for fmt in formats])
    # A match may be followed by the T of a timestamp, but must not be adjacent to any other letter or digit.
    combined_pattern = rf"(?<![0-9A-Za-z])(?:{'|'.join(fmt.pattern for fmt in formats)})(?!(?!T\d\d:)[0-9A-Za-z])"

    def case_when(
        make_branch: Callable[[int, PiiFormat], tuple[Column, Column]],
    ) -> Column:
        first, *rest = (make_branch(index, fmt) for index, fmt in enumerate(formats))
        return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))

    def classify_match(value: Column) -> Column:
        kind = case_when(
            lambda index, fmt: (
                F.when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.valid(value)),
                index,
            )
        )
        return F.struct(value.alias("value"), kind.alias("kind"))

    def replace_match(match: Column) -> Column:
        value, kind = match["value"], match["kind"]
        places = case_when(lambda index, fmt: (kind == index, fmt.read(value)))
        format_key = F.concat(F.lit(key), format_names[kind])

        def has_trait(values: Column) -> Column:
            return case_when(lambda index, fmt: (kind == index, fmt.trait(values)))

        permuted = let(
            places,
            lambda p: permute_within_class(
                p["value"], p["radix"], format_key, has_trait, inverse
            ),
        )
        encoded = let(
            permuted,
            lambda digits: case_when(
                lambda index, fmt: (kind == index, fmt.write(value, digits))
            ),
        )
        return F.when(F.isnull(kind), value).otherwise(encoded)

    def rewrite_text(matches: Column) -> Column:
        replaced_text = _interleave(
            F.split(text, combined_pattern), F.transform(matches, replace_match)
        )
        return F.struct(
            F.when(F.size(matches) > 0, replaced_text).otherwise(text).alias("text"),
            F.array_compact(
                F.transform(matches, lambda match: format_names[match["kind"]])
            ).alias("pii_kinds"),
        )

    prefiltered = F.when(text.rlike(_PII_PREFILTER_PATTERN), text).otherwise("")
    return let(
        F.transform(
            F.regexp_extract_all(prefiltered, F.lit(combined_pattern), 0),
            classify_match,
        ),
        rewrite_text,
    )
