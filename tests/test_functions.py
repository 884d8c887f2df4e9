"""Column expressions on single values. The corrupted texts and phones are made up for the tests."""

import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.functions import dates, display, phones, references
from orderloom.plans.feed.cleansing import clean_amounts
from tests.support import create_df, tuples

INVALID_RESULT = (None, True)


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, cases, data_type="string"):
        df = create_df(spark, f"x {data_type}", [(value,) for value in cases])
        assert dict(tuples(df.select("x", expression.alias("y")))) == cases

    return assert_expression_results


def cleaned(spark, texts):
    df = clean_amounts(
        create_df(
            spark, "text string, amount string", [(text, text) for text in texts]
        ),
        ["amount"],
    )
    return {text: (amount, is_invalid) for text, amount, is_invalid in tuples(df)}


def test_amounts_are_cleaned_and_rounded_half_away_from_zero(spark):
    cases = {
        "S,I00": 5100,
        "1o,OOO": 10000,
        "12.50": 13,
        "-12.5": -13,
        "12.4999": 12,
        " +7 ": 7,
        "5.": 5,
        ".5": 1,
    }
    cases |= {"1E3": 1000, "25e-1": 3, "9999999999.4": 9_999_999_999, "0" * 50 + "1": 1}
    cases |= dict.fromkeys([",", "", None])
    assert cleaned(spark, cases) == {
        text: (amount, False) for text, amount in cases.items()
    }


def test_malformed_and_overflowing_amounts_are_invalid(spark):
    invalid_inputs = [
        "12x",
        "1 2",
        " ",
        ".",
        "-",
        "1e",
        "1d",
        "NaN",
        "Infinity",
        "１２",
        "5\n",
        "\t5",
        "1.2.3",
        "9999999999.5",
    ]
    assert cleaned(spark, invalid_inputs) == dict.fromkeys(
        invalid_inputs, INVALID_RESULT
    )


def test_extreme_exponents_do_not_raise_or_hang(spark):
    expected = {
        "0E50": (0, False),
        "1E-999999999": (0, False),
        "1E-99999999999": (0, False),
        "1E999999999": INVALID_RESULT,
    }
    expected |= {
        "1E2147483647": INVALID_RESULT,
        "12E2147483647": INVALID_RESULT,
        "1E99999999999": INVALID_RESULT,
    }
    assert cleaned(spark, expected) == expected


def test_random_amount_strings_match_decimal_reference(spark):
    def reference_clean_amount(text):
        text = text.upper().translate(str.maketrans("SOI", "501", ","))
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)? *", text):
            return None, bool(text)
        value = Decimal(text)
        return (
            (value.quantize(1, ROUND_HALF_UP), False)
            if value.copy_abs() < Decimal("9999999999.5")
            else INVALID_RESULT
        )

    rng = Random(1)
    texts = {
        "".join(rng.choices("0459sOi,,.. -+eE", k=rng.randint(1, 7)))
        for _ in range(5_000)
    }
    assert cleaned(spark, texts) == {
        text: reference_clean_amount(text) for text in texts
    }


def test_parses_day_first_date_formats(check):
    variants = [
        "03-JAN-2017",
        "3-jan-2017",
        "03-January-2017",
        "03/01/2017",
        " 3 1 2017 ",
        "3.Jan_2017",
    ]
    edge_cases = {
        "29-02-2016": date(2016, 2, 29),
        "10-10-1582": date(1582, 10, 10),
        "1-1-0001": date.min,
    }
    check(
        dates.parse_date("x"),
        dict.fromkeys(variants, date(2017, 1, 3))
        | edge_cases
        | {"31-12-9999": date.max},
    )


def test_invalid_dates_parse_to_null(check):
    invalid_inputs = [
        "31-02-2017",
        "29-02-1900",
        "2017-01-03",
        "03-JAN-17",
        "03012017",
        "0-1-2017",
        "1-13-2017",
        "1-1-0000",
    ]
    invalid_inputs += [
        "3-Sept-2017",
        "3--1-2017",
        "3–1–2017",
        "03-01-2017\n",
        "03-01-20170",
        "",
        None,
    ]
    check(dates.parse_date("x"), dict.fromkeys(invalid_inputs))


def test_parses_additional_date_formats(check):
    cases = {
        "2017-01-03": date(2017, 1, 3),
        "04-01-2017": date(2017, 1, 4),
        "soon": None,
    }
    check(dates.parse_date("x", ["yyyy-MM-dd"]), cases)


def test_seconds_between_floors_positive_and_negative_durations(check):
    start = datetime(2018, 3, 11, 6, tzinfo=UTC)
    cases = {
        start + timedelta(seconds=seconds): floored
        for seconds, floored in {1.9: 1, 0: 0, -0.1: -1, -2: -2}.items()
    }
    check(dates.whole_seconds_between(F.lit(start), "x"), cases, "timestamp")


def test_phone_normalization_is_idempotent(check):
    cases = {
        "s78.4 i266, 2o2 6OOO": "57841266,2026000",
        "+230-555": "+230-555",
        "x1\t2": "X1\t2",
    }
    cases |= dict.fromkeys([". ", None])
    check(phones.normalize_phones("x"), cases)
    check(phones.normalize_phones(phones.normalize_phones("x")), cases)


def test_phone_lists_split_into_two_formatted_numbers(check):
    cases = {
        "57841266,2026000": ["5784-1266", "202-6000"],
        ",2026000": [" ", "202-6000"],
        "2026000,2026001,2026002": ["202-6000", " "],
        "12345,202,6001": [" ", "202-6001"],
        None: [" ", " "],
    }
    check(F.array(*phones.format_contact_numbers("x")), cases)
    check(
        F.array(*phones.format_contact_numbers("x", legacy=True)),
        cases | {"57841266,2026000": ["5784-41266", "202-6000"]},
    )


def test_references_are_parsed_by_position(check):
    check(
        references.extract_order_number("x", 5),
        {"PO042": 42, "XY007": 7, "042": 42, "PO42": None, "PO04２": None},
    )
    check(
        references.extract_line_id("x", 5),
        {"PO001-07": 7, "PO001": None, "PO001-": None, "PO001-1a": None, "PO1-1": None},
    )
    check(
        references.extract_invoice_order_ref("x", 5),
        {"CRN_PO001.2": "PO001", "INV_P": "P", "INV": ""},
    )
    payments = {
        "INV_PO001.12": 12,
        "INV_PO001.02": 2,
        "INV_PO001": None,
        "INV_PO001.": None,
        "INV": None,
    }
    malformed = dict.fromkeys(
        [
            "INV_PO001-1",
            "INV_PO001.1b",
            "INV_PO001.1.5",
            "INV_PO001.1234567890",
            "INV_PO001\n",
        ]
    )
    check(references.extract_payment_number("x", 5), payments | malformed)
    check(
        references.has_invalid_payment_suffix("x", 5),
        dict.fromkeys(payments, False) | dict.fromkeys(malformed, True),
    )


def test_money_is_right_aligned_without_truncation(check):
    cases = {
        0: "          0.00",
        -1234: "     -1,234.00",
        10**19 + 1: "10,000,000,000,000,000,001.00",
        None: None,
    }
    check(display.format_money("x"), cases, "decimal(20,0)")


def test_dates_are_formatted_in_english(check):
    day = date(2007, 9, 3)
    check(display.format_period("x"), {day: "SEP-07", None: None}, "date")
    check(display.format_long_date("x"), {day: "September 3,2007", None: None}, "date")
    check(
        display.format_feed_date("x"),
        {day: "03-SEP-2007", date.min: "01-JAN-0001", None: None},
        "date",
    )


def test_title_case_capitalizes_after_any_separator(check):
    cases = {
        "O'NEIL-TECH co.ltd 24X7": "O'Neil-Tech Co.Ltd 24x7",
        " (éMILE)  ü\n": " (Émile)  Ü\n",
    }
    check(display.title_case("x"), cases | {"--": "--", None: None})


def test_fixed_width_fields_stay_aligned(check):
    cases = {
        "📦é": "📦é  📦é",
        "toolong": "tooltoolong",
        " a\r\n": " a   a  ",
        None: "    ",
    }
    check(display.format_fixed_width_line(["x", "x"], [4]), cases)
    with pytest.raises(ValueError, match="cannot lay out"):
        display.format_fixed_width_line(["a", "b", "c"], [4])
