"""Unit tests for the column functions that parse timestamps, numbers and labels."""

import math
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tillbook.functions.money import revenue
from tillbook.functions.numbers import is_negative_number, parse_amount, parse_int
from tillbook.functions.text import (
    fold_spelling,
    is_blank,
    normalize_status,
    trim_label,
)
from tillbook.functions.times import audit_timestamp, parse_timestamp, utc_date
from tillbook.runtime import create_small_dataframe

few_examples = settings(max_examples=8, deadline=None, database=None)


def apply_to_texts(spark, column_fn, texts):
    """Apply a column function to each string and return a dict of input to result."""
    df = create_small_dataframe(spark, [[text] for text in texts], "text string")
    return dict(
        collect_rows(df.select("text", column_fn(F.col("text")).alias("result")))
    )


def test_parse_timestamp_handles_all_supported_formats(spark):
    expected = {
        "2026-03-01T22:30:00Z": datetime(2026, 3, 1, 22, 30),
        "2026-03-01T22:30:00-05:00": datetime(2026, 3, 2, 3, 30),
        "2026-03-01T22:30:00+0530": datetime(2026, 3, 1, 17),
        "2026-03-01 22:30:00 +02": datetime(2026, 3, 1, 20, 30),
        "2026-03-01 22:30:00 UTC": datetime(2026, 3, 1, 22, 30),
        "2026-03-01 09:00:00 Asia/Tokyo": datetime(2026, 3, 1),
        "\t2026-3-1T1:2:3.123456789Z \n": datetime(2026, 3, 1, 1, 2, 3, 123456),
        "2026-03-01 01:02:03.5": datetime(2026, 3, 1, 1, 2, 3, 500000),
        # This local time falls in a DST gap in the test session's time zone.
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-01T07:45": datetime(2026, 3, 1, 7, 45),
        " 2026-03-01 7 ": datetime(2026, 3, 1, 7),
        "2024-02-29": datetime(2024, 2, 29),
        "2026-03": datetime(2026, 3, 1),
        "2026": datetime(2026, 1, 1),
    }
    assert apply_to_texts(spark, parse_timestamp, expected) == expected


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        *(None, "", " ", "soon", "03/01/2026", "1767225600", "26-03-01", "+2026-03-01"),
        *(
            "10:15:30",
            "T10:15:30",
            "10:15:30Z",
            "10:15:30-05:00",
            "2026-03-01t10:15:30",
        ),
        *("2026-02-29", "2026-13-01", "2026-003-01T00:00:00Z", "2026-03-01T24:00:00Z"),
        *(
            "2026-03-01T10:15Z",
            "2026-03-01Z",
            "2026-03-01  10:15:30",
            "2026-03T10:15:30Z",
        ),
        *("2026-03-01T10:15:30 Mars/Base", "2026-03-01T10:15:30+19:00", "2026-03-01T"),
        *("2026-03-01T10:15+01:00", "2026-03-01 T10:15:30Z", "2026-03-01-10:15:30Z"),
    ]
    assert apply_to_texts(spark, parse_timestamp, invalid_inputs) == dict.fromkeys(
        invalid_inputs
    )


def test_dates_are_derived_in_utc(spark):
    expected = {
        "2026-03-01T22:30:00-05:00": date(2026, 3, 2),
        "2026-03-02T00:00:00Z": date(2026, 3, 2),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert (
        apply_to_texts(spark, lambda col: utc_date(parse_timestamp(col)), expected)
        == expected
    )


def test_audit_timestamp_treats_naive_datetime_as_utc(spark):
    noon = datetime(2026, 7, 2, 12)
    assert collect_rows(spark.range(1).select(audit_timestamp(noon))) == [(noon,)]


def test_parse_int_truncates_fractional_part(spark):
    valid_cases = {
        "7": 7,
        "007": 7,
        " +7\t": 7,
        "2.7": 2,
        "-2.7": -2,
        "3.": 3,
        "-.5": 0,
    }
    valid_cases |= {
        "2147483647": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "0000000000042": 42,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "-",
        "1e2",
        "2147483648",
        "1,000",
        "0x10",
        "1 2",
        "1.2.3",
        "\u0663",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_to_texts(spark, parse_int, expected) == expected


def test_parse_amount_rounds_half_away_from_zero(spark):
    valid_cases = {
        "7.50": 7.5,
        "1.005": 1.01,
        "-0.005": -0.01,
        "-0.004": 0,
        " 2.5E1 ": 25,
    }
    valid_cases |= {"1.5d": 1.5, "1e999": math.inf}
    valid_cases |= {"nan": "NaN", "+Inf": math.inf, "-INFINITY": -math.inf}
    invalid_inputs = [None, "", "tbd", "$5", "1,5", "(5.00)", "0x10p0", "-nan", "e5"]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_to_texts(spark, parse_amount, expected) == expected


def test_is_negative_number_checks_unrounded_value(spark):
    expected = dict.fromkeys(["-1", " -0.004", "-Infinity", "-1e-9"], True)
    expected |= dict.fromkeys([None, "", "-0.0", "NaN", "1e-2", "-tbd", "0"], False)
    assert apply_to_texts(spark, is_negative_number, expected) == expected


@few_examples
@given(st.lists(st.text("0123456789..-+e \t", max_size=12), min_size=150, max_size=150))
def test_number_parsing_matches_python_reference(spark, texts):
    decimal_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)"

    def to_int(text):
        number = (
            int(Decimal(text))
            if re.fullmatch(decimal_pattern + r"\s*", text)
            else math.inf
        )
        return number if -(2**31) <= number < 2**31 else None

    def to_amount(text):
        if not re.fullmatch(decimal_pattern + r"(e[+-]?\d+)?\s*", text):
            return None
        if math.isinf(number := float(text)):
            return number
        return float(
            Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(400))
        )

    assert apply_to_texts(spark, parse_int, texts) == {
        text: to_int(text) for text in texts
    }
    assert apply_to_texts(spark, parse_amount, texts) == {
        text: to_amount(text) for text in texts
    }


def test_is_blank_and_trim_label_treat_only_spaces_as_whitespace(spark):
    expected_blank = {
        None: True,
        "": True,
        "   ": True,
        "\t": False,
        "\u00a0": False,
        " A": False,
    }
    assert apply_to_texts(spark, is_blank, expected_blank) == expected_blank
    expected_trimmed = {
        None: None,
        "  ": "",
        " Far  Isles ": "Far  Isles",
        "Tea\t ": "Tea\t",
    }
    assert apply_to_texts(spark, trim_label, expected_trimmed) == expected_trimmed


def test_normalize_status_lowercases_regardless_of_locale(spark):
    expected = {" VOIDED ": "voided", "LIVR\u00c9": "livr\u00e9", None: None}
    assert apply_to_texts(spark, normalize_status, expected) == expected


def test_spelling_variants_normalize_to_same_value(spark):
    variants = ["C\u00f4te Sud", " CO\u0302TE\u00a0 SUD\t", "c\u00f4te\tsud"]
    assert set(apply_to_texts(spark, fold_spelling, variants).values()) == {
        "c\u00f4te sud"
    }


def test_revenue_is_exact_and_ignores_non_finite_amounts(spark):
    def sum_revenue(*amounts):
        return (
            create_small_dataframe(spark, [[a] for a in amounts], "amount double")
            .agg(revenue())
            .first()[0]
        )

    assert (
        sum_revenue(1e13, *[0.01] * 1000, math.nan, math.inf, -math.inf, None)
        == 1e13 + 10
    )
    assert sum_revenue(math.nan, None) is None
