"""Test that string parsing is strict and matches Python's decimal and datetime modules."""

import re
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from orderlake.functions import parsing
from orderlake.sources.scratch import create_control_df
from tests import support
from tests.support import at


def parse_values(spark, texts, data_type):
    raw_df = create_control_df(spark, enumerate(texts), "number int, text string")
    parsed_df = raw_df.orderBy("number").selectExpr(parsing.parse("text", data_type))
    return [value for (value,) in parsed_df.collect()]


def round_within_bounds(text, quantum, rounding, min_value, max_value):
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(" ")):
        return None
    with localcontext(prec=200):
        value = Decimal(text.strip(" ")).quantize(Decimal(quantum), rounding)
    return value if min_value <= value <= max_value else None


numeric_strings = st.from_regex(
    r" ?[+-]?[0-9]{1,12}(\.[04599]{1,45})? ?", fullmatch=True
)
noisy_strings = st.text("0123456789.+-eE \t\n,٣", max_size=6)
batches = st.lists(numeric_strings | noisy_strings, min_size=40, max_size=40)


@settings(max_examples=8, deadline=None)
@given(texts=batches)
def test_quantities_round_half_to_even(spark, texts):
    expected = [
        round_within_bounds(text, "1", ROUND_HALF_EVEN, -(2**31), 2**31 - 1)
        for text in texts
    ]
    assert parse_values(spark, texts, "int") == expected


@settings(max_examples=8, deadline=None)
@given(texts=batches)
def test_money_rounds_half_away_from_zero(spark, texts):
    max_amount = Decimal("9999999999.99")
    expected = [
        round_within_bounds(text, "0.01", ROUND_HALF_UP, -max_amount, max_amount)
        for text in texts
    ]
    assert parse_values(spark, texts, "decimal(12,2)") == expected


def test_rounding_ties_and_numeric_bounds(spark):
    texts = [
        "0.5",
        "1.5",
        "2.5",
        "-2.5",
        "2.5000000000000000000000001",
        "2147483647.5",
        "1.",
        ".5",
    ]
    assert parse_values(spark, texts, "int") == [0, 2, 2, -2, 3, None, None, None]
    texts = ["9007199254740993", "9007199254740993.0", "9223372036854775808"]
    assert parse_values(spark, texts, "bigint") == [2**53 + 1, 2**53 + 1, None]
    texts = ["1.005", "-1.005", "999.994", "999.995", "0" * 50 + "7"]
    expected = [Decimal("1.01"), Decimal("-1.01"), Decimal("999.99"), None, Decimal(7)]
    assert parse_values(spark, texts, "decimal(5,2)") == expected


def test_timestamps_parse_without_timezone_conversion(spark):
    cases = {
        "2026-08-20": datetime(2026, 8, 20),
        " 2026-08-20 23:59:59.999999 ": at("2026-08-20T23:59:59.999999"),
        "2026-08-20T01:02:03Z": at("2026-08-20T01:02:03"),
        "2026-08-20T01:02:03.5-07:00": at("2026-08-20T01:02:03.5"),
        "2026-08-20T01:02:03+25:99": at("2026-08-20T01:02:03"),
        "2026-03-08T02:30:00": at("2026-03-08T02:30:00"),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert parse_values(spark, cases, "timestamp_ntz") == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_timestamps_parse_to_null(spark, ansi):
    texts = [
        "2026-02-29",
        "2026-8-20",
        "2026-08-20T24:00:00",
        "2026-08-20T10:00",
        "2026-08-20T10:00:00.1234567",
        "2026-08-20Z",
        "\t2026-08-20",
        "2026-08-20\n",
        "0000-01-01",
        "now",
    ]
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_values(spark, texts, "timestamp_ntz") == [None] * len(texts)


def test_boolean_parsing(spark):
    texts = ["true", " ON ", "Y", "1", "f", "Off", "0", "2", "", None]
    assert (
        parse_values(spark, texts, "boolean") == [True] * 4 + [False] * 3 + [None] * 3
    )


def test_fail_if_invalid_allows_blanks_and_reports_invalid_value(spark):
    parse_expr = parsing.fail_if_invalid("day", parsing.parse_timestamp_ntz("day"))
    blanks_df = create_control_df(spark, [(None,), ("",), ("  ",)], "day string")
    assert (
        support.collect_sorted_rows(blanks_df.selectExpr(parse_expr)) == [(None,)] * 3
    )
    with pytest.raises(SparkRuntimeException, match="invalid day: soon"):
        create_control_df(spark, [("soon",)], "day string").selectExpr(
            parse_expr
        ).collect()
