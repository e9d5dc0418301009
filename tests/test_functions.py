"""Tests for column functions. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, parse_json, transform

from tallyhaul.functions.csv_text import split_csv_fields, split_csv_records, unquoted
from tallyhaul.functions.json_values import (
    parse_wrapped_json,
    is_single_value,
    parse_json_integer,
    scalar_text,
)
from tallyhaul.functions.parsing import strict_date, strict_decimal
from tallyhaul.functions.periods import month_label, month_number
from tallyhaul.functions.text import WHITESPACE, blank_to_null, equals_ignore_case
from tallyhaul.functions.totals import REPORT_MONEY_TYPE, sum_money
from tests.awkward import BAD_DATES, frame


def assert_maps(spark, column_fn, expected: dict) -> None:
    df = frame(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", column_fn(col("text"))).collect()) == expected


def test_strict_decimal_accepts_only_plain_decimal_notation(spark):
    valid = ["0", "-0.00", "007", "5.5", "-3.25", "99999999.99", "0" * 50 + "1"]
    invalid = [
        "",
        "1.005",
        "1e2",
        "+5",
        ".5",
        "5.",
        "NaN",
        "100000000",
        "5\n",
        "٣",
        "9" * 50,
        None,
    ]
    amounts = {text: Decimal(text) for text in valid}
    assert_maps(spark, strict_decimal, amounts | dict.fromkeys(invalid))


def test_strict_date_accepts_only_valid_zero_padded_dates(spark):
    valid = {
        text: date.fromisoformat(text)
        for text in ["2024-02-29", "0001-01-01", "1582-10-10"]
    }
    assert_maps(
        spark, strict_date, valid | dict.fromkeys([*BAD_DATES, "2024-01-15\n", "2024"])
    )


def test_blank_to_null_trims_only_specified_characters(spark):
    assert_maps(
        spark, blank_to_null, {" a b ": "a b", "\ta": "\ta", "  ": None, None: None}
    )
    expected = {"\t\u3000a b\x1f\n": "a b", "\xa0\x85": None, "\u200ba": "\u200ba"}
    assert_maps(spark, lambda text: blank_to_null(text, WHITESPACE), expected)


def test_equals_ignore_case_matches_full_string_ignoring_ascii_case(spark):
    expected = {
        "In_Transit": True,
        "in_transit\n": False,
        "in_tranſit": False,
        None: None,
    }
    assert_maps(spark, lambda text: equals_ignore_case(text, "in_transit"), expected)


def test_month_number_converts_to_month_label(strained):
    days = ["0001-01-01", "1582-10-10", "2023-12-31", "2024-01-01", "9999-12-31"]
    labels = {day: day[:7] for day in days}
    assert_maps(
        strained, lambda text: month_label(month_number(text.cast("date"))), labels
    )


def test_csv_round_trip(spark):
    rng, documents = random.Random(0), {}
    for _ in range(200):
        rows = [
            ["".join(rng.choices('ab ,"\n\\é', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(rng.randint(1, 4))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        documents[buffer.getvalue()] = rows
    long_value = 'x"' * 50_000
    documents['"' + long_value.replace('"', '""') + '"'] = [[long_value]]

    def parse_csv(text):
        return transform(
            split_csv_records(text),
            lambda row: transform(split_csv_fields(row), unquoted),
        )

    assert_maps(spark, parse_csv, documents)


def test_is_single_value_requires_exactly_one_json_value(spark):
    valid = dict.fromkeys(['{"a": 1}', " [] \n", "null", '"x"'], True)
    invalid = dict.fromkeys(
        [None, "", "{} x", "{}]", "1,2", "{}{}", "{'a': 1}", "NaN", "[1"], False
    )
    assert_maps(
        spark,
        lambda text: is_single_value(text, parse_wrapped_json(text)),
        valid | invalid,
    )


def test_scalar_text_converts_json_scalars_to_strings(spark):
    numbers = {
        "25.500": "25.5",
        "45.0": "45",
        "1e7": "10000000",
        "-1.5E-7": "-0.00000015",
    }
    verbatim = {
        '"25.500"': "25.500",
        '"[1]"': "[1]",
        "true": "true",
        "12345678.25": "12345678.25",
    }
    nulls = dict.fromkeys(["null", "[1]", "{}"])
    assert_maps(
        spark, lambda text: scalar_text(parse_json(text)), numbers | verbatim | nulls
    )


def test_parse_json_integer_accepts_only_integer_literals(spark):
    expected = {
        "7": 7,
        "-7": -7,
        "7.0": None,
        '"7"': None,
        "7e0": None,
        str(2**63): None,
    }
    assert_maps(spark, lambda text: parse_json_integer(parse_json(text)), expected)


def test_sum_money_raises_on_overflow_without_ansi_mode(strained):
    costs_df = frame(strained, [(Decimal("99999999.99"),)] * 101, "cost decimal(10,2)")
    with pytest.raises(PySparkException, match="does not fit"):
        costs_df.agg(sum_money("cost", REPORT_MONEY_TYPE)).collect()
