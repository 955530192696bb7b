"""Values at the edges of what the loaders accept and the reports print. All texts are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tickstream.functions import parse
from tickstream.operators.bars import exact_sum


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "x string").select(column(F.col("x"))).first()[0]


@pytest.mark.parametrize("value", ['a"b\\c\né', "x" * 1_000_000, ""])
def test_quoted_payload_of_any_length(spark, value):
    assert one(spark, json.dumps(value), parse.json_string_value) == value


@pytest.mark.parametrize("value", ['"a"b"', '"a\\x"', '"a\nb"', '"', '"a\\"'])
def test_malformed_quotes_are_null(spark, value):
    assert one(spark, value, parse.json_string_value) is None


@pytest.mark.parametrize("value", ["10\r", "10\n", "10\r\n", " 10"])
def test_line_ends_are_no_part_of_a_number(spark, value):
    assert one(spark, value, parse.int_value) is None
    assert one(spark, value, parse.finite_decimal) is None


def test_times(spark):
    as_text = lambda x: parse.iso_timestamp(x).cast("string")
    assert one(spark, "2026-03-02 09:30:00.1234567891", as_text) == "2026-03-02 09:30:00.123456"
    assert one(spark, "2026-03-02 09:30:00\r", as_text) is None


@pytest.mark.parametrize("values, total", [([4e-11], 4e-11), ([0.1] * 10, 1.0), ([1e29, 1e29], 2e29), ([None, 2.5], 2.5), ([None], None)])
def test_sums(spark, values, total):
    rows = spark.createDataFrame([(x,) for x in values], "x double").repartition(3)
    assert rows.agg(exact_sum("x")).first()[0] == total
