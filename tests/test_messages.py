"""Decoding messages keeps values as written, and takes only complete objects."""

import json

import pytest
from pyspark.sql import functions as F

from rowmirror.functions.typing import convert_value
from rowmirror.operators.messages import classify_messages, decode_distinct
from rowmirror.sources.jdbc import bind
from rowmirror.sources.tables import MESSAGES


def landed(spark, *values):
    return spark.createDataFrame([(n, None, value) for n, value in enumerate(values)], MESSAGES)


@pytest.mark.parametrize("number", ["12.50", "1e3", "-0.10", "0.12345678901234567890", "98765432109876543210", "7"])
def test_numbers_keep_every_digit(spark, number):
    # made-up image: the number alone, in a nested value, and as part of a text
    value = '{"op":"c","after":{"n":%s,"nested":{"a":[%s]},"text":"x: 1.50, \\"2.50"},"ts_ms":5}' % (number, number)
    row = decode_distinct(landed(spark, value)).first()
    assert row["after"] == {"n": number, "nested": '{"a":[%s]}' % number, "text": 'x: 1.50, "2.50'}
    assert row["ts_ms"] == 5


def test_long_text_is_decoded(spark):
    text = 'a"1.5\\ ' * 5000
    row = decode_distinct(landed(spark, json.dumps({"op": "c", "after": {"n": 1.25, "text": text}}))).first()
    assert row["after"] == {"n": "1.25", "text": text}


@pytest.mark.parametrize("text,parsed", [
    ('{"op":"c"}', True), (' {"op":"c"} \n', True), ('{"op":"c"} xx', False), ('{"op":"c"}}', False), ('{"op":"c"}]', False),
    ('{"op":"c"},{"op":"c"}', False), ('{"op":"c"', False), ("5", False), ("", False), (None, False),
])
def test_only_a_complete_object_is_parsed(spark, text, parsed):
    assert classify_messages(landed(spark, text)).select(F.coalesce("parsed", F.lit(False))).first()[0] is parsed


def test_copies_are_counted_once(spark):
    rows = decode_distinct(landed(spark, '{"op":"c"}', '{"op":"c"}', None, '{"op":"d"}', "broken")).collect()
    assert sorted((r["msg_offset"], r["copies"], r["op"]) for r in rows) == [(0, 2, "c"), (3, 1, "d"), (4, 1, None)]


@pytest.mark.parametrize("text,value", [("1.5", 1.5), ("1e3", 1000.0), ("1.5d", None), ("NaN", None), (" 2 ", None), ("2\n", None)])
def test_double_takes_plain_numbers_only(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(convert_value(F.col("t"), "double", "c")).first()[0] == value


def test_parameters_are_bound_outside_quotes_only():
    query = "SELECT ':a', `b:a`, \"it\\\":a\" FROM t WHERE x = :a AND y = :b"
    assert bind(query, {"a": "it's \\", "b": 2}) == "SELECT ':a', `b:a`, \"it\\\":a\" FROM t WHERE x = 'it''s \\\\' AND y = 2"
