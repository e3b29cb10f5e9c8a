"""Type rules and value conversion."""

import pytest
from pyspark.sql import functions as F

from rowmirror.functions.typing import (
    alter_type,
    convert_value,
    core_type,
    create_type,
    render_epoch_text,
    stamp_text,
    value_converts,
)

CREATE_CASES = [
    ("tinyint", "int"), ("SMALLINT", "int"), ("mediumint", "int"), ("int", "int"), ("integer", "int"),
    ("bigint", "bigint"), ("numeric", "bigint"), ("real", "bigint"), ("float", "float"),
    ("double", "double"), ("decimal", "double"), ("bit", "boolean"), ("boolean", "boolean"),
    ("varchar", "string"), ("text", "string"), ("datetime", "string"), ("json", "string"),
    ("blob", "string"), ("geometry", "string"), ("enum", "string"), ("year", "string"), ("byte", "string"),
]

ALTER_CASES = [
    ("INT(11)", "INT", "int"), ("tinyint(4)", "TINYINT", "int"), ("BYTE", "BYTE", "int"),
    ("bigint(20) unsigned", "BIGINT", "bigint"), ("BIGINT UNSIGNED", "BIGINT", "bigint"),
    ("decimal(10,2)", "DECIMAL", "double"), ("FLOAT", "FLOAT", "double"), ("double", "DOUBLE", "double"),
    ("datetime", "DATETIME", "string"), ("varchar(64)", "VARCHAR", "string"), ("json", "JSON", "string"),
    ("mystery", "MYSTERY", "string"),
]


def test_create_rules(spark):
    df = spark.createDataFrame(CREATE_CASES, "t string, want string")
    got = df.select("want", create_type(F.col("t")).alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got), got


def test_alter_rules(spark):
    df = spark.createDataFrame(ALTER_CASES, "t string, core string, want string")
    got = df.select("core", "want", core_type(F.col("t")).alias("c")).select(
        "core", "want", "c", alter_type(F.col("c")).alias("got")
    ).collect()
    assert all(r["c"] == r["core"] and r["got"] == r["want"] for r in got), got


# made-up image values and column names
@pytest.mark.parametrize(
    "text,typ,name,want",
    [
        ("187953", "bigint", "part_id", 187953),
        ("4294967295", "int", "apply_id", None),
        ("4294967295", "bigint", "apply_id", 4294967295),
        ("12.0", "int", "n", None),
        ("-2147483648", "int", "n", -2147483648),
        ("12.50", "double", "amount", 12.5),
        ("abc", "double", "amount", None),
        ("true", "boolean", "is_active", True),
        ("1", "boolean", "is_active", None),
        ("1643270684000", "string", "pay_time", "2022-01-27 08:04:44"),
        ("1643270684000", "string", "paid_at", "1643270684000"),
        ("164500427064", "string", "pay_time", "164500427064"),
        ("1643270684", "string", "create_time", "1643270684"),
        ("", "string", "pay_time", ""),
        (None, "string", "pay_time", None),
    ],
)
def test_convert_value(spark, text, typ, name, want):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(convert_value(F.col("t"), typ, name).alias("v")).first()["v"]
    assert got == want
    converts = df.select(value_converts(F.col("t"), F.lit(typ)).alias("ok")).first()["ok"]
    assert converts == (text is None or want is not None or typ == "string")


def test_render_keeps_non_epoch_values(spark):
    rows = [("1643270684999",), (" 1643270684000",), ("+643270684000",), ("１６４３２７０６８４０００",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r["v"] for r in df.select(render_epoch_text(F.col("t")).alias("v")).collect()]
    assert got == ["2022-01-27 08:04:44", " 1643270684000", "+643270684000", "１６４３２７０６８４０００"]


def test_render_in_other_zone(spark):
    df = spark.createDataFrame([("1643270684000",)], "t string")
    got = df.select(render_epoch_text(F.col("t"), "Asia/Shanghai").alias("v")).first()["v"]
    assert got == "2022-01-27 16:04:44"


def test_stamp_text():
    import datetime as dt

    assert stamp_text(dt.datetime(2024, 3, 8, 8, 0, tzinfo=dt.timezone(dt.timedelta(hours=8)))) == "2024-03-08 00:00:00"
