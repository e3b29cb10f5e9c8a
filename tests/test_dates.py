"""Date parsing, formatting, shifting, gaps and age labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowmirror.functions import dates as D


# made-up date texts, valid and invalid
@pytest.mark.parametrize(
    "text,want",
    [
        ("20220228", dt.datetime(2022, 2, 28)),
        ("2022/02/28", dt.datetime(2022, 2, 28)),
        ("2022-02-28", dt.datetime(2022, 2, 28)),
        ("20220228131415", dt.datetime(2022, 2, 28, 13, 14, 15)),
        ("2022-02-28 13:14:15.0", dt.datetime(2022, 2, 28, 13, 14, 15)),
        ("2022-02-28 13:14:15.123", dt.datetime(2022, 2, 28, 13, 14, 15, 123000)),
        ("2022/02/28 13:14", dt.datetime(2022, 2, 28, 13, 14)),
        ("2022-02-28 13", dt.datetime(2022, 2, 28, 13)),
        ("20220228\n", None),
        ("2022-02-28\n", None),
        ("20220230", None),
        ("2022-02-28 24:00:00", None),
        ("2022-02-28 23:60", None),
        ("2022-02/28", None),
        ("202202", None),
        (" 20220228", None),
        ("null", None),
        ("NULL", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_datetime_text(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(D.parse_datetime_text(F.col("t")).alias("v")).first()["v"] == want


def test_formats_and_shifts(spark):
    df = spark.createDataFrame([("1643270684000", "2021-12-31 23:30:00")], "ms string, t string")
    row = df.select(
        D.format_epoch_ms_text(F.col("ms"), D.CN_DATE).alias("cn"),
        D.format_epoch_ms_text(F.lit("164500427064"), D.CN_DATE).alias("blank"),
        F.date_format(F.date_add(F.to_date(F.col("t").cast("timestamp_ntz")), 1), D.DAY_KEY).alias("next"),
        F.date_format(F.col("t").cast("timestamp_ntz"), D.SMS_TIME).alias("sms"),
    ).first()
    assert row["cn"] == "2022年01月27日"
    assert row["blank"] == ""
    assert row["next"] == "20220101"
    assert row["sms"] == "12月31日23:30"


def test_gaps(spark):
    df = spark.createDataFrame([(-90_000,), (90_061_000,), (0,)], "ms bigint")
    rows = df.select(D.int_div(F.col("ms"), 60_000).alias("m"), D.range_text(F.col("ms")).alias("r")).collect()
    assert [r["m"] for r in rows] == [-1, 1501, 0]
    assert [r["r"] for r in rows] == ["0天0小时0分钟", "1天1小时1分钟", "0天0小时0分钟"]


def test_millis_between(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:01.5", "2024-01-01 00:00:00")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert df.select(D.millis_between(F.col("a"), F.col("b")).alias("d")).first()["d"] == 1500


def test_age_labels(spark):
    ages = [(-20, 0), (300, 0), (301, 0), (3_600, 0), (3_601, 0), (86_400, 0), (86_401, 0), (172_800, 0),
            (172_801, 1709251200000)]
    df = spark.createDataFrame(ages, "age bigint, ms bigint")
    got = [r["l"] for r in df.select(D.age_label(F.col("age"), F.col("ms")).alias("l")).collect()]
    assert got == ["刚刚", "刚刚", "5分钟前", "60分钟前", "1小时前", "24小时前", "昨天", "昨天", "2024-03-01"]
