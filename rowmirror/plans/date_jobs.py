"""Date clean-up jobs over a mirrored source table (pay_orders).

Each job reads the whole table and derives columns with the expressions of
:mod:`rowmirror.functions.dates`; they are narrow projections with no shuffle
except the single aggregate of :func:`audit_dates`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmirror.functions import dates as D
from rowmirror.functions.typing import EPOCH_MS_TEXT, epoch_ms_to_local, render_epoch_text, stamp_text
from rowmirror.sources.tables import read_table
from rowmirror.storage import run_folder

AS_OF = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)


def _orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "pay_orders")


def normalize_dates(spark: SparkSession, tables: str) -> DataFrame:
    """biz_date text and 13-digit pay_time text as real timestamps, strictly."""
    o = _orders(spark, tables)
    return o.select(
        "order_id",
        "biz_date",
        D.parse_datetime_text(F.col("biz_date")).alias("biz_ts"),
        D.epoch_ms_text_to_timestamp(F.col("pay_time")).alias("pay_ts"),
    )


def audit_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of missing or invalid business dates and impossible time ranges;
    the failing rows are written to a side table."""
    o = _orders(spark, tables)
    missing = D.is_missing_text(F.col("biz_date"))
    bad = ~missing & D.parse_datetime_text(F.col("biz_date")).isNull()
    bad_range = F.coalesce(F.col("update_time") < F.col("create_time"), F.lit(False))
    pay_local = epoch_ms_to_local(F.col("pay_time").try_cast("bigint"))
    pay_before = F.coalesce(F.col("pay_time").rlike(EPOCH_MS_TEXT) & (pay_local < F.col("create_time")), F.lit(False))
    flagged = o.select(
        "*",
        missing.alias("missing_biz_date"),
        bad.alias("bad_biz_date"),
        bad_range.alias("bad_range"),
        pay_before.alias("pay_before_create"),
    )
    failing = flagged.where(F.col("missing_biz_date") | F.col("bad_biz_date") | F.col("bad_range") | F.col("pay_before_create"))
    failing.write.parquet(run_folder(spark, "date_failures"))
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("missing_biz_date").alias("missing_biz_date"),
        F.count_if("bad_biz_date").alias("bad_biz_date"),
        F.count_if("bad_range").alias("bad_range"),
        F.count_if("pay_before_create").alias("pay_before_create"),
    )


def format_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Partition keys and export strings from create_time, and pay_time as a Chinese date."""
    o = _orders(spark, tables)
    c = F.col("create_time")
    return o.select(
        "order_id",
        F.date_format(c, D.DAY_KEY).alias("day_key"),
        F.date_format(c, D.MONTH_KEY).alias("month_key"),
        F.date_format(c, D.WEB_DATE).alias("web_date"),
        F.date_format(c, D.CN_DATE).alias("cn_date"),
        F.date_format(c, D.CN_DATETIME).alias("cn_datetime"),
        F.date_format(c, D.SMS_TIME).alias("sms_time"),
        D.format_epoch_ms_text(F.col("pay_time"), D.CN_DATE).alias("pay_cn"),
    )


def shift_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact-duration offsets, calendar next/previous day and month start of create_time."""
    o = _orders(spark, tables)
    c = F.col("create_time")
    return o.select(
        "order_id",
        F.timestamp_add("HOUR", F.lit(1), c).alias("plus_1h"),
        F.timestamp_add("MINUTE", F.lit(30), c).alias("plus_30m"),
        F.timestamp_add("SECOND", F.lit(45), c).alias("plus_45s"),
        F.timestamp_add("SECOND", F.lit(86_400), c).alias("plus_1d"),
        F.timestamp_add("SECOND", F.lit(-86_400), c).alias("minus_1d"),
        F.date_format(F.date_add(F.to_date(c), 1), D.DAY_KEY).alias("next_day"),
        F.date_format(F.date_sub(F.to_date(c), 1), D.DAY_KEY).alias("prev_day"),
        F.date_trunc("month", c).cast("timestamp_ntz").alias("month_start"),
    )


def elapsed_between(spark: SparkSession, tables: str) -> DataFrame:
    """Gap from create_time to update_time in ms, s, minutes and days, and as text."""
    o = _orders(spark, tables)
    diff = D.millis_between(F.col("update_time"), F.col("create_time"))
    return o.select("order_id", diff.alias("diff_ms")).select(
        "order_id",
        "diff_ms",
        D.int_div(F.col("diff_ms"), 1000).alias("diff_s"),
        D.int_div(F.col("diff_ms"), 60_000).alias("diff_min"),
        D.int_div(F.col("diff_ms"), 86_400_000).alias("diff_day"),
        D.range_text(F.col("diff_ms")).alias("range_text"),
    )


def render_epoch_times(spark: SparkSession, tables: str, zone: str = "UTC") -> DataFrame:
    """pay_time with 13-digit epoch-millisecond text rendered as a date-time in ``zone``."""
    o = _orders(spark, tables)
    return o.select("order_id", "pay_time", render_epoch_text(F.col("pay_time"), zone).alias("pay_time_rendered"))


def stamp_rows(spark: SparkSession, tables: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every row of one write stamped with the same data_update_time text."""
    o = _orders(spark, tables)
    return o.select("order_id", F.lit(stamp_text(as_of)).alias("data_update_time"))


# ------------------------------------------------- reference SQL (DuckDB)

EXPORT_DATES_SQL = """
SELECT order_id, strftime(create_time, '%Y%m%d') AS day_key, strftime(create_time, '%Y%m') AS month_key,
       strftime(create_time, '%Y-%m-%d') AS web_date, strftime(create_time, '%Y年%m月%d日') AS cn_date,
       strftime(create_time, '%Y年%m月%d日%H:%M:%S') AS cn_datetime, strftime(create_time, '%m月%d日%H:%M') AS sms_time,
       CASE WHEN regexp_full_match(coalesce(pay_time, ''), '[0-9]{13}')
            THEN strftime(make_timestamp(CAST(pay_time AS BIGINT) * 1000), '%Y年%m月%d日') ELSE '' END AS pay_cn
FROM pay_orders
"""

SHIFTED_DATES_SQL = """
SELECT order_id, create_time + INTERVAL 1 HOUR AS plus_1h, create_time + INTERVAL 30 MINUTE AS plus_30m,
       create_time + INTERVAL 45 SECOND AS plus_45s, create_time + INTERVAL 86400 SECOND AS plus_1d,
       create_time - INTERVAL 86400 SECOND AS minus_1d,
       strftime(CAST(create_time AS DATE) + 1, '%Y%m%d') AS next_day,
       strftime(CAST(create_time AS DATE) - 1, '%Y%m%d') AS prev_day,
       CAST(date_trunc('month', create_time) AS TIMESTAMP) AS month_start
FROM pay_orders
"""

GAPS_SQL = """
WITH g AS (SELECT order_id, CAST(trunc((epoch_us(update_time) - epoch_us(create_time)) / 1000.0) AS BIGINT) AS diff_ms
           FROM pay_orders)
SELECT order_id, diff_ms, CAST(trunc(diff_ms / 1000) AS BIGINT) AS diff_s,
       CAST(trunc(diff_ms / 60000) AS BIGINT) AS diff_min, CAST(trunc(diff_ms / 86400000) AS BIGINT) AS diff_day,
       CASE WHEN diff_ms < 0 THEN '0天0小时0分钟'
            ELSE CAST(diff_ms // 86400000 AS VARCHAR) || '天' || CAST((diff_ms % 86400000) // 3600000 AS VARCHAR) || '小时'
                 || CAST((diff_ms % 3600000) // 60000 AS VARCHAR) || '分钟' END AS range_text
FROM g
"""

RENDERED_EPOCH_SQL = """
SELECT order_id, pay_time,
       CASE WHEN regexp_full_match(coalesce(pay_time, ''), '[0-9]{13}')
            THEN strftime(make_timestamp(CAST(pay_time AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') ELSE pay_time END
       AS pay_time_rendered
FROM pay_orders
"""

STAMPED_SQL = """
SELECT order_id, '2024-03-08 00:00:00' AS data_update_time FROM pay_orders
"""
