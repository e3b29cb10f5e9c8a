"""Date and time expressions for mirrored columns.

Mirrored dates are often text in mixed formats or epoch numbers. These
expressions parse strictly (an impossible date gives NULL, never a rolled-over
one), format with named patterns, shift by exact durations or calendar days,
measure gaps and label ages. All are built-in Spark expressions and none
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmirror.functions.typing import EPOCH_MS_TEXT, epoch_ms_to_local

# Named output patterns.
DAY_KEY = "yyyyMMdd"
MONTH_KEY = "yyyyMM"
WEB_DATE = "yyyy-MM-dd"
LONG_DATETIME = "yyyy-MM-dd HH:mm:ss"
CN_DATE = "yyyy年MM月dd日"
CN_DATETIME = "yyyy年MM月dd日HH:mm:ss"
SMS_TIME = "MM月dd日HH:mm"

# Accepted text shapes: a dashed or slashed date with an optional hour,
# minute, second and 1-3 fraction digits; or compact yyyyMMdd[HHmmss].
DELIMITED = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})(?: ([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,3}))?)?)?)?\z"
COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})(?:([0-9]{2})([0-9]{2})([0-9]{2}))?\z"


def _canonical(y, mo, d, h, mi, s, frac) -> Column:
    def part(c):
        return F.coalesce(F.nullif(c, F.lit("")), F.lit("00"))

    fraction = F.rpad(F.coalesce(F.nullif(frac, F.lit("")), F.lit("0")), 3, "0")
    return F.concat(y, F.lit("-"), mo, F.lit("-"), d, F.lit(" "), part(h), F.lit(":"), part(mi), F.lit(":"),
                    part(s), F.lit("."), fraction)


def parse_datetime_text(text: Column) -> Column:
    """TIMESTAMP_NTZ of date text in one of the accepted shapes, matched against
    the whole text; NULL for anything else and for impossible dates or times."""
    def g(rx: str, i: int) -> Column:
        return F.regexp_extract(text, rx, i)

    delimited = _canonical(g(DELIMITED, 1), g(DELIMITED, 3), g(DELIMITED, 4), g(DELIMITED, 5),
                           g(DELIMITED, 6), g(DELIMITED, 7), g(DELIMITED, 8))
    compact = _canonical(g(COMPACT, 1), g(COMPACT, 2), g(COMPACT, 3), g(COMPACT, 4), g(COMPACT, 5),
                         g(COMPACT, 6), F.lit(""))
    canonical = F.when(text.rlike(DELIMITED), delimited).when(text.rlike(COMPACT), compact)
    return canonical.try_cast("timestamp_ntz")


def epoch_ms_text_to_timestamp(text: Column) -> Column:
    """TIMESTAMP instant of exactly 13 digits read as epoch milliseconds, else NULL."""
    return F.when(text.rlike(EPOCH_MS_TEXT), F.timestamp_millis(text.try_cast("bigint")))


def is_missing_text(text: Column) -> Column:
    """NULL, empty or 'null' in any case."""
    return text.isNull() | (text == "") | (F.lower(text) == "null")


def format_epoch_ms_text(text: Column, pattern: str) -> Column:
    """13-digit epoch-millisecond text formatted in UTC; '' for any other value."""
    formatted = F.date_format(epoch_ms_to_local(text.try_cast("bigint")), pattern)
    return F.coalesce(F.when(text.rlike(EPOCH_MS_TEXT), formatted), F.lit(""))


def int_div(numerator: Column, denominator: int) -> Column:
    """Integer division truncated toward zero."""
    q = F.abs(numerator) - F.pmod(F.abs(numerator), F.lit(denominator))
    return (F.signum(numerator) * q / F.lit(denominator)).cast("bigint")


def millis_between(a: Column, b: Column) -> Column:
    """a minus b in whole milliseconds, the exact gap truncated toward zero."""
    return F.timestamp_diff("MILLISECOND", b, a)


def range_text(diff_ms: Column) -> Column:
    """'dd天hh小时mm分钟' for a non-negative gap, unpadded; zeros for a negative one."""
    ms = F.greatest(diff_ms, F.lit(0))
    days = int_div(ms, 86_400_000)
    hours = int_div(ms - days * 86_400_000, 3_600_000)
    minutes = int_div(ms - days * 86_400_000 - hours * 3_600_000, 60_000)
    return F.concat(days.cast("string"), F.lit("天"), hours.cast("string"), F.lit("小时"),
                    minutes.cast("string"), F.lit("分钟"))


def age_label(age_seconds: Column, commit_ms: Column) -> Column:
    """Freshness label of an event ``age_seconds`` old: just now up to 5
    minutes (future included), then minutes, hours, yesterday, else the UTC date."""
    return (
        F.when(age_seconds <= 300, F.lit("刚刚"))
        .when(age_seconds <= 3600, F.concat(int_div(age_seconds, 60).cast("string"), F.lit("分钟前")))
        .when(age_seconds <= 86400, F.concat(int_div(age_seconds, 3600).cast("string"), F.lit("小时前")))
        .when(age_seconds <= 172800, F.lit("昨天"))
        .otherwise(F.date_format(epoch_ms_to_local(commit_ms), WEB_DATE))
    )
