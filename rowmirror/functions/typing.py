"""Source-to-mirror type rules and value conversion.

Two rule sets exist. *Create* rules give the type of a column when a mirror is
made from the source catalog; *alter* rules give the type of a column added
later by a schema event. Values travel as text inside row images and are
converted to the mirror type here, strictly: a value that does not convert
makes the row a reject instead of silently becoming NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Create rules: upper-cased catalog data_type -> mirror type. Anything else is string.
CREATE_RULES = {
    "TINYINT": "int",
    "SMALLINT": "int",
    "MEDIUMINT": "int",
    "INT": "int",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "NUMERIC": "bigint",
    "REAL": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "DECIMAL": "double",
    "BIT": "boolean",
    "BOOLEAN": "boolean",
}

# Alter rules: cleaned upper-cased declared type of an added column -> mirror type.
ALTER_RULES = {
    "TINYINT": "int",
    "SMALLINT": "int",
    "MEDIUMINT": "int",
    "INT": "int",
    "INTEGER": "int",
    "BYTE": "int",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "FLOAT": "double",
    "DOUBLE": "double",
}

SPARK_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
}

INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
EPOCH_MS_TEXT = r"^[0-9]{13}\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _rule_expr(key: Column, rules: dict[str, str]) -> Column:
    expr = None
    for source_type, mirror_type in rules.items():
        cond = key == source_type
        expr = F.when(cond, F.lit(mirror_type)) if expr is None else expr.when(cond, F.lit(mirror_type))
    return expr.otherwise(F.lit("string"))


def create_type(data_type: Column) -> Column:
    """Mirror type of a catalog column by the create rules."""
    return _rule_expr(F.upper(F.trim(data_type)), CREATE_RULES)


def core_type(type_name: Column) -> Column:
    """Declared type without 'unsigned' and bracketed lengths, trimmed, upper-cased."""
    no_unsigned = F.regexp_replace(type_name, r"(?i)\bunsigned\b", "")
    no_length = F.regexp_replace(no_unsigned, r"\([^)]*\)", "")
    return F.upper(F.trim(F.regexp_replace(no_length, r"\s+", " ")))


def alter_type(core: Column) -> Column:
    """Mirror type of an added column by the alter rules, from :func:`core_type`."""
    return _rule_expr(core, ALTER_RULES)


def epoch_ms_to_local(ms: Column, zone: str = "UTC") -> Column:
    """Wall-clock TIMESTAMP_NTZ of epoch milliseconds in ``zone``; no session-zone use."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("MILLISECOND", ms.cast("bigint"), epoch)
    if zone.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def render_epoch_text(text: Column, zone: str = "UTC") -> Column:
    """Exactly 13 ASCII digits become 'yyyy-MM-dd HH:mm:ss' of those epoch
    milliseconds in ``zone`` (milliseconds dropped); any other text is kept."""
    is_ms = text.rlike(EPOCH_MS_TEXT)
    rendered = F.date_format(epoch_ms_to_local(text.try_cast("bigint"), zone), DATETIME_FORMAT)
    return F.when(is_ms, rendered).otherwise(text)


def renders_epoch(column_name: str, mirror_type: str) -> bool:
    """The epoch rule applies to string columns whose name contains 'time'."""
    return mirror_type == "string" and "time" in column_name.lower()


def convert_value(text: Column, mirror_type: str, column_name: str, zone: str = "UTC") -> Column:
    """Typed mirror value of image text; NULL when the text is NULL or does not convert."""
    if mirror_type == "int":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    if mirror_type == "bigint":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    if mirror_type in ("double", "float"):
        return F.when(text.rlike(NUMBER_TEXT), text.try_cast(mirror_type))
    if mirror_type == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if renders_epoch(column_name, mirror_type):
        return render_epoch_text(text, zone)
    return text


def value_converts(text: Column, mirror_type: Column) -> Column:
    """True when image text converts to ``mirror_type`` (a column of type names).

    Usable inside higher-order functions, so one expression checks every field of
    an image against a per-table type map."""
    return (
        text.isNull()
        | F.when(mirror_type == "int", text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull())
        .when(mirror_type == "bigint", text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull())
        .when(mirror_type.isin("double", "float"), text.rlike(NUMBER_TEXT))
        .when(mirror_type == "boolean", text.isin("true", "false"))
        .otherwise(F.lit(True))
    )


def stamp_text(as_of: _dt.datetime | None = None) -> str:
    """The data_update_time text of one write: ``as_of`` (default now) in UTC."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return as_of.strftime("%Y-%m-%d %H:%M:%S")
