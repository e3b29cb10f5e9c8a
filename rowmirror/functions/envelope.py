"""Column expressions over change-event envelopes.

A landed message is one JSON text. Row events carry ``before``/``after``
images, a ``source`` block with the log position and an ``op`` code; schema
events carry a ``historyRecord`` string that is itself JSON. Everything here
is a built-in Spark expression, so decoding stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE = T.MapType(T.StringType(), T.StringType())

SOURCE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("sequence", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("server_id", T.LongType()),
        T.StructField("gtid", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("thread", T.LongType()),
        T.StructField("query", T.StringType()),
    ]
)

# The envelope as declared, never inferred: both event kinds in one struct.
ENVELOPE = T.StructType(
    [
        T.StructField("before", IMAGE),
        T.StructField("after", IMAGE),
        T.StructField("source", SOURCE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("historyRecord", T.StringType()),
    ]
)

HISTORY_COLUMN = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("jdbcType", T.IntegerType()),
        T.StructField("typeName", T.StringType()),
        T.StructField("typeExpression", T.StringType()),
        T.StructField("charsetName", T.StringType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("optional", T.BooleanType()),
        T.StructField("autoIncremented", T.BooleanType()),
        T.StructField("generated", T.BooleanType()),
        T.StructField("comment", T.StringType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField(
            "source",
            T.StructType(
                [
                    T.StructField("file", T.StringType()),
                    T.StructField("pos", T.LongType()),
                    T.StructField("server_id", T.LongType()),
                ]
            ),
        ),
        T.StructField("databaseName", T.StringType()),
        T.StructField("ddl", T.StringType()),
        T.StructField(
            "tableChanges",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("id", T.StringType()),
                        T.StructField(
                            "table",
                            T.StructType(
                                [
                                    T.StructField("defaultCharsetName", T.StringType()),
                                    T.StructField(
                                        "primaryKeyColumnNames", T.ArrayType(T.StringType())
                                    ),
                                    T.StructField("columns", T.ArrayType(HISTORY_COLUMN)),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def top_level_keys(value: Column) -> Column:
    """Keys of the outermost JSON object; NULL for null, broken or non-object
    text, and for an object that more text follows."""
    # Text after the object would break the one put around it, or end it early.
    around = F.json_object_keys(F.concat(F.lit('{"message":'), value, F.lit(',"end":0}')))
    return F.when(F.size(around) == 2, F.json_object_keys(value))


# Decoding rewrites bare numbers with a fraction or an exponent (12.50 becomes
# 12.5), so these are first put in quotes, between two characters that no text uses.
OPEN, CLOSE = "\ufdd0", "\ufdd1"
REWRITTEN = r"[:,\[]\s*-?[0-9]+[.eE]"
_STRING_OR_INTEGER = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9]++(?![.eE]))'
BARE_NUMBER = r'\G([^"0-9-]*+(?:' + _STRING_OR_INTEGER + r'[^"0-9-]*+)*+)(-?[0-9]+[.eE][0-9.eE+-]*+)'


def quote_numbers(value: Column) -> Column:
    """JSON text whose numbers decode to the text they are written in, by way
    of :func:`plain_numbers`."""
    quoted = F.regexp_replace(value, BARE_NUMBER, f'$1"{OPEN}$2{CLOSE}"')
    return F.when(value.rlike(REWRITTEN), quoted).otherwise(value)


def plain_numbers(image: Column) -> Column:
    """A decoded image with the marks of :func:`quote_numbers` taken out."""
    marked = F.exists(F.map_values(image), lambda v: v.contains(OPEN))
    plain = F.transform_values(image, lambda k, v: F.regexp_replace(v, f'"?{OPEN}|{CLOSE}"?', ""))
    return F.when(marked, plain).otherwise(image)


def message_kind(keys: Column) -> Column:
    """'schema', 'row' or 'other' from the top-level fields; NULL when unparsed."""
    return (
        F.when(keys.isNull(), F.lit(None).cast("string"))
        .when(F.array_contains(keys, "historyRecord"), F.lit("schema"))
        .when(F.array_contains(keys, "op"), F.lit("row"))
        .otherwise(F.lit("other"))
    )


def file_number(file: Column) -> Column:
    """The integer after the last '.' of a log file name (mysql-bin.000134 -> 134)."""
    return F.substring_index(file, ".", -1).try_cast("bigint")


def target_name(db: Column, tbl: Column) -> Column:
    """Mirror table name: lower(db) + '_' + lower(table); NULL when either is NULL."""
    return F.when(db.isNull() | tbl.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lower(db), F.lit("_"), F.lower(tbl))
    )


def log_position(file_no: Column, pos: Column, row: Column) -> Column:
    """The comparable log position (file number, pos, row)."""
    return F.struct(file_no.alias("file_no"), pos.alias("pos"), row.alias("row"))


def apply_order(op: Column, file_no: Column, pos: Column, row: Column) -> Column:
    """Order in which events of one key apply: snapshot reads below every change,
    then log position."""
    return F.struct(
        F.when(op == "r", F.lit(0)).otherwise(F.lit(1)).alias("phase"),
        file_no.alias("file_no"),
        pos.alias("pos"),
        row.alias("row"),
    )


def lower_keys(image: Column) -> Column:
    """The image with lower-cased field names. Only call on images without case
    collisions (see :func:`has_case_collision`)."""
    return F.transform_keys(image, lambda k, v: F.lower(k))


def has_case_collision(image: Column) -> Column:
    """True when two field names of the image differ only by case."""
    names = F.map_keys(image)
    return F.size(F.array_distinct(F.transform(names, lambda k: F.lower(k)))) < F.size(names)
