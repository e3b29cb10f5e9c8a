"""Reading the source database over JDBC, in parallel key ranges.

A plain query, or a query with named ``:parameters`` bound to literal
values, is wrapped as a derived table and read by ``numPartitions`` tasks,
each taking one range of ``partition_column`` (Spark's JDBC range split), or
one of the given ``predicates``. Filters and column selections applied to the
returned DataFrame are pushed into the remote query by Spark.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

from pyspark.sql import DataFrame, SparkSession

# A quoted text or name, which is left alone, or a parameter.
_PARAM = re.compile(r"""(?s)('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)|(?<!:):([A-Za-z_][A-Za-z0-9_]*)""")


def sql_literal(value) -> str:
    """A value as a MySQL literal: quotes and backslashes in strings are doubled."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float, decimal.Decimal)):
        return str(value)
    if isinstance(value, dt.datetime):
        return "'" + value.strftime("%Y-%m-%d %H:%M:%S") + "'"
    if isinstance(value, dt.date):
        return "'" + value.isoformat() + "'"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "''") + "'"


def bind(query: str, params: dict | None) -> str:
    """Replace each ``:name`` of ``query`` outside quotes by the literal of ``params[name]``."""
    if not params:
        return query
    return _PARAM.sub(lambda m: m[1] or sql_literal(params[m[2]]), query)


def read_source_query(
    spark: SparkSession,
    url: str,
    query: str,
    params: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    predicates: list[str] | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Typed rows of a source query, read in parallel ranges.

    For MySQL sources pass ``zeroDateTimeBehavior=convertToNull`` and
    ``tinyInt1isBit=false`` in the URL so zero dates read as NULL and
    TINYINT(1) stays an integer."""
    table = f"({bind(query, params)}) source_query"
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            bounds = spark.read.jdbc(
                url, f"(SELECT min({partition_column}) lo, max({partition_column}) hi FROM {table}) b", properties=props
            ).first()
            lower_bound, upper_bound = bounds["lo"], bounds["hi"]
        if lower_bound is None:
            return spark.read.jdbc(url, table, properties=props)
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=int(lower_bound),
            upperBound=int(upper_bound) + 1,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
