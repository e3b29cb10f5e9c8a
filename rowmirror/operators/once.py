"""Computing costly columns once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df.withColumns(columns)``, with each value computed once a row.

    The optimizer copies a projection into every filter and column above it,
    and so would parse a message once for each of them. It doesn't do that
    with the output of a generator, so the values go through one."""
    kept = [c for c in df.columns if c not in columns]
    made = F.explode(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))).alias("_made")
    return df.select(*kept, made).select(*kept, *[F.col(f"_made.{name}").alias(name) for name in columns])
