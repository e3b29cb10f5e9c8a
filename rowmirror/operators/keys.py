"""Primary-key text of row events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.operators.joins import broadcast_if_small


def field_ci(image, name):
    """Value text of field ``name`` (lower-case) in ``image``, matching names
    case-insensitively; NULL when absent."""
    hits = F.filter(F.map_entries(image), lambda e: F.lower(e["key"]) == name)
    return F.try_element_at(hits, F.lit(1))["value"]


def key_names(registered: DataFrame) -> DataFrame:
    """Per target, its key column names in ordinal order."""
    return registered.where(F.col("is_key")).groupBy("target").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal_position", "name"))), lambda x: x["name"]).alias(
            "key_names"
        )
    )


def event_key(events: DataFrame, registered: DataFrame) -> DataFrame:
    """Events with ``key`` (``registered`` is the catalog columns of the
    registered targets, or their :func:`key_names`): the key columns' value text joined with '|', read
    from the after image (the before image for deletes); NULL when a part is
    NULL or absent."""
    names = broadcast_if_small(registered) if "key_names" in registered.columns else broadcast_if_small(key_names(registered))
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    joined = events.join(names, "target", "left")
    parts = F.transform(F.col("key_names"), lambda k: field_ci(image, k))
    complete = F.forall(parts, lambda p: p.isNotNull())
    key = F.when(F.size("key_names") > 0, F.when(complete, F.array_join(parts, "|")))
    return joined.withColumn("key", key).drop("key_names")
