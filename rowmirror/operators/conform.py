"""Checking row images against their target schema.

All targets are checked in one pass: each target's schema becomes a small
row of arrays and maps (names, name -> type, key names) that is joined to the
events by target, and higher-order functions test every field of an image
against it. Accepted images are lower-cased; rejects keep a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.functions.envelope import has_case_collision, lower_keys
from rowmirror.functions.typing import value_converts
from rowmirror.operators.joins import broadcast_if_small
from rowmirror.operators.once import with_columns_once

REASONS = ["case_collision", "unknown_column", "null_key", "bad_value"]


def schema_maps(schema: DataFrame) -> DataFrame:
    """Per target: ``names`` (all columns), ``types`` (name -> type) and
    ``key_names`` (key columns in position order), from an evolved schema
    with target, name, type, position, is_key."""
    return schema.groupBy("target").agg(
        F.collect_set("name").alias("names"),
        F.map_from_entries(F.collect_list(F.struct("name", "type"))).alias("types"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("is_key"), F.struct("position", "name")))),
            lambda x: x["name"],
        ).alias("key_names"),
    )


def safe_lower(image):
    """Lower-cased image, or NULL when two names collide by case."""
    return F.when(~F.coalesce(has_case_collision(image), F.lit(False)), lower_keys(image))


def check_images(events: DataFrame, schema: DataFrame) -> DataFrame:
    """Routed events with ``image`` (lower-cased after image), ``before_image``
    (``schema`` is an evolved schema or its :func:`schema_maps`)
    (lower-cased before image) and ``reason``, NULL for accepted images.

    Checks run in this order and the first failure names the row: two fields
    sharing a lower-cased name, a field the target lacks, a NULL or absent key
    column, a value that does not convert to its column's type."""
    maps = broadcast_if_small(schema) if "types" in schema.columns else broadcast_if_small(schema_maps(schema))
    images = {"image": safe_lower(F.col("after")), "before_image": safe_lower(F.col("before"))}
    joined = with_columns_once(events, images).join(maps, "target", "left")
    after, image = F.col("after"), F.col("image")
    unknown = F.size(F.array_except(F.map_keys(image), F.col("names"))) > 0
    null_key = F.exists(F.col("key_names"), lambda k: F.try_element_at(image, k).isNull())
    bad = F.exists(
        F.map_entries(image),
        lambda e: ~value_converts(e["value"], F.try_element_at(F.col("types"), e["key"])),
    )
    reason = (
        F.when(F.coalesce(has_case_collision(after), F.lit(False)), F.lit("case_collision"))
        .when(after.isNull(), F.lit("null_key"))
        .when(F.coalesce(unknown, F.lit(False)), F.lit("unknown_column"))
        .when(F.coalesce(null_key, F.lit(False)), F.lit("null_key"))
        .when(F.coalesce(bad, F.lit(False)), F.lit("bad_value"))
    )
    return with_columns_once(joined, {"reason": reason}).drop("names", "types", "key_names")
