"""Keyed merge of row images into mirror rows.

Each event sets only the fields its image carries, so a mirror column takes
the value of the latest event (in apply order) that carried it. That is one
``max(struct(order, value))`` per column over the events of a key, which Spark
aggregates partially before the shuffle: a hot key is combined map-side and
never collected into one task, and no window sorts a whole key.

A delete wins the ordering of every column and marks the key deleted, so a
later event starts a fresh row. Stored mirror rows keep, per column, the
order of the event that set it (``_at_<column>``); merging stored rows with
a new batch is then the same aggregation, which makes the result independent
of how the log is split into batches and of arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowmirror.functions.envelope import apply_order
from rowmirror.functions.typing import SPARK_TYPES, convert_value
from rowmirror.operators.catalog import AUDIT_COLUMN, DEFAULT_BUCKETS

ORDER = "_order"
DELETED = "_deleted"
BUCKET = "_bucket"
TOUCHED = "_touched"


ORDER_TYPE = T.StructType(
    [
        T.StructField("phase", T.IntegerType(), False),
        T.StructField("file_no", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
    ]
)


def at(column: str) -> str:
    return f"_at_{column}"


@dataclass
class TargetSpec:
    """A mirror table: value columns in order (audit column excluded), key
    column names in key order, bucket count."""

    target: str
    columns: list[tuple[str, str]]
    key: list[str]
    buckets: int = DEFAULT_BUCKETS
    zone: str = "UTC"
    comments: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def values(self) -> list[tuple[str, str]]:
        return [(n, t) for n, t in self.columns if n not in self.key]

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]

    def mirror_columns(self) -> list[str]:
        return self.names + [AUDIT_COLUMN]


def specs_from_schema(schema: DataFrame, buckets: int = DEFAULT_BUCKETS, zone: str = "UTC") -> dict[str, TargetSpec]:
    """TargetSpecs from an evolved schema (target, name, type, position, is_key).

    The schema is table metadata, one row per mirror column, so it is collected."""
    rows = schema.select("target", "name", "type", "position", "is_key", "comment").collect()
    by_target: dict[str, list] = {}
    for r in rows:
        by_target.setdefault(r["target"], []).append(r)
    specs = {}
    for target, cols in by_target.items():
        cols.sort(key=lambda r: r["position"])
        specs[target] = TargetSpec(
            target=target,
            columns=[(r["name"], r["type"]) for r in cols if r["name"] != AUDIT_COLUMN],
            key=[r["name"] for r in cols if r["is_key"]],
            buckets=buckets,
            zone=zone,
            comments={r["name"]: r["comment"] for r in cols if r["comment"] is not None},
        )
    return specs


def state_schema(spec: TargetSpec) -> T.StructType:
    """Stored mirror row layout: key, values with the order that set each,
    row order, tombstone flag, audit column and bucket."""
    fields = [T.StructField(k, T.DataType.fromDDL(SPARK_TYPES[spec.type_of(k)])) for k in spec.key]
    for name, typ in spec.values:
        fields.append(T.StructField(name, T.DataType.fromDDL(SPARK_TYPES[typ])))
        fields.append(T.StructField(at(name), ORDER_TYPE))
    fields += [
        T.StructField(ORDER, ORDER_TYPE),
        T.StructField(DELETED, T.BooleanType()),
        T.StructField(AUDIT_COLUMN, T.StringType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
    return T.StructType(fields)


def event_rows(events: DataFrame, spec: TargetSpec, stamp: str | Column, groups: tuple[str, ...] = ()) -> DataFrame:
    """Events of one target in merge form: typed key, per column the value and
    the order at which the event sets it, and the row order.

    ``events`` needs op, file_no, pos, row, action ('upsert' or 'delete'),
    image (lower-cased after image) and before_image (for deletes). Columns
    named in ``groups`` pass through and split the merge (one mirror each)."""
    order = apply_order(F.col("op"), F.col("file_no"), F.col("pos"), F.col("row"))
    is_delete = F.col("action") == "delete"
    key_image = F.when(is_delete, F.col("before_image")).otherwise(F.col("image"))
    cols: list[Column] = [F.col(g) for g in groups]
    for k in spec.key:
        cols.append(convert_value(F.try_element_at(key_image, F.lit(k)), spec.type_of(k), k, spec.zone).alias(k))
    for name, typ in spec.values:
        text = F.try_element_at(F.col("image"), F.lit(name))
        value = F.when(is_delete, F.lit(None)).otherwise(convert_value(text, typ, name, spec.zone))
        cols.append(value.cast(SPARK_TYPES[typ]).alias(name))
        carried = F.coalesce(F.map_contains_key(F.col("image"), F.lit(name)), F.lit(False))
        cols.append(F.when(is_delete | carried, order).alias(at(name)))
    cols += [
        order.alias(ORDER),
        is_delete.alias(DELETED),
        (stamp if isinstance(stamp, Column) else F.lit(stamp)).alias(AUDIT_COLUMN),
        F.lit(True).alias(TOUCHED),
    ]
    rows = events.where(F.col("action").isin("upsert", "delete")).select(*cols)
    return rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key]))


def state_columns(spec: TargetSpec, groups: tuple[str, ...] = ()) -> list[str]:
    out = list(groups) + list(spec.key)
    for name, _ in spec.values:
        out += [name, at(name)]
    return out + [ORDER, DELETED, AUDIT_COLUMN]


def merge_rows(rows: DataFrame, spec: TargetSpec, groups: tuple[str, ...] = ()) -> DataFrame:
    """Collapse merge-form rows (events and stored state) to one state row per key."""
    # One max per column over (order, value): the latest setting event wins,
    # and the result carries the order it was set at.
    aggs = []
    for name, _ in spec.values:
        setting = F.struct(F.col(at(name)).alias("o"), F.col(name).alias("v"))
        aggs.append(F.max(F.when(F.col(at(name)).isNotNull(), setting)).alias(f"_set_{name}"))
    aggs += [
        F.max(F.struct(F.col(ORDER).alias("o"), F.col(DELETED).alias("d"))).alias("_last"),
        F.max(TOUCHED).alias(TOUCHED),
        F.max(AUDIT_COLUMN).alias("_old_stamp"),
        F.max(F.when(F.col(TOUCHED), F.col(AUDIT_COLUMN))).alias("_new_stamp"),
    ]
    merged = rows.groupBy(*groups, *spec.key).agg(*aggs)
    stamp = F.when(F.col(TOUCHED), F.col("_new_stamp")).otherwise(F.col("_old_stamp"))
    cols = [F.col(c) for c in (*groups, *spec.key)]
    for name, _ in spec.values:
        cols += [F.col(f"_set_{name}.v").alias(name), F.col(f"_set_{name}.o").alias(at(name))]
    cols += [F.col("_last.o").alias(ORDER), F.col("_last.d").alias(DELETED), stamp.alias(AUDIT_COLUMN)]
    return merged.select(*cols)


def stored_rows(state: DataFrame, spec: TargetSpec) -> DataFrame:
    """Stored state rows in merge form, so they merge with new events."""
    cols = []
    for c in state_columns(spec):
        if c in state.columns:
            cols.append(F.col(c))
        elif c.startswith("_at_"):
            cols.append(F.lit(None).cast(state.schema[ORDER].dataType).alias(c))
        else:
            cols.append(F.lit(None).cast(SPARK_TYPES[spec.type_of(c)]).alias(c))
    return state.select(*cols, F.lit(False).alias(TOUCHED))


def bucket_of(spec: TargetSpec) -> Column:
    """Hash bucket of the typed key: the same key always lands in the same bucket."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in spec.key]), F.lit(spec.buckets)).cast("int")


def visible_rows(state: DataFrame, spec: TargetSpec, audit: bool = True) -> DataFrame:
    """Mirror rows as readers see them: live keys, declared columns only."""
    cols = spec.names + ([AUDIT_COLUMN] if audit else [])
    return state.where(~F.col(DELETED)).select(*cols)


def merge_events(
    events: DataFrame,
    spec: TargetSpec,
    stamp: str,
    prior: DataFrame | None = None,
    groups: tuple[str, ...] = (),
) -> DataFrame:
    """Apply a batch of events of one target on top of ``prior`` state rows."""
    rows = event_rows(events, spec, stamp, groups)
    if prior is not None:
        rows = rows.unionByName(stored_rows(prior, spec))
    return merge_rows(rows, spec, groups)


def write_state(state: DataFrame, spec: TargetSpec, path: str, whole: bool = False) -> None:
    """Write state rows partitioned by key bucket, replacing only the buckets
    present in ``state`` (or the whole table with ``whole``). A rebalance on
    the bucket lets AQE split a large bucket over several writers instead of
    one task per bucket."""
    (
        state.withColumn(BUCKET, bucket_of(spec))
        .hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
