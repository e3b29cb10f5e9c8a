"""The shared plan over one source server's landed change log and catalog.

Every job starts from the same steps: distinct messages, decoded envelopes,
the catalog registry, the evolved mirror schemas, routed and checked row
events. :class:`ChangeLog` declares them once, lazily; each job picks the
DataFrames it needs and Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmirror.operators import catalog as cat
from rowmirror.operators import ddl
from rowmirror.operators.conform import check_images, schema_maps
from rowmirror.operators.keys import key_names
from rowmirror.operators.joins import materialize_small
from rowmirror.operators.merge import TargetSpec, specs_from_schema
from rowmirror.operators.messages import decode_distinct, decode_messages, row_events, schema_events
from rowmirror.operators.routing import op_action, route_changes, unmatched_changes
from rowmirror.sources.tables import read_catalog, read_messages


class ChangeLog:
    """Lazy plan over the tables of ``folder`` (binlog_messages, src_tables, src_columns)."""

    def __init__(self, spark: SparkSession, folder: str | None, messages: DataFrame | None = None, dedupe: bool = True, images: bool = True):
        """``messages`` replaces the landed table (a stream batch, say).
        Without ``dedupe`` every landed copy is decoded in place, with no
        shuffle: right for mirrors, whose merge is unchanged by exact copies,
        but not for jobs that count messages. Without ``images``, row events
        come without their before and after images."""
        self.spark = spark
        self.folder = folder
        self._messages = messages
        self.dedupe = dedupe
        self.images = images

    @cached_property
    def messages(self) -> DataFrame:
        return self._messages if self._messages is not None else read_messages(self.spark, self.folder)

    @cached_property
    def decoded(self) -> DataFrame:
        if self.dedupe:
            return decode_distinct(self.messages, self.images)
        landed = self.messages.where(F.col("value").isNotNull())
        return decode_messages(landed.withColumnRenamed("captured_at", "first_captured_at"), self.images)

    @cached_property
    def rows(self) -> DataFrame:
        return row_events(self.decoded)

    @cached_property
    def schema_events(self) -> DataFrame:
        # Only messages with the text historyRecord are decoded for this; the
        # field test on the decoded object then decides. Schema events are few,
        # so this stays small however large the log is.
        return schema_events(decode_distinct(self.messages.where(F.col("value").contains("historyRecord")), images=False))

    @cached_property
    def catalog(self) -> DataFrame:
        tables, columns = read_catalog(self.spark, self.folder)
        return cat.scan_catalog(tables, columns)

    @cached_property
    def registry(self) -> DataFrame:
        return materialize_small(cat.registry(self.catalog))

    @cached_property
    def registered(self) -> DataFrame:
        return materialize_small(cat.registered_columns(self.catalog))

    @cached_property
    def classified(self) -> DataFrame:
        return ddl.classify_ddl(self.schema_events)

    @cached_property
    def added(self) -> DataFrame:
        found = ddl.added_columns(self.classified, ddl.known_columns(cat.base_columns(self.catalog)))
        return ddl.map_added_types(found)

    @cached_property
    def evolved(self) -> DataFrame:
        return materialize_small(ddl.evolve_table(self.registered, self.added))

    @cached_property
    def routed(self) -> DataFrame:
        return route_changes(self.rows, self.registry)

    @cached_property
    def unmatched(self) -> DataFrame:
        return unmatched_changes(self.rows, self.registry)

    @cached_property
    def schema_maps(self) -> DataFrame:
        return materialize_small(schema_maps(self.evolved))

    @cached_property
    def key_names(self) -> DataFrame:
        return materialize_small(key_names(self.registered))

    @cached_property
    def checked(self) -> DataFrame:
        routed = self.routed
        return check_images(routed, self.schema_maps)

    @cached_property
    def all_specs(self) -> dict[str, TargetSpec]:
        return specs_from_schema(self.evolved)

    @cached_property
    def catalog_specs(self) -> dict[str, TargetSpec]:
        """Mirror specs from the catalog alone (no schema events), as created."""
        return specs_from_schema(self.registered.withColumnRenamed("ordinal_position", "position"))

    def specs(self, targets: list[str] | None = None) -> dict[str, TargetSpec]:
        if targets is None:
            return self.all_specs
        return {t: s for t, s in self.all_specs.items() if t in targets}

    def applicable(self, mode: str = "incremental", on_delete: str = "ignore", target: str | None = None) -> DataFrame:
        """Checked events with their action; accepted upserts and (keyed) deletes only."""
        events = self.checked
        if target is not None:
            events = events.where(F.col("target") == target)
        events = events.withColumn("action", op_action(F.col("op"), mode, on_delete))
        keep = ((F.col("action") == "upsert") & F.col("reason").isNull()) | (F.col("action") == "delete")
        return events.where(keep)
