"""Group totals that follow a change stream.

A change of a row takes its old values out of the totals and adds its new ones.
Each batch merges its events with the stored state of just the rows it changes,
writes every such row as it was (sign -1) and as it is now (sign +1), and adds
these entries to the totals of the batch before. A row that changes many times
in a batch is merged before it is shuffled. Batches write to folders of their
own, so one that is repeated after a failure replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowmirror.functions.typing import stamp_text
from rowmirror.operators.merge import DELETED, TargetSpec, event_rows, merge_rows, state_columns, state_schema, stored_rows
from rowmirror.operators.store import folder_names
from rowmirror.plans.changelog import ChangeLog
from rowmirror.plans.mirrors import PAY_ORDER
from rowmirror.storage import run_folder
from rowmirror.streaming.sync import COMPACT_EVERY, message_stream

#: Sums are exact, so that what is taken out again leaves nothing behind.
EXACT = "decimal(38,6)"


class RunningTotals:
    """Rows and the sum of ``amount`` of a mirrored table, by the columns ``groups``, after every batch."""

    def __init__(self, spark: SparkSession, tables: str, root: str, target: str, groups: list[str], amount: str, whole_every: int = COMPACT_EVERY):
        self.spark, self.root, self.groups, self.amount, self.whole_every = spark, root, groups, amount, whole_every
        log = ChangeLog(spark, tables)
        self.metadata = {name: getattr(log, name) for name in ("registry", "registered", "evolved", "schema_maps")}
        spec = log.specs([target])[target]
        used = [*spec.key, *groups, amount]
        self.spec = TargetSpec(target, [(name, kind) for name, kind in spec.columns if name in used], spec.key)

    def _written(self, kind: str) -> list[int]:
        return sorted(int(name.split("=")[1]) for name in folder_names(self.spark, f"{self.root}/{kind}"))

    def state(self, before: int) -> DataFrame | None:
        """Merge-form rows of what the batches before one stored, from the last whole copy on."""
        epochs = [epoch for epoch in self._written("rows") if epoch < before]
        start = max((epoch for epoch in epochs if epoch % self.whole_every == self.whole_every - 1), default=0)
        paths = [f"{self.root}/rows/batch={epoch}" for epoch in epochs if epoch >= start]
        if not paths:
            return None
        return stored_rows(self.spark.read.schema(state_schema(self.spec).add("sign", T.IntegerType())).parquet(*paths).where("sign = 1"), self.spec)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Bring the totals up to date with one batch of landed messages."""
        log = ChangeLog(self.spark, None, messages=batch, dedupe=False)
        log.__dict__.update(self.metadata)
        new = event_rows(log.applicable("initial", "apply", self.spec.target), self.spec, stamp_text())
        rows, old = new.withColumn("sign", F.lit(1)), self.state(epoch_id)
        if old is not None:
            if epoch_id % self.whole_every != self.whole_every - 1:  # else all rows are stored again, which cancels out
                old = old.join(new.select(*self.spec.key).distinct(), self.spec.key, "left_semi")
            rows = rows.unionByName(old.withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1)))))
        merged = merge_rows(rows, self.spec, groups=("sign",))
        path = f"{self.root}/rows/batch={epoch_id}"
        merged.select("sign", *state_columns(self.spec)).write.mode("overwrite").parquet(path)

        entries = self.spark.read.schema(merged.schema).parquet(path).where(~F.col(DELETED))
        amount = F.col(self.amount).try_cast(EXACT)
        added = entries.select(
            *self.groups, F.col("sign").cast("bigint").alias("rows"), (amount * F.col("sign")).cast(EXACT).alias("amount"),
            F.when(amount.isNotNull(), F.col("sign")).otherwise(0).cast("bigint").alias("amounts"))
        earlier = [epoch for epoch in self._written("totals") if epoch < epoch_id]
        if earlier:
            added = added.unionByName(self._totals(max(earlier)))
        sums = added.groupBy(*self.groups).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in (("rows", "bigint"), ("amount", EXACT), ("amounts", "bigint"))])
        sums.where("rows <> 0").write.mode("overwrite").parquet(f"{self.root}/totals/batch={epoch_id}")

    def _totals(self, epoch: int) -> DataFrame:
        kinds = [f"{name} {dict(self.spec.columns)[name]}" for name in self.groups]
        return self.spark.read.schema(", ".join([*kinds, f"rows bigint, amount {EXACT}, amounts bigint"])).parquet(f"{self.root}/totals/batch={epoch}")

    def totals(self) -> DataFrame:
        """One row per group that has rows after the last batch; the sum is NULL where every amount is."""
        epochs = self._written("totals")
        if not epochs:
            self.process(self.spark.createDataFrame([], "msg_offset bigint, captured_at timestamp, value string"), 0)
        sums = self._totals(max(epochs, default=0))
        return sums.select(*self.groups, "rows", F.when(F.col("amounts") > 0, F.col("amount").cast("double")).alias("amount"))

    def run(self, stream: DataFrame) -> None:
        """Follow a message stream to its end, from where the last run stopped."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()


def merchant_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Orders and their amount by merchant and status, kept up to date by the change stream."""
    totals = RunningTotals(spark, tables, run_folder(spark, "merchant_totals"), PAY_ORDER, ["merchant_id", "status"], "amount")
    totals.run(message_stream(spark, tables))
    return totals.totals().withColumnRenamed("rows", "orders")
