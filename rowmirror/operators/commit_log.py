"""A stored keyed table that changes commit by commit.

A version of the table merges the rows of one or more whole commits with the
stored rows of the partitions they touch and writes these partitions anew, into a
folder of its own. Readers see it only once its entries are in the log, which one
rename does: a run that fails at any moment leaves the table at the old or the new
version, and running it again goes on from there. Written files never change, so a
reader keeps the version it began with. The log tells for every partition which
version's folder holds its rows.

Each new commit makes a version. When many are waiting, each version takes as many
commits as those before it took together. So the partitions are written anew a few
times, not once a commit, and the work grows with the rows of the commits.

Each folder also tells what its commits did to each key, for tables that follow
this one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowmirror.operators.keyed import KEY, TABLE_COLUMNS, VALUES
from rowmirror.operators.store import path_exists, publish

VALUE_TYPES = "ts bigint, rider string, driver string, begin_lat double, begin_lon double, end_lat double, end_lon double, fare double"
VERSION = f"struct<{VALUE_TYPES.replace(' ', ':').replace(',:', ',')}>"
STORED = f"record_key string, commit_no bigint, {VALUE_TYPES}, op string, before {VERSION}, live boolean, write string, partition_path string"
ENTRY = "version bigint, commit_no bigint, partition_path string, write string, rows bigint, inserted bigint, updated bigint, deleted bigint"


class KeyedTable:
    """The table stored at ``path``, which the first commit creates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def log(self) -> DataFrame:
        """What each published commit did to each partition among its rows."""
        folder = f"{self.path}/_log"
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).json(folder)

    def _written(self, writes: list[str]) -> DataFrame:
        if not writes:
            return self.spark.createDataFrame([], STORED)
        folders = [f"{self.path}/data/write={write}" for write in sorted(set(writes))]
        return self.spark.read.schema(STORED).option("basePath", f"{self.path}/data").parquet(*folders)

    def _latest(self) -> list:
        """The newest log entry of every partition."""
        newest = F.max_by(F.struct("write", "rows", "version", "commit_no"), "commit_no").alias("e")
        return self.log().groupBy("partition_path").agg(newest).select("partition_path", "e.*").collect()

    def rows(self) -> DataFrame:
        """The rows stored after the last published commit."""
        return self._rows(self._latest())

    def _rows(self, entries: list) -> DataFrame:
        by_write: dict[str, list[str]] = {}
        for entry in entries:
            if entry["rows"]:
                by_write.setdefault(entry["write"], []).append(entry["partition_path"])
        live = F.lit(False)
        for write, partitions in by_write.items():
            live |= (F.col("write") == write) & F.col("partition_path").isin(partitions)
        return self._written(list(by_write)).where(live & F.col("live")).select(*TABLE_COLUMNS)

    def changes(self) -> DataFrame:
        """Every change of a key, in all published commits: op ('c' new, 'u' written again,
        'd' removed) with the version ``before`` and ``after`` it."""
        writes = [r["write"] for r in self.log().select("write").distinct().collect()]
        after = F.when(F.col("op") != "d", F.struct(*VALUES))
        return self._written(writes).where(F.col("op").isNotNull()).select("commit_no", *KEY, "op", "before", after.alias("after"))

    def apply(self, commits: DataFrame) -> None:
        """Apply each of ``commits`` that is newer than the table, in ascending order.

        Every commit_no has one write_op. Of a commit's rows for a key, that
        with the highest ts counts."""
        # A row per commit; the partitions of a commit are table metadata.
        todo = commits.groupBy("commit_no").agg(F.max("write_op").alias("op"), F.collect_set("partition_path").alias("partitions"))
        state = {entry["partition_path"]: entry for entry in self._latest()}
        done = max((entry["commit_no"] for entry in state.values()), default=None)
        version = max((entry["version"] for entry in state.values()), default=0)
        if done is not None:
            todo = todo.where(F.col("commit_no") > done)
        waiting, applied = todo.orderBy("commit_no").collect(), 0
        while applied < len(waiting):
            taken = waiting[applied : max(1, 2 * applied)]
            version += 1
            touched = {p for commit in taken for p in commit["partitions"]}
            before = {p: state[p] for p in touched if p in state}
            rows = commits.where(F.col("commit_no").between(taken[0]["commit_no"], taken[-1]["commit_no"]))
            entries = self._write(rows, taken, before, version)
            self._publish(entries, version)
            state |= {entry["partition_path"]: entry for entry in entries}
            applied += len(taken)

    def _write(self, rows: DataFrame, commits: list, before: dict, version: int) -> list[dict]:
        """Write the touched partitions as the commits leave them, with every change on the
        way; returns the log entries. ``before`` are the partitions' entries so far."""
        deletes = self.spark.createDataFrame([(c["commit_no"], c["op"] == "delete") for c in commits], "commit_no bigint, gone boolean")
        # The highest ts is the greatest version, as ts is the first field.
        new = rows.groupBy(*KEY, "commit_no").agg(F.max(F.struct(*VALUES)).alias("value")).join(F.broadcast(deletes), "commit_no")
        old = self._rows(list(before.values())).select(*KEY, "commit_no", F.struct(*VALUES).alias("value"), F.lit(None).cast("boolean").alias("gone"))
        # Each key's stored row and then its rows in the commits, one a commit at most.
        steps = new.withColumn("now", F.when(~F.col("gone"), F.col("value"))).unionByName(old.withColumn("now", F.col("value"))).drop("value")
        in_order = Window.partitionBy(*KEY).orderBy("commit_no")
        # Rows without a partition are never stored, so none is there to replace.
        steps = steps.withColumns({
            "before": F.when(F.col("partition_path").isNotNull(), F.lag("now").over(in_order)),
            "last": F.lead("commit_no").over(in_order).isNull(),
        })
        known, gone = F.col("before").isNotNull(), F.col("gone")
        change = F.when(gone & known, "d").when(~gone & known, "u").when(~gone, "c")
        live = F.col("last") & F.col("now").isNotNull()
        write = f"{version}-{uuid.uuid4().hex[:12]}"
        flat = steps.withColumns({"op": change, "live": live}).where(F.col("op").isNotNull() | (gone.isNull() & live)).select(
            *KEY, "commit_no", *[F.col(f"now.{name}").alias(name) for name in VALUES], "op", "before", "live")
        flat.hint("rebalance", "partition_path").write.partitionBy("partition_path").parquet(f"{self.path}/data/write={write}")

        ops = F.col("op")
        counts = self._written([write]).where(ops.isNotNull()).groupBy("commit_no", "partition_path").agg(
            F.count_if(ops == "c").alias("inserted"), F.count_if(ops == "u").alias("updated"), F.count_if(ops == "d").alias("deleted")).collect()
        found = {(r["commit_no"], r["partition_path"]): r.asDict() for r in counts}
        stored, entries = {p: entry["rows"] for p, entry in before.items()}, []
        for commit in commits:
            for p in sorted(commit["partitions"]):
                of = {"inserted": 0, "updated": 0, "deleted": 0, **found.get((commit["commit_no"], p), {})}
                stored[p] = stored.get(p, 0) + of["inserted"] - of["deleted"]
                entries.append({"version": version, "write": write, "rows": stored[p], **of, "commit_no": commit["commit_no"], "partition_path": p})
        return entries

    def _publish(self, entries: list[dict], version: int) -> None:
        """Make a version's commits visible, all at once.

        Fails if another writer published this version first; the commits are then
        not in the table, and applying them again puts them on top of the others."""
        publish(self.spark, f"{self.path}/_log/{version:020d}.json", entries)
