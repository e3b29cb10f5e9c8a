"""Loading a table in key ranges while it goes on changing.

A large table takes hours to read. Each range is read at a log position of its own
and stored with it; changes up to that position are then older than the range's rows,
and later ones newer, so the merge with the log gives what a load at rest would.
A finished range is recorded durably. A load that stops, at whatever moment, goes on
with the first range that isn't recorded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmirror.operators.merge import TOUCHED, TargetSpec, event_rows, merge_events, state_schema, write_state
from rowmirror.operators.store import DATABASE, path_exists, publish, register_table, write_definitions
from rowmirror.plans.source_jobs import load_events, snapshot_events

#: Rows that one range holds, about.
RANGE_ROWS = 50_000_000

RANGE = "number int, low bigint, high bigint"
FINISHED = "number int, folder string, file_no bigint, pos bigint, row int"

Position = tuple[int, int, int]
#: Gives the rows whose key is at least ``low`` and below ``high`` (None: no bound), and a log
#: position whose changes they all contain. They may contain later changes too.
Reader = Callable[[int | None, int | None], tuple[Position, DataFrame]]


def in_range(key: str, low: int | None, high: int | None):
    """Condition that column ``key`` lies in a range."""
    at_least = F.lit(True) if low is None else F.col(key) >= low
    return at_least if high is None else at_least & (F.col(key) < high)


class RangeLoad:
    """The load of one table, whose ranges and progress are kept below ``root``.

    The table's key is one column of whole numbers; rows without a key are left out."""

    def __init__(self, spark: SparkSession, spec: TargetSpec, root: str):
        if [spec.type_of(k) in ("int", "bigint") for k in spec.key] != [True]:
            raise ValueError(f"{spec.target} has no key of one whole number")
        self.spark = spark
        self.spec = spec
        self.root = root.rstrip("/")

    def ranges(self, keys: Callable[[], DataFrame], rows: int = RANGE_ROWS) -> list:
        """The load's ranges, in ascending order. They are set once, from the
        ``keys`` that the table holds then, with about ``rows`` rows in each.
        The first and the last have no bound, so keys that come later have a range too."""
        path = f"{self.root}/_plan/ranges.json"
        if not path_exists(self.spark, path):
            (key,) = self.spec.key
            held = keys().select(F.col(key).cast("bigint").alias("k"))
            parts = -(-held.count() // rows)
            cuts = []
            if parts > 1:
                shares = F.array(*[F.lit(n / parts) for n in range(1, parts)])
                cuts = sorted(set(held.agg(F.percentile_approx("k", shares, F.lit(100 * parts))).first()[0] or []))
            bounds = [None, *cuts, None]
            publish(self.spark, path, [{"number": n, "low": bounds[n], "high": bounds[n + 1]} for n in range(len(cuts) + 1)])
        return self.spark.read.schema(RANGE).json(path).orderBy("number").collect()

    def finished(self) -> list:
        """The ranges stored so far, each with its folder and read position."""
        path = f"{self.root}/_finished"
        return self.spark.read.schema(FINISHED).json(path).collect() if path_exists(self.spark, path) else []

    def load(self, keys: Callable[[], DataFrame], read: Reader, stamp: str, rows: int = RANGE_ROWS, instants: set[str] = frozenset()) -> None:
        """Read and store every range that isn't finished; ``instants`` names the
        columns that hold a point in time."""
        ranges = self.ranges(keys, rows)
        done = {r["number"] for r in self.finished()}
        for part in ranges:
            if part["number"] in done:
                continue
            position, source = read(part["low"], part["high"])
            events = load_events(snapshot_events(source, self.spec.target, instants), position)
            folder = f"{part['number']}-{uuid.uuid4().hex[:12]}"
            event_rows(events, self.spec, stamp).drop(TOUCHED).write.parquet(f"{self.root}/rows/{folder}")
            entry = dict(zip(("file_no", "pos", "row"), position), number=part["number"], folder=folder)
            publish(self.spark, f"{self.root}/_finished/{part['number']:08d}.json", [entry])

    def followed(self, events: DataFrame, stamp: str) -> DataFrame:
        """The loaded rows with the table's changes since, as mirror state.

        ``events`` are the log's updates and deletes of the table, at least from the
        lowest read position on. Those below it are skipped."""
        done = self.finished()
        plan = self.spark.read.schema(RANGE).json(f"{self.root}/_plan/ranges.json")
        if len(done) < plan.count():
            raise ValueError(f"{self.spec.target} has ranges that aren't loaded yet")
        file_no, pos, row = min((r["file_no"], r["pos"], r["row"]) for r in done)
        start = F.struct(F.lit(file_no).cast("bigint"), F.lit(pos).cast("bigint"), F.lit(row).cast("int"))
        loaded = self.spark.read.schema(state_schema(self.spec)).parquet(*[f"{self.root}/rows/{r['folder']}" for r in done])
        return merge_events(events.where(F.struct("file_no", "pos", "row") > start), self.spec, stamp, prior=loaded)

    def show(self, events: DataFrame, stamp: str) -> DataFrame:
        """Store the followed rows as the table's mirror and return what its readers see."""
        path = f"{self.root}/mirror-{uuid.uuid4().hex[:12]}"
        write_state(self.followed(events, stamp), self.spec, path, whole=True)
        write_definitions(self.spark, [self.spec], self.root)
        register_table(self.spark, self.spec, path)
        return self.spark.table(f"{DATABASE}.{self.spec.target}").select(*self.spec.names)
