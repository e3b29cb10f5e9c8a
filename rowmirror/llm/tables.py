"""Small helpers shared by the training-data jobs."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmirror.storage import shared_root

#: One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of a few numbers that are sent to every task at most; more are shuffled.
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and held in the shared checkpoint folder, so that
    later steps neither repeat it nor depend on an executor's disk."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def narrow(df: DataFrame) -> DataFrame:
    """A side of a join with a few numbers a row: broadcast after a count
    shows that it is small, else left for a shuffle join."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def word_count(text) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


_shipped: set[str] = set()


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow``, with this package sent to the executors once per
    application, so that they need no copy installed."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="package-"), f"{package.name}.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for module in package.rglob("*.py"):
                out.write(module, module.relative_to(package.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)
