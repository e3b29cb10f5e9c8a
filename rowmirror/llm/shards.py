"""Deal records into shards of nearly equal size by ranges of a key.

A size-weighted sample of keys gives quantile boundaries, which cut the keys
into many more ranges than there are shards. The exact size of every range is
then known from one aggregation; a range that came out too full, as when one
key holds many records, is subdivided by a hash of the record. Shards are runs
of neighbouring ranges, so equal keys stay together unless they are too many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmirror.llm.tables import kept

#: Ranges that the boundaries cut, a power of two, and sampled keys for each on average.
RANGES, SAMPLES_EACH = 4096, 24


def deal_shards(records: DataFrame, shards: int, ranges: int = RANGES) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps, in
    each shard) to ``records``, which has the columns ``key`` (long), ``id``
    and ``size`` (at least 1).

    Sizes of shards differ by a range or the largest record. Records of a null
    key share a range; rows that repeat key and id are dealt like others."""
    key = F.coalesce("key", F.lit(0).cast("long"))
    total = records.agg(F.sum("size")).first()[0]
    if not total:
        return records.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).limit(0)
    rate = ranges * SAMPLES_EACH / total
    draw = F.shiftrightunsigned(F.xxhash64("id", "key", F.lit("sample")), 11) / float(1 << 53)
    shares = F.split(F.lit(",".join(str(k / ranges) for k in range(1, ranges))), ",").cast("array<double>")
    # So accurate that it is exact for the sample, whatever the order of the rows.
    quantiles = F.percentile_approx(key, shares, ranges * SAMPLES_EACH * 4)
    boundaries = records.filter(draw < F.col("size") * rate).agg(quantiles.alias("at")).first()["at"] or [0] * (ranges - 1)
    # Exploded, as joins on a column that Spark knows to be computed get filters that fail.
    placed = kept(records.select("*", F.explode(F.array(_range_of(key, boundaries, ranges))).alias("range")))

    most = total / ranges * 2
    full = placed.groupBy("range").agg(F.sum("size").alias("held"))
    full = F.broadcast(full.select("range", F.ceil(F.col("held") / most).alias("parts")))  # a row per range at most
    part = F.pmod(F.xxhash64("id", "size"), F.col("parts"))
    placed = placed.join(full, "range").withColumn("part", F.when(F.col("parts") > 1, part).otherwise(0)).drop("parts")

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("held").over(before), F.lit(0)) + F.col("held") / 2
    runs = placed.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count("*").alias("rows"))
    runs = runs.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("rows")
    runs = F.broadcast(kept(runs.select("range", "part", "shard", first.alias("first"))))  # under 2 x ranges rows

    slot = F.col("first") + F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "id")) - 1
    return placed.join(runs, ["range", "part"]).withColumn("slot", slot.cast("long")).drop("range", "part", "first")


def _range_of(key: F.Column, boundaries: list[int], ranges: int) -> F.Column:
    """How many boundaries are at or below the key, by halving steps."""
    at = F.split(F.lit(",".join(map(str, boundaries))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(ranges.bit_length() - 1))))
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(at, low + step - 1) <= key, low + step).otherwise(low))
