"""Comparing two large tables that should be alike.

Rows are dealt to ranges by a hash of their key. For each range, sums of row hashes
over both tables tell whether it differs, so ranges that don't are never shuffled.
Ranges that differ are split into smaller ones, and only the rows of the smallest
ones meet. With few differences, this moves few rows, however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmirror.operators.joins import broadcast_if_small
from rowmirror.storage import run_folder, written

#: Bits of the key's hash that name a range, at each level: about 4,000 ranges, then as many in each that differs.
LEVELS = (12, 24)

_KEY, _RANGE = "_key_hash", "_range"


def _range_of(bits: int) -> Column:
    return F.shiftrightunsigned(_KEY, 64 - bits)


def _hash_halves(seed: int, columns: list[str]) -> list[Column]:
    """A row's hash as two numbers of 32 bits, whose sums don't overflow. NULLs leave a hash as it is, so their places are hashed too."""
    value = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])
    return [F.shiftrightunsigned(value, 32), value.bitwiseAND(0xFFFFFFFF)]


def differing_ranges(left: DataFrame, right: DataFrame, key: list[str], levels: tuple[int, ...] = LEVELS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``left`` and of ``right`` in those ranges in which the tables differ.

    Both have the same columns, none of them a map. Every row that the other table
    lacks, or holds more or less often, is among them. Both tables are read once for
    each level and once for the rows, so they should be stored ones."""
    columns = left.columns
    hashed = [side.select(*columns, F.xxhash64(*key).alias(_KEY)) for side in (left, right)]
    for bits in levels:
        signed = [side.withColumn("_sign", F.lit(sign).cast("bigint")) for side, sign in zip(hashed, (1, -1))]
        halves = [half for seed in (1, 2) for half in _hash_halves(seed, columns)]
        sums = signed[0].unionByName(signed[1]).groupBy(_range_of(bits).alias(_RANGE)).agg(
            *[F.sum(half * F.col("_sign")).alias(f"_sum{n}") for n, half in enumerate(halves)])
        differs = sums.where(" OR ".join(f"_sum{n} <> 0" for n in range(len(halves)))).select(_RANGE)
        ranges = broadcast_if_small(written(differs, run_folder(left.sparkSession, "differing_ranges")))
        hashed = [side.withColumn(_RANGE, _range_of(bits)).join(ranges, _RANGE, "left_semi").drop(_RANGE) for side in hashed]
    return hashed[0].select(*columns), hashed[1].select(*columns)


def differing_rows(left: DataFrame, right: DataFrame, key: list[str], levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """One row per key that isn't alike in both tables, each of which holds a key once:
    ``kind`` ('extra' only in ``left``, 'missing' only in ``right``, 'changed') and the
    sorted names of the ``columns`` that differ, none unless changed. NULL equals NULL."""
    values = [c for c in left.columns if c not in key]
    left, right = differing_ranges(left, right, key, levels)
    l, r = (side.select(*key, F.struct(*values).alias(name)) for side, name in ((left, "_left"), (right, "_right")))
    changed = F.array_sort(F.array_compact(F.array(*[F.when(~F.col(f"_left.{c}").eqNullSafe(F.col(f"_right.{c}")), F.lit(c)) for c in values])))
    both = F.col("_left").isNotNull() & F.col("_right").isNotNull()
    kind = F.when(both, "changed").when(F.col("_left").isNull(), "missing").otherwise("extra")
    out = l.join(r, key, "full").select(*key, kind.alias("kind"), F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("columns"))
    return out.where((F.col("kind") != "changed") | (F.size("columns") > 0))
