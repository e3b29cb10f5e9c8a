from collections import defaultdict

from pyspark.sql import functions as F

from rowmirror.llm.shards import deal_shards


def test_shards_are_even_gapless_and_repeatable(spark):
    """A third of all records share a key, one is large, and some are odd."""
    size = F.when(F.col("id") == 17, 900).otherwise(1 + F.pmod(F.xxhash64("id"), F.lit(100)))
    key = F.when(F.col("id") % 3 == 0, 42).otherwise(F.xxhash64(F.floor(F.col("id") / 4)))
    records = spark.range(20_000).select("id", key.alias("key"), size.alias("size"), F.lit("x").alias("first"))
    odd = spark.createDataFrame([(None, None, 5, "x"), (3, 42, 7, "x"), (3, 42, 7, "x")], "id long, key long, size long, first string")
    records = records.union(odd).drop("first")
    dealt = deal_shards(records, 16, ranges=1024)
    rows = dealt.collect()
    assert len(rows) == 20_003
    shards, keys = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r["shard"]].append(r)
        keys[r["key"]].add(r["shard"])
    assert sorted(shards) == list(range(16))
    sizes = [sum(r["size"] for r in shard) for shard in shards.values()]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 16
    assert all(sorted(r["slot"] for r in shard) == list(range(len(shard))) for shard in shards.values())
    assert sum(len(found) > 1 for key, found in keys.items() if key != 42) <= 15
    assert {(r["id"], r["shard"]) for r in deal_shards(records.repartition(3), 16, ranges=1024).collect()} == {(r["id"], r["shard"]) for r in rows}
    assert deal_shards(records.limit(0), 16).count() == 0
    assert sorted(r["slot"] for r in deal_shards(records.limit(3), 2).filter("shard = 0").collect()) in ([0], [0, 1])
