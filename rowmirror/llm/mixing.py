"""Mix document sources to target shares of words.

A document's hash decides whether the mix takes it, so a source reaches its
target by one threshold on the hash. The threshold comes from histograms:
words are summed by source and hash bucket, the bucket in which a source's
running total meets its budget is split again by the next bits of the hash,
and a plain filter applies the result. Documents are never sorted, and a
source holding most of them costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmirror.llm.tables import BROADCAST_ROWS, kept, word_count

#: Bits of the hash that each histogram adds. After three, a bucket holds one document in a billion.
BITS, LEVELS = 10, 3
#: Words a source may give at most, as a multiple of those it has.
MOST_REPEATS = 3


def source_targets(sources: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight).

    All words are shared out by weight. A source whose share exceeds ``most``
    times its size gets just that, and the others share the excess by weight.
    Sources reach their ceilings in the order of ceiling by weight, so running
    sums over the source list find where the sharing stops."""
    ceiling = most * F.col("source_size")
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), "weight")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("ceiling").over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (
        sources.withColumn("ceiling", ceiling.cast("double"))
        .withColumn("level", level)
        # The first source below its ceiling sets the level for all after it; later rows have lower ones.
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))).over(every))
        .withColumn("target", F.least(F.col("ceiling"), F.coalesce(F.col("level") * F.col("weight"), F.col("ceiling"))))
        .drop("ceiling", "level")
    )


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh sources in the order of their names, null last, by ``weights`` over and over."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1))


def word_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document; a null text has none."""
    return kept(documents.select("doc_id", "source", word_count("text").alias("size")))


def plan_mix(sizes: DataFrame, weights=rotating_weights, most: float = MOST_REPEATS) -> DataFrame:
    """Find each source's hash threshold from :func:`word_sizes`.

    ``weights`` adds a ``weight`` to a table of sources. Returns one row per
    source: its size and target in words, how often the mix takes all of it
    (``whole``) and below which ``threshold`` a document's hash must lie to be
    taken once more."""
    placed = sizes.select(_source_key().alias("key"), _place().alias("place"), "size")
    sources = sizes.groupBy(_source_key().alias("key")).agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = kept(
        source_targets(weights(sources), most)
        .select("key", "source_size", "target", F.floor(share + 1e-9).alias("whole"))
        .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("threshold", F.lit(0).cast("long"))
    )
    send = F.broadcast if plan.count() <= BROADCAST_ROWS else (lambda side: side)
    for level in range(1, LEVELS + 1):
        plan = kept(_refine(placed, plan, BITS * (LEVELS - level), send))
    return send(plan.drop("budget"))


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` as a struct column ``row``, beside their source's plan and
    the number of ``copies`` the mix takes of each.

    Documents that share a doc_id, or have none, share their fate."""
    once_more = (F.col("place") < F.col("threshold")) & (F.col("target") > F.col("whole") * F.col("source_size"))
    return (
        documents.select(F.struct("*").alias("row"), _source_key().alias("key"), _place().alias("place"))
        .join(plan, "key").withColumn("copies", F.col("whole") + once_more.cast("long"))
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every column of ``documents``, each row as often as it is taken."""
    taken = with_copies(documents, plan_mix(word_sizes(documents)))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def _source_key() -> F.Column:
    """The source as a key that is never null, as joins drop null keys."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _place() -> F.Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITS * LEVELS)


def _refine(placed: DataFrame, plan: DataFrame, shift: int, send) -> DataFrame:
    """Move each source's threshold to the bucket of 2**shift places in which
    its remaining budget ends; at the finest level, to whichever edge of that
    bucket is nearer to the budget."""
    width = 1 << shift
    ahead = (F.col("place") >= F.col("threshold")) & (F.col("place") < F.col("threshold") + (width << BITS))
    sums = (
        placed.join(send(plan), "key").filter(ahead)
        .groupBy("key", "budget", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
    )
    after = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
    fits = F.col("after") - (F.col("words") / 2 if shift == 0 else 0) <= F.col("budget")
    edges = sums.withColumn("after", after).groupBy("key").agg(
        F.max(F.when(fits, F.struct("bucket", "after"))).alias("last"), F.min(F.when(~fits, F.col("bucket"))).alias("next"))
    return plan.join(send(edges), "key", "left").select(
        "key", "source_size", "target", "whole",
        (F.col("budget") - F.coalesce(F.col("last.after"), F.lit(0))).alias("budget"),
        F.coalesce(F.coalesce("next", F.col("last.bucket") + 1) * width, "threshold").alias("threshold"),
    )
