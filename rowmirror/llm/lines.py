"""Drop lines that many documents share, keeping each in one document.

Lines meet by hash: their hashes are range-partitioned and sorted by document
and position, so a partition streams through the holders of one line after the
other, the latest document first. What comes back is no text, but a bitmap of
the lines to keep, for those documents that lose any. A line that a large share
of all documents hold would fill a partition on its own; there are few such
lines, so their last documents are found by sums and sent to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmirror.llm.tables import kept

#: Code points that a line needs to be dropped anywhere, and documents that must hold it.
SHORTEST, FEWEST = 20, 3
#: At most so many lines can each have more than this part of all rows.
HOT_LINES = 1000
#: Bits of the hash by which rows are first counted to find hot lines.
COUNTED_BITS = 16
#: Bitmap words sent to every task at most (about 16 bytes each).
SENT_WORDS = 1_000_000

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: F.Column) -> F.Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: F.Column) -> F.Column:
    """What equal lines have in common: no ASCII white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def identified(documents: DataFrame) -> DataFrame:
    """Add ``_doc``, the doc_id (a null one comes before all others), and
    ``_text``, a hash that tells apart texts of one doc_id."""
    return documents.withColumns({
        "_doc": F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")), "_text": F.xxhash64(F.coalesce("text", F.lit("")))})


def keep_bitmaps(documents: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Which lines of ``documents`` (doc_id, text) to keep, for documents that lose some.

    A line of at least ``shortest`` code points that at least ``fewest``
    documents hold stays only in the largest doc_id that holds it, there as
    often as it occurs. Returns ``_doc`` and ``_text`` (see :func:`identified`)
    and ``bitmap``: words of 64 lines each with their number, of which a set bit
    keeps its line. Words not listed keep all their lines. Rows that repeat a
    doc_id count as one document."""
    line = identified(documents).select("_doc", "_text", F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
    long_enough = line.select("_doc", "_text", "position", line_key(F.col("line")).alias("key")).filter(F.char_length("key") >= shortest)
    # Two hashes with starts of their own: 128 bits tell all lines of a large corpus apart.
    rows = kept(long_enough.select(F.xxhash64("key").alias("h"), F.xxhash64(F.lit(1), "key").alias("g"), "_doc", "_text", "position"))
    hot = F.broadcast(_hot_lines(rows))  # HOT_LINES rows at most
    last_of_hot = rows.join(hot, ["h", "g"]).filter((F.col("docs") >= fewest) & (F.col("_doc") < F.col("last")))

    others = rows.join(hot, ["h", "g"], "left_anti").repartitionByRange("h", "g")
    holders = Window.partitionBy("h", "g")
    number = F.dense_rank().over(holders.orderBy(F.desc("_doc")))
    streamed = others.withColumn("number", number).withColumn("docs", F.max("number").over(holders))
    place = ["_doc", "_text", "position"]
    dropped = streamed.filter((F.col("number") > 1) & (F.col("docs") >= fewest)).select(*place).unionByName(last_of_hot.select(*place))

    bit = F.expr("shiftleft(1L, cast(position % 64 as int))")
    words = dropped.groupBy("_doc", "_text", F.expr("position div 64").cast("int").alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return kept(words.groupBy("_doc", "_text").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("bitmap")))


def _hot_lines(rows: DataFrame) -> DataFrame:
    """Lines with over 1/HOT_LINES of all rows: hashes, the largest doc_id that holds each and the number of documents.

    Counts by a few bits of the hash come first, so only rows that may matter are grouped by line."""
    bucket = F.shiftrightunsigned("h", 64 - COUNTED_BITS)
    counts = kept(rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows")))
    many = (counts.agg(F.sum("rows")).first()[0] or 0) / HOT_LINES
    full = F.broadcast(counts.filter(F.col("rows") > many).select("bucket"))
    holders = rows.withColumn("bucket", bucket).join(full, "bucket").groupBy("h", "g", "_doc").agg(F.count("*").alias("rows"))
    lines = holders.groupBy("h", "g").agg(F.sum("rows").alias("rows"), F.max("_doc").alias("last"), F.count("*").alias("docs"))
    return kept(lines.filter(F.col("rows") > many).drop("rows"))


def keep_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` as a struct ``row``, with ``n_lines``, the number of lines before, ``n_dropped`` and ``kept``, the text that stays."""
    size = bitmaps.agg(F.sum(F.size("bitmap"))).first()[0] or 0
    side = (F.broadcast(bitmaps) if size <= SENT_WORDS else bitmaps).withColumnsRenamed({"_doc": "doc", "_text": "hash"})
    rows = identified(documents.select(F.struct("*").alias("row"), "doc_id", "text"))
    joined = rows.join(side, (F.col("_doc") == F.col("doc")) & (F.col("_text") == F.col("hash")), "left")
    # The listed words at their places, with words that keep everything between them.
    gap = lambda word, i: word["word"] - F.coalesce(F.get("bitmap", i - 1)["word"], F.lit(-1)) - 1
    words = F.flatten(F.transform("bitmap", lambda word, i: F.concat(F.array_repeat(F.lit(-1).cast("long"), gap(word, i)), F.array(word["bits"]))))
    lines = text_lines(F.col("text"))
    split = joined.select("row", "text", words.alias("words"), F.size(lines).cast("long").alias("n_lines"))
    stays = lambda line, i: F.getbit(F.coalesce(F.get("words", F.floor(i / 64).cast("int")), F.lit(-1).cast("long")), i % 64) == 1
    left = split.withColumn("left", F.when(F.col("words").isNotNull(), F.filter(lines, stays)))
    return left.select(
        "row", "n_lines", F.coalesce(F.col("n_lines") - F.size("left"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(F.array_join("left", "\n"), "text", F.lit("")).alias("kept"))
