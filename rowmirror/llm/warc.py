"""Write crawled pages to WARC archives and read archives back.

A page is stored as an HTTP response in chunked transfer framing. Responses
over a set size are split into segments: a first record and continuation
records that name it as their origin. Reading groups the segments by origin,
orders them by number, checks their total length and removes the framing.
Pages whose payload was seen before are stored as revisits without it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmirror.llm.tables import map_batches

#: Bytes of a segment and of a chunk at most; payloads under the third are never stored as revisits.
SEGMENT_BYTES, CHUNK_BYTES, LEAST_REVISITED = 16_384, 4096, 100
#: Starts each record, and so ends the one before.
VERSION = "WARC/1.1\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def write_warc(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to
    gzipped files in ``folder``, which must not exist.

    Of equal payloads of LEAST_REVISITED bytes or more, the one with the
    smallest page_id is stored. A null html is an empty payload, a null url an
    empty address. A page with a null page_id is stored under a name made from its
    content, and none refers to it."""
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    stored = (
        pages.filter(F.octet_length("html") >= LEAST_REVISITED).groupBy("digest")
        .agg(F.min("page_id").alias("stored"), F.count("*").alias("times")).filter("times > 1").drop("times")
    )
    pages = pages.join(stored, "digest", "left").withColumn("again", F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False)))

    block = F.when(F.col("again"), F.lit(f"{HTTP}\r\n")).otherwise(F.concat(F.lit(f"{HTTP}Transfer-Encoding: chunked\r\n\r\n"), _chunked(F.col("html"))))
    pages = pages.withColumn("block", block.cast("binary")).withColumn("size", F.octet_length("block"))
    last = F.greatest(F.lit(0), F.floor((F.col("size") - 1) / segment_bytes)).cast("int")
    records = pages.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("part"))
    piece = F.substring("block", F.col("part") * segment_bytes + 1, F.lit(segment_bytes))
    # A page without an id is named after what it holds.
    name = F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("none-"), F.sha2(F.concat_ws(" ", "digest", "url"), 256)))
    own = F.concat(F.lit("<urn:page:"), name, F.lit(">"))
    part = F.concat(F.lit("<urn:page:"), name, F.lit(":"), F.col("part") + 1, F.lit(">"))
    address = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), " ", "%20")
    split, later = F.col("last") > 0, F.col("part") > 0
    header = F.concat(
        F.lit(f"{VERSION}WARC-Type: "), F.when(later, "continuation").when(F.col("again"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), F.when(later, part).otherwise(own),
        F.lit("\r\nWARC-Target-URI: "), address, F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest",
        F.when(F.col("again"), F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), "stored", F.lit(">"))).otherwise(""),
        F.when(later, F.concat(F.lit("\r\nWARC-Segment-Origin-ID: "), own)).otherwise(""),
        F.when(split, F.concat(F.lit("\r\nWARC-Segment-Number: "), F.col("part") + 1)).otherwise(""),
        F.when(split & (F.col("part") == F.col("last")), F.concat(F.lit("\r\nWARC-Segment-Total-Length: "), "size")).otherwise(""),
        F.lit("\r\nContent-Length: "), F.octet_length(piece), F.lit("\r\n\r\n"),
    )
    records.select(F.concat(header.cast("binary"), piece).cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _chunked(payload) -> F.Column:
    """Chunked transfer framing. A chunk ends wherever the payload itself has
    the line that starts a record, so that no record holds that line."""
    pieces = F.transform(F.split(payload, r"(?<=WARC/1)(?=[.]1\r\n)"), lambda piece: piece.cast("binary"))
    cut = lambda piece: F.transform(
        F.sequence(F.lit(0), F.floor((F.octet_length(piece) - 1) / CHUNK_BYTES).cast("int")),
        lambda k: F.substring(piece, k * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    chunks = F.flatten(F.transform(F.filter(pieces, lambda piece: F.octet_length(piece) > 0), cut))
    framed = F.transform(chunks, lambda chunk: F.concat(F.hex(F.octet_length(chunk)).cast("binary"), F.lit(b"\r\n"), chunk, F.lit(b"\r\n")).cast("string"))
    return F.concat(F.array_join(framed, ""), F.lit("0\r\n\r\n"))


def unframed(block: bytes) -> tuple[bytes, bool]:
    """The payload of an HTTP message, and whether it is whole."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body, True
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return b"".join(parts), False
        if end < 0 or end + 2 + size > len(body):
            return b"".join(parts), False
        if not size:
            return b"".join(parts), True
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _unframe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [unframed(block.as_py()) for block in batch["block"]]
        whole = pa.array([own and framed for own, (_, framed) in zip(batch["whole"].to_pylist(), payloads)], pa.bool_())
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in ("id", "type", "url", "refers_to")), pa.array([p for p, _ in payloads], pa.binary()), whole],
                                         ["id", "type", "url", "refers_to", "payload", "whole"])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every response and revisit in the WARC 1.1 files of ``folder``: id,
    type, url, refers_to, payload and ``whole``.

    A record is not whole if bytes or segments are missing; its payload is then
    what there is. Segments stored twice are used once for each first segment."""
    pieces = spark.read.option("lineSep", VERSION).text(folder).filter("value <> ''")
    head = F.substring_index("value", "\r\n\r\n", 1)
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?imd)^{name}: *([^\r\n]*)", 1), F.lit(""))
    records = pieces.withColumn("head", head).select(
        field("WARC-Record-ID").alias("id"), field("WARC-Type").alias("type"), F.coalesce(field("WARC-Target-URI"), F.lit("")).alias("url"), field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Segment-Origin-ID").alias("origin"), field("WARC-Segment-Number").try_cast("int").alias("number"),
        field("WARC-Segment-Total-Length").try_cast("long").alias("total"), field("Content-Length").try_cast("int").alias("length"),
        F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, F.coalesce(field("Content-Length").try_cast("int"), F.lit(0))).alias("block"),
    ).withColumn("whole", F.coalesce(F.octet_length("block") == F.col("length"), F.lit(False)))
    fields = ["id", "type", "url", "refers_to", "block", "whole"]

    first = lambda name: F.max(F.when(F.col("number") == 1, F.col(name))).alias(name)
    parts = F.transform(F.array_sort(F.collect_set(F.struct("number", "block"))), lambda part: part["block"].cast("string"))
    joined = (
        records.filter("number is not null").groupBy(F.coalesce("origin", "id").alias("id"))
        .agg(first("type"), first("url"), first("refers_to"), F.array_join(parts, "").cast("binary").alias("block"), F.max("total").alias("total"),
             F.min("whole").alias("whole"), F.count_if(F.col("number") == 1).cast("int").alias("copies"))
        .withColumn("whole", F.col("whole") & F.coalesce(F.col("total") == F.octet_length("block"), F.lit(False)))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1))))).select(fields)
    )
    whole = records.filter("number is null and type in ('response', 'revisit')").select(fields)
    return map_batches(whole.union(joined), _unframe, "id string, type string, url string, refers_to string, payload binary, whole boolean")
