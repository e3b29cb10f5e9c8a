"""Training-data jobs over a folder of tables, each of which returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmirror.llm import centroids, decontamination, divergence, lines, mixing, neighbours, packing, perplexity, secrets, shards, simhash, url_filter, warc
from rowmirror.llm.tables import kept, table
from rowmirror.storage import run_folder

#: Hosts (with all below them) and path prefixes that the crawl allows or blocks.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of its words found."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the crawl's rules on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(table(spark, folder, "pages"), rules)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product to every twentieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.search_index(neighbours.build_index(vectors, 20), vectors.filter("vec_id % 20 = 0"), 20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from each document."""
    sizes = mixing.word_sizes(table(spark, folder, "documents"))
    return mixing.with_copies(sizes, mixing.plan_mix(sizes)).select(
        "row.doc_id", "row.size", "source_size", "target", (F.col("copies") * F.col("row.size")).alias("taken"), "row.source", "copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from WARC archives written for it."""
    archive = run_folder(spark, "warc")
    warc.write_warc(table(spark, folder, "pages"), archive)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    records = kept(warc.read_warc(spark, archive).select(
        page("id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        F.col("type").alias("record_type"), F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "whole"))
    stored = records.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.first("payload_bytes").alias("bytes"), F.first("payload_digest").alias("digest"))
    again = records.filter("record_type = 'revisit'").join(stored, "refers_to", "left").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to", "whole")
    return records.filter("record_type = 'response'").unionByName(again)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards of nearly equal size in bytes."""
    text = F.coalesce("text", F.lit(""))
    records = kept(table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), F.xxhash64(text).alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    return shards.deal_shards(records, 16).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of near copies it is in."""
    found = simhash.near_copies(table(spark, folder, "documents"), words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents, packed into rows of 2048."""
    return packing.pack_tokens(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document holds by fixed patterns, and where all of its secrets are."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(secrets.listed("spans", "assign", "access", "hex"), 256).alias("base_sha256"), secrets.listed("spans").alias("spans"))


def well_written_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that read like trusted text of their language, with their perplexity and its limit."""
    judged = perplexity.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.filter("keep").drop("keep")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 components after ten rounds from eight centroids."""
    return centroids.cluster_vectors(table(spark, folder, "embeddings"), clusters=8, rounds=10, seed=3, dimensions=64)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as other documents hold them too, and the hash of what it keeps."""
    documents = table(spark, folder, "documents")
    return lines.keep_lines(documents, lines.keep_bitmaps(documents)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each apart."""
    return divergence.audit_sources(table(spark, folder, "documents"))
