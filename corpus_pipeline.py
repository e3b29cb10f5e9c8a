"""Make training data from a corpus: drop junk, near copies and benchmark
leaks, mix the sources and pack token ids.

Every stage takes (spark, docs, folder) and returns a DataFrame; all but the
last return the columns of ``docs``. ``run`` writes each result before the next
stage reads it, so a stage that fails repeats no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowmirror.llm import decontamination, mixing, packing, perplexity, simhash
from rowmirror.llm.tables import table
from rowmirror.storage import run_folder


def keep_well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that don't read like the trusted ones of their language."""
    return perplexity.keep_well_written(docs, table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs, words=3, max_bits=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target asks for."""
    return mixing.mix_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into rows of one length."""
    return packing.pack_tokens(docs)


STAGES = [
    ("quality", keep_well_written),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        out = run_folder(spark, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
