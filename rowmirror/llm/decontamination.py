"""Find documents that hold the text of benchmark items, in whatever order.

Documents and items meet on shared seeds, runs of five words. For each pair
that shares enough of them, greedy string tiling then covers the item: the
longest run of words that both still have free is marked in both, again and
again, so a passage that was cut up and rearranged is covered all the same.
An item whose words are mostly covered is in the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.llm.tables import kept, map_batches, narrow
from rowmirror.llm.words import slabs, window_hashes, word_hashes

#: Words in a seed and thus in the shortest tile, and the share of an item's words that tiles must cover.
SEED_WORDS, COVERAGE = 5, 0.8
#: log2 of the bits in the filter of all items' seeds: 16 MB, however many items there are.
FILTER_BITS = 27
#: Stands between words that weren't neighbours. No word hashes to it.
BREAK = np.uint64(0)


def text_words(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each text and the hashes of its words."""
    last, parts = 0, []
    for rows, pieces, data in slabs(text or b"" for text in texts):
        starts, words = word_hashes(data)
        for row, part in zip(rows, np.split(words, np.searchsorted(starts, pieces[1:]))):
            if row != last:
                yield last, np.concatenate(parts)
                last, parts = row, []
            parts.append(part)
    if parts:
        yield last, np.concatenate(parts)


def _scan(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Each text's words that lie in seeds, and those seeds; ``wanted`` are the
    bits of the seeds to look for. Texts without any are left out."""
    for batch in batches:
        ids, found = [], []
        for row, words in text_words(batch["text"].to_pylist()):
            seeds = window_hashes(words, SEED_WORDS)
            if wanted is not None:
                bit = seeds >> np.uint64(64 - FILTER_BITS)
                hits = np.flatnonzero(wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                seeds = seeds[hits]
                covered = np.zeros(len(words) + 1, bool)
                for k in range(SEED_WORDS):
                    covered[hits + k] = True
                at = np.flatnonzero(covered)
                words = np.insert(words[at], np.flatnonzero(np.diff(at) > 1) + 1, BREAK)
            if len(seeds):
                ids.append(batch["id"][row].as_py())
                found.append((words.view(np.int64), seeds.view(np.int64)))
        lists = [pa.array([pair[k] for pair in found], pa.list_(pa.int64())) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *lists], ["id", "words", "seeds"])


def _seed_filter(items: DataFrame) -> np.ndarray:
    """A bit for each value that the top bits of a seed can take. A row for
    each 64 bits in use comes to the driver, so never more than the filter holds."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits"))
        .toPandas()
    )
    wanted = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    wanted[words["at"]] = words["bits"]
    return wanted.view(np.uint8)


def tile(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> int:
    """How many words of ``item`` greedy string tiling covers by runs of at
    least ``least`` words of ``text``; both are sequences of hashes.

    Runs are compared by rolling hashes. If a run of some length is shared, so
    is a shorter one, which halves the search for the longest."""
    free_item, free_text = np.ones(len(item), bool), text != BREAK

    def shared(length: int) -> tuple[np.ndarray, np.ndarray]:
        hashes, spots = [], []
        for words, free in ((item, free_item), (text, free_text)):
            used = np.concatenate([[0], np.cumsum(~free)])
            at = np.flatnonzero(used[length:] == used[:-length]) if len(words) >= length else np.zeros(0, int)
            hashes.append(window_hashes(words, length)[at])
            spots.append(at)
        both = np.intersect1d(*hashes)
        return tuple((spot[keep], own[keep]) for spot, own in zip(spots, hashes) for keep in [np.isin(own, both)])

    longest = len(item)
    while longest >= least:
        low, high = least - 1, longest
        step = high  # most often, all of what is left is there
        while low < high:
            if len(shared(step)[0][0]):
                low = step
            else:
                high = step - 1
            step = (low + high + 1) // 2
        if low < least:
            break
        (item_at, item_hash), (text_at, text_hash) = shared(low)
        places = defaultdict(list)
        for at, own in zip(text_at[::-1].tolist(), text_hash[::-1].tolist()):
            places[own].append(at)
        for at, own in zip(item_at.tolist(), item_hash.tolist()):
            while places[own] and free_item[at : at + low].all():
                other = places[own].pop()
                if free_text[other : other + low].all():
                    free_item[at : at + low] = free_text[other : other + low] = False
        longest = low
    return int((~free_item).sum())


def words_covered(length: int, seeds_at: np.ndarray) -> np.ndarray:
    """Which of an item's words lie in the seeds that start at ``seeds_at``."""
    covered = np.zeros(length, bool)
    for k in range(SEED_WORDS):
        covered[seeds_at + k] = True
    return covered


def may_cover(item: np.ndarray, text: np.ndarray, coverage: float) -> bool:
    """Whether enough of an item's words lie in seeds that a text has; tiles cover no others."""
    shared = np.isin(window_hashes(item, SEED_WORDS), window_hashes(text, SEED_WORDS))
    return words_covered(len(item), np.flatnonzero(shared)).sum() >= len(item) * coverage


def _rarer_seeds(batches: Iterator[pa.RecordBatch], coverage: float) -> Iterator[pa.RecordBatch]:
    """The seeds of each item, listed from the most frequent on, without the first ones that cover too few of its words by themselves."""
    for batch in batches:
        items, kept_seeds = [], []
        for item, length, seeds, places in zip(*(batch.column(k).to_pylist() for k in range(4))):
            covered, first = np.zeros(length, bool), 0
            while first < len(seeds):
                covered[places[first] : places[first] + SEED_WORDS] = True
                if covered.sum() >= length * coverage:
                    break
                first += 1
            rest = set(seeds[first:])
            items += [item] * len(rest)
            kept_seeds += rest
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(kept_seeds, pa.int64())], ["item", "seed"])


def find_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs (doc_id, item_id, coverage) of documents and the benchmark items they hold.

    Words are compared in lower case and without punctuation; in scripts without
    spaces, each character is one. Items of under
    five words can't be told from chance and match nothing, as do null and
    empty texts. Rows that repeat an id are looked at one by one, and the pair
    is returned once, with the highest coverage."""
    read = lambda df, name: df.select(F.col(name).cast("long").alias("id"), F.lower("text").cast("binary").alias("text"))
    schema = "id long, words array<long>, seeds array<long>"
    items = kept(map_batches(read(benchmark, "item_id"), lambda batches: _scan(batches, None), schema)
                 .withColumn("item", F.monotonically_increasing_id()))
    wanted = documents.sparkSession.sparkContext.broadcast(_seed_filter(items))
    texts = kept(map_batches(read(documents, "doc_id"), lambda batches: _scan(batches, wanted.value), schema)
                 .withColumn("text", F.monotonically_increasing_id()))

    # A text that holds an item has one of its rarer seeds, so frequent openings join nothing.
    seeds = kept(items.select("item", F.size("words").alias("length"), F.posexplode("seeds").alias("at", "seed")))
    hits = kept(texts.select("text", F.explode(F.array_distinct("seeds")).alias("seed")).join(narrow(seeds.select("seed").distinct()), "seed", "left_semi"))
    often = hits.groupBy("seed").agg(F.count("*").alias("texts"))
    found = seeds.join(narrow(often), "seed").groupBy("item", "length").agg(F.array_sort(F.collect_list(F.struct((-F.col("texts")).alias("rare"), "seed", "at"))).alias("found"))
    rarer = map_batches(found.select("item", "length", "found.seed", "found.at"), lambda batches: _rarer_seeds(batches, coverage), "item long, seed long")
    pairs = hits.join(narrow(kept(rarer)), "seed").select("text", "item").distinct()
    sides = pairs.join(texts.select("text", F.col("id").alias("doc_id"), F.col("words").alias("there")), "text").join(
        items.select("item", F.col("id").alias("item_id"), "words"), "item").select("doc_id", "item_id", "words", "there")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = zip(*([np.asarray(x.values).view(np.uint64) for x in batch[name]] for name in ("words", "there")))
            shares = [tile(item, text) / len(item) if may_cover(item, text, coverage) else 0.0 for item, text in sequences]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], pa.array(shares, pa.float64())], ["doc_id", "item_id", "coverage"])

    covered = map_batches(sides, cover, "doc_id long, item_id long, coverage double")
    return covered.filter(F.col("coverage") >= coverage).groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; one without a doc_id stays."""
    leaking = kept(find_leaks(documents, benchmark).select("doc_id").distinct())
    return documents.join(narrow(leaking), "doc_id", "left_anti").select(*documents.columns)
