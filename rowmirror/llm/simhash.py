"""Find near copies of documents by fingerprints that differ in few bits.

Each fingerprint is a path in a binary trie. Joining the trie with itself means
walking it by pairs of nodes: a pair's children are paired in turn, the bits in
which they differ are added up, and pairs over the allowed number are dropped
with all that is below them.

To share the walk out, the 64 bits are cut into one block more than bits may
differ. Two fingerprints that link agree in a whole block, so in a trie of
rotated fingerprints that begin with it, they lie below one node. These nodes
are the tasks' units. One that holds too many fingerprints is replaced by the
pairs of nodes a few bits further down, as often as it takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.llm.components import forest, smallest_reachable
from rowmirror.llm.tables import kept, map_batches, narrow

#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16
#: Fingerprints below a pair of nodes that one task holds at most, and the bits by which larger pairs are split.
NODE_ROWS, STEP = 2048, 6
#: Pairs of nodes that are walked at a time.
FRONTIER = 1 << 18
PAIR = ["trie", "left", "right"]


def fingerprint(text: bytes, words: int) -> int:
    """The majority of each bit over the XXH64 hashes of all runs of ``words``
    words; 0 for a text without words. A shorter text is one run."""
    parts = text.lower().split()  # in bytes, both only know ASCII
    if not parts:
        return 0
    runs = zip(*(parts[k:] for k in range(words))) if len(parts) >= words else [parts]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint (a long) of every row of ``documents``; a null text is an empty one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    binary = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return map_batches(binary, scan, "doc_id long, fingerprint long")


def near_copies(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns doc_id, fingerprint and component_id for every row of
    ``documents`` (doc_id, text): the smallest doc_id that a chain of links
    reaches. Texts without words share the fingerprint 0 and link like others.
    Rows with a null doc_id link nothing; alone, they have a null component."""
    prints = kept(fingerprints(documents, words))
    nodes = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = trie_links(nodes.filter("node is not null"), max_bits)
    moved = smallest_reachable(links)
    groups = nodes.join(narrow(moved), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def trie_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (fingerprint, node) within ``max_bits`` bits of each other.

    Of links that close a circle within a task, one is left out."""
    pairs = None
    for trie in range(max_bits + 1):
        first, end = (64 * k // (max_bits + 1) for k in (trie, trie + 1))
        bits = F.col("fingerprint")
        if first:
            bits = F.shiftleft(bits, first).bitwiseOR(F.shiftrightunsigned(bits, 64 - first))
        top = F.shiftrightunsigned(bits, 64 - (end - first))
        rows = nodes.select(F.lit(trie).alias("trie"), top.alias("left"), top.alias("right"), F.lit(0).alias("side"),
                            F.lit(end - first).alias("depth"), F.lit(0).alias("spent"), bits.alias("bits"), "node")
        pairs = rows if pairs is None else pairs.union(rows)

    links = None
    while True:
        large = kept(pairs.groupBy(PAIR).count().filter(F.col("count") > NODE_ROWS).select(PAIR))
        whole = large.isEmpty()
        ready = pairs if whole else pairs.join(narrow(large), PAIR, "left_anti")
        found = map_batches(ready.repartition(*PAIR).sortWithinPartitions(*PAIR, "side", "bits").select(*PAIR, "side", "bits", "node"),
                            lambda batches: _walk_batches(batches, max_bits), "a long, b long")
        links = found if links is None else links.union(found)
        if whole:
            return links
        pairs = kept(_split(pairs.join(narrow(large), PAIR, "left_semi"), max_bits))


def _split(pairs: DataFrame, max_bits: int) -> DataFrame:
    """Replace pairs of nodes by those of their descendants STEP bits down that can still link."""
    flips = F.explode(F.array(*(F.lit(m) for m in range(1 << STEP) if m.bit_count() <= max_bits)).cast("array<bigint>"))
    rest = F.call_function("shiftrightunsigned", "bits", F.lit(64 - STEP) - F.col("depth")).bitwiseAND((1 << STEP) - 1)
    own, other = (F.shiftleft(F.when(F.col("side") == side, F.col("left")).otherwise(F.col("right")), STEP) for side in (0, 1))
    return (
        pairs.withColumn("flip", flips).withColumn("spent", F.col("spent") + F.bit_count("flip")).filter(F.col("spent") <= max_bits)
        .withColumns({"own": own + rest, "other": other + rest.bitwiseXOR(F.col("flip"))})
        .select("trie", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
                (F.col("own") > F.col("other")).cast("int").alias("side"), (F.col("depth") + STEP).alias("depth"), "spent", "bits", "node")
    )


def _walk_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Walk the pairs of nodes of one task, whose rows come sorted, as many whole pairs at a time as a batch holds."""
    held: list[np.ndarray] = []
    for batch in batches:
        columns = [np.asarray(batch[name]).astype(np.int64) for name in (*PAIR, "side", "bits", "node")]
        held = [np.concatenate(x) for x in zip(held, columns)] if held else columns
        changes = np.flatnonzero(np.any([np.diff(column) != 0 for column in held[:3]], axis=0)) + 1
        if len(changes):
            yield _walk([column[: changes[-1]] for column in held], max_bits)
            held = [column[changes[-1] :] for column in held]
    if held:
        yield _walk(held, max_bits)


def _walk(columns: list[np.ndarray], max_bits: int) -> pa.RecordBatch:
    """Walk down from every pair of nodes at once. A node is a range of the sorted rows."""
    *pair, side, bits, node = columns
    size = len(bits)
    new = np.concatenate([[True], np.any([np.diff(column) != 0 for column in pair], axis=0)])
    start = np.flatnonzero(new)
    end = np.append(start[1:], size)
    second = start + np.add.reduceat(side == 0, start)  # where the rows of the right node begin
    alone = pair[1][start] == pair[2][start]  # a node with itself
    frontier = np.stack([start, np.where(alone, end, second), np.where(alone, start, second), end, np.full(len(start), max_bits)])
    ones = np.zeros(size + 1, np.int64)
    stack, root = [(63, frontier)], np.arange(size)
    while stack:
        bit, (a, a_end, b, b_end, left) = stack.pop()
        useful = (a < a_end) & (b < b_end) & (left >= 0) & ~((a == b) & (a_end - a == 1))
        frontier = np.stack([a, a_end, b, b_end, left])[:, useful]
        if frontier.shape[1] > FRONTIER:
            stack += [(bit, part) for part in np.array_split(frontier, 2, axis=1)]
            continue
        a, a_end, b, b_end, left = frontier
        if not len(a):
            continue
        if bit < 0:
            root = forest(root, a, b)
            continue
        np.cumsum((bits >> bit) & 1, out=ones[1:])
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        cross = ~((a == b) & (a_end == b_end))  # a node with itself gives its two children as one pair, not two
        stack.append((bit - 1, np.concatenate([
            [a, a_mid, b, b_mid, left], [a_mid, a_end, b_mid, b_end, left], [a, a_mid, b_mid, b_end, left - 1],
            np.stack([a_mid, a_end, b, b_mid, left - 1])[:, cross]], axis=1)))
    linked = np.flatnonzero(root != np.arange(size))
    return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])


def without_near_copies(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with one of each group of near copies: that with the smallest doc_id."""
    copies = kept(near_copies(documents, words, max_bits).filter("doc_id <> component_id").select("doc_id").distinct())
    return documents.join(narrow(copies), "doc_id", "left_anti").select(*documents.columns)
