"""Audit how the sources of each language differ in the terms they use.

Terms are dealt to blocks, and in a block each source's counts are the leaves of
a segment tree. Trees are hash-consed: equal subtrees are one node, whatever
source they come from, so the zeros of a small source are one node a level. Two
sources are compared by going down both trees at once. Equal pairs of nodes are
met only once, and so priced once. Partial sums of the blocks then add up.

All numbers are whole: the share of a term with ``count`` uses in a group of
``size`` uses, where the language has V terms, is 1 + floor(PARTS * (count + 1) /
(size + V)), and a share p diverges from q by floor((p - q)**2 / q).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmirror.llm.tables import kept, map_batches

#: The whole that shares are parts of.
PARTS = 1_000_000_000
#: Documents of a language that a term needs, and terms listed for a source at most.
FEWEST, LISTED = 3, 200
#: Terms of a block on average, different terms counted in a task before they are passed on, and bytes of text split at a time.
BLOCK, COUNTED, PIECE = 8192, 500_000, 1 << 22

#: A term in UTF-8: ASCII letters (in lower case by then) and all characters outside ASCII.
TERM, OUTSIDE = re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"[^a-z\x80-\xff]")


def text_terms(text: bytes) -> Counter:
    """How often each term occurs in a text of any length; only A-Z is lower-cased."""
    text, counts, at = text.lower(), Counter(), 0
    while at < len(text):
        cut = OUTSIDE.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        counts.update(TERM.findall(text, at, end))
        at = end
    return counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents with it, by language and source."""
    uses, holders = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        lang, source, term = zip(*uses) if uses else ((), (), ())
        arrays = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()), pa.array(uses.values(), pa.int64()), pa.array(holders.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "uses", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            for term, count in text_terms(text).items():
                uses[lang, source, term] += count
                holders[lang, source, term] += 1
            if len(uses) >= COUNTED:
                yield counted()
                uses.clear()
                holders.clear()
    yield counted()


def share(counts: np.ndarray, size: int, terms: int) -> np.ndarray:
    """The shares of ``counts``; exact beyond 64 bits, as each different count is worked out on its own."""
    different, at = np.unique(counts, return_inverse=True)
    return np.array([1 + PARTS * (int(count) + 1) // (size + terms) for count in different], np.int64)[at]


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def build_trees(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Segment trees over the rows of ``counts`` that share equal nodes.

    Returns the leaf values by node number, the root of each row, and from the
    top level down the two children of each node."""
    width = 1 << max(0, counts.shape[1] - 1).bit_length()
    values, nodes = np.unique(np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1), return_inverse=True)
    nodes, levels = nodes.reshape(len(counts), width), []
    while nodes.shape[1] > 1:
        pairs = nodes[:, ::2] * (nodes.max() + 1) + nodes[:, 1::2]
        _, first, at = np.unique(pairs, return_index=True, return_inverse=True)
        levels.append(np.stack([nodes[:, ::2].ravel()[first], nodes[:, 1::2].ravel()[first]], axis=1))
        nodes = at.reshape(pairs.shape)
    return values, nodes[:, 0], levels[::-1]


def price_pairs(one: int, others: np.ndarray, roots: np.ndarray, levels: list[np.ndarray], price) -> np.ndarray:
    """For tree ``one`` and each of ``others``, the sum of ``price(k, leaf, leaf)`` over their leaves.

    Both trees are walked down together; a pair of nodes met again at a level is the same entry."""
    pair, a, b, ways = np.arange(len(others)), np.full(len(others), roots[one]), roots[others], []
    for children in levels:
        below, nodes = children[a], children[b]
        many = int(max(below.max(), nodes.max())) + 1
        steps = np.concatenate([(pair * many + below[:, side]) * many + nodes[:, side] for side in (0, 1)])
        steps, at = np.unique(steps, return_inverse=True)
        ways.append(at)
        rest, b = divmod(steps, many)
        pair, a = divmod(rest, many)
    prices = price(pair, a, b)
    for at in reversed(ways):
        half = len(at) // 2
        prices = prices[at[:half]] + prices[at[half:]]
    return prices


def _audit_block(listed: int):
    """Compare all groups of a language over one block of its terms: the partial sum of every
    pair of sources, and the terms of each source that lead by most."""
    names = ["lang", "source", "part", "item", "value"]

    def audit(table: pa.Table) -> pa.Table:
        lang, terms = table.column("lang")[0].as_py(), table.column("terms")[0].as_py()
        heads = table.filter(pc.is_null(table.column("term")))
        groups = heads.column("source").to_pylist()  # None is the whole language
        sizes = heads.column("uses").to_pylist()
        rows = table.filter(pc.is_valid(table.column("term"))).combine_chunks()
        coded = rows.column("term").combine_chunks().dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        words, place = coded.dictionary.take(pa.array(order)), np.argsort(order)
        counts = np.zeros((len(groups), len(words)), np.int64)
        number = pc.index_in(rows.column("source"), value_set=pa.array(groups, pa.string())).to_numpy()
        counts[number, place[coded.indices.to_numpy()]] = rows.column("uses").to_numpy()

        whole, out = groups.index(None), []
        sources = np.array([k for k in range(len(groups)) if k != whole], np.int64)
        if len(words):
            values, roots, levels = build_trees(counts)
            shares = np.stack([share(np.maximum(values, 0), size, terms) for size in sizes])
        for at, one in enumerate(sources[:-1]):
            others, totals = sources[at + 1 :], np.zeros((len(sources) - at - 1, 2), np.int64)
            if len(words):
                def price(pair: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
                    """Both divergences of a pair of leaves; those that fill the tree up (-1) have none."""
                    p, q = shares[one, a], shares[others[pair], b]
                    return np.where(values[a] < 0, 0, [divergence(p, q), divergence(q, p)]).T

                totals = price_pairs(one, others, roots, levels, price)
            for other, (there, back) in zip(others, totals.tolist()):
                out.append((lang, groups[one], "pair", groups[other].encode(), there))
                out.append((lang, groups[other], "pair", groups[one].encode(), back))
        usual = share(counts[whole], sizes[whole], terms) if len(words) else None
        for k in sources if len(words) else ():
            used = np.flatnonzero(counts[k])
            p, q = share(counts[k, used], sizes[k], terms), usual[used]
            ahead = p > q
            used, lead = used[ahead], divergence(p[ahead], q[ahead])
            first = np.lexsort([used, -lead])[:listed]  # words are sorted by their bytes
            out += [(lang, groups[k], "term", words[used[j]].as_py(), int(lead[j])) for j in first]
        columns = list(zip(*out)) or [[]] * 5
        types = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64()]
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)

    return audit


def audit_sources(documents: DataFrame, fewest: int = FEWEST, listed: int = LISTED, block: int = BLOCK) -> DataFrame:
    """How each source of ``documents`` (text, lang, source) diverges from the others of its language.

    Only terms in at least ``fewest`` documents of the language count. Returns
    lang, source, part, item, value and rank. Of part ``pair``, item is another
    source and value the divergence summed over all terms. Of part ``term``,
    item is a term that the source uses more than the language does, and value
    its divergence; each source has its first ``listed``. Ranks go by falling
    value, ties by item. Nulls count as empty text; repeated rows count as
    often as they occur; a source without terms is compared as one that uses
    none."""
    named = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    texts = named.withColumn("text", F.col("text").cast("binary"))
    counted = map_batches(texts, _count_terms, "lang string, source string, term binary, uses long, docs long")
    # One shuffle serves all sums by source, by term and by language: a term comes at most once per source from most tasks.
    uses = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    known = kept(uses.select(
        "lang", "source", "term", "uses", F.sum("uses").over(term).alias("all_uses"), F.sum("docs").over(term).alias("docs"),
        (F.row_number().over(term.orderBy("source")) == 1).alias("first")).filter(F.col("docs") >= fewest).drop("docs"))
    terms = known.filter("first")

    # One row per language and per source from here: every source that occurs, its size in known terms, and blocks for the terms.
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_uses").alias("size"))
    sizes = known.groupBy("lang", "source").agg(F.sum("uses").alias("size"))
    groups = named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").unionByName(
        named.select("lang").distinct().join(langs, "lang", "left").select("lang", F.lit(None).cast("string").alias("source"), "size"))
    blocks = F.greatest(F.lit(1), F.ceil(F.coalesce("terms", F.lit(0)) / block)).cast("int")
    groups = kept(groups.join(langs.select("lang", "terms"), "lang", "left").select(
        "lang", "source", F.coalesce("size", F.lit(0)).alias("uses"), F.coalesce("terms", F.lit(0)).alias("terms"), blocks.alias("blocks")))
    heads = groups.select("lang", "source", F.lit(None).cast("binary").alias("term"), "uses", "terms", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    counts = known.select("lang", "source", "term", "uses").unionByName(
        terms.select("lang", F.lit(None).cast("string").alias("source"), "term", F.col("all_uses").alias("uses")))
    per_lang = groups.filter("source is null").select("lang", "terms", "blocks")
    dealt = counts.join(per_lang, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")).drop("blocks")
    found = dealt.unionByName(heads).groupBy("lang", "block").applyInArrow(_audit_block(listed), "lang string, source string, part string, item binary, value long")
    found = kept(found)

    added = found.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(added).unionByName(ranked(found.filter("part = 'term'")).filter(F.col("rank") <= listed)).withColumn("item", F.col("item").cast("string"))
