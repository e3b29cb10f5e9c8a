"""Tell well-written documents from junk by an n-gram model of trusted text.

The model is an interpolated Kneser-Ney model with three discounts over runs
of four characters, counted as they are, so its tables grow with the text it is
trained on. They stay dealt out: documents are packed into chunks, each chunk
asks for its distinct grams once, joins look up their chances, and the answers
meet the chunk again.

Trusted text is split into parts, and a document is scored by a model of the
parts that it is not in. So every trusted document helps to set the limit of
its language, and none is compared with a model that has seen it.
"""

from __future__ import annotations

import bz2
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmirror.llm.tables import kept, map_batches, narrow
from rowmirror.llm.words import KINDS, OUTSIDE, slabs, word_hashes

#: Symbols are UTF-16 code units; a gram is ORDER of them, the last one lowest, in a long.
WIDTH, ORDER = 16, 4
#: Stands for the white space between two equal words, which good text seldom has. No character has this code.
REPEAT = 0xFFFF
#: Parts of the trusted text, with one model for each that leaves it out.
PARTS = 5
#: Bytes of text in a chunk: more need fewer look-ups for the same text, and more memory.
CHUNK = 32 << 20

#: Costs travel as whole numbers of this fraction, which take less room than floats.
SCALE = 1000

#: Set texts in one buffer so far apart that no gram reaches from one into the next.
GAP = "\n" * (ORDER - 1)


def grams(pieces: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The gram that ends at each code unit of a buffer in which texts start at
    ``pieces``. ASCII digits all count as 0: which number it is says nothing of quality."""
    starts, words = word_hashes(data | ((data >= 65) & (data <= 90)).astype(np.uint16) * np.uint16(32))
    piece = np.searchsorted(pieces, starts, "right")
    again = starts[1:][(words[1:] == words[:-1]) & (piece[1:] == piece[:-1])] - 1
    padded = np.concatenate([np.full(ORDER - 1, 10, np.int64), np.where((data >= 48) & (data <= 57), 48, data)])
    padded[again[KINDS[data[again]] == OUTSIDE] + ORDER - 1] = REPEAT
    out = padded[: len(data)].copy()
    for k in range(1, ORDER):
        out <<= WIDTH
        out |= padded[k : k + len(data)]
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = np.asarray(batch["part"])
        for part in range(PARTS):
            texts = batch["text"].filter(pa.array(parts == part)).to_pylist()
            found = [np.unique(grams(pieces, data), return_counts=True) for _, pieces, data in slabs((text or b"" for text in texts), GAP)]
            if found:
                seen, place = np.unique(np.concatenate([gram for gram, _ in found]), return_inverse=True)
                times = np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)
                for at in range(0, len(seen), 100_000):
                    gram, n = (pa.array(x[at : at + 100_000]) for x in (seen, times))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), part, np.int32)), gram, n], ["part", "gram", "n"])


def _each(name: str) -> list[str]:
    """The columns that hold ``name`` for each model."""
    return [f"{name}{part}" for part in range(PARTS)]


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND((1 << WIDTH * (order - 1)) - 1)


def train(texts: DataFrame) -> dict[int, DataFrame]:
    """Count the grams of every row of ``texts`` (text, part).

    Returns for each order a table of seen grams with their count ``n`` in each
    model, which is that of all parts but one. A null text is an empty one."""
    binary = texts.select(F.col("text").cast("binary").alias("text"), F.col("part").cast("int"))
    counts = map_batches(binary, _count_grams, "part int, gram long, n long").groupBy("gram").agg(
        *(F.sum(F.when(F.col("part") != part, F.col("n")).otherwise(0)).alias(n) for part, n in enumerate(_each("n"))))
    orders = {ORDER: kept(counts)}
    for order in range(ORDER, 1, -1):  # below the highest order, a gram counts once for each symbol seen before it
        orders[order - 1] = kept(orders[order].groupBy(_suffix(order).alias("gram")).agg(*(F.count_if(F.col(n) > 0).alias(n) for n in _each("n"))))
    return orders


def modified_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Discounts of counts of 1, 2 and 3 or more from how many grams have counts
    of 1 to 4. Where few grams make the estimate fall out of order, the next
    lower discount stands in."""
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    one = max(1 - 2 * y * n2 / n1, 0.1) if n1 and n2 else 0.5
    two = min(max(2 - 3 * y * n3 / n2, one), 2) if n2 and n3 else one
    three = min(max(3 - 4 * y * n4 / n3, two), 3) if n3 and n4 else two
    return one, two, three


def gram_chances(model: dict[int, DataFrame], wanted: DataFrame) -> DataFrame:
    """The chance ``p`` of each gram of ``wanted`` (distinct grams, seen or not) in each model."""
    asked = {ORDER: wanted}
    for order in range(ORDER, 1, -1):
        asked[order - 1] = kept(asked[order].select(_suffix(order).alias("gram")).distinct())
    lower = None
    for order in range(1, ORDER + 1):
        lower = kept(_interpolate(model[order], order, asked[order], lower))
    return lower


def _interpolate(counts: DataFrame, order: int, asked: DataFrame, lower: DataFrame | None) -> DataFrame:
    """Discount the counts of one order and hand what that frees to the order below."""
    of = counts.agg(*(F.count_if(F.col(n) == k) for n in _each("n") for k in (1, 2, 3, 4))).first()
    discounts = [modified_discounts(*of[4 * part : 4 * part + 4]) for part in range(PARTS)]
    discount = [F.when(F.col(n) == 0, 0.0).when(F.col(n) == 1, one).when(F.col(n) == 2, two).otherwise(three)
                for n, (one, two, three) in zip(_each("n"), discounts)]
    counts = counts.select("gram", *_each("n"), *(d.alias(name) for d, name in zip(discount, _each("d"))))
    sums = [F.sum(name).alias(out) for names, outs in ((_each("n"), _each("total")), (_each("d"), _each("freed"))) for name, out in zip(names, outs)]
    context = F.shiftrightunsigned("gram", WIDTH)
    if lower is None:  # all symbols have the same, empty context
        rows = asked.join(counts, "gram", "left").crossJoin(F.broadcast(counts.agg(*sums)))
        below = [F.lit(1 / (1 << WIDTH))] * PARTS
    else:
        contexts = counts.groupBy(context.alias("context")).agg(*sums)
        rows = (
            asked.join(counts, "gram", "left").withColumns({"context": context, "suffix": _suffix(order)}).join(contexts, "context", "left")
            .join(lower.select(F.col("gram").alias("suffix"), *(F.col(p).alias(q) for p, q in zip(_each("p"), _each("q")))), "suffix")
        )
        below = [F.col(q) for q in _each("q")]
    own = lambda part, q: (F.coalesce(F.col(f"n{part}") - F.col(f"d{part}"), F.lit(0.0)) + F.col(f"freed{part}") * q) / F.col(f"total{part}")
    return rows.select("gram", *(F.when(F.col(f"total{part}") > 0, own(part, q)).otherwise(q).alias(f"p{part}") for part, q in enumerate(below)))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the documents of a chunk into one value, beside their distinct grams."""
    for batch in batches:
        sizes = np.cumsum([len(text) if text else 0 for text in batch["text"].to_pylist()])
        cuts = [0, *(np.flatnonzero(np.diff(sizes // CHUNK)) + 1).tolist(), batch.num_rows]
        for first, end in zip(cuts, cuts[1:]):
            if first == end:
                continue
            chunk = batch.slice(first, end - first)
            found = [np.unique(grams(pieces, data)) for _, pieces, data in slabs((text or b"" for text in chunk["text"].to_pylist()), GAP)]
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, chunk.schema) as stream:
                stream.write_batch(chunk)
            packed = pa.array([bz2.compress(out.getvalue())], pa.binary())
            yield pa.RecordBatch.from_arrays([packed, pa.array([np.unique(np.concatenate(found))], pa.list_(pa.int64()))], ["documents", "grams"])


SCORES = "doc_id long, lang string, cost double, symbols long"


def _score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up the costs of each document's grams in the model that leaves its part out."""
    seen = answers["gram"].to_numpy()
    order = np.argsort(seen)
    seen, costs = seen[order], np.concatenate([answers[name].to_numpy()[order] for name in _each("cost")])
    found = []
    for packed in chunk["documents"].to_pylist():
        documents = pa.ipc.open_stream(bz2.decompress(packed)).read_all().combine_chunks()
        part = documents["part"].to_numpy()
        cost, size = np.zeros(len(documents)), np.zeros(len(documents), np.int64)
        for rows, pieces, data in slabs((text or b"" for text in documents["text"].to_pylist()), GAP):
            lengths = np.diff(pieces, append=len(data))
            at = np.searchsorted(seen, grams(pieces, data)) + np.repeat(part[rows] * len(seen), lengths)
            np.add.at(cost, rows, np.add.reduceat(costs[at], pieces, dtype=np.int64) / SCALE)
            np.add.at(size, rows, lengths)
        found.append(pa.table({"doc_id": documents["doc_id"], "lang": documents["lang"], "cost": cost, "symbols": size}))
    return pa.concat_tables(found)


def text_costs(documents: DataFrame, model: dict[int, DataFrame]) -> DataFrame:
    """doc_id, lang, the total ``cost`` (negative log-probability) of each text
    in the model without its ``part``, and its number of ``symbols``."""
    typed = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("part").cast("long"), F.col("text").cast("binary").alias("text"))
    chunks = kept(map_batches(typed, _pack, "documents binary, grams array<long>").withColumn("chunk", F.monotonically_increasing_id()))
    asked = chunks.select(F.col("chunk").alias("asker"), F.explode("grams").alias("gram"))
    chances = gram_chances(model, kept(asked.select("gram").distinct()))
    costs = chances.select("gram", *(F.round(-F.log(p) * SCALE).cast("int").alias(cost) for p, cost in zip(_each("p"), _each("cost"))))
    return chunks.select("chunk", "documents").groupBy("chunk").cogroup(asked.join(costs, "gram").groupBy("asker")).applyInArrow(_score, SCORES)


#: A language's limit leaves out its LEFT_OUT highest trusted documents, so that it doesn't hang on the last
#: few, but keeps at least the first and at most the second of these shares of them (in hundredths).
LEFT_OUT, LEAST_KEPT, MOST_KEPT = 2, 50, 98
#: A limit set by n documents is raised by a factor of exp(SLACK / (n + 5)), as few don't show how far good ones spread.
SLACK = 4.0
#: Every text counts as if so many symbols of its language's usual cost came before it, or chance would decide on short ones.
USUAL_SYMBOLS = 256


def text_part() -> Column:
    """The part a document is in. Exact copies share it, so no model has seen a copy of what it scores."""
    return F.pmod(F.xxhash64(F.coalesce(F.col("text").cast("binary"), F.lit(b""))), F.lit(PARTS))


def trusted_documents(labels: DataFrame) -> DataFrame:
    return labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()


def score_documents(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """:func:`text_costs` of ``documents`` in models of the ``trusted`` ones (doc_id)."""
    dealt = documents.select("doc_id", "lang", "text", text_part().alias("part"))
    return text_costs(dealt, train(dealt.join(narrow(trusted), "doc_id", "left_semi")))


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, lang, perplexity, the limit of its language, and ``keep``.

    ``documents`` has doc_id, text and lang; ``labels`` has doc_id, quality and
    toxic, and its documents of quality 1 that aren't toxic are trusted. Each
    language's limit comes from its own trusted documents, however few. A
    language without any has a null limit, and its documents are kept. A null
    text is an empty one, a null language is a language."""
    trusted = trusted_documents(labels)
    scores = kept(score_documents(documents, trusted))
    sample = kept(scores.join(narrow(trusted), "doc_id", "left_semi"))
    usual = F.broadcast(kept(sample.groupBy(F.col("lang").alias("of")).agg((F.sum("cost") / F.sum("symbols")).alias("usual"))))

    def with_perplexity(rows: DataFrame) -> DataFrame:
        padding = F.coalesce("usual", F.lit(0.0)) * USUAL_SYMBOLS
        size = F.col("symbols") + F.when(F.col("usual").isNotNull(), USUAL_SYMBOLS).otherwise(0)
        perplexity = F.exp((F.col("cost") + padding) / F.greatest(size, F.lit(1)))
        return rows.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn("perplexity", perplexity).drop("of", "usual")

    shares = [share / 100 for share in range(LEAST_KEPT, MOST_KEPT + 1)]
    spread = with_perplexity(sample).groupBy(F.col("lang").alias("of")).agg(
        F.count("*").alias("count"), F.percentile_approx("perplexity", shares, 10_000).alias("at"))
    # Between two hundredths the limit is in between, so one more document hardly moves it.
    share = F.least(F.greatest(100 - 100 * LEFT_OUT / F.col("count"), F.lit(LEAST_KEPT)), F.lit(MOST_KEPT)) - LEAST_KEPT
    low, high = F.get("at", F.floor(share).cast("int")), F.get("at", F.ceil(share).cast("int"))
    limits = spread.select("of", ((low + (high - low) * (share - F.floor(share))) * F.exp(SLACK / (F.col("count") + 5))).alias("limit"))
    return (
        with_perplexity(scores).join(narrow(kept(limits)), F.col("lang").eqNullSafe(F.col("of")), "left")
        .select("doc_id", "lang", "perplexity", "limit", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("keep"))
    )


def keep_well_written(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that :func:`judge_quality` rejects; one without a doc_id stays."""
    rejected = judge_quality(documents, labels).filter(~F.col("keep")).select("doc_id").distinct()
    return documents.join(narrow(kept(rejected)), "doc_id", "left_anti").select(*documents.columns)
