"""Find secrets in documents: fixed patterns, and passwords by how hard they are to guess.

What follows a word such as "password" is often no secret but prose or a
placeholder. Its guess cost tells: the least number of guesses, as a power of
ten, over all ways to cut the value into dictionary words, dates, repeats,
keyboard walks and spans that only trying everything finds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.llm.tables import map_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Values in a wider context of credentials, with any characters passwords have.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)["']?\s{0,3}(?:[:=]|\sis\s)\s{0,3}["']?([^\s"'<>,;]{6,})""",
    re.I | re.A,
)
#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")

#: A value that takes 10**8 guesses or more is taken for a secret.
LEAST_COST = 8.0
#: The most frequent words of the documents serve as the dictionary of a guesser.
DICTIONARY_WORDS = 20_000
#: Counted words a task holds before it passes them on.
COUNTED = 500_000

#: Rows of keys on a keyboard, in order.
KEYS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
#: What passwords put for letters.
LEET = str.maketrans("4@8310!57$", "aabeloists")
DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d|(?:19|20)\d\d)")
#: Powers of ten: a day in the last two centuries, a start on the keyboard, one more character, one more segment.
DATE_COST, KEY_COST, CHARACTER_COST, SEGMENT_COST = math.log10(365 * 200), math.log10(47), 1.0, 0.3
LONGEST_WORD = 24
#: Characters of the longest unit that a guesser repeats.
LONGEST_UNIT = 32


def _neighbours() -> set[str]:
    """Pairs of keys side by side in a row, or one above the other."""
    pairs = {a + b for row in KEYS for a, b in zip(row, row[1:])} | {a + b for up, down in zip(KEYS, KEYS[1:]) for a, b in zip(up[1:], down)}
    return pairs | {pair[::-1] for pair in pairs}


NEIGHBOURS = _neighbours()


def guess_cost(value: str, ranks: dict[str, int], enough: float = math.inf) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes, or
    at least ``enough`` once it proves to take so many; ``ranks`` numbers the
    dictionary from 1.

    Segments are words, dates, walks over the keyboard, repeats of a unit of up
    to LONGEST_UNIT characters, which costs what the unit does, and anything
    else character by character. Time grows with the length of the value."""
    return _cost(value, ranks, enough, {})


def _cost(value: str, ranks: dict[str, int], enough: float, units: dict[str, float]) -> float:
    low = value.lower()
    plain, size = low.translate(LEET), len(value)
    best, furthest = [0.0] + [math.inf] * size, 0
    tried = math.inf  # the cost up to here with a last segment of single characters
    walk = _run_ends(size, lambda at: low[at : at + 2] in NEIGHBOURS)
    repeats = {width: _run_ends(size - width + 1, lambda at, width=width: value[at] == value[at + width]) for width in range(1, min(LONGEST_UNIT, size // 2) + 1)}

    for start in range(size):
        if start % 16 == 0 and min(best[start : furthest + 1], default=math.inf) >= enough and tried >= enough:
            return enough
        here = best[start] + (SEGMENT_COST if start else 0.0)

        def offer(end: int, cost: float) -> None:
            nonlocal furthest
            best[end], furthest = min(best[end], here + cost), max(furthest, end)

        tried = min(tried, here) + CHARACTER_COST
        best[start + 1], furthest = min(best[start + 1], tried), max(furthest, start + 1)
        for end in range(start + 3, min(size, start + LONGEST_WORD) + 1):
            if rank := ranks.get(low[start:end]) or 2 * ranks.get(plain[start:end], 0):
                offer(end, math.log10(rank) + (0.3 if value[start:end] != low[start:end] else 0.0))
        for found in (DATE.match(value, start), DATE.fullmatch(value, start)):
            if found:
                offer(found.end(), DATE_COST)
        if walk[start] + 1 - start >= 4:
            offer(walk[start] + 1, KEY_COST + math.log10(walk[start] + 1 - start))
        for width, ends in repeats.items():
            times = (ends[start] - start) // width + 1 if start < len(ends) else 1
            if times > 1 and width * times >= 3:
                unit = value[start : start + width]
                if unit not in units:
                    units[unit] = _cost(unit, ranks, math.inf, units)
                offer(start + width * times, units[unit] + math.log10(times))
    return best[-1]


def _run_ends(size: int, holds) -> list[int]:
    """For each place below ``size``, the first at or after it, up to size - 1, where ``holds`` is false."""
    ends = [max(0, size - 1)] * max(0, size)
    for at in range(size - 2, -1, -1):
        ends[at] = ends[at + 1] if holds(at) else at
    return ends


def secret_spans(text: str, ranks: dict[str, int], least: float = LEAST_COST) -> list[tuple[int, int, int]]:
    """(start, position in KINDS, end) of every span in ``text``, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if guess_cost(m[1], ranks, least) >= least]
    return sorted(spans)


def frequent_words(documents: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The ``most`` frequent words of all documents, of ASCII letters and at least three, most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                words.update((text.as_py() or "").lower().split())
                if len(words) > COUNTED:
                    yield table(words)
                    words.clear()
        yield table(words)

    def table(words: Counter[str]) -> pa.RecordBatch:
        plain = [(word, n) for word, n in words.items() if 3 <= len(word) <= LONGEST_WORD and word.isascii() and word.isalpha()]
        return pa.RecordBatch.from_arrays([pa.array([word for word, _ in plain], pa.string()), pa.array([n for _, n in plain], pa.int64())], ["word", "n"])

    counted = map_batches(documents.select(F.col("text").cast("string")), count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [row["word"] for row in top.collect()]


def find_secrets(documents: DataFrame, least: float = LEAST_COST) -> DataFrame:
    """All spans of secrets in each of ``documents`` (doc_id, text).

    Returns for every row doc_id and ``spans``, an array of (kind, start, end)
    in code points, end exclusive, by start and then kind:

    - assign: a password, token, secret or key set to a value of 6 characters or more
    - access: an access key id of 20 characters or more
    - hex: 24 or more hexadecimal digits in lower case
    - guess: a value after a word for credentials that takes 10**least guesses

    A null or empty text has none."""
    words = frequent_words(documents)
    ranks = documents.sparkSession.sparkContext.broadcast({word: rank for rank, word in enumerate(words, 1)})
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[of], "start": start, "end": end} for start, of, end in secret_spans(text.as_py() or "", ranks.value, least)]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    typed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(typed, scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def listed(spans, *kinds: str):
    """Spans as text, kind:start:end joined by commas; only of ``kinds``, if given."""
    if kinds:
        spans = F.filter(spans, lambda span: span["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
