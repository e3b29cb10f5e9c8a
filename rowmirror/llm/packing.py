"""Turn documents into rows of token ids of one length, ready for training.

Each document ends with an end-of-text token. Longer documents are cut into
full rows without loss, and what remains of each is packed with others by best
fit in decreasing order: the longest piece goes first, into the row with the
least room that still takes it. A segment tree over the possible amounts of
room finds that row.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmirror.llm.tables import map_batches

#: Tokens in a row.
LENGTH = 2048
#: Tokens a task packs together. More fill the rows better, and need more memory.
WINDOW = 1 << 22
#: The pattern that splits text before byte pairs are merged; the vocabulary was made with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = ("tokens binary, segment_ends array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_offsets array<long>")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


class Room:
    """Rows by the room left in them, in a segment tree whose nodes tell whether any row lies below."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.any = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        at = self.size + room
        while at and not self.any[at]:
            self.any[at] = 1
            at >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``least``, and that room."""
        at = self.size + least
        while not self.any[at]:
            while at & 1:  # nothing further right below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        room = at - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.any[at] = 0
            while at > 1 and not self.any[at] and not self.any[at ^ 1]:
                at >>= 1
                self.any[at] = 0
        return row, room


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of positions in ``sizes``, none of which exceeds ``length``; no row does in total."""
    room, rows = Room(length), []
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        row, left = room.take(sizes[piece]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if left > sizes[piece]:
            room.put(row, left - sizes[piece])
    return rows


def _pack(documents: list[tuple[int | None, np.ndarray]], length: int, fill: int) -> Iterator[pa.RecordBatch]:
    pieces = [(doc, at, tokens[at : at + length]) for doc, tokens in documents for at in range(0, len(tokens), length)]
    rows = best_fit_decreasing([len(tokens) for _, _, tokens in pieces], length)
    for first in range(0, len(rows), 512):
        part = rows[first : first + 512]
        matrix = np.full((len(part), length), fill, documents[0][1].dtype)
        ends = []
        for line, row in zip(matrix, part):
            ends.append([0])
            for piece in row:
                tokens, at = pieces[piece][2], ends[-1][-1]
                line[at : at + len(tokens)] = tokens
                ends[-1].append(at + len(tokens))
        yield pa.RecordBatch.from_arrays([
            pa.array([line.tobytes() for line in matrix], pa.binary()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([own[:-1] for own in ends], pa.list_(pa.int32())),
            *(pa.array([[pieces[piece][k] for piece in row] for row in part], pa.list_(pa.int64())) for k in (0, 1)),
        ], ["tokens", "segment_ends", "position_resets", "doc_ids", "doc_offsets"])


def pack_tokens(documents: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pack the token ids of all ``documents`` (doc_id, text) into rows of ``length``.

    ``vocabulary`` is a file of byte-pair ranks, by default byte_bpe_50k.tiktoken
    in the folder that the environment variable TOKENIZER_DIR names; the id
    after its last is the end of a text. Returns one row per packed row:

    - tokens: ``length`` little-endian ids of 2 bytes (4 if the vocabulary
      needs them). After the last segment comes the end-of-text id.
    - segment_ends: 0 and the running total of the segments' lengths.
    - position_resets: where in the row positions start from 0 again.
    - doc_ids, doc_offsets: each segment's document and its first token's
      place in it, from which documents can be put together again.

    A null or empty text is an end of text alone. Repeated rows are packed as often."""
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ranks = documents.sparkSession.sparkContext.broadcast(path.read_bytes())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        end = encoding.max_token_value + 1
        kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
        held, size = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append((doc, np.array([*encoding.encode_ordinary(text.as_py() or ""), end], kind)))
                size += len(held[-1][1])
                if size >= WINDOW:
                    yield from _pack(held, length, end)
                    held, size = [], 0
        if held:
            yield from _pack(held, length, end)

    return map_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), pack, SCHEMA)
