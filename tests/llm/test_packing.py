import os
import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rowmirror.llm import packing


@given(st.lists(st.integers(1, 40), max_size=60))
def test_best_fit_equals_a_plain_search(sizes):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms[rooms.index(min(fitting))] -= size
        else:
            rooms.append(40 - size)
    rows = packing.best_fit_decreasing(sizes, 40)
    assert sorted(piece for row in rows for piece in row) == list(range(len(sizes)))
    assert sorted(40 - sum(sizes[piece] for piece in row) for row in rows) == sorted(rooms)


def test_documents_come_back_whole(spark):
    draw = random.Random(1)
    texts = [None, "", "a", "é ß 東京 🎉", " " * 200_000, "x" * 200_000, "A sentence. " * 9000]
    texts += [" ".join(draw.choice(["one", "Two,", "three\n"]) for _ in range(draw.randrange(900))) for _ in range(150)]
    rows = [(doc, text, 1) for doc, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, (None, "no id", 1)], "doc_id long, text string, tokens int")
    packed = packing.pack_tokens(documents, length=256).collect()
    pieces, filled = defaultdict(dict), 0
    for row in packed:
        tokens = np.frombuffer(row["tokens"], "<u2")
        ends = row["segment_ends"]
        assert len(tokens) == 256 and ends[0] == 0 and ends[-1] <= 256
        assert row["position_resets"] == ends[:-1]
        filled += ends[-1]
        for doc, offset, start, end in zip(row["doc_ids"], row["doc_offsets"], ends, ends[1:]):
            assert offset not in pieces[doc]
            pieces[doc][offset] = tokens[start:end].tolist()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        encoding = packing._encoding(ranks.read())
    for doc, text in [*enumerate(texts), (None, "no id")]:
        tokens = [token for _, part in sorted(pieces[doc].items()) for token in part]
        assert tokens.pop() == encoding.max_token_value + 1
        assert encoding.decode(tokens) == (text or "")
    assert filled / (256 * len(packed)) > 0.95
    assert packing.pack_tokens(documents.limit(0)).count() == 0


def test_long_texts_get_the_ids_of_whole_texts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        encoding = packing._encoding(ranks.read())
    text = "word\n\n\n" * 20_000
    rows = packing.pack_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), length=1 << 20).collect()
    tokens = np.frombuffer(rows[0]["tokens"], "<u2")[: rows[0]["segment_ends"][-1] - 1]
    assert tokens.tolist() == encoding.encode_ordinary(text)
