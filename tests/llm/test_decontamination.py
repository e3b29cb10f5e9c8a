import random

import numpy as np

from rowmirror.llm.decontamination import find_leaks, tile, without_leaks


def tiles_by_hand(item, text, least):
    """Greedy string tiling word by word, as published."""
    free_item, free_text = [True] * len(item), [True] * len(text)
    while True:
        best = []
        for i in range(len(item)):
            for j in range(len(text)):
                k = 0
                while i + k < len(item) and j + k < len(text) and item[i + k] == text[j + k] and free_item[i + k] and free_text[j + k]:
                    k += 1
                if k >= least and (not best or k >= best[0][2]):
                    best = [*(best if best and best[0][2] == k else []), (i, j, k)]
        if not best:
            return free_item.count(False)
        for i, j, k in best:
            if all(free_item[i : i + k]) and all(free_text[j : j + k]):
                free_item[i : i + k] = [False] * k
                free_text[j : j + k] = [False] * k


def test_tiling_equals_the_published_algorithm():
    draw = random.Random(3)
    for words in (2, 4, 30):
        for _ in range(25):
            item = [draw.randrange(1, words + 1) for _ in range(draw.randrange(5, 30))]
            cut = draw.randrange(len(item))
            text = [*item[cut:], 99, *item[:cut], *[draw.randrange(1, words + 1) for _ in range(9)]]
            assert tile(np.array(item, np.uint64), np.array(text, np.uint64), 3) == tiles_by_hand(item, text, 3)


ITEM = "the quick brown fox jumps over a lazy dog while seven wizards brew strong coffee for their very tired guests"


def test_finds_passages_in_any_order_and_leaves_others(spark):
    words = ITEM.split()
    documents = [
        (1, f"Before. {ITEM.upper()}! After"),
        (2, " ".join([*words[12:], "and so on,", *words[:12]])),
        (3, " ".join(words[:10])),
        (4, " ".join(reversed(words))),
        (5, None),
        (6, ""),
        (7, "filler " * 300_000 + ITEM.replace(" ", "\n") + " filler" * 300_000),
        (8, "one two three four"),
        (1, "another text of a repeated id"),
        (None, ITEM),
    ]
    benchmark = [(1, ITEM), (1, ITEM), (2, None), (3, ""), (4, "one two three four"), (None, "a b c d e f g")]
    docs = spark.createDataFrame([(*row, "x") for row in documents], "doc_id long, text string, words string")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in find_leaks(docs, items).collect()}
    assert found == {(1, 1): 1.0, (2, 1): 1.0, (7, 1): 1.0, (None, 1): 1.0}
    clean = without_leaks(docs, items)
    assert clean.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in clean.collect()) == ["3", "4", "5", "6", "8", "None"]
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), items).count() == 0


def test_finds_items_of_scripts_without_spaces(spark):
    """Sentences made up for the test."""
    items = ["小明有五个苹果，他给了小红两个，还剩几个？", "太郎は本を三冊買いました。残りはいくらですか。", "แมวสีดำนอนอยู่บนเก้าอี้ตัวใหญ่"]
    documents = [(k, f"前文。{item}后文") for k, item in enumerate(items)] + [(9, "今天天气很好，我们去公园散步吧。")]
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((row["doc_id"], row["item_id"], row["coverage"]) for row in found.collect()) == [(k, k, 1.0) for k in range(3)]


def test_shared_openings_pair_no_texts(spark):
    """Items and documents with one opening meet only where they share more."""
    opening = "which of the following answers to this question about the world is right"
    item = lambda k: f"{opening} " + " ".join(f"w{k}x{j}" for j in range(20))
    items = [(k, item(k)) for k in range(400)] + [(1000, opening)]
    documents = [(k, f"some text {k} {item(k) if k % 100 == 0 else opening} and more of it") for k in range(2000)]
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in (0, 100, 200, 300)} | {(k, 1000) for k in range(2000)}
