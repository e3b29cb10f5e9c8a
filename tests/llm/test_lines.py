import random
from collections import Counter, defaultdict

from rowmirror.llm import lines
from rowmirror.llm.lines import keep_bitmaps, keep_lines

UPPER_TO_LOWER = str.maketrans(lines.UPPER, lines.LOWER)


def expected(rows, shortest=20, fewest=3):
    key = lambda line: line.strip(lines.WHITE).translate(UPPER_TO_LOWER)
    order = lambda doc: -(1 << 63) if doc is None else doc
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc))
    out = Counter()
    for doc, text in rows:
        every = (text or "").split("\n")
        stay = [line for line in every if len(key(line)) < shortest or len(holders[key(line)]) < fewest or order(doc) == max(holders[key(line)])]
        out[doc, len(every), len(every) - len(stay), "\n".join(stay)] += 1
    return out


def kept_texts(spark, rows):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, h string, bitmap int").repartition(6)
    found = keep_lines(table, keep_bitmaps(table))
    return Counter(map(tuple, found.select("row.doc_id", "n_lines", "n_dropped", "kept").collect()))


def corpus():
    draw = random.Random(2)
    shared = [f"shared line number {k} of the corpus" for k in range(40)] + ["Ä" * 20, "ä" * 20, "é" * 19, "short"]
    rows = []
    for doc in range(300):
        text = [draw.choice(shared) if draw.random() < 0.4 else f"line {draw.random()} of its own" for _ in range(draw.randrange(1, 150))]
        rows.append((doc, "\n".join(line.upper() + " \t\r" if draw.random() < 0.2 else line for line in text)))
    rows += [(400, None), (401, ""), (402, "\n\n"), (403, " " + shared[0]), (None, shared[0] + "\n" + shared[1]), (None, shared[0])]
    rows += [(404, "\n".join(["the very same line again"] * 500)), (405, rows[5][1]), rows[5], (6, "another text\n" + shared[2])]
    return rows + [(1000 + k, "the one line that all documents hold\n" + str(k)) for k in range(900)]


def test_equals_plain_replay(spark):
    rows = corpus()
    assert kept_texts(spark, rows) == expected(rows)


def test_hot_lines_and_shuffled_bitmaps_change_nothing(spark, monkeypatch):
    rows = corpus()
    monkeypatch.setattr(lines, "SENT_WORDS", 0)
    monkeypatch.setattr(lines, "HOT_LINES", 1)
    assert kept_texts(spark, rows) == expected(rows)


def test_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert keep_lines(table, keep_bitmaps(table)).count() == 0
