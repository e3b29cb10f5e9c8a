import random
from collections import Counter, defaultdict

from rowmirror.llm.mixing import mix_documents, plan_mix, with_copies, word_sizes


def expected_targets(sizes, weights, most=3):
    """Share out by weight again and again until no source is over its ceiling."""
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return targets


def test_targets_and_mix_of_uneven_sources(spark):
    draw = random.Random(4)
    rows = []
    for source, count in (("b", 900), ("a", 30), (None, 200), ("", 3), ("é", 400), ("Z", 1)):
        rows += [(len(rows) + k, " ".join(["w"] * draw.randrange(80)), source) for k in range(count)]
    rows += [(5000, None, "b"), (5001, " \t ", "none"), (None, "one two", "a"), (7, rows[7][1], rows[7][2])]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, target int")
    sizes = word_sizes(documents)
    taken = with_copies(sizes, plan_mix(sizes)).select("row.*", "source_size", "target", "copies").collect()
    assert len(taken) == len(rows)

    held = Counter()
    for _, text, source in rows:
        held[source] += len((text or "").split())
    order = sorted((s for s in held if s is not None)) + [None]
    expected = expected_targets(held, {source: k % 3 + 1 for k, source in enumerate(order)})
    mix, largest = Counter(), defaultdict(int)
    for r in taken:
        assert abs(r["target"] - expected[r["source"]]) < 1e-6 * sum(held.values())
        assert r["source_size"] == held[r["source"]] and 0 <= r["copies"] <= 3
        mix[r["source"]] += r["copies"] * r["size"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for source in held:
        assert abs(mix[source] - expected[source]) <= largest[source]

    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: 0 for r in taken}) + sum((Counter({r["doc_id"]: r["copies"]}) for r in taken), Counter())
    assert mix_documents(documents.limit(0)).count() == 0
