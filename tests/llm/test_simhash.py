import numpy as np
import pytest

from rowmirror.llm import simhash

TEXTS = [None, "", " \t\n", "one", "One two", "a b c", "A B C", "a b c d", "b a c", "a b c d e", "x " * 5000, "é É ß"]


def expected_print(text, words):
    """Bit by bit, as the definition has it."""
    import xxhash

    parts = [p for p in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()]
    runs = [parts[i : i + words] for i in range(len(parts) - words + 1)] or ([parts] if parts else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_components(prints, max_bits):
    """Flood fill over all pairs."""
    best = {}
    for start in sorted(prints):
        if start in best:
            continue
        todo = [start]
        best[start] = start
        while todo:
            at = todo.pop()
            for other, bits in prints.items():
                if other not in best and (bits ^ prints[at]).bit_count() <= max_bits:
                    best[other] = start
                    todo.append(other)
    return best


def test_fingerprint_follows_its_definition():
    for text in TEXTS:
        assert simhash.fingerprint((text or "").encode(), 3) % (1 << 64) == expected_print(text, 3)


def near_prints(seed, count, centres, spread):
    """Fingerprints scattered a few bits around some centres."""
    rng = np.random.default_rng(seed)
    middle = rng.integers(0, 1 << 63, centres, dtype=np.uint64)
    prints = {}
    for node in range(count):
        bits = int(middle[rng.integers(centres)])
        for bit in rng.integers(0, 64, rng.integers(0, spread)):
            bits ^= 1 << int(bit)
        prints[node] = bits
    return prints


@pytest.mark.parametrize(("centres", "spread", "node_rows"), [(150, 6, 2048), (2, 5, 64)])
def test_trie_links_every_near_pair(spark, monkeypatch, centres, spread, node_rows):
    """The second case holds so many prints below one node that it is split again and again."""
    monkeypatch.setattr(simhash, "NODE_ROWS", node_rows)
    prints = near_prints(centres, 500, centres, spread)
    distinct = {}
    for node, bits in prints.items():
        distinct.setdefault(bits, node)
    signed = [(bits - (1 << 64) if bits >> 63 else bits, node) for bits, node in distinct.items()]
    links = simhash.trie_links(spark.createDataFrame(signed, "fingerprint long, node long"), 2)
    found = {r["node"]: r["component"] for r in simhash.smallest_reachable(links).collect()}
    kept = {node: bits for bits, node in distinct.items()}
    assert {node: found.get(node, node) for node in kept} == expected_components(kept, 2)


def test_near_copies_of_odd_rows(spark):
    rows = [(i, text, "x", 7) for i, text in enumerate(TEXTS)] + [(5, "a b c", "x", 7), (None, "lonely words here", "x", 7), (None, "a b c", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    found = simhash.near_copies(documents).collect()
    assert len(found) == len(rows)
    expected = expected_components({i: expected_print(text, 3) for i, text in enumerate(TEXTS)}, 2)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == expected
    assert sorted(str(r["component_id"]) for r in found if r["doc_id"] is None) == ["5", "None"]
    assert simhash.near_copies(documents.limit(0)).count() == 0
    kept = simhash.without_near_copies(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values()) | {None}
