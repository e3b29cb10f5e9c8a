import random
import re
from collections import Counter, defaultdict

import numpy as np

from rowmirror.llm import divergence
from rowmirror.llm.divergence import audit_sources, build_trees, price_pairs, text_terms

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return Counter(term.translate(ASCII_LOWER) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def expected(rows, fewest=3, listed=200):
    held, used, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", terms_of(text)
        groups[lang].add(source)
        held[lang].update(terms.keys())
        used[lang, source] += terms
        used[lang, None] += terms
    out = set()
    for lang, sources in groups.items():
        known = [term for term, docs in held[lang].items() if docs >= fewest]
        shares = {}
        for source in [*sources, None]:
            counts = used[lang, source]
            size = sum(counts[term] for term in known)
            shares[source] = {term: 1 + 10**9 * (counts[term] + 1) // (size + len(known)) for term in known}
        f = lambda p, q: (p - q) ** 2 // q
        for source in sources:
            mine, usual = shares[source], shares[None]
            pairs = [(other, sum(f(mine[t], shares[other][t]) for t in known)) for other in sources - {source}]
            terms = [(t, f(mine[t], usual[t])) for t in known if used[lang, source][t] and mine[t] > usual[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, listed)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                out |= {(lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(ranked)}
    return out


def test_equals_plain_sums(spark):
    draw = random.Random(8)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)] + ["Über", "über", "ÜBER", "naïve", "東京", "🙂x"]
    rows = []
    for k in range(260):
        source = draw.choice(["a", "b", "c", "Z", None])
        pool = words[: 60 if source == "a" else 206]
        rows.append((" ".join(draw.choice(pool).capitalize() for _ in range(draw.randrange(60))) + "1;x", draw.choice(["en", "en", "de", None]), source))
    rows += [(None, "en", "empty"), ("", "fr", "only"), ("solo text", "fr", "second"), ("one", "it", "one"), rows[0], rows[0]]
    table = spark.createDataFrame([(*row, 5) for row in rows], "text string, lang string, source string, term int").repartition(4)
    for listed, block in ((200, 8192), (7, 16)):
        found = audit_sources(table, listed=listed, block=block).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows, listed=listed)
    assert audit_sources(table.limit(0)).collect() == []


def test_equal_subtrees_are_priced_once():
    counts = np.zeros((3, 1000), np.int64)
    counts[1, 5] = counts[2, 900] = 4
    priced = []
    price = lambda pair, a, b: priced.append(len(pair)) or np.abs(values[a] - values[b])
    values, roots, levels = build_trees(counts)
    assert price_pairs(1, np.array([0, 1, 2]), roots, levels, price).tolist() == [4, 0, 8] and priced[0] <= 10


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = "Longest ü " * 300 + "x" * 50
    monkeypatch.setattr(divergence, "PIECE", 13)
    assert {term.decode(): count for term, count in text_terms(text.encode()).items()} == terms_of(text)
