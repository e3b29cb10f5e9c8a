import random

import numpy as np
import pytest

from rowmirror.llm.url_filter import build_cascade, filter_urls, is_listed

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("b.com", "/x", "allow"), ("b.com", "/x", "block"), ("a.b.com", "", "block"), ("c.net", "/", "block")]


def expected(url):
    """Every rule tried on every URL."""
    rest = url.split("://", 1)[1] if url and "://" in url else None
    if rest is None:
        return "", "", None, "allow"
    head = rest.split("?")[0].split("#")[0]
    host = head.split("/")[0]
    path = head[len(host) :]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@pytest.mark.parametrize("most_listed", [1000, 0])
def test_every_url_gets_the_longest_fitting_rule(spark, most_listed):
    draw = random.Random(5)
    hosts = ["org", "Example.ORG", "www.example.org", "notexample.org", "a.b.com", "x.a.b.com", "b.com", "com", "c.net", "net", "", "ÄÖ.com", "a..com"]
    paths = ["", "/", "/es/1", "/en/12", "/en/2", "/fr/", "/de/x", "/x", "//", "/é"]
    urls = [f"http{draw.choice(['', 's'])}://{host}{path}{tail}" for host in hosts for path in paths for tail in ("", "?q=/fr/", "#a://b")]
    urls += [None, "", "no scheme", "://", "a\nb://b.com/x", "x://y://z", "https://c.net/" + "p" * 200_000, *urls[:9]]
    pages = spark.createDataFrame([(i, url, "h", "r") for i, url in enumerate(urls)] + [(None, "http://org/", "h", "r")], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block"), ("org", None, "block")], "host string, path string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, rules, most_listed=most_listed).collect()}
    assert found == {**{i: expected(url) for i, url in enumerate(urls)}, None: ("org", "/", "org/", "allow")}
    assert filter_urls(pages.limit(0), rules, most_listed=most_listed).count() == 0
    assert {r["verdict"] for r in filter_urls(pages, rules.limit(0), most_listed=most_listed).collect()} == {"allow"}


def test_cascades_are_exact_for_all_known_keys(spark):
    """Few keys share so few bits that filters often err on each other's keys."""
    draw = np.random.default_rng(2)
    keys = draw.integers(-(1 << 63), 1 << 63, (400, 2))
    for listed in (0, 1, 60, 400):
        inside, every = (spark.createDataFrame([tuple(map(int, key)) for key in part], "h1 long, h2 long") for part in (keys[:listed], keys))
        found = is_listed(build_cascade(inside, every), keys.view(np.uint64))
        assert found.tolist() == [k < listed for k in range(400)]


def test_keys_that_share_a_hash_and_hosts_of_many_labels(spark):
    """The first host is unlike any rule, but its second hash follows from the first."""
    urls = ['http://2apjris6m!}&/"Awx', "http://" + "a." * 16_000 + "example.org/es/1", "http://" + "." * 3000 + "b.com/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, rules).collect()}
    assert found == {i: expected(url) for i, url in enumerate(urls)}
