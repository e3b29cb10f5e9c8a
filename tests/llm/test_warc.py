import gzip
from pathlib import Path

from rowmirror.llm.warc import VERSION, read_warc, unframed, write_warc

PAGES = [
    (1, "http://a/", "<p>" + "é東🎉" * 9000), (2, None, None), (3, "http://c/\r\nx y", ""), (4, "http://d/", "short"), (5, "http://e/", "short"),
    (6, "http://f/", "z" * 100), (8, "http://h/", "z" * 100), (7, "http://g/", "z" * 100), (9, "http://i/", f"\r\n\r\n{VERSION}{VERSION}Content-Length: 3\r\n\r\nabc" * 700),
    (10, "http://j/", "<p>" + "é東🎉" * 9000), (11, "http://k/", "0\r\n\r\n" * 50), (11, "http://k/", "0\r\n\r\n" * 50), (12, "http://l/", "repeat" * 9000), (12, "http://l/", "repeat" * 9000),
]


def test_pages_come_back_from_archives(spark, tmp_path):
    pages = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, digest string")
    write_warc(pages, f"{tmp_path}/all")
    records = read_warc(spark, f"{tmp_path}/all").collect()
    assert all(r["whole"] for r in records)
    again = {8: 6, 7: 6, 10: 1}
    expected = [(f"<urn:page:{i}>", "revisit" if i in again else "response", f"<urn:page:{again[i]}>" if i in again else None,
                 b"" if i in again else (html or "").encode()) for i, _, html in PAGES]
    assert sorted((r["id"], r["type"], r["refers_to"] or "", bytes(r["payload"])) for r in records) == sorted((a, b, c or "", d) for a, b, c, d in expected)
    assert {r["url"] for r in records if r["id"] in ("<urn:page:2>", "<urn:page:3>")} == {"", "http://c/%0D%0Ax%20y"}

    write_warc(pages.limit(0), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").count() == 0


def test_missing_segments_are_noticed(spark, tmp_path):
    write_warc(spark.createDataFrame(PAGES[:1], "page_id long, url string, html string").coalesce(1), f"{tmp_path}/all")
    data = b"".join(gzip.decompress(path.read_bytes()) for path in Path(tmp_path, "all").glob("*.gz"))
    start = VERSION.encode()
    records = [start + record for record in data.split(start)[1:]]
    assert len(records) > 3
    Path(tmp_path, "less").mkdir()
    Path(tmp_path, "less", "a.warc.gz").write_bytes(gzip.compress(b"".join(reversed(records[:2] + records[3:]))))
    Path(tmp_path, "mixed").mkdir()
    Path(tmp_path, "mixed", "a.warc.gz").write_bytes(gzip.compress(b"".join(reversed(records))))
    assert [r["whole"] for r in read_warc(spark, f"{tmp_path}/less").collect()] == [False]
    assert [(r["whole"], bytes(r["payload"]).decode()) for r in read_warc(spark, f"{tmp_path}/mixed").collect()] == [(True, PAGES[0][2])]


def test_chunked_framing():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert unframed(head + b"3\r\nabc\r\n1;x=y\r\n\n\r\n0\r\n\r\n") == (b"abc\n", True)
    assert unframed(head + b"3\r\nabc\r\n9\r\nab") == (b"abc", False)
    assert unframed(b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc") == (b"3\r\nabc", True)
    assert unframed(head) == (b"", False)


def test_urls_cannot_forge_header_fields(spark, tmp_path):
    """Characters that some readers take for the end of a line, and pages without an id."""
    html = "x" * 500
    pages = [(k, f"http://a/{mark}Content-Length:3{mark}WARC-Refers-To:<urn:page:7>{mark}WARC-Segment-Number: many", html + str(k)) for k, mark in enumerate("\u2028\u0085\x0b\r\n")]
    pages += [(None, "http://none/", html), (None, "http://none/2", "y" * 40_000), (50, "http://b/", html)]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/all")
    records = read_warc(spark, f"{tmp_path}/all").collect()
    assert all(r["whole"] and r["refers_to"] is None for r in records if r["type"] == "response")
    assert sorted(len(r["payload"]) for r in records) == sorted(len(page[2]) for page in pages)
    named = {r["id"] for r in records}
    assert len(named) == len(pages) and {f"<urn:page:{k}>" for k in (0, 1, 2, 3, 4, 50)} <= named
