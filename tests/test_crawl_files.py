"""Raw archive files: pages at offsets, damaged and cut-off members, and indexes of files without one.

All pages and addresses are made up for these tests.
"""

from __future__ import annotations

import gzip
import io

import pytest

from corpuslab.plans import crawl_files
from corpuslab.sources import warc_files as wf

HTML = "<html><title>Café {0}</title><body><p>" + "This is the story of the day and of what it was for. " * 6 + "{0}</p></body></html>"


def record(url: str, head: str, body: bytes, kind: str = "response", digest: str = "WARC-Payload-Digest: sha1:ABC\r\n") -> bytes:
    message = head.replace("\n", "\r\n").encode() + b"\r\n\r\n" + body
    warc = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Target-URI: {url}\r\nWARC-Date: 2026-03-02T10:20:30Z\r\n{digest}Content-Length: {len(message)}"
    return gzip.compress(warc.encode() + b"\r\n\r\n" + message + b"\r\n\r\n")


def chunked(body: bytes) -> bytes:
    return b"".join(b"%x;x=1\r\n%s\r\n" % (len(body[i:i + 99]), body[i:i + 99]) for i in range(0, len(body), 99)) + b"0\r\n\r\n"


PAGES = [HTML.format(i) for i in range(6)]
MEMBERS = [
    record("https://www.Ex.com/p?b=1&a=2#t", "HTTP/1.1 200 OK\nContent-Type: Text/HTML; charset=ISO-8859-1", PAGES[0].encode("latin-1")),
    record("http://ex.com/1", "HTTP/1.1 200 OK\ncontent-type: text/html\ntransfer-encoding: chunked", chunked(PAGES[1].encode())),
    record("http://ex.com/2", "HTTP/1.1 200 OK\nContent-Encoding: gzip\nTransfer-Encoding: chunked", chunked(gzip.compress(PAGES[2].encode())), digest=""),
    record("http://ex.com/2", "GET /2 HTTP/1.1", b"", kind="request"),
    record("http://ex.com/3", "HTTP/1.1 404 Not Found\nContent-Type: text/html; charset=nonsense", PAGES[3].encode()),
    record("http://ex.com/4", "HTTP/1.1 200 OK\nContent-Type: text/html", PAGES[4].encode()),
]
OFFSETS = [sum(map(len, MEMBERS[:i])) for i in range(len(MEMBERS))]
WHOLE = b"".join(MEMBERS)
CUT = WHOLE[:-40]
DAMAGED = WHOLE[:OFFSETS[2] + 30] + b"\0\0\0\0" + WHOLE[OFFSETS[2] + 34:]


def cdx(key: str, offset: int, name: str = "a.warc.gz", time: str = "20260302102030", status: str = "200") -> str:
    return f"com,ex){key} {time} http://ex.com{key} text/html {status} D - - 9 {offset} {name}"


def test_members_are_read_from_their_offsets():
    stream = io.BytesIO(CUT)
    assert [wf.page_text(wf.read_member(stream, OFFSETS[i])) for i in (4, 0, 2, 1)] == [PAGES[i] for i in (3, 0, 2, 1)]
    assert [wf.read_member(stream, at) for at in (OFFSETS[5], OFFSETS[1] + 1, len(WHOLE) + 5)] == [None] * 3
    assert wf.page_text(gzip.decompress(MEMBERS[0])[:-90]) is None


def test_large_members_and_many_pieces():
    big = record("http://ex.com/big", "HTTP/1.1 200 OK", HTML.format("x" * 3_000_000).encode())
    content = MEMBERS[0] + big + MEMBERS[1]
    assert [(a, n) for a, n, _ in wf.members(io.BytesIO(content))] == [
        (0, len(MEMBERS[0])), (len(MEMBERS[0]), len(big)), (len(MEMBERS[0]) + len(big), len(MEMBERS[1]))]


@pytest.mark.parametrize("url,key", [
    ("https://www.ex.com/p?b=1&a=2#t", "com,ex)/p?a=2&b=1"), ("HTTP://Ex.COM", "com,ex)"), ("http://a.b.ex.com/?", "com,ex,b,a)/?"),
    ("http://ex.com?x=1", "com,ex)?x=1")])
def test_canonical_keys(url, key):
    assert wf.surt_key(url) == key


def test_crawl_files_become_a_corpus(spark, tmp_path):
    lines = ["header", cdx("/0", OFFSETS[0]), cdx("/0", OFFSETS[1], time="20260301000000"), cdx("/2", OFFSETS[2]), cdx("/3", OFFSETS[4], status="404"),
             cdx("/4", OFFSETS[5]), cdx("/5", 0, "gone.warc.gz"), cdx("/6", OFFSETS[0], time="2026")]
    spark.createDataFrame([("a.warc.gz", CUT), ("i.cdx", "\n".join(lines).encode())], "path string, content binary").write.parquet(
        str(tmp_path / "crawl_files.parquet"))
    spark.createDataFrame([(w, "boilerplate_english") for w in "this is the of and what it was for".split()],
                          "term string, list_name string").write.parquet(str(tmp_path / "stop_terms.parquet"))
    for _ in range(2):  # a second run replaces the corpus
        corpus = crawl_files.crawl_files_to_corpus(spark, str(tmp_path), str(tmp_path / "out"))
    want = {("com,ex)/0", "http://ex.com/0", "Café 1"), ("com,ex)/2", "http://ex.com/2", "Café 2")}
    assert {(r["surt_url"], r["original_url"], r["title"]) for r in corpus.collect()} == want
    assert all(r["text"].startswith("This is the story") for r in corpus.collect())
    assert spark.read.json(str(tmp_path / "out")).count() == 2
