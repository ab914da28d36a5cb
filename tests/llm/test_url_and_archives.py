"""URL verdicts against direct rule checks, and archives with damage made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import pytest

from crashlens.llm import archives, url_filter
from crashlens.session import saved, scratch_path


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://a.EXAMPLE.net/en/x?q#f", "http://example.net/EN/", "https://notexample.com/de/1",
            "https://example.com/de/1", "https://example.com/desk", "http://x.org/fr/", "http://x.org?/fr/", "http://net", "http://net/",
            "ftp://www.casino-win.com/a", "http://mycasinos.com/", "http://user@b.net:80/x", "http://b.net:80/x"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.judged.host, r.judged.path, r.judged.rule, r.judged.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got[3] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert [got[i][2] for i in (4, 5, 6, 7, 8, 9, 10, 11)] == ["net/", None, "example.com/de/", None, "org/fr/", None, None, "net/"]
    assert [got[i] for i in (0, 1, 2)] == [("", "", None, "allow")] * 3
    assert got[12][2:] == (None, "block") and got[13][2:] == (None, "allow")
    assert got[14][2] is None and got[15][2] is None


def test_archive_round_trip(spark):
    pages = spark.createDataFrame([(5, "http://a b/", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (7, "u", ""), (1, "u", "x" * 100_000)],
                                  "page_id long, url string, html string")
    folder = scratch_path(spark, "archives")
    files = saved(spark, archives.write_archives(pages, folder), "files")
    got = {r.page_id: r for r in archives.read_archives(files, folder).collect()}
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in got.items()} == {
        5: ("revisit", 2, 9), 2: ("response", None, 9), 9: ("revisit", 7, 0), 7: ("response", None, 0), 1: ("response", None, 100_000)}
    assert got[5].payload_digest == got[2].payload_digest == digest and bytes(got[1].payload) == b"x" * 100_000
    empty = saved(spark, archives.write_archives(pages.limit(0), folder), "files")
    assert archives.read_archives(empty, folder).count() == 0


class Bytes:
    """Damaged archive bytes in memory, read like a file."""

    def __init__(self, data: bytes):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, count, start):
        return self.data[start:start + count]


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_finds_all_records_around_damage(packed):
    import gzip

    parts = []
    for i in range(5):
        payload = f"page {i} ".encode() * 50
        record = archives.record_of(archives.Page(i, "u", payload, hashlib.sha1(payload).digest(), None))
        parts.append(gzip.compress(record) if packed else record)
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 0xFF
    data = b"junk" + parts[0] + parts[1] + bytes(broken) + parts[3] + parts[4][:-30]
    found = [*archives.salvage(Bytes(data))]
    ids = [f[3].get("warc-record-id") for f in found]
    assert ids == [None, "<urn:page:0>", "<urn:page:1>", None, "<urn:page:3>", None]
    assert [f[0] for f in found[1:]] == [f[1] for f in found[:-1]] and found[-1][1] == len(data)
    assert all(bool(f[2]) == (i is None) for f, i in zip(found, ids))
