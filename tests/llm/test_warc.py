"""WARC archives: round trip of odd pages, member-wise reading by standard gzip, damaged archives."""

import base64
import gzip
import hashlib

from wattflow.llm import warc
from wattflow.sources.storage import new_table_path


def expected(pages):
    """(page_id, size, digest, type, refers_to) per page, one by one."""
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    out = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        least = first.get(html or "")
        revisit = least is not None and page_id != least
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page_id, len(payload), digest, "revisit" if revisit else "response", least if revisit else None))
    return sorted(out, key=str)


# Made-up pages: copies, missing values, separators within payloads, repeated rows.
PAGES = [
    (5, "http://a.example/x y", "<p>one</p>"),
    (2, "http://a.example/2", "<p>one</p>"),
    (9, None, "<p>one</p>"),
    (3, "http://b.example/\r\nWARC-Type: x", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (4, "", None),
    (6, "u", ""),
    (7, "u", "é日本\u0000" * 5000),
    (None, "u", "<p>one</p>"),
    (None, "u", "alone"),
    (-8, "u", "\r\n\r\n"),
]


def test_pages_come_back_whole(spark):
    frame = spark.createDataFrame(PAGES * 1, "page_id long, url string, html string").withColumn("digest", warc.F.lit("clash"))
    got = warc.archive_report(frame).drop("target_uri").collect()
    assert sorted(map(tuple, got), key=str) == expected(PAGES)


def test_a_payload_that_most_pages_share(spark):
    pages = [(i, "u", "same" if i % 3 else f"page {i}") for i in range(3000)]
    got = warc.archive_report(spark.createDataFrame(pages, "page_id long, url string, html string")).drop("target_uri").collect()
    assert sorted(map(tuple, got), key=str) == expected(pages)


def test_no_pages_give_no_records(spark):
    assert warc.archive_report(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_small_payloads_are_not_shared(spark):
    source, target = new_table_path(spark, "source"), new_table_path(spark, "target")
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), source, revisit_from=3)
    index = warc.normalise_archives(spark, source, target)
    assert sorted((r.record_id, r.record_type) for r in index.collect()) == [(f"<urn:page:{i}>", "revisit" if i == 4 else "response") for i in (1, 2, 3, 4)]
    some = warc.read_records(spark, target, index.where("record_id = '<urn:page:3>'")).collect()
    assert [(r.payload, r.payload_bytes) for r in some] == [(b"abcd", 4)]


def test_every_record_is_a_member_and_damage_is_reported(spark, tmp_path):
    records = [f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r:{i}>\r\nContent-Length: {i}\r\n\r\n{'x' * i}\r\n\r\n".encode() for i in (0, 3, 70000)]
    source, target = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "whole one.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (source / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (source / "cut.warc.gz").write_bytes(gzip.compress(b"".join(records))[:-20])
    (source / "other.gz").write_bytes(b"no archive at all")
    index = warc.normalise_archives(spark, str(source), str(target)).collect()
    assert {r.archive for r in index if r.damage} == {"cut.warc.gz", "other.gz"}
    for name in ("whole one.warc.gz", "members.warc.gz"):
        (file,) = (target / "archives" / f"archive={name}").glob("*.txt")
        content = file.read_bytes()
        assert gzip.decompress(content) == b"".join(records)
        places = sorted((r.offset, r.length) for r in index if r.archive == name)
        assert [gzip.decompress(content[a : a + n]) for a, n in places] == records
    assert sorted(r.payload_bytes for r in warc.read_records(spark, str(target)).collect()) == [0, 0, 0, 3, 3, 3, 70000, 70000]
