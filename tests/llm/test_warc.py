"""WARC archives: exact round trip, revisits, and magic lines inside payloads."""

from __future__ import annotations

import base64
import hashlib
import os

from feedpulse.llm import warc

FALSE_RECORD = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"

# Made-up pages, some of which hold archive records themselves.
PAGES = [(1, "http://a/ b\r\nc", "same"), (2, None, "same"), (5, "u", "same"), (3, "u", None), (4, "u", ""), (6, "u", f"before {FALSE_RECORD} after"),
         (7, "u", FALSE_RECORD), (8, "u", "WARC/1.0\r\n" * 5), (9, "u", "é😀\r\n\r\nx\r\n"), (9, "u", "é😀\r\n\r\nx\r\n"), (None, "u", "alone"),
         (10, "u", "x" * 300_000 + FALSE_RECORD * 3)]


def written(spark, folder, rows):
    spark.createDataFrame([(*row, "own") for row in rows], "page_id long, url string, html string, digest string").coalesce(2).write.parquet(f"{folder}/pages.parquet")
    return str(folder)


def test_round_trip(spark, tmp_path):
    folder = written(spark, tmp_path, PAGES)
    found = sorted(warc.archived_pages(spark, folder).collect(), key=lambda r: (r["page_id"] or 0, r["payload_bytes"]))
    expected = []
    for page_id, _, html in sorted(PAGES, key=lambda p: p[0] or 0):
        payload = (html or "").encode()
        first = max((i for i, _, other in PAGES if (other or "") == (html or "") and i is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, "response" if page_id == first else "revisit", None if page_id == first else first))
    assert [tuple(r) for r in found] == expected


def test_payloads_come_back_whole(spark, tmp_path):
    path = os.path.join(tmp_path, "archives")
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), path)
    payloads = {r["record_id"]: r["payload"] for r in warc.read_archives(spark, path).where("type = 'response'").collect()}
    assert payloads["<urn:page:6>"] == PAGES[5][2] and payloads["<urn:page:10>"] == PAGES[-1][2] and payloads["<urn:page:8>"] == PAGES[7][2]
    assert "<urn:page:99>" not in payloads


def test_uncompressed_archives_in_blocks(spark, tmp_path):
    """Archives written elsewhere and read in many small blocks."""
    records = []
    for i in range(300):
        block = ("y" * (i * 7 % 90) + FALSE_RECORD * (i % 3)).encode()
        records.append(b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (i, len(block), block))
    os.makedirs(tmp_path / "in")
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        found = {r["record_id"]: r["payload"] for r in warc.read_archives(spark, str(tmp_path / "in")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {f"<{i}>": "y" * (i * 7 % 90) + FALSE_RECORD * (i % 3) for i in range(300)}


def test_no_pages(spark, tmp_path):
    assert warc.archived_pages(spark, written(spark, tmp_path, [])).count() == 0
