"""Web archives: exact round trips, and records that lack parts."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from stockroom.llm.archives import (
    chunked, http_payload, read_payloads, read_records, run_archive_round_trip, write_archives,
)

PAGES = [(1, "http://a", "é" * 40_000 + "z"), (2, None, "a\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n" * 30), (3, "u", None),
         (4, "u v", ""), (5, "u", "x" * 100), (6, "u", "x" * 100), (7, "u", "x" * 99), (8, "u", "x" * 99),
         (9, "u", "é" * 40_000 + "z"), (None, "u", "lost")]


def test_round_trip(spark, workdir):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string")
    write_archives(pages.repartition(3), f"{workdir}/archives")
    records = read_records(spark, f"{workdir}/archives")
    assert records.where("kind = 'continuation'").count() == 2
    assert {(r.record_id, r.refers_to) for r in records.where("kind = 'revisit'").collect()} == {
        ("urn:page:6", "urn:page:5"), ("urn:page:9", "urn:page:1")}
    found = {r.record_id: bytes(r.payload).decode() for r in read_payloads(records).collect()}
    assert found == {f"urn:page:{i}": html or "" for i, _, html in PAGES if i not in (None, 6, 9)}


def test_missing_and_misstated_segments(spark, workdir):
    write_archives(spark.createDataFrame(PAGES[:1], "page_id long, url string, html string"), f"{workdir}/one")
    records = read_records(spark, f"{workdir}/one")
    only = lambda frame: frame.first().payload
    assert only(read_payloads(records)) is not None
    assert only(read_payloads(records.union(records))) is not None  # segments delivered twice
    for segment in (1, 2, 3):
        left = records.where(F.col("segment") != segment)
        assert only(read_payloads(left)) is None
    assert only(read_payloads(records.withColumn("total_bytes", F.col("total_bytes") + 1))) is None


def test_transfer_framing():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    for size in (0, 1, 7, 8, 9, 1000):
        assert http_payload(head + chunked(b"ab\r\n" * size, 8)) == b"ab\r\n" * size
    assert http_payload(head + b"5;name=value\r\nhello\r\n0\r\nTrailer: x\r\n\r\n") == b"hello"
    assert http_payload(head + b"5\r\nhel") is None and http_payload(head + b"zz\r\n") is None
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"


def test_report_of_every_page_also_with_repeated_ids(spark, workdir):
    long, other = "é" * 40_000, "y" * 70_000
    pages = [(i, html) for i, _, html in PAGES if i is not None] + [
        (20, long), (20, other), (20, other), (21, "short"), (21, "short"), (21, None), (22, other)]
    spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string").repartition(
        4).write.parquet(f"{workdir}/pages.parquet")
    expected, first = Counter(), {}
    for page, html in sorted(pages, key=lambda p: p[0]):
        payload = (html or "").encode()
        revisit = len(payload) >= 100 and payload in first
        expected[page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                 first[payload] if revisit else None] += 1
        first.setdefault(payload, page)
    assert Counter(tuple(r) for r in run_archive_round_trip(spark, workdir).collect()) == expected


def test_no_pages(spark, workdir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{workdir}/none")
    assert read_payloads(read_records(spark, f"{workdir}/none")).count() == 0
