"""Writing pages to web archives (WARC) and reading archives back.

Spark's own text writer and reader carry the bytes, so archives may lie in any
store that Spark reaches.  Files are compressed as a whole, which also keeps
each one in a single reading task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.frames import pick
from stockroom.session import materialize, scratch_dir

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
BATCH_BYTES = 4 * 1024 * 1024
REVISIT_BYTES = 100
HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("file string, record_id string, kind string, uri string, origin string, segment int, "
           "total_bytes long, refers_to string, digest string, block binary")


def in_batches(rows: Iterable[dict], schema: pa.Schema, size_of: str) -> Iterator[pa.RecordBatch]:
    """``rows`` in record batches of about ``BATCH_BYTES`` in the column ``size_of``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of] or b"")
        if size >= BATCH_BYTES or len(held) >= 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of ``batches``, one at a time."""
    for batch in batches:
        for values in zip(*batch.columns, strict=True):
            yield {name: value.as_py() for name, value in zip(batch.schema.names, values, strict=True)}


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in HTTP/1.1 chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def http_payload(block: bytes) -> bytes | None:
    """The payload of an HTTP response, without transfer framing; None if it is cut off."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    fields = [line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line]
    if not any(name.strip() == b"transfer-encoding" and b"chunked" in value for name, value in fields):
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        start = end + 2
        if size < 0 or start + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[start:start + size])
        at = start + size + 2


def _record(kind: str, record_id: str, block: bytes, **fields) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "2024-01-01T00:00:00Z", **fields,
            "Content-Length": len(block)}
    lines = "\r\n".join(f"{name.replace('_', '-')}: {value}" for name, value in head.items())
    return b"WARC/1.1\r\n%b\r\n\r\n%b" % (lines.encode(), block)


def _records(segment_bytes: int, chunk_bytes: int):
    """The archive records of each page: a revisit, or a response with its continuations."""

    def records(page: dict) -> list[bytes]:
        uri = "".join((page["uri"] or "about:blank").split())
        about = {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{page['digest']}"}
        name = page["record_id"]
        if page["refers_to"] is not None:
            return [_record("revisit", name, b"", **about, **{
                "WARC-Profile": PROFILE, "WARC-Refers-To": f"<{page['refers_to']}>"})]
        block = HTTP_HEAD + chunked(page["payload"], chunk_bytes)
        parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
        kind = {"Content-Type": "application/http; msgtype=response"}
        if len(parts) > 1:
            kind["WARC-Segment-Number"] = "1"
        out = [_record("response", name, parts[0], **about, **kind)]
        for number, part in enumerate(parts[1:], 2):
            last = {"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}
            out.append(_record("continuation", f"{name}:{number}", part, **{
                "WARC-Target-URI": uri, "WARC-Segment-Origin-ID": f"<{name}>",
                "WARC-Segment-Number": number}, **last))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(({"record": record} for page in row_dicts(batches) for record in records(page)),
                          pa.schema([("record", pa.binary())]), "record")

    return run


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                   html_col: str = "html", segment_bytes: int = SEGMENT_BYTES,
                   chunk_bytes: int = CHUNK_BYTES, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per page into new WARC files under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest id is written as a response and the others as revisits of it.  HTTP
    blocks longer than ``segment_bytes`` continue in further records.  Record ids
    are ``urn:page:<id>``; null payloads are empty, and rows with a null id are
    left out, having nothing to be referred to by.  Rows that repeat an id are captures of
    their own: every one after the first adds ``:row:`` and a number to its record id.
    Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    # Written once, so that the row numbers stay when a task is repeated.
    pages = materialize(
        pick(pages, id=id_col, uri=uri_col, html=html_col).where(F.col("id").isNotNull())
        .select("id", "uri", payload.alias("payload"), F.monotonically_increasing_id().alias("row"))
        .withColumn("digest", F.sha2("payload", 256)), "archive_pages", "zstd")
    repeated_ids = materialize(
        pages.groupBy("id").agg(F.min("row").alias("first_row"), F.max("row").alias("last_row"))
        .where("first_row != last_row").drop("last_row"), "repeated_ids")
    name = F.concat(F.lit("urn:page:"), F.col("id").cast("string"), F.when(
        F.col("row") != F.col("first_row"), F.concat(F.lit(":row:"), F.col("row").cast("string"))).otherwise(""))
    pages = pages.join(repeated_ids, "id", "left").withColumn("record_id", name)
    place = F.struct("id", "row", "record_id")
    repeated = materialize(
        pages.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first.row") != F.col("last.row")).drop("last"), "repeated_payloads")
    records = (pages.join(repeated, "digest", "left")
               .select("record_id", "uri", "payload", "digest",
                       F.when(F.col("first.row") != F.col("row"), F.col("first.record_id")).alias("refers_to"))
               .mapInArrow(_records(segment_bytes, chunk_bytes), "record binary"))
    # Every record ends with two line breaks, which the writer adds as its separator.
    (records.select(F.col("record").cast("string")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def parse_records(lines: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive, given its lines without their ``\\n``."""
    lines = iter(lines)
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        for line in lines:
            if not line.strip():
                break
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        parts, left = [], int(fields.get("content-length") or 0)
        while left > 0 and (line := next(lines, None)) is not None:
            parts.append((line + b"\n")[:left])
            left -= len(parts[-1])
        yield fields, b"".join(parts)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = ((file, line) for batch in batches
             for file, line in zip(batch.column("file").to_pylist(), batch.column("line").to_pylist(), strict=True))

    def rows() -> Iterator[dict]:
        for file, own in groupby(lines, key=itemgetter(0)):
            for fields, block in parse_records(line for _, line in own):
                inner = lambda name, fields=fields: fields[name].strip("<>") if name in fields else None
                number = lambda name, fields=fields: int(fields[name]) if name in fields else None
                yield {"file": file, "record_id": inner("warc-record-id"), "kind": fields.get("warc-type"),
                       "uri": fields.get("warc-target-uri"), "origin": inner("warc-segment-origin-id"),
                       "segment": number("warc-segment-number"),
                       "total_bytes": number("warc-segment-total-length"),
                       "refers_to": inner("warc-refers-to"), "digest": fields.get("warc-payload-digest"),
                       "block": block}

    return in_batches(rows(), SCHEMA, "block")


SCHEMA = pa.schema([(name, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
                    for name, kind in (column.split() for column in RECORDS.split(", "))])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the compressed WARC files under ``path``, segments as they are."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line")
                        ).mapInArrow(_parse, RECORDS)


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def payload(row: dict) -> bytes | None:
        segments = {s["segment"]: s["block"] for s in row["segments"]}
        numbers = sorted(segments)
        block = b"".join(segments[number] for number in numbers)
        whole = numbers == list(range(1, len(numbers) + 1)) and (
            not row["segmented"] or row["total_bytes"] == len(block))
        return http_payload(block) if whole else None

    return in_batches(({"record_id": row["record_id"], "payload": payload(row)} for row in row_dicts(batches)),
                      pa.schema([("record_id", pa.string()), ("payload", pa.binary())]), "payload")


def read_payloads(records: DataFrame) -> DataFrame:
    """``record_id`` and ``payload`` of every response among ``records``.

    Continuations are grouped by the record they continue, ordered by segment
    number and joined; the sum of their lengths must equal the stated total.  A
    response that lacks a segment, has another length or broken transfer framing
    gets a null payload.  Segments that repeat a number count once.
    """
    single = records.where("kind = 'response' and segment is null").select(
        "record_id", F.array(F.struct(F.lit(1).alias("segment"), "block")).alias("segments"),
        F.lit(None).cast("long").alias("total_bytes"), F.lit(False).alias("segmented"))
    joined = (records.where("segment is not null and kind in ('response', 'continuation')")
              .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(F.collect_list(F.struct("segment", "block")).alias("segments"),
                   F.max("total_bytes").alias("total_bytes"), F.lit(True).alias("segmented")))
    return single.unionByName(joined).mapInArrow(_assemble, "record_id string, payload binary")


def run_archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives, read these back and report each page's record.

    Rows that repeat a page id are reported one by one.
    """
    path = scratch_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    records = materialize(read_records(spark, path), "archive_records", "zstd")
    found = materialize(read_payloads(records).select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")), "archive_payloads")
    revisits = records.where("kind = 'revisit'").select("record_id", "refers_to")
    page = lambda column: F.split(column, ":")[2].cast("long")
    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.lit("response").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.join(found.withColumnRenamed("record_id", "refers_to"), "refers_to", "left").select(
            page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
            F.lit("revisit").alias("record_type"), page("refers_to").alias("refers_to")))
