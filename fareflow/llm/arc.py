"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a version block that says which fields the header line
of each record has; the last field is the length of what follows. The records
become WARC records with ids, times, types and digests made from them. Payloads
that occur again become revisits of one full record.

Archives are written and read with Spark's own sources, so they can lie in any
store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields of a record's header line, by the version in the first line of the version block.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
# Payloads shorter than this are kept in full each time.
MIN_REVISIT_BYTES = 1000
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARC_SCHEMA = "record_id string, target_uri string, warc_date string, warc_type string, mime string, ip string, http_head binary, payload binary, payload_bytes long, payload_digest string"
WARC_SCHEMA = "record_id string, warc_type string, target_uri string, warc_date string, refers_to_id string, http_head binary, payload_bytes long, payload_digest string"


def _open(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its blank line) and body; a block that isn't an HTTP message has no head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(content: bytes) -> Iterator[dict]:
    """Header fields and ``block`` of every record but the version block.

    The version comes from the version block. A header line with the wrong number
    of fields or a length beyond the file's end raises an error.
    """
    f, version = _open(content), 1
    while line := f.readline():
        if line in (b"\n", b"\r\n"):
            continue
        text = line.decode("utf-8", "surrogateescape").rstrip("\r\n")
        first = text.startswith("filedesc://")
        names = ARC_FIELDS[1 if first else version]
        values = text.rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC version {version} header: {text[:200]!r}")
        fields = dict(zip(names, values, strict=True))
        block = f.read(int(fields["length"]))
        if len(block) < int(fields["length"]):
            raise ValueError(f"record cut short: {text[:200]!r}")
        if first:
            version = int(block.split(b" ", 1)[0])
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version}")
        else:
            yield fields | {"block": block}


def warc_date(date: str) -> str:
    """ISO form of a 14-digit ARC date; missing digits at the end count as the earliest."""
    d = date + "00000101000000"[len(date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in ARC_SCHEMA.split(", ")]
    kinds = [{"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[c.split()[1]] for c in ARC_SCHEMA.split(", ")]

    def rows(held):
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
            held, size = [], 0
            for n, r in enumerate(arc_records(content)):
                head, payload = split_http(r["block"])
                made = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{n} {r['date']} {r['url']}".encode("utf-8", "replace").decode())
                kind = "response" if head else "resource"
                url = r["url"].encode("utf-8", "replace").decode()
                held.append((f"<urn:uuid:{made}>", url, warc_date(r["date"]), kind, r["mime"], r["ip"], head, payload, len(payload), sha1(payload)))
                size += len(payload)
                if size > 4 << 20:
                    yield rows(held)
                    held, size = [], 0
            if held:
                yield rows(held)


def from_arc(archives: DataFrame) -> DataFrame:
    """One row per record of ARC files, given as Spark's ``binaryFile`` source reads them (path, content).

    Gzipped files are opened. Empty files have no records.
    """
    return archives.select("path", "content").mapInArrow(_convert, ARC_SCHEMA)


def write_warc(records: DataFrame, path: str, order_col: str) -> None:
    """Write records of ``from_arc`` as gzipped WARC files.

    Of records with the same payload of ``MIN_REVISIT_BYTES`` or more, the one with
    the largest ``order_col`` (a long) is written in full; the others become
    revisits that refer to it. Payloads don't move to where their copies are: only
    digests are grouped. Each record is written once, also if ``order_col`` repeats
    or is null.
    """
    small = records.select(F.col(order_col).alias("_order"), "payload_digest", "record_id", "target_uri").where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    best = small.groupBy("payload_digest").agg(F.max(F.struct("_order", "record_id", "target_uri")).alias("full"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = small.join(best, "payload_digest").where("record_id <> full.record_id").select(F.col("record_id").alias("_revisit"), F.col("full.record_id").alias("full_id"), F.col("full.target_uri").alias("full_uri"))
    all_records = records.join(revisits, F.col("record_id") == F.col("_revisit"), "left")
    again = F.col("full_id").isNotNull()

    def field(name: str, value, when=None):
        line = F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        return line if when is None else F.when(when, line).otherwise(F.lit(""))

    body = F.when(again, F.lit(b"").cast("binary")).otherwise(F.col("payload"))
    http = F.octet_length("http_head") > 0
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, "revisit").otherwise(F.col("warc_type"))),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("warc_date")),
        field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-IP-Address", F.col("ip"), F.col("ip") != "0.0.0.0"),
        field("WARC-Payload-Digest", F.col("payload_digest")),
        field("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        field("WARC-Profile", F.lit(REVISIT_PROFILE), again),
        field("WARC-Refers-To", F.col("full_id"), again),
        field("WARC-Refers-To-Target-URI", F.col("full_uri"), again),
        field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", (F.octet_length("http_head") + F.octet_length(body)).cast("string")),
        F.lit("\r\n"),
        F.col("http_head").cast("string"),
        body.cast("string"),
    )
    all_records.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of every record."""
    f = _open(content)
    while line := f.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := f.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = f.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record cut short: {fields.get('warc-record-id')}")
        yield fields, block


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in WARC_SCHEMA.split(", ")]
    kinds = [{"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[c.split()[1]] for c in WARC_SCHEMA.split(", ")]
    for batch in batches:
        for content in batch.column("content").to_pylist():
            rows = []
            for r, block in warc_records(content):
                head, payload = split_http(block)
                kind, digest, size = r["warc-type"], sha1(payload), len(payload)
                if kind == "revisit":
                    digest, size = r["warc-payload-digest"], int(r["warc-payload-length"])
                elif digest != r.get("warc-payload-digest", digest):
                    raise ValueError(f"payload differs from its digest: {r['warc-record-id']}")
                hexed = base64.b32decode(digest.removeprefix("sha1:")).hex()
                rows.append((r["warc-record-id"], kind, r.get("warc-target-uri"), r["warc-date"], r.get("warc-refers-to"), head, size, hexed))
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_warc(archives: DataFrame) -> DataFrame:
    """One row per record of WARC files, given as the ``binaryFile`` source reads them.

    Payloads are checked against their digests; those of revisits are the ones they stand for.
    """
    return archives.select("content").mapInArrow(_read, WARC_SCHEMA)
