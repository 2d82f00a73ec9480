"""Conversion of legacy ARC archives to WARC.

An ARC file opens with a version block that names the fields of its header
lines: five in version 1, ten in version 2. Each record is such a line and as
many bytes as it declares. A record's WARC counterpart gets an identifier made
from its file, place and content, so a repeated task writes the same one; an ISO
timestamp; a type (``warcinfo`` for the version block, ``response`` for HTTP,
``resource`` for anything else); and SHA-1 digests of block and payload.

Of responses with equal payloads one is written whole and the others as
``revisit`` records that keep their HTTP headers and refer to it. Only digests
are shuffled to decide that. A record whose file ends before its declared length
is written as far as it goes, marked ``WARC-Truncated``. What stands between a record
and the next line that parses as a header is skipped, and a ``metadata`` record tells how
many bytes that were. Missing or odd dates become 1970. Empty files and folders have
no records.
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
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.storage import stage
from stowage.session import ship_by_value

ship_by_value(__name__)

#: Bytes of records passed on at a time.
BATCH_BYTES = 8_000_000
MAX_RECORDS_PER_FILE = 10_000

_RECORDS = (
    "record_id string, record_type string, date string, url string, ip string, content_type string,"
    " truncated boolean, block binary, http_header_bytes long, payload_bytes long, block_digest string, payload_digest string"
)
_READ = (
    "record_id string, record_type string, url string, refers_to string, refers_to_url string,"
    " http_header string, payload binary, payload_digest string"
)


def sha1(data: bytes) -> str:
    """The SHA-1 digest of ``data`` in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_header_size(block: bytes) -> int:
    """Bytes of ``block`` up to and with the empty line that ends an HTTP header."""
    end = re.search(rb"\r?\n\r?\n", block)
    return end.end() if end and block.startswith(b"HTTP/") else 0


def _opened(content: bytes) -> io.BufferedIOBase:
    held = io.BytesIO(content)
    return gzip.GzipFile(fileobj=held) if content[:2] == b"\x1f\x8b" else held


def _batches(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _skipped(name: str, at: int, skipped: int) -> tuple:
    """A metadata record that says how many bytes of an ARC file could not be read at one place."""
    block = f"arcFile: {name}\r\nskippedBytes: {skipped}\r\n".encode()
    identity, digest = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}/{at}/skipped/{skipped}"), sha1(block)
    about = (f"<urn:uuid:{identity}>", "metadata", "1970-01-01T00:00:00Z", name, None, "application/warc-fields", False)
    return (*about, block, 0, len(block), digest, digest)


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file, in the columns of the WARC records they become.

    After a line that is no header the search goes on at the next one that is, and a
    metadata record tells how much was skipped.
    """
    stream, fields, at, skipped = _opened(content), [], 0, 0
    while line := stream.readline():
        if not line.strip():
            continue
        columns = max(len(fields), 5)
        parts = line.decode("utf-8", "backslashreplace").rstrip("\r\n").rsplit(" ", columns - 1)
        whole = len(parts) == columns and re.fullmatch("[0-9]{1,18}", parts[-1])
        # Inside lost content a line must look more like a header to end the search.
        if not whole or skipped and not (re.fullmatch("[0-9]{14}", parts[2]) and ":" in parts[0]):
            skipped += len(line)
            continue
        if skipped:
            yield _skipped(name, at, skipped)
            at, skipped = at + 1, 0
        block = stream.read(int(parts[-1]))
        if not fields:  # the version block: its second line names the fields
            lines = block.decode("latin-1").splitlines()
            fields = lines[1].split(" ") if len(lines) > 1 else []
            kind, mime = "warcinfo", "application/warc-fields"
            if len(fields) < 5:
                yield _skipped(name, at, len(content))
                return
        else:
            named = dict(zip(fields, parts))
            web = parts[0].lower().startswith(("http:", "https:"))
            kind = "response" if web else "resource"
            mime = "application/http; msgtype=response" if web else named.get("Content-type")
        digits = parts[2] if re.fullmatch(r"[0-9]{14}", parts[2]) else "19700101000000"
        date = "{}{}{}{}-{}{}-{}{}T{}{}:{}{}:{}{}Z".format(*digits)
        header = http_header_size(block) if kind == "response" else 0
        digest = sha1(block)
        identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}/{at}/{parts[0]}/{date}/{digest}")
        yield (
            f"<urn:uuid:{identity}>", kind, date, parts[0], parts[1], mime, len(block) < int(parts[-1]),
            block, header, len(block) - header, digest, sha1(block[header:]) if header else digest,
        )
        at += 1
    if skipped:
        yield _skipped(name, at, skipped)


def read_arc(spark: SparkSession, path: str, blocks: bool = True) -> DataFrame:
    """The records of all ARC files under ``path``, ready to be written as WARC.

    Without ``blocks`` only what describes a record leaves the task that read it.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    kinds = [pa.string()] * 6 + [pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = [column.split()[0] for column in _RECORDS.split(", ")]

    # Files in different folders may have one name, so records are named by the path below the root.
    root = re.sub("^[A-Za-z0-9]+:/*(?=/)", "", path).rstrip("/") + "/"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (x for batch in batches for x in zip(batch.column("path"), batch.column("content")))
        rows = (row for name, content in files for row in arc_records(name.as_py().split(root, 1)[-1], content.as_py()))
        if not blocks:
            rows = ((*row[:7], None, *row[8:]) for row in rows)
        yield from _batches(rows, pa.schema(list(zip(names, kinds))), lambda row: 1000 + len(row[7] or b""))

    return files.select("path", "content").mapInArrow(run, _RECORDS)


def revisits(records: DataFrame, precedence: Column, min_payload_bytes: int = 0) -> DataFrame:
    """Which responses repeat another's payload, and which record each refers to.

    Of equal payloads the record with the greatest ``precedence`` is written whole.
    """
    keys = stage(
        records.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= min_payload_bytes)).select(
            "record_id", "payload_digest", "url", "date", precedence.alias("precedence")
        ),
        "payload-digests",
    )
    whole = stage(
        keys.groupBy("payload_digest")
        .agg(F.max(F.struct("precedence", "record_id", "url", "date")).alias("first"), F.count("*").alias("records"))
        .where("records > 1"),
        "repeated-payloads",
    )
    return stage(
        keys.join(whole, "payload_digest")
        .where("record_id != first.record_id")
        .select(
            "record_id",
            F.col("first.record_id").alias("refers_to"),
            F.col("first.url").alias("refers_to_url"),
            F.col("first.date").alias("refers_to_date"),
        ),
        "revisits",
    )


def write_warc(records: DataFrame, repeated: DataFrame, path: str) -> None:
    """Write ``records`` as gzipped WARC files; those in ``repeated`` as revisits."""
    # Spark broadcasts the revisits while their table is small and merges by record beyond that.
    records = records.join(repeated, "record_id", "left")
    revisit = F.col("refers_to").isNotNull()
    # Casting keeps the bytes as they are, and so does the writer.
    block = F.when(revisit, F.expr("substring(block, 1, int(http_header_bytes))")).otherwise(F.col("block"))
    optional = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise(F.col("record_type")),
        F.lit("\r\n"),
        optional("WARC-Record-ID", F.col("record_id")),
        optional("WARC-Date", F.col("date")),
        optional("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("url"))),
        optional("WARC-IP-Address", F.when(F.col("record_type") != "warcinfo", F.col("ip"))),
        optional("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        optional("WARC-Block-Digest", F.when(~revisit, F.concat(F.lit("sha1:"), "block_digest"))),
        optional("WARC-Truncated", F.when(F.col("truncated"), "length")),
        optional(
            "WARC-Profile",
            F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
        optional("WARC-Refers-To", F.col("refers_to")),
        optional("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
        optional("WARC-Refers-To-Date", F.col("refers_to_date")),
        optional("Content-Type", F.col("content_type")),
        F.lit("Content-Length: "),
        F.length(block).cast("string"),
        F.lit("\r\n\r\n"),
    )
    (
        records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .text(path)
    )


def warc_records(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file; payloads are digested anew where they are held."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "backslashreplace").partition(":")
            header[name.strip().lower()] = value.strip()
        block = stream.read(int(header.get("content-length", 0)))
        kind = header.get("warc-type")
        cut = http_header_size(block) if kind in ("response", "revisit") else 0
        payload = None if kind == "revisit" else block[cut:]
        digest = header.get("warc-payload-digest", "").removeprefix("sha1:") if payload is None else sha1(payload)
        yield (
            header.get("warc-record-id"), kind, header.get("warc-target-uri"), header.get("warc-refers-to"),
            header.get("warc-refers-to-target-uri"), block[:cut].decode("latin-1"), payload, digest,
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``. A revisit's payload is null."""
    names = [column.split()[0] for column in _READ.split(", ")]
    kinds = [pa.string()] * 6 + [pa.binary(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (content.as_py() for batch in batches for content in batch.column("content"))
        rows = (row for content in files for row in warc_records(content))
        yield from _batches(rows, pa.schema(list(zip(names, kinds))), lambda row: len(row[6] or b""))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(run, _READ)


def convert(spark: SparkSession, arc_path: str, warc_path: str, precedence: Column) -> DataFrame:
    """Convert every ARC file under ``arc_path`` and return the records as read back."""
    repeated = revisits(read_arc(spark, arc_path, blocks=False), precedence)
    write_warc(read_arc(spark, arc_path), repeated, warc_path)
    return read_warc(spark, warc_path)
