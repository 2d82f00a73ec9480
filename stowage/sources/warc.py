"""WARC crawl files framed into records by declared length.

A record is the line ``WARC/1.0``, header lines up to an empty line, a block
of ``Content-Length`` bytes and two CRLFs. Finding the next record needs the
length of the current one, so framing is a sequential scan of each file's
bytes. It runs in Python on the executors through ``mapInArrow``, one
file at a time, and emits only the raw header and block; every field
is parsed afterwards with JVM expressions (see ``stowage.operators.warc``).
Bytes are never decoded on the way, so a payload in another encoding than
UTF-8 keeps its length and its digest.

A gzip file cannot be split, so a file is one task's work whichever reader
produced the content; framing adds no shuffle.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.session import ship_by_value
from stowage.sources.store import inflate

ship_by_value(__name__)

FRAMED_SCHEMA = (
    "path string, record_no bigint, header binary, block binary, "
    "block_bytes bigint, complete boolean, has_body boolean, "
    "record_offset bigint, record_length bigint, after_empty_line int"
)

_ARROW_TYPES = {
    "string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(),
}
_ARROW_SCHEMA = pa.schema(
    [(name, _ARROW_TYPES[kind]) for name, kind in (field.split() for field in FRAMED_SCHEMA.split(","))]
)

#: Records are passed on once they hold this many bytes, however large their file.
BATCH_BYTES = 16 << 20

_MARKER = b"WARC/1.0"
_DIGITS = re.compile(rb"[0-9]+")


def _next_marker(data: bytes, start: int) -> int:
    """Start of the first line at or after ``start`` that strips to WARC/1.0."""
    n = len(data)
    i = start
    while i < n:
        j = data.find(_MARKER, i)
        if j < 0:
            return -1
        line_start = data.rfind(b"\n", 0, j) + 1
        line_end = data.find(b"\n", j)
        if line_end < 0:
            line_end = n
        if line_start >= start and data[line_start:line_end].strip() == _MARKER:
            return line_start
        i = j + len(_MARKER)
    return -1


def frame_records(data: bytes):
    """Yield ``(header, block, block_bytes, complete, has_body, offset, length)`` per record.

    ``header`` is the bytes after the marker line up to and including the
    empty line; ``block`` the declared block, or the rest of the file when
    the record is cut off or its length does not parse (then it is last).
    ``offset`` and ``length`` are the bytes from the marker line to the block's end.
    """
    n = len(data)
    pos = _next_marker(data, 0)
    while pos >= 0:
        eol = data.find(b"\n", pos)
        header_start = n if eol < 0 else eol + 1
        i, length_text, body_start = header_start, None, -1
        while i < n:
            e = data.find(b"\n", i)
            if e < 0:
                break
            line = data[i:e]
            if line.endswith(b"\r"):
                line = line[:-1]
            if not line:
                body_start = e + 1
                break
            name, sep, value = line.partition(b":")
            if sep and name.strip() == b"Content-Length":
                length_text = value.strip()
            i = e + 1
        if body_start < 0:
            yield data[header_start:], b"", 0, False, False, pos, n - pos
            return
        header = data[header_start:body_start]
        length = int(length_text[-18:]) if length_text and _DIGITS.fullmatch(length_text) else None
        if length is not None and length_text[:-18].strip(b"0"):
            length = n  # longer than any file, and too long to be read as a number
        if length is None:
            yield header, data[body_start:], n - body_start, False, True, pos, n - pos
            return
        block_end = body_start + length
        if block_end + 4 > n:
            # the file may end inside the two CRLFs that close a whole block
            held = min(length, n - body_start)
            yield header, data[body_start:block_end], held, False, True, pos, body_start + held - pos
            return
        yield header, data[body_start:block_end], length, True, True, pos, block_end - pos
        pos = _next_marker(data, block_end)


def after_empty_line(block: bytes) -> int | None:
    """Offset of what follows the first empty line, whichever line ends surround it."""
    if block.startswith((b"\n", b"\r\n")):
        return block.index(b"\n") + 1
    crlf = block.find(b"\n\r\n")
    lf = block.find(b"\n\n", 0, crlf + 1 if crlf >= 0 else len(block))
    return lf + 2 if lf >= 0 else crlf + 3 if crlf >= 0 else None


_CONTENT_TYPE = re.compile(rb"^[ \t\r\f\v]*Content-Type[ \t\r\f\v]*:[ \t\r\f\v]*(.*)$", re.MULTILINE)


def _is_http(header: bytes) -> bool:
    types = _CONTENT_TYPE.findall(header)
    return bool(types) and types[-1].lower().startswith(b"application/http")


def _frame_batches(payloads: bool):
    names = _ARROW_SCHEMA.names

    def run(batches):
        for batch in batches:
            # One file at a time: a batch may hold thousands, which as Python objects would all be copied at once.
            for path, content in zip(batch.column("path"), batch.column("content")):
                path, content = path.as_py(), content.as_py()
                if content is None:
                    continue
                rows, held = [], 0
                for no, record in enumerate(frame_records(content), start=1):
                    header, block, *rest = record
                    start = after_empty_line(block)
                    if not payloads and start is not None and _is_http(header):
                        block = block[:start]
                    rows.append((path, no, header, block, *rest, start))
                    held += len(header) + len(block)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema=_ARROW_SCHEMA)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))), schema=_ARROW_SCHEMA)

    return run


def frame_warc(warc_files: DataFrame, payloads: bool = True) -> DataFrame:
    """Raw records of ``path, content`` WARC rows.

    The columns are those of :data:`FRAMED_SCHEMA`, with ``header`` and ``block`` as
    strings of the same bytes and ``after_empty_line`` the block's offset after its
    first empty line, null without one. Without ``payloads`` the blocks of HTTP messages end
    with their headers, so reports that need no more leave the pages where they were read.
    """
    content = F.col("content").cast("binary").alias("content")
    framed = warc_files.select("path", content).mapInArrow(_frame_batches(payloads), FRAMED_SCHEMA)
    return framed.withColumns({name: F.col(name).cast("string") for name in ("header", "block")})


def frame_by_marker(warc_files: DataFrame, marker: str = "WARC/1.0\r\n") -> DataFrame:
    """Records split at every ``marker`` line: ``path, record_no, record``.

    Pure JVM and cheap, but a payload line equal to the marker starts a
    spurious record, so it suits archives known not to hold such lines.
    Empty pieces are dropped and the two CRLFs closing a record removed, so
    the rows match length framing wherever the two agree.
    """
    pattern = r"(?:^|\n)\Q" + marker + r"\E"
    pieces = warc_files.select("path", F.posexplode(F.split("content", pattern, -1)).alias("pos", "piece"))
    return pieces.where(F.col("piece") != "").select(
        "path",
        F.col("pos").cast("bigint").alias("record_no"),
        F.regexp_replace("piece", "\r\n\r\n$", "").alias("record"),
    )


def scan_warc_records(warc_files: DataFrame, framing: str = "length") -> DataFrame:
    """One row per record: ``path, record_no, record``.

    ``record`` runs from after the marker line to the end of the block, so
    it excludes the marker and the two closing CRLFs. ``framing`` is
    ``length`` (by declared Content-Length; a marker inside a block stays
    content) or ``marker`` (split at marker lines, see :func:`frame_by_marker`).
    """
    if framing == "marker":
        return frame_by_marker(warc_files)
    if framing != "length":
        raise ValueError(f"unknown framing {framing!r}")
    return frame_warc(warc_files).select(
        "path", "record_no", F.concat("header", "block").alias("record")
    )


def _inflate_batches(batches):
    for batch in batches:
        for path, stored in zip(batch.column("path").to_pylist(), batch.column("stored").to_pylist()):
            content, damaged = inflate(stored) if path.endswith(".gz") else (stored, False)
            yield pa.RecordBatch.from_pydict({"path": [path], "content": [content], "damaged": [damaged]})


def read_warc_files(spark, paths: str | list[str]) -> DataFrame:
    """Stored WARC files as ``path, content, damaged``, gzip inflated by extension.

    ``content`` is a string of the file's own bytes, whatever their encoding. Of a
    damaged gzip file it holds what precedes the damage, and ``damaged`` is true.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", F.col("content").alias("stored"))
    inflated = files.mapInArrow(_inflate_batches, "path string, content binary, damaged boolean")
    return inflated.withColumn("content", F.col("content").cast("string"))
