"""Reading one large compressed WARC file with several tasks.

A ``.warc.gz`` file is a row of gzip members, each of which can be inflated on its own.
A file is cut into ranges of about ``split_bytes``; a task reads the members that begin
in its range and frames their records.

Where the first of them begins cannot be told from its opening bytes alone, as they also
occur inside compressed data, and a payload may even be a whole gzip file. So a task
assumes a beginning that inflates to its end, and reports where the members after it
leave the range. Beginning with the first range, which is certain, each range must begin
where the one before it ended. Ranges that assumed wrong are read again from the right
place until all agree, so the records are those of a sequential read.

A record lies within one member. As in a sequential read, nothing is read after damage;
what the damaged member held before it counts. A file that is not compressed, or is one
single member, is read by one task.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.session import run_dir, ship_by_value
from stowage.sources.store import open_root
from stowage.sources.tree import list_tree
from stowage.sources.warc import after_empty_line, frame_records

ship_by_value(__name__)

SPLIT_BYTES = 32 << 20
MAGIC = b"\x1f\x8b\x08"
_BLOCK = 1 << 20

_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("part", pa.int64()),
        ("entry", pa.int64()),
        # a range's last row has these and no record
        ("exit", pa.int64()),
        ("inflated", pa.int64()),
        ("records", pa.int64()),
        # a record; its number and offset count from the range's first member
        ("record_no", pa.int64()),
        ("record_offset", pa.int64()),
        ("record_length", pa.int64()),
        ("header", pa.binary()),
        ("block", pa.binary()),
        ("block_bytes", pa.int64()),
        ("complete", pa.bool_()),
        ("has_body", pa.bool_()),
        ("after_empty_line", pa.int32()),
        ("sha1", pa.string()),
    ]
)
_COLUMNS = (
    "path string, part bigint, entry bigint, exit bigint, inflated bigint, records bigint, record_no bigint, "
    "record_offset bigint, record_length bigint, header binary, block binary, block_bytes bigint, complete boolean, "
    "has_body boolean, after_empty_line int, sha1 string"
)


def read_member(stored, start: int, keep: bool = True) -> tuple[bytes, int | None]:
    """What the gzip member at ``start`` holds, and where it ends: None if it is damaged or cut off."""
    stored.seek(start)
    member, parts = zlib.decompressobj(16 + zlib.MAX_WBITS), []
    while data := stored.read(_BLOCK):
        start += len(data)
        while data:
            try:
                part = member.decompress(data, 4 * _BLOCK)
            except zlib.error:
                return b"".join(parts), None
            if keep:
                parts.append(part)
            if member.eof:
                return b"".join(parts), start - len(member.unused_data)
            data = member.unconsumed_tail
    return b"".join(parts), None


def find_member(stored, start: int, end: int, size: int) -> int | None:
    """The first place from ``start`` to before ``end`` where a whole gzip member seems to begin."""
    stored.seek(start)
    window = stored.read(min(end + len(MAGIC) - 1, size) - start)
    at = window.find(MAGIC)
    while at >= 0:
        _, after = read_member(stored, start + at, keep=False)
        if after is not None:
            stored.seek(after)
            if after == size or stored.read(len(MAGIC)) == MAGIC:
                return start + at
        at = window.find(MAGIC, at + 1)
    return None


def _read_range(filesystem, path: str, row: dict, blocks: bool) -> Iterator[dict]:
    """The records of the members that begin in one range, and a last row about the range."""
    begin, end, size = row["begin"], row["end"], row["size"]
    own = {"path": row["path"], "part": row["part"]}
    with filesystem.open_input_file(path) as stored:
        if row["known"]:
            entry = row["entry"]
        elif begin == 0:
            entry = 0
        else:
            entry = find_member(stored, begin, end, size)
        at, inflated, number = entry, 0, 0
        while at is not None and at < end:
            if at == 0 and stored.read(len(MAGIC)) != MAGIC:  # not compressed
                stored.seek(0)
                data, at = stored.read(), size
            else:
                data, at = read_member(stored, at)
            at = size if at is None else at
            starts = list(frame_records(data))
            for header, block, block_bytes, complete, has_body, offset, length in starts:
                number += 1
                length += 4 if complete else 0  # the two line ends that close a record
                yield own | {
                    "entry": entry, "record_no": number, "record_offset": inflated + offset, "record_length": length,
                    "header": header, "block": block if blocks else None, "block_bytes": block_bytes, "complete": complete,
                    "has_body": has_body, "after_empty_line": after_empty_line(block),
                    "sha1": hashlib.sha1(data[offset : offset + length]).hexdigest(),
                }
            inflated += len(data)
    yield own | {"entry": entry, "exit": at, "inflated": inflated, "records": number}


def _range_batches(blocks: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                filesystem, base = open_root(row["root"])
                for found in _read_range(filesystem, f"{base}/{row['path']}", row, blocks):
                    rows.append(found)
                    held += 200 + len(found.get("header") or b"") + len(found.get("block") or b"")
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return run


def read_warc_splits(spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES, blocks: bool = True) -> DataFrame:
    """Framed records of all WARC files below ``root``, as ``frame_warc`` gives them, and their ``sha1``.

    ``path`` is relative to ``root``, and ``record_length`` counts the two line ends
    that close a complete record, as ``sha1`` does. Without ``blocks`` the contents of
    the records stay in the tasks.
    """
    out, tasks = run_dir(spark, "warc-splits"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = list_tree(spark, [root]).where("size > 0")
    ranges = files.select(
        "root", F.col("key").alias("path"), "size",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("size") - 1) / split_bytes))).alias("part"),
    ).select(
        "*", (F.col("part") * split_bytes).alias("begin"), F.least((F.col("part") + 1) * split_bytes, "size").alias("end")
    )
    ranges.write.parquet(f"{out}/ranges")
    ranges = spark.read.schema(ranges.schema).parquet(f"{out}/ranges")
    todo = ranges.withColumns({"entry": F.lit(None).cast("bigint"), "known": F.lit(False)})
    before = Window.partitionBy("path").orderBy("part")
    attempt = 0
    while attempt == 0 or not todo.isEmpty():
        read = todo.repartition(tasks, "path", "part").mapInArrow(_range_batches(blocks), _COLUMNS)
        read.withColumn("attempt", F.lit(attempt)).write.parquet(f"{out}/read/{attempt:06d}")
        every = spark.read.schema(_COLUMNS + ", attempt int").parquet(f"{out}/read/*")
        latest = every.where("records is not null").groupBy("path", "part").agg(
            F.max_by(F.struct("entry", "exit", "inflated", "records", "attempt"), "attempt").alias("last")
        )
        # Where the members of all earlier ranges end, the next one begins.
        reached = F.coalesce(F.max("last.exit").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint"))
        agreed = latest.join(ranges, ["path", "part"]).withColumn("reached", reached)
        right = F.when(F.col("reached") < F.col("end"), F.col("reached"))
        wrong = agreed.withColumn("right", right).where(~F.col("last.entry").eqNullSafe(F.col("right")))
        attempt += 1
        wrong = wrong.select("root", "path", "size", "part", "begin", "end", F.col("right").alias("entry"), F.lit(True).alias("known"))
        wrong.write.parquet(f"{out}/wrong/{attempt:06d}")
        todo = spark.read.schema(wrong.schema).parquet(f"{out}/wrong/{attempt:06d}")
    earlier = lambda figure: F.coalesce(F.sum(figure).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = latest.select(
        "path", "part", "last.attempt", earlier("last.inflated").alias("_offset"), earlier("last.records").alias("_number")
    )
    records = every.where("record_no is not null").join(places, ["path", "part", "attempt"])
    return records.select(
        "path",
        (F.col("record_no") + F.col("_number")).alias("record_no"),
        F.col("header").cast("string").alias("header"),
        F.col("block").cast("string").alias("block"),
        "block_bytes", "complete", "has_body",
        (F.col("record_offset") + F.col("_offset")).alias("record_offset"),
        "record_length", "after_empty_line", "sha1",
    )
