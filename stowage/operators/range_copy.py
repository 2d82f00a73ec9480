"""Copying large files in ranges, so that a copy that broke off goes on where it stopped.

Each range of a source file is written under a folder of parts, whole or not at all. That
folder is the ledger of finished ranges: its file names hold the source's size and time of
change beside the range, so ranges of a source that has changed since do not count. When all
ranges of a file are there, they are joined at its destination, where the file again
appears whole or not at all. Ranges are dealt out one by one, so many tasks share a file.

Parts stay after a transfer. Their folder can be deleted once all files have arrived.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.transfer import _leaves_root, _place, _read_blocks
from stowage.session import ship_by_value
from stowage.sources.store import open_root
from stowage.sources.tree import list_tree

ship_by_value(__name__)


def _add(batch: pa.RecordBatch, columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    added = [pa.array(values, kind) for values, kind in columns.values()]
    return pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *columns])


def _failure(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def source_states(entries: DataFrame, source_root: str) -> DataFrame:
    """``entries`` (``year, name, chunk_id``) with the ``size`` and ``modified_ns`` of the source, or an ``error``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = open_root(source_root)
        for batch in batches:
            sizes, times, errors = [], [], []
            for year, name in zip(batch.column("year").to_pylist(), batch.column("name").to_pylist()):
                size = time = error = None
                if year is None or name is None:
                    error = "ValueError: the manifest gives no year or no name"
                elif _leaves_root(name):
                    error = f"ValueError: name escapes the destination root: {name!r}"
                else:
                    about = filesystem.get_file_info(f"{base}/{year}/{name}")
                    if about.type == pafs.FileType.File:
                        size, time = about.size, about.mtime_ns
                    else:
                        error = f"FileNotFoundError: {year}/{name}"
                sizes.append(size), times.append(time), errors.append(error)
            yield _add(batch, {"size": (sizes, pa.int64()), "modified_ns": (times, pa.int64()), "error": (errors, pa.string())})

    columns = "year int, name string, chunk_id bigint, size bigint, modified_ns bigint, error string"
    return entries.select("year", "name", "chunk_id").mapInArrow(run, columns)


def unfinished_ranges(files: DataFrame, parts_root: str, range_bytes: int) -> DataFrame:
    """The ranges of ``files`` (:func:`source_states`) that are not among the parts yet: ``year, name, start, size, part``."""
    ranges = (
        files.where("error is null and size > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(range_bytes).cast("bigint"))))
        .select("year", "name", "start", "size", _part(range_bytes).alias("part"))
    )
    finished = list_tree(files.sparkSession, [parts_root]).select(F.col("key").alias("part"))
    return ranges.join(finished, "part", "left_anti")


def _part(range_bytes: int):
    version = F.concat_ws("-", "size", "modified_ns", F.lit(range_bytes))
    return F.concat_ws("/", F.col("year").cast("string"), "name", version, F.format_string("%020d", "start"))


def copy_ranges(ranges: DataFrame, source_root: str, parts_root: str, range_bytes: int) -> DataFrame:
    """Copy ``ranges`` into the parts: ``year, name, start, bytes, error``. A failure stops no other range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source, source_base), (parts, base) = open_root(source_root), open_root(parts_root)

        def blocks(row: dict) -> Iterator[bytes]:
            left = min(range_bytes, row["size"] - row["start"])
            with source.open_input_file(f"{source_base}/{row['year']}/{row['name']}") as stored:
                stored.seek(row["start"])
                while left:
                    block = stored.read(min(left, 4 << 20))
                    if not block:
                        raise EOFError("the source became shorter")
                    left -= len(block)
                    yield block

        for batch in batches:
            sizes, errors = [], []
            for row in batch.to_pylist():
                try:
                    sizes.append(_place(parts, base, row["part"], blocks(row))[0])
                    errors.append(None)
                except Exception as exc:
                    sizes.append(None)
                    errors.append(_failure(exc))
            yield _add(batch.select(["year", "name", "start"]), {"bytes": (sizes, pa.int64()), "error": (errors, pa.string())})

    tasks = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ranges.select("year", "name", "start", "size", "part").repartition(tasks, "part")
    return columns.mapInArrow(run, "year int, name string, start bigint, bytes bigint, error string")


def join_ranges(files: DataFrame, parts_root: str, destination_root: str, range_bytes: int) -> DataFrame:
    """Put each of ``files`` whose ranges are all there together at its destination.

    Returns ``year, name, chunk_id, ranges, bytes, md5sum, error``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (parts, base), (store, store_base) = open_root(parts_root), open_root(destination_root)
        for batch in batches:
            ranges, sizes, digests, errors = [], [], [], []
            for row in batch.to_pylist():
                count = size = digest = None
                error = row["error"]
                if error is None:
                    folder = f"{base}/{row['year']}/{row['name']}/{row['size']}-{row['modified_ns']}-{range_bytes}"
                    starts = range(0, row["size"], range_bytes)
                    paths = [f"{folder}/{start:020d}" for start in starts]
                    blocks = (block for path in paths for block in _read_blocks(parts, path))
                    try:
                        if not all(about.is_file for about in parts.get_file_info(paths)):
                            raise FileNotFoundError
                        size, digest = _place(store, store_base, f"{row['year']}/{row['name']}", blocks)
                        count = len(starts)
                    except FileNotFoundError:
                        error = "unfinished: some ranges are still to be copied"
                    except Exception as exc:
                        error = _failure(exc)
                ranges.append(count), sizes.append(size), digests.append(digest), errors.append(error)
            added = {"ranges": (ranges, pa.int64()), "bytes": (sizes, pa.int64()), "md5sum": (digests, pa.string()), "error": (errors, pa.string())}
            yield _add(batch.select(["year", "name", "chunk_id"]), added)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = "year int, name string, chunk_id bigint, ranges bigint, bytes bigint, md5sum string, error string"
    return files.repartition(tasks, "year", "name").mapInArrow(run, columns)
