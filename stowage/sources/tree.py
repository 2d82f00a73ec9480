"""Listing stored folder trees in rounds.

Each round lists all known folders, dealt out to many tasks. A task goes on into the
folders it finds until it has seen ``SUBTREE_ENTRIES`` entries below the one it was given;
the others make up the next round. A small tree is therefore listed by one task in one
round and a large one in parallel, with no more rounds than it has levels. A task passes
entries on in batches and, on a file system that is mounted, reads them one at a time,
so a folder with very many files needs no more memory than a small one. An object store
answers with one whole folder at a time.

Unlike Spark's file scans, a listing also shows zero-byte files and names that start
with '_' or '.'. A file or folder that vanishes while it is listed is left out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.session import run_dir, ship_by_value
from stowage.sources.store import open_root

ship_by_value(__name__)

BATCH_ENTRIES = 10_000
#: Entries that a task sees below a given folder before it leaves further folders to the next round.
SUBTREE_ENTRIES = 250

_SCHEMA = pa.schema(
    [
        ("root", pa.string()),
        ("key", pa.string()),
        ("is_folder", pa.bool_()),
        ("size", pa.int64()),
        ("modified_ns", pa.int64()),
    ]
)
_COLUMNS = "root string, key string, is_folder boolean, size bigint, modified_ns bigint"


def _entries(filesystem, folder: str) -> Iterator[tuple[str, bool, int | None, int | None]]:
    """Name, whether it is a folder, size and time of change of all that lies directly in ``folder``."""
    from pyarrow import fs as pafs

    if isinstance(filesystem, pafs.LocalFileSystem):
        try:
            found = os.scandir(folder)
        except (FileNotFoundError, NotADirectoryError):
            return
        with found:
            for entry in found:
                try:
                    about = entry.stat()
                except FileNotFoundError:
                    continue
                is_folder = entry.is_dir()
                yield entry.name, is_folder, None if is_folder else about.st_size, about.st_mtime_ns
        return
    for info in filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True)):
        is_folder = info.type == pafs.FileType.Directory
        yield info.base_name, is_folder, None if is_folder else info.size, info.mtime_ns


def _subtree(filesystem, base: str, key: str) -> Iterator[tuple[str, bool, int | None, int | None]]:
    """The files below the folder ``key``, and the folders there that are still to be listed."""
    seen, waiting = 0, [key]
    while waiting:
        folder = waiting.pop()
        if seen >= SUBTREE_ENTRIES:
            yield folder, True, None, None
            continue
        for name, is_folder, *about in _entries(filesystem, f"{base}/{folder}".rstrip("/")):
            seen += 1
            path = f"{folder}/{name}".lstrip("/")
            if is_folder and seen < SUBTREE_ENTRIES:
                waiting.append(path)
            else:
                yield path, is_folder, *about


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)

    rows = []
    for batch in batches:
        for root, key in zip(batch.column("root").to_pylist(), batch.column("key").to_pylist()):
            filesystem, base = open_root(root)
            for entry in _subtree(filesystem, base, key):
                rows.append((root, *entry))
                if len(rows) == BATCH_ENTRIES:
                    yield batch_of(rows)
                    rows = []
    if rows:
        yield batch_of(rows)


def list_tree(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Every file at any depth below each root: ``root, key, size, modified_ns``.

    ``key`` is the path relative to its root. A root that does not exist gives no rows.
    """
    rounds = run_dir(spark, "tree-listing")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    start = [(root, "") for root in dict.fromkeys(roots)]
    folders, known, number = spark.createDataFrame(start, "root string, key string"), len(start), 0
    while number == 0 or known:
        found = f"{rounds}/round={number}"
        folders.repartition(max(1, min(tasks, known)), "root", "key").mapInArrow(_list_folders, _COLUMNS).write.parquet(found)
        folders = spark.read.schema(_COLUMNS).parquet(found).where("is_folder").select("root", "key")
        known, number = folders.count(), number + 1
    return spark.read.schema(_COLUMNS).parquet(rounds).where("not is_folder").select("root", "key", "size", "modified_ns")


def list_objects(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Every file below each root as an object listing has it: ``root, key, size, last_modified``."""
    changed = F.timestamp_micros((F.col("modified_ns") / 1000).cast("bigint"))
    return list_tree(spark, roots).select("root", "key", "size", changed.alias("last_modified"))
