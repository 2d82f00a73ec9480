"""Stored archive files as a Spark data source.

After ``spark.dataSource.register(StoredFiles)`` the files ``root/{year}/{name}`` are read by
``spark.read.format("stored_files").load(root)`` as ``year, name, size, content``. Files are
dealt to tasks by their sizes. With ``spark.sql.python.filterPushdown.enabled`` set, conditions
that compare ``year`` with constants decide which year folders are listed at all, and no
file of another year is opened.

The folders that are read are listed when the query is planned, as Spark's own file sources
do; :func:`stowage.sources.archive.read_whole_files` lists them in tasks. Zero-byte files and
names starting with '_' or '.' are rows like any other.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StructType

from stowage.session import ship_by_value
from stowage.sources.store import open_root

ship_by_value(__name__)

PARTITION_BYTES = 128 << 20

_COMPARE = {
    EqualTo: operator.eq,
    GreaterThan: operator.gt,
    GreaterThanOrEqual: operator.ge,
    LessThan: operator.lt,
    LessThanOrEqual: operator.le,
    In: lambda year, values: year in values,
}
_SCHEMA = pa.schema([("year", pa.int32()), ("name", pa.string()), ("size", pa.int64()), ("content", pa.binary())])


class FilesPartition(InputPartition):
    """The files, as ``(year, name, size)``, that one task reads."""

    def __init__(self, files: list[tuple[int, str, int]]):
        super().__init__(files)
        self.files = files


class StoredFilesReader(DataSourceReader):
    def __init__(self, root: str, partition_bytes: int):
        self.root, self.partition_bytes = root, partition_bytes
        self.conditions: list[tuple[type[Filter], object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if type(condition) in _COMPARE and condition.attribute == ("year",) and condition.value is not None:
                self.conditions.append((type(condition), condition.value))
            else:
                yield condition

    def partitions(self) -> list[FilesPartition]:
        from pyarrow import fs as pafs

        filesystem, base = open_root(self.root)
        list_folder = lambda path: sorted(filesystem.get_file_info(pafs.FileSelector(path)), key=lambda info: info.base_name)
        dealt, held, size = [], [], 0
        for folder in list_folder(base):
            name = folder.base_name
            if folder.is_file or len(name) != 4 or not (name.isascii() and name.isdigit()):
                continue
            if not all(_COMPARE[kind](int(name), value) for kind, value in self.conditions):
                continue
            for info in list_folder(folder.path):
                if info.is_file:
                    held.append((int(name), info.base_name, info.size))
                    size += info.size + 4096  # opening a file costs about as much as reading so many bytes
                if size >= self.partition_bytes:
                    dealt.append(FilesPartition(held))
                    held, size = [], 0
        return [*dealt, FilesPartition(held)] if held or not dealt else dealt

    def read(self, partition: FilesPartition) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(self.root)
        for year, name, size in partition.files:
            with filesystem.open_input_stream(f"{base}/{year:04d}/{name}", compression=None) as stored:
                yield pa.RecordBatch.from_pydict({"year": [year], "name": [name], "size": [size], "content": [stored.read()]}, schema=_SCHEMA)


class StoredFiles(DataSource):
    """``path`` is the root; ``partitionBytes`` the size of files that one task reads."""

    @classmethod
    def name(cls) -> str:
        return "stored_files"

    def schema(self) -> str:
        return "year int, name string, size bigint, content binary"

    def reader(self, schema: StructType) -> StoredFilesReader:
        return StoredFilesReader(self.options["path"], int(self.options.get("partitionBytes", PARTITION_BYTES)))
