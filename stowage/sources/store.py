"""Reading stored files straight from a file system or object store.

Roots are folder or bucket URIs, opened in the tasks through ``pyarrow.fs``. Unlike
Spark's file scans, the listings also show zero-byte files and names starting with
'_' or '.', so nothing stored is hidden. Whole trees are listed by
:mod:`stowage.sources.tree`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.session import ship_by_value

ship_by_value(__name__)

def _filesystem(uri: str):
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))


def open_root(root: str):
    """File system and base path of a folder or bucket URI."""
    filesystem, base = _filesystem(root)
    return filesystem, base.rstrip("/")


def _list_year_batches(root: str):
    def run(batches):
        from pyarrow import fs as pafs

        filesystem, base = open_root(root)
        for batch in batches:
            for year in batch.column("year").to_pylist():
                folder = f"{base}/{year:04d}"
                infos = filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
                files = [info for info in infos if info.type == pafs.FileType.File]
                yield pa.RecordBatch.from_pydict(
                    {"year": [year] * len(files), "name": [f.base_name for f in files], "size": [f.size for f in files]},
                    schema=pa.schema([("year", pa.int32()), ("name", pa.string()), ("size", pa.int64())]),
                )

    return run


def list_year_files(spark: SparkSession, root: str, start_year: int, end_year: int) -> DataFrame:
    """Files at ``root/{year}/{name}``: ``year, name, size``, for a range of years.

    Each year directory in the range is listed by a task of its own and no other
    directory is read. Empty files and names starting with '_' or '.' are listed.
    """
    years = spark.range(start_year, end_year + 1, numPartitions=max(1, end_year + 1 - start_year))
    return years.selectExpr("cast(id as int) as year").mapInArrow(
        _list_year_batches(root), "year int, name string, size bigint"
    )


def inflate(stored: bytes, block_bytes: int = 1 << 16) -> tuple[bytes, bool]:
    """What a gzip file's members hold up to the first damage, and whether there is any."""
    import zlib

    parts, member = [], None
    for start in range(0, len(stored), block_bytes):
        data = stored[start : start + block_bytes]
        while data:
            if member is None:
                data = data.lstrip(b"\0")  # padding after a member is no damage
                if not data:
                    break
                member = zlib.decompressobj(16 + zlib.MAX_WBITS)
            try:
                parts.append(member.decompress(data))
            except zlib.error:
                return b"".join(parts), True
            data = b""
            if member.eof:
                data, member = member.unused_data, None
    return b"".join(parts), member is not None


def _inspect_gzip(stream, block_bytes: int = 1 << 20) -> tuple[str, int | None, str | None]:
    """State of a gzip stream, and size and MD5 of what it inflates to, block by block."""
    import hashlib
    import zlib

    digest, size, member, empty = hashlib.md5(), 0, None, True
    while data := stream.read(block_bytes):
        empty = False
        while data:
            member = member or zlib.decompressobj(16 + zlib.MAX_WBITS)
            try:
                out = member.decompress(data, block_bytes)
                while not member.eof and (member.unconsumed_tail or len(out) == block_bytes):
                    digest.update(out)
                    size += len(out)
                    out = member.decompress(member.unconsumed_tail, block_bytes)
            except zlib.error:
                return "damaged", None, None
            digest.update(out)
            size += len(out)
            data = b""
            if member.eof:
                data, member = member.unused_data, None
    if member is not None:
        return "damaged", None, None
    return "empty" if empty else "intact", size, digest.hexdigest()


def _gzip_state_batches(root: str):
    def run(batches):
        filesystem, base = open_root(root)
        for batch in batches:
            years, names = batch.column("year").to_pylist(), batch.column("name").to_pylist()
            states = []
            for year, name in zip(years, names):
                with filesystem.open_input_stream(f"{base}/{year:04d}/{name}", compression=None) as f:
                    states.append(_inspect_gzip(f))
            state, size, digest = zip(*states) if states else ((), (), ())
            yield pa.RecordBatch.from_pydict(
                {"year": years, "name": names, "state": state, "inflated_bytes": size, "md5sum": digest},
                schema=pa.schema([
                    ("year", pa.int32()), ("name", pa.string()), ("state", pa.string()),
                    ("inflated_bytes", pa.int64()), ("md5sum", pa.string()),
                ]),
            )

    return run


def gzip_states(files: DataFrame, root: str) -> DataFrame:
    """``year, name, state, inflated_bytes, md5sum`` of the listed gzip ``files`` under ``root``.

    ``state`` is ``empty``, ``intact`` (whole members with right checksums and
    nothing after them) or ``damaged``. The inflated bytes are hashed as they are
    and never held whole. Files are dealt evenly, so a large year has many tasks.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("year", "name").repartition(tasks, "year", "name").mapInArrow(
        _gzip_state_batches(root), "year int, name string, state string, inflated_bytes bigint, md5sum string"
    )


def _read_batches(root: str):
    def run(batches):
        filesystem, base = open_root(root)
        for batch in batches:
            for year, name in zip(batch.column("year").to_pylist(), batch.column("name").to_pylist()):
                with filesystem.open_input_stream(f"{base}/{year:04d}/{name}", compression=None) as f:
                    stored = f.read()
                text, damaged = inflate(stored) if name.endswith(".gz") else (stored, False)
                path = f"{root.rstrip('/')}/{year:04d}/{name}"
                yield pa.RecordBatch.from_pydict({"path": [path], "text": [text], "raw": [stored], "damaged": [damaged]})

    return run


def read_files(files: DataFrame, root: str) -> DataFrame:
    """``path, text, raw, damaged`` of the listed ``files`` (``year, name``) under ``root``.

    Files are dealt evenly and read one at a time, so a large year has many tasks.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        files.select("year", "name")
        .repartition(tasks, "year", "name")
        .mapInArrow(_read_batches(root), "path string, text binary, raw binary, damaged boolean")
        .withColumn("text", F.col("text").cast("string"))
    )
