"""Digests of stored files that are kept from run to run.

A digest table names each file with its size and time of change. The next run lists the
files again and reads only those that are new or whose size or time differ, also if a
file was rewritten with as many bytes as before. Digests of deleted files are left
out of the next version. A file that is written in the very clock tick in which it was
listed, after it was read, is noticed only at its next change; stores keep that time to
the second, mounted file systems to a fraction of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.session import ship_by_value
from stowage.sinks import commit_version, latest_version, next_version
from stowage.sources.store import open_root

ship_by_value(__name__)

DIGEST_SCHEMA = "root string, key string, size bigint, modified_ns bigint, md5sum string, read boolean"


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        digests = []
        for root, key in zip(batch.column("root").to_pylist(), batch.column("key").to_pylist()):
            filesystem, base = open_root(root)
            digest = hashlib.md5()
            try:
                with filesystem.open_input_stream(f"{base}/{key}", compression=None) as stored:
                    while block := stored.read(4 << 20):
                        digest.update(block)
                digests.append(digest.hexdigest())
            except FileNotFoundError:  # deleted since it was listed
                digests.append(None)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], [*batch.schema.names, "md5sum"])


def hash_files(listed: DataFrame) -> DataFrame:
    """``listed`` files (``root, key, size, modified_ns``) with the MD5 of their stored bytes, read block by block."""
    tasks = int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = listed.select("root", "key", "size", "modified_ns").repartition(tasks, "root", "key")
    schema = "root string, key string, size bigint, modified_ns bigint, md5sum string"
    return columns.mapInArrow(_digest_batches, schema).where("md5sum is not null")


def refresh_digests(listed: DataFrame, table_root: str) -> DataFrame:
    """The digests of all ``listed`` files, written as the next version under ``table_root``.

    ``read`` marks the files whose bytes this run has read. The first run reads all.
    """
    spark = listed.sparkSession
    previous = latest_version(spark, table_root)
    known = spark.read.schema(DIGEST_SCHEMA).parquet(previous) if previous else spark.createDataFrame([], DIGEST_SCHEMA)
    same = ["root", "key", "size", "modified_ns"]
    kept = listed.join(known.select(*same, "md5sum"), same).select(*same, "md5sum", F.lit(False).alias("read"))
    fresh = hash_files(listed.join(known, same, "left_anti")).withColumn("read", F.lit(True))
    version = next_version(spark, table_root)
    kept.unionByName(fresh).write.parquet(version)
    commit_version(spark, version)
    return spark.read.schema(DIGEST_SCHEMA).parquet(version)
