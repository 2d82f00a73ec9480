"""Packing many small files into few large ones that can be read by place.

Files are placed by running totals over the sorted list, which many tasks add up together
(:func:`stowage.operators.chunking.global_exclusive_sum`). A bundle is then written by one
task, file by file, and appears whole or not at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.operators.chunking import global_exclusive_sum
from stowage.operators.transfer import _place
from stowage.session import ship_by_value
from stowage.sources.store import open_root

ship_by_value(__name__)


def plan_bundles(files: DataFrame, bundle_bytes: int) -> DataFrame:
    """``year, name, bytes`` rows with their ``bundle`` and ``byte_offset``.

    A bundle holds a year's files in order of name from one multiple of ``bundle_bytes`` to the
    next, so it exceeds that size by no more than its last file. Bundles are numbered by year.
    """
    placed = global_exclusive_sum(files.select("year", "name", "bytes"), ["year", "name"], "bytes", "before")
    starts = placed.groupBy("year").agg(F.min("before").alias("start"))
    placed = placed.join(starts, "year").withColumn("before", F.col("before") - F.col("start"))
    placed = placed.withColumn("slot", F.floor(F.col("before") / bundle_bytes))
    number = F.row_number().over(Window.partitionBy("year").orderBy("slot")) - 1
    slots = placed.groupBy("year", "slot").agg(F.min("before").alias("opens")).withColumn("bundle", number.cast("bigint"))
    return placed.join(slots, ["year", "slot"]).select(
        "year", "name", "bundle", (F.col("before") - F.col("opens")).alias("byte_offset"), "bytes"
    )


def _bundle(year: int, bundle: int) -> str:
    return f"{year:04d}/{bundle:08d}.bundle"


def write_bundles(files: DataFrame, index: DataFrame, root: str) -> DataFrame:
    """Write the bundles of ``index`` from ``year, name, raw`` rows: ``year, bundle, bytes`` of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        rows = (
            (year, bundle, raw)
            for batch in batches
            for year, bundle, raw in zip(batch["year"].to_pylist(), batch["bundle"].to_pylist(), batch["raw"])
        )
        for (year, bundle), held in groupby(rows, lambda row: row[:2]):
            size, _ = _place(filesystem, base, _bundle(year, bundle), (raw.as_buffer() for *_, raw in held))
            yield pa.RecordBatch.from_pydict({"year": pa.array([year], pa.int32()), "bundle": [bundle], "bytes": [size]})

    order = ["year", "bundle", "byte_offset", "name"]
    rows = files.join(index, ["year", "name"]).select(*order, "raw").repartition("year", "bundle").sortWithinPartitions(*order)
    return rows.mapInArrow(run, "year int, bundle bigint, bytes bigint")


def read_back(index: DataFrame, root: str) -> DataFrame:
    """``index`` with the ``md5sum`` of the bytes that each file's place in its bundle holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        for batch in batches:
            digests = []
            for (year, bundle), held in groupby(batch.to_pylist(), lambda row: (row["year"], row["bundle"])):
                with filesystem.open_input_file(f"{base}/{_bundle(year, bundle)}") as stored:
                    for row in held:
                        stored.seek(row["byte_offset"])
                        data = stored.read(row["bytes"])
                        if len(data) != row["bytes"]:
                            raise EOFError(f"{_bundle(year, bundle)} ends inside {row['name']}")
                        digests.append(hashlib.md5(data).hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], [*batch.schema.names, "md5sum"])

    schema = "year int, name string, bundle bigint, byte_offset bigint, bytes bigint, md5sum string"
    return index.select("year", "name", "bundle", "byte_offset", "bytes").mapInArrow(run, schema)
