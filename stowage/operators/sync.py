"""Bringing a store in line with its source, without fetching what it already has.

A path that the store lacks is filled from the store itself where a file with the same
bytes lies at a path that the source does not have. Both lists are numbered within
each group of equal files, in order of their paths, and equal numbers are matched. A group
may be very large, such as that of all empty files, so numbers are given out in blocks
of the sorted list and not by one task a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.operators.transfer import _place, _read_blocks
from stowage.session import run_dir, ship_by_value
from stowage.sources.store import open_root

ship_by_value(__name__)


def number_in_groups(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with their ``number`` from 1 in each ``group`` by ``order``, whatever the size of a group."""
    spark = rows.sparkSession
    path = run_dir(spark, "sorted-groups")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(tasks, group, order).withColumn("_block", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(group, "_block").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order))
    numbered = placed.withColumn("_within", within).join(before.drop("_n"), [group, "_block"])
    return numbered.withColumn("number", F.col("_within") + F.col("_before")).drop("_block", "_within", "_before")


def plan_sync(source: DataFrame, store: DataFrame) -> DataFrame:
    """What each path needs: ``path, action, moved_from, bytes, md5sum`` from two lists of ``key, size, md5sum``.

    ``kept`` and ``replaced`` paths are in both, ``moved`` and ``copied`` ones only in the
    source, and ``extra`` ones stay in the store alone.
    """
    content = F.concat_ws("-", "md5sum", "size").alias("content")
    ours = store.select("key", F.col("size").alias("stored_size"), F.col("md5sum").alias("stored_md5"))
    both = source.join(ours, "key").select(
        F.col("key").alias("path"),
        F.when(F.col("md5sum") == F.col("stored_md5"), "kept").otherwise("replaced").alias("action"),
        F.lit(None).cast("string").alias("moved_from"),
        F.col("size").alias("bytes"),
        "md5sum",
    )
    lacking = number_in_groups(source.join(store, "key", "left_anti").select("key", "size", "md5sum", content), "content", "key")
    loose = number_in_groups(store.join(source, "key", "left_anti").select("key", "size", "md5sum", content), "content", "key")
    taken = loose.select("content", "number", F.col("key").alias("moved_from"))
    filled = lacking.join(taken, ["content", "number"], "left").select(
        F.col("key").alias("path"),
        F.when(F.col("moved_from").isNull(), "copied").otherwise("moved").alias("action"),
        "moved_from",
        F.col("size").alias("bytes"),
        "md5sum",
    )
    wanted = lacking.select("content", "number")
    extra = loose.join(wanted, ["content", "number"], "left_anti").select(
        F.col("key").alias("path"), F.lit("extra").alias("action"), F.lit(None).cast("string").alias("moved_from"),
        F.col("size").alias("bytes"), "md5sum",
    )
    return both.unionByName(filled).unionByName(extra)


def apply_sync(plan: DataFrame, source_root: str, store_root: str) -> DataFrame:
    """Carry out a written ``plan``, and return it with the size and MD5 of what was copied.

    A file is moved by name and copied whole before it replaces another, so no stored
    bytes are lost if the work stops midway. A move that an earlier attempt has done counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import posixpath

        (source, source_base), (store, base) = open_root(source_root), open_root(store_root)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                target = f"{base}/{row['path']}"
                if row["action"] == "moved":
                    store.create_dir(posixpath.dirname(target), recursive=True)
                    try:
                        store.move(f"{base}/{row['moved_from']}", target)
                    except FileNotFoundError:
                        if not store.get_file_info(target).is_file:
                            raise
                elif row["action"] in ("copied", "replaced"):
                    blocks = _read_blocks(source, f"{source_base}/{row['path']}")
                    row["bytes"], row["md5sum"] = _place(store, base, row["path"], blocks)
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    tasks = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = plan.select("path", "action", "moved_from", "bytes", "md5sum").repartition(tasks, "path")
    return columns.mapInArrow(run, "path string, action string, moved_from string, bytes bigint, md5sum string")
