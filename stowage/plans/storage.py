"""Jobs on folders of stored files, which they list themselves.

Folders are paths or URIs that every executor can reach.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import layout
from stowage.operators import integrity, range_copy, repair, sync
from stowage.operators.folders import folder_usage
from stowage.operators.stored_digests import hash_files, refresh_digests
from stowage.operators.warc import field_map
from stowage.plans.archive import write_reconciliation
from stowage.sinks import commit_version, next_version
from stowage.sources.manifest import FILE_NAME_PATTERN, read_manifest_files
from stowage.sources.manifest import scan_manifest as read_entries
from stowage.sources.tree import list_tree
from stowage.sources.warc_splits import SPLIT_BYTES, read_warc_splits


def storage_tree_usage(spark: SparkSession, top: str) -> DataFrame:
    """Files and bytes in and below every folder of the tree at ``top``."""
    return folder_usage(list_tree(spark, [top]))


def stored_copies_reconcile(
    spark: SparkSession,
    copies: Mapping[str, str],
    out_dir: str,
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """Reconcile two stored archive folders by the MD5 of their files, and write both reports.

    ``copies`` maps two names, such as ``primary`` and ``replica``, to the folders that
    hold their ``{year}/{name}`` files. Digests are kept under ``out_dir``, so a later
    run reads only what was written since; ``files_read`` says how many files of each
    key that were. Reports are those of ``archive_reconcile``, and each run writes a
    new version of them.
    """
    names = list(copies)
    year = F.regexp_extract("key", "^([0-9]{4})/[^/]+$", 1).try_cast("int")
    listed = list_tree(spark, [copies[name] for name in names]).where(year.between(start_year, end_year))
    digests = refresh_digests(listed, f"{out_dir}/digests")
    side = F.when(F.col("root") == copies[names[0]], 1).otherwise(2)
    rows = digests.select(
        F.substring_index("key", "/", -1).alias("key"),
        F.concat_ws("/", F.when(side == 1, names[0]).otherwise(names[1]), "key").alias("path"),
        "md5sum",
        side.alias("side"),
        "read",
    )
    reads = rows.groupBy("key").agg(F.count_if("read").alias("files_read"))
    out = next_version(spark, f"{out_dir}/reports")
    table = write_reconciliation(integrity.reconcile_checksums(rows).join(reads, "key"), out)
    commit_version(spark, out)
    return table


def crawl_split_read(spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """List the records of all compressed crawl files below ``root``, each file read by several tasks.

    Place and digest are those of the inflated record with the line ends that close it.
    """
    records = read_warc_splits(spark, root, split_bytes, blocks=False)
    listed = records.withColumn("headers", field_map("header", "complete or has_body"))
    field = lambda name: F.try_element_at("headers", F.lit(name))
    return listed.select(
        F.col("path").alias("crawl_file"),
        "record_offset",
        "record_length",
        field("WARC-Type").alias("warc_type"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Target-URI").alias("target_uri"),
        "sha1",
    )


def resumable_transfer(
    spark: SparkSession,
    manifest_root: str,
    source_root: str,
    out_dir: str,
    range_bytes: int = 256 << 20,
    most_ranges: int | None = None,
) -> DataFrame:
    """Copy all files of the published manifests in ranges, going on where an earlier run stopped.

    Manifests are the files ``chunks_{n}.json`` in ``manifest_root``. Each file arrives
    at ``{year}/{name}`` under ``out_dir/files`` once it is whole. A range that an earlier
    run finished is not read from the source again. ``most_ranges`` ends a run after so many
    ranges, for instance to fit a night; files that still lack some are reported as unfinished.
    Each run appends the ranges that it copied to ``out_dir/ranges``.
    """
    files_root, parts_root = f"{out_dir}/files", f"{out_dir}/parts"
    entries = read_entries(read_manifest_files(spark, manifest_root), key_pattern=FILE_NAME_PATTERN)
    files = entries.groupBy("year", "name").agg(F.min("chunk_id").alias("chunk_id"))
    out = next_version(spark, f"{out_dir}/runs")
    range_copy.source_states(files, source_root).write.parquet(f"{out}/files")
    files = spark.read.parquet(f"{out}/files")
    ranges = range_copy.unfinished_ranges(files, parts_root, range_bytes)
    if most_ranges is not None:
        ranges = ranges.limit(most_ranges)
    range_copy.copy_ranges(ranges, source_root, parts_root, range_bytes).write.mode("append").parquet(f"{out_dir}/ranges")
    range_copy.join_ranges(files, parts_root, files_root, range_bytes).write.parquet(f"{out}/outcomes")
    commit_version(spark, out)
    return spark.read.parquet(f"{out}/outcomes")


def archive_sync(spark: SparkSession, source_root: str, store_root: str, out_dir: str) -> DataFrame:
    """Bring the files below ``store_root`` in line with those below ``source_root``; nothing is deleted.

    Files that lie elsewhere in the store are moved, new ones copied and changed ones
    replaced. Digests of both sides are kept under ``out_dir``, so a later run reads only
    changed files. The plan is written before any file is touched.
    """
    digests = refresh_digests(list_tree(spark, [source_root, store_root]), f"{out_dir}/digests")
    side = lambda root: digests.where(F.col("root") == root).where(~F.col("key").startswith("_incoming/")).select("key", "size", "md5sum")
    out = next_version(spark, f"{out_dir}/runs")
    sync.plan_sync(side(source_root), side(store_root)).write.parquet(f"{out}/plan")
    sync.apply_sync(spark.read.parquet(f"{out}/plan"), source_root, store_root).write.parquet(f"{out}/outcomes")
    commit_version(spark, out)
    return spark.read.parquet(f"{out}/outcomes")


def archive_repair(spark: SparkSession, log: DataFrame, copies: Mapping[str, str], out_dir: str) -> DataFrame:
    """Restore the damaged and missing files of both stored copies from whichever place has them whole.

    ``copies`` maps ``primary``, ``replica`` and ``source`` to their folders. A file is whole if it has the
    MD5 that the transfer ledger ``log`` last recorded for it. The plan is written before any
    file is touched, so it tells what was found.
    """
    out = next_version(spark, out_dir)
    digests = hash_files(list_tree(spark, list(copies.values())))
    repair.plan_repair(repair.recorded_checksums(log), digests, copies, ("primary", "replica")).write.parquet(f"{out}/plan")
    repair.restore(spark.read.parquet(f"{out}/plan"), copies).write.parquet(f"{out}/outcomes")
    commit_version(spark, out)
    return spark.read.parquet(f"{out}/outcomes")
