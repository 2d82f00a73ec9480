"""Integrity of the archive copies: checksums, reconciliation and reports.

Digests are computed where the files are read, so only ``key, path, md5sum``
ever crosses a shuffle; the text and bytes stay in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage import layout
from stowage.functions import base_name, md5_hex, year_before_gz
from stowage.sources.archive import copy_files, copy_name, year_file_pattern

RECONCILED_COLUMNS = ["key", "status", "path_1", "md5sum_1", "path_2", "md5sum_2"]
MISMATCH_REPORT_COLUMNS = ["key", "path_1", "md5sum_1", "path_2", "md5sum_2"]
MATCH_REPORT_COLUMNS = ["year", "key", "path", "md5sum"]


def checksum_text(files: DataFrame) -> DataFrame:
    """``path, key, md5sum`` with the MD5 of each file's inflated UTF-8 text."""
    return files.select("path", base_name(F.col("path")).alias("key"), md5_hex(F.col("text")).alias("md5sum"))


def checksum_binary(files: DataFrame) -> DataFrame:
    """``path, key, bytes, md5sum`` with the MD5 of the stored bytes."""
    return files.select(
        "path",
        base_name(F.col("path")).alias("key"),
        F.length("raw").cast("bigint").alias("bytes"),
        md5_hex(F.col("raw")).alias("md5sum"),
    )


def copy_checksums(
    files: DataFrame,
    root: str,
    start_year: int | None = None,
    end_year: int | None = None,
    binary: bool = False,
) -> DataFrame:
    """``key, path, md5sum`` of one copy's files, by text or by stored bytes."""
    rows = copy_files(files, root, start_year, end_year)
    digest = md5_hex(F.col("raw") if binary else F.col("text"))
    return rows.select("key", "path", digest.alias("md5sum"))


def two_copy_checksums(
    files: DataFrame,
    primary_root: str = layout.PRIMARY_ROOT,
    replica_root: str = layout.REPLICA_ROOT,
    start_year: int | None = None,
    end_year: int | None = None,
    binary: bool = False,
) -> DataFrame:
    """``key, path, md5sum, side, year`` of both copies from one scan.

    Side 1 is the primary, side 2 the replica. Reading the file table once
    instead of once per copy halves the dominant cost: reading and hashing
    the file contents. Both root prefixes reach the scan as pushed filters.
    """
    p_pattern, r_pattern = year_file_pattern(primary_root), year_file_pattern(replica_root)
    path = F.col("path")
    rows = files.where(
        path.startswith(primary_root.rstrip("/") + "/") | path.startswith(replica_root.rstrip("/") + "/")
    )
    side = F.when(path.rlike(p_pattern), 1).when(path.rlike(r_pattern), 2)
    digest = md5_hex(F.col("raw") if binary else F.col("text"))
    out = rows.select(
        F.regexp_extract(path, r"/([^/]+)$", 1).alias("key"),
        "path",
        digest.alias("md5sum"),
        side.alias("side"),
        F.regexp_extract(path, r"/([0-9]{4})/[^/]+$", 1).cast("int").alias("year"),
    ).where(F.col("side").isNotNull())
    if start_year is not None:
        out = out.where(F.col("year") >= start_year)
    if end_year is not None:
        out = out.where(F.col("year") <= end_year)
    return out


def union_copies(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Bag union of two checksum lists with an explicit ``side`` of 1 or 2."""
    return primary.select("key", "path", "md5sum", F.lit(1).alias("side")).unionByName(
        replica.select("key", "path", "md5sum", F.lit(2).alias("side"))
    )


def reconcile_checksums(copies: DataFrame) -> DataFrame:
    """Classify every key of a two-sided checksum list.

    ``status`` is the first rule that applies: ``duplicate`` when a side
    holds the key more than once, ``missing_primary`` / ``missing_replica``
    when a side lacks it, ``match`` when both digests are equal, else
    ``mismatch``. Each side reports its smallest path and that file's digest.
    The group-by runs with partial aggregation, so a key held by many files
    is combined map-side before the shuffle.
    """
    side = F.col("side")
    entry = F.struct("path", "md5sum")
    agg = copies.groupBy("key").agg(
        F.count_if(side == 1).alias("n1"),
        F.count_if(side == 2).alias("n2"),
        F.min(F.when(side == 1, entry)).alias("p1"),
        F.min(F.when(side == 2, entry)).alias("p2"),
    )
    status = (
        F.when((F.col("n1") > 1) | (F.col("n2") > 1), "duplicate")
        .when(F.col("n1") == 0, "missing_primary")
        .when(F.col("n2") == 0, "missing_replica")
        .when(F.col("p1.md5sum") == F.col("p2.md5sum"), "match")
        .otherwise("mismatch")
    )
    return agg.select(
        "key",
        status.alias("status"),
        F.col("p1.path").alias("path_1"),
        F.col("p1.md5sum").alias("md5sum_1"),
        F.col("p2.path").alias("path_2"),
        F.col("p2.md5sum").alias("md5sum_2"),
    )


def reconcile_copies(
    files: DataFrame,
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
    primary_root: str = layout.PRIMARY_ROOT,
    replica_root: str = layout.REPLICA_ROOT,
    binary: bool = False,
) -> DataFrame:
    """Reconcile the primary and replica copies of the year directories in range."""
    return reconcile_checksums(
        two_copy_checksums(files, primary_root, replica_root, start_year, end_year, binary)
    )


def checksum_matches(reconciled: DataFrame) -> DataFrame:
    """Keys whose copies match: ``year, key, path, md5sum`` of the primary."""
    return reconciled.where(F.col("status") == "match").select(
        year_before_gz(F.col("key")).alias("year"),
        "key",
        F.col("path_1").alias("path"),
        F.col("md5sum_1").alias("md5sum"),
    )


def checksum_mismatches(reconciled: DataFrame) -> DataFrame:
    """Every key that is not a match, both copies side by side."""
    return reconciled.where(F.col("status") != "match").select(*RECONCILED_COLUMNS)


def checksum_diff(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Pairs of primary and replica files with one base name and unequal digests.

    An inner equi-join on ``key``; the inequality is the join's residual
    condition, and files on one side only drop out.
    """
    p = primary.select("key", F.col("path").alias("path1"), F.col("md5sum").alias("md5_sum1"))
    r = replica.select("key", F.col("path").alias("path2"), F.col("md5sum").alias("md5_sum2"))
    return p.join(r, "key", "inner").where(F.col("md5_sum1") != F.col("md5_sum2")).select(
        "key", "path1", "md5_sum1", "path2", "md5_sum2"
    )


def reconcile_by_year(reconciled: DataFrame) -> DataFrame:
    """Number of keys per ``(year, status)``; year from the key, null allowed."""
    return reconciled.groupBy(year_before_gz(F.col("key")).alias("year"), "status").agg(
        F.count("*").alias("files")
    )


def misfiled_duplicates(
    files: DataFrame,
    primary_root: str = layout.PRIMARY_ROOT,
    replica_root: str = layout.REPLICA_ROOT,
) -> DataFrame:
    """Names stored under two or more year directories of the same copy.

    Both copies come from one scan; ``same_text`` compares text digests, so
    no file text is shuffled. The year set per name is bounded by the
    number of year directories.
    """
    rows = two_copy_checksums(files, primary_root, replica_root).select(
        F.when(F.col("side") == 1, "primary").otherwise("replica").alias("copy"),
        F.col("key").alias("name"), "year", F.col("md5sum").alias("digest"),
    )
    return (
        rows.groupBy("copy", "name")
        .agg(
            F.sort_array(F.collect_set("year")).alias("years"),
            (F.min("digest") == F.max("digest")).alias("same_text"),
        )
        .where(F.size("years") >= 2)
    )


def zero_byte_files(files: DataFrame) -> DataFrame:
    """Empty files per copy, with the count of non-empty namesakes elsewhere.

    The file bytes are read once: the small ``path, copy, name, nonempty``
    projection is checkpointed and feeds both the grouped counts (combined
    map-side, so a common name costs no skew) and the list of empty files.
    """
    from stowage.session import shared_dir

    shared_dir(files.sparkSession)
    rows = files.select(
        "path",
        copy_name(F.col("path"), other="other").alias("copy"),
        base_name(F.col("path")).alias("name"),
        (F.length("raw") > 0).alias("nonempty"),
    ).checkpoint()
    per_copy = rows.groupBy("name", "copy").agg(F.count_if("nonempty").alias("own"))
    per_name = per_copy.groupBy("name").agg(F.sum("own").alias("total"))
    empty = rows.where(~F.col("nonempty")).select("path", "copy", "name")
    return (
        empty.join(per_copy, ["name", "copy"], "left")
        .join(per_name, "name", "left")
        .select(
            "path", "copy", "name",
            (F.coalesce("total", F.lit(0)) - F.coalesce("own", F.lit(0))).cast("bigint")
            .alias("other_copies_nonempty"),
        )
    )


def count_archive_files(files: DataFrame) -> DataFrame:
    """Files, empty files and stored bytes per copy (source, primary, replica)."""
    size = F.length("raw")
    return (
        files.select(copy_name(F.col("path")).alias("copy"), size.alias("size"))
        .where(F.col("copy").isNotNull())
        .groupBy("copy")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("size") == 0).alias("empty_files"),
            F.sum("size").cast("bigint").alias("bytes"),
        )
    )


def count_files(files: DataFrame) -> DataFrame:
    """Number of files in a scan and the number of scan partitions holding them.

    The partition id is projected before it is counted, so the figure is the
    scan's own layout, a diagnostic of how the files were packed into tasks.
    """
    return files.select(F.spark_partition_id().alias("_part")).agg(
        F.count("*").alias("files"), F.count_distinct("_part").alias("partitions")
    )


def restorable_files(states: DataFrame) -> DataFrame:
    """Add ``restorable``: the file is damaged and another copy's file is intact."""
    same_file = Window.partitionBy("year", "name")
    intact_elsewhere = F.bool_or(F.col("state") == "intact").over(same_file)
    return states.withColumn("restorable", (F.col("state") == "damaged") & intact_elsewhere)
