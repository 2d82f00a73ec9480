"""Whole-file scans of the archive copies.

An archive file row is ``path, text, raw``: the full URI, the content
inflated as text and the stored (gzip) bytes. Zero-byte files are rows
with empty text and bytes, so they are never lost by a scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import layout
from stowage.sources.store import list_year_files, read_files


def _root_prefix(root: str) -> str:
    return root.rstrip("/") + "/"


def year_file_pattern(root: str) -> str:
    """Java regex for ``root/{YYYY}/{name}`` with a single-segment name."""
    return r"^\Q" + _root_prefix(root) + r"\E([0-9]{4})/([^/]+)$"


def copy_files(
    files: DataFrame,
    root: str,
    start_year: int | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """Files of one copy: ``path, year, key, text, raw`` under ``root/{Y}/``.

    The ``startswith`` test reaches the Parquet scan as a pushed filter; the
    pattern then requires the four-digit year to follow the root directly,
    so a root that prefixes another copy does not capture it. A range of years also reaches
    the scan, where a table sorted by path skips the other years.
    """
    pattern = year_file_pattern(root)
    # Years have four digits, so a range of them is a range of paths.
    if start_year is not None:
        files = files.where(F.col("path") >= f"{_root_prefix(root)}{max(start_year, 0):04d}/")
    if end_year is not None:
        files = files.where(F.col("path") < f"{_root_prefix(root)}{min(end_year, 9999):04d}0")
    out = (
        files.where(F.col("path").startswith(_root_prefix(root)))
        .where(F.col("path").rlike(pattern))
        .select(
            "path",
            F.regexp_extract("path", pattern, 1).cast("int").alias("year"),
            F.regexp_extract("path", pattern, 2).alias("key"),
            "text",
            "raw",
        )
    )
    return out


def scan_year_range(
    files: DataFrame,
    root: str = layout.PRIMARY_ROOT,
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """Whole files of one copy for an inclusive range of year directories."""
    return copy_files(files, root, start_year, end_year).select(
        "path",
        "year",
        "key",
        F.col("text").alias("content"),
        F.length("raw").cast("bigint").alias("bytes"),
    )


def copy_name(
    path: Column,
    source_root: str = layout.SOURCE_ROOT,
    primary_root: str = layout.PRIMARY_ROOT,
    replica_root: str = layout.REPLICA_ROOT,
    other: str | None = None,
) -> Column:
    """'source', 'primary' or 'replica' by the root a path lies under."""
    return (
        F.when(path.startswith(_root_prefix(source_root)), "source")
        .when(path.startswith(_root_prefix(replica_root)), "replica")
        .when(path.startswith(_root_prefix(primary_root)), "primary")
        .otherwise(F.lit(other))
    )


def read_whole_files(
    spark: SparkSession,
    root: str,
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """The stored files ``root/{year}/{name}`` as archive rows ``path, text, raw, damaged``.

    Only the year directories of the range are listed and read. Empty files and
    names starting with '_' or '.' are rows like any other. ``text`` holds the
    inflated bytes as they are, so files that differ in bytes that are not UTF-8
    have different digests. A damaged gzip file keeps the text before the damage
    and has ``damaged`` set.
    """
    return read_files(list_year_files(spark, root, start_year, end_year), root)
