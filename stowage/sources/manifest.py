"""Chunk manifests: JSON arrays of file entries, one object per chunk.

Manifests were written by different runs: the planning run writes years as
JSON numbers, retry runs as strings, and the layout varies. Each member
of an entry is read as a VARIANT, so it keeps its JSON type and the scan can tell a
numeric year from a string year without a second parse. Of a repeated member the
last value counts. A manifest that was cut short has no entries and is reported by
:func:`unreadable_manifests`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import layout

#: Names of manifest files, with the chunk's number.
FILE_NAME_PATTERN = r"^chunks_([0-9]+)\.json$"

_INTEGER_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"


_MEMBERS = "struct<name:variant,year:variant,size:variant,modify:variant,type:variant>"


def _member_type(member: str) -> str:
    return f"schema_of_variant(entry.{member})"


def _manifest_rows(manifests: DataFrame, key_pattern: str) -> DataFrame:
    return manifests.where(F.col("key").rlike(key_pattern)).select(
        F.regexp_extract("key", key_pattern, 1).try_cast("bigint").alias("chunk_id"),
        "key",
        "body",
    )


def read_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """The stored manifest files ``root/chunks_{n}.json`` as rows ``key, body``.

    ``key`` is the file name; pass :data:`FILE_NAME_PATTERN` on as ``key_pattern``.
    """
    files = spark.read.text(root, wholetext=True, pathGlobFilter="chunks_*.json")
    return files.select(F.col("_metadata.file_name").alias("key"), F.col("value").alias("body"))


def unreadable_manifests(manifests: DataFrame, key_pattern: str = layout.MANIFEST_KEY_PATTERN) -> DataFrame:
    """Manifests whose body is no whole JSON array: ``chunk_id, key, bytes``."""
    rows = _manifest_rows(manifests, key_pattern)
    return rows.where("from_json(body, 'array<string>') is null").select(
        "chunk_id", "key", F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("bytes")
    )


def manifest_entries(
    manifests: DataFrame,
    chunk: int | None = None,
    key_pattern: str = layout.MANIFEST_KEY_PATTERN,
) -> DataFrame:
    """Entries of manifest rows ``key, body`` with their JSON member types.

    Columns: ``chunk_id, position, name, year, size, modify, type`` plus the
    checks ``has_name, has_year, year_is_string, year_valid, has_size``.
    """
    rows = _manifest_rows(manifests, key_pattern)
    if chunk is not None:
        rows = rows.where(F.col("chunk_id") == F.lit(chunk))
    # Elements are split as text first, so that a bad one takes no other with it.
    exploded = rows.selectExpr(
        "chunk_id", "posexplode(from_json(body, 'array<string>')) as (position, element)"
    ).selectExpr("chunk_id", "position", f"from_json(element, '{_MEMBERS}') as entry")
    year_type = _member_type("year")
    year_text = "try_variant_get(entry.year, '$', 'string')"
    year_is_int = (
        f"({year_type} in {_INTEGER_TYPES} or {year_type} rlike '^DECIMAL\\\\([0-9]+,0\\\\)$')"
    )
    year_is_digit_string = f"({year_type} = 'STRING' and {year_text} rlike '^[0-9]+$')"
    size_type = _member_type("size")
    return exploded.selectExpr(
        "chunk_id",
        "cast(position as int) as position",
        f"case when {_member_type('name')} = 'STRING' "
        "then try_variant_get(entry.name, '$', 'string') end as name",
        f"case when {year_is_int} or {year_is_digit_string} "
        "then try_variant_get(entry.year, '$', 'int') end as year",
        f"case when {size_type} in {_INTEGER_TYPES} or {size_type} like 'DECIMAL%' "
        f"or {size_type} in ('DOUBLE', 'FLOAT') "
        "then try_variant_get(entry.size, '$', 'bigint') end as size",
        f"case when {_member_type('modify')} = 'STRING' "
        "then try_variant_get(entry.modify, '$', 'string') end as modify",
        f"case when {_member_type('type')} = 'STRING' "
        "then try_variant_get(entry.type, '$', 'string') end as type",
        f"coalesce({_member_type('name')} = 'STRING', false) as has_name",
        f"({year_type} is not null) as has_year",
        f"coalesce({year_type} = 'STRING', false) as year_is_string",
        f"coalesce({year_is_int} or {year_is_digit_string}, false) as year_valid",
        f"coalesce({size_type} in {_INTEGER_TYPES} or {size_type} like 'DECIMAL%' "
        f"or {size_type} in ('DOUBLE', 'FLOAT'), false) as has_size",
    )


def scan_manifest(
    manifests: DataFrame,
    chunk: int | None = None,
    key_pattern: str = layout.MANIFEST_KEY_PATTERN,
) -> DataFrame:
    """One typed row per manifest entry: ``chunk_id, position, name, year,
    size, modify, type``; only manifest ``chunk`` when it is given."""
    return manifest_entries(manifests, chunk, key_pattern).select(
        "chunk_id", "position", "name", "year", "size", "modify", "type"
    )
