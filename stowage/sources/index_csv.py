"""Index CSV files (``year,bytes,path``) stored as one row per text line.

Each file is the group of rows sharing ``file_key``, its lines numbered by
``line_no``. Lines are parsed one by one in the JVM: a CSV row of this
dialect never spans lines, so no file has to be gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage import layout
from stowage.functions import as_long, drop_trailing_cr, fields, has_open_quote


def index_fields(index_lines: DataFrame) -> DataFrame:
    """Lines with their parsed fields: ``file_key, line_no, line, text, fields``.

    ``text`` is the line without its trailing CR; ``fields`` the unquoted values.
    """
    text = drop_trailing_cr(F.col("line"))
    return index_lines.select(
        "file_key", "line_no", "line", text.alias("text")
    ).withColumn("fields", fields(F.col("text")))


def scan_index_csv(index_lines: DataFrame, header: bool = True) -> DataFrame:
    """Typed rows ``file_key, line_no, year, bytes, path`` of index files.

    With ``header`` the first line of each file is skipped; empty lines are
    skipped always. ``year`` and ``bytes`` are null when not integers.
    """
    rows = index_fields(index_lines)
    if header:
        rows = rows.where(F.col("line_no") != 1)
    return rows.where(F.col("text") != "").select(
        "file_key",
        "line_no",
        as_long(F.get("fields", 0)).try_cast("int").alias("year"),
        as_long(F.get("fields", 1)).alias("bytes"),
        F.get("fields", 2).alias("path"),
    )


def index_rows(index_lines: DataFrame, prefix: str) -> DataFrame:
    """Well-typed ``year, bytes, path`` rows of the index files under ``prefix``."""
    rows = index_lines.where(F.col("file_key").startswith(prefix))
    return (
        scan_index_csv(rows, header=True)
        .where(F.col("year").isNotNull() & F.col("bytes").isNotNull())
        .select("year", "bytes", "path")
    )


def index_entries(index_lines: DataFrame, prefix: str) -> DataFrame:
    """One row per ``(year, path)`` of an index with the largest ``bytes``."""
    return index_rows(index_lines, prefix).groupBy("year", "path").agg(
        F.max("bytes").alias("bytes")
    )


def line_problem(first_year: int = layout.FIRST_YEAR, last_year: int = layout.LAST_YEAR):
    """Expression naming the first problem of an index line, null if none."""
    f = F.col("fields")
    year_text, bytes_text, path = F.get(f, 0), F.get(f, 1), F.get(f, 2)
    year = F.when(year_text.rlike(r"^[+-]?[0-9]+$"), year_text.try_cast("int"))
    return (
        F.when((F.col("line_no") == 1) & (F.col("text") == layout.INDEX_HEADER), None)
        .when(F.col("text") == "", "empty")
        .when(has_open_quote(F.col("text")), "bad_quoting")
        .when(F.size(f) != 3, "field_count")
        .when(F.col("text") == layout.INDEX_HEADER, "header")
        .when(year.isNull() | ~year.between(first_year, last_year), "bad_year")
        .when(~bytes_text.rlike(r"^\+?[0-9]+$") | bytes_text.try_cast("bigint").isNull(), "bad_bytes")
        .when(path == "", "empty_path")
    )
