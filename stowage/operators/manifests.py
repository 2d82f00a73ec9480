"""Checks and summaries of published chunk manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage import layout


def published_chunks(manifests: DataFrame, key_pattern: str = layout.MANIFEST_KEY_PATTERN) -> DataFrame:
    """The chunk number of every manifest, including empty ones."""
    return manifests.where(F.col("key").rlike(key_pattern)).select(
        F.regexp_extract("key", key_pattern, 1).try_cast("bigint").alias("chunk_id")
    ).distinct()


def chunk_year_coverage(manifests: DataFrame, entries: DataFrame) -> DataFrame:
    """Per chunk: the sorted distinct years it covers and its entry count."""
    per_chunk = entries.groupBy("chunk_id").agg(
        F.sort_array(F.collect_set("year")).alias("years"), F.count("*").alias("entries")
    )
    return published_chunks(manifests).join(per_chunk, "chunk_id", "left").select(
        "chunk_id",
        F.coalesce("years", F.array().cast("array<int>")).alias("years"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
    )


def chunk_stats(manifests: DataFrame, entries: DataFrame) -> DataFrame:
    """Per chunk: entries, distinct files, declared bytes, year span, string years."""
    per_chunk = entries.groupBy("chunk_id").agg(
        F.count("*").alias("entries"),
        F.count_distinct(F.struct("year", "name")).alias("files"),
        F.sum(F.coalesce("size", F.lit(0))).alias("bytes"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.bool_or("year_is_string").alias("string_years"),
    )
    return published_chunks(manifests).join(per_chunk, "chunk_id", "left").select(
        "chunk_id",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        "min_year",
        "max_year",
        F.coalesce("string_years", F.lit(False)).alias("string_years"),
    )


def entry_problems(entries: DataFrame) -> DataFrame:
    """Entries with their list of problems (empty for a clean entry).

    ``repeated`` marks every entry after the first with the same name and
    year in its chunk; the first position per file comes from a grouped
    minimum, so a file repeated many times costs no skewed window.
    """
    first = entries.groupBy("chunk_id", "name", "year").agg(F.min("position").alias("_first"))
    joined = entries.join(
        first,
        (entries.chunk_id == first.chunk_id)
        & entries.name.eqNullSafe(first.name)
        & entries.year.eqNullSafe(first.year),
    ).select(entries["*"], first["_first"])
    checks = [
        (~F.col("has_name"), "name_missing"),
        (~F.col("has_year"), "year_missing"),
        (F.col("has_year") & ~F.col("year_valid"), "year_invalid"),
        (F.col("year_is_string"), "year_string"),
        (~F.col("has_size"), "size_missing"),
        (F.col("position") > F.col("_first"), "repeated"),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda p: p.isNotNull()
    )
    return joined.withColumn("problems", problems).drop("_first")


def copy_plan(
    entries: DataFrame,
    source_root: str = layout.SOURCE_ROOT,
    destination_root: str = layout.PRIMARY_ROOT,
) -> DataFrame:
    """Source and destination paths ``{root}/{year}/{name}`` for every entry."""
    src = source_root.rstrip("/")
    dst = destination_root.rstrip("/")
    year = F.col("year").cast("string")
    return entries.where(F.col("name").isNotNull() & F.col("year").isNotNull()).select(
        "chunk_id", "position", "year", "name", "size",
        F.concat_ws("/", F.lit(src), year, F.col("name")).alias("src_path"),
        F.concat_ws("/", F.lit(dst), year, F.col("name")).alias("dst_path"),
    )


def manifest_coverage(listed: DataFrame, entries: DataFrame) -> DataFrame:
    """How many manifests hold each listed or manifested file.

    ``status`` is unlisted (in a manifest, not in the listing), none, once
    or multiple.
    """
    l = listed.select("year", "name").distinct().withColumn("_listed", F.lit(True))
    m = (
        entries.where(F.col("year").isNotNull() & F.col("name").isNotNull())
        .groupBy("year", "name")
        .agg(F.count_distinct("chunk_id").alias("chunks"), F.min("chunk_id").alias("first_chunk"))
    )
    both = l.join(m, ["year", "name"], "full")
    chunks = F.coalesce("chunks", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(chunks == 0, "none")
        .when(chunks == 1, "once")
        .otherwise("multiple")
    )
    return both.select("year", "name", chunks.alias("chunks"), "first_chunk", status.alias("status"))


def chunk_progress(manifests: DataFrame, entries: DataFrame, log: DataFrame) -> DataFrame:
    """Per chunk: manifest files, files copied, files still failing, runs made."""
    primary_log = log.where(~F.col("validation"))
    files = entries.select("chunk_id", "year", "name").distinct()
    outcome = primary_log.groupBy("chunk_id", "year", "name").agg(
        F.bool_or(F.col("md5sum").isNotNull()).alias("_ok")
    )
    per_file = files.join(outcome, ["chunk_id", "year", "name"], "left")
    per_chunk = per_file.groupBy("chunk_id").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("_ok")).alias("copied"),
        F.count_if(~F.col("_ok")).alias("failing"),
    )
    runs = primary_log.groupBy("chunk_id").agg(F.count_distinct("run_id").alias("runs"))
    chunks = published_chunks(manifests)
    return (
        chunks.join(per_chunk, "chunk_id", "left")
        .join(runs, "chunk_id", "left")
        .select(
            "chunk_id",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("copied", F.lit(0)).cast("bigint").alias("copied"),
            F.coalesce("failing", F.lit(0)).cast("bigint").alias("failing"),
            (F.coalesce("files", F.lit(0)) - F.coalesce("copied", F.lit(0)) - F.coalesce("failing", F.lit(0)))
            .cast("bigint").alias("untouched"),
            F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        )
    )
