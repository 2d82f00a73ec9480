"""Inventory jobs: indexes of the source server and of the stored copies.

They read the object-store listing (``object_listing``), the source
server's machine and long listings (``mlsd_lines``, ``unix_lines``) and the
index CSV files written earlier (``index_lines``), and produce the indexes
and differences that decide what to fetch, re-fetch or clean up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import layout
from stowage.operators import inventory as inv
from stowage.operators import listing_history
from stowage.session import read_table, run_dir, shared_dir
from stowage.sinks import commit_version, next_version, read_index_csv, read_manifests, write_index_csv
from stowage.sinks.files import hadoop_fs
from stowage.sources import index_csv
from stowage.sources.listing import scan_inventory as _scan_inventory
from stowage.sources.listing import year_objects
from stowage.sources.store import list_year_files


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------ object store


def scan_inventory(
    spark: SparkSession,
    tables_dir: str,
    prefixes: tuple[tuple[str, str], ...] = (
        (layout.ARCHIVE_BUCKET, layout.ARCHIVE_PREFIX),
        (layout.CRAWL_BUCKET, layout.CRAWL_PREFIX),
    ),
) -> DataFrame:
    """Every stored object under the given (bucket, prefix) pairs, once each."""
    return _scan_inventory(_t(spark, tables_dir, "object_listing"), prefixes)


def store_index_build(
    spark: SparkSession, tables_dir: str, replica: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Index a stored copy as ``key, year, bytes, path`` and write its CSV.

    The index is written once as one CSV file with the header
    ``year,bytes,path``; the returned table is read back from a Parquet
    copy written in the same pass.
    """
    out = next_version(spark, out_dir or run_dir(spark, "store_index_build"))
    index = inv.store_index(_t(spark, tables_dir, "object_listing"), replica=replica)
    index.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_index_csv(table, f"{out}/index_csv")
    commit_version(spark, out)
    return table


def preview_store_index(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the primary store index, by year, path and key."""
    index = inv.store_index(_t(spark, tables_dir, "object_listing"))
    return inv.preview(index, n, "year", "path", "key")


def year_copy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and bytes per year in each stored copy."""
    return inv.year_copy_totals(_t(spark, tables_dir, "object_listing"))


def crawl_keys_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl files and bytes per crawl, segment and file kind."""
    return inv.crawl_keys_by_segment(_t(spark, tables_dir, "object_listing"))


def crawl_path_select(spark: SparkSession, tables_dir: str, kind: str = "crawldiagnostics") -> DataFrame:
    """Full URIs of the crawl's objects of one kind."""
    return inv.crawl_path_select(_t(spark, tables_dir, "object_listing"), kind)


def last_chunk_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest published manifest number and the number the next must take."""
    return inv.last_chunk_number(_t(spark, tables_dir, "object_listing"))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile object size per primary year."""
    return inv.size_quantiles(inv.primary_objects(_t(spark, tables_dir, "object_listing")))


def listing_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose size or storage class changed while one run was listing them."""
    return listing_history.listing_churn(_t(spark, tables_dir, "listing_runs"))


def object_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every stored object, over successive listing runs."""
    return listing_history.version_history(_t(spark, tables_dir, "listing_runs"))


def inventory_refresh(
    spark: SparkSession,
    unix_lines: DataFrame,
    stored_root: str,
    out_dir: str | None = None,
    first_year: int = layout.FIRST_YEAR,
    last_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """Index the files stored under ``stored_root`` and the source, and compare.

    Both indexes are written as CSV and the comparison reads those files, so it
    says what a later reader of the indexes would find.
    """
    out = next_version(spark, out_dir or run_dir(spark, "inventory_refresh"))
    stored = list_year_files(spark, stored_root, first_year, last_year).select(
        "year", F.col("size").alias("bytes"), F.col("name").alias("path")
    )
    write_index_csv(stored, f"{out}/index_store", single_file=False)
    write_index_csv(inv.source_index(unix_lines, directories=False), f"{out}/index_source", single_file=False)
    commit_version(spark, out)
    source, store = (read_index_csv(spark, f"{out}/{name}") for name in ("index_source", "index_store"))
    return inv.compare_indexes(source, store)


# ------------------------------------------------------- source listings


def parse_mlsd_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MLSD lines as typed entries with a map of all facts."""
    return inv.parse_mlsd_listing(_t(spark, tables_dir, "mlsd_lines"))


def parse_unix_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-format listing lines as entries with size, name and directory flag."""
    return inv.parse_unix_listing(_t(spark, tables_dir, "unix_lines"))


def source_index_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index the source server from its long listings and write the index CSV."""
    out = next_version(spark, out_dir or run_dir(spark, "source_index_build"))
    index = inv.source_index(_t(spark, tables_dir, "unix_lines"))
    index.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table").select("year", "path", "bytes")
    write_index_csv(table, f"{out}/index_csv")
    commit_version(spark, out)
    return table


def listing_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that the machine and long listings disagree on."""
    return inv.listing_disagreements(_t(spark, tables_dir, "mlsd_lines"), _t(spark, tables_dir, "unix_lines"))


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored primary files that the source's machine listing does not name."""
    store = inv.store_index(_t(spark, tables_dir, "object_listing"))
    return inv.orphan_files(store, _t(spark, tables_dir, "mlsd_lines"))


def size_changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose source size differs from the stored primary copy."""
    return inv.size_changed_files(_t(spark, tables_dir, "mlsd_lines"), _t(spark, tables_dir, "object_listing"))


def transfer_coverage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: source files, stored files, files to fetch and extra files."""
    return inv.transfer_coverage_by_year(
        _t(spark, tables_dir, "mlsd_lines"), _t(spark, tables_dir, "object_listing")
    )


# ------------------------------------------------------------ index files


def scan_index_csv(spark: SparkSession, tables_dir: str, header: bool = True) -> DataFrame:
    """Index CSV files as typed ``year, bytes, path`` rows."""
    return index_csv.scan_index_csv(_t(spark, tables_dir, "index_lines"), header)


def index_line_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine index lines that are not well-formed ``year,bytes,path`` rows.

    Flagged lines are written with ``file_key`` and ``line_no`` to a
    quarantine table; the clean rows go to a table of their own.
    """
    out = next_version(spark, out_dir or run_dir(spark, "index_line_check"))
    lines = index_csv.index_fields(_t(spark, tables_dir, "index_lines")).withColumn(
        "problem", index_csv.line_problem()
    )
    lines.write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    flagged = checked.where(F.col("problem").isNotNull()).select("file_key", "line_no", "line", "problem")
    flagged.write.parquet(f"{out}/quarantine")
    clean = checked.where(F.col("problem").isNull() & (F.col("text") != layout.INDEX_HEADER)).select(
        "file_key", "line_no",
        F.get("fields", 0).cast("int").alias("year"),
        F.get("fields", 1).cast("bigint").alias("bytes"),
        F.get("fields", 2).alias("path"),
    )
    clean.write.parquet(f"{out}/clean")
    commit_version(spark, out)
    return spark.read.parquet(f"{out}/quarantine")


def missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the source index lists that the stored copy's index lacks."""
    lines = _t(spark, tables_dir, "index_lines")
    source = index_csv.index_entries(lines, layout.SOURCE_INDEX_PREFIX)
    store = index_csv.index_rows(lines, layout.STORE_INDEX_PREFIX)
    return inv.missing_files(source, store).select("year", "path", "bytes")


def store_index_upsert(spark: SparkSession, tables_dir: str, index_root: str | None = None) -> DataFrame:
    """Merge the fresh listing into the primary index and rewrite the index.

    Each entry is classified inserted, updated, unchanged or deleted. The
    new index (all but deleted entries) is written with the changes as a
    new version ``v=N`` under ``index_root``; readers keep the previous
    version until the new one commits.
    """
    root = next_version(spark, index_root or run_dir(spark, "store_index_upsert"))
    old = index_csv.index_entries(_t(spark, tables_dir, "index_lines"), layout.STORE_INDEX_PREFIX)
    new = year_objects(
        _t(spark, tables_dir, "object_listing"), layout.PRIMARY_PREFIX,
        first_year=layout.FIRST_YEAR, last_year=layout.LAST_YEAR,
    ).select("year", F.col("name").alias("path"), F.col("size").alias("bytes"))
    merged = inv.upsert_index(old, new)
    merged.write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    write_index_csv(changes.where(F.col("change") != "deleted"), f"{root}/index", single_file=False)
    commit_version(spark, root)
    return changes


def retry_missing_files(spark: SparkSession, tables_dir: str, manifest_root: str | None = None) -> DataFrame:
    """Publish the files missing from the store as one new retry chunk.

    The chunk number follows the highest manifest in the listing and under
    ``manifest_root``; the new manifest is written as JSON with real sizes and integer
    years under ``manifests/chunk_id={n}`` there. If the last retry chunk lists the very
    files that are missing now, it stands and no other is published, so running the job
    again is safe. All runs of an application share the default folder of their tables.
    """
    root = manifest_root or f"{shared_dir(spark)}/retry_missing_files/{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir).hex}"
    lines = _t(spark, tables_dir, "index_lines")
    source = index_csv.index_entries(lines, layout.SOURCE_INDEX_PREFIX)
    store = index_csv.index_rows(lines, layout.STORE_INDEX_PREFIX)
    missing = inv.missing_files(source, store)
    plan_dir = next_version(spark, f"{root}/plans")
    missing.select("year", F.col("path").alias("name"), F.col("bytes").alias("size")).write.parquet(plan_dir)
    planned = spark.read.parquet(plan_dir)
    number = inv.last_chunk_number(_t(spark, tables_dir, "object_listing")).first().next_chunk
    manifests = f"{root}/manifests"
    fs, folder = hadoop_fs(spark, manifests)
    if fs.exists(folder):
        published = read_manifests(spark, manifests)
        last = published.agg(F.max("chunk_id")).first()[0]
        if last is not None:
            chunk = published.where(F.col("chunk_id") == last).select("year", "name", "size")
            if chunk.exceptAll(planned).isEmpty() and planned.exceptAll(chunk).isEmpty():
                return planned.select(F.lit(last).cast("bigint").alias("chunk_id"), "year", "name", "size")
            number = max(number, last + 1)
    retry = planned.select(F.lit(number).cast("bigint").alias("chunk_id"), "year", "name", "size")
    retry.write.mode("append").partitionBy("chunk_id").json(manifests)
    return retry


# Oracle SQL (DuckDB) stating what the jobs above return, used as tests.

_LATEST_OBJECTS = """
objects AS (
  SELECT bucket, key, max(struct_pack(t := listed_at, s := size)).s AS size
  FROM object_listing GROUP BY bucket, key
)"""

# Objects under the archive and crawl prefixes, once each.
INVENTORY_SQL = f"""
WITH {_LATEST_OBJECTS.strip()}
SELECT bucket, key, size FROM objects
WHERE (bucket = 'wx-archive' AND starts_with(key, 'archive/'))
   OR (bucket = 'open-crawl' AND starts_with(key, 'crawl-data/'))
"""

# Primary store index from the listing.
PRIMARY_STORE_INDEX_SQL = f"""
WITH {_LATEST_OBJECTS.strip()},
parts AS (
  SELECT key, size, string_split(key, '/') AS p FROM objects
  WHERE bucket = 'wx-archive' AND starts_with(key, 'archive/') AND NOT ends_with(key, '/')
    AND NOT list_contains(string_split(key, '/'), 'tmp')
)
SELECT key, CAST(p[len(p) - 1] AS INTEGER) AS year, size AS bytes, p[len(p)] AS path
FROM parts
WHERE regexp_full_match(p[len(p) - 1], '[0-9]{{4}}') AND CAST(p[len(p) - 1] AS INTEGER) BETWEEN 1901 AND 2017
"""

# First ten rows of the primary store index.
STORE_INDEX_PREVIEW_SQL = f"SELECT * FROM ({PRIMARY_STORE_INDEX_SQL}) ORDER BY year, path, key LIMIT 10"

_COPY_OBJECTS = f"""
WITH {_LATEST_OBJECTS.strip()},
copies AS (
  SELECT key, size,
         CASE WHEN regexp_full_match(key, 'archive/data/[0-9]{{4}}/[^/]+') THEN 'primary'
              WHEN regexp_full_match(key, 'archive/tmp/data_validation/[0-9]{{4}}/[^/]+') THEN 'replica' END AS copy,
         CAST(regexp_extract(key, '/([0-9]{{4}})/[^/]+$', 1) AS INTEGER) AS year,
         regexp_extract(key, '[^/]+$') AS name
  FROM objects WHERE bucket = 'wx-archive'
)"""

# Objects and bytes per stored copy and year.
COPY_YEAR_TOTALS_SQL = f"""
{_COPY_OBJECTS.strip()}
SELECT copy, year, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes
FROM copies WHERE copy IS NOT NULL GROUP BY ALL
"""

# Crawl files and bytes per crawl, segment and kind.
CRAWL_SEGMENT_TOTALS_SQL = f"""
WITH {_LATEST_OBJECTS.strip()}
SELECT regexp_extract(key, '^crawl-data/([^/]+)/', 1) AS crawl,
       regexp_extract(key, '/segments/([^/]+)/', 1) AS segment,
       regexp_extract(key, '/segments/[^/]+/([^/]+)/', 1) AS kind,
       count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes
FROM objects
WHERE bucket = 'open-crawl' AND regexp_full_match(key, 'crawl-data/[^/]+/segments/[^/]+/[^/]+/[^/]+')
GROUP BY ALL
"""

# Crawl-diagnostics objects as full URIs.
CRAWL_DIAGNOSTICS_URIS_SQL = f"""
WITH {_LATEST_OBJECTS.strip()}
SELECT 's3://open-crawl/' || key AS uri, size FROM objects
WHERE bucket = 'open-crawl' AND NOT ends_with(key, '/')
  AND string_split(key, '/')[-2] = 'crawldiagnostics' AND len(string_split(key, '/')) >= 2
"""

# Highest manifest number in the listing and the next one.
LAST_CHUNK_SQL = """
SELECT max(TRY_CAST(regexp_extract(key, '^archive/tmp/chunks/chunks_([0-9]+)\\.json$', 1) AS BIGINT)) AS last_chunk,
       coalesce(last_chunk + 1, 0) AS next_chunk
FROM object_listing
WHERE bucket = 'wx-archive' AND regexp_full_match(key, 'archive/tmp/chunks/chunks_[0-9]+\\.json')
"""

# Object count per primary year (the quantiles are checked by rank).
PRIMARY_YEAR_COUNTS_SQL = f"""
{_COPY_OBJECTS.strip()}
SELECT year, count(*) AS files FROM copies WHERE copy = 'primary' GROUP BY year
"""

_LS_FIELDS = "regexp_extract_all(line, '\\S+')"

# Nine-field long-listing lines as entries.
UNIX_ENTRIES_SQL = f"""
SELECT year, TRY_CAST(f[5] AS BIGINT) AS bytes, f[9] AS name, starts_with(f[1], 'd') AS is_dir
FROM (SELECT year, {_LS_FIELDS} AS f FROM unix_lines) WHERE len(f) = 9
"""

# Source index from the long listings.
SOURCE_INDEX_SQL = f"""
SELECT year, name AS path, max(bytes) AS bytes FROM ({UNIX_ENTRIES_SQL})
WHERE bytes IS NOT NULL GROUP BY ALL
"""

_MLSD_FILES = """
mlsd AS (
  SELECT year, substr(line, instr(line, '; ') + 2) AS name,
         list_filter(string_split(substr(line, 1, instr(line, '; ') - 1), ';'), lambda x: x <> '') AS items
  FROM mlsd_lines WHERE instr(line, '; ') > 0
),
mlsd_kv AS (
  SELECT year, name,
         list_transform(items, lambda x: struct_pack(k := lower(split_part(x, '=', 1)),
                                               v := CASE WHEN instr(x, '=') > 0 THEN substr(x, instr(x, '=') + 1) ELSE '' END)) AS kv
  FROM mlsd
),
mlsd_typed AS (
  SELECT year, name,
         lower(list_filter(kv, lambda e: e.k = 'type')[-1].v) AS type,
         TRY_CAST(list_filter(kv, lambda e: e.k = 'size')[-1].v AS BIGINT) AS size
  FROM mlsd_kv WHERE name NOT IN ('.', '..')
),
mlsd_files AS (
  SELECT year, name, max(size) AS size FROM mlsd_typed WHERE type = 'file' GROUP BY ALL
)"""

_UNIX_FILES = f"""
unix_files AS (
  SELECT year, f[9] AS name, max(TRY_CAST(f[5] AS BIGINT)) AS size
  FROM (SELECT year, {_LS_FIELDS} AS f FROM unix_lines)
  WHERE len(f) = 9 AND starts_with(f[1], '-') GROUP BY ALL
)"""

# Files the two source listings disagree on.
LISTING_DIFFERENCES_SQL = f"""
WITH {_MLSD_FILES.strip()}, {_UNIX_FILES.strip()}
SELECT coalesce(m.year, u.year) AS year, coalesce(m.name, u.name) AS name,
       m.size AS mlsd_size, u.size AS unix_size,
       CASE WHEN u.name IS NULL THEN 'mlsd_only' WHEN m.name IS NULL THEN 'unix_only'
            ELSE 'size_differs' END AS status
FROM mlsd_files m FULL JOIN unix_files u ON m.year = u.year AND m.name = u.name
WHERE m.name IS NULL OR u.name IS NULL OR m.size IS NULL OR u.size IS NULL OR m.size <> u.size
"""

# Stored primary files the machine listing does not name.
ORPHANS_SQL = f"""
WITH {_MLSD_FILES.strip()}
SELECT s.key, s.year, s.path, s.bytes FROM ({PRIMARY_STORE_INDEX_SQL}) s
WHERE starts_with(s.key, 'archive/data/')
  AND NOT EXISTS (SELECT 1 FROM mlsd_files m WHERE m.year = s.year AND m.name = s.path)
"""

# Files whose source size differs from the stored size.
CHANGED_SIZES_SQL = f"""
{_COPY_OBJECTS.strip()}, {_MLSD_FILES.strip()}
SELECT m.year, m.name, m.size AS source_size, c.size AS store_size
FROM mlsd_files m JOIN copies c ON c.copy = 'primary' AND c.year = m.year AND c.name = m.name
WHERE m.size IS NOT NULL AND m.size <> c.size
"""

# Per-year coverage of the source listing by the primary copy.
YEAR_COVERAGE_SQL = f"""
{_COPY_OBJECTS.strip()}, {_MLSD_FILES.strip()},
stored AS (SELECT DISTINCT year, name FROM copies WHERE copy = 'primary'),
joined AS (
  SELECT coalesce(m.year, s.year) AS year, m.name IS NOT NULL AS src, s.name IS NOT NULL AS dst
  FROM mlsd_files m FULL JOIN stored s ON m.year = s.year AND m.name = s.name
)
SELECT year, count(*) FILTER (WHERE src) AS source_files, count(*) FILTER (WHERE dst) AS stored_files,
       count(*) FILTER (WHERE src AND NOT dst) AS to_fetch, count(*) FILTER (WHERE dst AND NOT src) AS extra
FROM joined GROUP BY year
"""

# MLSD lines as typed entries with their fact maps ('.' and '..' dropped).
MLSD_ENTRIES_SQL = """
WITH split_lines AS (
  SELECT year,
         CASE WHEN instr(line, '; ') > 0 THEN substr(line, instr(line, '; ') + 2) END AS name,
         CASE WHEN instr(line, '; ') > 0
              THEN list_filter(string_split(substr(line, 1, instr(line, '; ') - 1), ';'), lambda x: x <> '')
              ELSE [] END AS items
  FROM mlsd_lines
),
kv AS (
  SELECT year, name,
         list_transform(items, lambda x: struct_pack(k := lower(split_part(x, '=', 1)),
                        v := CASE WHEN instr(x, '=') > 0 THEN substr(x, instr(x, '=') + 1) ELSE '' END)) AS kv
  FROM split_lines
),
last_kv AS (
  SELECT year, name,
         list_filter(kv, lambda e, i: NOT list_contains(list_transform(kv[i + 1:], lambda o: o.k), e.k)) AS kv
  FROM kv
)
SELECT year, name,
       lower(list_filter(kv, lambda e: e.k = 'type')[1].v) AS type,
       CASE WHEN regexp_full_match(list_filter(kv, lambda e: e.k = 'size')[1].v, '[+-]?[0-9]+')
            THEN TRY_CAST(list_filter(kv, lambda e: e.k = 'size')[1].v AS BIGINT) END AS size,
       list_filter(kv, lambda e: e.k = 'modify')[1].v AS modify,
       map_from_entries(list_transform(kv, lambda e: struct_pack(k := e.k, v := e.v))) AS facts
FROM last_kv WHERE name IS NULL OR name NOT IN ('.', '..')
"""

# Keys that one listing run shows with several sizes or storage classes.
LISTING_CHURN_SQL = """
SELECT run_id, bucket, key, list_sort(list(DISTINCT size)) AS sizes,
       coalesce(list_sort(list(DISTINCT storage_class) FILTER (storage_class IS NOT NULL)), []) AS storage_classes,
       min(listed_at) AS first_listed, max(listed_at) AS last_listed
FROM listing_runs GROUP BY run_id, bucket, key
HAVING count(DISTINCT size) > 1 OR count(DISTINCT storage_class) > 1
"""

# Object versions; a gap of a whole run or a new etag starts one.
OBJECT_VERSIONS_SQL = """
WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY min(listed_at), run_id) AS run FROM listing_runs GROUP BY run_id
),
seen AS (
  SELECT DISTINCT bucket, key, run, listed_at, etag, size FROM listing_runs JOIN runs USING (run_id)
),
marked AS (
  SELECT *, coalesce(etag <> lag(etag) OVER w OR run - lag(run) OVER w > 1, true) AS starts
  FROM seen WINDOW w AS (PARTITION BY bucket, key ORDER BY run, listed_at, etag, size)
),
numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY bucket, key ORDER BY run, listed_at, etag, size) AS BIGINT)
              AS version
  FROM marked
),
versions AS (
  SELECT bucket, key, version, arg_min(etag, (run, listed_at, etag, size)) AS etag,
         arg_min(size, (run, listed_at, etag, size)) AS size, min(run) AS first_run, max(run) AS last_run,
         arg_min(listed_at, (run, listed_at)) AS first_seen, arg_max(listed_at, (run, listed_at)) AS last_seen
  FROM numbered GROUP BY ALL
)
SELECT bucket, key, version, etag, size, first_seen, last_seen,
       CASE WHEN lead(first_run) OVER (PARTITION BY bucket, key ORDER BY version) - last_run <= 1 THEN 'replaced'
            WHEN last_run = (SELECT max(run) FROM runs) THEN 'current' ELSE 'deleted' END AS ended
FROM versions
"""
