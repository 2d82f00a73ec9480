"""Archive integrity jobs over the whole-file table ``archive_files``.

The archive is kept in a primary and a replica copy of year directories.
These jobs hash the files, compare the copies, and write the match and
mismatch reports an operator uses to repair a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import layout
from stowage.operators import bundles, integrity, observations
from stowage.operators.copy_differences import copy_differences
from stowage.operators.hash_tree import compare_trees, tree_nodes
from stowage.session import read_table, run_dir
from stowage.sinks import commit_version, next_version, write_report_csv
from stowage.sources.archive import copy_files
from stowage.sources.archive import scan_year_range as _scan_year_range
from stowage.sources.store import gzip_states, list_year_files


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_files")


def checksum_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file MD5 of the inflated text: the reconciliation's checksum list."""
    return integrity.checksum_text(_files(spark, tables_dir))


def checksum_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file MD5 of the stored bytes, the digest transfer ledgers record."""
    return integrity.checksum_binary(_files(spark, tables_dir))


def archive_reconcile(
    spark: SparkSession,
    tables_dir: str,
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Classify every file name of the two copies and write both reports.

    The classification is written once as a table, which cuts the lineage
    back to the file scan; the mismatch report (``key,path_1,md5sum_1,
    path_2,md5sum_2``) and the match report (``year,key,path,md5sum``) are
    header-less CSV read from it. Each run writes a new version folder
    ``v=N`` under ``out_dir`` and marks it committed when all three are
    complete, so a rerun replaces the reports without deleting the old ones.
    """
    out = next_version(spark, out_dir or run_dir(spark, "archive_reconcile"))
    table = write_reconciliation(integrity.reconcile_copies(_files(spark, tables_dir), start_year, end_year), out)
    commit_version(spark, out)
    return table


def write_reconciliation(reconciled: DataFrame, out: str) -> DataFrame:
    """Write ``reconciled`` keys as a table under ``out``, and both reports from it."""
    spark = reconciled.sparkSession
    reconciled.write.parquet(f"{out}/reconciled")
    table = spark.read.parquet(f"{out}/reconciled")
    write_report_csv(
        integrity.checksum_mismatches(table), f"{out}/mismatch_report",
        integrity.MISMATCH_REPORT_COLUMNS,
    )
    write_report_csv(
        integrity.checksum_matches(table), f"{out}/match_report",
        integrity.MATCH_REPORT_COLUMNS,
    )
    return table


def archive_reconcile_binary(
    spark: SparkSession,
    tables_dir: str,
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """Reconcile the copies by the MD5 of their stored bytes."""
    return integrity.reconcile_copies(
        _files(spark, tables_dir), start_year, end_year, binary=True
    )


def match_report(
    spark: SparkSession,
    tables_dir: str,
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """Files whose two copies hold identical text, with year and primary path."""
    reconciled = integrity.reconcile_copies(_files(spark, tables_dir), start_year, end_year)
    return integrity.checksum_matches(reconciled)


def mismatch_report(
    spark: SparkSession,
    tables_dir: str,
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """Every key that does not match, with both copies side by side."""
    reconciled = integrity.reconcile_copies(_files(spark, tables_dir), start_year, end_year)
    return integrity.checksum_mismatches(reconciled)


def checksum_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and replica files sharing a base name whose text digests differ."""
    files = _files(spark, tables_dir)
    copies = (integrity.copy_checksums(files, root) for root in (layout.PRIMARY_ROOT, layout.REPLICA_ROOT))
    return integrity.checksum_diff(*copies)


def reconcile_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation outcomes counted per archive year."""
    return integrity.reconcile_by_year(integrity.reconcile_copies(_files(spark, tables_dir)))


def misfiled_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names stored under more than one year directory of one copy."""
    return integrity.misfiled_duplicates(_files(spark, tables_dir))


def zero_byte_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty files per copy, so they are neither lost nor taken for missing."""
    return integrity.zero_byte_files(_files(spark, tables_dir))


def count_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, empty files and bytes of each archive copy."""
    return integrity.count_archive_files(_files(spark, tables_dir))


def scan_year_range(
    spark: SparkSession,
    tables_dir: str,
    root: str = layout.PRIMARY_ROOT,
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """Whole files of one copy for an inclusive range of year directories."""
    return _scan_year_range(_files(spark, tables_dir), root, start_year, end_year)


# Oracle SQL (DuckDB) stating what the jobs above return, used as tests.

def observation_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the primary copy's weather files into typed observations.

    Lines are parsed and written once, as a table split by ``damaged``: one part
    holds the observations, the other the quarantined lines as they are.
    """
    out = next_version(spark, out_dir or run_dir(spark, "observation_extract"))
    lines = observations.decode_lines(observations.file_lines(_scan_year_range(
        _files(spark, tables_dir), start_year=0, end_year=9999
    )))
    table = lines.withColumn("line", F.when(F.col("damaged"), F.col("line"))).select(
        *observations.OBSERVATION_COLUMNS, "line", "damaged"
    )
    table.write.partitionBy("damaged").parquet(f"{out}/lines")
    commit_version(spark, out)
    stored = spark.read.schema(table.schema).parquet(f"{out}/lines")
    return stored.where(~F.col("damaged")).select(*observations.OBSERVATION_COLUMNS)


def station_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weather station's year in figures, from the primary copy."""
    files = _scan_year_range(_files(spark, tables_dir), start_year=0, end_year=9999)
    return observations.station_years(observations.file_lines(files))


def archive_bundle(
    spark: SparkSession, tables_dir: str, bundle_bytes: int = 20_000, out_dir: str | None = None
) -> DataFrame:
    """Pack the primary copy's files into bundles by year, and check every file as read back.

    Bundles go to ``bundles`` in a new version under ``out_dir``, beside the ``index`` by which
    each file is found. For a real archive choose some hundred million ``bundle_bytes``.
    """
    out = next_version(spark, out_dir or run_dir(spark, "archive_bundle"))
    files = copy_files(_files(spark, tables_dir), layout.PRIMARY_ROOT).select("year", F.col("key").alias("name"), "raw")
    sizes = files.select("year", "name", F.length("raw").cast("bigint").alias("bytes"))
    bundles.plan_bundles(sizes, bundle_bytes).write.parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    bundles.write_bundles(files, plan, f"{out}/bundles").write.parquet(f"{out}/written")
    bundles.read_back(plan, f"{out}/bundles").write.parquet(f"{out}/index")
    index = spark.read.parquet(f"{out}/index")
    packed = files.select("year", "name", F.md5("raw").alias("packed"))
    if not index.join(packed, ["year", "name"]).where("md5sum != packed").isEmpty():
        raise OSError(f"some files do not read back from {out}/bundles as they were packed")
    commit_version(spark, out)
    return index


def climate_anomalies(
    spark: SparkSession, tables_dir: str, first_year: int = layout.FIRST_YEAR, last_year: int = layout.LAST_YEAR
) -> DataFrame:
    """Unusually warm and cold months: each station's monthly means against their normals."""
    files = _scan_year_range(_files(spark, tables_dir), start_year=0, end_year=9999)
    return observations.climate_anomalies(observations.file_lines(files), first_year, last_year)


def archive_hash_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find where the two copies differ by comparing trees of digests from the top.

    Each copy's tree is written as a table beside the visited nodes. Nodes of level 3
    with unequal digests are the files that differ or are missing.
    """
    out = next_version(spark, out_dir or run_dir(spark, "archive_hash_tree"))
    for name, root in (("primary", layout.PRIMARY_ROOT), ("replica", layout.REPLICA_ROOT)):
        files = copy_files(_files(spark, tables_dir), root)
        year = F.lpad(F.col("year").cast("string"), 4, "0").alias("year")
        digests = files.select(year, F.col("key").alias("name"), F.md5("raw").alias("md5sum"))
        # Hashed once: every level of the tree is made from these.
        digests.write.parquet(f"{out}/digests/{name}")
        tree_nodes(spark.read.parquet(f"{out}/digests/{name}")).write.partitionBy("level").parquet(f"{out}/tree/{name}")
    visited = compare_trees(f"{out}/tree/primary", f"{out}/tree/replica", f"{out}/visited", spark)
    commit_version(spark, out)
    return visited


def copy_difference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the copies of each mismatched file differ: where they part and what they share."""
    copies = (copy_files(_files(spark, tables_dir), root) for root in (layout.PRIMARY_ROOT, layout.REPLICA_ROOT))
    return copy_differences(*(files.select("year", F.col("key").alias("name"), "text") for files in copies))


def stored_gzip_check(
    spark: SparkSession,
    copies: dict[str, str],
    start_year: int = layout.FIRST_YEAR,
    end_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """Check the stored gzip files of each copy for damage.

    ``copies`` maps a copy's name to the folder that holds its ``{year}/{name}``
    files. Only the year directories in the range are read. A damaged file is
    restorable when another copy holds it intact.
    """
    states = None
    for copy, root in copies.items():
        listed = list_year_files(spark, root, start_year, end_year)
        found = gzip_states(listed, root).select(F.lit(copy).alias("copy"), "*")
        states = found if states is None else states.unionByName(found)
    return integrity.restorable_files(states)


# Archive files of the two stored copies with their side, year, key and digests.
_COPY_FILES_SQL = """
copy_files AS (
  SELECT path,
         CASE WHEN regexp_matches(path, '^s3://wx-archive/archive/data/[0-9]{4}/[^/]+$') THEN 1
              WHEN regexp_matches(path, '^s3://wx-archive/archive/tmp/data_validation/[0-9]{4}/[^/]+$') THEN 2
         END AS side,
         CAST(regexp_extract(path, '/([0-9]{4})/[^/]+$', 1) AS INTEGER) AS year,
         regexp_extract(path, '[^/]+$') AS key,
         md5(text) AS md5_text,
         md5(raw) AS md5_raw
  FROM archive_files
)"""


def _reconciled_sql(digest: str, first: int = layout.FIRST_YEAR, last: int = layout.LAST_YEAR) -> str:
    return f"""
WITH {_COPY_FILES_SQL.strip()},
sided AS (
  SELECT key, side, path, {digest} AS md5sum FROM copy_files
  WHERE side IS NOT NULL AND year BETWEEN {first} AND {last}
),
grouped AS (
  SELECT key,
         count(*) FILTER (WHERE side = 1) AS n1,
         count(*) FILTER (WHERE side = 2) AS n2,
         min(path) FILTER (WHERE side = 1) AS path_1,
         min(path) FILTER (WHERE side = 2) AS path_2
  FROM sided GROUP BY key
)
SELECT g.key,
       CASE WHEN n1 > 1 OR n2 > 1 THEN 'duplicate'
            WHEN n1 = 0 THEN 'missing_primary'
            WHEN n2 = 0 THEN 'missing_replica'
            WHEN a.md5sum = b.md5sum THEN 'match'
            ELSE 'mismatch' END AS status,
       g.path_1, a.md5sum AS md5sum_1, g.path_2, b.md5sum AS md5sum_2
FROM grouped g
LEFT JOIN sided a ON a.side = 1 AND a.path = g.path_1
LEFT JOIN sided b ON b.side = 2 AND b.path = g.path_2
"""


# Every key of the two copies classified by text digest.
RECONCILED_KEYS_SQL = _reconciled_sql("md5_text")

# Every key of the two copies classified by stored-byte digest.
RECONCILED_KEYS_BINARY_SQL = _reconciled_sql("md5_raw")

# Keys whose copies hold the same text, with the year taken from the key.
MATCHED_KEYS_SQL = f"""
SELECT TRY_CAST(regexp_extract(key, '([0-9]{{4}})\\.gz$', 1) AS INTEGER) AS year,
       key, path_1 AS path, md5sum_1 AS md5sum
FROM ({RECONCILED_KEYS_SQL}) WHERE status = 'match'
"""

# Keys that do not match, both sides shown.
MISMATCHED_KEYS_SQL = f"SELECT * FROM ({RECONCILED_KEYS_SQL}) WHERE status <> 'match'"

# Reconciliation outcomes per key year.
OUTCOMES_BY_YEAR_SQL = f"""
SELECT TRY_CAST(regexp_extract(key, '([0-9]{{4}})\\.gz$', 1) AS INTEGER) AS year,
       status, count(*) AS files
FROM ({RECONCILED_KEYS_SQL}) GROUP BY ALL
"""

# Text digest of every archive file.
TEXT_DIGESTS_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS key, md5(text) AS md5sum FROM archive_files
"""

# Stored-byte digest and size of every archive file.
BYTE_DIGESTS_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS key, CAST(octet_length(raw) AS BIGINT) AS bytes,
       md5(raw) AS md5sum
FROM archive_files
"""

# Primary/replica pairs with one base name and different text digests.
DIGEST_PAIRS_SQL = f"""
WITH {_COPY_FILES_SQL.strip()}
SELECT p.key, p.path AS path1, p.md5_text AS md5_sum1, r.path AS path2, r.md5_text AS md5_sum2
FROM copy_files p JOIN copy_files r ON p.key = r.key
WHERE p.side = 1 AND r.side = 2 AND p.md5_text <> r.md5_text
"""

# Names under two or more year folders of one copy.
MISFILED_NAMES_SQL = f"""
WITH {_COPY_FILES_SQL.strip()}
SELECT CASE side WHEN 1 THEN 'primary' ELSE 'replica' END AS copy, key AS name,
       list_sort(list_distinct(list(year))) AS years,
       count(DISTINCT md5_text) = 1 AS same_text
FROM copy_files WHERE side IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT year) >= 2
"""

_COPY_OF_PATH = """
CASE WHEN starts_with(path, 'ftp://ftp.wx-mirror.invalid/pub/data/') THEN 'source'
     WHEN starts_with(path, 's3://wx-archive/archive/tmp/data_validation/') THEN 'replica'
     WHEN starts_with(path, 's3://wx-archive/archive/data/') THEN 'primary' END"""

# Empty files with the number of non-empty namesakes in other copies.
EMPTY_FILES_SQL = f"""
WITH f AS (
  SELECT path, coalesce({_COPY_OF_PATH}, 'other') AS copy,
         regexp_extract(path, '[^/]*$') AS name, octet_length(raw) > 0 AS nonempty
  FROM archive_files
)
SELECT e.path, e.copy, e.name,
       CAST((SELECT count(*) FROM f o WHERE o.name = e.name AND o.copy <> e.copy AND o.nonempty)
            AS BIGINT) AS other_copies_nonempty
FROM f e WHERE NOT e.nonempty
"""

# Files, empty files and bytes per copy.
COPY_COUNTS_SQL = f"""
SELECT {_COPY_OF_PATH} AS copy, count(*) AS files,
       count(*) FILTER (WHERE octet_length(raw) = 0) AS empty_files,
       CAST(sum(octet_length(raw)) AS BIGINT) AS bytes
FROM archive_files WHERE {_COPY_OF_PATH} IS NOT NULL GROUP BY 1
"""

# Primary-copy files of every year directory 1901-2017.
PRIMARY_YEAR_FILES_SQL = """
SELECT path, CAST(regexp_extract(path, '/([0-9]{4})/[^/]+$', 1) AS INTEGER) AS year,
       regexp_extract(path, '[^/]+$') AS key, text AS content,
       CAST(octet_length(raw) AS BIGINT) AS bytes
FROM archive_files
WHERE regexp_matches(path, '^s3://wx-archive/archive/data/[0-9]{4}/[^/]+$')
  AND CAST(regexp_extract(path, '/([0-9]{4})/[^/]+$', 1) AS INTEGER) BETWEEN 1901 AND 2017
"""

# The fields of the primary copy's weather lines; observed_at is null for a damaged line.
_OBSERVATIONS = """
pieces AS (
  SELECT path, unnest(string_split(regexp_replace(text, '\\n$', ''), chr(10))) AS line,
         generate_subscripts(string_split(regexp_replace(text, '\\n$', ''), chr(10)), 1) AS line_no
  FROM archive_files
  WHERE regexp_matches(path, '^s3://wx-archive/archive/data/[0-9]{4}/[^/]+$') AND text <> ''
),
observations AS (
  SELECT path, line_no, line, substr(line, 1, 6) AS station, substr(line, 7, 5) AS wban,
         try_strptime(substr(line, 12, 12), '%Y%m%d%H%M') AS observed_at,
         try_cast(substr(line, 24, 6) AS INT) / 1000 AS latitude, try_cast(substr(line, 30, 7) AS INT) / 1000 AS longitude,
         try_cast(substr(line, 37, 5) AS INT) AS elevation, try_cast(substr(line, 43, 5) AS INT) / 10 AS temperature,
         try_cast(substr(line, 49, 5) AS INT) / 10 AS dew_point, try_cast(substr(line, 55, 5) AS INT) / 10 AS pressure,
         try_cast(substr(line, 61, 3) AS INT) AS wind_direction, try_cast(substr(line, 64, 4) AS INT) / 10 AS wind_speed,
         try_cast(substr(line, 69, 6) AS INT) AS visibility
  FROM pieces
  WHERE regexp_full_match(line, '[0-9]{23}[+-][0-9]{5}[+-][0-9]{6}[+-][0-9]{4}T[+-][0-9]{4}D[+-][0-9]{4}'
                                'P[0-9]{5}W[0-9]{7}V[0-9]{6}Q[0-9]')
    AND try_strptime(substr(line, 12, 12), '%Y%m%d%H%M') IS NOT NULL
)
"""

# Typed observations of the primary copy.
OBSERVATIONS_SQL = f"WITH {_OBSERVATIONS.strip()} SELECT * EXCLUDE (line) FROM observations"

# Each station's year; a line stored twice counts once.
STATION_YEARS_SQL = f"""
WITH {_OBSERVATIONS.strip()},
once AS (SELECT DISTINCT * EXCLUDE (path, line_no) FROM observations)
SELECT station, wban, CAST(year(observed_at) AS INT) AS year, count(*) AS observations,
       count(DISTINCT CAST(observed_at AS DATE)) AS days, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, round(avg(temperature), 6) AS mean_temperature,
       round(avg(pressure), 6) AS mean_pressure, max(wind_speed) AS max_wind_speed
FROM once GROUP BY ALL
"""

# Nodes of both digest trees that a comparison from the top visits.
VISITED_NODES_SQL = f"""
WITH {_COPY_FILES_SQL.strip()},
files AS (
  SELECT side, lpad(year::VARCHAR, 4, '0') || '/' || substr(md5(key), 1, 2) || '/' || key AS node, md5_raw AS digest
  FROM copy_files WHERE side IS NOT NULL
),
buckets AS (SELECT side, substr(node, 1, 7) AS node, md5(string_agg(node || ':' || digest || chr(10), '' ORDER BY node)) AS digest
  FROM files GROUP BY ALL),
years AS (SELECT side, substr(node, 1, 4) AS node, md5(string_agg(node || ':' || digest || chr(10), '' ORDER BY node)) AS digest
  FROM buckets GROUP BY ALL),
tops AS (SELECT side, '' AS node, md5(string_agg(node || ':' || digest || chr(10), '' ORDER BY node)) AS digest FROM years GROUP BY ALL),
nodes AS (
  SELECT 0 AS level, NULL AS parent, * FROM tops UNION ALL SELECT 1, '', * FROM years
  UNION ALL SELECT 2, substr(node, 1, 4), * FROM buckets UNION ALL SELECT 3, substr(node, 1, 7), * FROM files
),
both_sides AS (
  SELECT level, parent, node, min(digest) FILTER (side = 1) AS primary_md5, min(digest) FILTER (side = 2) AS replica_md5
  FROM nodes GROUP BY ALL
),
differing AS (SELECT node FROM both_sides WHERE primary_md5 IS DISTINCT FROM replica_md5)
SELECT node, level, primary_md5, replica_md5 FROM both_sides WHERE level = 0 OR parent IN (SELECT node FROM differing)
"""

# Monthly mean temperatures against the station's normal for that calendar month.
MONTH_ANOMALIES_SQL = f"""
WITH {_OBSERVATIONS.strip()},
once AS (SELECT DISTINCT line, station, wban, observed_at, temperature FROM observations),
months AS (
  SELECT station, wban, CAST(year(observed_at) AS INT) AS year, CAST(month(observed_at) AS INT) AS month,
         count(*) AS observations, avg(temperature) AS mean
  FROM once GROUP BY ALL
),
normals AS (SELECT station, wban, month, avg(mean) AS normal, count(*) AS years FROM months
            WHERE year BETWEEN 1901 AND 2017 GROUP BY ALL)
SELECT station, wban, year, month, observations, round(mean, 6) AS mean_temperature, round(normal, 6) AS normal,
       coalesce(years, 0) AS normal_years, round(mean - normal, 6) AS anomaly
FROM months LEFT JOIN normals USING (station, wban, month)
"""
