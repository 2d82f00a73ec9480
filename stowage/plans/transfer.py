"""Transfer jobs: plan chunks, publish manifests, copy, and track ledgers.

A transfer moves the source server's files into the object store chunk by
chunk. The planning jobs cut the source listing into chunks and publish one
manifest per chunk; the copy job copies one chunk (or all) and appends to
the checksum and error ledgers; the ledger jobs merge and summarize what
the runs logged (``transfer_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage import layout
from stowage.operators import chunking, manifests, transfer
from stowage.operators.inventory import mlsd_files
from stowage.plans.inventory import _MLSD_FILES
from stowage.session import read_table, run_dir
from stowage.sinks import commit_version, latest_version, next_version, read_manifests, write_manifests, write_version
from stowage.sources.manifest import manifest_entries, unreadable_manifests
from stowage.sources.manifest import scan_manifest as _scan_manifest


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _entries(spark: SparkSession, tables_dir: str, chunk: int | None = None) -> DataFrame:
    return manifest_entries(_t(spark, tables_dir, "manifest_files"), chunk)


# ---------------------------------------------------------------- planning


def listing_chunk_plan(
    spark: SparkSession,
    tables_dir: str,
    chunk_bytes: int = layout.CHUNK_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Cut the MLSD file list into chunks (prefix mode) and publish manifests.

    Every file lands in exactly one chunk; one JSON manifest per chunk keeps
    the entry's name, integer year, size and listing facts.
    """
    out = next_version(spark, out_dir or run_dir(spark, "listing_chunk_plan"))
    entries = mlsd_files(_t(spark, tables_dir, "mlsd_lines"), with_facts=True)
    chunked = chunking.assign_chunks_prefix(entries, chunk_bytes)
    chunked.select("year", "name", "size", "chunk_id", "modify", "facts").write.parquet(
        f"{out}/plan"
    )
    plan = spark.read.parquet(f"{out}/plan")
    write_manifests(plan.select("chunk_id", "name", "year", "size", "facts"), f"{out}/manifests")
    commit_version(spark, out)
    return plan.select("year", "name", "size", "chunk_id")


def assign_chunks_greedy(
    spark: SparkSession, tables_dir: str, chunk_bytes: int = layout.CHUNK_BYTES
) -> DataFrame:
    """Cut each year's file list into chunks that never exceed the byte cap."""
    entries = mlsd_files(_t(spark, tables_dir, "mlsd_lines"))
    return chunking.assign_chunks_greedy(entries, chunk_bytes).select("year", "name", "size", "chunk_id")


def chunk_balance_report(
    spark: SparkSession, tables_dir: str, targets: tuple[int, ...] = (layout.CHUNK_BYTES, 20_000)
) -> DataFrame:
    """Compare both ways of cutting chunks: how full each chunk is, and the spread.

    The file list is written once, since every target and mode reads it.
    """
    path = f"{run_dir(spark, 'chunk_balance_report')}/files"
    mlsd_files(_t(spark, tables_dir, "mlsd_lines")).write.parquet(path)
    return chunking.chunk_balance(spark.read.parquet(path), targets)


def trial_sample(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Pick ``n`` listed files for a trial run, taking years in turn.

    Within a year the order is that of a hash of the path, so the choice is fair and
    does not depend on how the listing is read, and a smaller sample is part of a larger
    one. Only a year's first ``n`` files take part in the last sort.
    """
    files = mlsd_files(_t(spark, tables_dir, "mlsd_lines")).select("year", "name", "size")
    path = F.md5(F.concat_ws("/", F.col("year").cast("string"), "name").cast("binary"))
    turn = F.row_number().over(Window.partitionBy("year").orderBy("hash", "name"))
    placed = files.withColumn("hash", path).withColumn("turn", turn).where(F.col("turn") <= n)
    return placed.orderBy("turn", "hash", "year", "name").limit(n).select("year", "name", "size", F.col("turn").cast("bigint"))


# --------------------------------------------------------------- manifests


def scan_manifest(spark: SparkSession, tables_dir: str, chunk: int | None = None) -> DataFrame:
    """Published manifests as one typed row per entry."""
    return _scan_manifest(_t(spark, tables_dir, "manifest_files"), chunk)


def manifest_entry_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine manifest entries with a missing or string year, missing
    size or name, or a repeat within their chunk.

    Flagged entries go to ``quarantine`` and clean ones to ``clean``. Manifests
    that are no whole JSON array have no entries; ``unreadable`` lists them.
    """
    out = next_version(spark, out_dir or run_dir(spark, "manifest_entry_check"))
    unreadable_manifests(_t(spark, tables_dir, "manifest_files")).write.parquet(f"{out}/unreadable")
    checked = manifests.entry_problems(_entries(spark, tables_dir))
    checked.write.parquet(f"{out}/checked")
    table = spark.read.parquet(f"{out}/checked")
    flagged = table.where(F.size("problems") > 0).select("chunk_id", "position", "name", "problems")
    flagged.write.parquet(f"{out}/quarantine")
    table.where(F.size("problems") == 0).select(
        "chunk_id", "position", "name", "year", "size", "modify", "type"
    ).write.parquet(f"{out}/clean")
    commit_version(spark, out)
    return spark.read.parquet(f"{out}/quarantine")


def chunk_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years covered by each published manifest, with its entry count."""
    return manifests.chunk_year_coverage(_t(spark, tables_dir, "manifest_files"), _entries(spark, tables_dir))


def chunk_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, files, bytes and year span of each manifest."""
    return manifests.chunk_stats(_t(spark, tables_dir, "manifest_files"), _entries(spark, tables_dir))


def copy_plan(
    spark: SparkSession,
    tables_dir: str,
    chunk: int | None = None,
    source_root: str = layout.SOURCE_ROOT,
    destination_root: str = layout.PRIMARY_ROOT,
) -> DataFrame:
    """Dry run of a transfer: every entry with source and destination paths."""
    return manifests.copy_plan(_entries(spark, tables_dir, chunk), source_root, destination_root)


def manifest_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every listed file sits in exactly one manifest."""
    listed = mlsd_files(_t(spark, tables_dir, "mlsd_lines"))
    return manifests.manifest_coverage(listed, _entries(spark, tables_dir))


def chunk_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk: files, files copied, files failing, files untouched, runs."""
    return manifests.chunk_progress(
        _t(spark, tables_dir, "manifest_files"), _entries(spark, tables_dir), _t(spark, tables_dir, "transfer_log")
    )


# -------------------------------------------------------------------- copy


def transfer_chunk(
    spark: SparkSession,
    tables_dir: str,
    chunk: int | None = None,
    validation: bool = False,
    store_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Copy one chunk's files (all chunks by default) and append the ledgers.

    Source bytes come from the whole-file scan of the source server
    (``archive_files`` rows under the source root). Files are written under
    ``store_dir`` in the destination's ``{year}/{name}`` layout, each with
    its bytes unchanged; ``dst_path`` reports the destination URI. The
    outcomes are written once, then split into the checksum ledger and the
    error ledger of this run.
    """
    out = store_dir or run_dir(spark, "transfer_chunk")
    run = run_id or transfer.new_run_id()
    destination = layout.REPLICA_ROOT if validation else layout.PRIMARY_ROOT
    plan = transfer.plan_transfer(_entries(spark, tables_dir, chunk), layout.SOURCE_ROOT, destination)
    sources = _t(spark, tables_dir, "archive_files").where(
        F.col("path").startswith(layout.SOURCE_ROOT + "/")
    )
    copy_root = f"{out}/{'replica' if validation else 'primary'}"
    outcomes = transfer.copy_files(plan, sources, copy_root)
    outcomes.write.parquet(f"{out}/outcomes/run_id={run}")
    table = spark.read.parquet(f"{out}/outcomes/run_id={run}")
    transfer.write_ledgers(table, f"{out}/ledgers", run, validation)
    return table


def archive_mirror_run(
    spark: SparkSession,
    mlsd_lines: DataFrame,
    source_root: str,
    out_dir: str | None = None,
    chunk_bytes: int = layout.CHUNK_BYTES,
) -> DataFrame:
    """Mirror every listed file from ``source_root``, and retry what fails once.

    The listing is cut into chunks and published as manifests; the copy takes its
    files from those. Failures are published as one more manifest, numbered above
    the others, and tried again. Files go to ``mirror/{year}/{name}`` in a new
    version under ``out_dir``, beside the manifests and each run's ledgers.
    """
    out = next_version(spark, out_dir or run_dir(spark, "archive_mirror_run"))
    chunked = chunking.assign_chunks_prefix(mlsd_files(mlsd_lines), chunk_bytes)
    write_manifests(chunked.select("chunk_id", "year", "name", "size"), f"{out}/manifests")

    def copy(entries: DataFrame, attempt: str) -> DataFrame:
        run = transfer.new_run_id()
        transfer.copy_by_path(entries, source_root, f"{out}/mirror").write.parquet(f"{out}/outcomes/{attempt}")
        outcomes = spark.read.parquet(f"{out}/outcomes/{attempt}")
        transfer.write_ledgers(outcomes, f"{out}/ledgers", run)
        return outcomes

    planned = read_manifests(spark, f"{out}/manifests")
    first = copy(planned, "first")
    failed = first.where(F.col("error").isNotNull()).select("year", "name")
    last_chunk = planned.agg(F.max("chunk_id")).first()[0]
    outcomes = first.withColumn("retry_chunk_id", F.lit(None).cast("bigint"))
    if not failed.isEmpty():
        number = F.lit(last_chunk + 1).cast("bigint")
        write_manifests(failed.withColumn("chunk_id", number), f"{out}/manifests", mode="append")
        retried = copy(read_manifests(spark, f"{out}/manifests").where(F.col("chunk_id") == number), "retry")
        outcomes = outcomes.unionByName(retried.withColumn("retry_chunk_id", F.col("chunk_id")))
    commit_version(spark, out)
    last = F.max(F.struct(F.coalesce("retry_chunk_id", F.lit(-1)), "bytes", "md5sum", "error")).alias("last")
    return outcomes.groupBy("year", "name").agg(
        F.min("chunk_id").alias("chunk_id"), F.max("retry_chunk_id").alias("retry_chunk_id"), last
    ).select("year", "name", "chunk_id", "retry_chunk_id", "last.bytes", "last.md5sum", "last.error")


# ----------------------------------------------------------------- ledgers


def ledger_latest(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the current outcome per file and destination into a keyed table.

    The table under ``table_root`` keeps, per ``(validation, year, name)``,
    the latest outcome and the set of runs seen; each call merges the
    ledgers into a new version, so a rerun with the same ledgers leaves the
    same rows.
    """
    root = table_root or run_dir(spark, "ledger_latest")
    fresh = transfer.latest_outcomes(_t(spark, tables_dir, "transfer_log"))
    current = latest_version(spark, root)
    merged = fresh if current is None else transfer.merge_outcomes(spark.read.parquet(current), fresh)
    path = write_version(merged.select(
        "validation", "year", "name", "run_id", "logged_at", "md5sum", "message", "ok", "runs"
    ), root)
    return transfer.ledger_view(spark.read.parquet(path))


def transfer_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transfer run: chunk, destination, files, successes, failures, span."""
    return transfer.run_summary(_t(spark, tables_dir, "transfer_log"))


def transfer_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, duration and bytes per second of each transfer run."""
    return transfer.run_throughput(_t(spark, tables_dir, "transfer_log"), _t(spark, tables_dir, "copy_times"))


def unresolved_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose primary transfers failed and never succeeded."""
    return transfer.unresolved_failures(_t(spark, tables_dir, "transfer_log"))


def transfer_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest logged checksum per file against the bytes now stored."""
    return transfer.verify_stored(_t(spark, tables_dir, "transfer_log"), _t(spark, tables_dir, "archive_files"))


def replica_transfer_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest checksum of each validation run's copy against the replica's bytes.

    The same check as ``transfer_verify`` for the runs that copied into the
    replica: ``not_stored``, ``verified`` or ``corrupt`` per file.
    """
    return transfer.verify_stored(
        _t(spark, tables_dir, "transfer_log"), _t(spark, tables_dir, "archive_files"),
        layout.REPLICA_ROOT, validation=True,
    )


# Oracle SQL (DuckDB) stating what the jobs above return, used as tests.

_ENTRIES = r"""
manifests AS (
  SELECT TRY_CAST(regexp_extract(key, '^archive/tmp/chunks/chunks_([0-9]+)\.json$', 1) AS BIGINT) AS chunk_id, body
  FROM manifest_files WHERE regexp_full_match(key, 'archive/tmp/chunks/chunks_[0-9]+\.json')
),
raw_entries AS (
  SELECT chunk_id, CAST(j.key AS INTEGER) AS position, j.value AS e
  FROM manifests, json_each(manifests.body) AS j
),
entries AS (
  SELECT chunk_id, position,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS name,
         CASE WHEN json_type(e, '$.year') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e ->> '$.year' AS INTEGER)
              WHEN json_type(e, '$.year') = 'VARCHAR' AND regexp_full_match(e ->> '$.year', '[0-9]+')
              THEN TRY_CAST(e ->> '$.year' AS INTEGER) END AS year,
         CASE WHEN json_type(e, '$.size') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(trunc(CAST(e ->> '$.size' AS DOUBLE)) AS BIGINT) END AS size,
         CASE WHEN json_type(e, '$.modify') = 'VARCHAR' THEN e ->> '$.modify' END AS modify,
         CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN e ->> '$.type' END AS type,
         coalesce(json_type(e, '$.year') = 'VARCHAR', false) AS year_is_string
  FROM raw_entries
)"""

# Manifest entries, one typed row each.
MANIFEST_ENTRIES_SQL = f"WITH {_ENTRIES.strip()} SELECT chunk_id, position, name, year, size, modify, type FROM entries"

# Sorted years and entry count per manifest.
CHUNK_YEARS_SQL = f"""
WITH {_ENTRIES.strip()}
SELECT m.chunk_id,
       coalesce((SELECT list_sort(list_distinct(list(year))) FROM entries e
                 WHERE e.chunk_id = m.chunk_id AND year IS NOT NULL), []) AS years,
       (SELECT count(*) FROM entries e WHERE e.chunk_id = m.chunk_id) AS entries
FROM (SELECT DISTINCT chunk_id FROM manifests) m
"""

# Entries, files, bytes, year span and string years per manifest.
CHUNK_STATS_SQL = f"""
WITH {_ENTRIES.strip()}
SELECT chunk_id, count(*) AS entries, count(DISTINCT (year, name)) AS files,
       CAST(coalesce(sum(coalesce(size, 0)), 0) AS BIGINT) AS bytes,
       min(year) AS min_year, max(year) AS max_year, bool_or(year_is_string) AS string_years
FROM entries GROUP BY chunk_id
"""

# Every named, dated entry with source and destination paths.
COPY_PLAN_SQL = f"""
WITH {_ENTRIES.strip()}
SELECT chunk_id, position, year, name, size,
       'ftp://ftp.wx-mirror.invalid/pub/data/' || year || '/' || name AS src_path,
       's3://wx-archive/archive/data/' || year || '/' || name AS dst_path
FROM entries WHERE name IS NOT NULL AND year IS NOT NULL
"""

# Primary-copy transfer progress per manifest.
CHUNK_PROGRESS_SQL = f"""
WITH {_ENTRIES.strip()},
files AS (SELECT DISTINCT chunk_id, year, name FROM entries),
logged AS (
  SELECT chunk_id, year, name, bool_or(md5sum IS NOT NULL) AS ok
  FROM transfer_log WHERE NOT validation GROUP BY ALL
),
per_chunk AS (
  SELECT f.chunk_id, count(*) AS files, count(*) FILTER (WHERE l.ok) AS copied,
         count(*) FILTER (WHERE NOT l.ok) AS failing
  FROM files f LEFT JOIN logged l USING (chunk_id, year, name) GROUP BY f.chunk_id
),
runs AS (SELECT chunk_id, count(DISTINCT run_id) AS runs FROM transfer_log WHERE NOT validation GROUP BY 1)
SELECT m.chunk_id, coalesce(files, 0) AS files, coalesce(copied, 0) AS copied, coalesce(failing, 0) AS failing,
       coalesce(files, 0) - coalesce(copied, 0) - coalesce(failing, 0) AS untouched, coalesce(runs, 0) AS runs
FROM (SELECT DISTINCT chunk_id FROM manifests) m
LEFT JOIN per_chunk USING (chunk_id) LEFT JOIN runs USING (chunk_id)
"""

# Current outcome per file and destination, with attempts.
LATEST_OUTCOMES_SQL = """
WITH best AS (
  SELECT validation, year, name,
         max(struct_pack(t := logged_at, ok := md5sum IS NOT NULL, r := run_id, m := md5sum, msg := message)) AS b,
         count(DISTINCT run_id) AS attempts
  FROM transfer_log GROUP BY ALL
)
SELECT validation, year, name, b.r AS run_id, b.t AS logged_at, b.m AS md5sum, b.msg AS message,
       b.ok AS ok, attempts
FROM best
"""

# Per transfer run: chunk, destination, files, outcomes and span.
RUN_SUMMARY_SQL = """
WITH per_file AS (
  SELECT run_id, year, name, bool_or(md5sum IS NOT NULL) AS ok FROM transfer_log GROUP BY ALL
),
counts AS (SELECT run_id, count(*) AS files, count(*) FILTER (WHERE ok) AS succeeded FROM per_file GROUP BY 1),
runs AS (
  SELECT run_id, min(chunk_id) AS chunk_id, bool_and(validation) AS validation,
         min(logged_at) AS first_logged, max(logged_at) AS last_logged
  FROM transfer_log GROUP BY 1
)
SELECT r.run_id, r.chunk_id, r.validation, c.files, c.succeeded, c.files - c.succeeded AS failed,
       r.first_logged, r.last_logged
FROM runs r JOIN counts c USING (run_id)
"""

# Latest validation-run checksum per file against the stored replica bytes.
REPLICA_VERIFIED_SQL = """
WITH logged AS (
  SELECT year, name, arg_max(md5sum, (logged_at, md5sum)) AS logged_md5
  FROM transfer_log WHERE validation AND md5sum IS NOT NULL GROUP BY ALL
)
SELECT l.year, l.name, l.logged_md5, md5(a.raw) AS stored_md5,
       CASE WHEN a.raw IS NULL THEN 'not_stored' WHEN md5(a.raw) = l.logged_md5 THEN 'verified'
            ELSE 'corrupt' END AS status
FROM logged l
LEFT JOIN archive_files a ON a.path = 's3://wx-archive/archive/tmp/data_validation/' || l.year || '/' || l.name
"""

# Files whose primary transfers never succeeded.
UNRESOLVED_SQL = """
WITH fails AS (SELECT * FROM transfer_log WHERE NOT validation AND md5sum IS NULL),
grouped AS (
  SELECT year, name, count(DISTINCT run_id) AS failed_runs, max(logged_at) AS last_failed,
         arg_max(message, (logged_at, message)) AS last_message
  FROM fails GROUP BY ALL
)
SELECT g.*, trim(split_part(last_message, ':', 1), ' ' || chr(9) || chr(10) || chr(13)) AS error_class
FROM grouped g
WHERE NOT EXISTS (SELECT 1 FROM transfer_log t WHERE NOT t.validation AND t.md5sum IS NOT NULL
                  AND t.year = g.year AND t.name = g.name)
"""

# Latest logged checksum per file against the stored primary bytes.
VERIFIED_SQL = """
WITH logged AS (
  SELECT year, name, arg_max(md5sum, (logged_at, md5sum)) AS logged_md5
  FROM transfer_log WHERE NOT validation AND md5sum IS NOT NULL GROUP BY ALL
)
SELECT l.year, l.name, l.logged_md5, md5(a.raw) AS stored_md5,
       CASE WHEN a.raw IS NULL THEN 'not_stored' WHEN md5(a.raw) = l.logged_md5 THEN 'verified'
            ELSE 'corrupt' END AS status
FROM logged l LEFT JOIN archive_files a ON a.path = 's3://wx-archive/archive/data/' || l.year || '/' || l.name
"""

# Prefix chunks of the MLSD file list at the default target of 1,000,000,000 bytes.
PREFIX_CHUNKS_SQL = f"""
WITH {_MLSD_FILES.strip()},
placed AS (
  SELECT year, name, size,
         coalesce(sum(coalesce(size, 0)) OVER (ORDER BY year, name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS before
  FROM mlsd_files
)
SELECT year, name, size,
       CAST(dense_rank() OVER (ORDER BY floor(before / 1000000000)) - 1 AS BIGINT) AS chunk_id
FROM placed
"""

# The first 200 listed files, years taking turns in order of the paths' hashes.
TRIAL_SAMPLE_SQL = f"""
WITH {_MLSD_FILES.strip()},
placed AS (
  SELECT year, name, size, md5(year || '/' || name) AS hash,
         row_number() OVER (PARTITION BY year ORDER BY md5(year || '/' || name), name) AS turn
  FROM mlsd_files
)
SELECT year, name, size, turn FROM placed ORDER BY turn, hash, year, name LIMIT 200
"""

# How many manifests hold each listed or manifested file.
MANIFEST_COVERAGE_SQL = f"""
WITH {_ENTRIES.strip()}, {_MLSD_FILES.strip()},
m AS (
  SELECT year, name, count(DISTINCT chunk_id) AS chunks, min(chunk_id) AS first_chunk
  FROM entries WHERE year IS NOT NULL AND name IS NOT NULL GROUP BY ALL
),
l AS (SELECT DISTINCT year, name FROM mlsd_files)
SELECT coalesce(l.year, m.year) AS year, coalesce(l.name, m.name) AS name,
       coalesce(m.chunks, 0) AS chunks, m.first_chunk,
       CASE WHEN l.name IS NULL THEN 'unlisted' WHEN coalesce(m.chunks, 0) = 0 THEN 'none'
            WHEN m.chunks = 1 THEN 'once' ELSE 'multiple' END AS status
FROM l FULL JOIN m ON l.year = m.year AND l.name = m.name
"""

# Manifest entries with the problems that apply, in order.
ENTRY_PROBLEMS_SQL = f"""
WITH {_ENTRIES.strip()},
typed AS (
  SELECT r.chunk_id, r.position, n.name, n.year,
         json_type(r.e, '$.name') = 'VARCHAR' AS has_name,
         json_type(r.e, '$.year') IS NOT NULL AS has_year,
         coalesce(json_type(r.e, '$.year') IN ('UBIGINT', 'BIGINT')
                  OR (json_type(r.e, '$.year') = 'VARCHAR' AND regexp_full_match(r.e ->> '$.year', '[0-9]+')), false)
           AS year_valid,
         coalesce(json_type(r.e, '$.year') = 'VARCHAR', false) AS year_is_string,
         coalesce(json_type(r.e, '$.size') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS has_size,
         row_number() OVER (PARTITION BY r.chunk_id, n.name, n.year ORDER BY r.position) > 1 AS repeated
  FROM raw_entries r JOIN entries n USING (chunk_id, position)
),
listed AS (
  SELECT chunk_id, position, name,
         list_filter([CASE WHEN NOT coalesce(has_name, false) THEN 'name_missing' END,
                      CASE WHEN NOT has_year THEN 'year_missing' END,
                      CASE WHEN has_year AND NOT year_valid THEN 'year_invalid' END,
                      CASE WHEN year_is_string THEN 'year_string' END,
                      CASE WHEN NOT has_size THEN 'size_missing' END,
                      CASE WHEN repeated THEN 'repeated' END], lambda p: p IS NOT NULL) AS problems
  FROM typed
)
SELECT * FROM listed WHERE len(problems) > 0
"""

# Greedy chunks per year at the default cap of 1,000,000,000 bytes, stated as a
# recursive walk over each year's files in name order.
GREEDY_CHUNKS_SQL = f"""
WITH RECURSIVE {_MLSD_FILES.strip()},
ordered AS (
  SELECT year, name, size, coalesce(size, 0) AS s,
         row_number() OVER (PARTITION BY year ORDER BY name) AS rn
  FROM mlsd_files
),
walk(year, rn, total, local) AS (
  SELECT year, rn, s, 0 FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.year, o.rn,
         CASE WHEN w.total + o.s <= 1000000000 THEN w.total + o.s ELSE o.s END,
         CASE WHEN w.total + o.s <= 1000000000 THEN w.local ELSE w.local + 1 END
  FROM walk w JOIN ordered o ON o.year = w.year AND o.rn = w.rn + 1
),
per_year AS (SELECT year, max(local) + 1 AS chunks FROM walk GROUP BY year),
offsets AS (
  SELECT year, coalesce(sum(chunks) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS base
  FROM per_year
)
SELECT o.year, o.name, o.size, CAST(f.base + w.local AS BIGINT) AS chunk_id
FROM ordered o JOIN walk w USING (year, rn) JOIN offsets f USING (year)
"""

# Files and bytes copied by each run, and how fast.
RUN_THROUGHPUT_SQL = """
WITH sizes AS (SELECT run_id, year, name, max(bytes) AS bytes FROM copy_times GROUP BY ALL),
copied AS (SELECT DISTINCT run_id, year, name FROM transfer_log WHERE md5sum IS NOT NULL),
totals AS (
  SELECT run_id, count(*) AS copied, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
  FROM copied LEFT JOIN sizes USING (run_id, year, name) GROUP BY run_id
),
spans AS (
  SELECT run_id, (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1000000 AS seconds
  FROM copy_times GROUP BY run_id
),
runs AS (SELECT run_id, min(chunk_id) AS chunk_id, min(validation) AS validation FROM transfer_log GROUP BY run_id)
SELECT run_id, chunk_id, validation, coalesce(copied, 0) AS copied, coalesce(bytes, 0) AS bytes, seconds,
       CASE WHEN seconds > 0 THEN coalesce(bytes, 0) / seconds END AS bytes_per_second
FROM runs LEFT JOIN totals USING (run_id) LEFT JOIN spans USING (run_id)
"""
