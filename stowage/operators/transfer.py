"""Copying planned files and keeping the checksum and error ledgers.

Copying has side effects. Spark may run a task twice or recompute a DataFrame,
so each copy is written under a temporary name and then moved into place, where
it replaces an earlier file; doing it again leaves the same files. Names that
would leave the destination root are rejected. The outcome table is written once
and both ledgers are read from it, so a rerun of the ledger step never copies
again.
"""

from __future__ import annotations

import random
import string
import time

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage import layout
from stowage.functions import md5_hex, strip
from stowage.session import ship_by_value
from stowage.sources.store import open_root

ship_by_value(__name__)

OUTCOME_SCHEMA = (
    "chunk_id bigint, year int, name string, dst_path string, "
    "bytes bigint, md5sum string, error string"
)


_OUTCOME_TYPES = {
    "chunk_id": pa.int64(), "year": pa.int32(), "name": pa.string(), "dst_path": pa.string(),
    "bytes": pa.int64(), "md5sum": pa.string(), "error": pa.string(),
}


def new_run_id() -> str:
    """A run id ``YYYY_MM_DD_HH_MM_SS_xxxxx``: UTC time and five random letters."""
    stamp = time.strftime("%Y_%m_%d_%H_%M_%S", time.gmtime())
    return stamp + "_" + "".join(random.choices(string.ascii_letters, k=5))


def plan_transfer(
    entries: DataFrame,
    source_root: str = layout.SOURCE_ROOT,
    destination_root: str = layout.PRIMARY_ROOT,
) -> DataFrame:
    """One row per distinct ``(chunk_id, year, name)`` with source and destination."""
    src, dst = source_root.rstrip("/"), destination_root.rstrip("/")
    year = F.col("year").cast("string")
    return (
        entries.where(F.col("name").isNotNull() & F.col("year").isNotNull())
        .select("chunk_id", "year", "name")
        .distinct()
        .select(
            "chunk_id", "year", "name",
            F.concat_ws("/", F.lit(src), year, F.col("name")).alias("source"),
            F.concat_ws("/", F.lit(dst), year, F.col("name")).alias("dst_path"),
            F.concat_ws("/", year, F.col("name")).alias("relative"),
        )
    )


def _leaves_root(name: str) -> bool:
    return "\x00" in name or any(part in ("", ".", "..") for part in name.split("/"))


def _place(filesystem, base: str, relative: str, blocks) -> tuple[int, str]:
    """Write ``blocks`` to ``base/relative``, whole or not at all; size and MD5."""
    import hashlib
    import posixpath
    import uuid

    size, digest = 0, hashlib.md5()
    temp, target = f"{base}/_incoming/{uuid.uuid4().hex}", f"{base}/{relative}"
    filesystem.create_dir(f"{base}/_incoming", recursive=True)
    filesystem.create_dir(posixpath.dirname(target), recursive=True)
    try:
        with filesystem.open_output_stream(temp, compression=None) as out:
            for block in blocks:
                out.write(block)
                digest.update(block)
                size += len(block)
        filesystem.move(temp, target)
    except BaseException:
        filesystem.delete_file(temp)
        raise
    return size, digest.hexdigest()


def _read_blocks(filesystem, path: str, block_bytes: int = 4 << 20):
    with filesystem.open_input_stream(path, compression=None) as stream:
        while block := stream.read(block_bytes):
            yield block


def _copy_batches(store_root: str, source_root: str | None):
    def run(batches):
        filesystem, base = open_root(store_root)
        source_filesystem, source_base = open_root(source_root) if source_root else (None, None)
        for batch in batches:
            outcomes = []
            for row in batch.to_pylist():
                name, size, digest, error = row["name"], None, None, None
                try:
                    if name is None or row["year"] is None or _leaves_root(name):
                        raise ValueError(f"name escapes the destination root: {name!r}")
                    relative = f"{row['year']}/{name}"
                    blocks = [row["raw"]] if source_root is None else _read_blocks(
                        source_filesystem, f"{source_base}/{relative}"
                    )
                    size, digest = _place(filesystem, base, relative, blocks)
                except Exception as exc:  # a failure is an outcome and stops no other file
                    error = f"{type(exc).__name__}: {exc}"
                outcomes.append((row["chunk_id"], row["year"], name, row["dst_path"], size, digest, error))
            columns = list(zip(*outcomes)) or [()] * len(_OUTCOME_TYPES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _OUTCOME_TYPES.values())], list(_OUTCOME_TYPES)
            )

    return run


def copy_files(
    plan: DataFrame, source_files: DataFrame, store_root: str, broadcast_rows: int = 200_000
) -> DataFrame:
    """Copy each planned file's bytes under ``store_root/{year}/{name}``.

    ``source_files`` holds ``path, raw``. Returns ``chunk_id, year, name,
    dst_path, bytes, md5sum, error``: size and MD5 of the copied bytes, or an
    error naming the failure. A plan of up to ``broadcast_rows`` rows goes to the
    scan of the sources, so no file's bytes are shuffled; a larger one is joined
    by shuffling. What has no source is found by a join of the narrow outcomes.
    """
    few = plan.limit(broadcast_rows + 1).count() <= broadcast_rows
    wanted = F.broadcast(plan) if few else plan
    found = source_files.select(F.col("path").alias("source"), "raw").join(wanted, "source")
    copied = found.select("chunk_id", "year", "name", "dst_path", "raw").mapInArrow(
        _copy_batches(store_root, None), OUTCOME_SCHEMA
    )
    outcome = copied.select("chunk_id", "year", "name", "bytes", "md5sum", "error", F.lit(True).alias("tried"))
    missing = F.concat(F.lit("FileNotFoundError: 550 "), F.col("source"), F.lit(": No such file"))
    return plan.join(outcome, ["chunk_id", "year", "name"], "left").select(
        "chunk_id", "year", "name", "dst_path", "bytes", "md5sum",
        F.when(F.col("tried").isNull(), missing).otherwise(F.col("error")).alias("error"),
    )


def copy_by_path(entries: DataFrame, source_root: str, store_root: str) -> DataFrame:
    """Copy ``{year}/{name}`` of each entry from one root to another, block by block.

    Returns the columns of :func:`copy_files`. Only the entries pass through
    Spark; they are dealt by file, so one large chunk is copied by many tasks.
    """
    tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    destination = F.concat_ws("/", F.lit(store_root.rstrip("/")), F.col("year").cast("string"), "name")
    return (
        entries.select("chunk_id", "year", "name", destination.alias("dst_path"))
        .repartition(tasks, "year", "name")
        .mapInArrow(_copy_batches(store_root, source_root), OUTCOME_SCHEMA)
    )


def write_ledgers(outcomes: DataFrame, ledger_root: str, run_id: str, validation: bool = False) -> None:
    """Append the run's successes and failures as new header-less CSV files.

    Checksums (``year,name,md5sum``) go to ``checksums`` or, for validation
    runs, ``checksums_validation``; failures (``year,name,message``) to
    ``errors``; each run writes its own ``run_id=...`` folder.
    """
    from stowage.sinks import CSV_OPTIONS

    kind = "checksums_validation" if validation else "checksums"
    ok = outcomes.where(F.col("error").isNull()).select("year", "name", "md5sum")
    bad = outcomes.where(F.col("error").isNotNull()).select("year", "name", F.col("error").alias("message"))
    ok.write.mode("append").options(**CSV_OPTIONS).csv(f"{ledger_root}/{kind}/run_id={run_id}")
    bad.write.mode("append").options(**CSV_OPTIONS).csv(f"{ledger_root}/errors/run_id={run_id}")


# ---------------------------------------------------------- ledger analytics


def latest_outcomes(log: DataFrame) -> DataFrame:
    """Current outcome per ``(validation, year, name)`` with its run set.

    The latest row has the greatest ``logged_at``; ties prefer a row with a
    checksum, then the greatest run id. The choice is a maximum over a
    struct, so it does not depend on row order and repeated rows change
    nothing; ``runs`` is the set of run ids seen for the file.
    """
    best = F.max(
        F.struct(
            "logged_at", F.col("md5sum").isNotNull().alias("ok"), "run_id", "md5sum", "message"
        )
    )
    return log.groupBy("validation", "year", "name").agg(
        best.alias("b"), F.collect_set("run_id").alias("runs")
    ).select(
        "validation", "year", "name",
        F.col("b.run_id").alias("run_id"), F.col("b.logged_at").alias("logged_at"),
        F.col("b.md5sum").alias("md5sum"), F.col("b.message").alias("message"),
        F.col("b.ok").alias("ok"), "runs",
    )


def merge_outcomes(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert fresh outcomes into a keyed outcome table with the same rule."""
    both = current.unionByName(fresh)
    best = F.max(F.struct("logged_at", "ok", "run_id", "md5sum", "message"))
    return both.groupBy("validation", "year", "name").agg(
        best.alias("b"), F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs")
    ).select(
        "validation", "year", "name", "b.run_id", "b.logged_at", "b.md5sum", "b.message", "b.ok",
        F.sort_array("runs").alias("runs"),
    )


def ledger_view(outcomes: DataFrame) -> DataFrame:
    """Outcome table as reported: run set replaced by the attempt count."""
    return outcomes.select(
        "validation", "year", "name", "run_id", "logged_at", "md5sum", "message", "ok",
        F.size("runs").cast("bigint").alias("attempts"),
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: chunk, destination, files attempted, succeeded, failed, time span."""
    per_file = log.groupBy("run_id", "year", "name").agg(
        F.bool_or(F.col("md5sum").isNotNull()).alias("_ok")
    )
    files = per_file.groupBy("run_id").agg(
        F.count("*").alias("files"), F.count_if("_ok").alias("succeeded")
    )
    runs = log.groupBy("run_id").agg(
        F.min("chunk_id").alias("chunk_id"),
        F.min("validation").alias("validation"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )
    return runs.join(files, "run_id").select(
        "run_id", "chunk_id", "validation", "files", "succeeded",
        (F.col("files") - F.col("succeeded")).alias("failed"), "first_logged", "last_logged",
    )


def run_throughput(log: DataFrame, times: DataFrame) -> DataFrame:
    """Per run: files and bytes copied, duration in seconds, bytes per second.

    Both tables are stacked and grouped by file, then by run, so repeated rows
    change nothing and no join is needed. Failed copies count for the duration
    alone. A run that the ledgers do not know gives no row.
    """
    logged = log.select("run_id", "year", "name", "chunk_id", "validation", "md5sum", F.lit(True).alias("logged"))
    timed = times.select("run_id", "year", "name", "started_at", "finished_at", "bytes")
    copied = F.col("md5sum").isNotNull()
    runs = (
        logged.unionByName(timed, allowMissingColumns=True)
        .groupBy("run_id", "year", "name")
        .agg(
            F.max("md5sum").alias("md5sum"), F.max("bytes").alias("bytes"), F.max("logged").alias("logged"),
            F.min("chunk_id").alias("chunk_id"), F.min("validation").alias("validation"),
            F.min("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"),
        )
        .groupBy("run_id")
        .agg(
            F.max("logged").alias("logged"),
            F.min("chunk_id").alias("chunk_id"),
            F.min("validation").alias("validation"),
            F.count_if(copied).alias("copied"),
            F.coalesce(F.sum(F.when(copied, F.col("bytes"))), F.lit(0)).alias("bytes"),
            ((F.unix_micros(F.max("finished_at")) - F.unix_micros(F.min("started_at"))) / 1_000_000).alias("seconds"),
        )
        .where("logged")
    )
    rate = F.when(F.col("seconds") > 0, F.col("bytes") / F.col("seconds"))
    return runs.select(
        "run_id", "chunk_id", "validation", "copied", "bytes", "seconds", rate.alias("bytes_per_second")
    )


def unresolved_failures(log: DataFrame) -> DataFrame:
    """Files whose primary transfers failed in every run, with the last error."""
    rows = log.where(~F.col("validation"))
    failing = F.col("md5sum").isNull()
    per_file = rows.groupBy("year", "name").agg(
        F.bool_or(~failing).alias("_ok"),
        F.count_distinct(F.when(failing, F.col("run_id"))).alias("failed_runs"),
        F.max(F.when(failing, F.struct("logged_at", "message"))).alias("_last"),
    )
    last_message = F.col("_last.message")
    return per_file.where(~F.col("_ok") & (F.col("failed_runs") > 0)).select(
        "year", "name", "failed_runs",
        F.col("_last.logged_at").alias("last_failed"),
        last_message.alias("last_message"),
        strip(F.substring_index(last_message, ":", 1)).alias("error_class"),
    )


def verify_stored(
    log: DataFrame,
    files: DataFrame,
    primary_root: str = layout.PRIMARY_ROOT,
    validation: bool = False,
) -> DataFrame:
    """Compare each file's latest logged checksum with the stored bytes' MD5.

    ``validation`` selects the runs that copied into the replica; pass the
    replica root as ``primary_root`` to check them against that copy.
    """
    root = primary_root.rstrip("/")
    logged = (
        log.where((F.col("validation") == F.lit(validation)) & F.col("md5sum").isNotNull())
        .groupBy("year", "name")
        .agg(F.max(F.struct("logged_at", "md5sum")).md5sum.alias("logged_md5"))
        .withColumn("path", F.concat_ws("/", F.lit(root), F.col("year").cast("string"), F.col("name")))
    )
    stored = files.where(F.col("path").startswith(root + "/")).select(
        "path", md5_hex(F.col("raw")).alias("stored_md5")
    )
    status = (
        F.when(F.col("stored_md5").isNull(), "not_stored")
        .when(F.col("stored_md5") == F.col("logged_md5"), "verified")
        .otherwise("corrupt")
    )
    return logged.join(stored, "path", "left").select(
        "year", "name", "logged_md5", "stored_md5", status.alias("status")
    )
