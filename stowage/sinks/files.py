"""Writers for reports, indexes, manifests and versioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# CSV as Python's csv module writes it: quotes doubled rather than escaped
# with a backslash, spaces kept, empty strings and nulls as empty fields,
# CRLF line ends.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\r\n",
}


def write_report_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Header-less CSV in a fixed column order.

    The report folder is written even when there are no rows. ``single_file``
    adds a final one-partition exchange so every earlier stage stays parallel.
    """
    out = df.select(*columns)
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_index_csv(index: DataFrame, path: str, single_file: bool = True) -> None:
    """An index CSV with the header ``year,bytes,path``."""
    out = index.select("year", "bytes", "path")
    if single_file:
        out = out.repartition(1)
    out.write.options(header="true", **CSV_OPTIONS).csv(path)


def read_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """An index written by :func:`write_index_csv`: ``year, bytes, path``."""
    return spark.read.schema("year int, bytes bigint, path string").options(header="true", **CSV_OPTIONS).csv(path)


def write_manifests(chunked: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """One JSON manifest per chunk under ``root/chunk_id={n}/``.

    Rows are hash-partitioned by chunk so each manifest is written by one
    task as one JSON Lines file; a chunk is bounded by its byte target.
    The folder must not exist yet, unless ``mode`` is ``append``, which adds
    chunks of new numbers.
    """
    chunked.repartition("chunk_id").write.mode(mode).partitionBy("chunk_id").json(root)


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the manifests under ``root``: ``chunk_id, year, name, size``."""
    return spark.read.schema("year int, name string, size bigint, chunk_id bigint").json(root).select(
        "chunk_id", "year", "name", "size"
    )


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = hadoop_fs(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` was completely written (Spark or version marker)."""
    return _exists(spark, f"{folder}/_SUCCESS") or _exists(spark, f"{folder}/_COMMITTED")


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    fs, path = hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            found.append((int(name[2:]), status.getPath().toString()))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version under ``root``, or None."""
    committed = [p for _, p in _versions(spark, root) if is_committed(spark, p)]
    return committed[-1] if committed else None


def next_version(spark: SparkSession, root: str) -> str:
    """Folder for the next version under ``root``; versions are never reused."""
    found = _versions(spark, root)
    number = found[-1][0] + 1 if found else 0
    return f"{root.rstrip('/')}/v={number:08d}"


def commit_version(spark: SparkSession, folder: str) -> None:
    """Mark a version folder complete; readers then switch to it."""
    fs, path = hadoop_fs(spark, f"{folder}/_COMMITTED")
    fs.create(path, False).close()


def write_version(df: DataFrame, root: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version; readers keep the old one until it commits."""
    path = next_version(df.sparkSession, root)
    df.write.format(fmt).options(**options).save(path)
    return path
