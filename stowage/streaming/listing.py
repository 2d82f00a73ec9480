"""An object listing as a stream: per-copy, per-year totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import layout
from stowage.streaming.upsert import UpsertLog, run_to_end

OBJECT_LISTING_SCHEMA = (
    "key string, bucket string, size bigint, last_modified timestamp, "
    "storage_class string, listed_at timestamp"
)
_COPY_KEY = r"^archive/(data|tmp/data_validation)/([0-9]{4})/([^/]+)$"


def run_year_totals(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1000) -> None:
    """Keep the latest size of every archive object as listing pages arrive.

    Objects are keyed by their key; the stream's state holds each key's
    latest ``(listed_at, size)``, so a key listed again replaces its size
    instead of adding to the totals.
    """
    pages = (
        spark.readStream.schema(OBJECT_LISTING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    rows = pages.where((F.col("bucket") == layout.ARCHIVE_BUCKET) & F.col("key").rlike(_COPY_KEY))
    latest = rows.groupBy("key").agg(F.max(F.struct("listed_at", "size")).alias("m")).select(
        "key", F.col("m.size").alias("size")
    )
    sink = UpsertLog(f"{state_dir}/objects", ["key"])
    run_to_end(latest.writeStream.outputMode("update").foreachBatch(sink.write_batch), f"{state_dir}/checkpoint")


def read_year_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Totals per ``(copy, year)`` over the current object table."""
    objects = UpsertLog(f"{state_dir}/objects", ["key"]).read(spark)
    copy = F.when(F.regexp_extract("key", _COPY_KEY, 1) == "data", "primary").otherwise("replica")
    return objects.groupBy(
        copy.alias("copy"), F.regexp_extract("key", _COPY_KEY, 2).cast("int").alias("year")
    ).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
