"""Crawl files as a stream: records appended to the records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.warc import RECORD_COLUMNS, warc_records
from stowage.streaming.upsert import read_batches, run_to_end, write_batch_once

WARC_FILE_SCHEMA = "path string, content string"


def run_record_extract(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1000) -> None:
    """Frame and type the records of each arriving WARC file.

    Each micro-batch appends its records to ``records/batch_id=N`` and its
    incomplete or badly sized records to ``quarantine/batch_id=N``; a batch
    replayed after a stop skips what it already committed, and the
    checkpoint makes every arriving file count once.
    """
    files = (
        spark.readStream.schema(WARC_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    records = warc_records(files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_once(batch, f"{state_dir}/records", batch_id)
        quarantined = batch.where(~F.col("complete") | F.col("content_length").isNull()).select(
            "path", "record_no", "warc_type", "record_id", "content_length", "complete", "header"
        )
        write_batch_once(quarantined, f"{state_dir}/quarantine", batch_id)
        batch.unpersist()

    run_to_end(records.writeStream.foreachBatch(write), f"{state_dir}/checkpoint")


def read_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """The records table with the columns of the batch extract."""
    return read_batches(spark, f"{state_dir}/records").select(*RECORD_COLUMNS)
