"""Crawl jobs over the web crawl's WARC files (``warc_files``).

Records are framed by their declared length, so a ``WARC/1.0`` line inside
a payload stays content; the line views split files at marker lines, as a
line-oriented reader of the crawl does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators import recrawl, redirects, warc
from stowage.session import read_table, run_dir
from stowage.sinks import commit_version, next_version
from stowage.sources.warc import frame_warc
from stowage.sources.warc import scan_warc_records as _scan_warc_records


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "warc_files")


def _records(spark: SparkSession, tables_dir: str, payloads: bool = True) -> DataFrame:
    return warc.warc_records(_files(spark, tables_dir), payloads)


def scan_warc_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WARC files framed into one raw record per row by declared length."""
    return _scan_warc_records(_files(spark, tables_dir))


def recrawl_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address whose fetch failed or broke off, in a timetable that keeps each host's crawl delay."""
    return recrawl.recrawl_schedule(warc.parse_records(frame_warc(_files(spark, tables_dir), payloads=False)))


def warc_record_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split WARC files into typed records and write the records table.

    The table keeps the raw header text, the header and body maps and the
    HTTP flag beside the typed columns, so a null typed value can be checked
    against what was written, and every crawl report in
    ``stowage.operators.warc`` can run on the stored table without framing
    the files again.
    Records that are cut off or whose Content-Length does not parse are
    also written to a quarantine table with their path and record number.
    """
    out = next_version(spark, out_dir or run_dir(spark, "warc_record_extract"))
    records = _records(spark, tables_dir)
    records.write.parquet(f"{out}/records")
    table = spark.read.parquet(f"{out}/records")
    table.where(~F.col("complete") | F.col("content_length").isNull()).select(
        "path", "record_no", "warc_type", "record_id", "content_length", "complete", "header"
    ).write.parquet(f"{out}/quarantine")
    commit_version(spark, out)
    return table.select(*warc.RECORD_COLUMNS)


def warc_line_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the WARC files tagged with its record number and id."""
    return warc.tag_record_lines(warc.record_line_ranges(_files(spark, tables_dir)))


def crawl_record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawler host, date, IP address, type and last text line per record."""
    return warc.summarize_records(warc.record_line_ranges(_files(spark, tables_dir)))


def crawl_url_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index every crawled response by URI with its file, byte offset and length.

    The index is written in order of URI and time, so a lookup of one URI reads
    few row groups, and the capture itself is one range of bytes in its file.
    """
    out = next_version(spark, out_dir or run_dir(spark, "crawl_url_index"))
    index = warc.url_index(warc.parse_records(frame_warc(_files(spark, tables_dir), payloads=False)))
    # Sorting samples its input first, which would frame all files twice.
    index.write.parquet(f"{out}/unsorted")
    spark.read.schema(index.schema).parquet(f"{out}/unsorted").orderBy("uri", "fetched_at").write.parquet(f"{out}/index")
    commit_version(spark, out)
    return spark.read.schema(index.schema).parquet(f"{out}/index")


def warc_field_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and body fields of each record as name-value pairs."""
    return warc.field_pairs(warc.parse_records(frame_warc(_files(spark, tables_dir))))


def warc_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records cut short, with unusable lengths, or with a wrong HTTP length."""
    return warc.length_problems(_records(spark, tables_dir))


def warc_digest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared payload digests checked against the payloads."""
    return warc.digest_check(_records(spark, tables_dir))


def response_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and distinct hosts per HTTP status code."""
    return warc.status_counts(_records(spark, tables_dir, payloads=False))


def crawl_host_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: successes, redirects, client errors and server errors."""
    return warc.host_status(_records(spark, tables_dir, payloads=False))


def redirect_chain_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final destination of every redirecting crawled URI."""
    return redirects.resolve_chains(warc.latest_responses(_records(spark, tables_dir, payloads=False)))


def fetch_time_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest fetch time per host."""
    return warc.fetch_times(_records(spark, tables_dir, payloads=False))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical non-empty payloads shared by several responses."""
    return warc.duplicate_payloads(_records(spark, tables_dir))


def warc_file_structure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: records by type, first type, truncation and date span."""
    files = _files(spark, tables_dir)
    return warc.file_structure(files, warc.warc_records(files, payloads=False))


def crawl_segment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl segment: files, truncated files and responses by status class."""
    return warc.segment_status(_records(spark, tables_dir, payloads=False))


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request records that no response in the same file answers."""
    return warc.unanswered_requests(_records(spark, tables_dir, payloads=False))


def warcinfo_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's warcinfo record: file name, crawler host, software, crawl, operator."""
    return warc.warcinfo_catalog(_records(spark, tables_dir, payloads=False))


def approx_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct response hosts per crawl segment."""
    return warc.approx_distinct_hosts(_records(spark, tables_dir, payloads=False))


def approx_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct fetched URIs."""
    return warc.approx_distinct_urls(_records(spark, tables_dir, payloads=False))


def approx_heavy_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with at least 5% of the responses."""
    return warc.heavy_hosts(_records(spark, tables_dir, payloads=False))
