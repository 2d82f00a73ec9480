"""Which addresses a crawl should fetch again, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions import host_of
from stowage.operators.sync import number_in_groups
from stowage.operators.warc import extract_records

#: Seconds between two fetches from a host that names no delay.
DEFAULT_DELAY = 1

_SPACE = r"[ \t\r\f\x0B]*"
_DELAY = rf"(?md)^{_SPACE}robotsCrawlDelay{_SPACE}:{_SPACE}([0-9]{{1,9}}){_SPACE}$"


def recrawl_schedule(parsed: DataFrame) -> DataFrame:
    """A timetable of the requested addresses that no complete response below status 500 answers.

    ``parsed`` are records of ``parse_records``. A host's addresses follow one another in byte
    order, as far apart as the longest crawl delay that its metadata records give. They
    are numbered in blocks, so a host with very many of them is no single task's work.
    """
    records = extract_records(parsed)
    kind, status = F.col("warc_type"), F.col("http_status")
    whole_header = F.col("header").rlike(r"(^|\n)\r?\n\z")
    outcomes = records.where(F.col("target_uri").isNotNull()).groupBy(F.col("target_uri").alias("uri")).agg(
        F.bool_or((kind == "request") & whole_header).alias("requested"),
        F.coalesce(F.bool_or(status < 500), F.lit(False)).alias("answered"),
        F.bool_or(status.isNotNull()).alias("failed"),
    )
    due = outcomes.where("requested and not answered").select(
        "uri", host_of(F.col("uri")).alias("host"), F.when(F.col("failed"), "server_error").otherwise("unanswered").alias("reason")
    )
    spans = F.expr(f"transform(regexp_extract_all(block, r'{_DELAY}', 1), x -> bigint(x))")
    delays = (
        parsed.where(F.col("complete") & (F.try_element_at("headers", F.lit("WARC-Type")) == "metadata"))
        .select(host_of(F.try_element_at("headers", F.lit("WARC-Target-URI"))).alias("host"), F.array_max(spans).alias("delay"))
        .groupBy(F.coalesce("host", F.lit("")).alias("place"))
        .agg(F.max("delay").alias("delay"))
    )
    placed = number_in_groups(due.withColumn("place", F.coalesce("host", F.lit(""))), "place", "uri")
    seconds = F.coalesce("delay", F.lit(DEFAULT_DELAY)).cast("bigint")
    return placed.join(delays, "place", "left").select(
        "uri", "host", "reason", seconds.alias("delay_seconds"), (seconds * (F.col("number") - 1)).alias("start_second")
    )
