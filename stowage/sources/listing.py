"""Object-store listings: one row per stored object.

A listing run may read a page twice or list a key again later, so the
latest row (greatest ``listed_at``, ties broken by the larger size) gives
the object's size. The reduction is one hash aggregate with map-side
partial aggregation, so a key repeated many times costs no skew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage import layout


def latest_objects(listing: DataFrame, *extra: str) -> DataFrame:
    """One row per ``(bucket, key)`` with the size of its latest listing row."""
    latest = F.max(F.struct("listed_at", "size", *extra)).alias("latest")
    return listing.groupBy("bucket", "key").agg(latest).select(
        "bucket", "key", "latest.size", *[f"latest.{c}" for c in extra]
    )


def scan_inventory(
    listing: DataFrame,
    prefixes: Iterable[tuple[str, str]] = (
        (layout.ARCHIVE_BUCKET, layout.ARCHIVE_PREFIX),
        (layout.CRAWL_BUCKET, layout.CRAWL_PREFIX),
    ),
) -> DataFrame:
    """Every object under the given ``(bucket, key prefix)`` pairs.

    Directory markers stay; an object under two prefixes appears once.
    """
    cond = F.lit(False)
    for bucket, prefix in prefixes:
        cond = cond | ((F.col("bucket") == bucket) & F.col("key").startswith(prefix))
    return latest_objects(listing.select("bucket", "key", "size", "listed_at").where(cond))


def year_objects(
    listing: DataFrame,
    prefix: str,
    bucket: str = layout.ARCHIVE_BUCKET,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Latest objects ``prefix{Y}/{name}``: ``key, year, name, size``.

    Y is four digits (optionally within a range) and the name one non-empty
    segment; markers and deeper keys drop out.
    """
    pattern = r"^\Q" + prefix + r"\E([0-9]{4})/([^/]+)$"
    rows = (
        listing.select("bucket", "key", "size", "listed_at")
        .where((F.col("bucket") == bucket) & F.col("key").startswith(prefix))
        .where(F.col("key").rlike(pattern))
    )
    out = latest_objects(rows).select(
        "key",
        F.regexp_extract("key", pattern, 1).cast("int").alias("year"),
        F.regexp_extract("key", pattern, 2).alias("name"),
        "size",
    )
    if first_year is not None:
        out = out.where(F.col("year") >= first_year)
    if last_year is not None:
        out = out.where(F.col("year") <= last_year)
    return out
