"""What successive listing runs of an object store say about its objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listing_churn(runs: DataFrame) -> DataFrame:
    """Keys that one run lists with different sizes or storage classes.

    A missing storage class is not a class of its own.
    """
    return (
        runs.groupBy("run_id", "bucket", "key")
        .agg(
            F.sort_array(F.collect_set("size")).alias("sizes"),
            F.sort_array(F.collect_set("storage_class")).alias("storage_classes"),
            F.min("listed_at").alias("first_listed"),
            F.max("listed_at").alias("last_listed"),
        )
        .where((F.size("sizes") > 1) | (F.size("storage_classes") > 1))
    )


def version_history(runs: DataFrame) -> DataFrame:
    """The versions of every object: when each was first and last seen, and its end.

    A version starts where the etag changes or where the object comes back after
    a run that did not list it. All windows run over one object's rows, so the
    listing is shuffled once; only the list of runs passes through a single task.
    """
    numbers = (
        runs.groupBy("run_id")
        .agg(F.min("listed_at").alias("started"))
        .select("run_id", F.row_number().over(Window.orderBy("started", "run_id")).alias("run"))
        .withColumn("last_run", F.max("run").over(Window.partitionBy()))
    )
    row = ["run", "listed_at", "etag", "size"]
    an_object = Window.partitionBy("bucket", "key")
    in_order = an_object.orderBy(*row)
    starts = (
        F.lag("run").over(in_order).isNull()
        | ~F.col("etag").eqNullSafe(F.lag("etag").over(in_order))
        | (F.col("run") - F.lag("run").over(in_order) > 1)
    )
    versions = (
        runs.select("bucket", "key", "run_id", "listed_at", "etag", "size")
        .join(numbers, "run_id")
        .withColumn("starts", starts.cast("bigint"))
        .withColumn("version", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("bucket", "key", "version")
        .agg(
            F.min(F.struct(*row)).alias("first"),
            F.max(F.struct(*row)).alias("last"),
            F.max("last_run").alias("last_run"),
        )
    )
    next_run = F.lead("first.run").over(an_object.orderBy("version"))
    ended = (
        F.when(next_run - F.col("last.run") <= 1, "replaced")
        .when(F.col("last.run") == F.col("last_run"), "current")
        .otherwise("deleted")
    )
    return versions.select(
        "bucket", "key", "version", "first.etag", "first.size",
        F.col("first.listed_at").alias("first_seen"),
        F.col("last.listed_at").alias("last_seen"),
        ended.alias("ended"),
    )
