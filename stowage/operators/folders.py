"""Figures on the folders of a stored tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def folder_usage(files: DataFrame) -> DataFrame:
    """Files and bytes in each folder, and in it or anywhere below, from ``key, size`` rows.

    The top folder is ''. Files are first summed by the folder they lie in, and only
    these sums are handed to the folders above, so the shuffle grows with the
    number of folders.
    """
    own = files.select(F.regexp_extract("key", "^(.*)/[^/]*$", 1).alias("own"), "size").groupBy("own").agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes")
    )
    parts = F.when(F.col("own") == "", F.array().cast("array<string>")).otherwise(F.split("own", "/"))
    held = own.withColumn("parts", parts).withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("parts"))))
    direct = lambda figure: F.sum(F.when(F.col("depth") == F.size("parts"), F.col(figure)).otherwise(0))
    return (
        held.withColumn("folder", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/"))
        .groupBy("folder", "depth")
        .agg(
            direct("files").alias("files"),
            direct("bytes").alias("bytes"),
            F.sum("files").alias("total_files"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
