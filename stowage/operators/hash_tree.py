"""Comparing two copies of an archive through trees of digests.

Each copy sums up its own files: years hold buckets of names, buckets hold files, and a
node's digest is that of its children's lines. Two trees are compared from the top, and
only the children of nodes that differ are looked at, so the digests that
the copies exchange grow with their differences. The bucket of a file is the beginning
of its name's MD5, which deals the files of a year out evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The top, years, buckets and files.
LEVELS = 4


def tree_nodes(files: DataFrame) -> DataFrame:
    """``level, node, parent, md5sum`` of every node over ``year, name, md5sum`` rows.

    ``year`` is the folder's name. The top is '', with no parent.
    """
    bucket = F.concat_ws("/", "year", F.substring(F.md5(F.col("name").cast("binary")), 1, 2))
    level = files.select(bucket.alias("parent"), F.concat_ws("/", bucket, "name").alias("node"), "md5sum")
    nodes = level.withColumn("level", F.lit(LEVELS - 1))
    for depth in reversed(range(LEVELS - 1)):
        children = F.array_sort(F.collect_list(F.struct("node", "md5sum")))
        lines = F.transform(children, lambda x: F.concat(x["node"], F.lit(":"), x["md5sum"], F.lit("\n")))
        level = level.groupBy(F.col("parent").alias("node")).agg(F.md5(F.array_join(lines, "").cast("binary")).alias("md5sum"))
        parent = F.regexp_extract("node", "^(.*)/", 1) if depth else F.lit(None).cast("string")
        level = level.withColumn("parent", parent)
        nodes = nodes.unionByName(level.withColumn("level", F.lit(depth)))
    return nodes.select("level", "node", "parent", "md5sum")


def compare_trees(primary: str, replica: str, out: str, spark) -> DataFrame:
    """The nodes that a comparison visits, with both digests, null where a copy lacks the node.

    ``primary`` and ``replica`` are tables of :func:`tree_nodes` split by ``level``. The
    visited nodes of each level are written under ``out``, and the next level reads
    from either tree only the children of those that differ.
    """
    schema = "node string, level int, primary_md5 string, replica_md5 string"
    for level in range(LEVELS):
        sides = []
        for path, name in ((primary, "primary_md5"), (replica, "replica_md5")):
            nodes = spark.read.schema("node string, parent string, md5sum string, level int").parquet(path).where(F.col("level") == level)
            if level:
                seen = spark.read.schema(schema).parquet(f"{out}/{level - 1}")
                differing = seen.where(~F.col("primary_md5").eqNullSafe(F.col("replica_md5"))).select(F.col("node").alias("parent"))
                nodes = nodes.join(differing, "parent", "left_semi")
            sides.append(nodes.select("node", F.col("md5sum").alias(name)))
        visited = sides[0].join(sides[1], "node", "full_outer").select("node", F.lit(level).alias("level"), "primary_md5", "replica_md5")
        visited.write.parquet(f"{out}/{level}")
    return spark.read.schema(schema).parquet(*(f"{out}/{level}" for level in range(LEVELS)))
