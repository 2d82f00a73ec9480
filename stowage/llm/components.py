"""Connected components of a graph whose links lie in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.storage import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, from links ``a``, ``b``.

    Each round takes the smallest root among the neighbours and then the root of
    that root, so the rounds grow with the logarithm of a component's width. Every
    table a round joins is a plain scan, so a node with very many links is split.
    """
    links = stage(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "component-links"
    )
    roots = stage(
        links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")),
        "component-roots",
    )
    while True:
        near = (
            links.join(roots.withColumnRenamed("node", "b"), "b")
            .select(F.col("a").alias("node"), "root")
            .union(roots.select("node", "root"))
            .groupBy("node")
            .agg(F.min("root").alias("root"), F.max("root").alias("most"))
        )
        near = stage(near, "component-roots")
        if near.where("root != most").isEmpty():
            return near.select("node", "root")
        above = near.select(F.col("node").alias("root"), F.col("root").alias("upper"))
        roots = stage(near.join(above, "root").select("node", F.col("upper").alias("root")), "component-roots")
