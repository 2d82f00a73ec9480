"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch is reduced
to one row per digest, sort-merge anti-joined with the index, which needs no
shuffle of the index, and what is new is appended.

Two texts are equal when they agree after every ASCII white space character is
deleted; a null text counts as empty. A text already in the index stays with
the row that brought it there. Among the rows of one batch, the longest
original text wins, then the smallest ``doc_id``; a null id loses to any other,
and of wholly repeated rows one stays. An empty batch changes nothing. Columns
other than ``doc_id`` and ``text`` are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.storage import keep_rows, number_rows, settle, stage
from stowage.session import read_table, run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Register the digest index at ``path``, empty if it is new; its table name.

    ``buckets`` must be the same each time an index is opened. Some hundred
    million digests fit a bucket's task; choose more for larger corpora.
    """
    table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, batch STRING)"
        f" USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS"
        f" LOCATION '{path}'"
    )
    return table


def fingerprints(docs: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, digest of the text without white space, code points."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "_row",
        "doc_id",
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
        F.length(text).alias("code_points"),
    )


def append_new(batch: DataFrame, index: str, name: str) -> DataFrame:
    """Append the digests of ``batch`` that ``index`` lacks, under the batch's ``name``.

    Returns one row per digest of the batch: the row that stays for it and the
    number of the batch's rows that share it. ``keep_row`` is null when another
    batch brought the text. What an earlier attempt at the same batch has
    appended counts as the batch's own.
    """
    spark = batch.sparkSession
    first = F.min(F.struct(-F.col("code_points"), F.col("doc_id").isNull(), "doc_id", "_row"))
    groups = stage(
        batch.groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("group_size"))
        .select("digest", "group_size", F.col("first.doc_id").alias("own_id"), F.col("first._row").alias("own_row")),
        "digest-groups",
    )
    groups.join(spark.table(index).hint("merge"), "digest", "left_anti").select(
        "digest", F.col("own_id").alias("keep_id"), F.lit(name).alias("batch")
    ).write.insertInto(index)
    spark.catalog.refreshTable(index)
    own = F.col("batch") == name
    return groups.join(spark.table(index).hint("merge"), "digest").select(
        "digest",
        "group_size",
        F.when(own, F.col("own_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(own, F.col("own_row")).alias("keep_row"),
    )


def decide(docs: DataFrame, index: str, batch: str | None = None) -> DataFrame:
    """One row per row of ``docs``, which carries ``_row``: who stays for its text.

    ``batch`` names the documents. Pass the same name when a batch that failed is tried
    again, and it gets the answer that it would have had; by default the name is new.
    """
    digests = stage(fingerprints(docs), "digests")
    # written out, so that the join below reads two plain scans and can split a hot digest
    groups = stage(append_new(digests, index, batch or uuid.uuid4().hex), "digest-decisions")
    return digests.join(groups, "digest").select(
        "_row",
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("_row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def new_index(spark: SparkSession) -> str:
    """An empty index of its own for one run over a whole corpus."""
    return open_index(spark, run_dir(spark, "digest-index"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of ``documents`` stays for each text, for every row."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    return decide(numbered, new_index(spark)).drop("_row")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    numbered, row = number_rows(docs, "numbered-documents")
    texts = numbered.select(F.col(row).alias("_row"), "doc_id", "text")
    stay = settle(
        lambda: decide(texts, new_index(docs.sparkSession)).where("kept").select(F.col("_row").alias(row)), "kept-rows"
    )
    return keep_rows(numbered, stay, row).drop(row)
