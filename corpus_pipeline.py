"""From raw documents to packed training sequences, in five stages.

Each stage works on everything its predecessor kept, and its result is written
as Parquet before the next one starts, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.digest_index import drop_exact_duplicates
from stowage.llm.language import keep_identified
from stowage.llm.near_duplicates import drop_near_duplicates
from stowage.llm.packing import pack
from stowage.llm.secret_scan import redact_secrets
from stowage.llm.storage import stage
from stowage.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that no language explains better than another."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets in each text; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 1,024 tokens, one row per piece."""
    return pack(docs)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", deduplicate),
    ("near duplicates", deduplicate_near),
    ("secrets", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
