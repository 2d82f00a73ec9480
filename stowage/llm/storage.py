"""Intermediate tables in the shared folder, and stable row numbers.

A table written here cuts the lineage: a lost executor costs only the tasks
of the stage that was running, and a later join sees a plain scan, so Spark's
adaptive execution can split a hot key on either side.
"""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.session import run_dir
from stowage.sinks import hadoop_fs

#: Where the tables lie that this run has staged, and those of each call of ``settle`` that is under way.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_passing: list[list[DataFrame]] = []

#: A bit map of row numbers with more entries than this, each for 64 numbers, is joined and not broadcast: about 60 MB.
BROADCAST_ENTRIES = 1_000_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and read it back."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    if _passing:
        _passing[-1].append(table)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete ``tables`` that ``stage`` returned in this run; nothing may need them any more."""
    for table in tables:
        if path := _paths.pop(table, None):
            filesystem, folder = hadoop_fs(table.sparkSession, path)
            filesystem.delete(folder, True)


def settle(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage what ``make`` returns, and delete all that was staged on the way there."""
    _passing.append([])
    try:
        result = stage(make(), name)
    finally:
        passed = _passing.pop()
    passed.remove(result)
    discard(*passed)
    if _passing:
        _passing[-1].append(result)
    return result


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def number_rows(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` with a unique long per row, equal on every later read, and that column's name."""
    row = free_name(df, "_row")
    return stage(df.withColumn(row, F.monotonically_increasing_id()), name), row


def keep_rows(df: DataFrame, rows: DataFrame, row: str = "_row") -> DataFrame:
    """The rows of ``df`` whose number in column ``row`` is among those in ``rows``.

    The numbers travel as a bit map and not as a list, so up to some ten million rows
    long texts are filtered where they lie, without a shuffle.
    """
    place, bits = free_name(df, "_place"), free_name(df, "_bits")
    nth = F.col(row).bitwiseAND(F.lit(63)).cast("int")
    entries = stage(
        rows.groupBy(F.shiftright(row, 6).alias(place)).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), nth)).alias(bits)),
        "row-bits",
    )
    if entries.count() <= BROADCAST_ENTRIES:
        entries = F.broadcast(entries)
    held = df.withColumn(place, F.shiftright(row, 6)).join(entries, place)
    return held.where(F.getbit(bits, nth) == 1).select(df.columns)
