"""Cutting an ordered file list into transfer chunks of about a byte target.

Two modes:

* ``prefix``: ``chunk_id`` ranks ``floor(before / chunk_bytes)`` densely,
  ``before`` being the bytes of all earlier files in ``(year, name)`` order.
  Chunks may cross years and exceed the target by at most their last file.
* ``greedy``: within each year, a file joins the current chunk while the
  total stays within the cap, otherwise it starts a new chunk; each year
  starts a new chunk, and an oversized file sits alone.

The prefix mode is an exact parallel scan (:func:`global_exclusive_sum`):
rows are range-partitioned on the order, each partition sums locally, and
partition offsets come from a table with one row per partition, so a year
holding a large share of the files is split across many tasks. The greedy
mode is built on the same scan and follows its chunks block by block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stowage import layout
from stowage.session import ship_by_value, shared_dir

ship_by_value(__name__)


def _local_exclusive_sums(pairs: list[tuple[str, str]]):
    def run(batches):
        carry = [0] * len(pairs)
        for batch in batches:
            for k, (value, out) in enumerate(pairs):
                values = batch.column(value).to_numpy(zero_copy_only=False)
                values = np.nan_to_num(values.astype("float64"), nan=0.0).astype(np.int64)
                sums = np.cumsum(values) - values + carry[k]
                carry[k] += int(values.sum())
                batch = batch.append_column(out, pa.array(sums, pa.int64()))
            yield batch

    return run


def global_exclusive_sum(
    df: DataFrame,
    order: Sequence[str],
    value: str | Sequence[str],
    out: str | Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows before each row in ``order``.

    Several value columns can be summed in the same pass. Null values count
    as 0. The per-partition result is checkpointed to the shared checkpoint
    folder, which fixes the partition assignment and cuts the lineage; the
    offsets table has one row per partition and is broadcast.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    locals_ = [f"_local{k}" for k in range(len(values))]
    schema = StructType([*ranged.schema.fields, *[StructField(c, LongType(), False) for c in locals_]])
    local = ranged.mapInArrow(_local_exclusive_sums(list(zip(values, locals_))), schema).checkpoint()
    totals = local.groupBy("_part").agg(
        *[F.sum(F.coalesce(F.col(v), F.lit(0))).alias(f"_total{k}") for k, v in enumerate(values)]
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *[F.coalesce(F.sum(f"_total{k}").over(earlier), F.lit(0)).alias(f"_offset{k}") for k in range(len(values))],
    )
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        *[(F.col(f"_offset{k}") + F.col(locals_[k])).cast("bigint").alias(o) for k, o in enumerate(outs)],
    )


def assign_chunks_prefix(entries: DataFrame, chunk_bytes: int = layout.CHUNK_BYTES) -> DataFrame:
    """Add ``before`` and ``chunk_id`` to ``year, name, size`` entries (prefix mode)."""
    sized = entries.withColumn("_bytes", F.coalesce(F.col("size"), F.lit(0)).cast("bigint"))
    placed = global_exclusive_sum(sized, ["year", "name"], "_bytes", "before")
    keyed = placed.withColumn("_chunk_key", F.floor(F.col("before") / F.lit(chunk_bytes)).cast("bigint"))
    keys = keyed.select("_chunk_key").distinct().withColumn("_one", F.lit(1).cast("bigint"))
    ranks = global_exclusive_sum(keys, ["_chunk_key"], "_one", "chunk_id").select("_chunk_key", "chunk_id")
    return keyed.join(ranks, "_chunk_key").drop("_chunk_key", "_bytes")


def _last_steps(table: pa.Table) -> pa.Table:
    """For each file of a block, where a chain of chunks from it first leaves the block."""
    table = table.sort_by("node")
    first, to = table["node"][0].as_py(), table["to"].to_pylist()
    leaves = list(to)
    for i in range(len(to) - 1, -1, -1):
        if 0 <= to[i] - first < len(to):
            leaves[i] = leaves[to[i] - first]
    return table.append_column("leaves", pa.array(leaves, pa.int64()))


def _mark_starts(table: pa.Table) -> pa.Table:
    """The files of a block that start a chunk, following the chain from where it enters."""
    table = table.sort_by("node")
    first, to, starts = table["node"][0].as_py(), table["to"].to_pylist(), table["enters"].to_pylist()
    for i, target in enumerate(to):
        if starts[i] and 0 <= target - first < len(to):
            starts[target - first] = True
    return pa.table({"_idx": table["node"], "_start": pa.array(starts, pa.bool_()).cast(pa.int64())})


def _entries_of_blocks(firsts: DataFrame, steps: DataFrame) -> DataFrame:
    """Every node that the chains from ``firsts`` reach over ``steps``, by pointer doubling."""
    jumps = [steps]
    while not firsts.join(jumps[-1], "node").where("to >= 0").isEmpty():
        last = jumps[-1]
        onward = last.select(F.col("node").alias("to"), F.col("to").alias("next"))
        jumps.append(last.join(onward, "to", "left").select("node", F.coalesce("next", F.lit(-1)).alias("to")).checkpoint())
    reached = firsts
    for jump in jumps[:-1]:
        further = reached.join(jump, "node").where("to >= 0").select(F.col("to").alias("node"))
        reached = reached.unionByName(further).distinct().checkpoint()
    return reached


def assign_chunks_greedy(
    entries: DataFrame, chunk_bytes: int = layout.CHUNK_BYTES, block_files: int = 100_000
) -> DataFrame:
    """Add ``chunk_id`` to ``year, name, size`` entries (greedy mode).

    A chunk that starts at file ``i`` ends at the last file whose bytes up to and
    including it stay within ``before(i) + chunk_bytes`` (at least ``i`` itself),
    so every file has a successor: the file that would start the next chunk. That
    comes from one sorted scan of file ends and chunk limits. The real starts are
    the chain of successors from each year's first file. A task follows it within
    a block of ``block_files`` files; from block to block it is found by pointer
    doubling, in as many rounds as the logarithm of a year's blocks. So no task
    holds a year, and a file's chunk id is the number of starts before it.
    """
    sized = entries.withColumns({
        "_bytes": F.coalesce(F.col("size"), F.lit(0)).cast("bigint"), "_one": F.lit(1).cast("bigint"),
    })
    placed = global_exclusive_sum(sized, ["year", "name"], ["_bytes", "_one"], ["_before", "_idx"])
    years = placed.groupBy("year").agg(F.min("_idx").alias("_first"), F.max("_idx").alias("_last"))
    ends = placed.select(
        "year", (F.col("_before") + F.col("_bytes")).alias("_key"), F.lit(0).alias("_kind"), "_idx",
        F.lit(1).cast("bigint").alias("_is_end"),
    )
    limits = placed.select(
        "year", (F.col("_before") + F.lit(chunk_bytes)).alias("_key"), F.lit(1).alias("_kind"), "_idx",
        F.lit(0).cast("bigint").alias("_is_end"),
    )
    counted = global_exclusive_sum(
        ends.unionByName(limits), ["year", "_key", "_kind", "_idx"], "_is_end", "_ends_before"
    )
    # The ends before a limit, over all years, are the index of the first file beyond it.
    successor = F.greatest("_ends_before", F.col("_idx") + 1)
    steps = counted.where("_kind = 1").join(F.broadcast(years), "year").select(
        F.floor(F.col("_idx") / block_files).alias("block"),
        F.col("_idx").alias("node"),
        F.when(successor <= F.col("_last"), successor).otherwise(-1).cast("bigint").alias("to"),
    )
    steps = steps.groupBy("block").applyInArrow(
        _last_steps, "block bigint, node bigint, to bigint, leaves bigint"
    ).checkpoint()
    entered = _entries_of_blocks(
        years.select(F.col("_first").alias("node")), steps.select("node", F.col("leaves").alias("to"))
    )
    starts = (
        steps.join(entered.withColumn("enters", F.lit(True)), "node", "left")
        .select("block", "node", "to", F.coalesce("enters", F.lit(False)).alias("enters"))
        .groupBy("block")
        .applyInArrow(_mark_starts, "_idx bigint, _start bigint")
    )
    numbered = global_exclusive_sum(
        placed.join(starts, "_idx").select(*entries.columns, "_start"), ["year", "name"], "_start", "_starts_before"
    )
    return numbered.select(
        *entries.columns, (F.col("_starts_before") + F.col("_start") - 1).cast("bigint").alias("chunk_id")
    )


def chunk_balance(entries: DataFrame, targets: Sequence[int]) -> DataFrame:
    """How full the chunks of both modes are, for each target size in bytes.

    One row per ``target, mode, chunk_id`` with its files, bytes, share of the
    target, and the standard deviation of bytes over all chunks cut that way.
    """
    chunks = None
    for target in targets:
        for mode, assign in (("prefix", assign_chunks_prefix), ("greedy", assign_chunks_greedy)):
            cut = assign(entries, target).groupBy("chunk_id").agg(
                F.count("*").alias("files"), F.sum(F.coalesce("size", F.lit(0))).alias("bytes")
            ).select(F.lit(target).cast("bigint").alias("target"), F.lit(mode).alias("mode"), "*")
            chunks = cut if chunks is None else chunks.unionByName(cut)
    spread = chunks.groupBy("target", "mode").agg(F.stddev_pop("bytes").alias("spread"))
    return chunks.join(spread, ["target", "mode"]).select(
        "target", "mode", "chunk_id", "files", "bytes", (F.col("bytes") / F.col("target")).alias("fill"), "spread"
    )
