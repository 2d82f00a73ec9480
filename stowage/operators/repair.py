"""Restoring damaged and missing files of stored copies from one another."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.transfer import _leaves_root, _place, _read_blocks
from stowage.session import ship_by_value
from stowage.sources.store import open_root

ship_by_value(__name__)


def recorded_checksums(log: DataFrame) -> DataFrame:
    """The MD5 that the ledgers last recorded for each ``year, name``, over all runs."""
    last = F.max(F.struct("logged_at", "md5sum"))["md5sum"].alias("recorded")
    return log.where("md5sum is not null").groupBy("year", "name").agg(last)


def plan_repair(recorded: DataFrame, digests: DataFrame, copies: Mapping[str, str], repaired: tuple[str, ...]) -> DataFrame:
    """The state of each recorded file in the ``repaired`` copies, and the first copy that can restore it.

    ``digests`` hold ``root, key, md5sum`` of the files in all ``copies``, whose order is that
    of preference.
    """
    held = digests.groupBy("key").agg(
        *(F.max(F.when(F.col("root") == root, F.col("md5sum"))).alias(f"_{name}") for name, root in copies.items())
    )
    key = F.concat_ws("/", F.lpad(F.col("year").cast("string"), 4, "0"), "name")
    files = recorded.withColumn("key", key).join(held, "key", "left")
    whole = F.coalesce(*(F.when(F.col(f"_{name}") == F.col("recorded"), F.lit(name)) for name in copies))
    rows = F.explode(F.array(*(F.struct(F.lit(name).alias("copy"), F.col(f"_{name}").alias("stored")) for name in repaired)))
    state = F.when(F.col("held.stored").isNull(), "missing").when(F.col("held.stored") == F.col("recorded"), "intact").otherwise("damaged")
    found = files.select("year", "name", "key", "recorded", whole.alias("whole"), rows.alias("held"))
    return found.select(
        "held.copy", "year", "name", "key", "recorded", state.alias("state"),
        F.when(state != "intact", F.col("whole")).alias("restored_from"),
    )


def restore(plan: DataFrame, copies: Mapping[str, str]) -> DataFrame:
    """Write the files of ``plan`` anew that another copy can restore, and check each as it is stored.

    A file is replaced only by a whole one. One whose name would leave its folder is left alone.
    """
    copies = dict(copies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        opened = {name: open_root(root) for name, root in copies.items()}
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["restored_from"] is None:
                    continue
                if _leaves_root(row["name"]):
                    row["restored_from"] = None
                    continue
                (source, source_base), (target, base) = opened[row["restored_from"]], opened[row["copy"]]
                _place(target, base, row["key"], _read_blocks(source, f"{source_base}/{row['key']}"))
                digest = hashlib.md5()
                for block in _read_blocks(target, f"{base}/{row['key']}"):
                    digest.update(block)
                if digest.hexdigest() != row["recorded"]:
                    raise OSError(f"{row['copy']}/{row['key']} was not stored as it was read")
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    tasks = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    done = plan.repartition(tasks, "copy", "key").mapInArrow(run, plan.schema)
    return done.select("copy", "year", "name", "state", "restored_from")
