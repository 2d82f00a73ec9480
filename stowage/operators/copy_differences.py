"""How the two copies of a file differ.

Only the files whose digests differ are read as text. Their lines are counted by a
distributed aggregate, so a long file is no single task's work there; the place of the
first difference takes one pass over both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.session import ship_by_value

ship_by_value(__name__)


def equal_bytes(left: bytes, right: bytes) -> int:
    """The number of bytes before the first difference."""
    shorter = min(len(left), len(right))
    for low in range(0, shorter, 1 << 20):
        high = min(low + (1 << 20), shorter)
        if left[low:high] != right[low:high]:
            differ = np.frombuffer(left, "u1", high - low, low) != np.frombuffer(right, "u1", high - low, low)
            return low + int(differ.argmax())
    return shorter


def _parting_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, relations = [], []
        for left, right in zip(batch.column("primary"), batch.column("replica")):
            left, right = left.as_buffer().to_pybytes(), right.as_buffer().to_pybytes()
            places.append(equal_bytes(left, right))
            relations.append("replica_cut" if places[-1] == len(right) else "primary_cut" if places[-1] == len(left) else "changed")
        columns = [batch.column("year"), batch.column("name"), pa.array(places, pa.int64()), pa.array(relations, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["year", "name", "equal_bytes", "relation"])


def copy_differences(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """One row per ``year, name`` that both copies hold with unequal ``text``.

    Of the lines, each copy's repeats count as often as the other copy has them too;
    the rest is only in one copy. A copy is ``cut`` if the other begins with its whole text.
    """
    key = ["year", "name"]
    digest = lambda files, name: files.select(*key, F.md5(F.col("text").cast("binary")).alias(name))
    differing = digest(primary, "left").join(digest(replica, "right"), key).where("left != right").select(*key)
    side = lambda files, name: files.join(differing, key, "left_semi").select(*key, F.col("text").alias(name))
    pairs = side(primary, "primary").join(side(replica, "replica"), key)

    def lines(text: str) -> Column:
        # What follows the last line end is a line only if it is not empty.
        pieces = F.split(text, "\n")
        return F.when(F.col(text).endswith("\n") | (F.col(text) == ""), F.slice(pieces, F.lit(1), F.size(pieces) - 1)).otherwise(pieces)

    held = F.explode(F.array(*(F.struct(F.lit(n).alias("n"), lines(text).alias("lines")) for n, text in enumerate(("primary", "replica")))))
    counted = (
        pairs.select(*key, held.alias("side"))
        .select(*key, "side.n", F.explode_outer("side.lines").alias("line"))
        .groupBy(*key, "line")
        .agg(F.count_if(F.expr("n = 0 and line is not null")).alias("left"), F.count_if(F.expr("n = 1 and line is not null")).alias("right"))
    )
    common = F.least("left", "right")
    shared = counted.groupBy(*key).agg(
        F.sum(common).alias("common_lines"),
        F.sum(F.col("left") - common).alias("primary_only"),
        F.sum(F.col("right") - common).alias("replica_only"),
    )
    stored = pairs.select(*key, F.col("primary").cast("binary"), F.col("replica").cast("binary"))
    parting = stored.mapInArrow(_parting_batches, "year int, name string, equal_bytes bigint, relation string")
    return parting.join(shared, key).select(*key, "equal_bytes", "common_lines", "primary_only", "replica_only", "relation")
