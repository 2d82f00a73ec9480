"""Compression of vectors to one byte per part, with codebooks learned by Lloyd's method.

A vector is cut into equal parts, and each part is written as the index of the
nearest of 256 entries in the codebook of its position. Each round assigns the
parts and moves every entry to the mean of its parts. Between rounds a part keeps
its entry and the exact distance to it. If that entry did not move, no other unmoved
entry can have become nearer, so the part is compared with the moved entries only;
all other parts are compared with the whole codebook. The result is the same as
with a full comparison, lower indexes winning ties.

Components are scaled to whole numbers, so distances and means are exact and do
not depend on how the rows are dealt out. A round is one pass over the vectors, which
also adds up the parts of each entry; only these sums, whose size is that of the
codebooks, reach the driver.

A vector that is null, or holds a null, non-finite or huge component (2**24 or more
after scaling), takes no part. Shorter vectors count as filled up with zeros, also
to a multiple of the number of parts. Rows without an id are coded, and come last
when the first entries are chosen. Repeated rows each get their code. With fewer
vectors than entries the codebooks are smaller. An empty table gives no row.
Columns other than the id, the vector and the label are never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.storage import stage
from stowage.session import read_table, ship_by_value

ship_by_value(__name__)

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components from this size on could overflow a distance.
LIMIT = 1 << 24
#: Vectors compared with the entries at a time.
BLOCK_VECTORS = 2048


def scaled(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and the whole numbers of each usable ``vector``."""
    number = lambda x: F.floor(x.cast("double") * scale)
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LIMIT)
    usable = vectors.where(F.col("vector").isNotNull()).where(F.forall("vector", fits))
    return usable.select("id", "label", F.transform("vector", lambda x: number(x).cast("int")).alias("vector"))


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each part to each entry."""
    width = parts.shape[1]
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    # A product of doubles is fast, and exact while every sum stays below 2 ** 53.
    kind = "f8" if 4.0 * width * float(largest) ** 2 < 2**53 else "i8"
    x, y = parts.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype("i8")


def nearest(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of ``parts``, and its distance.

    ``code`` and ``distance`` were right before the entries in ``moved`` changed; a
    code of -1 stands for none yet.
    """
    code, distance = code.copy(), distance.copy()
    stayed = (code >= 0) & ~moved[code]
    rest = np.flatnonzero(~stayed)
    if len(rest):
        found = _distances(parts[rest], entries)
        code[rest] = found.argmin(1)
        distance[rest] = found[np.arange(len(rest)), code[rest]]
    active, held = np.flatnonzero(moved), np.flatnonzero(stayed)
    if len(active) and len(held):
        found = _distances(parts[held], entries[active])
        best = found.argmin(1)
        least, index = found[np.arange(len(held)), best], active[best]
        nearer = (least < distance[held]) | ((least == distance[held]) & (index < code[held]))
        code[held[nearer]], distance[held[nearer]] = index[nearer], least[nearer]
    return code, distance


def assign(coded: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``coded`` with the entries nearest to its parts now, and rows that hold only ``sums``.

    Each partition gives one such row: the sum of the parts of every entry, component
    by component, and then their number.
    """
    count, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, entries, width + 1), "i8")
        schema = None
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(low, BLOCK_VECTORS)
                n = block.num_rows
                kinds = [pa.int64(), block.schema.field("label").type, ints, ints, longs, longs]
                schema = pa.schema(list(zip(names, kinds)))
                vectors = np.zeros((n, count * width), "i8")
                sizes = block.column("vector").value_lengths().to_numpy()
                vectors[np.arange(count * width) < sizes[:, None]] = block.column("vector").flatten().to_numpy()
                codes = block.column("codes").flatten().to_numpy().reshape(n, count)
                distances = block.column("distances").flatten().to_numpy().reshape(n, count)
                new_codes, new_distances = np.empty((n, count), "i4"), np.empty((n, count), "i8")
                for part in range(count):
                    own = vectors[:, part * width : (part + 1) * width]
                    code, distance = nearest(own, codebooks[part], moved[part], codes[:, part], distances[:, part])
                    new_codes[:, part], new_distances[:, part] = code, distance
                    np.add.at(sums[part], code, np.column_stack([own, np.ones(n, "i8")]))
                offsets = np.arange(n + 1, dtype="i4") * count
                lists = lambda x: pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1)))
                own = [block.column("id"), block.column("label"), block.column("vector").cast(ints)]
                yield pa.RecordBatch.from_arrays([*own, lists(new_codes), lists(new_distances), pa.nulls(n, longs)], schema=schema)
        if schema is not None:
            own = [pa.nulls(1, field.type) for field in list(schema)[:-1]]
            yield pa.RecordBatch.from_arrays([*own, pa.array([sums.reshape(-1)], longs)], schema=schema)

    names = ["id", "label", "vector", "codes", "distances", "sums"]
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    kind = coded.schema["label"].dataType.simpleString()
    schema = f"id long, label {kind}, vector array<int>, codes array<int>, distances array<long>, sums array<long>"
    return coded.select(names[:-1]).mapInArrow(run, schema)


def learn(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[np.ndarray, DataFrame]:
    """The codebooks, by part and entry, and ``id``, ``label``, ``codes`` and ``distances`` of each vector.

    ``vectors`` have an ``id``, a ``label`` and whole numbers as ``vector``.
    """
    vectors = stage(vectors, "scaled-vectors")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    codebooks = np.zeros((parts, len(first), width), "i8")
    for i, row in enumerate(first):
        codebooks[:, i] = np.pad(np.array(row.vector, "i8"), (0, parts * width - len(row.vector))).reshape(parts, width)
    none = F.array_repeat(F.lit(-1), parts)
    coded = vectors.select("id", "label", "vector", none.alias("codes"), none.cast("array<long>").alias("distances"))
    moved = np.ones(codebooks.shape[:2], bool)
    for last in [False] * rounds + [True]:
        coded = stage(assign(coded, codebooks, moved), "vector-codes")
        if not last:
            new = _means(coded, codebooks)
            moved, codebooks = (new != codebooks).any(2), new
        coded = coded.where("codes is not null")
    return codebooks, coded.drop("vector", "sums")


def _means(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry's mean of its parts, rounded down; an entry without parts stays."""
    parts, entries, width = codebooks.shape
    sums = np.zeros((parts, entries, width + 1), "i8")
    added = coded.where("sums is not null").select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    for row in added.collect():  # as many as the codebooks have components
        sums.reshape(-1)[row["at"]] = row["n"]
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def compress(vectors: DataFrame) -> DataFrame:
    """``id``, ``label``, ``code`` in hex and squared ``error`` of each vector, and the codebooks' digest."""
    codebooks, coded = learn(scaled(vectors))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    hexes: Column = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.select(
        "id",
        "label",
        F.array_join(hexes, "").alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d).alias("error"),
        F.lit(digest).alias("codebooks_sha256"),
    )


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of its label."""
    table = read_table(spark, tables_dir, "embeddings")
    coded = stage(compress(table.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))), "vector-errors")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256"
    )
