"""Near-duplicate documents by SimHash fingerprints of 64 bits.

A bit of the fingerprint is set if it is set in over half the hashes of the text's runs
of three words. Texts are linked if their fingerprints differ in at most three bits, and
linked texts form one component.

To find the links without comparing all fingerprints, each is cut into segments and
mapped to the number of bits set in each segment. The Manhattan distance of two
such points is never more than the number of bits in which the fingerprints differ.
Of two linked fingerprints, one half of the segments is therefore at distance 0 or 1, and
one quarter of that half has equal bits. So a fingerprint travels to four places, one for
the bits of each quarter, and not to every cell. The points of the quarter beside it lie on
a grid there: a fingerprint goes to its own cell and to the neighbours with one bit more, and
linked ones share a cell. All fingerprints that meet in a cell are verified bit by bit.

Equal fingerprints are one from the start. Of the links in a cell only so many are kept
as hold its components together, so that a large group of copies gives as many links as
it has members. Places with over ``BLOCK_FINGERPRINTS`` are dealt into blocks, and each two
blocks meet in one task.

Only ASCII capitals are folded and only ASCII white space separates words. A text of
fewer than three words is one run, and one without words, or null, has fingerprint 0,
linked like any other. Repeated rows and rows without an id each get a result; a component
of rows without ids has none. An empty table gives no row. Columns other than the id
and the text are never read.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.components import components
from stowage.llm.storage import stage
from stowage.session import read_table, ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Bits of a segment; a quarter of a fingerprint has 8 of them.
SEGMENT_BITS = 2
QUARTER_BITS = 16
#: Fingerprints of a place that one task compares with as many others.
BLOCK_FINGERPRINTS = 20_000


def shingle_hashes(text: Column) -> Column:
    """The XXH64 hash of each run of three words of ``text``."""
    space = " \t\n\x0b\x0c\r"
    folded = F.translate(F.btrim(F.coalesce(text, F.lit("")), F.lit(space)), string.ascii_uppercase, string.ascii_lowercase)

    def runs(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        run = lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
        return F.transform(F.sequence(F.lit(0), last), run)

    # As the element of an array the words are split once, not once for each run.
    hashes = F.transform(F.array(F.split(folded, r"[\x20\x09-\x0D]+")), runs)[0]
    return F.when(folded == "", F.array().cast("array<long>")).otherwise(hashes)


def _majorities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of ``sizes`` hashes the bits set in over half of them."""
    # Eight counters of a byte each in one word: the bits of a byte are added at once.
    lanes = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1, bitorder="little").copy().view("u8")[:, 0]
    counts = np.zeros((len(sizes), 64), "i8")
    owner = np.repeat(np.arange(len(sizes)), sizes)
    nth = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for low in range(0, len(hashes), 1 << 18):
        part = slice(low, low + (1 << 18))
        # A counter holds up to 255 hashes.
        starts = np.flatnonzero((np.diff(owner[part], prepend=-1) != 0) | (nth[part] % 255 == 0))
        added = np.add.reduceat(lanes[hashes[part].view("u1").reshape(-1, 8)], starts, axis=0)
        np.add.at(counts, owner[part][starts], added.view("u1").reshape(-1, 64))
    bits = np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little")
    return bits.view("i8")[:, 0]


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            found = _majorities(hashes.flatten().to_numpy(), hashes.value_lengths().to_numpy().astype("i8"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    hashed = docs.select(F.col("doc_id").cast("long"), shingle_hashes(F.col("text")).alias("hashes"))
    return hashed.mapInArrow(run, "doc_id long, fingerprint long")


def grid(distinct: DataFrame) -> DataFrame:
    """The four ``place`` rows of each distinct ``fingerprint``: the number of a quarter, and above it that quarter's bits."""
    bits = lambda quarter: F.shiftrightunsigned("fingerprint", QUARTER_BITS * quarter).bitwiseAND(2**QUARTER_BITS - 1)
    places = F.array(*(bits(quarter) * 4 + quarter for quarter in range(4)))
    return distinct.select(F.explode(places).alias("place"), "fingerprint")


def _cells(places: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of the fingerprints of each place, in order, and the fingerprint in each.

    ``places`` are in order, and their two lowest bits hold the number of the quarter that is equal.
    """
    odd, segment = np.uint64(0x5555), np.uint64(SEGMENT_BITS)
    beside = (places.view("u8") & np.uint64(3)) ^ np.uint64(1)  # the other quarter of the same half
    quarter = points >> (beside * np.uint64(QUARTER_BITS))
    own = (quarter & odd) + ((quarter >> np.uint64(1)) & odd)  # bits set in each segment
    nth = np.cumsum(np.diff(places, prepend=places[:1]) != 0).astype("u8") << np.uint64(QUARTER_BITS)
    at, cells = [np.arange(len(points))], [nth | own]
    for i in range(QUARTER_BITS // SEGMENT_BITS):
        shift = segment * np.uint64(i)
        room = np.flatnonzero((own >> shift) & np.uint64(3) < SEGMENT_BITS)
        at.append(room)
        cells.append((nth | own)[room] + (np.uint64(1) << shift))
    at, cells = np.concatenate(at), np.concatenate(cells)
    order = np.argsort(cells, kind="stable")
    return cells[order].view("i8"), points[at[order]]


def _links(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever the close pairs among ``points`` connect.

    Each point is compared with those that no link has reached yet, so a group of
    close ones takes few comparisons.
    """
    rest = points
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached:
            point = reached.pop()
            near = np.bitwise_count(rest ^ point) <= MAX_BITS
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), point), found
                reached.extend(found)


def close_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all ``distinct`` fingerprints that ``MAX_BITS`` or fewer bits tell apart."""
    placed = grid(distinct)
    sizes = placed.groupBy("place").agg(F.count("*").alias("points")).where(F.col("points") > BLOCK_FINGERPRINTS)
    crowded = sizes.select("place", F.ceil(F.col("points") / BLOCK_FINGERPRINTS).alias("blocks"))
    pair = F.least("block", "other") * 2**18 + F.greatest("block", "other") * 2**40  # above the 18 bits of a place
    met = (
        placed.join(F.broadcast(crowded), "place", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("blocks = 1 or block != other")
        .select((F.col("place") + pair).alias("place"), "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link(cells: np.ndarray, points: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.diff(cells, prepend=~cells[:1]))
            sizes = np.diff(starts, append=len(cells))
            found = []
            small = np.repeat(sizes <= 16, sizes)
            for step in range(1, min(16, int(sizes.max(initial=0)))):  # the pairs of all small cells at once
                near = small[step:] & (cells[step:] == cells[:-step]) & (np.bitwise_count(points[step:] ^ points[:-step]) <= MAX_BITS)
                found.append((points[:-step][near], points[step:][near]))
            for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
                found.extend(_links(points[start : start + size]))
            if found:
                a, b = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a.view("i8")), pa.array(b.view("i8"))], ["a", "b"])

        held = [np.zeros(0, "i8"), np.zeros(0, "u8")]
        for batch in batches:
            columns = batch.column("place").to_numpy(), batch.column("fingerprint").to_numpy().view("u8")
            held = [np.concatenate(pair) for pair in zip(held, columns)]
            if len(held[0]):  # the last place may go on in the next batch
                last = int(np.searchsorted(held[0], held[0][-1]))
                yield from link(*_cells(*(x[:last] for x in held)))
                held = [x[last:] for x in held]
        yield from link(*_cells(*held))

    together = met.repartition("place").sortWithinPartitions("place")
    return together.mapInArrow(compare, "a long, b long").distinct()


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of the component, of each row of ``docs``."""
    rows = stage(fingerprints(docs), "fingerprints")
    distinct = stage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(close_links(distinct)).withColumnRenamed("node", "fingerprint")
    distinct = stage(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-roots")
    least = distinct.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stage(distinct.join(least, "root").select("fingerprint", "component_id"), "named-components")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and component of every document."""
    return link_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
