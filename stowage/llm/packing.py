"""Packing: concatenate all documents and cut them into windows of one length.

The first pass tokenizes each document once and stores the ids with the
partition they came from and their offset in it. The partitions' totals, one
row per partition, give every partition its place in one global run of tokens.
The second pass cuts each document where a window ends. A document that crosses
the edge of a window leaves a boundary piece on either side, so no task needs
its neighbour's tokens, and only the very last window is not full.

A null text counts as empty: such a document is its end token alone. Repeated
rows are packed as often as they occur. An empty table gives no piece. Columns
other than ``doc_id`` and ``text`` are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.byte_bpe import merge_bytes
from stowage.llm.rank_files import SPLIT_PATTERN, read_ranks, vocabulary_file
from stowage.llm.storage import stage
from stowage.session import read_table, ship_by_value

ship_by_value(__name__)

SEQUENCE_TOKENS = 1024
#: The id that ends every document.
END_OF_DOCUMENT = 0

_TOKENIZED = "doc_id long, part int, part_start long, doc_tokens long, ids binary"
_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def tokenize(docs: DataFrame, ranks: dict[bytes, int], end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Each document's ids as little-endian unsigned 32-bit integers, and its place.

    Special tokens' names in a text are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # its pattern engine gives up on very long runs of white space
                pieces = (piece.encode() for piece in regex.findall(SPLIT_PATTERN, text))
                ids = ([ranks[p]] if p in ranks else merge_bytes(p, ranks) for p in pieces)
                return np.fromiter((i for found in ids for i in found), "<u4")

        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):  # bounds the ids held at a time
                some = batch.slice(low, 1000)
                ids, starts, counts = [], [], []
                for text in some.column("text"):
                    tokens = encode(text.as_py() or "")
                    ids.append(tokens.astype("<u4").tobytes() + end_id.to_bytes(4, "little"))
                    starts.append(place)
                    counts.append(len(tokens) + 1)
                    place += len(tokens) + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "part", "part_start", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _TOKENIZED)


def cut(tokenized: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of stored documents, each within one window of the global run."""
    # One row per partition of the first pass: some hundred thousand at 100 TB.
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                first = some.column("first").to_numpy()
                count = some.column("doc_tokens").to_numpy()
                pieces = (first + count - 1) // sequence_tokens - first // sequence_tokens + 1
                row = np.repeat(np.arange(some.num_rows), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = first[row] // sequence_tokens + nth
                begin = np.maximum(sequence * sequence_tokens, first[row])
                end = np.minimum((sequence + 1) * sequence_tokens, first[row] + count[row])
                start = begin - first[row]
                ids = some.column("ids")
                held, cuts = -1, []
                for r, a, b in zip(row.tolist(), (4 * start).tolist(), (4 * (end - first[row])).tolist()):
                    if r != held:
                        held, whole = r, memoryview(ids[r].as_buffer())
                    cuts.append(bytes(whole[a:b]))
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id").take(pa.array(row)),
                        pa.array(start),
                        pa.array(end - begin),
                        pa.array(count[row]),
                        pa.array(sequence),
                        pa.array(begin - sequence * sequence_tokens),
                        pa.array(cuts, pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return (
        tokenized.join(F.broadcast(places), "part")
        .select("doc_id", "doc_tokens", "ids", (F.col("first") + F.col("part_start")).alias("first"))
        .mapInArrow(run, _PIECES)
    )


def pack(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Pack ``docs``: one row per piece, with its ids and its place in a sequence.

    Reading a sequence's pieces in order of ``offset`` gives the sequence.
    """
    ranks = read_ranks(ranks_path or vocabulary_file("byte_bpe_50k.tiktoken"))
    return cut(stage(tokenize(docs, ranks), "tokenized-documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return pack(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
