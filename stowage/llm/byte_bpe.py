"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. The first tier is a minimal perfect hash over
the vocabulary: a pre-token that is a token itself is resolved by one probe
and one comparison. The second tier merges the bytes of any other pre-token:
the bytes form a linked list, and a heap gives the pair of lowest rank next,
so a pre-token of n bytes costs n log n steps whatever its length.

A null text counts as empty and has no ids. Repeated rows each get their ids.
Columns beside the text stay as they are; an input column with the name of an
output column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.rank_files import SPLIT_PATTERN, read_ranks, vocabulary_file
from stowage.session import read_table, ship_by_value

ship_by_value(__name__)

#: Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def perfect_hash(tokens: list[bytes]) -> tuple[list[int], list[int]]:
    """A minimal perfect hash of ``tokens``: bucket seeds, and a token's index by slot.

    Buckets are placed from the largest to the smallest. A bucket of several
    tokens looks for a seed that sends them all to free slots; a bucket of one
    takes a free slot outright, stored as a negative number.
    """
    n = len(tokens)
    buckets: dict[int, list[int]] = {}
    for i, token in enumerate(tokens):
        buckets.setdefault(xxhash.xxh3_64_intdigest(token, 0) % n, []).append(i)
    seeds, slots = [0] * n, [-1] * n
    ordered = sorted(buckets.items(), key=lambda x: -len(x[1]))
    single = next((k for k, (_, held) in enumerate(ordered) if len(held) == 1), len(ordered))
    for bucket, held in ordered[:single]:
        seed = 1
        while True:
            found = {xxhash.xxh3_64_intdigest(tokens[i], seed) % n for i in held}
            if len(found) == len(held) and all(slots[s] < 0 for s in found):
                break
            seed += 1
        seeds[bucket] = seed
        for i in held:
            slots[xxhash.xxh3_64_intdigest(tokens[i], seed) % n] = i
    free = (s for s in range(n) if slots[s] < 0)
    for bucket, (i,) in ordered[single:]:
        slot = next(free)
        seeds[bucket], slots[slot] = -slot - 1, i
    return seeds, slots


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of ``word`` after merging its lowest-ranked pairs first."""
    n = len(word)
    parts: list[bytes | None] = [word[i : i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        rank = ranks.get(word[i : i + 2])
        if rank is not None:
            heap.append((rank, i, 2))
    heapify(heap)
    while heap:
        _, i, size = heappop(heap)
        left, j = parts[i], after[i]
        if left is None or j >= n or len(left) + len(parts[j]) != size:
            continue  # one of the two has been merged since
        parts[i], parts[j] = left + parts[j], None
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            rank = ranks.get(parts[i] + parts[k])
            if rank is not None:
                heappush(heap, (rank, i, size + len(parts[k])))
        h = before[i]
        if h >= 0:
            rank = ranks.get(parts[h] + parts[i])
            if rank is not None:
                heappush(heap, (rank, h, size + len(parts[h])))
    return [ranks[part] for part in parts if part is not None]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the text's token ids as little-endian unsigned 32-bit integers."""
    tokens = list(ranks)
    table = perfect_hash(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (seeds, slots), n, hashed = table, len(tokens), xxhash.xxh3_64_intdigest
        split = regex.compile(SPLIT_PATTERN).findall

        def resolve(piece: str) -> bytes:
            word = piece.encode()
            seed = seeds[hashed(word, 0) % n]
            token = tokens[slots[-seed - 1 if seed < 0 else hashed(word, seed) % n]]
            found = [ranks[token]] if token == word else merge_bytes(word, ranks)
            return np.array(found, "<u4").tobytes()

        class Known(dict):
            def __missing__(self, piece: str) -> bytes:
                self[piece] = found = resolve(piece)
                return found

        known = Known()
        for batch in batches:
            encoded = []
            for value in batch.column(text):
                if len(known) > REMEMBERED:
                    known.clear()
                encoded.append(b"".join(map(known.__getitem__, split(value.as_py() or ""))))
            kept = [c for c in batch.schema.names if c != ids]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(encoded, pa.binary())], [*kept, ids]
            )

    kept = [f for f in docs.schema.fields if f.name != ids]
    schema = type(docs.schema)(kept).add(ids, "binary")
    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the bytes that the ids stand for."""
    size = max(ranks.values()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        for batch in batches:
            texts = [
                b"".join(map(tokens.__getitem__, np.frombuffer(value.as_buffer(), "<u4").tolist()))
                for value in batch.column(ids)
            ]
            kept = [c for c in batch.schema.names if c != decoded]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.binary())], [*kept, decoded]
            )

    kept = [f for f in encoded.schema.fields if f.name != decoded]
    return encoded.mapInArrow(run, type(encoded.schema)(kept).add(decoded, "binary"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids, and of what they decode to."""
    ranks = read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, ranks).drop("text"), ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
