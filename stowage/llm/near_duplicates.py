"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is the bag of its runs of five lower-case words. A shingle weighs its
count in the document times a damped inverse document frequency, so passages
that many documents share say less. Improved consistent weighted sampling draws
48 samples a document; two documents agree on a sample with a probability equal
to their weighted Jaccard similarity. Twelve bands of four samples give the
candidates, and the similarity of each candidate is then computed in full.

Documents with the same words are one text from the start. In a bucket of any
size each text is first compared with one leader, the text that shares the most
buckets with others, which in a group of edited copies is the one closest to
all. Texts that differ from their leader meet again under a new leader. That joins
large groups in little work. What is left are buckets of texts that share much, such as a
long passage, but are mostly no near copies. Only their texts get a second signature of
512 samples, which tells a similarity of 0.7 from 0.8. With it every remaining pair of a
bucket is compared, and in full if the two agree enough and no other pair has joined them.

A null or empty text has no words; such documents form one group. A text of
fewer than five words is one shingle. Repeated rows are copies of one text. An
empty table gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.components import components
from stowage.llm.storage import discard, keep_rows, number_rows, settle, stage
from stowage.session import read_table, ship_by_value

ship_by_value(__name__)

SIMILARITY = 0.8
SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 12, 4
#: Pairs that agree on a smaller share of samples are below the similarity by over four deviations.
MIN_AGREEMENT = 0.55
#: How often the texts that differ from their bucket's leader choose another one
#: before all remaining pairs are compared.
LEADERS = 3
#: Samples of the second signature, and how far below the similarity two texts may agree:
#: about three deviations, so one pair in some hundred at the very similarity is lost.
LONG_SAMPLES, LONG_SLACK = 512, 0.05
#: Texts of a bucket that one task compares with as many others.
BLOCK_TEXTS = 5_000
#: Words of such a block, which a task holds: 80 MB.
BLOCK_WORDS = 20_000_000
#: Document frequencies are counted in this many hashed buckets: 4 MB at any corpus size.
#: Unrelated shingles add about one document in 2,000 to a bucket's share.
FREQUENCY_BUCKETS = 1 << 20
#: The weight of a shingle that every document holds; one in a single document weighs 1.
LEAST_WEIGHT = 0.8

_SLICES = 16
_SAMPLES = BANDS * BAND_SAMPLES


def _shingles(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of up to 4,096 documents: document, 52-bit hash and count."""
    sizes = words.value_lengths().to_numpy().astype("i8")
    flat = words.flatten().to_numpy().astype("i8").view("u8")
    document = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(flat))
    padded = np.zeros(len(flat) + SHINGLE_WORDS * len(sizes), "u8")
    padded[at + SHINGLE_WORDS * document] = flat + np.uint64(1)
    nth = at - (np.cumsum(sizes) - sizes)[document]
    starts = nth < np.maximum(sizes - SHINGLE_WORDS + 1, 1)[document]
    document = document[starts]
    first = at[starts] + SHINGLE_WORDS * document
    shingle = np.zeros(len(first), "u8")
    for i in range(SHINGLE_WORDS):
        shingle = (shingle + padded[first + i]) * np.uint64(0x9E3779B97F4A7C15)
        shingle ^= shingle >> np.uint64(29)
    key = np.sort((document.astype("u8") << np.uint64(52)) | (shingle >> np.uint64(12)))
    new = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    count = np.diff(new, append=len(key))
    key = key[new]
    return (key >> np.uint64(52)).astype("i8"), key & np.uint64((1 << 52) - 1), count


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            yield batch.slice(low, 500)


def word_hashes(docs: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, a 128-bit key of the words, and a hash of each word."""
    space = r"[\x20\x09-\x0D]+"
    text = F.btrim(F.lower(F.coalesce("text", F.lit(""))), F.lit(" \t\n\x0b\x0c\r"))
    words = F.transform(F.split(text, space), lambda w: F.hash(w))
    return docs.select("_row", "doc_id", words.alias("words")).select(
        "_row", "doc_id", F.xxhash64("words").alias("key"), F.xxhash64(F.lit(1), "words").alias("key2"), "words"
    )


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """The damped inverse document frequency of each hashed bucket of shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(FREQUENCY_BUCKETS, "i8"), 0
        for batch in _slices(batches):
            _, shingle, _ = _shingles(batch.column("words"))
            counts += np.bincount((shingle % np.uint64(FREQUENCY_BUCKETS)).astype("i8"), minlength=len(counts))
            rows += batch.num_rows
        if rows:
            part = TaskContext.get().partitionId() % 1024
            small = np.uint16 if counts.max() < 1 << 16 else np.int64
            parts = [x.astype(small).tobytes() for x in np.split(counts, _SLICES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * _SLICES), pa.array(range(_SLICES)), pa.array(parts, pa.binary())],
                ["part", "slice", "counts"],
            )

    def add(table: pa.Table) -> pa.Table:
        size = FREQUENCY_BUCKETS // _SLICES
        total = np.zeros(size, "i8")
        for counts in table["counts"]:
            data = counts.as_buffer()
            total += np.frombuffer(data, "u2" if len(data) == 2 * size else "i8")
        return pa.table([table["part"][:1], table["slice"][:1], pa.array([total.tobytes()], pa.binary())], table.schema)

    schema = "part long, slice long, counts binary"
    # Two levels bound what one task adds up: a thousandth of the partitions, then a thousand sums.
    parts = texts.select("words").mapInArrow(count, schema).groupBy("part", "slice").applyInArrow(add, schema)
    sums = parts.groupBy("slice").applyInArrow(add, schema).orderBy("slice").collect()
    if not sums:
        return np.ones(FREQUENCY_BUCKETS, "f4")
    frequency = np.concatenate([np.frombuffer(x.counts, "i8") for x in sums])
    share = np.log(np.maximum(frequency, 1)) / np.log(max(texts.count(), 2))
    return (1 - (1 - LEAST_WEIGHT) * np.minimum(share, 1)).astype("f4")


def signatures(texts: DataFrame, weights: np.ndarray, count: int = _SAMPLES, seed: int = 7) -> DataFrame:
    """``_row`` and the document's consistent weighted samples, ``count`` integers."""
    log_weights = np.log(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Quantiles of Gamma(2, 1), by inverting its distribution function on a fine grid.
        grid = np.concatenate([np.geomspace(1e-6, 0.05, 4000), np.linspace(0.0501, 30, 60000)])
        gamma = np.interp((np.arange(65536) + 0.5) / 65536, 1 - np.exp(-grid) * (1 + grid), grid)
        step, log_start = gamma.astype("f4"), np.log(gamma).astype("f4")
        mixers = np.random.default_rng(seed).integers(1 << 62, size=count).astype("u8") * np.uint64(2) + np.uint64(1)
        for batch in _slices(batches):
            document, shingle, times = _shingles(batch.column("words"))
            log_weight = np.log(times).astype("f4") + log_weights[(shingle % np.uint64(FREQUENCY_BUCKETS)).astype("i8")]
            firsts = np.flatnonzero(np.diff(document, prepend=-1))
            out = np.zeros((len(firsts), count), "u4")
            chunks, low = [], 0  # whole documents, about 50,000 shingles at a time, to stay in cache
            while low < len(firsts):
                high = max(low + 1, int(np.searchsorted(firsts, firsts[low] + 50_000)))
                chunks.append((low, high))
                low = high
            for low, high in chunks:
                part = slice(firsts[low], firsts[high] if high < len(firsts) else len(shingle))
                some, log_some, begins = shingle[part], log_weight[part], firsts[low:high] - firsts[low]
                for i, mixer in enumerate(mixers):
                    x = some * mixer
                    x ^= x >> np.uint64(32)
                    x *= mixer
                    r = step[x >> np.uint64(48)]
                    shift = (x & np.uint64(0xFFFFFF)).astype("f4") * np.float32(2**-24)
                    t = np.floor(log_some / r + shift)
                    log_a = log_start[(x >> np.uint64(32)) & np.uint64(0xFFFF)] - r * (t - shift + np.float32(1))
                    rank = ((log_a + np.float32(128)) * np.float32(2**23)).astype("u8")
                    chosen = (x ^ (t.astype("i8").view("u8") * np.uint64(0x9E3779B1))) & np.uint64(0xFFFFFFFF)
                    out[low:high, i] = np.minimum.reduceat((rank << np.uint64(32)) | chosen, begins) & np.uint64(0xFFFFFFFF)
            flat = pa.array(out.view("i4").reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_row"),
                    pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype="i4") * count, flat),
                ],
                ["_row", "samples"],
            )

    return texts.select("_row", "words").mapInArrow(run, "_row long, samples array<int>")


def _similar(left: pa.ListArray, right: pa.ListArray, weights: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the weighted Jaccard similarity of each of up to 4,096 pairs of word lists is high enough."""

    def weighed(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        document, shingle, count = _shingles(words)
        weight = count * weights[(shingle % np.uint64(FREQUENCY_BUCKETS)).astype("i8")].astype("f8")
        return (document.astype("u8") << np.uint64(52)) | shingle, weight

    n = len(left)
    (left, left_weight), (right, right_weight) = weighed(left), weighed(right)
    _, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    document = (left >> np.uint64(52)).astype("i8")
    shared = np.bincount(document[at_left], np.minimum(left_weight[at_left], right_weight[at_right]), minlength=n)
    total = np.bincount(document, left_weight, minlength=n) + np.bincount(
        (right >> np.uint64(52)).astype("i8"), right_weight, minlength=n
    )
    return shared >= similarity * (total - shared)


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """The ``pairs`` of rows ``a``, ``b`` whose weighted Jaccard similarity is high enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = pa.array(_similar(batch.column("words_a"), batch.column("words_b"), weights, similarity))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(found), batch.column("b").filter(found)], ["a", "b"]
            )

    # Most texts are in no pair and need not be moved.
    texts = keep_rows(texts.select("_row", "words"), pairs.select(F.explode(F.array("a", "b")).alias("_row")))
    left = texts.select(F.col("_row").alias("a"), F.col("words").alias("words_a"))
    right = texts.select(F.col("_row").alias("b"), F.col("words").alias("words_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(run, "a long, b long")


def _joining_pairs(cell: pa.Table, weights: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Similar pairs of rows from the two blocks of ``cell``, each of which joins two groups.

    Pairs that agree on enough samples are compared in full, the likeliest first. Once a
    pair has joined two groups, their other pairs tell nothing new and are passed over.
    """
    block, row = cell["block"].to_numpy(), cell["_row"].to_numpy()
    _, group = np.unique(cell["root"].to_numpy(), return_inverse=True)
    words = cell["words"].combine_chunks()
    drawn = cell["samples"].combine_chunks().flatten().to_numpy().reshape(-1, LONG_SAMPLES)
    left, right = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
    columns = np.ascontiguousarray(drawn[right].T)
    for low in range(0, len(left), 256):
        some = left[low : low + 256]
        agreed = np.zeros((len(some), len(right)), "u2")
        for own, other in zip(drawn[some].T, columns):
            agreed += own[:, None] == other
        x, y = np.nonzero((agreed >= int((similarity - LONG_SLACK) * LONG_SAMPLES)) & (group[some, None] != group[right]))
        order = np.argsort(-agreed[x, y].astype("i4"), kind="stable")
        x, y = some[x[order]], right[y[order]]
        while len(x):
            found = _similar(words.take(pa.array(x[:500])), words.take(pa.array(y[:500])), weights, similarity)
            for a, b in zip(x[:500][found], y[:500][found]):
                if group[a] != group[b]:
                    group[group == group[b]] = group[a]
                    yield min(row[a], row[b]), max(row[a], row[b])
            x, y = x[500:], y[500:]
            apart = group[x] != group[y]
            x, y = x[apart], y[apart]


def remaining_links(
    members: DataFrame, texts: DataFrame, weights: np.ndarray, links: DataFrame, similarity: float
) -> DataFrame:
    """Links ``a``, ``b`` between all similar texts that share a bucket and that ``links`` do not join yet.

    A bucket is dealt into blocks, and each two blocks meet in one cell. A cell gives
    fewer links than it has texts, however many of its pairs are similar.
    """
    roots = components(links).withColumnRenamed("node", "_row")
    members = stage(
        members.select("bucket", "_row").join(roots, "_row", "left").withColumn("root", F.coalesce("root", "_row")),
        "bucket-groups",
    )
    # Two texts alone in a bucket have been compared, one being the leader.
    open_buckets = stage(
        members.groupBy("bucket")
        .agg(F.count("*").alias("texts"), F.min("root").alias("least"), F.max("root").alias("most"))
        .where("texts > 2 and least != most")
        .select("bucket"),
        "open-buckets",
    )
    members = stage(members.join(open_buckets, "bucket"), "open-members")
    texts = stage(keep_rows(texts.select("_row", "words"), members.select("_row")), "open-texts")
    size = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_WORDS)
    blocks = (
        members.join(texts.select("_row", F.size("words").alias("size")), "_row")
        .groupBy("bucket")
        .agg(F.ceil(size).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("_row"), "blocks").cast("int")
    cells = (
        members.join(stage(blocks, "bucket-blocks"), "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "block", "_row", "root"
        )
    )
    # The last byte of a sample is enough to compare it.
    last = F.transform("samples", lambda x: x.bitwiseAND(127).cast("tinyint"))
    samples = stage(signatures(texts, weights, LONG_SAMPLES, seed=11).select("_row", last.alias("samples")), "long-signatures")
    cells = cells.join(samples, "_row").join(texts, "_row").select("cell", "block", "_row", "root", "samples", "words")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            found = np.array([*_joining_pairs(pa.Table.from_batches(parts), weights, similarity)], "i8").reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        held = []
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            ends = [*np.flatnonzero(np.diff(cell)) + 1, len(cell)] if len(cell) else []
            low = 0
            for high in ends:
                if held and held[-1].column("cell")[0].as_py() != cell[low]:
                    yield joined(held)
                    held = []
                held.append(batch.slice(low, high - low))
                low = high
        if held:
            yield joined(held)

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(compare, "a long, b long").distinct()


def similar_links(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` between rows of distinct ``texts`` that join each near-duplicate group."""
    weights = shingle_weights(texts)
    samples = stage(signatures(texts, weights), "signatures")
    bands = F.array(
        *(
            F.xxhash64(F.lit(i), F.slice("samples", i * BAND_SAMPLES + 1, BAND_SAMPLES))
            for i in range(BANDS)
        )
    )
    buckets = samples.select("_row", F.explode(bands).alias("bucket"))
    shared = stage(buckets.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1"), "shared-buckets")
    members = stage(buckets.join(shared, "bucket"), "bucket-members")
    company = stage(members.groupBy("_row").agg(F.sum("texts").alias("company")), "bucket-company")
    members = everyone = stage(members.select("bucket", "_row").join(company, "_row"), "bucket-members")
    links = None
    for _ in range(LEADERS):
        leaders = stage(
            members.groupBy("bucket")
            .agg(F.max(F.struct("company", "_row")).alias("leader"), F.count("*").alias("texts"))
            .where("texts > 1")
            .select("bucket", F.col("leader._row").alias("b")),
            "bucket-leaders",
        )
        met = stage(
            members.withColumnRenamed("_row", "a").join(leaders, "bucket").where("a != b"), "bucket-pairs"
        )
        agreement = F.aggregate(
            F.zip_with("samples", "samples_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x
        )
        likely = stage(
            met.select("a", "b")
            .distinct()
            .join(samples.withColumnRenamed("_row", "a"), "a")
            .join(samples.select(F.col("_row").alias("b"), F.col("samples").alias("samples_b")), "b")
            .where(agreement >= int(MIN_AGREEMENT * _SAMPLES))
            .select("a", "b"),
            "likely-pairs",
        )
        found = stage(similar_pairs(likely, texts, weights, similarity), "similar-pairs")
        links = found if links is None else links.union(found)
        members = stage(
            met.join(found, ["a", "b"], "left_anti").select("bucket", F.col("a").alias("_row"), "company"),
            "bucket-members",
        )
    return links.union(stage(remaining_links(everyone, texts, weights, links, similarity), "remaining-links"))


def group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The group of each row of ``docs``, which carries ``_row``.

    ``group_id`` is the smallest ``doc_id`` of the group, ``kept`` marks the one
    row that stands for it, and ``same_text`` counts the rows with the same words.
    """
    hashed = stage(word_hashes(docs), "word-hashes")
    keys = stage(hashed.select("_row", "doc_id", "key", "key2"), "text-keys")
    texts = stage(keys.groupBy("key", "key2").agg(F.min("_row").alias("text"), F.count("*").alias("same_text")), "texts")
    distinct = stage(keep_rows(hashed.select("_row", "words"), texts.select(F.col("text").alias("_row"))), "distinct-texts")
    discard(hashed)
    roots = settle(lambda: components(similar_links(distinct, similarity)), "near-copies")
    discard(distinct)
    texts = stage(
        texts.join(roots.withColumnRenamed("node", "text"), "text", "left").select(
            "key", "key2", "same_text", F.coalesce("root", "text").alias("root")
        ),
        "text-groups",
    )
    rows = stage(keys.join(texts, ["key", "key2"]).select("_row", "doc_id", "same_text", "root"), "row-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    groups = stage(rows.groupBy("root").agg(first, F.count("*").alias("group_size")), "groups")
    return rows.join(groups, "root").select(
        "_row",
        "doc_id",
        F.col("first.doc_id").alias("group_id"),
        "group_size",
        "same_text",
        (F.col("_row") == F.col("first._row")).alias("kept"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group(docs.withColumn("_row", F.monotonically_increasing_id())).drop("_row")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns."""
    numbered, row = number_rows(docs, "numbered-documents")
    texts = numbered.select(F.col(row).alias("_row"), "doc_id", "text")
    stay = settle(lambda: group(texts).where("kept").select(F.col("_row").alias(row)), "kept-rows")
    return keep_rows(numbered, stay, row).drop(row)
