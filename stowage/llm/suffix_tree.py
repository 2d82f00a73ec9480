"""Language model scoring with a probabilistic suffix tree.

Symbols are words, one end per text, and one symbol for all words never learned.
States are contexts of up to three words. A context is retained if it is
frequent and its next-symbol distribution diverges from that of the shorter
context; each distribution is smoothed with the shorter one's. A text is scored
word by word from the longest suffix that is a state. The empty context holds
every learned word, and gives unknown words the share that words seen once have.

Words and runs of words are counted over the whole corpus. A run can be a state
from ``LEAST_COUNT`` occurrences on, however large the corpus, so the tree grows
with it. Runs are counted from short to long, as a frequent run only holds
frequent shorter ones. The tree is a table: each of its words, runs and contexts
adds its part to a text's score wherever it occurs. The commonest entries, at most
``BROADCAST_ENTRIES``, are broadcast and all others are looked up in a join. Words too
rare to begin a run are always looked up there, so that work grows with the corpus alone.

Only ASCII capitals are folded and only ASCII white space separates words. A
null text counts as empty and scores the end alone. Repeated rows count as often
as they occur. With nothing to learn from, all symbols are the unknown one and
every score is 0.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.language import in_fold
from stowage.llm.storage import stage
from stowage.session import read_table, ship_by_value

ship_by_value(__name__)

DEPTH = 3
#: Runs of words seen less often become no state...
LEAST_COUNT = 10
#: ...but in a small corpus this share of all tokens, or two occurrences, is enough.
LEAST_SHARE = 1e-5
BLOCK_TOKENS = 1_000_000
#: A context must gain this many nats over the shorter one for each occurrence...
LEAST_DIVERGENCE = 0.01
#: ...and this many in all, or the difference may be chance.
LEAST_GAIN = 10.0
#: Weight of the shorter context's distribution, in occurrences.
SMOOTHING = 2.0
BROADCAST_ENTRIES = 2_000_000
#: A filter has this many bits for each of its hashes, and 2 to the power of ``FILTER_BITS`` at most. A fuller
#: filter lets more keys through to the joins and loses none.
KEY_BITS, FILTER_BITS = 128, 28
#: Bits of a run's hash that its first, compact count tells apart: those that choose its slice, and 32 more.
SLICE_BITS = 10

#: Stands for the end of a text among the words' hashes.
END = 1


def word_hashes(text: Column) -> Column:
    """The 64-bit hashes of the words of ``text``, in order."""
    space = " \t\n\x0b\x0c\r"
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(space))
    # In a text of ASCII alone both fold the same letters, and the first is quicker.
    folded = F.when(F.octet_length(trimmed) == F.length(trimmed), F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
    words = F.transform(F.split(folded, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    return F.when(folded == "", F.array().cast("array<long>")).otherwise(words)


def _blocks(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` dealt anew into blocks of at least ``tokens`` words.

    What remains at the end joins the last block, so only a partition with fewer
    words in all gives a smaller one.
    """
    joined = lambda parts: pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    full, held, size = [], [], 0
    for batch in batches:
        ends = np.cumsum(batch.column("words").value_lengths().to_numpy()) if batch.num_rows else []
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + tokens - size)))
            held.append(batch.slice(low, high - low))
            size += int(ends[min(high, len(ends)) - 1] - before)
            low = high
            if size >= tokens:
                if full:
                    yield joined(full)
                full, held, size = held, [], 0
    if full or held:
        yield joined(full + held)


def _join_runs(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hashes of runs, from those of the runs without their last and without their first token."""
    context, shorter = context.view("u8"), shorter.view("u8")
    mixed = (context ^ (context >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + shorter
    return (mixed ^ (mixed >> np.uint64(29))).view("i8")


def _runs(words: pa.ListArray, longest: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each token's document and position, and the hashes of the runs of 1 to ``longest`` that end there."""
    sizes = words.value_lengths().to_numpy().astype("i8")
    document = np.repeat(np.arange(len(sizes)), sizes + 1)
    starts = np.cumsum(sizes + 1) - sizes - 1
    position = np.arange(len(document)) - starts[document]
    tokens = np.full(len(document), END, "i8")
    tokens[position < sizes[document]] = words.flatten().to_numpy()
    runs = [tokens]
    while len(runs) < longest:
        runs.append(_join_runs(np.roll(runs[-1], 1), runs[-1]))
    return document, position, runs


def _index(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Where the keys with each value of their first bits begin in the sorted ``keys``, and how many bits follow those."""
    shift = 64 - max(len(keys).bit_length(), 1)
    return np.searchsorted(keys, np.arange(1 << (64 - shift), dtype="u8") << np.uint64(shift)), shift


def _find(keys: np.ndarray, index: tuple[np.ndarray, int], wanted: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` its place in the sorted ``keys``, or -1; ``index`` is that of ``keys``."""
    if not len(keys):
        return np.full(len(wanted), -1)
    starts, shift = index
    wanted, last = wanted.view("u8"), len(keys) - 1
    at = np.minimum(starts[wanted >> np.uint64(shift)], last)
    held = keys[at]
    behind = np.flatnonzero((held < wanted) & (at < last))
    while len(behind):
        at[behind] += 1
        held[behind] = keys[at[behind]]
        behind = behind[(held[behind] < wanted[behind]) & (at[behind] < last)]
    return np.where(held == wanted, at, -1)


def hash_filter(keys: DataFrame) -> np.ndarray:
    """A bit map with two bits for each ``hash`` in ``keys``, chosen by the first bits of the hash."""
    bits = min(max((KEY_BITS * keys.count()).bit_length(), 16), FILTER_BITS)
    out = np.zeros(1 << (bits - 6), "i8")
    first = F.shiftrightunsigned("hash", 64 - bits)
    second = F.shiftrightunsigned("hash", 32 - SLICE_BITS).bitwiseAND(F.lit((1 << bits) - 1))
    place = keys.select(F.explode(F.array(first, second)).alias("place"))
    single = place.select(F.shiftright("place", 6).alias("at"), F.col("place").bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    found = single.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view("u8")


def _passes(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` may be among those of the filter ``held``."""
    keys, bits = keys.view("u8"), len(held).bit_length() + 5

    def has(place: np.ndarray) -> np.ndarray:
        return (held[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    passes = has(keys >> np.uint64(64 - bits))
    some = np.flatnonzero(passes)
    passes[some] = has((keys[some] >> np.uint64(32 - SLICE_BITS)) & np.uint64((1 << bits) - 1))
    return passes


def count_words(hashed: DataFrame) -> DataFrame:
    """``hash`` and count ``n`` of each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, BLOCK_TOKENS):
            words, counts = np.unique(block.column("words").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(counts, pa.int64())], ["hash", "n"])

    return hashed.select("words").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def count_runs(hashed: DataFrame, length: int, known: DataFrame, least: int) -> DataFrame:
    """The runs of ``length`` tokens seen ``least`` times, with their ``hash`` and count ``n``.

    ``context`` is the run without its last token, ``shorter`` without its first;
    both are among ``known``, the runs one token shorter seen as often.
    """
    # Broadcast apart from the functions, which would be copied with all they hold each time Spark takes one.
    broadcast = hashed.sparkSession.sparkContext.broadcast
    held = broadcast(hash_filter(known))

    def ends(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where runs that may be frequent end, the hashes of all runs one token shorter, and those of the runs."""
        _, position, runs = _runs(block.column("words"), length - 1)
        inner = runs[-1]
        passes = _passes(held.value, inner)
        at = np.flatnonzero(passes & np.roll(passes, 1) & (position >= length - 1))
        return at, inner, _join_runs(inner[at - 1], inner[at])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, BLOCK_TOKENS):
            runs, n = np.unique(ends(block)[2].view("u8"), return_counts=True)
            # More occurrences than it takes to be frequent need not be told.
            runs = np.repeat(runs, np.minimum(n, least))
            bounds = np.searchsorted(runs >> np.uint64(64 - SLICE_BITS), np.arange((1 << SLICE_BITS) + 1))
            short = ((runs >> np.uint64(32 - SLICE_BITS)) & np.uint64(0xFFFFFFFF)).astype("u4")
            slices = np.flatnonzero(np.diff(bounds))
            parts = [short[bounds[i] : bounds[i + 1]].tobytes() for i in slices]
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int64()), pa.array(parts, pa.binary())], ["slice", "runs"])

    def frequent(table: pa.Table) -> pa.Table:
        short = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), "u4") for x in table["runs"]]))
        later = short[least - 1 :]
        often = np.unique(later[later == short[: len(later)]]).astype("u8")
        first = np.uint64(table["slice"][0].as_py() << (64 - SLICE_BITS))
        return pa.table({"hash": pa.array((first | (often << np.uint64(32 - SLICE_BITS))).view("i8"))})

    # A first count takes four bytes for each run; only runs that it finds frequent are then counted with their parts.
    short = hashed.select("words").mapInArrow(shorten, "slice long, runs binary")
    likely = broadcast(hash_filter(stage(short.groupBy("slice").applyInArrow(frequent, "hash long"), "likely-runs")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, BLOCK_TOKENS):
            at, inner, runs = ends(block)
            passes = _passes(likely.value, runs)
            at = at[passes]
            runs, first, n = np.unique(runs[passes].view("u8"), return_index=True, return_counts=True)
            at = at[first]
            slices, starts = np.unique(runs >> np.uint64(64 - SLICE_BITS), return_index=True)
            bounds = np.append(starts, len(runs)).astype("i4")
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (inner[at - 1], inner[at], n.astype("i4"))]
            yield pa.RecordBatch.from_arrays([pa.array(slices.astype("i8")), *lists], ["slice", "context", "shorter", "n"])

    def add(table: pa.Table) -> pa.Table:
        context, shorter, n = (pc.list_flatten(table[c]).to_numpy() for c in ("context", "shorter", "n"))
        runs, first, run = np.unique(_join_runs(context, shorter), return_index=True, return_inverse=True)
        total = np.bincount(run, n, minlength=len(runs)).astype("i8")
        often = total >= least
        first = first[often]
        return pa.table({"context": context[first], "shorter": shorter[first], "n": total[often], "hash": runs[often]})

    # A block's runs of one slice travel as one row, and not each as its own.
    counted = hashed.select("words").mapInArrow(count, "slice long, context array<long>, shorter array<long>, n array<int>")
    return counted.groupBy("slice").applyInArrow(add, "context long, shorter long, n long, hash long")


def weigh(runs: DataFrame, known: DataFrame) -> DataFrame:
    """``runs`` with log10 probability ``value`` after the longest state, and their context's ``backoff``.

    ``known`` holds the runs one token shorter with their own ``value``. Where the
    context is not retained, ``backoff`` is null and ``value`` the shorter run's, ``low``.
    """
    contexts = known.select(F.col("hash").alias("context"), F.col("n").alias("times"))
    shorter = known.select(F.col("hash").alias("shorter"), F.col("value").alias("low"))
    followed = runs.groupBy("context").agg(F.sum("n").alias("followed")).join(contexts, "context")
    rest = F.greatest(F.col("times") - F.col("followed"), F.lit(0))
    followed = stage(
        followed.select("context", "times", rest.alias("rest"), ((rest + SMOOTHING) / (F.col("times") + SMOOTHING)).alias("share")),
        "context-counts",
    )
    smoothed = F.log10(F.col("n") / (F.col("times") + SMOOTHING) + F.col("share") * F.pow(F.lit(10.0), "low"))
    runs = stage(runs.join(shorter, "shorter").join(followed, "context").withColumn("smoothed", smoothed), "smoothed-runs")
    gain = F.sum(F.col("n") * (F.col("smoothed") - F.col("low"))) * float(np.log(10)) + F.max(F.col("rest") * F.log("share"))
    retained = (
        runs.groupBy("context")
        .agg(gain.alias("gain"), F.max("times").alias("times"), F.max(F.log10("share")).alias("backoff"))
        .where(F.col("gain") >= F.greatest(F.lit(LEAST_GAIN), LEAST_DIVERGENCE * F.col("times")))
        .select("context", "backoff")
    )
    value = F.when(F.col("backoff").isNull(), F.col("low")).otherwise(F.col("smoothed"))
    joined = runs.join(stage(retained, "retained-contexts"), "context", "left")
    return stage(joined.select("hash", "n", "context", "times", "low", "backoff", value.alias("value")), "weighed-runs")


def grow(hashed: DataFrame, words: DataFrame, tokens: int) -> DataFrame:
    """The tree: what each ``hash`` of a word or run ``adds`` to the log10 score where it occurs.

    ``words`` have a count ``n`` and a log10 probability ``value`` in the empty
    context. ``c`` is the count of a word and null for runs.
    """
    least = max(2, min(LEAST_COUNT, int(np.ceil(LEAST_SHARE * tokens))))
    entries = words.select("hash", "n", F.col("n").alias("c"), F.col("value").alias("adds"))
    known = words.where(F.col("n") >= least)
    for length in range(2, DEPTH + 2):
        runs = stage(count_runs(hashed, length, known, least), "frequent-runs")
        known = weigh(runs, known)
        told = known.where("backoff is not null")
        none = F.lit(None).cast("long").alias("c")
        # A context adds its backoff before any next token; a run it holds puts its own probability instead.
        entries = entries.union(told.select("hash", "n", none, F.col("value") - F.col("low") - F.col("backoff"))).union(
            told.groupBy("context").agg(F.max("times").alias("n"), F.max("backoff").alias("adds")).select("context", "n", none, "adds")
        )
    return entries.groupBy("hash").agg(F.max("n").alias("n"), F.max("c").alias("c"), F.sum("adds").alias("adds"))


def common_count(tree: DataFrame) -> int:
    """The count from which on at most ``BROADCAST_ENTRIES`` entries of ``tree`` occur."""
    sizes = tree.groupBy(F.floor(F.log2("n")).alias("size")).count().collect()
    least, held = 1 << 62, 0
    for size, entries in sorted(map(tuple, sizes), reverse=True):
        held += entries
        if held > BROADCAST_ENTRIES:
            break
        least = 1 << size
    return least


def sorted_entries(tree: DataFrame) -> list[np.ndarray]:
    """The columns ``hash``, ``known``, ``base`` and ``adds`` of ``tree``, in order of the unsigned hash."""
    found = tree.select("hash", "known", "base", "adds").toArrow()
    order = np.argsort(found["hash"].to_numpy().view("u8"))
    keys, *parts = (column.to_numpy()[order] for column in found.columns)
    return [keys.view("u8"), *parts]


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` with a model of the rows for which ``learn`` holds."""
    hashed = stage(
        docs.select(
            F.monotonically_increasing_id().alias("_row"),
            F.col("doc_id").cast("long"),
            learn.alias("learn"),
            word_hashes(F.col("text")).alias("words"),
        ),
        "hashed-words",
    )
    learned = hashed.where("learn")
    texts = learned.count()
    table = stage(count_words(learned), "word-counts")
    size = table.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct"), F.count_if(F.col("n") == 1).alias("once")
    ).first()
    tokens, distinct = size.tokens + texts, size.distinct + (texts > 0)
    unknown = (size.once + 0.5) / (tokens + 0.5) if tokens else 1.0
    known_share = max(1 - unknown, 1e-300) / max(tokens, 1)
    ends = docs.sparkSession.range(1).select(F.lit(END).cast("long").alias("hash"), F.lit(texts).cast("long").alias("n"))
    words = table.union(ends.where("n > 0")).withColumn("value", F.log10(F.col("n") * known_share))
    tree = stage(grow(learned, words, tokens), "suffix-tree")
    # with nothing learned the end, too, is an unknown symbol
    unknown_adds, unknown_base = float(np.log10(unknown)), float(np.log10(0.5 / (tokens + 0.5 * (distinct + 1))))
    base = F.log10((F.col("c") + 0.5) / F.lit(tokens + 0.5 * (distinct + 1)))
    # Beside what an unknown word adds, which every word counts for at first.
    tree = tree.select(
        "hash",
        "n",
        F.col("c").isNotNull().cast("tinyint").alias("known"),
        F.coalesce(base - unknown_base, F.lit(0.0)).alias("base"),
        (F.col("adds") - F.when(F.col("c").isNotNull(), unknown_adds).otherwise(0.0)).alias("adds"),
    )
    broadcast, least = docs.sparkSession.sparkContext.broadcast, max(LEAST_COUNT, common_count(tree))
    runs_held = broadcast(hash_filter(tree.where("known = 0")))
    common = broadcast(sorted_entries(tree.where(F.col("n") >= least)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, (keys, *parts) = runs_held.value, common.value
        index = _index(keys)
        for block in _blocks(batches, 250_000):
            document, position, runs = _runs(block.column("words"), DEPTH + 1)
            n = block.num_rows
            sizes = np.bincount(document, minlength=n)
            totals = [np.zeros(n), sizes * unknown_base, sizes * unknown_adds]
            rare, owner = [], []
            for length, run in enumerate(runs, 1):
                if length <= DEPTH:
                    passes = _passes(held, run) if length > 1 else np.ones(len(run), bool)
                    inner = np.flatnonzero(passes & (position >= length - 1))
                else:  # the longest runs are no contexts, so the tree holds one only beside its context
                    inner = np.flatnonzero(np.roll(passes, 1) & (position >= length - 1))
                    inner = inner[_passes(held, run[inner])]
                at = _find(keys, index, run[inner])
                found = at >= 0
                for total, part in zip(totals, parts):
                    total += np.bincount(document[inner[found]], part[at[found]], minlength=n)
                rare.append(run[inner[~found]])
                owner.append(document[inner[~found]])
            rare, owner = np.concatenate(rare), np.concatenate(owner)
            order = np.argsort(owner, kind="stable")
            offsets = np.searchsorted(owner[order], np.arange(n + 1)).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("_row"),
                    block.column("doc_id"),
                    pa.array(sizes),
                    pa.array(totals[0].astype("i8")),
                    pa.array(totals[1]),
                    pa.array(totals[2]),
                    pa.ListArray.from_arrays(offsets, pa.array(rare[order])),
                ],
                ["_row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    schema = "_row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    partial = stage(hashed.select("_row", "doc_id", "words").mapInArrow(run, schema), "partial-scores")
    rare = (
        partial.select("_row", F.explode("rare").alias("hash"))
        .join(tree.where(F.col("n") < least), "hash")
        .groupBy("_row")
        .agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("adds").alias("more_score"))
    )
    more = lambda name, rest: (F.col(name) + F.coalesce(rest, F.lit(0))).alias(name)
    return partial.join(rare, "_row", "left").select(
        "doc_id",
        "n_tokens",
        more("n_known", "more_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        more("base_score", "more_base"),
        more("score", "more_score"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth is held out of learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score(docs, ~in_fold(5, 1)).select(
        "doc_id", in_fold(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
