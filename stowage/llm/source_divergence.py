"""How far the vocabularies of the sources of each language diverge.

A term's share in a source is its smoothed number of occurrences by those of all
terms. Two shares p and q add ``floor((p - q)**2 / (p + q))`` to the divergence
of two sources. The report gives each source's distance to every other source of
its language, and the terms that set it apart most from the language as a whole.

Two sources are compared by row accumulation: an index holds, for each term, the
sources where it occurs, and a source adds each of its terms to one accumulator with
a place for every other source. No pair of postings leaves a task. A term that is
missing from one source or both still counts, as its smoothed share is above zero:
each accumulator starts from those baselines, and where both sources hold a term it
replaces them. The index is cut by terms, and large languages also by sources, so a
task holds a bounded part of it.

Terms are runs of letters and of all characters outside ASCII, with only ASCII
capitals folded. A language keeps the terms found in at least ``LEAST_DOCUMENTS`` of
its documents. Counts and shares are whole numbers, so results are exact. Null
texts, languages and sources count as empty strings. A source without any kept term
takes part with equal shares, and in a language without kept terms all distances are
0. Repeated rows count as often as they occur. An empty table gives no row. Columns
other than the text, the language and the source are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.storage import stage
from stowage.session import read_table, ship_by_value

ship_by_value(__name__)

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: The shares of a source add up to about this number.
WHOLE = 1_000_000_000
#: Bytes of text counted at a time.
BLOCK_BYTES = 1 << 23
#: Postings of the index, and rows of the comparison, that meet in one task.
SLICE_POSTINGS = 50_000
BLOCK_SOURCES = 500

DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        unnest(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT row_number() OVER () AS doc_id, text, lang, source FROM documents)
),
kept AS (
    SELECT lang, term, count(*) AS n FROM docs GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 10
),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
counts AS (SELECT lang, source, term, count(*) AS n FROM docs SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY lang, source),
shares AS (
    SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n,
        1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2)) // (coalesce(t.total, 0) + 2 * l.v) AS p,
        1 + (1000000000::HUGEINT * (k.n + 2)) // (l.total + 2 * l.v) AS q
    FROM sources s JOIN kept k USING (lang) JOIN langs l USING (lang)
    LEFT JOIN totals t USING (lang, source) LEFT JOIN counts c ON (c.lang, c.source, c.term) = (s.lang, s.source, k.term)
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN pairs p ON (p.lang, p.source, p.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""


def _folding() -> np.ndarray:
    """The folded byte for each byte inside a term, 0 for all others."""
    byte = np.arange(256, dtype="u1")
    capital, letter = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    return np.where(capital, byte + 32, np.where(letter | (byte >= 128), byte, 0)).astype("u1")


def _terms(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Each term of ``texts`` in order: the place of its text, and the term."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("i8")
    starts = np.cumsum(sizes) - sizes
    data = texts.buffers()[2]
    first = np.frombuffer(texts.buffers()[1], "i4")[texts.offset]
    folded = _folding()[np.frombuffer(data, "u1")[first : first + sizes.sum()]] if data else np.zeros(0, "u1")
    inside = folded != 0
    opens = inside & np.concatenate([[True], ~inside[:-1]])[: len(inside)]
    heads = starts[sizes > 0]
    opens[heads] = inside[heads]
    at = np.flatnonzero(opens)
    letters = folded[inside]
    offsets = np.append((np.cumsum(inside, dtype="i4") - 1)[at], len(letters)).astype("i4")
    terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters))
    filled = np.flatnonzero(sizes)
    return filled[np.searchsorted(heads, at, side="right") - 1], terms


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each ``term`` by ``lang`` and ``source``, and the ``documents`` that hold it.

    Each source also has a row for the empty string, which is no term.
    """
    names = ["lang", "source", "term", "n", "documents"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype("i8"))
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + BLOCK_BYTES, side="right")))
                yield batch.slice(low, high - low)
                low = high

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = block.num_rows
            text, terms = _terms(block.column("text"))
            terms = terms.dictionary_encode()
            lang, source = (block.column(name).dictionary_encode() for name in ("lang", "source"))
            pair = lang.indices.to_numpy().astype("i8") * len(source.dictionary) + source.indices.to_numpy()
            _, first, group = np.unique(pair, return_index=True, return_inverse=True)
            # One more term, the empty string, occurs once in each text.
            distinct = len(terms.dictionary) + 1
            code = np.concatenate([terms.indices.to_numpy().astype("i8"), np.full(rows, distinct - 1)])
            text = np.concatenate([text, np.arange(rows)])
            key = np.sort((group[text] * distinct + code) * rows + text)
            new_text = np.diff(key, prepend=-1) != 0
            cell = key // rows
            starts = np.flatnonzero(np.diff(cell, prepend=-1))
            cell = cell[starts]
            n = np.diff(starts, append=len(key))
            found = pa.concat_arrays([terms.dictionary, pa.array([""])]).take(pa.array(cell % distinct))
            own = pa.array(first[cell // distinct])
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("lang").take(own),
                    block.column("source").take(own),
                    found,
                    pa.array(np.where(cell % distinct == distinct - 1, 0, n)),
                    pa.array(np.add.reduceat(new_text.astype("i8"), starts)),
                ],
                names,
            )

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    wide = lambda x: x.cast("decimal(19,0)")  # the product outgrows a long from ten billion occurrences on
    whole = F.lit(WHOLE).cast("decimal(10,0)") * (wide(n) + 2)
    return F.lit(1) + F.call_function("div", whole, F.greatest(wide(total) + wide(terms) * 2, F.lit(1).cast("decimal(19,0)")))


def _apart(p, q):
    """What two shares add to the divergence; for columns as for arrays."""
    return (p - q) * (p - q) // (p + q)


def accumulate(cell: pa.Table) -> pa.Table:
    """The part of one cell's terms in the divergence of its ``own`` sources from all others.

    Rows without a ``term`` list the sources, with the share of a term they lack.
    """
    listed = pc.is_null(cell["term"])
    sources, postings = cell.filter(listed), cell.filter(pc.invert(listed))
    names, bare = sources["source"].combine_chunks(), sources["p"].to_numpy()
    count = len(names)
    source = pc.index_in(postings["source"], value_set=names).to_numpy().astype("i8")
    term = postings["term"].combine_chunks().dictionary_encode()
    terms, term, share = len(term.dictionary), term.indices.to_numpy(), postings["p"].to_numpy()
    order = np.argsort(term, kind="stable")
    source, term, share = source[order], term[order], share[order]
    begins = np.searchsorted(term, np.arange(terms + 1))
    # Equal shares in one source need one comparison with a baseline.
    alike = np.lexsort((share, source))
    new = np.flatnonzero((np.diff(source[alike], prepend=-1) != 0) | (np.diff(share[alike], prepend=-1) != 0))
    times, alike = np.diff(new, append=len(alike)), alike[new]
    out = []
    for row in np.flatnonzero(sources["own"].to_numpy(zero_copy_only=False)):
        neither = _apart(bare[row], bare)
        total = terms * neither
        # Doubles add these whole numbers exactly: all shares of a source stay far below 2 ** 53.
        add = lambda places, values: np.bincount(places, values, minlength=count).astype("i8")
        total += add(source[alike], times * (_apart(bare[row], share[alike]) - neither[source[alike]]))
        mine = np.flatnonzero(source == row)
        for low in range(0, len(mine), 1000):
            some = mine[low : low + 1000]
            total += _apart(share[some][:, None], bare).sum(0) - len(some) * neither
            sizes = begins[term[some] + 1] - begins[term[some]]
            held = np.repeat(begins[term[some]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            p, q, peer = np.repeat(share[some], sizes), share[held], source[held]
            both = _apart(p, q) - _apart(p, bare[peer]) - _apart(bare[row], q) + neither[peer]
            total += add(peer, both)
        out.append(total)
    own = names.filter(sources["own"].combine_chunks())
    return pa.table(
        {
            "lang": cell["lang"][:1].take(pa.array(np.zeros(len(out) * count, "i8"))),
            "source": own.take(pa.array(np.repeat(np.arange(len(out)), count))),
            "item": names.take(pa.array(np.tile(np.arange(count), len(out)))),
            "value": pa.array(np.concatenate(out) if out else np.zeros(0, "i8")),
        }
    )


def source_distances(postings: DataFrame, sources: DataFrame) -> DataFrame:
    """The divergence ``value`` of each ``source`` from every other one, ``item``, of its ``lang``."""
    sizes = sources.groupBy("lang").agg(F.count("*").alias("sources"))
    held = postings.groupBy("lang").agg(F.count("*").alias("postings"))
    slices = F.greatest(F.lit(1), F.ceil(F.col("postings") / SLICE_POSTINGS)).alias("slices")
    blocks = F.ceil(F.col("sources") / BLOCK_SOURCES).alias("blocks")
    # As a table of known size it need not be joined by shuffling the index by language.
    sizes = stage(sizes.join(held, "lang", "left").select("lang", slices, blocks), "language-sizes")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    terms = postings.join(sizes, "lang").withColumn("slice", F.pmod(F.xxhash64("term"), "slices"))
    terms = terms.withColumn("block", every("blocks")).select("lang", "slice", "block", "source", "term", "p", F.lit(False).alias("own"))
    lists = sources.join(sizes, "lang").withColumn("slice", every("slices")).withColumn("block", every("blocks"))
    own = F.pmod(F.xxhash64("source"), "blocks") == F.col("block")
    lists = lists.select("lang", "slice", "block", "source", F.lit(None).cast("string").alias("term"), "p", own.alias("own"))
    parts = terms.union(lists).groupBy("lang", "slice", "block").applyInArrow(
        accumulate, "lang string, source string, item string, value long"
    )
    return parts.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def diverge(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """The report on ``docs``, ranked within each ``lang``, ``source`` and ``part``.

    In part ``pair`` the ``item`` is another source, in part ``term`` a term that the
    source uses more than its language does.
    """
    counts = stage(count_terms(docs), "term-counts")
    kept = stage(
        counts.where("term != ''")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents)
        .select("lang", "term", "lang_n"),
        "kept-terms",
    )
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    held = counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"])
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    sources = counts.where("term = ''").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = stage(sources.fillna(0, ["terms", "lang_total", "total"]), "source-totals")
    postings = held.join(sources, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    postings = stage(postings, "term-shares")
    bare = sources.select("lang", "source", _share(zero, F.col("total"), F.col("terms")).alias("p"))
    pairs = source_distances(postings.drop("q"), bare)
    apart = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    telling = postings.where("p > q").select("lang", "source", F.col("term").alias("item"), apart.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    report = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return report(pairs, "pair").union(report(telling, "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence report on all documents."""
    return diverge(read_table(spark, tables_dir, "documents"))
