"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, block by block. The first passes
only count scores: each pass spreads the interval that still holds a query's
k-th score over the bins of one global histogram and keeps the bin where the
count reaches k. Only queries with more than ``RANKED_SCORES`` in that bin need
another pass, until a bin is one whole score wide. The last pass keeps what lies
in that bin or above, and of the vectors that tie with its lowest score those with
the smallest ids. No task ever holds a query's full list of scores.

Vectors are whole numbers, so scores are exact. One that is null, has no id, or
holds a null or non-finite component takes no part. Shorter vectors count as
filled up with zeros. Equal ids on several rows are several candidates; only the
query's own row is left out. A query with fewer than k candidates returns them
all. Columns other than the id and the vector are never read.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.storage import stage
from stowage.session import read_table, ship_by_value

ship_by_value(__name__)

#: Vectors and queries that meet in one task at a time.
BLOCK_VECTORS = 1024
BLOCK_QUERIES = 1024
BINS = 4096
#: Scores in the bin of a query's k-th score that are ranked as they are, without another pass to narrow the bin.
RANKED_SCORES = 100


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), max(sizes, default=0)), values.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _scores(queries: pa.Table, vectors: pa.Table, exact_in_double: bool):
    """Scores of 128 queries at a time, and which of them are not of the query's own row."""
    if not len(vectors):
        return
    left, right = _matrix(queries["vector"]), _matrix(vectors["vector"])
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    own = vectors["_row"].to_numpy()
    if exact_in_double:  # the fast product rounds nothing while sums stay below 2 ** 53
        left, right = left.astype("f8"), right.astype("f8")
    for low in range(0, len(left), 128):
        rows = slice(low, low + 128)
        yield rows, (left[rows] @ right.T).astype("i8"), queries["_row"].to_numpy()[rows, None] != own


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: ids, rank and score.

    ``vectors`` has ``vec_id`` and ``vector``, an array of long.
    """
    vectors = stage(
        vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").select(
            F.monotonically_increasing_id().alias("_row"), F.col("vec_id").cast("long"), "vector", is_query.alias("asks")
        ),
        "search-vectors",
    )
    size = vectors.agg(
        F.count("*").alias("rows"),
        F.count_if("asks").alias("queries"),
        F.max(F.size("vector")).alias("width"),
        F.max(F.expr("aggregate(vector, 0L, (m, x) -> greatest(m, abs(x)))")).alias("most"),
        F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * double(x))")).alias("square"),
    ).first()
    bound = (size.width or 0) * (size.most or 0) ** 2
    fits = bound < 2**53
    if fits:  # the longest vector's product with itself is then exact, and no product is larger
        bound = int(size.square or 0)
    slots = -(-size.rows // BLOCK_VECTORS) or 1

    def spread(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Deal rows to ``n`` blocks, each beside every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("_row"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    asking = vectors.where("asks").select(*(F.col(c).alias(c) for c in ("_row", "vec_id", "vector")))

    def score(state: DataFrame, number: int, run, schema: str) -> DataFrame:
        """Score the queries in ``state``, of which there are ``number``, against all vectors."""
        blocks = -(-number // BLOCK_QUERIES) or 1
        placed = spread(vectors.select("_row", "vec_id", "vector"), "slot", slots, "block", blocks)
        queries = spread(asking.join(state, "_row"), "block", blocks, "slot", slots)
        return (
            queries.groupBy("slot", "block").cogroup(placed.groupBy("slot", "block")).applyInArrow(run, schema)
        )

    def count(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        low, high, width = (queries[c].to_numpy() for c in ("low", "high", "width"))
        for rows, scores, other in _scores(queries, candidates, fits):
            inside = (scores >= low[rows, None]) & (scores < high[rows, None]) & other
            # a bin below that of this block's own k-th score can't hold the global one
            ranked, nth = np.where(inside, scores, low[rows, None]), max(0, scores.shape[1] - k)
            least = np.partition(ranked, nth, axis=1)[:, nth]
            least -= (least - low[rows]) % width[rows]
            query, at = np.nonzero(inside & (scores >= least[:, None]))
            bins = (scores[query, at] - low[rows][query]) // width[rows][query]
            held, counts = np.unique(query * BINS + bins, return_counts=True)
            out.append((queries["_row"].to_numpy()[rows][held // BINS], held % BINS, counts))
        columns = [np.concatenate(x) if x else np.zeros(0, "i8") for x in (zip(*out) if out else ([], [], []))]
        return pa.table([pa.array(x.astype("i8")) for x in columns], ["_row", "bin", "n"])

    width = -(-(2 * bound + 1) // BINS)
    start = {"low": -bound, "high": bound + 1, "width": width, "need": k}
    state = asking.select("_row", *(F.lit(v).cast("long").alias(c) for c, v in start.items()))
    remaining, settled = size.queries, []
    while remaining or not settled:
        histogram = score(state, remaining, count, "_row long, bin long, n long").groupBy("_row", "bin").agg(F.sum("n").alias("n"))
        higher = F.sum("n").over(Window.partitionBy("_row").orderBy(F.desc("bin"))) - F.col("n")
        narrow = -(-width // BINS)
        state = stage(
            histogram.withColumn("higher", higher)
            .join(state, "_row")
            .where("higher < need")
            .groupBy("_row", "low", "width", "need")
            .agg(F.min(F.struct("bin", "higher", "n")).alias("last"))
            .select(
                "_row",
                (F.col("low") + F.col("last.bin") * F.col("width")).alias("low"),
                (F.col("low") + (F.col("last.bin") + 1) * F.col("width")).alias("high"),
                F.lit(narrow).cast("long").alias("width"),
                (F.col("need") - F.col("last.higher")).alias("need"),
                (F.lit(width > 1) & (F.col("last.n") > RANKED_SCORES)).alias("crowded"),
            ),
            "search-state",
        )
        settled.append(state.where("not crowded").drop("crowded"))
        state = state.where("crowded").drop("crowded")
        remaining, width = state.count(), narrow

    def keep(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids = candidates["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        candidates, ids = candidates.take(pa.array(order)), ids[order]
        least, need = queries["low"].to_numpy(), queries["need"].to_numpy()
        out = []
        for rows, scores, other in _scores(queries, candidates, fits):
            ties = (scores == least[rows, None]) & other
            ties &= ties.cumsum(axis=1) <= need[rows, None]
            query, at = np.nonzero((scores > least[rows, None]) & other | ties)
            asked = [queries[c].to_numpy()[rows][query] for c in ("_row", "vec_id")]
            out.append((*asked, ids[at], scores[query, at]))
        columns = [np.concatenate(x) if x else np.zeros(0, "i8") for x in (zip(*out) if out else ([],) * 4)]
        return pa.table([pa.array(x.astype("i8")) for x in columns], ["_row", "query_id", "vec_id", "score"])

    best = Window.partitionBy("_row").orderBy(F.desc("score"), "vec_id")
    return (
        score(reduce(DataFrame.union, settled), size.queries, keep, "_row long, query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every fiftieth vector id."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * 256)
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite)
    return top_k(
        vectors.select("vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")), F.col("vec_id") % 50 == 0, k=5
    )
