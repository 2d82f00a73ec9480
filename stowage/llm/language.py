"""Language identification by compression.

Each language has a Zstandard dictionary of raw text taken from labelled
documents. A text is reduced to lower-case letters and single spaces, and
compressed block by block with every dictionary over its whole length; the language whose dictionary leaves the fewest bytes wins, and
the relative saving over the runner-up is the score. A narrow score means that
no language explains the text better than another, and the row is rejected.

The dictionaries come from a bounded sample of the labelled documents, up to
``sample_documents`` passages a language, each from a place in its text that a hash chooses. A null text, or one without a letter,
is ``und`` with score 0 and is rejected. A tie goes to the language with the most
labelled documents. Without any labelled text every document is ``und``.
Repeated rows each get a prediction. Columns beside the text stay as they are; an
input column named like an output column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.session import read_table, ship_by_value

ship_by_value(__name__)

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 400
#: Characters of each sampled document that go into a dictionary.
PASSAGE_CHARS = 256
#: Bytes of text compressed at a time. Small blocks keep the dictionary in play.
BLOCK_BYTES = 2048
#: Scores up to this one are too narrow to accept.
MIN_MARGIN = 0.002
#: Opens every block and ends every dictionary. Its match keeps Zstandard from
#: storing a short block as it is, which would hide the difference of languages.
OPENING = b"0123456789ABCDEFGHIJ" * 2


def learn(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    passage_chars: int = PASSAGE_CHARS,
) -> dict[str, bytes]:
    """A raw-content dictionary for each ``lang`` of ``docs``, the commonest first."""
    labelled = docs.where("lang is not null and length(trim(text)) > 0")
    # Hashing the row spreads the sample over the corpus and repeats on a retry.
    order = F.xxhash64("doc_id", F.length("text"))
    # Any part of a text may be its passage, as many texts of one source can open alike.
    room = F.greatest(F.length("text") - passage_chars, F.lit(0)) + 1
    place = (F.pmod(F.xxhash64(F.lit(1), "doc_id", F.length("text")), room) + 1).cast("int")
    share = F.lit(2.0**63 * 2 * 2 * sample_documents) / F.greatest("rows", F.lit(1))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    thinned = (
        labelled.select("lang", F.substring("text", place, F.lit(passage_chars)).alias("passage"), order.alias("order"))
        .join(F.broadcast(counts), "lang")
        .where(F.col("order").cast("double") + 2.0**63 <= share)
        .select("lang", "passage", "order")
        .distinct()
    )
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("order", "passage"))
    sample = thinned.withColumn("nth", nth).where(F.col("nth") <= sample_documents)
    passages: dict[str, list[str]] = {}
    for row in sample.join(F.broadcast(counts), "lang").orderBy(F.desc("rows"), "lang", "nth").collect():
        passages.setdefault(row.lang, []).append(plain(row.passage))
    return {lang: "\n".join(held).encode() for lang, held in passages.items()}


def plain(text: str) -> str:
    """``text`` in lower case, with one space for each run of anything but letters."""
    return regex.sub(r"\P{L}+", " ", text.lower()).strip()


def predict(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    min_margin: float = MIN_MARGIN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs`` from ``text`` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = list(dictionaries)
        compressors = []
        for content in dictionaries.values():
            parameters = zstandard.ZstdCompressionParameters.from_level(
                6,
                source_size=block_bytes,
                dict_size=len(content),
                min_match=3,
                write_content_size=False,
                write_checksum=False,
                write_dict_id=False,
            )
            held = zstandard.ZstdCompressionDict(
                content + OPENING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            held.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(dict_data=held, compression_params=parameters).compress
            )

        def judge(text: str | None) -> tuple[str, float]:
            data = plain(text or "").encode()
            if not languages or not data:
                return UNDETERMINED, 0.0
            blocks = [OPENING + data[i : i + block_bytes] for i in range(0, len(data), block_bytes)]
            sizes = [sum(len(compress(block)) for block in blocks) for compress in compressors]
            least = min(sizes)
            rest = sorted(sizes)[1:2]
            return languages[sizes.index(least)], 1 - least / rest[0] if rest else 1.0

        for batch in batches:
            judged = [judge(text.as_py()) for text in batch.column("text")]
            kept = [c for c in batch.schema.names if c not in ("lang_pred", "score", "rejected")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in kept),
                    pa.array([x[0] for x in judged], pa.string()),
                    pa.array([x[1] for x in judged], pa.float64()),
                    pa.array([x[1] <= min_margin for x in judged], pa.bool_()),
                ],
                [*kept, "lang_pred", "score", "rejected"],
            )

    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score", "rejected")]
    schema = type(docs.schema)(kept).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.mapInArrow(run, schema)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in ``fold`` of ``folds`` by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of learning."""
    docs = read_table(spark, tables_dir, "documents")
    dictionaries = learn(docs.where(~in_fold(4, 2)))
    return predict(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is told apart clearly, with their own columns."""
    own = [c if c == "text" else f"own_{c}" for c in docs.columns]  # apart from the columns that are added
    return predict(docs.toDF(*own), learn(docs)).where(~F.col("rejected")).select(own).toDF(*docs.columns)
