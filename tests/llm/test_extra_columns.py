"""Operators on tables whose extra columns bear the names that the operators use themselves."""

import pytest
from pyspark.sql import functions as F

from stowage.llm import (
    byte_bpe,
    digest_index,
    language,
    near_duplicates,
    packing,
    perspectives,
    rank_files,
    secret_scan,
    suffix_tree,
    vector_search,
)

NAMES = [
    "_row", "words", "key", "key2", "samples", "bucket", "group_id", "kept", "keep_id", "group_size", "text_sha256",
    "lang_pred", "score", "rejected", "ids", "start", "length", "sequence_id", "offset", "piece", "part", "finding",
    "candidate", "features", "label", "path", "a", "b", "rank", "query_id", "n_tokens", "held_out", "digest", "count",
]


def widened(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in NAMES if name not in df.columns})


@pytest.fixture(scope="module")
def docs(spark):
    # Sentences made up for the test; the credential is, too.
    texts = [
        "The river runs past the old mill and under the stone bridge near the town.",
        "The river runs past the old mill and under the stone bridge near the town.",
        'Der Fluss fließt an der alten Mühle vorbei. token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"',
    ]
    rows = [(i, text, ["en", "en", "de"][i], "web", len(text)) for i, text in enumerate(texts)]
    return widened(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))


@pytest.mark.parametrize("keep, rows", [
    (language.keep_identified, None), (digest_index.drop_exact_duplicates, 2),
    (near_duplicates.drop_near_duplicates, 2), (secret_scan.redact_secrets, 3),
])
def test_filters_keep_every_column(docs, keep, rows):
    kept = keep(docs)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert rows is None or len(found) == rows
    assert all(row[name] == f"own {name}" for row in found for name in NAMES)


def test_other_operators_ignore_extra_columns(spark, docs):
    assert {p.doc_id for p in packing.pack(docs).collect()} == {0, 1, 2}
    ranks = rank_files.read_ranks(rank_files.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    assert all(bytes(r.decoded) == r.text.encode() for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect())
    assert suffix_tree.score(docs, F.lit(True)).count() == 3
    vectors = widened(spark.createDataFrame([(1, [1, 2]), (2, [2, 1])], "vec_id long, vector array<long>"))
    assert vector_search.top_k(vectors, F.col("vec_id") == 1, 5).count() == 1
    turns = widened(spark.createDataFrame([(1, 0, "ann", "hi")], "conv_id long, turn long, role string, text string"))
    assert perspectives.rotate(turns).count() == 1
