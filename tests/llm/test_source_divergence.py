"""Source divergence against its SQL and a plain version over rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

from stowage.llm import source_divergence
from tests.oracle import assert_same

SCHEMA = "doc_id long, text string, lang string, source string, p long, rank string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_its_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert assert_same(source_divergence.source_divergence(spark, tables), tables, source_divergence.DIVERGENCE_SQL) > 0


def plain_distances(rows, least):
    fold = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold(text))) for _, text, lang, source, *_ in rows]
    out = {}
    for lang in {x[0] for x in texts}:
        held = Counter(t for x in texts if x[0] == lang for t in set(x[2]))
        kept = [t for t, n in held.items() if n >= least]
        shares = {}
        for source in {x[1] for x in texts if x[0] == lang}:
            n = Counter(t for x in texts if x[:2] == (lang, source) for t in x[2] if t in kept)
            shares[source] = [1 + 10**9 * (n[t] + 2) // (n.total() + 2 * len(kept)) for t in kept]
        for a, left in shares.items():
            for b, right in shares.items():
                if a != b:
                    out[lang, a, b] = sum((p - q) ** 2 // (p + q) for p, q in zip(left, right))
    return out


def test_distances_however_the_index_is_cut(spark, monkeypatch):
    draw = random.Random(1)
    words = ["Über", "naïve", "北京", "CAT", "cat", "dog's", "x1y", "Ångström", "fish", "EEL"]
    rows = [
        (i, " ".join(draw.choices(words, k=draw.randint(0, 12))), draw.choice(["en", "de"]), f"s{draw.randint(0, 5)}", 1, "x")
        for i in range(80)
    ]
    rows += [(90, None, None, None, 1, "x"), (91, "", "en", None, 1, "x"), (92, "odd " * 50_000, "en", "long", 1, "x"), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for postings, sources in ((50_000, 500), (5, 2)):
        monkeypatch.setattr(source_divergence, "SLICE_POSTINGS", postings)
        monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", sources)
        found = source_divergence.diverge(docs, least_documents=3).where("part = 'pair'").collect()
        assert {(r.lang, r.source, r.item): r.value for r in found} == plain_distances(rows, 3)


def test_no_documents(spark):
    assert source_divergence.diverge(spark.createDataFrame([], SCHEMA)).collect() == []
