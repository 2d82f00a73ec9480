"""Fingerprint links against a plain comparison of all pairs, over rows made up for the tests."""

import random
import re

import pytest
import xxhash

from stowage.llm import fingerprints

SCHEMA = "doc_id long, text string, fingerprint string, a long"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(run, seed=42).intdigest() for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(points):
    """The smallest point each point is connected to, by links of at most three bits."""
    points, roots = sorted(set(points)), {}
    for start in points:
        reached = [] if start in roots else [start]
        while reached:
            x = reached.pop()
            if x not in roots:
                roots[x] = start
                reached += [y for y in points if y not in roots and (x ^ y).bit_count() <= 3]
    return roots


def test_fingerprints_and_components(spark):
    draw = random.Random(2)
    base = [f"w{draw.randint(0, 500)}" for _ in range(400)]
    edited = [[*base[:i], "other", *base[i + 1 :]] for i in range(0, 400, 5)]
    texts = [" ".join(x) for x in [base, *edited]]
    texts += [None, "", " \n", "One", "one TWO", "Größe ñandú 北京 🙂", "x " * 40_000, "\x0bTab\tand\x0cfeed\r\n"]
    texts += [" ".join(draw.choices(base, k=draw.randint(1, 30))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clashing", 1) for i, t in enumerate(texts + texts[:2])], SCHEMA).repartition(3)
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in fingerprints.link_documents(docs).collect()}
    points = {i: plain_fingerprint(t) for i, t in enumerate(texts + texts[:2])}
    assert {i: x for i, (x, _) in found.items()} == points
    roots, least = plain_roots(points.values()), {}
    for i, x in points.items():
        least[roots[x]] = min(i, least.get(roots[x], i))
    assert {i: c for i, (_, c) in found.items()} == {i: least[roots[x]] for i, x in points.items()}


@pytest.mark.parametrize("block", [20_000, 40])
def test_no_link_is_lost_in_any_cell(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK_FINGERPRINTS", block)
    draw = random.Random(3)
    flip = lambda x, n: x ^ sum(1 << b for b in draw.sample(range(64), n))
    seeds = [0, (1 << 64) - 1, *(draw.getrandbits(64) for _ in range(60))]
    points = {flip(s, n) for s in seeds for n in (0, 1, 2, 3, 4, 5)}
    points |= {flip(seeds[5], draw.randint(0, 6)) for _ in range(600)}  # a crowded place
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = spark.createDataFrame([(signed(x),) for x in points], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in fingerprints.close_links(rows).collect()]
    assert all(0 < (a ^ b).bit_count() <= 3 for a, b in links)
    joined = {x: x for x in points}

    def root(x):
        while joined[x] != x:
            x = joined[x]
        return x

    for a, b in links:
        joined[max(root(a), root(b))] = min(root(a), root(b))
    assert {x: root(x) for x in points} == plain_roots(points)


def test_a_fingerprint_travels_to_four_places(spark):
    rows = spark.createDataFrame([(x,) for x in (0, -1, 3, 1 << 62)], "fingerprint long")
    placed = [(r.place, r.fingerprint % (1 << 64)) for r in fingerprints.grid(rows).collect()]
    assert sorted(placed) == sorted((4 * (x % (1 << 64) >> 16 * q & 0xFFFF) + q, x % (1 << 64)) for x in (0, -1, 3, 1 << 62) for q in range(4))


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "a lonely text here", "x", 1), (None, None, "x", 1), (3, None, "x", 1)]
    found = fingerprints.link_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("3", "3"), ("None", "3"), ("None", "None")]
    assert fingerprints.link_documents(spark.createDataFrame([], SCHEMA)).collect() == []
