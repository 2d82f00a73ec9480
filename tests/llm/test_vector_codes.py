"""Vector codes against a plain Lloyd iteration over rows made up for the tests."""

import math
import random

import numpy as np
import pytest

from stowage.llm import vector_codes

SCHEMA = "id long, label int, vector array<float>, code string"


def plain_codes(rows, entries, rounds, parts=4, scale=1024):
    """Full comparison of every part with every entry in each round."""
    width = max(len(v) for _, v in rows) // parts
    vectors = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def closest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for i in cut:
                held.setdefault(closest(p, cut[i][p])[1], []).append(cut[i][p])
            books[p] = [
                tuple(sum(c) // len(held[k]) for c in zip(*held[k])) if k in held else e for k, e in enumerate(books[p])
            ]
    found = {i: [closest(p, cut[i][p]) for p in range(parts)] for i in cut}
    return books, {i: ([k for _, k in x], [d for d, _ in x]) for i, x in found.items()}


@pytest.mark.parametrize("grain", [8, 1000])  # a coarse grid has many ties
def test_codes_equal_those_of_full_comparisons(spark, grain):
    draw = random.Random(grain)
    rows = [(i, [draw.randint(-grain, grain) / grain for _ in range(8)]) for i in range(400)]
    docs = spark.createDataFrame([(i, i % 3, v, "clashing") for i, v in rows], SCHEMA).repartition(5)
    books, coded = vector_codes.learn(vector_codes.scaled(docs), entries=24, rounds=4)
    plain_books, plain = plain_codes(rows, 24, 4)
    assert [[tuple(e) for e in b] for b in books.tolist()] == plain_books
    assert {r.id: (r.codes, r.distances) for r in coded.collect()} == plain


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [
        (1, None, [0.5] * 8, "x"),
        (1, None, [0.5] * 8, "x"),
        (None, 2, [0.25] * 8, "x"),
        (2, 1, None, "x"),
        (3, 1, [0.5, None, 0.5, 0.5], "x"),
        (4, 1, [nan] * 8, "x"),
        (5, 1, [1e30] * 8, "x"),
        (6, 1, [0.5] * 6, "x"),
        (7, 1, [], "x"),
    ]
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.id) for r in found) == ["1", "1", "6", "7", "None"]
    assert all(r.error == 0 for r in found) and len({r.codebooks_sha256 for r in found}) == 1
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).collect() == []


def test_unmoved_entries_are_not_compared_again(monkeypatch):
    parts = np.array([[0], [9], [21]])
    entries, moved = np.array([[0], [10], [20]]), np.array([False, True, False])
    compared = []
    whole = vector_codes._distances
    monkeypatch.setattr(vector_codes, "_distances", lambda p, e: compared.append((len(p), len(e))) or whole(p, e))
    code, distance = vector_codes.nearest(parts, entries, moved, np.array([0, 1, 2]), np.array([0, 25, 1]))
    assert code.tolist() == [0, 1, 2] and distance.tolist() == [0, 1, 1]
    assert compared == [(1, 3), (2, 1)]
