"""Comparing the two archive copies: digest trees, differing texts, and trial samples."""

from collections import Counter

import pytest

from stowage import layout
from stowage.operators.copy_differences import copy_differences, equal_bytes
from stowage.plans import archive, transfer
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visited_nodes(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(archive.archive_hash_tree(spark, tables), tables, archive.VISITED_NODES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trial_sample(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(transfer.trial_sample(spark, tables), tables, transfer.TRIAL_SAMPLE_SQL)
    few, more = (set(transfer.trial_sample(spark, tables, n).collect()) for n in (5, 50))
    assert len(few) == 5 and few < more


def plain_difference(a, b):
    x, y = a.encode(), b.encode()
    equal = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
    left, right = (Counter(t.split("\n")[:-1] if t.endswith("\n") else t.split("\n") if t else []) for t in (a, b))
    relation = "replica_cut" if x.startswith(y) else "primary_cut" if y.startswith(x) else "changed"
    return equal, (left & right).total(), (left - right).total(), (right - left).total(), relation


def test_differences_of_made_up_texts(spark):
    # made-up pairs: cut, empty, repeated lines, blank lines, other line ends, non-ASCII
    pairs = [
        ("a\nb\nc\n", "a\nb\n"), ("", "a\n"), ("x\nx\nx\n", "x\ny\nx"), ("\n\na\n", "\na\n\n\n"), ("a\r\n", "a\n"),
        ("grüß\n", "grüö\n"), ("same\n", "same\n"), ("z" * 3_000_000, "z" * 2_500_000 + "y"), ("a", ""),
    ]
    sides = [spark.createDataFrame([(2000 + i, "n", pair[k]) for i, pair in enumerate(pairs)], "year int, name string, text string") for k in (0, 1)]
    found = {r.year - 2000: tuple(r)[2:] for r in copy_differences(*sides).collect()}
    assert found == {i: plain_difference(a, b) for i, (a, b) in enumerate(pairs) if a != b}


def test_differences_of_the_archive(spark, medium):
    from stowage.sources.archive import copy_files

    files = spark.read.parquet(f"{medium}/archive_files.parquet")
    texts = [{(r.year, r.key): r.text for r in copy_files(files, root).collect()} for root in (layout.PRIMARY_ROOT, layout.REPLICA_ROOT)]
    plain = {k: plain_difference(t, texts[1][k]) for k, t in texts[0].items() if k in texts[1] and t != texts[1][k]}
    found = archive.copy_difference_report(spark, medium).collect()
    assert plain and {(r.year, r.name): tuple(r)[2:] for r in found} == plain


def test_equal_bytes_over_blocks():
    assert equal_bytes(b"a" * (1 << 20) + b"b", b"a" * (1 << 20) + b"c") == 1 << 20
