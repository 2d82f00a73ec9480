"""Jobs on folder trees that the tests write. All names and contents are made up."""

import hashlib
import json
import os
from collections import Counter

from stowage.operators.sync import number_in_groups
from stowage.plans import storage
from stowage.sources import tree


def _write(root, files):
    for key, data in files.items():
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        with open(f"{root}/{key}", "wb") as out:
            out.write(data)


FILES = {
    "top.txt": b"1",
    "a/b/c/d/e/deep": b"12345",
    "a/b/.hidden": b"12",
    "a/_partial": b"",
    "with space/ü/naïve name": b"123",
    **{f"years/{year}/{n}.gz": b"x" * n for year in range(1990, 2000) for n in range(5)},
}


def test_tree_is_listed_whole_by_many_tasks(spark, scratch, monkeypatch):
    _write(scratch, FILES)
    walked = {os.path.relpath(f"{d}/{f}", scratch): os.path.getsize(f"{d}/{f}") for d, _, names in os.walk(scratch) for f in names}
    monkeypatch.setattr(tree, "BATCH_ENTRIES", 3)
    listed = tree.list_tree(spark, [scratch, f"{scratch}/nowhere"]).collect()
    assert len(listed) == len(FILES) and {r.key: r.size for r in listed} == walked
    sizes = [b.num_rows for b in tree._list_folders(iter([tree.pa.RecordBatch.from_pydict({"root": [scratch], "key": ["years/1990"]})]))]
    assert sizes == [3, 2]


def test_small_trees_take_one_round_and_large_ones_are_shared(spark, scratch, monkeypatch):
    _write(scratch, FILES)
    top = [tree.pa.RecordBatch.from_pydict({"root": [scratch], "key": [""]})]
    left = lambda: [row["key"] for batch in tree._list_folders(iter(top)) for row in batch.to_pylist() if row["is_folder"]]
    assert left() == []
    monkeypatch.setattr(tree, "SUBTREE_ENTRIES", 6)
    assert left()
    assert {r.key: r.size for r in tree.list_tree(spark, [scratch]).collect()} == {key: len(data) for key, data in FILES.items()}


def test_usage_of_every_folder(spark, scratch):
    _write(scratch, FILES)
    files, sizes, all_files, all_sizes = Counter(), Counter(), Counter(), Counter()
    for key, data in FILES.items():
        parts = key.split("/")[:-1]
        files["/".join(parts)] += 1
        sizes["/".join(parts)] += len(data)
        for n in range(len(parts) + 1):
            all_files["/".join(parts[:n])] += 1
            all_sizes["/".join(parts[:n])] += len(data)
    found = {r.folder: tuple(r)[1:] for r in storage.storage_tree_usage(spark, scratch).collect()}
    depth = lambda f: len(f.split("/")) if f else 0
    assert found == {f: (depth(f), files[f], sizes[f], all_files[f], all_sizes[f]) for f in all_files}


def test_second_reconciliation_reads_only_what_changed(spark, scratch):
    copies = {name: f"{scratch}/{name}" for name in ("primary", "replica")}
    same = {f"1995/{n}.gz": f"file {n}".encode() for n in range(6)}
    _write(copies["primary"], same)
    _write(copies["replica"], {**same, "1996/only.gz": b"", "1899/early.gz": b"outside the years"})
    first = storage.stored_copies_reconcile(spark, copies, f"{scratch}/out").collect()
    assert sum(r.files_read for r in first) == 13 and Counter(r.status for r in first) == {"match": 6, "missing_primary": 1}
    _write(copies["primary"], {"1995/2.gz": b"FILE 2", "1996/new.gz": b"new"})  # one has as many bytes as before
    os.remove(f"{copies['replica']}/1995/3.gz")
    columns = ["key", "status", "path_1", "md5sum_1", "path_2", "md5sum_2"]
    again = storage.stored_copies_reconcile(spark, copies, f"{scratch}/out")
    assert {r.key: r.files_read for r in again.collect() if r.files_read} == {"2.gz": 1, "new.gz": 1}
    anew = storage.stored_copies_reconcile(spark, copies, f"{scratch}/other")
    assert sorted(again.select(columns).collect()) == sorted(anew.select(columns).collect())
    status = {r.key: r.status for r in again.collect()}
    assert (status["2.gz"], status["3.gz"], status["new.gz"]) == ("mismatch", "missing_replica", "missing_replica")


def _read(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            with open(f"{folder}/{name}", "rb") as stored:
                found[os.path.relpath(f"{folder}/{name}", root)] = stored.read()
    return found


def test_transfer_goes_on_where_it_stopped(spark, scratch):
    files = {"1995/large.gz": bytes(range(256)) * 40, "1995/small.gz": b"abc", "1996/empty.gz": b"", "1996/even.gz": b"x" * 2000}
    _write(f"{scratch}/source", files)
    entries = [{"name": "large.gz", "year": 1995}, {"name": "small.gz", "year": "1995"}, {"name": "gone.gz", "year": 1995}]
    more = [{"name": "empty.gz", "year": 1996}, {"name": "even.gz", "year": 1996}, {"name": "../../x", "year": 1996}, {"name": "y"}]
    _write(f"{scratch}/manifests", {"chunks_3.json": json.dumps(entries).encode(), "chunks_7.json": json.dumps(more + entries[:1]).encode()})
    run = lambda **more: storage.resumable_transfer(spark, f"{scratch}/manifests", f"{scratch}/source", f"{scratch}/out", 1000, **more)
    stopped = {r.name: r.error for r in run(most_ranges=5).collect()}
    assert stopped["large.gz"].startswith("unfinished") and "1995/large.gz" not in _read(f"{scratch}/out/files")
    found = {r.name: r for r in run().collect()}
    assert _read(f"{scratch}/out/files") == files
    for path, data in files.items():
        r = found[path.split("/")[1]]
        assert (r.ranges, r.bytes, r.md5sum, r.error) == (-(-len(data) // 1000), len(data), hashlib.md5(data).hexdigest(), None)
    assert found["large.gz"].chunk_id == 3
    assert all(found[n].error and found[n].bytes is None for n in ("gone.gz", "../../x", "y"))
    copied = [(r.name, r.start) for r in spark.read.parquet(f"{scratch}/out/ranges").collect()]
    assert len(copied) == len(set(copied)) == 14  # no range twice over both runs


def test_sync_moves_what_the_store_already_has(spark, scratch):
    source = {"1990/a": b"A", "1990/b": b"B", "1991/c": b"C2", "1991/e1": b"", "1991/e2": b"", "1991/e3": b"", "1992/new": b"N"}
    stored = {"1990/a": b"A", "old/b": b"B", "1991/c": b"C1", "old/e1": b"", "old/e2": b"", "old/left": b"L"}
    _write(f"{scratch}/source", source)
    _write(f"{scratch}/store", stored)
    run = lambda: {r.path: (r.action, r.moved_from) for r in storage.archive_sync(spark, f"{scratch}/source", f"{scratch}/store", f"{scratch}/out").collect()}
    assert run() == {
        "1990/a": ("kept", None), "1990/b": ("moved", "old/b"), "1991/c": ("replaced", None), "1991/e1": ("moved", "old/e1"),
        "1991/e2": ("moved", "old/e2"), "1991/e3": ("copied", None), "1992/new": ("copied", None), "old/left": ("extra", None),
    }
    assert _read(f"{scratch}/store") == {**source, "old/left": b"L"}
    assert run() == {**{path: ("kept", None) for path in source}, "old/left": ("extra", None)}


def test_numbers_in_a_large_group(spark):
    rows = spark.createDataFrame([("x" if i % 7 else str(i), f"{i:05d}") for i in range(3000)], "content string, key string")
    found = number_in_groups(rows.repartition(5), "content", "key").collect()
    large = sorted((r.number, r.key) for r in found if r.content == "x")
    assert [n for n, _ in large] == list(range(1, len(large) + 1)) and [k for _, k in large] == sorted(k for _, k in large)
    assert all(r.number == 1 for r in found if r.content != "x")


def test_repair_restores_files_and_a_second_run_none(spark, scratch):
    import datetime as dt

    # Made-up copies: one file damaged in the primary, one missing there, one whole nowhere.
    copies = {name: f"{scratch}/{name}" for name in ("primary", "replica", "source")}
    _write(copies["primary"], {"1995/a": b"bad", "1995/c": b"bad too", "1995/unrecorded": b"x"})
    _write(copies["replica"], {"1995/a": b"good", "1995/b": b"older"})
    _write(copies["source"], {"1995/b": b""})
    md5 = lambda data: hashlib.md5(data).hexdigest()
    rows = [("a", 1, b"good"), ("b", 1, b"older"), ("b", 2, b""), ("c", 1, b"lost")]
    log = spark.createDataFrame([(1995, n, dt.datetime(2017, 1, day), md5(data)) for n, day, data in rows], "year int, name string, logged_at timestamp, md5sum string")
    run = lambda: {(r.copy, r.name): (r.state, r.restored_from) for r in storage.archive_repair(spark, log, copies, f"{scratch}/out").collect()}
    assert run() == {
        ("primary", "a"): ("damaged", "replica"), ("replica", "a"): ("intact", None), ("primary", "b"): ("missing", "source"),
        ("replica", "b"): ("damaged", "source"), ("primary", "c"): ("damaged", None), ("replica", "c"): ("missing", None),
    }
    assert _read(copies["primary"]) == {"1995/a": b"good", "1995/b": b"", "1995/c": b"bad too", "1995/unrecorded": b"x"}
    assert {k: v for k, v in run().items() if v[1]} == {}


def test_bundles_of_the_archive(spark, medium, scratch):
    from stowage import layout
    from stowage.plans import archive
    from stowage.sources.archive import copy_files

    files = copy_files(spark.read.parquet(f"{medium}/archive_files.parquet"), layout.PRIMARY_ROOT).collect()
    plain, totals, slots, sizes = {}, Counter(), {}, Counter()
    for r in sorted(files, key=lambda r: (r.year, r.key.encode())):
        numbers = slots.setdefault(r.year, {})
        bundle = numbers.setdefault(totals[r.year] // 3000, len(numbers))
        plain[r.year, r.key] = (bundle, sizes[r.year, bundle], len(r.raw), hashlib.md5(r.raw).hexdigest())
        totals[r.year] += len(r.raw)
        sizes[r.year, bundle] += len(r.raw)
    found = archive.archive_bundle(spark, medium, 3000, scratch).collect()
    assert {(r.year, r.name): (r.bundle, r.byte_offset, r.bytes, r.md5sum) for r in found} == plain
    assert max(len(x) for x in slots.values()) > 1
