"""Jobs that list, check and copy stored files, on small folders made here."""

import gzip
import hashlib
import os

from stowage.plans import archive, inventory, transfer
from stowage.sinks import latest_version, read_manifests


def _store(root, files):
    for path, raw in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as f:
            f.write(raw)


def test_gzip_check_finds_damage_and_what_restores_it(spark, scratch):
    # Made-up contents; 0xE9 alone is no UTF-8, and the zeros inflate to many blocks.
    text, zeros = b"caf\xe9\n" * 50, bytes(5 << 20)
    whole = gzip.compress(text)
    wrong_sum = whole[:-8] + bytes([whole[-8] ^ 1]) + whole[-7:]
    _store(f"{scratch}/a", {
        "2001/two.gz": whole + gzip.compress(b"more"), "2001/.empty.gz": b"", "2001/cut.gz": whole[:-3],
        "2001/_sum.gz": wrong_sum, "2001/tail.gz": whole + b"x", "2002/zeros.gz": gzip.compress(zeros),
        "1999/early.gz": b"no gzip",
    })
    _store(f"{scratch}/b", {"2001/cut.gz": whole, "2001/_sum.gz": wrong_sum})
    copies = {"primary": f"{scratch}/a", "replica": f"{scratch}/b"}
    rows = {(r["copy"], r.name): r for r in archive.stored_gzip_check(spark, copies, 2000, 2002).collect()}
    states = {key: (r.state, r.restorable) for key, r in rows.items()}
    assert states == {
        ("primary", "two.gz"): ("intact", False), ("primary", ".empty.gz"): ("empty", False),
        ("primary", "cut.gz"): ("damaged", True), ("primary", "_sum.gz"): ("damaged", False),
        ("primary", "tail.gz"): ("damaged", False), ("primary", "zeros.gz"): ("intact", False),
        ("replica", "cut.gz"): ("intact", False), ("replica", "_sum.gz"): ("damaged", False),
    }
    two, big = rows["primary", "two.gz"], rows["primary", "zeros.gz"]
    assert (two.inflated_bytes, two.md5sum) == (len(text) + 4, hashlib.md5(text + b"more").hexdigest())
    assert (big.inflated_bytes, big.md5sum) == (len(zeros), hashlib.md5(zeros).hexdigest())
    assert rows["primary", "cut.gz"].md5sum is None


def test_inventory_refresh_compares_what_is_stored(spark, scratch):
    names = ['a,"b".gz', "_x.gz", "\u00e9 e.gz", "same.gz"]
    _store(f"{scratch}/files", {f"2001/{name}": b"12" for name in names} | {"2001/.none": b""})
    line = "-rw-r--r-- 1 ftp ftp {} Jan 1 2001 {}"
    listing = [(2001, line.format(2, "same.gz")), (2001, line.format(3, "_x.gz")), (2001, line.format(9, "new.gz")),
               (2001, "d" + line.format(5, "folder")[1:])]
    unix = spark.createDataFrame(listing, "year int, line string")
    rows = inventory.inventory_refresh(spark, unix, f"{scratch}/files", out_dir=f"{scratch}/out").collect()
    assert {r.path: (r.source_bytes, r.stored_bytes, r.status) for r in rows} == {
        'a,"b".gz': (None, 2, "extra"), "\u00e9 e.gz": (None, 2, "extra"), ".none": (None, 0, "extra"),
        "same.gz": (2, 2, "same"), "_x.gz": (3, 2, "changed"), "new.gz": (9, None, "missing"),
    }


def test_mirror_copies_by_path_and_retries_failures(spark, scratch):
    _store(f"{scratch}/source", {"2001/a.gz": b"abc", "2001/b.gz": b"", "2002/c.gz": b"cd"})
    listed = [(2001, 3, "a.gz"), (2001, 0, "b.gz"), (2001, 5, "gone.gz"), (2002, 2, "c.gz"), (2002, 2, "../../c.gz")]
    lines = spark.createDataFrame([(y, f"type=file;size={n}; {name}") for y, n, name in listed], "year int, line string")
    out = f"{scratch}/out"
    rows = {r.name: r for r in transfer.archive_mirror_run(spark, lines, f"{scratch}/source", out, 4).collect()}
    run = latest_version(spark, out)
    copied = {name: (r.bytes, r.retry_chunk_id) for name, r in rows.items() if r.error is None}
    assert copied == {"a.gz": (3, None), "b.gz": (0, None), "c.gz": (2, None)}
    assert rows["a.gz"].md5sum == hashlib.md5(b"abc").hexdigest()
    manifests = read_manifests(spark, f"{run}/manifests").collect()
    retry = max(r.chunk_id for r in manifests)
    assert {r.name for r in manifests if r.chunk_id == retry} == {"gone.gz", "../../c.gz"}
    assert {rows[name].retry_chunk_id for name in ("gone.gz", "../../c.gz")} == {retry}
    assert retry == 1 + max(r.chunk_id for r in rows.values())
    with open(f"{run.removeprefix('file:')}/mirror/2001/a.gz", "rb") as f:
        assert f.read() == b"abc"
    assert spark.read.csv(f"{run}/ledgers/errors").count() == 4
