"""File sources on real files written by the test."""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from stowage.operators.integrity import checksum_binary, checksum_text, reconcile_checksums, union_copies
from stowage.sources.archive import read_whole_files
from stowage.sources.store import inflate
from stowage.sources.tree import list_objects


def _write_archive(root):
    # Small made-up station files: two years, one empty file, one hidden name.
    files = {
        "1995/000001-99999-1995.gz": gzip.compress(b"line one\nline two\n"),
        "1995/000002-99999-1995.gz": gzip.compress("caf\u00e9 \u00fc\n".encode()),
        "1996/000003-99999-1996.gz": b"",
        "1996/_partial.gz": gzip.compress(b"x\n"),
        "1997/000004-99999-1997.gz": gzip.compress(b"part one\n") + gzip.compress(b"part two\n"),
        "1997/000005-99999-1997.gz": gzip.compress(b"cut short here\n" * 50)[:-12],
    }
    for key, data in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return files


def test_list_objects_sees_every_file(spark, scratch):
    files = _write_archive(scratch)
    rows = list_objects(spark, [scratch, scratch + "/missing"]).collect()
    assert {r.key: r.size for r in rows} == {k: len(v) for k, v in files.items()}
    assert {r.root for r in rows} == {scratch}


def test_whole_files_keep_every_file_and_hash_both_ways(spark, scratch):
    files = _write_archive(scratch)
    df = read_whole_files(spark, scratch)
    got = {r.path.split(scratch, 1)[1].lstrip("/"): r for r in df.collect()}
    assert set(got) == set(files)
    assert got["1996/000003-99999-1996.gz"].text == ""
    assert got["1996/_partial.gz"].text == "x\n"
    assert got["1995/000002-99999-1995.gz"].text == "caf\u00e9 \u00fc\n"
    text_md5 = {r.key: r.md5sum for r in checksum_text(df).collect()}
    raw_md5 = {r.key: r.md5sum for r in checksum_binary(df).collect()}
    assert text_md5["000003-99999-1996.gz"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert text_md5["000001-99999-1995.gz"] == hashlib.md5(b"line one\nline two\n").hexdigest()
    assert raw_md5["000001-99999-1995.gz"] == hashlib.md5(files["1995/000001-99999-1995.gz"]).hexdigest()
    assert df.where(F.col("raw").isNull()).count() == 0
    # two gzip members read as one text; a file cut short keeps what inflates and is marked
    assert got["1997/000004-99999-1997.gz"].text == "part one\npart two\n"
    assert got["1997/000005-99999-1997.gz"].text.startswith("cut short here\n")
    assert [k for k, r in got.items() if r.damaged] == ["1997/000005-99999-1997.gz"]
    assert read_whole_files(spark, scratch, 1995, 1996).count() == 4


def test_stored_copies_that_differ_outside_utf8_do_not_match(spark, scratch):
    # Made-up files of two copies: one equal, one that differs in a single Latin-1 letter.
    for copy, letter in (("primary", b"\xe9"), ("replica", b"\xe8")):
        os.makedirs(f"{scratch}/{copy}/1995")
        for name, data in (("same.gz", b"caf\xe9"), ("other.gz", b"caf" + letter)):
            with open(f"{scratch}/{copy}/1995/{name}", "wb") as f:
                f.write(gzip.compress(data))
    digests = [checksum_text(read_whole_files(spark, f"{scratch}/{copy}")) for copy in ("primary", "replica")]
    outcome = {r.key: r.status for r in reconcile_checksums(union_copies(*digests)).collect()}
    assert outcome == {"same.gz": "match", "other.gz": "mismatch"}


def test_inflating_many_members_and_damage():
    members = [gzip.compress(str(i).encode() * 50) for i in range(3000)]
    whole = b"".join(str(i).encode() * 50 for i in range(3000))
    assert inflate(b"".join(members)) == (whole, False)
    assert inflate(b"".join(members) + bytes(700)) == (whole, False)
    assert inflate(b"".join(members) + b"junk") == (whole, True)
    assert inflate(b"") == (b"", False)


def test_count_files_reports_partitions(spark, scratch):
    from stowage.operators.integrity import count_files

    _write_archive(scratch)
    row = count_files(read_whole_files(spark, scratch)).first()
    assert row.files == 6 and row.partitions >= 1
