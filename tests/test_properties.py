"""Property tests: random inputs against brute-force Python versions."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stowage.operators import chunking, integrity

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

copies = st.lists(
    st.tuples(
        st.sampled_from([1, 2]),
        st.sampled_from(["a.gz", "b.gz", "c.gz", "d.gz"]),
        st.sampled_from(["1991", "1992"]),
        st.sampled_from(["", "x", "y"]),
    ),
    max_size=14,
)


def _brute_reconcile(rows):
    by_key = {}
    for side, key, year, text in rows:
        path = f"root{side}/{year}/{key}"
        by_key.setdefault(key, {1: [], 2: []})[side].append((path, hashlib.md5(text.encode()).hexdigest()))
    out = {}
    for key, sides in by_key.items():
        p1 = min(sides[1]) if sides[1] else (None, None)
        p2 = min(sides[2]) if sides[2] else (None, None)
        if len(sides[1]) > 1 or len(sides[2]) > 1:
            status = "duplicate"
        elif not sides[1]:
            status = "missing_primary"
        elif not sides[2]:
            status = "missing_replica"
        elif p1[1] == p2[1]:
            status = "match"
        else:
            status = "mismatch"
        out[key] = (status, *p1, *p2)
    return out


@SETTINGS
@given(copies)
def test_reconcile_matches_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(f"root{s}/{y}/{k}", k, s, t) for s, k, y, t in rows] or [("x", "x", 0, "")],
        "path string, key string, side int, text string",
    ).where("side > 0")
    checks = df.selectExpr("key", "path", "md5(text) as md5sum", "side")
    got = {r.key: tuple(r)[1:] for r in integrity.reconcile_checksums(checks).collect()}
    assert got == _brute_reconcile(rows)
    matches = {r.key for r in integrity.checksum_matches(integrity.reconcile_checksums(checks)).collect()}
    others = {r.key for r in integrity.checksum_mismatches(integrity.reconcile_checksums(checks)).collect()}
    assert matches.isdisjoint(others) and matches | others == set(got)


sizes = st.lists(st.tuples(st.sampled_from([1990, 1991, 1992]), st.integers(0, 30)), min_size=1, max_size=40)


@SETTINGS
@given(sizes, st.integers(1, 40), st.integers(1, 6))
def test_chunks_cover_once_and_ignore_partitioning(spark, rows, cap, parts):
    data = [(y, f"f{i:03d}", s) for i, (y, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "year int, name string, size bigint")
    ordered = sorted(data)
    before, keys, want_prefix = 0, {}, {}
    for y, n, s in ordered:
        keys.setdefault(before // cap, len(keys))
        want_prefix[(y, n)] = keys[before // cap]
        before += s
    placed = chunking.global_exclusive_sum(
        df.withColumn("_b", df.size), ["year", "name"], "_b", "before", num_partitions=parts
    )
    got_before = {(r.year, r.name): r.before for r in placed.collect()}
    running, want_before = 0, {}
    for y, n, s in ordered:
        want_before[(y, n)] = running
        running += s
    assert got_before == want_before
    got = {(r.year, r.name): r.chunk_id for r in chunking.assign_chunks_prefix(df, cap).collect()}
    assert got == want_prefix
    want_greedy, offset = {}, 0
    for year in sorted({y for y, _, _ in data}):
        part = [r for r in ordered if r[0] == year]
        total, local = 0, -1
        for i, (y, n, s) in enumerate(part):
            if i == 0:
                total, local = s, 0
            elif total + s <= cap:
                total += s
            else:
                total, local = s, local + 1
            want_greedy[(y, n)] = offset + local
        offset += local + 1
    for block in (10**6, 2):
        got = {(r.year, r.name): r.chunk_id for r in chunking.assign_chunks_greedy(df, cap, block_files=block).collect()}
        assert got == want_greedy


def test_manifest_with_a_repeated_member_keeps_its_other_entries(spark):
    from stowage.sources.manifest import manifest_entries

    body = '[{"name":"a","year":2001},{"name":"b","name":"c"},{"name":"d","year":"2002"}]'
    rows = spark.createDataFrame([("archive/tmp/chunks/chunks_5.json", body)], "key string, body string")
    entries = {r.position: (r.name, r.year) for r in manifest_entries(rows).collect()}
    assert entries == {0: ("a", 2001), 1: ("c", None), 2: ("d", 2002)}


def test_manifest_edge_cases(spark):
    from stowage.sources.manifest import manifest_entries, unreadable_manifests

    # made-up bodies: a repeated member with later ones, odd types, and a manifest cut short
    bodies = [
        '[{"name":"b","name":"c","year":2002}, {"name":5,"year":null,"size":"7"}, "text", {"x":{"a":1,"a":2},"year":"12a"}]',
        '[{"name":"b","year":2002},{"na',
        "[]",
        None,
    ]
    rows = spark.createDataFrame([(f"archive/tmp/chunks/chunks_{n}.json", b) for n, b in enumerate(bodies)], "key string, body string")
    found = [(r.chunk_id, r.name, r.year, r.size, r.has_year, r.year_valid) for r in manifest_entries(rows).orderBy("position").collect()]
    assert found == [
        (0, "c", 2002, None, True, True),
        (0, None, None, None, True, False),
        (0, None, None, None, False, False),
        (0, None, None, None, True, False),
    ]
    assert sorted((r.chunk_id, r.bytes) for r in unreadable_manifests(rows).collect()) == [(1, 30), (3, 0)]


def test_block_cut_inside_its_closing_line_ends():
    from stowage.sources.warc import frame_records

    data = b"WARC/1.0\r\nContent-Length: 4\r\n\r\nbody\r\n"
    assert next(iter(frame_records(data)))[1] == b"body"


def test_lengths_beyond_any_file():
    from stowage.sources.warc import frame_records

    # made-up headers: a length of 5,000 digits cuts the record off, leading zeros do not
    for digits, complete in (("9" * 5000, False), ("0" * 5000 + "4", True)):
        data = f"WARC/1.0\r\nContent-Length: {digits}\r\n\r\nbody\r\n\r\n".encode()
        (record,) = frame_records(data)
        assert record[3] is complete and record[1].startswith(b"body")


def test_block_that_starts_with_an_empty_line():
    from stowage.sources.warc import after_empty_line

    assert after_empty_line(b"\r\na: b\r\n\r\nrest") == 2 and after_empty_line(b"\n\nrest") == 1
