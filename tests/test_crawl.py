"""Crawl jobs against a plain-Python reading of the WARC record rules."""

import random
import re
from collections import Counter
import pytest
from pyspark.sql import functions as F

from stowage.operators import warc
from stowage.plans import crawl
from tests import warc_plain as ref

FOLDERS = ["sf0.001", "sf0.01", "sf0.1", "odd"]

# A made-up crawl file for the test: a warcinfo record, a response whose
# payload holds a bare marker line and colon lines, a record with a bad
# length, and nothing after it.
EDGE_FILE = (
    "WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\n"
    "WARC-Record-ID: <urn:x:1>\r\nContent-Length: 40\r\n\r\n"
    "hostname: h1\r\nsoftware: s\r\nhostname:h2\r\n\r\n\r\n"
    "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:2>\r\n"
    "WARC-Date: 2017-01-17T06:52:49.123Z\r\nContent-Type: application/http; msgtype=response\r\n"
    "WARC-Target-URI: http://User@Example.COM:8080/a?b\r\nContent-Length: {n}\r\n\r\n"
    "{block}\r\n\r\n"
    "WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: abc\r\n\r\nfetchTimeMs: 12\r\n"
)
_BLOCK = (
    "HTTP/1.1 302 Found\r\nLocation: /first\r\nSet-Cookie: a=1\r\nSet-Cookie: a=2\r\n"
    "Location: /second\r\nContent-Length: 99\r\n\r\n<p>x</p>\nWARC/1.0\nkey: value\n\n"
)
EDGE = EDGE_FILE.format(n=len(_BLOCK.encode()), block=_BLOCK)


def _files(spark, folder, data_dir):
    if folder == "edge":
        return spark.createDataFrame([("s3://b/edge.warc.gz", EDGE)], "path string, content string")
    return spark.read.parquet(f"{data_dir}/{folder}/warc_files.parquet")


def _expected(files):
    rows = []
    for r in files.collect():
        rows.extend(ref.extract(r.path, r.content))
    return rows


@pytest.mark.parametrize("folder", FOLDERS + ["edge"])
def test_record_extract_matches_plain_python(spark, data_dir, folder):
    files = _files(spark, folder, data_dir)
    got = warc.warc_records(files).collect()
    expected = _expected(files)
    cols = warc.RECORD_COLUMNS + ["block_bytes", "is_http"]
    g = sorted(tuple(r[c] for c in cols) for r in got)
    e = sorted(tuple(r[c] for c in cols) for r in expected)
    assert g == e
    assert sorted((r.path, r.record_no, r.headers, r.body) for r in got) == sorted(
        (r["path"], r["record_no"], r["headers"], r["body"]) for r in expected
    )


def test_edge_file_rules(spark, data_dir):
    files = _files(spark, "edge", data_dir)
    recs = {r.record_no: r for r in warc.warc_records(files).collect()}
    assert len(recs) == 3
    assert recs[2].http_status == 302 and recs[2].location == "/second"
    assert "WARC/1.0" in recs[2].payload and recs[2].payload.startswith("<p>x</p>")
    assert recs[3].complete is False and recs[3].content_length is None
    cat = warc.warcinfo_catalog(warc.warc_records(files)).first()
    assert cat.hostname == "h2" and cat.software == "s"
    problems = {r.record_no: r.problem for r in warc.length_problems(warc.warc_records(files)).collect()}
    assert problems == {2: "http_length", 3: "bad_length"}
    host = warc.responses(warc.warc_records(files)).first().host
    assert host == "example.com"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_records_matches_plain_python(spark, data_dir, folder):
    files = _files(spark, folder, data_dir)
    got = sorted(tuple(r) for r in crawl.scan_warc_records(spark, f"{data_dir}/{folder}").collect())
    expected = sorted((r["path"], r["record_no"], r["record"]) for r in _expected(files))
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "edge"])
def test_line_tags_and_summary_match_plain_python(spark, data_dir, folder):
    files = _files(spark, folder, data_dir)
    ranges = warc.record_line_ranges(files)
    got = sorted(tuple(r) for r in warc.tag_record_lines(ranges).collect())
    expected = sorted(t for r in files.collect() for t in ref.line_tags(r.path, r.content))
    assert got == expected
    got = sorted(tuple(r) for r in warc.summarize_records(ranges).collect())
    expected = sorted(t for r in files.collect() for t in ref.summaries(r.path, r.content))
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_digests_and_counts(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    expected = _expected(_files(spark, folder, data_dir))
    digests = {(r.path, r.record_no): r.computed for r in crawl.warc_digest_check(spark, tables).collect()}
    for r in expected:
        if (r["path"], r["record_no"]) in digests:
            assert digests[(r["path"], r["record_no"])] == ref.sha1_label(r["payload"])
    status = {r.http_status: r.responses for r in crawl.response_status_counts(spark, tables).collect()}
    want = {}
    for r in expected:
        if r["warc_type"] == "response" and r["complete"] and r["http_status"] is not None:
            want[r["http_status"]] = want.get(r["http_status"], 0) + 1
    assert status == want


def test_sketches_within_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    expected = _expected(_files(spark, "sf0.1", data_dir))
    uris = {r["target_uri"] for r in expected if r["warc_type"] == "response" and r["target_uri"]}
    est = crawl.approx_distinct_urls(spark, tables).first().uris_estimate
    assert abs(est - len(uris)) <= 0.02 * len(uris)
    heavy = {r.host: r.responses_estimate for r in crawl.approx_heavy_hosts(spark, tables).collect()}
    resp = [r for r in expected if r["warc_type"] == "response"]
    counts = {}
    for r in resp:
        h = ref_host(r["target_uri"])
        counts[h] = counts.get(h, 0) + 1
    n = len(resp)
    for h, c in counts.items():
        if c >= 0.05 * n:
            assert h in heavy and abs(heavy[h] - c) <= 0.005 * n
        if c < 0.04 * n:
            assert h not in heavy


def ref_host(uri):
    if uri is None or "://" not in uri:
        return None
    auth = uri.split("://", 1)[1]
    for sep in "/?#":
        auth = auth.split(sep, 1)[0]
    return auth.rsplit("@", 1)[-1].split(":", 1)[0].lower()


def test_redirect_walks(spark):
    # Made-up responses for the test: a chain, a loop and an exit.
    rows = [
        ("http://a/1", 301, "/2"), ("http://a/2", 302, "http://a/3"), ("http://a/3", 200, None),
        ("http://b/x", 301, "y"), ("http://b/y", 301, "x"),
        ("http://c/1", 307, "http://elsewhere/"), ("http://d/self", 301, "self"),
    ]
    from stowage.operators.redirects import resolve_chains

    latest = spark.createDataFrame(rows, "uri string, status int, location string")
    got = {r.start_uri: (r.final_uri, r.hops, r.outcome, r.final_status) for r in resolve_chains(latest).collect()}
    assert got["http://a/1"] == ("http://a/3", 2, "resolved", 200)
    assert got["http://a/2"] == ("http://a/3", 1, "resolved", 200)
    assert got["http://b/x"] == ("http://b/x", 2, "loop", None)
    assert got["http://c/1"] == ("http://elsewhere/", 1, "external", None)
    assert got["http://d/self"] == ("http://d/self", 1, "loop", None)


def _plain_walks(edges):
    """Each redirecting URI walked hop by hop; ``edges`` maps a crawled URI to its status and next URI."""
    for start, (_, current) in edges.items():
        visited, hops = {start}, 1
        if current is None:
            continue
        while current in edges and current not in visited and edges[current][1] is not None:
            visited.add(current)
            current, hops = edges[current][1], hops + 1
        outcome = "external" if current not in edges else "loop" if current in visited else "resolved"
        yield start, current, hops, outcome, edges[current][0] if outcome == "resolved" else None


def test_long_chains_and_loops_equal_a_plain_walk(spark):
    from stowage.operators.redirects import resolve_chains

    # Made-up links: each URI redirects to a random one of a few, plus one long chain and one long loop with a tail.
    rng = random.Random(5)
    links = {f"http://r/{i}": f"http://r/{rng.randrange(130)}" if rng.random() < 0.9 else None for i in range(120)}
    links |= {f"http://c/{i}": f"http://c/{i + 1}" for i in range(37)} | {"http://c/37": None}
    links |= {f"http://l/{i}": f"http://l/{i + 1 if i < 30 else 12}" for i in range(31)}
    edges = {uri: (None if n % 7 == 0 and to is None else 301 if to else 200, to) for n, (uri, to) in enumerate(links.items())}
    latest = spark.createDataFrame([(u, *e) for u, e in edges.items()], "uri string, status int, location string")
    assert {tuple(r) for r in resolve_chains(latest).collect()} == set(_plain_walks(edges))


def test_redirects_of_the_table_equal_a_plain_walk(spark, medium):
    from stowage.operators.redirects import redirect_edges

    latest = warc.latest_responses(warc.warc_records(spark.read.parquet(f"{medium}/warc_files.parquet")))
    edges = {r.uri: (r.status, r.next) for r in redirect_edges(latest).collect()}
    assert {tuple(r) for r in crawl.redirect_chain_resolve(spark, medium).collect()} == set(_plain_walks(edges))


@pytest.mark.parametrize("reference, expected", [
    # The examples of RFC 3986, section 5.4, for the base http://a/b/c/d;p?q
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"), ("/g", "http://a/g"),
    ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q#s"),
    ("g#s", "http://a/b/c/g#s"), ("g?y#s", "http://a/b/c/g?y#s"), (";x", "http://a/b/c/;x"), ("g;x", "http://a/b/c/g;x"),
    ("g;x?y#s", "http://a/b/c/g;x?y#s"), ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"), ("./", "http://a/b/c/"),
    ("..", "http://a/b/"), ("../", "http://a/b/"), ("../g", "http://a/b/g"), ("../..", "http://a/"), ("../../", "http://a/"),
    ("../../g", "http://a/g"), ("../../../g", "http://a/g"), ("../../../../g", "http://a/g"), ("/./g", "http://a/g"),
    ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."), (".g", "http://a/b/c/.g"), ("g..", "http://a/b/c/g.."),
    ("..g", "http://a/b/c/..g"), ("./../g", "http://a/b/g"), ("./g/.", "http://a/b/c/g/"), ("g/./h", "http://a/b/c/g/h"),
    ("g/../h", "http://a/b/c/h"), ("g;x=1/./y", "http://a/b/c/g;x=1/y"), ("g;x=1/../y", "http://a/b/c/y"),
    ("g?y/./x", "http://a/b/c/g?y/./x"), ("g#s/../x", "http://a/b/c/g#s/../x"), ("http:g", "http:g"),
    # Parts kept as written: an empty query, an upper-case scheme, dots of an absolute reference applied.
    ("http://b/d?", "http://b/d?"), ("HTTP://b/x/../d#", "HTTP://b/d#"),
])
def test_references_resolve_by_the_rfc(reference, expected):
    from stowage.operators.redirects import resolve_uri

    assert resolve_uri("http://a/b/c/d;p?q", reference) == expected


def _by_folder(spark, data_dir, folder):
    return _expected(_files(spark, folder, data_dir))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_joined_crawl_reports_brute_force(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    recs = _by_folder(spark, data_dir, folder)
    # fetch times
    resp_by_id = {(r["path"], r["record_id"]): r for r in recs if r["warc_type"] == "response"}
    fetch = {}
    for r in recs:
        if r["warc_type"] != "metadata":
            continue
        v = r["body"].get("fetchTimeMs")
        if v is None or not v.lstrip("+-").isdigit():
            continue
        resp = resp_by_id.get((r["path"], r["concurrent_to"]))
        if resp is None:
            continue
        fetch.setdefault(ref_host(resp["target_uri"]), []).append(int(v))
    got = {r.host: (r.fetches, round(r.mean_ms, 6), r.max_ms) for r in crawl.fetch_time_by_host(spark, tables).collect()}
    assert got == {h: (len(v), round(sum(v) / len(v), 6), max(v)) for h, v in fetch.items()}
    # unanswered requests
    answered = {(r["path"], r["concurrent_to"]) for r in recs if r["warc_type"] == "response"}
    want = sorted((r["path"], r["record_no"], r["record_id"], r["target_uri"]) for r in recs
                  if r["warc_type"] == "request" and (r["path"], r["record_id"]) not in answered)
    assert sorted(map(tuple, crawl.unanswered_requests(spark, tables).collect())) == want
    # host status
    hosts = {}
    for r in recs:
        if r["warc_type"] == "response" and r["complete"] and r["http_status"] is not None:
            c = hosts.setdefault(ref_host(r["target_uri"]), [0, 0, 0, 0, 0])
            s = r["http_status"]
            c[0] += 1
            for k, (lo, hi) in enumerate([(200, 299), (300, 399), (400, 499), (500, 599)], start=1):
                c[k] += lo <= s <= hi
    assert {r.host: list(r)[1:] for r in crawl.crawl_host_status(spark, tables).collect()} == hosts
    # duplicate payloads
    groups = {}
    for r in recs:
        if r["warc_type"] == "response" and r["complete"] and r["payload"]:
            groups.setdefault(ref.sha1_label(r["payload"]), []).append(r["target_uri"])
    want = {d: (len(u), len(set(u)), min(u)) for d, u in groups.items() if len(u) >= 2}
    got = {r.digest: (r.responses, r.uris, r.first_uri) for r in crawl.duplicate_payloads(spark, tables).collect()}
    assert got == want
    # file structure
    per_file = {}
    for r in recs:
        per_file.setdefault(r["path"], []).append(r)
    got = {r.path: r for r in crawl.warc_file_structure_check(spark, tables).collect()}
    assert set(got) == {r.path for r in _files(spark, folder, data_dir).collect()}
    for path, rs in per_file.items():
        rs.sort(key=lambda x: x["record_no"])
        g = got[path]
        types = [x["warc_type"] for x in rs]
        assert (g.records, g.warcinfo, g.request, g.response, g.metadata) == (
            len(rs), types.count("warcinfo"), types.count("request"), types.count("response"), types.count("metadata"))
        assert g.first_type == types[0] and g.truncated == (not rs[-1]["complete"])
        dates = [x["warc_date"] for x in rs if x["warc_date"] is not None]
        assert (g.first_date, g.last_date) == ((min(dates), max(dates)) if dates else (None, None))
    # field pairs
    want = set()
    for r in recs:
        merged = {k: v for k, v in r["headers"].items() if k not in r["body"]}
        merged.update(r["body"])
        want |= {(r["path"], r["record_no"], k, v) for k, v in merged.items()}
    assert set(map(tuple, crawl.warc_field_pairs(spark, tables).collect())) == want
    # length problems
    want = {}
    for r in recs:
        http_len = r["body"].get("Content-Length")
        if r["content_length"] is None:
            want[(r["path"], r["record_no"])] = ("bad_length", None, None)
        elif not r["complete"]:
            want[(r["path"], r["record_no"])] = ("truncated", r["content_length"], r["block_bytes"])
        elif (r["warc_type"] == "response" and r["is_http"] and http_len is not None
              and http_len.lstrip("+-").isdigit() and int(http_len) != len(r["payload"].encode())):
            want[(r["path"], r["record_no"])] = ("http_length", int(http_len), len(r["payload"].encode()))
    got = {(r.path, r.record_no): (r.problem, r.declared, r.actual) for r in crawl.warc_length_check(spark, tables).collect()}
    assert got == want


def test_distinct_hosts_within_bound(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    exact = {}
    for r in _expected(_files(spark, "sf0.1", data_dir)):
        if r["warc_type"] == "response":
            seg = r["path"].split("/segments/", 1)[1].split("/", 1)[0]
            exact.setdefault(seg, set()).add(ref_host(r["target_uri"]))
    got = {r.segment: r.hosts_estimate for r in crawl.approx_distinct_hosts(spark, tables).collect()}
    assert set(got) == set(exact)
    for seg, hosts in exact.items():
        n = len(hosts - {None})
        assert abs(got[seg] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_segment_status_brute_force(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    recs = _by_folder(spark, data_dir, folder)
    files = {}
    for r in recs:
        files.setdefault(r["path"], []).append(r)
    want = {}
    for path, rs in files.items():
        seg = path.split("/segments/", 1)[1].split("/", 1)[0]
        w = want.setdefault(seg, [0, 0, 0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += not max(rs, key=lambda x: x["record_no"])["complete"]
        for r in rs:
            s = r["http_status"]
            w[2] += r["warc_type"] == "response" and r["complete"]
            for k, (lo, hi) in enumerate([(200, 299), (300, 399), (400, 499), (500, 599)], start=3):
                w[k] += s is not None and lo <= s <= hi
    got = {r.segment: list(r)[1:] for r in crawl.crawl_segment_status(spark, tables).collect()}
    assert got == want


def test_marker_framing_agrees_without_payload_markers(spark, scratch):
    import gzip

    from stowage.sources.warc import read_warc_files, scan_warc_records

    # A made-up crawl file with two records and no marker inside a payload.
    block = "HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    content = (
        "WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 7\r\n\r\nx: 1\r\n\r\n\r\n\r\n"
        f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    )
    with gzip.open(f"{scratch}/a.warc.gz", "wt", newline="") as f:
        f.write(content)
    files = read_warc_files(spark, f"{scratch}/a.warc.gz")
    assert files.first().content == content
    by_length = sorted(tuple(r)[1:] for r in scan_warc_records(files).collect())
    by_marker = sorted(tuple(r)[1:] for r in scan_warc_records(files, framing="marker").collect())
    assert by_length == by_marker and len(by_length) == 2
    # With a marker line inside a payload only length framing keeps one record.
    inner = "HTTP/1.1 200 OK\r\n\r\nbefore\r\nWARC/1.0\r\nafter"
    tricky = (
        "WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\n"
        f"Content-Length: {len(inner)}\r\n\r\n{inner}\r\n\r\n"
    )
    edge = spark.createDataFrame([("p", tricky)], "path string, content string")
    assert scan_warc_records(edge).count() == 1
    assert scan_warc_records(edge, framing="marker").count() == 2


def test_payloads_in_other_encodings_keep_their_bytes(spark, scratch):
    import base64
    import gzip
    import hashlib

    from stowage.sources.warc import read_warc_files

    # Made-up records: a Latin-1 page whose header lines and empty line end differently, then a second page.
    pages, content = ["caf\xe9\r\n\r\n\xfc".encode("latin-1"), b"next"], b""
    for page, gap in zip(pages, (b"\n\r\n", b"\r\n\r\n")):
        block = b"HTTP/1.1 200 OK" + gap + page
        digest = base64.b32encode(hashlib.sha1(page).digest())
        head = b"WARC-Type: response\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:" + digest
        content += b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (head, len(block), block)
    for name, data in (("whole", gzip.compress(content)), ("cut", gzip.compress(content)[:-9])):
        with open(f"{scratch}/{name}.warc.gz", "wb") as f:
            f.write(data)
    files = read_warc_files(spark, f"{scratch}/*.warc.gz")
    assert {r.path.rsplit("/", 1)[1]: r.damaged for r in files.collect()} == {"whole.warc.gz": False, "cut.warc.gz": True}
    records = warc.warc_records(files.where("not damaged"))
    payloads = records.orderBy("record_no").selectExpr("cast(payload as binary) as payload", "http_status").collect()
    assert [(bytes(r.payload), r.http_status) for r in payloads] == [(page, 200) for page in pages]
    assert [r.ok for r in warc.digest_check(records).collect()] == [True, True]


def test_reports_run_on_the_stored_records_table(spark, data_dir, scratch):
    from stowage.sinks import latest_version

    tables = f"{data_dir}/sf0.01"
    crawl.warc_record_extract(spark, tables, out_dir=scratch)
    stored = spark.read.parquet(latest_version(spark, scratch) + "/records")
    for report, job in [(warc.status_counts, crawl.response_status_counts),
                        (warc.length_problems, crawl.warc_length_check),
                        (warc.fetch_times, crawl.fetch_time_by_host),
                        (warc.warcinfo_catalog, crawl.warcinfo_catalog)]:
        assert sorted(map(tuple, report(stored).collect())) == sorted(map(tuple, job(spark, tables).collect()))
    quarantine = spark.read.parquet(latest_version(spark, scratch) + "/quarantine")
    assert quarantine.count() == stored.where("not complete or content_length is null").count()


def test_url_index_points_at_whole_records(spark, medium):
    rows = crawl.crawl_url_index(spark, medium).collect()
    contents = {r.path: r.content.encode() for r in spark.read.parquet(f"{medium}/warc_files.parquet").collect()}
    records = crawl.warc_record_extract(spark, medium).where("complete and warc_type = 'response'").collect()
    assert len(rows) == len(records) > 0
    assert Counter((r.uri, r.fetched_at, r.http_status) for r in rows) == Counter(
        (r.target_uri, r.warc_date, r.http_status) for r in records)
    for r in rows:
        data = contents[r.path][r.record_offset:r.record_offset + r.record_length]
        head, _, block = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert head.startswith(b"WARC/1.0\r\n") and fields["WARC-Target-URI"] == r.uri
        assert int(fields["Content-Length"]) == len(block) and fields.get("WARC-Payload-Digest") == r.digest
        types = re.findall(rb"(?i)\ncontent-type:([^;\r\n]*)", block.partition(b"\r\n\r\n")[0])
        assert r.mime == (types[-1].decode().strip().lower() if types else None)
