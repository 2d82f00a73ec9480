"""Inventory jobs against DuckDB, and the parsers against plain Python."""

import csv

import pytest
from pyspark.sql import functions as F

from stowage.plans import inventory as jobs
from stowage.sinks import read_manifests
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (jobs.listing_churn, jobs.LISTING_CHURN_SQL),
    (jobs.object_version_history, jobs.OBJECT_VERSIONS_SQL),
    (jobs.scan_inventory, jobs.INVENTORY_SQL),
    (jobs.preview_store_index, jobs.STORE_INDEX_PREVIEW_SQL),
    (jobs.year_copy_totals, jobs.COPY_YEAR_TOTALS_SQL),
    (jobs.crawl_keys_by_segment, jobs.CRAWL_SEGMENT_TOTALS_SQL),
    (jobs.crawl_path_select, jobs.CRAWL_DIAGNOSTICS_URIS_SQL),
    (jobs.last_chunk_number, jobs.LAST_CHUNK_SQL),
    (jobs.parse_unix_listing, jobs.UNIX_ENTRIES_SQL),
    (jobs.listing_disagreements, jobs.LISTING_DIFFERENCES_SQL),
    (jobs.orphan_files, jobs.ORPHANS_SQL),
    (jobs.size_changed_files, jobs.CHANGED_SIZES_SQL),
    (jobs.transfer_coverage_by_year, jobs.YEAR_COVERAGE_SQL),
    (jobs.parse_mlsd_listing, jobs.MLSD_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_oracle(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_and_source_index_write_csv(spark, data_dir, scratch, folder):
    tables = f"{data_dir}/{folder}"
    table = jobs.store_index_build(spark, tables, out_dir=scratch)
    assert_same(table, tables, jobs.PRIMARY_STORE_INDEX_SQL)
    from stowage.sinks import latest_version

    files = spark.read.option("header", True).csv(f"{latest_version(spark, scratch)}/index_csv")
    assert files.columns == ["year", "bytes", "path"]
    assert files.count() == table.count()
    assert len(set(files.inputFiles())) == 1
    source = jobs.source_index_build(spark, tables, out_dir=f"{scratch}/src")
    assert_same(source, tables, jobs.SOURCE_INDEX_SQL)


def _parse_mlsd(line):
    facts_text, sep, name = line.partition("; ")
    if not sep:
        return None, {}
    facts = {}
    for item in facts_text.split(";"):
        if item:
            k, _, v = item.partition("=")
            facts[k.lower()] = v
    return name, facts


def test_mlsd_parse_matches_python(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = jobs.parse_mlsd_listing(spark, tables).collect()
    lines = spark.read.parquet(f"{tables}/mlsd_lines.parquet").collect()
    expected = []
    for r in lines:
        name, facts = _parse_mlsd(r.line)
        if name in (".", ".."):
            continue
        size = facts.get("size")
        size = int(size) if size is not None and size.lstrip("+-").isdigit() else None
        t = facts.get("type")
        expected.append((r.year, name, t.lower() if t else None, size, facts.get("modify"), sorted(facts.items())))
    actual = [(r.year, r.name, r.type, r.size, r.modify, sorted(r.facts.items())) for r in got]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_mlsd_edge_lines(spark):
    # Lines made up for the test: odd names, repeated and upper-case facts.
    rows = [
        (1995, "size=10;Type=file;size=12; a=b;c.gz"),
        (1995, "type=file; name with space.gz"),
        (1995, "type=cdir; ."),
        (1995, "no separator here"),
        (1995, "type=file;size=x1; bad.gz"),
    ]
    from stowage.operators.inventory import parse_mlsd_listing

    df = spark.createDataFrame(rows, "year int, line string")
    got = {r.name: r for r in parse_mlsd_listing(df).collect()}
    assert got["a=b;c.gz"].size == 12 and got["a=b;c.gz"].type == "file"
    assert got["name with space.gz"].size is None
    assert "." not in got
    assert got[None].facts == {}
    assert got["bad.gz"].size is None


def test_index_csv_matches_python_csv(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = jobs.scan_index_csv(spark, tables).collect()
    expected = []
    for r in spark.read.parquet(f"{tables}/index_lines.parquet").collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "":
            continue
        f = next(csv.reader([text]))
        year = int(f[0]) if len(f) > 0 and f[0].lstrip("+-").isdigit() else None
        size = int(f[1]) if len(f) > 1 and f[1].lstrip("+-").isdigit() else None
        expected.append((r.file_key, r.line_no, year, size, f[2] if len(f) > 2 else None))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_csv_fields_follow_python(spark):
    from stowage.functions import fields, has_open_quote

    # Lines made up for the test, covering the quoting rules.
    lines = ['a,"b,c",d', ',a', '"ab"c,d', '"abc', '"ab""', 'a"b,c', '1995, 12,x', 'x,', '"a""b",""']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select("line", fields(F.col("line")).alias("f"), has_open_quote(F.col("line")).alias("o")).collect()
    for r in got:
        assert r.f == next(csv.reader([r.line])), r.line
    assert {r.line for r in got if r.o} == {'"abc', '"ab""'}


def test_missing_files_brute_force(spark, medium):
    got = {(r.year, r.path): r.bytes for r in jobs.missing_files(spark, medium).collect()}
    lines = spark.read.parquet(f"{medium}/index_lines.parquet").collect()
    source, store = {}, set()
    for r in lines:
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or not text:
            continue
        f = next(csv.reader([text]))
        if len(f) < 3 or not f[0].isdigit() or not f[1].isdigit():
            continue
        key = (int(f[0]), f[2])
        if r.file_key.startswith("archive/index_source/"):
            source[key] = max(source.get(key, 0), int(f[1]))
        elif r.file_key.startswith("archive/index_store/"):
            store.add(key)
    assert got == {k: v for k, v in source.items() if k not in store}


def test_size_quantiles_within_rank_error(spark, medium):
    got = jobs.approx_size_quantiles(spark, medium).collect()
    _, counts = duckdb_rows(medium, jobs.PRIMARY_YEAR_COUNTS_SQL)
    assert {r.year: r.files for r in got} == dict(counts)
    from stowage.operators.inventory import primary_objects

    sizes = {}
    objects = primary_objects(spark.read.parquet(f"{medium}/object_listing.parquet")).collect()
    for o in objects:
        sizes.setdefault(o.year, []).append(o.size)
    for r in got:
        s = sorted(sizes[r.year])
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            target = -(-int(q * 1000) * len(s) // 1000)
            tol = max(1, len(s) // 100)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_upsert_and_retry(spark, medium, scratch):
    changes = jobs.store_index_upsert(spark, medium, index_root=scratch)
    kinds = {r.change for r in changes.select("change").distinct().collect()}
    assert kinds <= {"inserted", "deleted", "updated", "unchanged"}
    from stowage.sinks import latest_version

    current = latest_version(spark, scratch)
    written = spark.read.option("header", True).csv(f"{current}/index")
    assert written.count() == changes.where("change != 'deleted'").count()
    retry = jobs.retry_missing_files(spark, medium, manifest_root=f"{scratch}/retry")
    assert retry.count() == jobs.missing_files(spark, medium).count()
    nxt = jobs.last_chunk_number(spark, medium).first().next_chunk
    assert {r.chunk_id for r in retry.collect()} <= {nxt}
    # the same missing files are not published twice, others get a number of their own
    again = jobs.retry_missing_files(spark, medium, manifest_root=f"{scratch}/retry")
    assert sorted(again.collect()) == sorted(retry.collect())
    other = jobs.retry_missing_files(spark, medium.replace("sf0.01", "sf0.1"), manifest_root=f"{scratch}/retry")
    numbers = {r.chunk_id for r in other.collect()}
    assert len(numbers) == 1 and min(numbers) > nxt
    published = {r.chunk_id: r["count"] for r in read_manifests(spark, f"{scratch}/retry/manifests").groupBy("chunk_id").count().collect()}
    assert published == {nxt: retry.count(), min(numbers): other.count()}


def _csv_fields(text):
    """Python's csv reading of one line, and whether a quote is left open."""
    fields = next(csv.reader([text])) if text else []
    in_quote, at_field_start, i = False, True, 0
    while i < len(text):
        c = text[i]
        if at_field_start and c == '"':
            in_quote = True
        elif in_quote and c == '"':
            if text[i + 1:i + 2] == '"':
                i += 1
            else:
                in_quote = False
        at_field_start = not in_quote and c == ","
        i += 1
    return fields, in_quote


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_line_check_brute_force(spark, data_dir, scratch, folder):
    tables = f"{data_dir}/{folder}"
    want = {}
    for r in spark.read.parquet(f"{tables}/index_lines.parquet").collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 and text == "year,bytes,path":
            continue
        f, open_quote = _csv_fields(text)
        digits = lambda v: v.lstrip("+-").isdigit() and v.count("-") + v.count("+") <= 1 and v[-1:].isdigit()
        if text == "":
            p = "empty"
        elif open_quote:
            p = "bad_quoting"
        elif len(f) != 3:
            p = "field_count"
        elif text == "year,bytes,path":
            p = "header"
        elif not digits(f[0]) or not 1901 <= int(f[0]) <= 2017:
            p = "bad_year"
        elif not (f[1].lstrip("+").isdigit() and f[1].count("+") <= 1):
            p = "bad_bytes"
        elif f[2] == "":
            p = "empty_path"
        else:
            continue
        want[(r.file_key, r.line_no)] = p
    got = {(r.file_key, r.line_no): r.problem for r in jobs.index_line_check(spark, tables, out_dir=scratch).collect()}
    assert got == want


def test_index_line_check_edge_lines(spark, scratch):
    from stowage.sources.index_csv import index_fields, line_problem

    # Index lines made up for the test, one per problem kind.
    rows = [
        ("k", 1, "year,bytes,path\r"), ("k", 2, "\r"), ("k", 3, '1995,10,"open\r'),
        ("k", 4, "1995,10\r"), ("k", 5, "year,bytes,path\r"), ("k", 6, "1800,10,a.gz\r"),
        ("k", 7, "1995,-3,a.gz\r"), ("k", 8, "1995,10,\r"), ("k", 9, '1995,10,"a,b.gz"\r'),
    ]
    df = spark.createDataFrame(rows, "file_key string, line_no int, line string")
    got = {r.line_no: r.problem for r in index_fields(df).withColumn("problem", line_problem()).collect()}
    assert got == {1: None, 2: "empty", 3: "bad_quoting", 4: "field_count", 5: "header",
                   6: "bad_year", 7: "bad_bytes", 8: "empty_path", 9: None}


def test_store_index_upsert_brute_force(spark, medium, scratch):
    old = {}
    for r in spark.read.parquet(f"{medium}/index_lines.parquet").collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if not r.file_key.startswith("archive/index_store/") or r.line_no == 1 or not text:
            continue
        f = next(csv.reader([text]))
        if len(f) >= 3 and f[0].isdigit() and f[1].isdigit():
            key = (int(f[0]), f[2])
            old[key] = max(old.get(key, 0), int(f[1]))
    _, rows = duckdb_rows(medium, jobs.COPY_YEAR_TOTALS_SQL.replace(
        "SELECT copy, year, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes\nFROM copies WHERE copy IS NOT NULL GROUP BY ALL",
        "SELECT year, name, size FROM copies WHERE copy = 'primary' AND year BETWEEN 1901 AND 2017"))
    new = {(y, n): s for y, n, s in rows}
    want = {}
    for k in set(old) | set(new):
        if k not in old:
            want[k] = (new[k], None, "inserted")
        elif k not in new:
            want[k] = (old[k], old[k], "deleted")
        else:
            want[k] = (new[k], old[k], "updated" if new[k] != old[k] else "unchanged")
    got = {(r.year, r.path): (r.bytes, r.old_bytes, r.change)
           for r in jobs.store_index_upsert(spark, medium, index_root=scratch).collect()}
    assert got == want
