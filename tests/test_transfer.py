"""Chunking, manifest, copy and ledger jobs."""

import hashlib
import json
import os
import statistics

import pytest
from pyspark.sql import functions as F

from stowage.operators import chunking
from stowage.plans import transfer as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.scan_manifest, jobs.MANIFEST_ENTRIES_SQL),
    (jobs.chunk_year_coverage, jobs.CHUNK_YEARS_SQL),
    (jobs.chunk_stats, jobs.CHUNK_STATS_SQL),
    (jobs.copy_plan, jobs.COPY_PLAN_SQL),
    (jobs.chunk_progress, jobs.CHUNK_PROGRESS_SQL),
    (jobs.transfer_run_summary, jobs.RUN_SUMMARY_SQL),
    (jobs.transfer_throughput, jobs.RUN_THROUGHPUT_SQL),
    (jobs.unresolved_failures, jobs.UNRESOLVED_SQL),
    (jobs.transfer_verify, jobs.VERIFIED_SQL),
    (jobs.replica_transfer_verify, jobs.REPLICA_VERIFIED_SQL),
    (jobs.listing_chunk_plan, jobs.PREFIX_CHUNKS_SQL),
    (jobs.assign_chunks_greedy, jobs.GREEDY_CHUNKS_SQL),
    (jobs.manifest_coverage_check, jobs.MANIFEST_COVERAGE_SQL),
    (jobs.manifest_entry_check, jobs.ENTRY_PROBLEMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_oracle(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_latest_upsert_is_idempotent(spark, data_dir, scratch, folder):
    tables = f"{data_dir}/{folder}"
    first = jobs.ledger_latest(spark, tables, table_root=scratch)
    assert_same(first, tables, jobs.LATEST_OUTCOMES_SQL)
    again = jobs.ledger_latest(spark, tables, table_root=scratch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def _greedy(sizes, cap):
    ids, total, local = [], 0, -1
    for i, s in enumerate(sizes):
        if i == 0:
            total, local = s, 0
        elif total + s <= cap:
            total += s
        else:
            total, local = s, local + 1
        ids.append(local)
    return ids


def test_chunk_examples(spark):
    rows = [(2000, f"f{i}", s) for i, s in enumerate([6, 5, 4, 3, 9, 2])]
    df = spark.createDataFrame(rows, "year int, name string, size bigint")
    greedy = [r.chunk_id for r in chunking.assign_chunks_greedy(df, 10).orderBy("name").collect()]
    assert greedy == [0, 1, 1, 2, 3, 4]
    prefix = [r.chunk_id for r in chunking.assign_chunks_prefix(df, 10).orderBy("name").collect()]
    assert prefix == [0, 0, 1, 1, 1, 2]
    parallel = chunking.assign_chunks_greedy(df, 10, block_files=2)
    assert [r.chunk_id for r in parallel.orderBy("name").collect()] == [0, 1, 1, 2, 3, 4]
    big = spark.createDataFrame([(2000, "a", 25), (2000, "b", 1)], "year int, name string, size bigint")
    assert [r.chunk_id for r in chunking.assign_chunks_greedy(big, 10).orderBy("name").collect()] == [0, 1]
    assert [r.chunk_id for r in chunking.assign_chunks_greedy(big, 10, block_files=2).orderBy("name").collect()] == [0, 1]
    assert [r.chunk_id for r in chunking.assign_chunks_prefix(big, 10).orderBy("name").collect()] == [0, 1]


@pytest.mark.parametrize("cap", [1_000, 5_000, 50_000])
def test_chunks_match_sequential_scan(spark, data_dir, cap):
    tables = f"{data_dir}/sf0.1"
    from stowage.operators.inventory import mlsd_files

    entries = mlsd_files(spark.read.parquet(f"{tables}/mlsd_lines.parquet"))
    rows = sorted(entries.collect(), key=lambda r: (r.year, r.name.encode()))
    # prefix: dense rank of floor(bytes before / cap), in one pass
    before, keys, expected = 0, {}, {}
    for r in rows:
        k = before // cap
        keys.setdefault(k, len(keys))
        expected[(r.year, r.name)] = keys[k]
        before += r.size or 0
    got = {(r.year, r.name): r.chunk_id for r in chunking.assign_chunks_prefix(entries, cap).collect()}
    assert got == expected
    # greedy: per year in name order, ids offset by earlier years' chunks
    expected, offset = {}, 0
    for year in sorted({r.year for r in rows}):
        part = [r for r in rows if r.year == year]
        ids = _greedy([r.size or 0 for r in part], cap)
        for r, i in zip(part, ids):
            expected[(r.year, r.name)] = offset + i
        offset += max(ids) + 1
    got = {(r.year, r.name): r.chunk_id for r in chunking.assign_chunks_greedy(entries, cap).collect()}
    assert got == expected
    # a year of more than 20 files spans several blocks; ids must not change
    got = {(r.year, r.name): r.chunk_id
           for r in chunking.assign_chunks_greedy(entries, cap, block_files=20).collect()}
    assert got == expected


def test_chunk_plan_writes_every_entry(spark, medium, scratch):
    plan = jobs.listing_chunk_plan(spark, medium, chunk_bytes=20_000, out_dir=scratch)
    from stowage.sinks import latest_version

    written = spark.read.json(f"{latest_version(spark, scratch)}/manifests")
    assert written.count() == plan.count()
    assert {"name", "year", "size", "facts", "chunk_id"} <= set(written.columns)
    ids = sorted(r.chunk_id for r in plan.select("chunk_id").distinct().collect())
    assert ids == list(range(len(ids)))


def _entry_problems_python(spark, tables):
    out = {}
    for m in spark.read.parquet(f"{tables}/manifest_files.parquet").collect():
        import re

        g = re.fullmatch(r"archive/tmp/chunks/chunks_([0-9]+)\.json", m.key)
        if not g:
            continue
        seen = set()
        for pos, e in enumerate(json.loads(m.body)):
            name = e.get("name") if isinstance(e.get("name"), str) else None
            y = e.get("year")
            valid = (isinstance(y, int) and not isinstance(y, bool)) or (isinstance(y, str) and y.isdigit())
            year = int(y) if valid else None
            probs = []
            if name is None:
                probs.append("name_missing")
            if "year" not in e:
                probs.append("year_missing")
            elif not valid:
                probs.append("year_invalid")
            if isinstance(y, str):
                probs.append("year_string")
            if not isinstance(e.get("size"), (int, float)) or isinstance(e.get("size"), bool):
                probs.append("size_missing")
            if (name, year) in seen:
                probs.append("repeated")
            seen.add((name, year))
            if probs:
                out[(int(g.group(1)), pos)] = (name, probs)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_entry_check_matches_python(spark, data_dir, scratch, folder):
    tables = f"{data_dir}/{folder}"
    got = {(r.chunk_id, r.position): (r.name, list(r.problems))
           for r in jobs.manifest_entry_check(spark, tables, out_dir=scratch).collect()}
    assert got == _entry_problems_python(spark, tables)
    from stowage.sinks import latest_version

    clean = spark.read.parquet(f"{latest_version(spark, scratch)}/clean").count()
    assert clean + len(got) == jobs.scan_manifest(spark, tables).count()


def test_transfer_chunk_copies_and_reruns(spark, medium, scratch):
    out = jobs.transfer_chunk(spark, medium, store_dir=scratch, run_id="2017_01_01_00_00_00_aaaaa")
    rows = out.collect()
    sources = {r.path: bytes(r.raw) for r in spark.read.parquet(f"{medium}/archive_files.parquet")
               .where(F.col("path").startswith("ftp://")).collect()}
    for r in rows:
        src = f"ftp://ftp.wx-mirror.invalid/pub/data/{r.year}/{r.name}"
        if src in sources:
            assert r.error is None and r.md5sum == hashlib.md5(sources[src]).hexdigest()
            with open(f"{scratch}/primary/{r.year}/{r.name}", "rb") as f:
                assert f.read() == sources[src]
        else:
            assert r.error and r.md5sum is None
    before = sorted(os.listdir(f"{scratch}/primary"))
    again = jobs.transfer_chunk(spark, medium, store_dir=scratch, run_id="2017_01_01_00_00_01_bbbbb")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert sorted(os.listdir(f"{scratch}/primary")) == before
    leftovers = [f for _, _, fs in os.walk(f"{scratch}/primary") for f in fs if f.endswith(".part")]
    assert leftovers == []
    ok = spark.read.csv(f"{scratch}/ledgers/checksums").count()
    bad = spark.read.csv(f"{scratch}/ledgers/errors").count()
    assert ok == 2 * sum(r.error is None for r in rows) and bad == 2 * sum(r.error is not None for r in rows)


def test_copy_rejects_escaping_names(spark, scratch):
    from stowage.operators import transfer

    # A made-up plan whose names try to leave the destination root.
    plan = spark.createDataFrame(
        [(0, 1995, name, f"ftp://s/1995/{name}", "d") for name in ("../evil", "ok.gz", "a\\b.gz", "gone.gz")],
        "chunk_id bigint, year int, name string, source string, dst_path string",
    )
    sources = plan.where("name != 'gone.gz'").select(F.col("source").alias("path"), F.lit(b"y").alias("raw"))
    rows = {r.name: r for r in transfer.copy_files(plan, sources, scratch).collect()}
    assert rows["../evil"].error.startswith("ValueError") and rows["ok.gz"].error is None
    assert rows["a\\b.gz"].error is None and rows["gone.gz"].error.startswith("FileNotFoundError")
    shuffled = transfer.copy_files(plan, sources, scratch, broadcast_rows=0)
    assert sorted(map(tuple, shuffled.collect()), key=str) == sorted(map(tuple, rows.values()), key=str)
    assert not os.path.exists(os.path.join(os.path.dirname(scratch), "evil"))


def test_validation_run_keeps_its_own_ledger(spark, medium, scratch):
    out = jobs.transfer_chunk(spark, medium, chunk=0, validation=True, store_dir=scratch,
                              run_id="2017_01_02_00_00_00_ccccc").collect()
    assert out and all(r.dst_path.startswith("s3://wx-archive/archive/tmp/data_validation/") for r in out)
    assert {r.chunk_id for r in out} == {0}
    ok = [r for r in out if r.error is None]
    assert spark.read.csv(f"{scratch}/ledgers/checksums_validation").count() == len(ok)
    assert not os.path.exists(f"{scratch}/ledgers/checksums")
    assert all(os.path.exists(f"{scratch}/replica/{r.year}/{r.name}") for r in ok)


def test_changed_source_replaces_the_copy(spark, scratch):
    from stowage.operators import transfer

    plan = spark.createDataFrame(
        [(0, 1995, "a.gz", "s/1995/a.gz", "d")], "chunk_id bigint, year int, name string, source string, dst_path string"
    )
    for raw in (b"old", b"newer"):
        sources = plan.select(F.col("source").alias("path"), F.lit(raw).alias("raw"))
        assert transfer.copy_files(plan, sources, scratch).first().bytes == len(raw)
    with open(f"{scratch}/1995/a.gz", "rb") as f:
        assert f.read() == b"newer"


def test_chunk_balance_adds_up(spark, medium):
    rows = jobs.chunk_balance_report(spark, medium, targets=(20_000,)).collect()
    files = jobs.assign_chunks_greedy(spark, medium, chunk_bytes=20_000).collect()
    for mode in ("prefix", "greedy"):
        sizes = [r.bytes for r in rows if r["mode"] == mode]
        assert sum(r.files for r in rows if r["mode"] == mode) == len(files)
        assert sum(sizes) == sum(r.size or 0 for r in files)
        assert {round(r.spread, 6) for r in rows if r["mode"] == mode} == {round(statistics.pstdev(sizes), 6)}
    assert {r.chunk_id for r in rows if r["mode"] == "greedy"} == {r.chunk_id for r in files}
