"""Physical plans: Python runs only where the work cannot be expressed in the JVM,
and filters and column pruning reach the Parquet scans."""

import contextlib
import io
import re

import pytest

from stowage.plans import archive, crawl, inventory, transfer

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    archive.checksum_text, archive.checksum_binary, archive.archive_reconcile_binary, archive.match_report,
    archive.mismatch_report, archive.checksum_diff, archive.reconcile_by_year, archive.misfiled_duplicates,
    archive.count_archive_files, archive.scan_year_range,
    inventory.scan_inventory, inventory.preview_store_index, inventory.year_copy_totals,
    inventory.crawl_keys_by_segment, inventory.crawl_path_select, inventory.last_chunk_number,
    inventory.approx_size_quantiles, inventory.parse_mlsd_listing, inventory.parse_unix_listing,
    inventory.listing_disagreements, inventory.orphan_files, inventory.size_changed_files,
    inventory.transfer_coverage_by_year, inventory.scan_index_csv, inventory.missing_files,
    transfer.scan_manifest, transfer.chunk_year_coverage, transfer.chunk_stats, transfer.copy_plan,
    transfer.manifest_coverage_check, transfer.chunk_progress, transfer.transfer_run_summary,
    transfer.unresolved_failures, transfer.transfer_verify, transfer.replica_transfer_verify,
    crawl.warc_line_tags, crawl.crawl_record_summary,
]

FRAMED = [
    crawl.scan_warc_records, crawl.warc_field_pairs, crawl.warc_length_check, crawl.warc_digest_check,
    crawl.response_status_counts, crawl.crawl_host_status, crawl.duplicate_payloads,
    crawl.warc_file_structure_check, crawl.unanswered_requests, crawl.warcinfo_catalog,
    crawl.approx_distinct_hosts, crawl.approx_distinct_urls, crawl.fetch_time_by_host,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, small, job):
    plan = _plan(job(spark, small))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("job", FRAMED, ids=[j.__name__ for j in FRAMED])
def test_framing_is_the_only_python(spark, small, job):
    plan = _plan(job(spark, small))
    assert "MapInArrow" in plan
    assert not [n for n in PYTHON_NODES if n != "MapInArrow" and n in plan]
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan, re.M)) == 1


def test_scans_are_pruned_and_filtered(spark, small):
    plan = _plan(archive.checksum_diff(spark, small))
    assert "ReadSchema: struct<path:string,text:string>" in plan
    assert "StringStartsWith(path,s3://wx-archive/archive/data/)" in plan
    plan = _plan(inventory.preview_store_index(spark, small))
    assert "ReadSchema: struct<key:string,bucket:string,size:bigint,listed_at:timestamp>" in plan
    assert "EqualTo(bucket,wx-archive)" in plan
    assert "TakeOrderedAndProject" in plan
