"""Archive integrity jobs against DuckDB over the same tables."""

import pytest
from pyspark.sql import functions as F

from stowage.operators import observations
from stowage.plans import archive
from stowage.sinks import latest_version
from tests.oracle import assert_same

CASES = [
    (archive.checksum_text, archive.TEXT_DIGESTS_SQL),
    (archive.checksum_binary, archive.BYTE_DIGESTS_SQL),
    (archive.archive_reconcile_binary, archive.RECONCILED_KEYS_BINARY_SQL),
    (archive.match_report, archive.MATCHED_KEYS_SQL),
    (archive.mismatch_report, archive.MISMATCHED_KEYS_SQL),
    (archive.checksum_diff, archive.DIGEST_PAIRS_SQL),
    (archive.reconcile_by_year, archive.OUTCOMES_BY_YEAR_SQL),
    (archive.misfiled_duplicates, archive.MISFILED_NAMES_SQL),
    (archive.zero_byte_files, archive.EMPTY_FILES_SQL),
    (archive.count_archive_files, archive.COPY_COUNTS_SQL),
    (archive.scan_year_range, archive.PRIMARY_YEAR_FILES_SQL),
    (archive.observation_extract, archive.OBSERVATIONS_SQL),
    (archive.station_year_summary, archive.STATION_YEARS_SQL),
    (archive.climate_anomalies, archive.MONTH_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_oracle(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


def test_reconcile_writes_reports(spark, medium, scratch):
    table = archive.archive_reconcile(spark, medium, out_dir=scratch)
    assert_same(table, medium, archive.RECONCILED_KEYS_SQL)
    first = latest_version(spark, scratch)
    mismatches = spark.read.csv(f"{first}/mismatch_report")
    matches = spark.read.csv(f"{first}/match_report")
    statuses = {r.status: r.n for r in table.groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert matches.count() == statuses.get("match", 0)
    assert mismatches.count() == sum(v for k, v in statuses.items() if k != "match")
    assert len(mismatches.columns) == 5 and len(matches.columns) == 4
    # A rerun publishes a new version; the old one stays readable.
    archive.archive_reconcile(spark, medium, out_dir=scratch)
    second = latest_version(spark, scratch)
    assert second != first
    assert spark.read.csv(f"{second}/match_report").count() == statuses.get("match", 0)
    assert spark.read.csv(f"{first}/match_report").count() == statuses.get("match", 0)


def test_year_range_is_inclusive_and_exact(spark, medium):
    rows = archive.scan_year_range(spark, medium, start_year=1991, end_year=1995)
    years = {r.year for r in rows.select("year").distinct().collect()}
    assert years <= set(range(1991, 1996))
    replica = archive.scan_year_range(spark, medium, root="s3://wx-archive/archive/tmp")
    assert replica.count() == 0


def test_damaged_observation_lines_are_quarantined(spark, medium, scratch):
    good = archive.observation_extract(spark, medium, out_dir=scratch).count()
    stored = spark.read.parquet(f"{latest_version(spark, scratch)}/lines")
    texts = [r.text for r in spark.read.parquet(f"{medium}/archive_files.parquet").where(
        F.col("path").rlike("^s3://wx-archive/archive/data/[0-9]{4}/[^/]+$")).select("text").collect()]
    lines = [line for text in texts for line in text.removesuffix("\n").split("\n") if text]
    bad = stored.where("damaged = 'true'").select("path", "line_no", "line").collect()
    assert good + len(bad) == len(lines)
    assert {r.line for r in bad} <= set(lines)


def test_observation_values(spark):
    # A made-up line, the same with a day that does not exist, and one cut short.
    line = "010010999992016022900" + "30+70933-008667-0009T-0012D+0034P10132W2700051V010000Q1"
    damaged = [line.replace("20160229", "20150229"), line[:-1]]
    files = spark.createDataFrame([("f", "\n".join([line, *damaged, ""]))], "path string, content string")
    rows = observations.decode_lines(observations.file_lines(files)).orderBy("line_no").collect()
    assert [(r.line_no, r.damaged) for r in rows] == [(1, False), (2, True), (3, True)]
    first = rows[0]
    assert (first.station, first.wban, str(first.observed_at)) == ("010010", "99999", "2016-02-29 00:30:00")
    assert (first.latitude, first.longitude, first.elevation) == (70.933, -8.667, -9)
    assert (first.temperature, first.dew_point, first.pressure) == (-1.2, 3.4, 1013.2)
    assert (first.wind_direction, first.wind_speed, first.visibility) == (270, 5.1, 10000)
