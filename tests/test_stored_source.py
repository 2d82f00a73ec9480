"""The data source over stored files, on small files that the tests write."""

import os

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, IsNotNull

from stowage.sources import stored_source
from stowage.sources.stored_source import StoredFiles, StoredFilesReader


@pytest.fixture()
def root(scratch):
    for year in range(1990, 2000):
        os.makedirs(f"{scratch}/{year}")
        for name, data in (("a.gz", b"x" * year), ("_b", b"")):
            with open(f"{scratch}/{year}/{name}", "wb") as out:
                out.write(data)
    os.makedirs(f"{scratch}/notes")
    os.symlink("/nowhere", f"{scratch}/1991/broken")  # reading it fails
    return scratch


def test_condition_on_the_year_decides_what_is_opened(root, monkeypatch):
    opened = []
    open_root = stored_source.open_root

    class Counting:
        def __init__(self, filesystem):
            self.filesystem = filesystem

        def get_file_info(self, selector):
            return self.filesystem.get_file_info(selector)

        def open_input_stream(self, path, **options):
            opened.append(path)
            return self.filesystem.open_input_stream(path, **options)

    monkeypatch.setattr(stored_source, "open_root", lambda path: (Counting(open_root(path)[0]), open_root(path)[1]))
    reader = StoredFilesReader(root, 5000)
    other = GreaterThan(("size",), 5)
    assert list(reader.pushFilters([IsNotNull(("year",)), EqualTo(("year",), 1995), other]))[1:] == [other]
    rows = [r for part in reader.partitions() for batch in reader.read(part) for r in batch.to_pylist()]
    assert len(opened) == 2 and {(r["year"], r["name"], r["size"]) for r in rows} == {(1995, "a.gz", 1995), (1995, "_b", 0)}


def test_reading_through_spark(spark, root):
    spark.dataSource.register(StoredFiles)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        files = spark.read.format("stored_files").option("partitionBytes", 8000).load(root)
        found = files.where("year >= 1993 and year < 1997").selectExpr("year", "name", "size", "length(content) as n").collect()
        assert sorted(found) == [(y, n, s, s) for y in range(1993, 1997) for n, s in (("_b", 0), ("a.gz", y))]
        assert files.where("year = 2050").count() == 0
        assert files.where("year > 1991").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
