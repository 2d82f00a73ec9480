"""The timetable of repeated fetches, against a plain reading of the same crawl files."""

import re

import pytest

from stowage.plans import crawl
from tests import warc_plain


def plain_schedule(files):
    requested, ok, failed, delays = set(), set(), set(), {}
    host = lambda uri: re.sub(r":[0-9]*$", "", re.split(r"[/?#]", uri.split("://", 1)[1])[0].rpartition("@")[2]).lower()
    for content in files:
        for _, header, block, complete, has_body, _ in warc_plain.records(content):
            h = warc_plain._fields(header, has_body)
            kind, uri = h.get("WARC-Type"), h.get("WARC-Target-URI")
            if uri and kind == "request" and has_body:
                requested.add(uri)
            if uri and kind == "response" and complete and h.get("Content-Type", "").lower().startswith("application/http"):
                if status := re.match(r"\S+\s+([0-9]+)", block.split("\n")[0]):
                    (ok if int(status[1]) < 500 else failed).add(uri)
            if uri and kind == "metadata" and complete:
                for line in block.split("\n"):
                    name, _, value = line.partition(":")
                    if name.strip() == "robotsCrawlDelay" and re.fullmatch("[0-9]{1,9}", value.strip()):
                        delays[host(uri)] = max(int(value), delays.get(host(uri), 0))
    rows, seen = set(), {}
    for uri in sorted(requested - ok, key=str.encode):
        place = host(uri)
        rows.add((uri, place, "server_error" if uri in failed else "unanswered", delays.get(place, 1), delays.get(place, 1) * seen.get(place, 0)))
        seen[place] = seen.get(place, 0) + 1
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_schedule(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    files = [r.content for r in spark.read.parquet(f"{tables}/warc_files.parquet").collect()]
    found = [tuple(r) for r in crawl.recrawl_schedule(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_schedule(files)
