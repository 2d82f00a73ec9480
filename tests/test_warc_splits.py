"""Several tasks on one compressed WARC file. The records are made up for the tests."""

import gzip
import hashlib
import io
import random
import tracemalloc
import zlib

import pyarrow as pa
import pytest

from stowage.sources import warc, warc_splits
from stowage.sources.warc import frame_records


def _record(n, block):
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{n}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _stored(data):
    """A gzip member that holds ``data`` uncompressed, so that its bytes show in the file."""
    member = zlib.compressobj(0, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
    return member.compress(data) + member.flush()


@pytest.fixture(scope="module")
def members():
    draw = random.Random(5)
    small = [_record(n, f"text {n} WARC/1.0\r\n".encode() * draw.randint(0, 40)) for n in range(150)]
    inner = b"".join(gzip.compress(x) for x in small[:60])  # a payload that is itself a compressed crawl file
    return [gzip.compress(x) for x in small[:70]] + [_stored(_record("inner", inner))] + [gzip.compress(x) for x in small[70:]]


def _sequential(data):
    text = gzip.decompress(data)
    found = [(o, n + 4, hashlib.sha1(text[o : o + n + 4]).hexdigest()) for *_, o, n in frame_records(text)]
    return [(no, *x) for no, x in enumerate(found, 1)]


def _read(spark, root, split):
    rows = warc_splits.read_warc_splits(spark, root, split).orderBy("path", "record_no").collect()
    return rows, [(r.record_no, r.record_offset, r.record_length, r.sha1) for r in rows]


def test_records_equal_those_of_a_sequential_read(spark, scratch, members):
    data = b"".join(members)
    with open(f"{scratch}/crawl.warc.gz", "wb") as out:
        out.write(data)
    begins = [warc_splits.find_member(io.BytesIO(data), at, at + 700, len(data)) for at in range(700, len(data), 700)]
    true = {sum(map(len, members[:n])) for n in range(len(members))}
    assert any(x is not None and x not in true for x in begins)  # some ranges do assume a wrong beginning
    for split in (700, 1 << 30):
        assert _read(spark, scratch, split)[1] == _sequential(data)


def test_damaged_and_plain_files(spark, scratch, members):
    whole = members[:40]
    cut = b"".join(whole)[:-30]
    bad = b"".join([*whole[:20], whole[20][:-8] + bytes(8), *whole[21:]])
    plain = b"".join(map(gzip.decompress, whole[:5]))
    for name, data in {"cut": cut, "bad": bad, "plain": plain, "empty": b""}.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(data)
    rows, _ = _read(spark, scratch, 500)
    count = lambda name, whole: sum(r.path == name and r.complete == whole for r in rows)
    assert count("cut", True) == 39 and count("plain", True) == 5 and count("empty", True) == 0
    assert count("bad", True) in (20, 21) and not any(r.path == "bad" and r.record_no > 21 for r in rows)


def test_framing_copies_one_file_of_a_batch_at_a_time():
    # Crawl files made up for this test: 200 of 100 kB.
    content = b"WARC/1.0\r\nContent-Length: 100000\r\n\r\n" + b"x" * 100_000 + b"\r\n\r\n"
    batch = pa.RecordBatch.from_pydict({"path": [f"f{i}" for i in range(200)], "content": [content] * 200})
    tracemalloc.start()
    records = sum(framed.num_rows for framed in warc._frame_batches(True)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert records == 200
    assert peak < 2_000_000
