"""A plain-Python reading of the WARC record rules, for comparison in tests.

It walks each file's bytes record by record and keeps the rules in one
place, independent of the Spark expressions it is compared with.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re


def _fields(text: str, complete: bool) -> dict:
    lines = text.split("\n")
    if not complete:
        lines = lines[:-1]
    out = {}
    for line in lines:
        name, sep, value = line.partition(":")
        name = name.strip()
        if sep and name:
            out[name] = value.strip()
    return out


def records(content: str):
    data = content.encode("utf-8")
    n = len(data)
    def marker_from(start):
        i = start
        while i < n:
            e = data.find(b"\n", i)
            end = n if e < 0 else e
            if data[i:end].strip() == b"WARC/1.0":
                return i
            if e < 0:
                return -1
            i = e + 1
        return -1

    pos = marker_from(0)
    no = 0
    while pos >= 0:
        no += 1
        e = data.find(b"\n", pos)
        hs = n if e < 0 else e + 1
        # header up to empty line
        i, body = hs, -1
        while True:
            e = data.find(b"\n", i)
            if e < 0:
                break
            if data[i:e].rstrip(b"\r") == b"":
                body = e + 1
                break
            i = e + 1
        if body < 0:
            header = data[hs:].decode("utf-8", "replace")
            yield no, header, "", False, False, 0
            return
        header = data[hs:body].decode("utf-8", "replace")
        h = _fields(header, True)
        cl = h.get("Content-Length")
        if cl is None or not re.fullmatch(r"[0-9]+", cl):
            yield no, header, data[body:].decode("utf-8", "replace"), False, True, n - body
            return
        cl = int(cl)
        if body + cl + 4 > n:
            yield no, header, data[body:].decode("utf-8", "replace"), False, True, min(cl, n - body)
            return
        yield no, header, data[body:body + cl].decode("utf-8", "replace"), True, True, cl
        nxt = body + cl
        # the next record starts at the first marker line beginning at or after nxt
        if data[nxt - 1:nxt] != b"\n":
            e = data.find(b"\n", nxt)
            nxt = n if e < 0 else e + 1
        pos = marker_from(nxt)


def _date(v):
    if v is None:
        return None
    s = v[:19]
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})", s)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def extract(path: str, content: str):
    for no, header, block, complete, has_body, block_bytes in records(content):
        h = _fields(header, complete or has_body)
        ct = (h.get("Content-Type") or "").lower()
        is_http = ct.startswith("application/http")
        is_fields = ct.startswith("application/warc-fields")
        status = location = payload = None
        body = {}
        head = block
        rest = ""
        i = block.find("\r\n\r\n")
        j = block.find("\n\n")
        if j >= 0 and (i < 0 or j < i):
            head, rest, has_sep = block[:j], block[j + 2:], True
        elif i >= 0:
            head, rest, has_sep = block[:i], block[i + 4:], True
        else:
            has_sep = False
        if is_fields:
            body = _fields(block, complete)
        elif is_http:
            after = head.split("\n", 1)[1] if "\n" in head else ""
            body = _fields(after, complete or has_sep)
        wtype = h.get("WARC-Type")
        if complete and wtype == "response" and is_http:
            first = head.split("\n", 1)[0].rstrip("\r")
            m = re.match(r"\S+\s+([0-9]+)", first)
            status = int(m.group(1)) if m else None
            location = body.get("Location")
            payload = rest
        elif complete:
            payload = block
        cl = h.get("Content-Length")
        yield {
            "path": path, "record_no": no, "warc_type": wtype, "record_id": h.get("WARC-Record-ID"),
            "warc_date": _date(h.get("WARC-Date")),
            "content_length": int(cl) if cl is not None and re.fullmatch(r"[0-9]+", cl) else None,
            "target_uri": h.get("WARC-Target-URI"), "concurrent_to": h.get("WARC-Concurrent-To"),
            "http_status": status, "location": location, "payload": payload, "complete": complete,
            "headers": h, "body": body, "block_bytes": block_bytes, "is_http": is_http,
            "record": header + block,
        }


def sha1_label(text: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(text.encode("utf-8")).digest()).decode()


def line_tags(path: str, content: str):
    record_no, rid = 0, None
    lines = content.split("\n")
    ids = {}
    r = 0
    for line in lines:
        if line.strip() == "WARC/1.0":
            r += 1
        if r >= 1 and r not in ids and line.startswith("WARC-Record-ID:"):
            ids[r] = line[len("WARC-Record-ID:"):].strip()
    for no, line in enumerate(lines):
        if line.strip() == "WARC/1.0":
            record_no += 1
        yield path, no, record_no, ids.get(record_no) if record_no >= 1 else None, line


def summaries(path: str, content: str):
    groups = {}
    r = 0
    for line in content.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if line.strip() == "WARC/1.0":
            r += 1
        groups.setdefault(r, []).append(line)
    for r, lines in groups.items():
        if r == 0:
            continue
        vals = {}
        text = None
        for line in lines:
            if ":" in line:
                name, _, value = line.partition(":")
                vals[name] = value.strip()
            elif line.strip() and line.strip() != "WARC/1.0":
                text = line
        yield (path, r, vals.get("WARC-Record-ID"), vals.get("WARC-Type"), vals.get("WARC-Date"),
               vals.get("WARC-IP-Address"), vals.get("hostname"), text)
