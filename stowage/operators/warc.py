"""WARC record parsing and crawl analytics, all in JVM expressions.

Records come from the length framing in :mod:`stowage.sources.warc` as raw
header and block text. Field lines are split at their first colon with the
name and value stripped; lines without a colon or with an empty name are
ignored, and a repeated name keeps its last value. For a record cut off by
the end of the file, a last line without its newline is cut off too and is
not read as a field.

Line views (``tag_record_lines``, ``summarize_records``) split each file's
lines into per-record arrays inside the file's row, so no line is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.functions import as_long, as_non_negative_long, host_of, segment_after, strip, warc_sha1
from stowage.sources.warc import frame_warc

MARKER = "WARC/1.0"
# White space as str.strip() removes it for ASCII text.
_WS = "' \\t\\n\\r\\u000C\\u000B'"


def _strip(e: str) -> str:
    return f"btrim({e}, {_WS})"


def field_map(text: str, complete: str = "true") -> Column:
    """Map of the ``Name: value`` lines of column ``text`` (SQL expressions).

    When ``complete`` is false the text after its last newline is a cut-off
    line and is dropped. The fold keeps the last value of a repeated name.
    """
    whole = (
        f"(case when {complete} then {text} else substring({text}, 1, "
        f"length({text}) - length(substring_index({text}, '\\n', -1))) end)"
    )
    pairs = (
        f"transform(filter(split({whole}, '\\n', -1), l -> instr(l, ':') > 0), "
        f"l -> named_struct('k', {_strip('substring_index(l, chr(58), 1)')}, "
        f"'v', {_strip('substring(l, instr(l, chr(58)) + 1)')}))"
    )
    fold = (
        f"aggregate(filter({pairs}, p -> p.k != ''), cast(map() as map<string,string>), "
        "(acc, p) -> map_concat(map_filter(acc, (k, v) -> k != p.k), map(p.k, p.v)))"
    )
    return F.expr(fold)


def _http_split() -> tuple[Column, Column, Column]:
    """Head (status line and headers), payload and whether an empty line exists."""
    start, block = F.col("after_empty_line"), F.col("block").cast("binary")
    # Cut as bytes: a payload in another encoding stays as it is.
    head = F.substring(block, F.lit(1), F.coalesce(start, F.length(block))).cast("string")
    payload = F.substring(block, start + 1, F.length(block)).cast("string")
    return (
        F.when(start.isNull(), head).otherwise(F.regexp_replace(head, r"\r?\n\r?\n\z", "")),
        F.coalesce(payload, F.lit("")),
        start.isNotNull(),
    )


def warc_date(value: Column) -> Column:
    """First 19 characters as ``yyyy-MM-ddTHH:mm:ss`` without zone, else null."""
    s = F.substring(value, 1, 19)
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    parts = [F.regexp_extract(s, pattern, i).cast("int") for i in range(1, 7)]
    return F.when(
        s.rlike(pattern),
        F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")),
    )


def parse_records(framed: DataFrame) -> DataFrame:
    """Framed records with header and body maps and the HTTP split.

    Columns: ``path, record_no, header, block, block_bytes, complete,
    headers, content_type, is_http, is_fields, http_head, payload_text,
    body``.
    """
    with_headers = framed.withColumn("headers", field_map("header", "complete or has_body"))
    ct = F.lower(F.try_element_at("headers", F.lit("Content-Type")))
    typed = with_headers.withColumn("content_type", ct).withColumns({
        "is_http": F.coalesce(F.col("content_type").startswith("application/http"), F.lit(False)),
        "is_fields": F.coalesce(F.col("content_type").startswith("application/warc-fields"), F.lit(False)),
    })
    head, payload, has_sep = _http_split()
    split = typed.withColumns({"http_head": head, "payload_text": payload, "_has_sep": has_sep})
    http_fields_text = F.expr(
        "case when instr(http_head, '\\n') > 0 then substring(http_head, instr(http_head, '\\n') + 1) "
        "else '' end"
    )
    split = split.withColumn("_http_fields_text", http_fields_text)
    body = (
        F.when(F.col("is_fields"), field_map("block", "complete"))
        .when(F.col("is_http"), field_map("_http_fields_text", "complete or _has_sep"))
        .otherwise(F.create_map().cast("map<string,string>"))
    )
    parsed = split.withColumn("body", body).drop("_http_fields_text")
    # A generator keeps the maps computed once per record; a projection would
    # be inlined into every later reference and parse the text again.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def _http_status() -> Column:
    status_line = F.regexp_replace(F.substring_index(F.col("http_head"), "\n", 1), "\r$", "")
    return F.regexp_extract(status_line, r"^\S+\s+([0-9]+)", 1).try_cast("int")


RECORD_COLUMNS = [
    "path", "record_no", "warc_type", "record_id", "warc_date", "content_length",
    "target_uri", "concurrent_to", "http_status", "location", "payload", "complete",
]


def extract_records(parsed: DataFrame) -> DataFrame:
    """Typed records: the columns of :data:`RECORD_COLUMNS` plus ``headers``,
    ``body``, ``header`` (raw text), ``block_bytes``, ``is_http``."""
    h = F.col("headers")

    def hv(name: str) -> Column:
        return F.try_element_at(h, F.lit(name))

    warc_type = hv("WARC-Type")
    http_response = F.col("complete") & (warc_type == "response") & F.col("is_http")
    status = _http_status()
    return parsed.select(
        "path",
        "record_no",
        warc_type.alias("warc_type"),
        hv("WARC-Record-ID").alias("record_id"),
        warc_date(hv("WARC-Date")).alias("warc_date"),
        as_non_negative_long(hv("Content-Length")).alias("content_length"),
        hv("WARC-Target-URI").alias("target_uri"),
        hv("WARC-Concurrent-To").alias("concurrent_to"),
        F.when(http_response, status).alias("http_status"),
        F.when(http_response, F.try_element_at("body", F.lit("Location"))).alias("location"),
        F.when(http_response, F.col("payload_text"))
        .when(F.col("complete"), F.col("block"))
        .alias("payload"),
        "complete",
        "headers",
        "body",
        "header",
        "block_bytes",
        "is_http",
    )


def warc_records(warc_files: DataFrame, payloads: bool = True) -> DataFrame:
    """Frame, parse and type the records of ``path, content`` WARC rows.

    Without ``payloads`` those of HTTP messages are empty.
    """
    return extract_records(parse_records(frame_warc(warc_files, payloads)))


def url_index(parsed: DataFrame) -> DataFrame:
    """Where each complete response lies: its URI, and file, byte offset and length.

    The bytes from ``record_offset`` on, ``record_length`` of them, are the whole
    record. ``mime`` is the last Content-Type of the HTTP headers without parameters.
    """
    header = F.col("headers")
    types = (
        "filter(split(http_head, '\\n', -1), "
        f"(l, i) -> i > 0 and instr(l, ':') > 0 and lower({_strip('substring_index(l, chr(58), 1)')}) = 'content-type')"
    )
    last = F.try_element_at(F.expr(types), F.lit(-1))
    value = F.substring_index(F.substring(last, F.instr(last, ":") + 1, F.length(last)), ";", 1)
    return parsed.where(F.col("complete") & (F.try_element_at(header, F.lit("WARC-Type")) == "response")).select(
        F.try_element_at(header, F.lit("WARC-Target-URI")).alias("uri"),
        warc_date(F.try_element_at(header, F.lit("WARC-Date"))).alias("fetched_at"),
        F.when(F.col("is_http"), _http_status()).alias("http_status"),
        F.when(F.col("is_http"), F.lower(strip(value))).alias("mime"),
        F.try_element_at(header, F.lit("WARC-Payload-Digest")).alias("digest"),
        "path", "record_offset", "record_length",
    )


def field_pairs(parsed: DataFrame) -> DataFrame:
    """One row per record field; a body field replaces a header field of its name."""
    merged = F.map_concat(
        F.map_filter("headers", lambda k, v: ~F.map_contains_key(F.col("body"), k)), F.col("body")
    )
    return parsed.select("path", "record_no", F.explode(merged).alias("field", "value"))


# ----------------------------------------------------------- record checks


def responses(records: DataFrame, complete_only: bool = True) -> DataFrame:
    """Response records, with the host of their target URI."""
    rows = records.where(F.col("warc_type") == "response")
    if complete_only:
        rows = rows.where(F.col("complete"))
    return rows.withColumn("host", host_of(F.col("target_uri")))


def length_problems(records: DataFrame) -> DataFrame:
    """Records with unusable lengths, cut off, or with a wrong HTTP length."""
    http_len = as_long(F.try_element_at("body", F.lit("Content-Length")))
    payload_len = F.octet_length("payload").cast("bigint")
    http_check = (
        F.col("complete") & (F.col("warc_type") == "response") & F.col("is_http")
        & http_len.isNotNull() & (http_len != payload_len)
    )
    problem = (
        F.when(F.col("content_length").isNull(), "bad_length")
        .when(~F.col("complete"), "truncated")
        .when(http_check, "http_length")
    )
    declared = F.when(problem == "truncated", F.col("content_length")).when(problem == "http_length", http_len)
    actual = F.when(problem == "truncated", F.col("block_bytes")).when(problem == "http_length", payload_len)
    return records.select(
        "path", "record_no", "record_id", problem.alias("problem"),
        declared.cast("bigint").alias("declared"), actual.cast("bigint").alias("actual"),
    ).where(F.col("problem").isNotNull())


def digest_check(records: DataFrame) -> DataFrame:
    """Declared payload digest against ``sha1:`` + base32 SHA-1 of the payload."""
    declared = F.try_element_at("headers", F.lit("WARC-Payload-Digest"))
    rows = records.where(
        F.col("complete") & (F.col("warc_type") == "response") & F.col("is_http") & declared.isNotNull()
    )
    return rows.select(
        "path", "record_no", "target_uri", declared.alias("declared"),
        warc_sha1(F.col("payload")).alias("computed"),
    ).withColumn("ok", F.col("declared") == F.col("computed"))


def status_counts(records: DataFrame) -> DataFrame:
    """Responses and distinct hosts per HTTP status."""
    rows = responses(records).where(F.col("http_status").isNotNull())
    return rows.groupBy("http_status").agg(
        F.count("*").alias("responses"), F.count_distinct("host").alias("hosts")
    )


def host_status(records: DataFrame) -> DataFrame:
    """Per host: responses, successes, redirects, client and server errors."""
    rows = responses(records).where(F.col("http_status").isNotNull())
    s = F.col("http_status")
    return rows.groupBy("host").agg(
        F.count("*").alias("responses"),
        F.count_if(s.between(200, 299)).alias("ok"),
        F.count_if(s.between(300, 399)).alias("redirects"),
        F.count_if(s.between(400, 499)).alias("client_errors"),
        F.count_if(s.between(500, 599)).alias("server_errors"),
    )


def fetch_times(records: DataFrame) -> DataFrame:
    """Average and largest fetch time per host, metadata matched to responses.

    One pass: metadata rows are keyed by the response id they point to and
    response rows by their own id, grouped per file and id, then per host.
    Record ids are unique within a file, so each fetch meets one response.
    """
    t = F.col("warc_type")
    is_meta = (t == "metadata") & F.col("concurrent_to").isNotNull()
    is_resp = (t == "response") & F.col("record_id").isNotNull()
    ms = as_long(F.try_element_at("body", F.lit("fetchTimeMs")))
    keyed = records.where(is_meta | is_resp).select(
        "path",
        F.when(is_resp, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("response_id"),
        F.when(is_meta & ~is_resp, ms).alias("ms"),
        F.when(is_resp, host_of(F.col("target_uri"))).alias("host"),
        is_resp.alias("is_resp"),
    )
    per_response = keyed.groupBy("path", "response_id").agg(
        F.count_if("is_resp").alias("responses"),
        F.max("host").alias("host"),
        F.count("ms").alias("n"),
        F.sum("ms").alias("total"),
        F.max("ms").alias("longest"),
    ).where((F.col("responses") > 0) & (F.col("n") > 0))
    return per_response.groupBy("host").agg(
        F.sum(F.col("n") * F.col("responses")).alias("fetches"),
        (F.sum(F.col("total") * F.col("responses")) / F.sum(F.col("n") * F.col("responses"))).alias("mean_ms"),
        F.max("longest").alias("max_ms"),
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Digests of non-empty payloads shared by two or more complete responses."""
    rows = responses(records).where(F.col("payload").isNotNull() & (F.col("payload") != ""))
    grouped = rows.groupBy(warc_sha1(F.col("payload")).alias("digest")).agg(
        F.count("*").alias("responses"),
        F.count_distinct("target_uri").alias("uris"),
        F.min("target_uri").alias("first_uri"),
    )
    return grouped.where(F.col("responses") >= 2)


def file_structure(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per WARC file: record counts by type, first type, truncation, date span."""
    t = F.col("warc_type")
    per_file = records.groupBy("path").agg(
        F.count("*").alias("records"),
        F.count_if(t == "warcinfo").alias("warcinfo"),
        F.count_if(t == "request").alias("request"),
        F.count_if(t == "response").alias("response"),
        F.count_if(t == "metadata").alias("metadata"),
        F.min_by(t, F.col("record_no")).alias("first_type"),
        F.max_by(~F.col("complete"), F.col("record_no")).alias("truncated"),
        F.min("warc_date").alias("first_date"),
        F.max("warc_date").alias("last_date"),
    )
    counts = ["records", "warcinfo", "request", "response", "metadata"]
    out = files.select("path").join(per_file, "path", "left")
    return out.select(
        "path",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        (F.coalesce("records", F.lit(0)) - F.coalesce("warcinfo", F.lit(0)) - F.coalesce("request", F.lit(0))
         - F.coalesce("response", F.lit(0)) - F.coalesce("metadata", F.lit(0))).cast("bigint").alias("other"),
        "first_type", "truncated", "first_date", "last_date",
    )


def segment_status(records: DataFrame) -> DataFrame:
    """Per crawl segment: files, truncated files, and responses by status class.

    Ranks segments for re-crawling: a segment with many cut-off files or
    server errors is the first to fetch again.
    """
    per_file = records.groupBy("path").agg(
        F.max_by(~F.col("complete"), F.col("record_no")).alias("_truncated"),
        F.count_if((F.col("warc_type") == "response") & F.col("complete")).alias("_responses"),
        F.count_if(F.col("http_status").between(200, 299)).alias("_ok"),
        F.count_if(F.col("http_status").between(300, 399)).alias("_redirects"),
        F.count_if(F.col("http_status").between(400, 499)).alias("_client"),
        F.count_if(F.col("http_status").between(500, 599)).alias("_server"),
    )
    return per_file.groupBy(segment_after(F.col("path"), "segments").alias("segment")).agg(
        F.count("*").alias("files"),
        F.count_if("_truncated").alias("truncated_files"),
        F.sum("_responses").alias("responses"),
        F.sum("_ok").alias("ok"),
        F.sum("_redirects").alias("redirects"),
        F.sum("_client").alias("client_errors"),
        F.sum("_server").alias("server_errors"),
    )


def unanswered_requests(records: DataFrame) -> DataFrame:
    """Requests with no response in the same file pointing back to them.

    One pass: requests keyed by their id and responses by the id they
    answer meet in one window per file and id. Responses without a target
    id are left out, so a request without an id is never answered.
    """
    t = F.col("warc_type")
    cols = ["path", "record_no", "record_id", "target_uri"]
    rows = records.where((t == "request") | ((t == "response") & F.col("concurrent_to").isNotNull()))
    keyed = rows.select(
        *cols, (t == "request").alias("is_req"),
        F.when(t == "request", F.col("record_id")).otherwise(F.col("concurrent_to")).alias("_key"),
    )
    per_id = Window.partitionBy("path", "_key")
    answered = keyed.withColumn("_answers", F.count_if(~F.col("is_req")).over(per_id))
    return answered.where(F.col("is_req") & (F.col("_answers") == 0)).select(*cols)


def warcinfo_catalog(records: DataFrame) -> DataFrame:
    """Each file's warcinfo records: file name, crawler host, software, crawl, operator."""
    b = F.col("body")
    return records.where(F.col("warc_type") == "warcinfo").select(
        "path", "record_no", "record_id",
        F.try_element_at("headers", F.lit("WARC-Filename")).alias("filename"),
        F.try_element_at(b, F.lit("hostname")).alias("hostname"),
        F.try_element_at(b, F.lit("software")).alias("software"),
        F.try_element_at(b, F.lit("isPartOf")).alias("is_part_of"),
        F.try_element_at(b, F.lit("operator")).alias("operator"),
    )


# --------------------------------------------------------------- sketches


def approx_distinct_hosts(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct response hosts per crawl segment.

    ``hll_sketch_agg`` keeps a mergeable sketch of ``2**lg_k`` buckets per
    group (relative standard error about ``1.04 / sqrt(2**lg_k)``, 0.8% at
    14), and small groups are counted exactly.
    """
    rows = responses(records, complete_only=False).withColumn("segment", segment_after(F.col("path"), "segments"))
    return rows.groupBy("segment").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k)).cast("double").alias("hosts_estimate")
    )


def approx_distinct_urls(records: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct target URIs of all responses
    (relative standard error about 0.4% at ``lg_k`` 16)."""
    rows = records.where(F.col("warc_type") == "response")
    return rows.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("target_uri", lg_k)).cast("double").alias("uris_estimate")
    )


def heavy_hosts(records: DataFrame, share: float = 0.05) -> DataFrame:
    """Hosts with at least ``share`` of all responses, with their counts.

    Counts per host are combined map-side, so the shuffle carries at most
    one row per host and task. The per-host table is checkpointed once; the
    total is a scalar subquery over it, so the records are read once.
    """
    from stowage.session import shared_dir

    shared_dir(records.sparkSession)
    rows = responses(records, complete_only=False)
    per_host = rows.groupBy("host").agg(F.count("*").alias("c")).checkpoint()
    total = per_host.agg(F.sum("c").alias("n"))
    return per_host.where(F.col("host").isNotNull() & (F.col("c") >= F.lit(share) * total.scalar())).select(
        "host", F.col("c").cast("double").alias("responses_estimate")
    )


# ------------------------------------------------------------- line views


def record_line_ranges(warc_files: DataFrame) -> DataFrame:
    """Each file's lines grouped by record: ``path, record_no, first_line, lines``.

    ``record_no`` counts marker lines up to and including each line; lines
    before the first marker form record 0. Lines keep their trailing CR.
    """
    # The generator keeps the split array materialized once per file; a plain
    # projection would be inlined into the lambdas below and re-split per line.
    split = warc_files.select(
        "path", F.explode(F.array(F.split("content", "\n", -1))).alias("lines")
    )
    marker = _strip("get(lines, i)")
    ranged = split.selectExpr(
        "path",
        "lines",
        f"filter(sequence(0, size(lines) - 1), i -> {marker} = '{MARKER}') as markers",
    ).selectExpr(
        "path",
        "transform(arrays_zip(concat(array(0), markers), concat(markers, array(size(lines)))), "
        "(r, k) -> named_struct('record_no', cast(k as bigint), 'first_line', r['0'], "
        "'lines', slice(lines, r['0'] + 1, r['1'] - r['0']))) as records",
    )
    return ranged.select("path", F.explode("records").alias("r")).select(
        "path", "r.record_no", "r.first_line", "r.lines"
    ).where(F.size("lines") > 0)


def tag_record_lines(ranges: DataFrame) -> DataFrame:
    """One row per line: ``path, line_no, record_no, record_id, line``."""
    rid = F.expr(
        "case when record_no >= 1 then "
        + _strip("substring(try_element_at(filter(lines, l -> startswith(l, 'WARC-Record-ID:')), 1), 16)")
        + " end"
    )
    return ranges.withColumn("record_id", rid).select(
        "path", "record_no", "record_id", "first_line", F.posexplode("lines").alias("pos", "line")
    ).select(
        "path", (F.col("first_line") + F.col("pos")).cast("bigint").alias("line_no"),
        "record_no", "record_id", "line",
    )


def summarize_records(ranges: DataFrame) -> DataFrame:
    """Per record: last record id, type, date, IP address and crawler host
    lines, and the last plain text line (non-blank, no colon, not a marker)."""
    cleaned = ranges.where(F.col("record_no") >= 1).withColumn(
        "lines", F.transform("lines", lambda l: F.regexp_replace(l, r"\r\z", ""))
    )

    def last_value(name: str) -> Column:
        prefix = name + ":"
        line = f"try_element_at(filter(lines, l -> startswith(l, '{prefix}')), -1)"
        return F.expr(_strip(f"substring({line}, {len(prefix) + 1})"))

    text = F.expr(
        "try_element_at(filter(lines, l -> "
        + _strip("l") + " != '' and instr(l, ':') = 0 and " + _strip("l") + f" != '{MARKER}'), -1)"
    )
    return cleaned.select(
        "path", "record_no",
        last_value("WARC-Record-ID").alias("record_id"),
        last_value("WARC-Type").alias("warc_type"),
        last_value("WARC-Date").alias("date"),
        last_value("WARC-IP-Address").alias("ip_address"),
        last_value("hostname").alias("host"),
        text.alias("text"),
    )


# --------------------------------------------------------------- redirects


def latest_responses(records: DataFrame) -> DataFrame:
    """One complete response per target URI: the latest by date, then id."""
    rows = responses(records).where(F.col("target_uri").isNotNull())
    pick = F.max_by(F.struct("http_status", "location"), F.struct("warc_date", "record_id"))
    return rows.groupBy(F.col("target_uri").alias("uri")).agg(pick.alias("r")).select(
        "uri", F.col("r.http_status").alias("status"), F.col("r.location").alias("location")
    )

