"""Inventories of the source server and the object store.

The source server is listed two ways: machine listings (MLSD, RFC 3659)
and long-format ``ls -l`` listings. The object store is listed as
``bucket, key, size`` rows. These operators parse the listings, build the
``year, bytes, path`` indexes, and compare the sides to find files to fetch
again, files that changed and files nobody listed.

All comparisons are equi-joins or anti-joins on ``(year, name)``; each side
is first reduced to one row per pair with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage import layout
from stowage.functions import as_long, base_name, parent_name
from stowage.sources.listing import latest_objects, year_objects

# ---------------------------------------------------------------- MLSD lines


def parse_mlsd_listing(lines: DataFrame) -> DataFrame:
    """Typed MLSD entries: ``year, name, type, size, modify, facts``.

    The name is everything after the first '; ' (it may hold spaces, ';'
    or '='); the facts before it are ';'-separated ``fact=value`` items,
    the value being everything after the item's first '='. Fact names are
    lower-cased and a repeated fact keeps its last value. Entries named '.'
    or '..' are dropped; a line without '; ' gives a null name and no facts.
    """
    parsed = lines.selectExpr(
        "year",
        "case when instr(line, '; ') > 0 then substring(line, instr(line, '; ') + 2) end as name",
        "case when instr(line, '; ') > 0 then substring(line, 1, instr(line, '; ') - 1) end as fact_text",
    ).selectExpr(
        "year",
        "name",
        "transform(filter(coalesce(split(fact_text, ';'), array()), x -> x != ''), x -> named_struct("
        "'k', lower(substring_index(x, '=', 1)),"
        "'v', case when instr(x, '=') > 0 then substring(x, instr(x, '=') + 1) else '' end)) as items",
    ).selectExpr(
        "year",
        "name",
        "aggregate(items, cast(map() as map<string,string>), "
        "(acc, e) -> map_concat(map_filter(acc, (k, v) -> k != e.k), map(e.k, e.v))) as facts",
    )
    facts = F.col("facts")
    return parsed.where(~F.col("name").isin(".", "..") | F.col("name").isNull()).select(
        "year",
        "name",
        F.lower(F.try_element_at(facts, F.lit("type"))).alias("type"),
        as_long(F.try_element_at(facts, F.lit("size"))).alias("size"),
        F.try_element_at(facts, F.lit("modify")).alias("modify"),
        "facts",
    )


def mlsd_files(lines: DataFrame, with_facts: bool = False) -> DataFrame:
    """File entries of MLSD listings, one per ``(year, name)``: ``year, name, size``.

    Only entries of type ``file`` count; a repeated pair keeps its largest
    size (null when no line gives one). ``with_facts`` adds the facts map
    of the line holding that size.
    """
    files = parse_mlsd_listing(lines).where(F.col("type") == "file")
    if not with_facts:
        return files.groupBy("year", "name").agg(F.max("size").alias("size"))
    rank = F.struct(F.coalesce("size", F.lit(-1)), F.coalesce("modify", F.lit("")))
    best = F.max_by(F.struct("size", "facts", "modify"), rank)
    return files.groupBy("year", "name").agg(best.alias("b")).select(
        "year", "name", "b.size", "b.modify", "b.facts"
    )


# ---------------------------------------------------------- long listings


def _ls_fields(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def parse_unix_listing(lines: DataFrame) -> DataFrame:
    """Entries of ``ls -l`` lines with exactly nine fields.

    ``bytes`` is field 5, ``name`` field 9 and ``is_dir`` tells a directory.
    'total' lines, symbolic links and names with spaces give no row.
    """
    f = F.col("f")
    return (
        lines.select("year", _ls_fields(F.col("line")).alias("f"))
        .where(F.size(f) == 9)
        .select(
            "year",
            as_long(F.get(f, 4)).alias("bytes"),
            F.get(f, 8).alias("name"),
            F.get(f, 0).startswith("d").alias("is_dir"),
        )
    )


def source_index(lines: DataFrame, directories: bool = True) -> DataFrame:
    """Index of the source server from long listings: ``year, path, bytes``.

    Nine-field lines with an integer size; directories stay unless told
    otherwise. A repeated ``(year, path)`` keeps its largest size.
    """
    return (
        parse_unix_listing(lines)
        .where(F.col("bytes").isNotNull() & (F.lit(directories) | ~F.col("is_dir")))
        .groupBy("year", F.col("name").alias("path"))
        .agg(F.max("bytes").alias("bytes"))
    )


def unix_files(lines: DataFrame) -> DataFrame:
    """Regular files of long listings, one per ``(year, name)``: ``year, name, size``."""
    f = F.col("f")
    return (
        lines.select("year", _ls_fields(F.col("line")).alias("f"))
        .where((F.size(f) == 9) & F.get(f, 0).startswith("-"))
        .groupBy("year", F.get(f, 8).alias("name"))
        .agg(F.max(as_long(F.get(f, 4))).alias("size"))
    )


def listing_disagreements(mlsd: DataFrame, unix: DataFrame) -> DataFrame:
    """Files found in only one listing, or in both with different sizes."""
    m = mlsd_files(mlsd).select("year", "name", F.col("size").alias("mlsd_size"), F.lit(True).alias("in_m"))
    u = unix_files(unix).select("year", "name", F.col("size").alias("unix_size"), F.lit(True).alias("in_u"))
    both = m.join(u, ["year", "name"], "full")
    ms, us = F.col("mlsd_size"), F.col("unix_size")
    status = (
        F.when(F.col("in_u").isNull(), "mlsd_only")
        .when(F.col("in_m").isNull(), "unix_only")
        .when(ms.isNull() | us.isNull() | (ms != us), "size_differs")
    )
    return both.select("year", "name", "mlsd_size", "unix_size", status.alias("status")).where(
        F.col("status").isNotNull()
    )


# ------------------------------------------------------------ store indexes


def store_index(
    listing: DataFrame,
    replica: bool = False,
    bucket: str = layout.ARCHIVE_BUCKET,
    first_year: int = layout.FIRST_YEAR,
    last_year: int = layout.LAST_YEAR,
) -> DataFrame:
    """Index of a stored copy from the object listing: ``key, year, bytes, path``.

    Keys under ``archive/`` that are not directory markers and whose parent
    directory is a year in range. The primary index drops keys with a
    segment equal to ``tmp``; the replica index keeps only its own folder.
    A key listed more than once takes the size of its latest row.
    """
    key = F.col("key")
    rows = listing.select("bucket", "key", "size", "listed_at").where(
        (F.col("bucket") == bucket) & key.startswith(layout.ARCHIVE_PREFIX) & ~key.endswith("/")
    )
    if replica:
        rows = rows.where(key.startswith(layout.REPLICA_PREFIX))
    else:
        rows = rows.where(~F.array_contains(F.split(key, "/"), "tmp"))
    parent = parent_name(key)
    rows = rows.where(parent.rlike("^[0-9]{4}$") & parent.cast("int").between(first_year, last_year))
    return latest_objects(rows).select(
        "key",
        parent_name(key).cast("int").alias("year"),
        F.col("size").alias("bytes"),
        base_name(key).alias("path"),
    )


def preview(df: DataFrame, n: int, *order: str) -> DataFrame:
    """First ``n`` rows in the given order, planned as a top-k."""
    return df.orderBy(*order).limit(n)


def missing_files(source: DataFrame, store: DataFrame) -> DataFrame:
    """Source entries ``year, path, bytes`` that the store does not hold.

    A left anti-join on ``(year, path)``: the same name under another year
    does not count as present.
    """
    return source.join(store.select("year", "path").distinct(), ["year", "path"], "left_anti")


def orphan_files(store: DataFrame, mlsd: DataFrame) -> DataFrame:
    """Stored primary files that the source listing does not name."""
    source = mlsd_files(mlsd).select("year", F.col("name").alias("path"))
    return store.where(F.col("key").startswith(layout.PRIMARY_PREFIX)).join(
        source, ["year", "path"], "left_anti"
    ).select("key", "year", "path", "bytes")


def primary_objects(listing: DataFrame) -> DataFrame:
    """Latest primary-copy objects ``archive/data/{Y}/{name}``: ``key, year, name, size``."""
    return year_objects(listing, layout.PRIMARY_PREFIX)


def size_changed_files(mlsd: DataFrame, listing: DataFrame) -> DataFrame:
    """Files whose source size differs from the stored primary copy's size."""
    source = mlsd_files(mlsd).select("year", "name", F.col("size").alias("source_size"))
    store = primary_objects(listing).select("year", "name", F.col("size").alias("store_size"))
    return source.join(store, ["year", "name"]).where(
        F.col("source_size").isNotNull() & (F.col("source_size") != F.col("store_size"))
    )


def transfer_coverage_by_year(mlsd: DataFrame, listing: DataFrame) -> DataFrame:
    """Per year: source files, stored files, files to fetch and extra stored files."""
    source = mlsd_files(mlsd).select("year", "name", F.lit(True).alias("src"))
    store = primary_objects(listing).select("year", "name").distinct().withColumn("dst", F.lit(True))
    both = source.join(store, ["year", "name"], "full")
    src, dst = F.col("src").isNotNull(), F.col("dst").isNotNull()
    return both.groupBy("year").agg(
        F.count_if(src).alias("source_files"),
        F.count_if(dst).alias("stored_files"),
        F.count_if(src & ~dst).alias("to_fetch"),
        F.count_if(dst & ~src).alias("extra"),
    )


def compare_indexes(source: DataFrame, store: DataFrame) -> DataFrame:
    """Every ``(year, path)`` of two indexes: missing, extra, changed or same."""
    both = source.select("year", "path", F.col("bytes").alias("source_bytes")).join(
        store.select("year", "path", F.col("bytes").alias("stored_bytes")), ["year", "path"], "full"
    )
    status = (
        F.when(F.col("stored_bytes").isNull(), "missing")
        .when(F.col("source_bytes").isNull(), "extra")
        .when(F.col("source_bytes") != F.col("stored_bytes"), "changed")
        .otherwise("same")
    )
    return both.withColumn("status", status)


def upsert_index(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a fresh index into an old one, classifying each ``(year, path)``.

    ``change`` is inserted, deleted, updated (bytes differ) or unchanged;
    ``bytes`` is the new size (the old one for a deleted entry).
    """
    o = old.select("year", "path", F.col("bytes").alias("old_bytes"), F.lit(True).alias("in_old"))
    n = new.select("year", "path", F.col("bytes").alias("new_bytes"), F.lit(True).alias("in_new"))
    both = o.join(n, ["year", "path"], "full")
    change = (
        F.when(F.col("in_old").isNull(), "inserted")
        .when(F.col("in_new").isNull(), "deleted")
        .when(F.col("old_bytes") != F.col("new_bytes"), "updated")
        .otherwise("unchanged")
    )
    return both.select(
        "year",
        "path",
        F.coalesce("new_bytes", "old_bytes").alias("bytes"),
        "old_bytes",
        change.alias("change"),
    )


# ----------------------------------------------------------- totals, crawl


def year_copy_totals(listing: DataFrame) -> DataFrame:
    """Objects and bytes per ``(copy, year)`` of the two stored copies."""
    copies = [
        year_objects(listing, prefix).select(F.lit(copy).alias("copy"), "year", "size")
        for copy, prefix in (("primary", layout.PRIMARY_PREFIX), ("replica", layout.REPLICA_PREFIX))
    ]
    return copies[0].unionByName(copies[1]).groupBy("copy", "year").agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes")
    )


_CRAWL_KEY = r"^crawl-data/([^/]+)/segments/([^/]+)/([^/]+)/([^/]+)$"


def crawl_keys_by_segment(listing: DataFrame, bucket: str = layout.CRAWL_BUCKET) -> DataFrame:
    """Crawl files and bytes per ``(crawl, segment, kind)``."""
    rows = listing.select("bucket", "key", "size", "listed_at").where(
        (F.col("bucket") == bucket) & F.col("key").startswith(layout.CRAWL_PREFIX)
        & F.col("key").rlike(_CRAWL_KEY)
    )
    objects = latest_objects(rows)
    return objects.groupBy(
        F.regexp_extract("key", _CRAWL_KEY, 1).alias("crawl"),
        F.regexp_extract("key", _CRAWL_KEY, 2).alias("segment"),
        F.regexp_extract("key", _CRAWL_KEY, 3).alias("kind"),
    ).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def crawl_path_select(
    listing: DataFrame, kind: str = "crawldiagnostics", bucket: str = layout.CRAWL_BUCKET
) -> DataFrame:
    """Full URIs and sizes of the crawl objects of one kind (parent folder)."""
    key = F.col("key")
    rows = listing.select("bucket", "key", "size", "listed_at").where(
        (F.col("bucket") == bucket) & ~key.endswith("/") & (parent_name(key) == kind)
    )
    return latest_objects(rows).select(
        F.concat(F.lit(f"s3://{bucket}/"), "key").alias("uri"), "size"
    )


def last_chunk_number(
    listing: DataFrame,
    bucket: str = layout.ARCHIVE_BUCKET,
    key_pattern: str = layout.MANIFEST_KEY_PATTERN,
) -> DataFrame:
    """One row: the highest published manifest number and the next one."""
    numbers = listing.where((F.col("bucket") == bucket) & F.col("key").rlike(key_pattern)).select(
        F.regexp_extract("key", key_pattern, 1).try_cast("bigint").alias("n")
    )
    return numbers.agg(F.max("n").alias("last_chunk")).select(
        "last_chunk", F.coalesce(F.col("last_chunk") + 1, F.lit(0)).cast("bigint").alias("next_chunk")
    )


def size_quantiles(objects: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year: object count and approximate median and 99th percentile size.

    ``percentile_approx`` keeps a mergeable quantile sketch per partition,
    with rank error at most ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx("size", [0.5, 0.99], accuracy)
    return objects.groupBy("year").agg(F.count("*").alias("files"), q.alias("q")).select(
        "year", "files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")
    )
