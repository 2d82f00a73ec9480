"""Following redirect chains through the crawled responses.

Every redirecting URI starts a walk that ends at a URI that was not crawled
(``external``), at a crawled one that does not redirect (``resolved``), or at
one it already visited (``loop``). In each round a walk is joined with the walk
that starts where it stands, so its reach doubles and the number of rounds grows
with the logarithm of the longest chain or loop. Each round is checkpointed.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stowage.session import ship_by_value, shared_dir

ship_by_value(__name__)

#: Scheme, authority, path, query and fragment; a part that is absent is None, not empty.
_URI_PARTS = re.compile(r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL)


def _without_dots(path: str) -> str:
    """``path`` with its ``.`` and ``..`` segments applied."""
    path = re.sub(r"\A(?:\.\.?/)+|\A\.\.?\Z", "", path)
    kept, segment = [], ""
    for segment in re.findall(r"/[^/]*|[^/]+", path):
        if segment == "/..":
            kept = kept[:-1]
        elif segment != "/.":
            kept.append(segment)
    return "".join(kept) + ("/" if segment in ("/.", "/..") else "")


def resolve_uri(base: str, reference: str) -> str:
    """RFC 3986 reference resolution; every part kept is kept as written."""
    scheme, authority, path, query, fragment = _URI_PARTS.fullmatch(reference).groups()
    base_scheme, base_authority, base_path, base_query, _ = _URI_PARTS.fullmatch(base).groups()
    if scheme is None and authority is None:
        if not path:
            path, query = base_path, base_query if query is None else query
        else:
            if not path.startswith("/"):
                folder = base_path[: base_path.rfind("/") + 1]
                path = (folder or "/" * (base_authority is not None and not base_path)) + path
            path = _without_dots(path)
        authority = base_authority
    else:
        path = _without_dots(path)
    scheme = base_scheme if scheme is None else scheme
    parts = ((scheme, "{}:"), (authority, "//{}"), (path, "{}"), (query, "?{}"), (fragment, "#{}"))
    return "".join(form.format(part) for part, form in parts if part is not None)


@F.pandas_udf(StringType())
def resolve_reference(base: pd.Series, ref: pd.Series) -> pd.Series:
    """RFC 3986 resolution of ``ref`` against ``base``."""
    return pd.Series(
        [None if b is None or r is None else resolve_uri(b, r) for b, r in zip(base, ref)], dtype=object
    )


def redirect_edges(latest: DataFrame) -> DataFrame:
    """Crawled URIs ``uri, status, next``; ``next`` set when the URI redirects."""
    redirects = F.col("status").between(300, 399) & F.col("location").isNotNull()
    return latest.select(
        "uri", "status",
        F.when(redirects, resolve_reference(F.col("uri"), F.col("location"))).alias("next"),
    )


def _walk(links: DataFrame, ends: DataFrame) -> DataFrame:
    """Where the walk from each ``uri`` of ``links`` ends: ``uri, at, hops, running, end``.

    ``ends`` gives the URIs at which a walk stops an ``end`` value; a URI in neither
    table stops it too. Walks that lead into a loop are left ``running``.
    """
    starts = links.select(F.col("uri").alias("at"), F.lit(True).alias("running"))
    walks = (
        links.select("uri", F.col("next").alias("at"), F.lit(1).alias("hops"))
        .join(starts, "at", "left")
        .join(ends.withColumnRenamed("uri", "at"), "at", "left")
        .select("uri", "at", "hops", F.coalesce("running", F.lit(False)).alias("running"), "end")
        .checkpoint()
    )
    before, running = None, walks.where("running").count()
    # A chain holds walks of every shorter length, so a round that ends none leaves only loops.
    while running and running != before:
        ahead = walks.select(F.col("uri").alias("at"), F.struct("at", "hops", "running", "end").alias("ahead"))
        moved = walks.where("running").select("uri", "at", "hops").join(ahead, "at").select(
            "uri", "ahead.at", (F.col("hops") + F.col("ahead.hops")).alias("hops"), "ahead.running", "ahead.end"
        )
        walks = walks.where("not running").unionByName(moved).checkpoint()
        before, running = running, walks.where("running").count()
    return walks


def _loops(links: DataFrame) -> DataFrame:
    """The URIs on a loop and its length, ``uri, size``, where every walk of ``links`` leads into one."""
    # Far enough along, walks stand on loops only, and on every URI of them.
    walks = links.select("uri", F.col("next").alias("at")).checkpoint()
    before, places = None, walks.select("at").distinct().count()
    while places != before:
        ahead = walks.select(F.col("uri").alias("at"), F.col("at").alias("then"))
        walks = walks.join(ahead, "at").select("uri", F.col("then").alias("at")).checkpoint()
        before, places = places, walks.select("at").distinct().count()
    on_loop = walks.select(F.col("at").alias("uri")).distinct()
    # The smallest URI within reach names the loop once no reach finds a smaller one.
    names = links.join(on_loop, "uri", "left_semi").select("uri", F.col("next").alias("at"), F.col("uri").alias("name"))
    changed = True
    while changed:
        ahead = names.select(F.col("uri").alias("at"), F.col("at").alias("then"), F.col("name").alias("other"))
        names = names.join(ahead, "at").select(
            "uri", F.col("then").alias("at"), F.least("name", "other").alias("name"),
            (F.col("other") < F.col("name")).alias("changed"),
        ).checkpoint()
        changed = not names.where("changed").isEmpty()
    sizes = names.groupBy("name").agg(F.count("*").cast("int").alias("size"))
    return names.join(sizes, "name").select("uri", "size").checkpoint()


def resolve_chains(latest: DataFrame) -> DataFrame:
    """One row per redirecting crawled URI: final URI, hops, outcome, status."""
    shared_dir(latest.sparkSession)
    edges = redirect_edges(latest).checkpoint()
    links = edges.where(F.col("next").isNotNull()).select("uri", "next")
    crawled = edges.where(F.col("next").isNull()).select("uri", F.struct("status").alias("end"))
    walks = _walk(links, crawled)
    ended = walks.where("not running").select(
        F.col("uri").alias("start_uri"), F.col("at").alias("final_uri"), "hops",
        F.when(F.col("end").isNull(), "external").otherwise("resolved").alias("outcome"),
        F.col("end.status").cast("int").alias("final_status"),
    )
    looping = walks.where("running").select("uri")
    if looping.isEmpty():
        return ended
    links = links.join(looping, "uri", "left_semi").checkpoint()
    loops = _loops(links)
    # A walk that starts on a loop comes back to its start; others stop where they enter it a second time.
    inside = loops.select(F.col("uri").alias("start_uri"), F.col("uri").alias("final_uri"), F.col("size").alias("hops"))
    entering = _walk(links.join(loops, "uri", "left_anti"), loops.select("uri", F.col("size").alias("end"))).select(
        F.col("uri").alias("start_uri"), F.col("at").alias("final_uri"), (F.col("hops") + F.col("end")).alias("hops")
    )
    return ended.unionByName(
        inside.unionByName(entering).withColumns(
            {"outcome": F.lit("loop"), "final_status": F.lit(None).cast("int")}
        )
    )
