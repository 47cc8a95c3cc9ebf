"""Resolve "not modified" revisit records of a web archive.

A crawler that gets a 304 answer stores a revisit record without a body.  Its
content is that of the latest full response for the same address before it.
That response is found with an as-of join in chunks of time, so a very
popular address is spread over many tasks.  Validators tell whether it really is
the version that the revisit confirmed, and the headers that a 304 answer may
renew are merged into those of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.numbering import stored_rows
from quarry.operators.ordered import running_aggregate

#: Headers that a 304 answer renews.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that don't change what a page shows.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid|sessionid|sid|phpsessid)(=|$)"
#: Length of the time chunks.
CHUNK_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """The same text for addresses of the same page: no scheme, ``www.``,
    default port, fragment, tracking parameter or final slash; the host in lower
    case and the parameters sorted.  Null stays null."""
    plain = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    address = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(address, r"^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\d?\.", ""), r":(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(address, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    asked = F.filter(F.split(F.regexp_extract(address, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(asked), "&")))
                    .otherwise(""))


def _headers(column: str) -> Column:
    """Header entries with lower-case names; of a repeated name, the last."""
    entries = F.transform(F.map_entries(F.coalesce(column, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    return F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
                                                    lambda later: later["name"] == e["name"]))


def _value(headers: str, name: str) -> Column:
    return F.get(F.filter(F.col(headers), lambda h: h["name"] == name), 0)["value"]


def resolve_revisits(records: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One row per revisit: ``record_id, page, response_id, outcome, headers``.

    ``records`` has ``record_id, kind`` ("response" or "revisit"), ``url,
    fetched_at, status, digest`` (of the body) and ``headers`` (a map).  Only
    responses with status 200 count, and only those strictly before the revisit.  Of
    several at one time, the largest ``record_id`` is taken.  Rows that repeat a
    record or its id are records of their own, so each revisit row gives one row.

    ``outcome`` is "resolved" if every validator that both sides have agrees
    (entity tag, modification time, digest), "unchecked" if they have none in
    common, "changed" if one differs, and "missing" without an earlier response
    (also for a null url or time).  ``headers`` are the response's with the
    renewed ones of the revisit, or the revisit's own where nothing is resolved.
    """
    columns = ("record_id", "kind", "url", "fetched_at", "status", "digest", "headers")
    records = stored_rows(records.select(*columns), "records").select("row", "record.*")
    events = records.select("row", "record_id", "kind", canonical_url(F.col("url")).alias("page"),
                            F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at"), "status")
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    dated = running_aggregate(
        events.where((full | (F.col("kind") == "revisit")) & F.col("page").isNotNull() & F.col("at").isNotNull()),
        ["page"], [F.col("at")], F.floor(F.col("at") / (chunk_seconds * 1_000_000)),
        F.when(full, F.struct("at", "record_id", "row")), "earlier", how="max", inclusive=False, by_range=True)
    source = dated.where("kind = 'revisit'").select("row", F.col("earlier.row").alias("response"))
    responses = records.where(full).select(
        F.col("row").alias("response"), F.col("record_id").alias("response_id"), F.col("digest").alias("old_digest"),
        _headers("headers").alias("old"))
    revisits = records.where("kind = 'revisit'").select(
        "row", "record_id", canonical_url(F.col("url")).alias("page"), "digest", _headers("headers").alias("new"))
    both = revisits.join(source, "row", "left").join(responses, "response", "left")

    pairs = [(F.col("digest"), F.col("old_digest")), *((_value("new", n), _value("old", n)) for n in ("etag", "last-modified"))]
    differs, agrees = F.lit(False), F.lit(False)
    for a, b in pairs:
        differs, agrees = differs | F.coalesce(a != b, F.lit(False)), agrees | F.coalesce(a == b, F.lit(False))
    outcome = (F.when(F.col("response").isNull(), "missing").when(differs, "changed").when(agrees, "resolved")
               .otherwise("unchecked"))
    renewed = F.filter("new", lambda h: h["name"].isin(*RENEWED_HEADERS))
    kept = F.filter("old", lambda h: ~F.exists(renewed, lambda r: r["name"] == h["name"]))
    merged = F.when(F.col("outcome").isin("resolved", "unchecked"), F.concat(kept, renewed)).otherwise(F.col("new"))
    return both.withColumn("outcome", outcome).select(
        "record_id", "page", "response_id", "outcome", F.map_from_entries(F.array_sort(merged)).alias("headers"))
