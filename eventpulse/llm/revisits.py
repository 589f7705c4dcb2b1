"""Resolve "not modified" records of web archives to the page they stand for.

A revisit record says that a page had not changed and carries no body. It is
joined to the latest earlier full response of the same canonical URL, its
validators are checked against that response, and the headers that a "not
modified" answer may renew are merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESPONSE, REVISIT = "response", "revisit"
#: Header fields that a 304 answer may renew (HTTP semantics and caching).
RENEWED_HEADERS = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Captures of one URL are dealt out by spans of this many seconds, so that a
#: URL with very many captures is spread over many tasks.
SPAN_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port or fragment, ``/`` for an
    empty path, query parameters in order. NULL if it has no ``://``."""
    pattern = r"(?s)^([^:/?#]+)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    scheme, host, path, query = (F.regexp_extract(url, pattern, i) for i in (1, 2, 3, 4))
    scheme = F.lower(scheme)
    port = F.when(scheme == "http", ":80$").when(scheme == "https", ":443$").otherwise(":$")
    host = F.regexp_replace(F.lower(host), port, F.lit(""))
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.when(scheme != "", F.concat(scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path),
                                         F.when(query == "", "").otherwise(F.concat(F.lit("?"), ordered))))


def _named_once(headers: Column) -> Column:
    """Header entries with names in lower case; of a repeated name the last."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    entries = F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>"))
    later = lambda i: F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1)))
    return F.filter(entries, lambda e, i: ~F.exists(later(i), lambda other: other["key"] == e["key"]))


def merged_headers(stored: Column, renewed: Column) -> Column:
    """Stored headers, with those that the revisit may renew and does."""
    new = F.filter(_named_once(renewed), lambda e: e["key"].isin(RENEWED_HEADERS))
    old = F.filter(_named_once(stored), lambda e: ~F.exists(new, lambda other: other["key"] == e["key"]))
    return F.map_from_entries(F.concat(old, new))


def _header(headers: Column, name: str) -> Column:
    found = F.filter(_named_once(headers), lambda e: e["key"] == name)
    return F.try_element_at(found, F.lit(1))["value"]


def _outcome(stored: Column, revisit: Column) -> Column:
    """Whether the validators agree. Entity tags decide where both have one
    (weak comparison), else the dates of last change; with neither, the record
    is taken at its word."""
    tags = [F.regexp_replace(_header(h, "etag"), "^W/", "") for h in (stored, revisit)]
    dates = [_header(h, "last-modified") for h in (stored, revisit)]
    return F.when(F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True)), "resolved").otherwise("changed")


def latest_responses(captures: DataFrame) -> DataFrame:
    """``(revisit_id, response_id)`` for ``captures(record_id, page, captured_at,
    is_response)``: the latest response of the same page before each revisit,
    the larger id on a tie.

    Only ids and times are sorted. Each span of time is sorted apart; what an
    earlier span leaves comes from one row per page and span.
    """
    spans = captures.withColumn("span", F.floor(F.col("captured_at").cast("double") / SPAN_SECONDS))
    response = F.when(F.col("is_response"), F.struct("captured_at", "record_id"))
    before = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spans.groupBy("page", "span").agg(F.max(response).alias("last"))
               .select("page", "span", F.max("last").over(before).alias("carried")))
    earlier = Window.partitionBy("page", "span").orderBy("captured_at").rangeBetween(Window.unboundedPreceding, -1)
    clock = F.unix_micros("captured_at")
    within = (spans.withColumn("captured_at", clock)
              .withColumn("within", F.max(F.when(F.col("is_response"), F.struct("captured_at", "record_id"))).over(earlier))
              .where(~F.col("is_response")))
    return (within.join(carried, ["page", "span"])
            .select(F.col("record_id").alias("revisit_id"),
                    F.coalesce("within.record_id", "carried.record_id").alias("response_id")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record with the body and merged headers it stands for.

    ``records`` holds ``record_id`` (unique), ``record_type``, ``url``,
    ``captured_at`` (timestamp), ``headers`` (map) and ``body``; more columns
    are ignored. The result has ``record_id, url, captured_at, response_id,
    outcome, headers, body``. ``outcome`` is ``resolved``; ``changed`` if the
    validators disagree; or ``missing`` if there is no earlier response, or the
    URL or time is NULL. Only resolved rows have a body and merged headers.
    """
    captures = records.where(F.col("record_type").isin(RESPONSE, REVISIT)).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at",
        (F.col("record_type") == RESPONSE).alias("is_response"))
    found = latest_responses(captures.where("page is not null and captured_at is not null"))
    revisits = records.where(F.col("record_type") == REVISIT).select("record_id", "url", "captured_at", "headers")
    responses = records.where(F.col("record_type") == RESPONSE).select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body")
    joined = (revisits.join(found.withColumnRenamed("revisit_id", "record_id"), "record_id", "left")
              .join(responses, "response_id", "left"))
    outcome = F.when(F.col("response_id").isNull(), "missing").otherwise(_outcome(F.col("stored"), F.col("headers")))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "response_id", "outcome",
        F.when(resolved, merged_headers(F.col("stored"), F.col("headers"))).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"))
