"""Resolve not-modified captures of web pages to the response they confirm.

A crawler that asks for a known page may be told that it has not changed (status 304); the
archive then holds a record without a body. Each is resolved to the latest earlier full
response (status 200) of the same canonical URL, if their validators agree, and the headers
it brought update those of the stored response where the HTTP caching rules permit.

The as-of join runs on (URL, day) with one summary row a day, so a page captured very
often is spread over many tasks. Bodies never move: ``refers_to`` names the record that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.llm.batches import named
from memberlens.operators.sequence import sequence_rows

#: Headers of a 304 response that describe this one message or a body it does not have.
NOT_MERGED = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
URL = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port, fragment or empty query, and with ``/`` for
    an empty path. Text that is not an absolute URL is only trimmed."""
    url = F.trim(url)
    scheme, host, path, query = (F.regexp_extract(url, URL, i) for i in range(1, 5))
    scheme, host = F.lower(scheme), F.lower(host)
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).when(scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(host)
    whole = F.concat(scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path), F.when(query == "?", "").otherwise(query))
    return F.when(url.rlike(URL), whole).otherwise(url)


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case only, the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    entries = F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>"))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"])))


def _validator(headers: Column) -> Column:
    """The entity tag, weak or not, or else the date of the last change."""
    return F.coalesce(F.regexp_replace(headers["etag"], "^W/", ""), headers["last-modified"])


def resolve_revisits(
    records: DataFrame, record_id: str = "record_id", url: str = "url", captured_at: str = "captured_at", status: str = "status", headers: str = "headers"
) -> DataFrame:
    """One row for each record with status 304: (record_id, url, captured_at, outcome, refers_to, headers).

    ``outcome`` is ``resolved``; ``changed`` if the validators of the latest earlier full response differ (a
    record without one only confirms a response without one); or ``no response`` if there is none
    before it, or the URL or time is NULL. Only resolved records have ``refers_to`` and merged headers, by
    lower-case name. A response captured at the same moment is not earlier; of several at one moment
    the one with the largest id counts."""
    rows = records.where(named(status).isin(200, 304)).select(
        named(record_id).alias("record_id"), canonical_url(named(url)).alias("url"), named(captured_at).alias("captured_at"),
        (named(status) == 200).alias("full"), _lower_names(named(headers)).alias("own"),
    )
    usable = F.col("full") & F.col("captured_at").isNotNull() & F.col("url").isNotNull()
    rows = rows.where(~F.col("full") | usable).withColumn("response", F.when(usable, F.struct("record_id", "own")))
    rows = sequence_rows(rows, ["url"], "captured_at", ["full", "record_id"], carry=["response"], carry_prefix="latest_").where("NOT full")
    stored, fresh = F.col("latest_response.own"), F.map_filter("own", lambda k, _: ~k.isin(*NOT_MERGED))
    # A tag is compared with a tag, a date with a date.
    agree = F.when(F.col("own")["etag"].isNotNull(), _validator(F.col("own")) == F.regexp_replace(stored["etag"], "^W/", "")).when(
        F.col("own")["last-modified"].isNotNull(), F.col("own")["last-modified"] == stored["last-modified"]
    ).otherwise(_validator(stored).isNull())
    outcome = F.when(F.col("latest_response").isNull(), "no response").when(F.coalesce(agree, F.lit(False)), "resolved").otherwise("changed")
    merged = F.map_concat(F.map_filter(stored, lambda k, _: ~F.array_contains(F.map_keys(fresh), k)), fresh)
    done = F.col("outcome") == "resolved"
    return rows.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(done, F.col("latest_response.record_id")).alias("refers_to"), F.when(done, merged).alias("headers"),
    )
