"""Web-archive revisits: what a "not modified" record stood for.

A crawler that gets status 304 stores a revisit record without a body.  It is
resolved by an as-of join: the latest earlier full response for the same
canonical URL supplies the body, if its validators agree with the revisit's,
and the revisit updates the headers that a 304 response may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may carry to update a stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")

TRACKING = r"(^|&)(utm_[a-z]+|gclid|fbclid|ref)=[^&]*"


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page.

    Scheme, ``www.``, default port, fragment, tracking parameters, parameter
    order, a final slash and the case of the host don't matter.
    """
    plain = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_replace(F.regexp_extract(plain, r"\?(.*)$", 1), TRACKING, "")
    query = F.array_join(F.array_sort(F.array_remove(F.split(query, "&"), "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _same_validators(revisit: Column, response: Column) -> Column:
    """Entity tags must agree where both have one (weak ones compare by value), else modification times."""
    tag = lambda x: F.regexp_replace(x["etag"], "^W/", "")
    both_tags = revisit["etag"].isNotNull() & response["etag"].isNotNull()
    return F.when(both_tags, tag(revisit) == tag(response)).otherwise(
        F.coalesce(revisit["last-modified"] == response["last-modified"], F.lit(False)))


def resolve_revisits(records: DataFrame, span: str = "day") -> DataFrame:
    """One row per revisit: ``record_id, url_key, captured_at, refers_to, outcome, headers``.

    ``records`` has ``record_id, url, captured_at, status, headers`` (a map with
    lower-case names).  Status 304 marks a revisit, 200 a full response; others
    are ignored.  ``outcome`` is ``resolved``, ``changed`` (validators disagree)
    or ``no_response``; only resolved rows have ``refers_to`` and merged headers,
    others keep the revisit's own.  Ties in time go to the response with the
    largest ``record_id``, and a response at the revisit's own instant counts as
    earlier.  A null URL or time never resolves.

    A URL can hold a large share of all captures, so its history is cut into
    spans of time: the last response is looked up within the span, else carried
    over from earlier spans through a table with one row for each URL and span.
    """
    kept = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "status",
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
    response = F.when((F.col("status") == 200) & F.col("url_key").isNotNull() & F.col("captured_at").isNotNull(),
                      F.struct("captured_at", "record_id", "headers"))
    kept = kept.withColumn("response", response).withColumn("span", F.date_trunc(span, "captured_at"))

    within = Window.partitionBy("url_key", "span").orderBy("captured_at", "status", "record_id")
    found = kept.withColumn("inside", F.last("response", ignorenulls=True).over(within)).where("status = 304")
    earlier = Window.partitionBy("url_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = kept.groupBy("url_key", "span").agg(
        F.max_by("response", F.when(F.col("response").isNotNull(), F.struct("captured_at", "record_id"))).alias("latest"))
    spans = spans.withColumn("carried", F.last("latest", ignorenulls=True).over(earlier)).drop("latest")

    joined = found.join(spans, ["url_key", "span"], "left").withColumn("base", F.coalesce("inside", "carried"))
    outcome = F.when(F.col("base").isNull() | F.col("url_key").isNull() | F.col("captured_at").isNull(), "no_response").when(
        _same_validators(F.col("headers"), F.col("base.headers")), "resolved").otherwise("changed")
    permitted = F.map_filter("headers", lambda k, v: k.isin(*PERMITTED) & v.isNotNull())
    stored = F.map_filter("base.headers", lambda k, v: ~F.array_contains(F.map_keys(permitted), k))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", F.when(resolved, F.col("base.record_id")).alias("refers_to"), "outcome",
        F.when(resolved, F.map_concat(stored, permitted)).otherwise(F.col("headers")).alias("headers"))


def with_bodies(resolved: DataFrame, bodies: DataFrame, body: str = "html") -> DataFrame:
    """``resolved`` with the body of the response each row refers to; ``bodies`` has ``record_id`` and ``body``."""
    return resolved.join(bodies.select(F.col("record_id").alias("refers_to"), body), "refers_to", "left")
