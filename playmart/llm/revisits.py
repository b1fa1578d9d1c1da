"""Resolution of web archive revisits that a server answered with "not modified".

Such a record has no body. Its body is that of the latest full response of the same page
captured earlier, provided that the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer updates in a stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that don't select content.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid|sessionid)(=|$)"
BUCKET_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Host and path of a url without scheme, "www.", the scheme's usual port, fragment, final slash
    and tracking parameters; the other parameters in order. Null without a host."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^((?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^(http://.*):80$|^(https://.*):443$|^(.*):$", "$1$2$3"), r"^[^/]*//(www\.)?", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(
        F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))), "&")
    return F.concat(F.nullif(host, F.lit("")), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _agree(name: str) -> Column:
    """Whether a header is the same in both records; null if one doesn't have it."""
    return F.col("headers")[name] == F.col("full_headers")[name]


def resolve_revisits(captures: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``captured_at``, ``payload_id``, ``outcome``
    and ``merged_headers``.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``, ``status`` (304 marks a
    revisit, 200 a full response; others are ignored) and ``headers``, a map with lower-case
    names. ``payload_id`` is the record whose body the revisit stands for. ``outcome`` is
    "resolved"; "changed" if the latest earlier response has another etag or, without etags,
    another modification time; "unproven" if they have no validator in common; or "missing" if
    there is no earlier response, the url is null or has no host, or the time is null. Only resolved rows have a
    payload and headers: those of the response, updated by the ``UPDATED_HEADERS`` of the
    revisit. Of several responses at one time the largest record_id counts; one at the
    revisit's own time isn't earlier. Other columns are ignored.

    A page captured very often is handled in one task per ``bucket_seconds`` of time, not as a
    whole.
    """
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", "headers", (F.col("status") == 200).alias("full"),
        canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("time"))
    known = rows.where("page is not null and time is not null").select(
        "record_id", "full", "page", "time", F.floor(F.col("time") / (bucket_seconds * 1_000_000)).alias("bucket"),
        F.when(F.col("full"), F.struct("time", "record_id")).alias("response"))
    earlier = Window.partitionBy("page", "bucket").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    inside = known.withColumn("within", F.max("response").over(earlier)).where("not full")
    last = known.groupBy("page", "bucket").agg(F.max("response").alias("last"))
    before = last.select("page", "bucket", F.max("last").over(
        Window.partitionBy("page").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    found = inside.join(before, ["page", "bucket"]).select(
        "record_id", F.coalesce("within", "before").getField("record_id").alias("candidate"))
    responses = rows.where("full").select(F.col("record_id").alias("candidate"), F.col("headers").alias("full_headers"))
    same = F.coalesce(_agree("etag"), _agree("last-modified"))
    outcome = (F.when(F.col("candidate").isNull(), "missing").when(same, "resolved")
               .when(~same, "changed").otherwise("unproven"))
    both = rows.where("not full").join(found, "record_id", "left").join(responses, "candidate", "left").withColumn(
        "outcome", outcome)
    updates = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")),
                           lambda name, _: name.isin(*UPDATED_HEADERS))
    stored = F.map_filter("full_headers", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    resolved = F.col("outcome") == "resolved"
    return both.select("record_id", "url", "captured_at", F.when(resolved, F.col("candidate")).alias("payload_id"),
                       "outcome", F.when(resolved, F.map_concat(stored, updates)).alias("merged_headers"))
