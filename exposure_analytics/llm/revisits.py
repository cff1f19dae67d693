"""Web captures that say "not modified", resolved to the page they stand for.

A crawler that asks again for a page it knows may get only headers back.  Such
a revisit means the latest earlier full response for the same address, if the
validators agree, with the headers that a not-modified answer may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import Stages

# Headers that describe the stored body and so stay as they were.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type",
                "transfer-encoding"]
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment, with
    a path and sorted parameters.  Anything else is returned trimmed."""
    whole = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(?:\?([^#]*))?(?:#.*)?$"
    url = F.trim(url)
    scheme, host, path, query = (F.regexp_extract(url, whole, i) for i in range(1, 5))
    port = F.when(F.lower(scheme) == "http", ":80").when(F.lower(scheme) == "https", ":443")
    host = F.lower(host)
    host = F.when(F.endswith(host, port), F.regexp_replace(host, r":\d+$", "")).otherwise(host)
    path = F.when(path == "", "/").otherwise(path)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.when(url.rlike(whole), F.concat(
        F.lower(scheme), F.lit("://"), host, path,
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)))).otherwise(url)


def _header(headers: Column, name: str) -> Column:
    return F.element_at(headers, name)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each revisit, with the body it stands for.

    ``captures`` has capture_id, url, fetched_at, revisit (boolean), headers (a
    map) and body.  Returns capture_id, url (canonical), fetched_at, status,
    response_id, headers and body.  ``status`` is resolved, changed (ETag or,
    without one on both sides, Last-Modified differ; no body) or missing (no
    earlier full response, or no url or time).  Header names count in lower
    case; of names that differ only in case the last in order wins.  Captures
    of one moment are in the order of capture_id, which must be unique; a null
    ``revisit`` is a full response.

    Addresses that are fetched all the time are worked on in slices of a day,
    each of which starts with the last response of the ones before.
    """
    stages = Stages(captures.sparkSession, "revisits")
    when = F.struct("fetched_at", "capture_id")
    times = stages.save(captures.where("fetched_at is not null and url is not null").select(
        "capture_id", "fetched_at", canonical_url(F.col("url")).alias("url"),
        F.coalesce("revisit", F.lit(False)).alias("revisit"),
        F.floor(F.unix_seconds(F.col("fetched_at").cast("timestamp")) / SLICE_SECONDS)
        .alias("slice")), "times")
    full = F.when(~F.col("revisit"), when)
    within = Window.partitionBy("url", "slice").orderBy("fetched_at", "capture_id").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("url").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = times.groupBy("url", "slice").agg(F.max(full).alias("last")).select(
        "url", "slice", F.max("last").over(earlier).alias("start"))
    placed = (times.withColumn("latest", F.max(full).over(within)).where("revisit")
              .join(starts, ["url", "slice"])
              .select("capture_id", F.coalesce("latest", "start")["capture_id"]
                      .alias("response_id")))
    found = captures.where("revisit").select(
        "capture_id", canonical_url(F.col("url")).alias("url"), "fetched_at",
        _lower_names(F.col("headers")).alias("new")).join(placed, "capture_id", "left")
    stored = captures.select(F.col("capture_id").alias("response_id"),
                             _lower_names(F.col("headers")).alias("old"), "body")
    joined = found.join(stored, "response_id", "left")
    tags = [(_header(F.col("old"), n), _header(F.col("new"), n)) for n in ("etag", "last-modified")]
    differs = F.coalesce(tags[0][0] != tags[0][1], tags[1][0] != tags[1][1], F.lit(False))
    status = (F.when(F.col("response_id").isNull(), "missing").when(differs, "changed")
              .otherwise("resolved"))
    renewed = F.map_filter("new", lambda k, _: ~k.isin(BODY_HEADERS))
    kept = F.map_filter("old", lambda k, _: ~F.coalesce(
        F.map_contains_key(renewed, k), F.lit(False)))
    merged = F.map_concat(F.coalesce(kept, F.create_map().cast("map<string,string>")),
                          F.coalesce(renewed, F.create_map().cast("map<string,string>")))
    return joined.withColumn("status", status).select(
        "capture_id", "url", "fetched_at", "status", "response_id",
        F.when(F.col("status") == "resolved", merged).otherwise(F.col("new")).alias("headers"),
        F.when(F.col("status") == "resolved", F.col("body")).alias("body"))


def _lower_names(headers: Column) -> Column:
    names = F.array_sort(F.array_distinct(F.transform(F.map_keys(headers), F.lower)))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.map_values(
        F.map_filter(headers, lambda k, _: F.lower(k) == n)), -1)))
