"""Stored replies of the search service that held the events.

The replies are nested bucket trees (participant -> arm -> time bucket, or
item -> time bucket, or account -> visitor).  They are parsed with declared
schemas and turned into flat rows with one ``explode`` per level, so the
work is spread over the replies' partitions like any other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_json, is_json_object, parse_timestamp

# Root of the aggregation tree expected for each request type.
EXPECTED_ROOT = {
    "views_hour_visitor": "views_timeframe",
    "views_hour_account": "views_timeframe",
    "downloads_hour_visitor": "downloads_timeframe",
    "downloads_hour_item": "downloads_timeframe",
    "view_crosswalk": "view_timeframe",
    "download_crosswalk": "download_timeframe",
}


def _time_buckets(name: str) -> T.StructField:
    bucket = T.StructType([T.StructField("key_as_string", T.StringType()),
                           T.StructField("doc_count", T.LongType())])
    return T.StructField(name, T.StructType([
        T.StructField("buckets", T.ArrayType(bucket))]))


def _participant_root(kind: str) -> T.StructType:
    arm = T.StructType([T.StructField("key_as_string", T.StringType()),
                        _time_buckets(f"{kind}_per_hour")])
    user = T.StructType([T.StructField("key", T.StringType()),
                         T.StructField("condition", T.StructType([
                             T.StructField("buckets", T.ArrayType(arm))]))])
    return T.StructType([T.StructField("users", T.StructType([
        T.StructField("buckets", T.ArrayType(user))]))])


def _crosswalk_root() -> T.StructType:
    visitor = T.StructType([T.StructField("key", T.StringType())])
    account = T.StructType([T.StructField("key", T.StringType()),
                            T.StructField("users", T.StructType([
                                T.StructField("buckets", T.ArrayType(visitor))]))])
    return T.StructType([T.StructField("user", T.StructType([
        T.StructField("buckets", T.ArrayType(account))]))])


BODY_SCHEMA = T.StructType([T.StructField("aggregations", T.StructType([
    T.StructField("views_timeframe", _participant_root("views")),
    T.StructField("downloads_timeframe", T.StructType(
        _participant_root("downloads").fields
        + [_time_buckets("downloads_per_hour")])),
    T.StructField("view_timeframe", _crosswalk_root()),
    T.StructField("download_timeframe", _crosswalk_root()),
]))])


def parsed(responses: DataFrame) -> DataFrame:
    """Replies whose body is a valid JSON object, with the parsed tree."""
    return (responses.filter(is_json_object("body"))
            .withColumn("_tree", F.from_json("body", BODY_SCHEMA).getField("aggregations")))


def _arm(text):
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def flatten_participant_responses(responses: DataFrame) -> DataFrame:
    """Participant histograms as rows: one per innermost bucket; empty lists
    give no rows and zero counts stay."""
    base = parsed(responses.filter(F.col("pull").endswith("_visitor")
                                   | F.col("pull").endswith("_account")))
    parts = []
    for kind in ("views", "downloads"):
        users = base.select(
            "response_id", "item_id", "pull", F.lit(kind).alias("kind"),
            F.explode(F.col(f"_tree.{kind}_timeframe.users.buckets")).alias("u"))
        arms = users.select(
            "response_id", "item_id", "pull", "kind", F.col("u.key").alias("participant"),
            F.explode(F.col("u.condition.buckets")).alias("c"))
        times = arms.select(
            "response_id", "item_id", "pull", "kind", "participant",
            _arm(F.col("c.key_as_string")).alias("arm"),
            F.explode(F.col(f"c.{kind}_per_hour.buckets")).alias("b"))
        parts.append(times.select(
            "response_id", "item_id", "pull", "kind", "participant", "arm",
            parse_timestamp(F.col("b.key_as_string")).alias("bucket"),
            F.col("b.doc_count").alias("doc_count")))
    return parts[0].unionByName(parts[1])


def flatten_item_responses(responses: DataFrame) -> DataFrame:
    """Per-item download histograms as rows."""
    base = parsed(responses.filter(F.col("pull") == "downloads_hour_item"))
    rows = base.select("response_id", "item_id", F.explode(
        F.col("_tree.downloads_timeframe.downloads_per_hour.buckets")).alias("b"))
    return rows.select("response_id", "item_id",
                       parse_timestamp(F.col("b.key_as_string")).alias("bucket"),
                       F.col("b.doc_count").alias("doc_count"))


def flatten_crosswalk_responses(responses: DataFrame) -> DataFrame:
    """Distinct (kind, account, visitor) pairs from stored crosswalk replies."""
    base = parsed(responses.filter(F.col("pull").isin("view_crosswalk", "download_crosswalk")))
    parts = []
    for kind in ("view", "download"):
        accounts = base.select(F.explode(F.col(f"_tree.{kind}_timeframe.user.buckets")).alias("a"))
        parts.append(accounts.select(
            F.lit(kind).alias("kind"), F.col("a.key").alias("account_id"),
            F.explode(F.col("a.users.buckets")).alias("v"))
            .select("kind", "account_id", F.col("v.key").alias("visitor_id")))
    return parts[0].unionByName(parts[1]).distinct()


def response_validation(responses: DataFrame) -> DataFrame:
    """Replies that cannot be flattened: invalid JSON, or no aggregation
    object under the root its request type expects."""
    root = F.lit(None).cast("string")
    for pull, name in EXPECTED_ROOT.items():
        root = F.when(F.col("pull") == pull, F.lit(name)).otherwise(root)
    has_root = F.lit(False)
    for name in set(EXPECTED_ROOT.values()):
        node = F.get_json_object("body", f"$.aggregations.{name}")
        has_root = F.when(root == name, is_json_object(node)).otherwise(has_root)
    reason = (F.when(~is_json("body"), F.lit("invalid_json"))
              .when(~F.coalesce(has_root, F.lit(False)), F.lit("missing_root")))
    return (responses.select("response_id", "pull", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# The population that each hourly pull counts.
HOURLY_PULLS = {
    "views_hour_visitor": ("view", "visitor"),
    "downloads_hour_visitor": ("download", "visitor"),
    "views_hour_account": ("view", "account"),
    "downloads_hour_item": ("download", "item"),
}


def reply_events(responses: DataFrame) -> DataFrame:
    """What was stored for each hourly request: item_id, pull, window_start,
    stored, readable and reply_events, the events in its last readable reply."""
    hourly = responses.where(F.col("pull").isin(*HOURLY_PULLS))
    bad = response_validation(hourly).select("response_id", F.lit(True).alias("bad"))
    counted = (flatten_participant_responses(hourly).select("response_id", "doc_count")
               .unionByName(flatten_item_responses(hourly).select("response_id", "doc_count"))
               .groupBy("response_id").agg(F.sum("doc_count").alias("events")))
    readable = F.col("bad").isNull()
    last = F.max(F.when(readable, F.struct(
        "response_id", F.coalesce("events", F.lit(0)).alias("events"))))
    return (hourly.select("response_id", "item_id", "pull", "window_start")
            .join(bad, "response_id", "left").join(counted, "response_id", "left")
            .groupBy("item_id", "pull", "window_start")
            .agg(F.count(F.lit(1)).alias("stored"), F.count(F.when(readable, 1)).alias("readable"),
                 last.alias("last"))
            .withColumn("reply_events", F.col("last.events")).drop("last"))
