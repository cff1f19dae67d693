"""Small operators and column functions on hand-made rows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import types as T

from exposure_analytics.functions import columns as C
from exposure_analytics.operators import relational as R
from exposure_analytics.operators.aggregates import group_count
from exposure_analytics.plans import exposure as X
from exposure_analytics.study import Study


def test_parse_logical_accepts_only_listed_forms(spark):
    df = spark.createDataFrame([(v,) for v in ["true", "T", "FALSE", "F", "no", "yes", None]],
                               "v string")
    got = [r[0] for r in df.select(C.parse_logical("v")).collect()]
    assert got == [True, True, False, False, None, None, None]


def test_encode_factor_uses_fixed_levels(spark):
    df = spark.createDataFrame([("no",), ("available",), ("Available",), (None,)], "s string")
    got = [r[0] for r in df.select(C.encode_factor("s", ["no", "available"])).collect()]
    assert got == [0, 1, None, None]


def test_json_value_rejects_invalid_payloads(spark):
    # payloads made up for the test, one of them truncated
    df = spark.createDataFrame([('{"value": " no"}',), ('{"value": "no"',), ('{"x": 1}',)],
                               "p string")
    assert [r[0] for r in df.select(C.json_value("p")).collect()] == [" no", None, None]


def test_change_phase_and_period_labels(spark):
    pub = datetime(2020, 6, 5, tzinfo=timezone.utc)
    df = spark.createDataFrame([(pub, pub), (datetime(2020, 6, 6, tzinfo=timezone.utc), pub),
                                (None, pub)], "c timestamp, p timestamp")
    got = [r[0] for r in df.select(C.label_change_phase("c", "p")).collect()]
    assert got == ["before_pub", "after_pub", None]


def test_format_timestamp(spark):
    df = spark.createDataFrame([(datetime(2020, 6, 5, 1, 2, 3, tzinfo=timezone.utc),)],
                               "t timestamp")
    row = df.select(C.format_timestamp("t"), C.format_timestamp("t", iso=True)).collect()[0]
    assert tuple(row) == ("2020-06-05 01:02:03", "2020-06-05T01:02:03")


def test_valid_items_keep_null_spam_and_drop_null_provider(spark):
    df = spark.createDataFrame([(1, 1, None, True, True), (2, None, None, True, True),
                                (3, 7, None, True, True), (4, 1, 2, True, True),
                                (5, 1, 1, None, True)],
                               "id long, provider_id long, spam_status int, "
                               "ever_public boolean, is_published boolean")
    ids = sorted(r.id for r in R.valid_item_filter(df).collect())
    public = sorted(r.id for r in R.valid_item_filter(df, require_public=True).collect())
    assert ids == [1, 5] and public == [1]


def test_presence_filter_and_group_count(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "y")], "acc string, vis string")
    assert R.presence_filter(df, present=["acc"], absent=["vis"]).count() == 1
    counts = {r.acc: r["count"] for r in group_count(df, ["acc"]).collect()}
    assert counts == {"a": 2, None: 1}


def test_first_per_key_takes_earliest_row(spark):
    df = spark.createDataFrame([("g", 2, "late"), ("g", 1, "early"), ("h", 5, "only")],
                               "k string, t int, v string")
    got = sorted(tuple(r) for r in R.first_per_key(df, ["k"], "t", ["v"]).collect())
    assert got == [("g", "early"), ("h", "only")]


def test_pre_aggregated_first_touch_equals_per_event_stitching(spark, data_dir):
    s = Study(spark, os.path.join(data_dir, "sf0.001"))
    ev = X.window_events(s.events(), s.eligible(), s.cfg, dedupe=False)
    fast = X.first_touch(ev, s.crosswalk())
    slow = X.first_touch_from_activity(X.stitched_activity(s.in_window(), s.crosswalk()))
    slow = slow.select(*fast.columns)
    got, want = sorted(map(tuple, fast.collect())), sorted(map(tuple, slow.collect()))
    assert got == want and len(got) > 0


def test_lookup_join_broadcasts_only_within_the_row_bound(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    dim = spark.createDataFrame([(1, "x"), (2, "y")], "k int, name string")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    small = R.lookup_join(fact, dim, on="k", small=True)
    large = R.lookup_join(fact, dim, on="k", small=True, max_rows=1)
    assert hinted(small) and not hinted(large)
    assert sorted(small.collect()) == sorted(large.collect())
    assert large.count() == 3


def test_group_values_equal_the_window_they_replace(spark):
    """NULL keys form their own group and repeated rows all stay, exactly as
    with an unordered window over the same keys."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rows = [("a", "x", 1), ("a", "x", 1), ("a", None, 5), ("a", None, 2),
            (None, None, 3), (None, None, 3), (None, "y", 4), ("b", "y", None)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, v int")
    got = R.with_group_values(df, ["k1", "k2"], F.count(F.lit(1)).alias("n"),
                              F.max("v").alias("top"))
    w = Window.partitionBy("k1", "k2")
    want = df.select("*", F.count(F.lit(1)).over(w).alias("n"), F.max("v").over(w).alias("top"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert got.count() == len(rows)
