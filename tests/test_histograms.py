"""Histogram roll-ups, gap filling and capped term lists."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from exposure_analytics import jobs
from exposure_analytics.operators.aggregates import top_terms
from exposure_analytics.plans import histograms as G


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def test_gap_fill_counts(spark):
    rows = spark.createDataFrame([
        (1, "view", "g1", "v", None, True, ts("2020-06-05 10:00:00"), 0),
        (2, "view", "g1", "v", None, True, ts("2020-06-05 13:00:00"), 0),
        (2, "view", "g1", "v", None, True, ts("2020-06-05 13:00:00"), 0),
    ], "event_id long, kind string, item_id string, visitor_id string, account_id string, "
       "arm boolean, ts timestamp, day int")
    got = [r.n for r in G.fill_gaps(rows).orderBy("bucket").collect()]
    assert got == [1, 0, 0, 1]


def test_top_terms_ties_by_key(spark):
    df = spark.createDataFrame([("i", "b"), ("i", "b"), ("i", "c"), ("i", "a")],
                               "item string, visitor string")
    got = [(r.visitor, r.doc_count) for r in top_terms(df, ["item"], "visitor", 2)
           .orderBy("rank").collect()]
    assert got == [("b", 2), ("a", 1)]


def test_finer_buckets_sum_to_coarser(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    hour = jobs.views_per_hour_by_visitor(spark, root)
    second = jobs.views_per_second_by_visitor(spark, root).withColumn(
        "bucket", F.date_trunc("hour", "bucket")).groupBy(
        "item_id", "visitor_id", "arm", "bucket").agg(F.sum("n").alias("n"))
    assert hour.exceptAll(second).count() == 0 and second.exceptAll(hour).count() == 0


def test_drill_down_matches_restricted_minutes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    drill = jobs.first_view_minute_drill_down(spark, root)
    windows = jobs.first_bucket_windows(spark, root).select(
        "item_id", F.col("window_start").alias("hour"))
    minutes = (jobs.views_per_minute_by_visitor(spark, root)
               .withColumn("hour", F.date_trunc("hour", "bucket"))
               .join(windows, ["item_id", "hour"], "left_semi").drop("hour"))
    assert drill.exceptAll(minutes).count() == 0 and minutes.exceptAll(drill).count() == 0


def test_count_events_matches_brute_force_with_a_hot_key(spark):
    """One key holds most events, every third event is delivered twice and
    one key is NULL; counts equal distinct event ids per key in Python."""
    from collections import defaultdict

    from exposure_analytics.operators.aggregates import count_events
    rows = [("hot", i) for i in range(3000)] + [("cold", 10_000 + i) for i in range(7)]
    rows += [(None, 20_000), (None, 20_001)]
    rows += [r for r in rows if r[1] % 3 == 0]
    df = spark.createDataFrame(rows, "k string, event_id bigint").repartition(5)
    got = {r["k"]: r["n"] for r in count_events(df, ["k"]).collect()}
    ids = defaultdict(set)
    for k, e in rows:
        ids[k].add(e)
    assert got == {k: len(v) for k, v in ids.items()}
