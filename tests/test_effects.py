"""Other defensible choices in the main comparison."""

from __future__ import annotations

import os

from compare import rows_of_spark
from pyspark.sql import functions as F

from exposure_analytics import jobs
from exposure_analytics.plans import exposure as X


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "event_id long, kind string, item_id string, visitor_id string, account_id string, "
        "arm boolean, at string").withColumn("ts", F.to_timestamp("at")).drop("at")


def test_the_first_arm_may_be_chosen_before_rows_are_excluded(spark):
    # a made-up reader who downloads before viewing in one arm, then sees the other
    events = _events(spark, [
        ("download", "g", "c", None, True, "2020-06-06T09:00:00Z"),
        ("view", "g", "c", None, True, "2020-06-06T10:00:00Z"),
        ("view", "g", "c", None, False, "2020-06-07T10:00:00Z")])
    eligible = spark.sql("SELECT 'g' AS guid, timestamp'2020-06-05T00:00:00Z' AS date_published")
    versions = spark.sql("SELECT 'g' AS guid, CAST(NULL AS timestamp) AS changed_at, 'no' AS statement")
    none = spark.createDataFrame([], "preprint_guid string, user_guid string")
    table = lambda **choice: X.exposure_table(events, eligible, none, versions, **choice).collect()
    assert [r.arm for r in table()] == [False]
    assert table(arm_first=True) == []


def test_linked_readers_stand_for_their_group(spark):
    events = _events(spark, [("view", "g", "c1", None, True, "2020-06-06T09:00:00Z"),
                             ("view", "g", "c1", "u2", True, "2020-06-06T09:00:00Z"),
                             ("view", "g", "c9", None, True, "2020-06-06T09:00:00Z"),
                             ("view", "g", None, None, True, "2020-06-06T09:00:00Z")])
    groups = spark.createDataFrame([("account", "u1", "u1"), ("account", "u2", "u1"),
                                    ("visitor", "c1", "u1"), ("visitor", "u9", "u1")],
                                   "id_type string, id string, group_id string")
    found = X.as_linked_readers(events, groups).orderBy("event_id").collect()
    assert [r.account_id for r in found] == ["u1", "u1", "c9", None]


def test_base_choice_is_the_display_effect(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    found = jobs.robustness_checks(spark, root)
    assert found.count() == 18 and found.select("choice").distinct().count() == 6
    assert rows_of_spark(found.where("choice = 'base'").drop("choice")) == rows_of_spark(
        jobs.display_effect(spark, root))
