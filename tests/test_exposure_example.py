"""A small made-up study, built in the test, whose analysis table is known
row by row: stitching, early downloads, contributors, arm ties, statement
versions, same-second conversion and running download totals."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from exposure_analytics.config import DEFAULT
from exposure_analytics.operators.aggregates import engagement_distribution
from exposure_analytics.plans import exposure as X
from exposure_analytics.plans import features as P
from exposure_analytics.plans import history as H


def ts(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


PUB = "2020-06-05 00:00:00"
EVENT_SCHEMA = ("event_id long, kind string, item_id string, visitor_id string, "
                "account_id string, arm boolean, ts timestamp")

# (kind, item, visitor, account, arm, time); ids and times are invented.
EVENTS = [
    ("view", "g1", "c1", None, True, "2020-06-05 10:00:00"),
    ("view", "g1", "c1", None, True, "2020-06-05 10:05:00"),
    ("download", "g1", "c1", None, True, "2020-06-05 10:06:00"),
    ("view", "g1", "c2", "u2", False, "2020-06-05 11:00:00"),
    ("download", "g1", "c3", None, True, "2020-06-05 12:00:00"),
    ("view", "g1", "c3", None, True, "2020-06-05 12:00:05"),
    ("view", "g1", None, "u4", True, "2020-06-05 13:00:00"),
    ("download", "g1", None, None, None, "2020-06-05 14:00:00"),
    ("download", "g1", "c5", None, False, "2020-06-05 15:00:00.2"),
    ("view", "g1", "c5", None, False, "2020-06-05 15:00:00.9"),
    ("view", "g2", "c6", None, True, "2020-06-06 09:00:00"),
    ("view", "g2", "c6", None, False, "2020-06-06 09:30:00"),
    ("download", "g2", "c6", None, False, "2020-06-06 09:31:00"),
    ("view", "g2", "c2", None, False, "2020-06-08 09:00:00"),
    ("view", "g3", "c7", None, True, "2020-06-06 09:00:00"),
    ("view", "g1", "c8", None, True, "2020-06-20 00:00:00"),
]


@pytest.fixture(scope="module")
def study(spark):
    rows = [(i + 1, k, it, v, a, arm, ts(t)) for i, (k, it, v, a, arm, t) in enumerate(EVENTS)]
    rows.append(rows[7])  # a redelivered copy of the anonymous download
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    cohort_schema = ("guid string, pp_num long, date_published timestamp, has_data_links string, "
                     "log_action string, log_date timestamp, log_value string, log_id long")
    act = DEFAULT.statement_action
    cohort = spark.createDataFrame([
        ("g1", 1, ts(PUB), "available", None, None, None, None),
        ("g2", 2, ts(PUB), "available", act, ts("2020-06-04 22:00:00"), "available", 10),
        ("g2", 2, ts(PUB), "available", act, ts("2020-06-04 23:00:00"), "no", 11),
        ("g2", 2, ts(PUB), "available", act, ts("2020-06-07 00:00:00"), "available", 12),
        ("g3", 3, ts(PUB), "not_applicable", None, None, None, None),
    ], cohort_schema)
    eligible = spark.createDataFrame([("g1", ts(PUB)), ("g2", ts(PUB))],
                                     "guid string, date_published timestamp")
    contributors = spark.createDataFrame([("g1", "u4")], "preprint_guid string, user_guid string")
    versions = H.statement_versions(cohort)
    table = X.exposure_table(events, eligible, contributors, versions)
    return {"events": events, "eligible": eligible, "contributors": contributors,
            "versions": versions, "table": table, "cohort": cohort}


def test_analysis_table_rows(study):
    got = sorted((r.guid, r.participant_id, r.arm, r.first_view.strftime("%m-%d %H:%M:%S"),
                  r.converted, r.statement, r.cum_downloads) for r in study["table"].collect())
    assert got == sorted([
        ("g1", "c1", True, "06-05 10:00:00", 1, "available", 0),
        ("g1", "u2", False, "06-05 11:00:00", 0, "available", 1),
        ("g1", "c5", False, "06-05 15:00:00", 1, "available", 4),
        ("g2", "c6", True, "06-06 09:00:00", 0, "no", 0),
        ("g2", "u2", False, "06-08 09:00:00", 0, "available", 1),
    ])


def test_contamination_before_first_arm(study, spark):
    crosswalk = X.identity_crosswalk(study["events"])
    ev = X.window_events(study["events"], study["eligible"], dedupe=False)
    pairs = X.conversion_pairs(X.first_touch(ev, crosswalk))
    retained = X.retained_exposures(pairs, study["contributors"])
    both = [(r.item_id, r.participant_id) for r in X.arm_contamination(retained).collect()]
    assert both == [("g2", "c6")]


def test_engagement_and_single_viewers(study, spark):
    dist = sorted((r["items"], r["participants"], r["percent"])
                  for r in engagement_distribution(study["table"]).collect())
    assert dist == [(1, 3, 75.0), (2, 1, 25.0)]
    frame = P.model_frame(study["table"], study["cohort"].withColumn("pp_provider", F.lit("p"))
                          .withColumn("article_doi", F.lit(None).cast("string")))
    single = P.single_viewer_frame(frame)
    kept = {r.participant_id: r.downloads_c for r in single.collect()}
    assert set(kept) == {"c1", "c5", "c6"}
    assert kept["c5"] == pytest.approx(0.04 - 0.04 / 3)


def test_window_boundaries_counted_once(spark):
    events = spark.createDataFrame([
        (1, "view", "g1", "v", None, True, ts(PUB)),
        (2, "view", "g1", "v", None, True, ts("2020-06-06 00:00:00")),
        (3, "view", "g1", "v", None, True, ts("2020-06-19 00:00:00")),
        (4, "view", "g1", "v", None, True, ts("2020-06-19 00:00:00.000001")),
    ], EVENT_SCHEMA)
    eligible = spark.createDataFrame([("g1", ts(PUB))], "guid string, date_published timestamp")
    days = sorted((r.event_id, r.day) for r in X.events_in_windows(events, eligible).collect())
    assert days == [(1, 0), (2, 1), (3, 13)]


def test_visitor_linked_to_two_accounts(spark):
    events = spark.createDataFrame([
        (1, "view", "g1", "c1", "a1", True, ts("2020-06-05 01:00:00")),
        (2, "view", "g1", "c1", "a2", True, ts("2020-06-05 02:00:00")),
        (3, "view", "g2", "c1", None, True, ts("2020-06-05 03:00:00")),
    ], EVENT_SCHEMA)
    eligible = spark.createDataFrame([("g2", ts(PUB))], "guid string, date_published timestamp")
    ev = X.window_events(events, eligible, dedupe=False)
    touches = X.first_touch(ev, X.identity_crosswalk(events))
    assert sorted(r.participant_id for r in touches.collect()) == ["a1", "a2"]


def test_rows_of_a_visitor_shared_by_many_accounts_are_spread(spark):
    accounts = [f"a{i}" for i in range(1000)]
    crosswalk = spark.createDataFrame([("view", a, "kiosk") for a in accounts],
                                      "kind string, account_id string, visitor_id string")
    events = spark.createDataFrame(
        [(i, "view", f"g{i}", "kiosk", None, True, ts("2020-06-05 03:00:00")) for i in range(3)]
        + [(3, "view", "g0", "alone", None, True, ts("2020-06-05 03:00:00"))], EVENT_SCHEMA)
    made = X.stitched_activity(events.coalesce(1), crosswalk).select(
        "item_id", "participant_id", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.item_id, r.participant_id) for r in made) == sorted(
        [(f"g{i}", a) for i in range(3) for a in accounts] + [("g0", "alone")])
    tasks = [r.task for r in made]
    assert max(tasks.count(t) for t in set(tasks)) <= 0.8 * len(made)


def test_tasks_grow_with_the_stitched_rows(spark, monkeypatch):
    monkeypatch.setattr(X, "ROWS_PER_TASK", 100)
    crosswalk = spark.createDataFrame([("view", f"a{i}", "kiosk") for i in range(100)],
                                      "kind string, account_id string, visitor_id string")
    events = spark.createDataFrame(
        [(i, "view", f"g{i}", "kiosk", None, True, ts("2020-06-05 03:00:00")) for i in range(20)],
        EVENT_SCHEMA)
    touches = X.first_touch(events, crosswalk)
    assert touches.count() == 2000
    assert touches.rdd.getNumPartitions() >= 20


def test_participants_rows_are_shuffled_once(spark, study):
    tables = [study[k] for k in ("events", "eligible", "contributors", "versions")]
    settings = {"spark.sql.shuffle.partitions": "32", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = X.exposure_table(*tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    shuffles = [line for line in plan.splitlines()
                if "Exchange hashpartitioning(" in line and "participant_id#" in line]
    # the participants' rows, and the contributors they are compared with
    assert len(shuffles) == 2


def test_tied_arms_both_kept(spark):
    rows = spark.createDataFrame([
        ("g1", "p", True, ts("2020-06-05 01:00:00"), None, 0, None),
        ("g1", "p", False, ts("2020-06-05 01:00:00"), None, 0, None),
        ("g1", "q", True, ts("2020-06-05 01:00:00"), None, 0, None),
        ("g1", "q", False, ts("2020-06-05 02:00:00"), None, 0, None),
    ], "item_id string, participant_id string, arm boolean, first_view timestamp, "
       "first_download timestamp, converted int, download_after_view boolean")
    kept = sorted((r.participant_id, r.arm) for r in X.first_exposure(rows).collect())
    assert kept == [("p", False), ("p", True), ("q", True)]


def test_later_post_publication_change_wins(spark):
    versions = spark.createDataFrame([
        ("g1", ts("2020-06-06 00:00:00"), "no"),
        ("g1", ts("2020-06-07 00:00:00"), "available"),
        ("g2", None, "no"),
        ("g3", ts("2020-06-09 00:00:00"), "available"),
    ], "guid string, changed_at timestamp, statement string")
    exposures = spark.createDataFrame([
        ("g1", "p", True, ts("2020-06-08 00:00:00")),
        ("g2", "p", True, ts("2020-06-08 00:00:00")),
        ("g3", "p", True, ts("2020-06-08 00:00:00")),
    ], "item_id string, participant_id string, arm boolean, first_view timestamp")
    got = sorted((r.item_id, r.statement) for r in X.state_at_exposure(exposures, versions)
                 .collect())
    assert got == [("g1", "available"), ("g2", "no"), ("g3", "available")]


def test_shared_second_gives_one_total(spark):
    downloads = spark.createDataFrame([
        (1, "download", "g1", "x", None, True, ts("2020-06-05 01:00:00.5")),
    ], EVENT_SCHEMA)
    firsts = spark.createDataFrame([
        ("g1", "a", ts("2020-06-05 01:00:00")), ("g1", "b", ts("2020-06-05 01:00:00")),
    ], "item_id string, participant_id string, first_view timestamp")
    line = X.download_timeline(downloads, firsts).collect()
    assert [(r.n, r.cum_downloads) for r in line] == [(1, 1)]


def test_item_with_only_conflict_changes_keeps_current_statement(spark):
    cohort = spark.createDataFrame([
        ("g1", 1, ts(PUB), "no", DEFAULT.coi_action, ts("2020-06-06 00:00:00"), "True", 1),
        ("g1", 1, ts(PUB), "no", DEFAULT.coi_action, ts("2020-06-07 00:00:00"), "False", 2),
    ], "guid string, pp_num long, date_published timestamp, has_data_links string, "
       "log_action string, log_date timestamp, log_value string, log_id long")
    got = [(r.guid, r.changed_at, r.statement) for r in H.statement_versions(cohort).collect()]
    assert got == [("g1", None, "no")]
