"""Shape of the physical plans that matter at scale."""

from __future__ import annotations

import os


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_table_plan_has_no_cartesian_product_or_python(spark, data_dir):
    from exposure_analytics.study import Study
    from exposure_analytics.plans import exposure as X
    s = Study(spark, os.path.join(data_dir, "sf0.001"))
    df = X.exposure_table(s.events(), s.eligible(), s.contributor_pairs(), s.versions(), s.cfg)
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_event_scan_is_pruned_and_filtered(spark, data_dir):
    from exposure_analytics.study import Study
    s = Study(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(s.crosswalk())
    assert "PushedFilters: [IsNotNull(ts)" in text or "PushedFilters: [IsNotNull" in text
    assert "ingested_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_histogram_spreads_hot_keys_and_counts_before_the_key_exchange(spark, data_dir):
    from exposure_analytics import jobs
    df = jobs.views_per_hour_by_visitor(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    # copies are removed in a shuffle that includes the event id, so one hot
    # (item, visitor, hour) key is spread over all tasks ...
    assert any("event_id" in line for line in exchanges)
    # ... and the count is combined per task before the exchange on the key
    assert "partial_count" in text
    assert any("event_id" not in line for line in exchanges)


def test_busiest_item_is_split_when_items_are_not_broadcast(spark, data_dir):
    from exposure_analytics import jobs
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        for job in (jobs.views_per_hour_by_visitor, jobs.events_in_windows, jobs.conversion_pairs):
            text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
            keys = [line.split("hashpartitioning(")[1] for line in text.splitlines()
                    if "Exchange hashpartitioning(item_id" in line]
            assert any("_slice" in k for k in keys)
            # nothing that reads events is partitioned by the item alone
            assert not any(k.split(", ")[1].isdigit() for k in keys), keys
    finally:
        spark.conf.set(key, before)
