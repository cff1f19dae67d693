"""Identity groups, reply checks and tables built from stored histograms."""

from __future__ import annotations

import os
import random
from itertools import count

import pytest
from compare import  rows_of_spark
from pyspark.sql import functions as F

from exposure_analytics import jobs
from exposure_analytics.plans import exposure as X
from exposure_analytics.sources import responses as S


def _expected_groups(links):
    up = {}

    def top(node):
        while up.setdefault(node, node) != node:
            node = up[node]
        return node

    for _, account, visitor in links:
        low, high = sorted((top(("account", account)), top(("visitor", visitor))))
        up[high] = low
    members = {}
    for node in up:
        members.setdefault(top(node), []).append(node)
    return sorted((kind, name, group[1], sum(m[0] == "account" for m in nodes),
                   sum(m[0] == "visitor" for m in nodes))
                  for group, nodes in members.items() for kind, name in nodes)


def test_identity_groups_equal_union_find(spark, tmp_path):
    draw = random.Random(3)
    links = [("view", f"u{i:03}", f"c{i + k:03}") for i in range(300) for k in (0, 1)]  # a chain
    links += [("view", "hub", f"r{i}") for i in range(2000)]                         # a large star
    links += [("download", f"a{draw.randrange(200)}", f"b{draw.randrange(200)}") for _ in range(150)]
    links += [("view", "same", "same"), ("download", "same", "same"), ("view", "Same ", "é")]
    draw.shuffle(links)
    steps = count()

    def written(df, name):
        path = f"{tmp_path}/{name}-{next(steps)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    crosswalk = spark.createDataFrame(links, "kind string, account_id string, visitor_id string")
    found = X.reader_identity_groups(crosswalk, written).collect()
    assert sorted(map(tuple, found)) == _expected_groups(links)
    assert next(steps) < 40
    assert X.reader_identity_groups(crosswalk.limit(0), written).count() == 0


@pytest.mark.parametrize("body,reason", [
    ("[1]", "missing_root"), ("1", "missing_root"), ("{}", "missing_root"), ("[1", "invalid_json"),
    ('{"a":1} x', "invalid_json"), ("1}", "invalid_json"), ("", "invalid_json"), (None, "invalid_json")])
def test_valid_json_without_the_root_is_told_apart(spark, body, reason):
    reply = spark.createDataFrame([(1, "view_crosswalk", body)],
                                  "response_id long, pull string, body string")
    assert S.response_validation(reply).first()["reason"] == reason


def test_manifest_counts_the_files_as_written(spark, data_dir):
    found = {r.file: r for r in jobs.study_files(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert len(found) == 17 and found["identity_crosswalk"]["items"] is None
    for population in ("by_visitor", "by_account", "by_item"):
        for kind in ("views", "downloads"):
            same = {(r["items"], r.events) for n, r in found.items()
                    if n.startswith(kind) and n.endswith(population)}
            assert len(same) <= 1


def test_one_version_is_in_force_at_any_time(spark):
    day = "timestamp'2020-06-{:02}T00:00:00Z'"
    versions = spark.sql(f"""SELECT * FROM VALUES ('a', {day.format(10)}, 'x'), ('a', {day.format(10)}, 'y'),
        ('a', {day.format(20)}, NULL), ('b', NULL, 'z') AS t(guid, changed_at, statement)""")
    views = spark.range(1, 30).select(
        F.explode(F.array(F.lit("a"), F.lit("b"), F.lit("c"))).alias("item_id"),
        F.col("id").cast("string").alias("participant_id"), F.lit(True).alias("arm"),
        F.make_timestamp(F.lit(2020), F.lit(6), F.col("id").cast("int"), F.lit(0), F.lit(0), F.lit(0),
                         F.lit("UTC")).alias("first_view"))
    found = rows_of_spark(X.state_at_exposure(views, versions).select(
        "item_id", F.col("participant_id").cast("int"), "statement"))
    assert found == sorted([("a", i, "y" if i < 20 else None) for i in range(1, 30)]
                           + [("b", i, "z") for i in range(1, 30)], key=repr)
