from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from exposure_analytics.llm.virtual_slots import (first_map, rebalanced, shard_documents,
                                                  slot_loads, write_shards)


def _docs(spark):
    rows = [(i, "é" * (i % 50) if i % 11 else None, i) for i in range(3000)]
    rows += [(None, "no id", 1), (None, "", 1), (None, None, 1), (7, "again", 1), (7, "again", 1),
             (9000, "long " * 3000, 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, shard int")


def test_shards_are_near_equal_and_positions_have_no_gaps(spark):
    rows, docs = _docs(spark)
    found = shard_documents(docs, shards=8).collect()
    expected = sorted((-1 if i is None else i, len((t or "").encode()) + 1,
                       zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.size, r.text_crc32)
                  for r in found) == expected
    sizes = [0] * 8
    places = [[] for _ in range(8)]
    for r in found:
        sizes[r.shard] += r.size
        places[r.shard].append(r.position)
    assert max(sizes) - min(sizes) < 60
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert shard_documents(docs.repartition(7)).exceptAll(shard_documents(docs)).isEmpty()
    assert shard_documents(docs.limit(0)).count() == 0


def test_a_rebalance_moves_only_what_does_not_fit(spark):
    loads = spark.range(64).select(F.col("id").cast("int").alias("virtual_slot"),
                                   F.lit(1).alias("rows"), F.lit(10).alias("bytes"))
    old = first_map(spark, 4, 64)
    assert rebalanced(old, loads, 4).exceptAll(old).isEmpty()
    grown = {r.virtual_slot: r.shard for r in rebalanced(old, loads, 5).collect()}
    moved = {s: shard for s, shard in grown.items() if shard != s % 4}
    assert sorted(grown) == list(range(64))
    assert 12 <= len(moved) <= 16 and list(moved.values()).count(4) >= 12
    shrunk = {r.virtual_slot: r.shard for r in rebalanced(old, loads, 3).collect()}
    assert all(shrunk[s] == s % 4 for s in shrunk if s % 4 < 3) and max(shrunk.values()) == 2


def test_written_shards_hold_whole_documents(spark, tmp_path):
    rows, docs = _docs(spark)
    slot_map = rebalanced(first_map(spark, 3, 4096), slot_loads(
        spark.createDataFrame([], "virtual_slot int, size long")), 3)
    name = write_shards(docs, slot_map, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert name == "_shard" and back.select(name).distinct().count() == 3
    assert back.select(*docs.columns).exceptAll(docs).isEmpty() and back.count() == len(rows)


@pytest.mark.parametrize("shards", [1, 2])
def test_few_documents(spark, shards):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [r.position for r in shard_documents(docs, shards).collect()] == [0]
