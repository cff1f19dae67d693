"""Sharding through fixed virtual slots.

A record's key hashes to one of a few thousand slots, and that never changes.
Which shard holds a slot is written in a small table, the slot map.  When
shards fill unevenly, or their number changes, bytes are added up per slot and
the map is edited into its next version: a slot stays where it is as long as
its shard has room for it, the others go, largest first, to the emptiest
shard.  Moving data then means moving whole slots.

Only the slot map (one row per slot) is ever held in one row or sent to all
tasks; records are counted and numbered per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import Stages

SLOTS = 4096


def record_slot(key: Column, instead: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; without a key, ``instead`` decides."""
    return F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(instead)),
                  F.lit(slots)).cast("int")


def measured(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text and one more, null: 1),
    text_crc32 (null: 0) and virtual_slot of every document."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    crc = F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("size"), crc.alias("text_crc32")).withColumn(
        "virtual_slot", record_slot(F.col("doc_id"), F.col("text_crc32"), slots))


def slot_loads(records: DataFrame) -> DataFrame:
    """Rows and bytes of every slot that has any."""
    return records.groupBy("virtual_slot").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0 of the slot map: slots dealt to the shards in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"),
                                     F.pmod("id", F.lit(shards)).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map`` for ``shards`` shards: virtual_slot,
    shard.  Shards end near an equal share of the bytes; slots that fit their
    shard's share, counted from the largest, stay."""
    sized = slot_map.join(loads.select("virtual_slot", "bytes"), "virtual_slot", "left").select(
        "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    share = F.lit((sized.agg(F.sum("bytes")).first()[0] or 0) / shards)
    largest = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(largest) <= share)
    sized = sized.withColumn("stays", stays)

    # the slots to move and the shards' loads make one row: slots are few
    moving = F.array_sort(F.collect_list(F.when(~F.col("stays"), F.struct(
        (-F.col("bytes")).alias("minus"), "virtual_slot"))))
    load = F.array(*[F.sum(F.when(F.col("stays") & (F.col("shard") == i), F.col("bytes"))
                           .otherwise(0)) for i in range(shards)])

    def move(state: Column, slot: Column) -> Column:
        emptiest = (F.array_position(state["load"], F.array_min(state["load"])) - 1).cast("int")
        return F.struct(
            F.transform(state["load"], lambda n, i: F.when(i == emptiest, n - slot["minus"])
                        .otherwise(n)).alias("load"),
            F.concat(state["shards"], F.array(emptiest)).alias("shards"))

    moved = sized.agg(moving.alias("moving"), load.alias("load")).select("moving", F.aggregate(
        "moving", F.struct("load", F.array().cast("array<int>").alias("shards")), move,
        lambda state: state["shards"]).alias("shards"))
    moved = moved.select(F.inline(F.arrays_zip("moving.virtual_slot", "shards"))).toDF(
        "virtual_slot", "shard")
    return sized.where("stays").select("virtual_slot", "shard").unionByName(moved)


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write a version of the slot map beside the earlier ones.  A version is
    never changed, so readers of an older one are not disturbed."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def shard_documents(docs: DataFrame, shards: int = 8, slots: int = SLOTS,
                    folder: str | None = None) -> DataFrame:
    """Put every document into a shard, all shards near the same size.

    Returns doc_id, size, text_crc32, virtual_slot, shard and position, the
    place within the shard, from 0 without gaps in the order of slots, then of
    doc_id.  The slot map is stored as versions 0 and 1 under ``folder``.

    Null texts have size 1, rows without doc_id are placed by their text,
    repeated rows share a slot, other columns of ``docs`` are not read, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "slots")
    folder = folder or stages.path("slot-map")
    records = stages.save(measured(docs, slots), "records")
    loads = stages.save(slot_loads(records), "loads")
    old = store_map(first_map(spark, shards, slots), folder, 0)
    slot_map = store_map(rebalanced(old, loads, shards), folder, 1)
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = slot_map.join(loads, "virtual_slot").select(
        "virtual_slot", "shard",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), "virtual_slot")  # one row per slot
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("start") + F.col("place")).alias("position")))


def write_shards(docs: DataFrame, slot_map: DataFrame, folder: str, slots: int = SLOTS) -> str:
    """Write whole documents as Parquet, one sub-folder per shard, by a stored
    slot map.  Returns the name of the partition column: ``shard``, with
    leading underscores if ``docs`` has a column of that name."""
    name = "shard"
    while name in (c.lower() for c in docs.columns):
        name = "_" + name
    crc = F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).cast("long")
    slot = record_slot(F.col("doc_id"), crc, slots)
    (docs.select(F.struct("*").alias("document"), slot.alias("virtual_slot"))
     .join(F.broadcast(slot_map), "virtual_slot")  # one row per slot
     .select("document.*", F.col("shard").alias(name))
     .hint("rebalance", name).write.partitionBy(name).parquet(folder))
    return name
