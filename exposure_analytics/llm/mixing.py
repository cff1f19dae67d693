"""Mixing document sources to target weights by repetition.

Sources differ in size, so a mix repeats or thins their documents.  Words are
summed per source, the targets give each source a repetition rate, and every
document is taken floor(rate) times.  For the fraction, documents stand in the
order of a hash and are taken once more up to the place where the source's
words come nearest to its target; with many documents that place is the
fraction itself.  Reruns agree and no row moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import Stages

WORD = r"[^\x20\x09-\x0D]+"
_BINS = 1 << 12


def mixing_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """``sizes`` has one row per source: source, source_size.  Sources in
    order of code points, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No source gets more than ``most`` times its
    size; what it leaves is shared among the others by weight.

    Full sources stop in the order of size per weight.  With the sources in
    that order, the first ones are full as long as the level, the words left
    for each unit of weight, is above their own limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(limit / F.col("weight"), F.encode("source", "UTF-8"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after))
    first_open = F.first(F.when(limit >= F.col("level") * F.col("weight"), F.col("level")),
                         ignorenulls=True)
    final = first_open.over(order.rowsBetween(Window.unboundedPreceding,
                                              Window.unboundedFollowing))
    return (ranked.withColumn("level", level).withColumn("final", final)
            .select("source", "source_size",
                    F.least(limit, F.coalesce(F.col("final") * F.col("weight"), limit))
                    .alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Adds size (words; null texts have none), source_size, target, copies and
    taken (size times copies) to the columns of ``docs``; columns of these
    names are replaced, all others come back as they are.
    Rows with the same doc_id and text are drawn alike; a null source is a
    source; a source without words has target 0 and is taken once.
    """
    stages = Stages(docs.sparkSession, "mixing")
    added = ["size", "source_size", "target", "copies", "taken"]
    own = [c for c in docs.columns if c not in added]
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.length("text")), F.lit(1 << 40))
    sized = docs.select(F.struct(*own).alias("_own"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size"), (draw / (1 << 40)).alias("_draw"))
    # one row per source and slice of the draws, whatever the source's size
    slices = stages.save(sized.groupBy(
        "source", F.floor(F.col("_draw") * _BINS).alias("slice")).agg(
            F.sum("size").alias("words")), "slices")
    targets = mixing_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = stages.save(targets.withColumn("whole", F.floor(rate)), "targets")
    named = targets.withColumnRenamed("source", "_source")
    up_to = Window.partitionBy("source").orderBy("slice")
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    reached = F.sum("words").over(up_to)
    cuts = (slices.join(named, F.col("source").eqNullSafe(F.col("_source")))
            .select("_source", (F.col("slice") + 1).alias("slice"), rest.alias("rest"),
                    reached.alias("reached"))
            .groupBy("_source").agg(
                F.min_by("slice", F.struct(F.abs(F.col("reached") - F.col("rest")), "slice"))
                .alias("slice"),
                F.min(F.abs(F.col("reached") - F.col("rest"))).alias("off"),
                F.first("rest").alias("rest"))
            # taking none may be nearest
            .select("_source", F.when(F.col("rest") <= F.col("off"), 0)
                    .otherwise(F.col("slice") / _BINS).alias("cut")))
    plan = stages.save(named.join(cuts.withColumnRenamed("_source", "_cut_source"),
                                  F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
                       .drop("_cut_source"), "plan")
    copies = F.col("whole") + (F.col("_draw") < F.col("cut")).cast("long")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("_own.*", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))
