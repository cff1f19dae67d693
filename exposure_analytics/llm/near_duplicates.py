"""Near-duplicate documents by bottom-k MinHash sketches.

One hash function orders all word shingles.  Each document keeps its smallest
``KEEP`` shingle hashes.  Inverted lists of the kept values show which
documents overlap, the sketch of the union estimates how much, and the full
shingle sets decide.

Two documents at or above the similarity share most of their kept values, so a
pair meets even if each document enters only the lists of its rarest few
values (a prefix filter: with 48 values kept and 28 shared, the rarest 21 of
each have one in common).  That keeps a line or passage that countless documents quote from
pairing them all.  Documents with the same shingle set count as one
throughout.  Within a list the documents are first compared with one of their
number, not with each other; a list whose documents are then all linked is
done.  The others' documents get new lists, by their whole sets, and are
compared with the first 8, then 64 ... of their number until every two of a
list are linked or compared, so no link between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .storage import Stages
from .words import sequence_keys, word_blocks

KEEP = 48
SIMILAR_PERCENT = 80
MISSED = 2e-6


def shared_values(percent: int, keep: int = KEEP) -> int:
    """How many of ``keep`` values the sketches of two sets at this similarity
    share, but for ``MISSED`` of all such pairs (28 of 48 at 85 %)."""
    share, missed = percent / 100, 0.0
    for shared in range(keep + 1):
        missed += math.comb(keep, shared) * share ** shared * (1 - share) ** (keep - shared)
        if missed > MISSED:
            return shared
    return keep


def _set_of(keys: np.ndarray, whole: np.ndarray, size: int) -> np.ndarray:
    """The shingle set of one document: sorted distinct hashes."""
    if len(whole) >= size:
        return np.unique(keys)
    return sequence_keys(whole, len(whole)).view(np.int64) if len(whole) else keys[:0]


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for words in word_blocks(column, lower=True):
        keys = sequence_keys(words.key, size).view(np.int64)
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield _set_of(keys[a:max(b - size + 1, a)], words.key[a:b], size)


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(sets) + 1, np.int32)
    np.cumsum([len(s) for s in sets], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets or [np.zeros(0, np.int64)]))


def shingle_sketches(docs: DataFrame, size: int = 5, keep: int = KEEP) -> DataFrame:
    """doc_id, n_shingles, two order-free digests of the shingle set, and the
    sketch: its ``keep`` smallest hashes in order."""

    def sketch(batches):
        for batch in batches:
            counts, sums, mixed, sketches = [], [], [], []
            for found in _shingle_sets(batch.column(1), size):
                counts.append(len(found))
                sums.append(found.sum())
                mixed.append(np.bitwise_xor.reduce(found * np.int64(0x5851F42D4C957F2D)
                                                   ^ (found >> np.int64(29))))
                sketches.append(found[:keep])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(mixed, pa.int64()), _lists(sketches)],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest_a long, digest_b long, sketch array<long>")


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """doc_id and its whole shingle set."""

    def whole(batches):
        for batch in batches:
            found = list(_shingle_sets(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found)],
                                             names=["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        whole, "doc_id long, shingles array<long>")


def _rare_lists(members: DataFrame, percent: int, whole: bool = False) -> DataFrame:
    """(value, doc, n, place): the inverted lists of two documents or more that
    a document must enter, and how many of its values are rarer.  ``members``
    has doc, n and the document's sorted hashes in ``kept``: its sketch, or its
    ``whole`` set."""
    size = F.size("kept")
    entries = members.select("doc", "n", size.alias("size"), F.explode("kept").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    # With so few shingles neither sketch is cut, so the bound is exact.
    exact = F.lit(whole) | (F.col("size") * 100 <= percent * KEEP)
    needed = F.when(exact, F.ceil(F.col("size") * percent / 100)).otherwise(
        shared_values(percent))
    # values that no other document has are the rarest and take up room
    room = F.size("common") - needed + 1
    return (entries.join(shared, "value")
            .groupBy("doc", "n", "size")
            .agg(F.sort_array(F.collect_list(F.struct("docs", "value"))).alias("common"))
            .where(room > 0)
            .select("doc", "n", (F.col("size") - F.size("common")).alias("alone"),
                    F.posexplode(F.slice("common", F.lit(1), room.cast("int"))))
            .select(F.col("col.value").alias("value"), "doc", "n",
                    (F.col("alone") + F.col("pos")).alias("place")))


def _similar(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar: first by the union's sketch, five
    standard deviations wide, then by the full sets."""
    a = sketches.select(F.col("doc").alias("a"), F.col("sketch").alias("sketch_a"))
    b = sketches.select(F.col("doc").alias("b"), F.col("sketch").alias("sketch_b"))
    both = F.size(F.array_intersect("sketch_a", "sketch_b"))
    least = shared_values(percent)
    likely = (pairs.join(a, "a").join(b, "b")
              .where(both >= F.least(F.lit(least), F.ceil(
                  F.greatest(F.size("sketch_a"), F.size("sketch_b")) * (least / KEEP))))
              .select("a", "b"))
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(a, "a").join(b, "b")
            .select("a", "b", shared.alias("both"),
                    (F.size("set_a") + F.size("set_b")).alias("sizes"))
            .where(F.col("both") * 100 >= percent * (F.col("sizes") - F.col("both")))
            .select("a", "b"))


def _finer_lists(active: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The documents of ``active`` in lists by their whole shingle sets, of
    which the rarest few must meet.  Documents that only quote the same
    passage no longer share a list."""
    members = active.select("doc", "n", "group").distinct()
    whole = members.join(sets, F.col("doc") == F.col("doc_id")).select(
        "doc", "n", F.col("shingles").alias("kept"))
    return _rare_lists(whole, percent, whole=True).join(
        members.select("doc", "group"), "doc").select("value", "doc", "n", "place", "group")


def near_duplicate_groups(docs: DataFrame, size: int = 5,
                          percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles (A-Z in lower
    case) have a Jaccard similarity of at least ``percent`` %, directly or
    through others.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (this is that document).  A
    document with fewer words than a shingle is one shingle; one without words
    has none and is a group of its own.  Rows without doc_id have no
    component, link nothing and are kept.  Rows that repeat a doc_id are one
    document: with the same text they get equal rows, with other texts each
    row is judged by its own.
    """
    stages = Stages(docs.sparkSession, "near-duplicates")
    sketches = stages.save(shingle_sketches(docs, size), "sketches")
    same = ["n_shingles", "digest_a", "digest_b"]
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    distinct = stages.save(named.groupBy(*same).agg(
        F.min("doc_id").alias("doc"), F.any_value("sketch").alias("sketch")), "distinct")
    active = stages.save(_rare_lists(distinct.select(
        "doc", F.col("n_shingles").alias("n"), F.col("sketch").alias("kept")), percent), "lists")
    wanted = active.select(F.col("doc").alias("doc_id")).distinct()
    sets = stages.save(shingle_sets(docs.join(wanted, "doc_id", "left_semi"), size), "sets")
    groups, hubs_each = None, 1
    # places in a sketch say nothing about the whole sets
    active = active.withColumn("place", F.lit(0)).withColumn("group", F.col("doc"))
    while not active.isEmpty():
        by_doc = Window.partitionBy("value").orderBy("doc")
        hubs = (active.withColumn("turn", F.row_number().over(by_doc))
                .where(F.col("turn") <= hubs_each)
                .select("value", F.col("doc").alias("hub"), F.col("n").alias("hub_n"),
                        F.col("place").alias("hub_place"), F.col("group").alias("hub_group")))
        pairs = stages.save(
            active.join(hubs, "value")
            .where((F.col("hub") < F.col("doc")) & (F.col("hub_group") != F.col("group"))
                   & (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))
                   # the rarest shared value leaves room for enough others
                   & (F.least(F.col("n") - F.col("place"), F.col("hub_n") - F.col("hub_place"))
                      * (100 + percent) >= percent * (F.col("n") + F.col("hub_n"))))
            .select(F.col("hub").alias("a"), F.col("doc").alias("b")).distinct(), "pairs")
        groups = connected_components(_similar(pairs, distinct, sets, percent), stages, groups)
        last = hubs.groupBy("value").agg(F.max("hub").alias("last"))
        placed = (active.join(last, "value").where("doc > last")
                  .join(groups, F.col("doc") == F.col("node"), "left")
                  .select("value", "doc", "n", "place", F.coalesce("component", "doc").alias("group")))
        open_lists = placed.groupBy("value").agg(
            F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        active = stages.save(placed.join(open_lists, "value", "left_semi"), "lists")
        if hubs_each == 1:
            active = stages.save(_finer_lists(active, sets, percent), "lists")
        hubs_each *= 8
    result = sketches.select("doc_id", *same).join(
        distinct.select(*same, "doc"), same, "left")
    if groups is not None:
        result = result.join(groups, F.col("doc") == F.col("node"), "left").withColumn(
            "doc", F.coalesce("component", "doc"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("doc", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         (component.isNull() | (component == F.col("doc_id"))).alias("kept"))
