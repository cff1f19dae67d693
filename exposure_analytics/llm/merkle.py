"""A Merkle manifest of a dataset: one root digest that stands for every row.

Rows are the leaves.  Within a group (a language, say) they stand in key order,
and every two neighbours are hashed into a parent until one node is left; the
groups' top nodes are hashed into the root in the same way.  A row with its
siblings on the way up proves that it belongs to the root.

Each node carries the interval of leaf ranks that it covers, [lo, hi).  The
levels lie in bands of eight: a bucket is a node at the top of a band with the
up to 256 nodes that it covers at the foot.  Buckets are found by rank, so a tree of ten
billion leaves takes five shuffles up, each 256 times smaller than the last.
On the way down, buckets join the node one band above whose interval contains
theirs, and inherit its proof; inside a bucket, a node's sibling is what is
left of its parent's interval.

Digests are lower-case hexadecimal SHA-256 and enter further hashes as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import Stages

BAND = 8  # levels a bucket spans
STEPS = "array<struct<left:string,right:string>>"


def field_text(value: Column) -> Column:
    """A value as it enters a leaf: its UTF-8 length, a colon and the value;
    null is ``-``.  No two rows of values give the same text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*[field_text(v) for v in values]), 256)


def _ranked(leaves: DataFrame, stages: Stages) -> DataFrame:
    """Number the leaves of each tree from 0 in the order of ``item``.

    Leaves are dealt to ranges of (tree, item), numbered inside each range and
    moved up by what the ranges before hold, so no tree sits in one task.
    """
    ranges = stages.save(
        leaves.repartitionByRange(F.col("tree").asc_nulls_first(), "item", "digest")
        .withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = ranges.groupBy("tree", "range").count().select(
        F.col("tree").alias("t"), F.col("range").alias("r"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy("tree")).alias("leaves"))
    inside = Window.partitionBy("range", "tree").orderBy("item", "digest")
    lo = F.col("start") + F.row_number().over(inside) - 1
    return (ranges.join(starts, (F.col("range") == F.col("r"))
                        & F.col("tree").eqNullSafe(F.col("t")))
            .select("tree", "leaves", lo.alias("lo"), (lo + 1).alias("hi"), "digest", "item"))


def _height(leaves: Column) -> Column:
    """Levels above the leaves: how often their number halves, rounded up."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _parents(nodes: Column) -> Column:
    """Every two nodes as their parent; a last one alone is hashed alone."""
    def parent(i: Column) -> Column:
        first, second = F.get(nodes, 2 * i), F.get(nodes, 2 * i + 1)
        return F.struct(first["lo"].alias("lo"),
                        F.coalesce(second["hi"], first["hi"]).alias("hi"),
                        F.sha2(F.concat(first["digest"], F.coalesce(second["digest"], F.lit(""))),
                               256).alias("digest"))

    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), parent)


def _buckets(nodes: DataFrame, band: int) -> DataFrame:
    """Gather the nodes at the foot of a band by the top node that covers them,
    and hash them level by level: the columns level0 (the foot) to level8."""
    out = (nodes.groupBy("tree", F.shiftright("lo", BAND * (band + 1)).alias("bucket"))
           .agg(F.first("leaves").alias("leaves"),
                F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", "item")))
                .alias("members")))
    levels = F.least(F.greatest(_height(F.col("leaves")) - BAND * band, F.lit(0)), F.lit(BAND))
    out = out.withColumn("levels", levels.cast("int")).withColumn(
        "level0", F.transform("members", lambda m: F.struct(m["lo"], m["hi"], m["digest"])))
    for level in range(BAND):
        out = out.withColumn(f"level{level + 1}",
                             F.when(F.col("levels") > level, _parents(F.col(f"level{level}"))))
    return out


def _tops(buckets: DataFrame) -> DataFrame:
    """The node at the top of each bucket: the foot of the next band."""
    levels = F.array(*[F.col(f"level{i}") for i in range(BAND + 1)])
    top = F.get(F.get(levels, F.col("levels")), F.lit(0))
    return buckets.select("tree", "leaves", top.alias("top")).select(
        "tree", "leaves", "top.*", F.lit(0).alias("item"))


def _steps(i: Column) -> Column:
    """The way from member ``i`` of a bucket to its top: at each level, what
    the parent's interval holds to the left or the right of the node's own."""
    steps = []
    for level in range(BAND):
        row, at = F.col(f"level{level}"), F.shiftright(i, level)
        node = F.get(row, at)
        parent = F.get(F.col(f"level{level + 1}"), F.shiftright(i, level + 1))
        steps.append(F.when(parent.isNotNull(), F.struct(
            F.when(parent["lo"] < node["lo"], F.get(row, at - 1)["digest"]).alias("left"),
            F.when(node["hi"] < parent["hi"], F.get(row, at + 1)["digest"]).alias("right"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _grown(leaves: DataFrame, stages: Stages) -> tuple[list[DataFrame], DataFrame]:
    """All bands of the trees over ``leaves`` (tree, item, digest), from the
    leaves up, and one top node per tree."""
    nodes = stages.save(_ranked(leaves, stages), "leaves")
    height = nodes.agg(F.max(_height(F.col("leaves")))).first()[0] or 0
    bands = []
    for band in range(max(1, -(-height // BAND))):
        bands.append(stages.save(_buckets(nodes, band), "band"))
        nodes = _tops(bands[-1])
    return bands, nodes


def _descended(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the proofs of the trees' top nodes, ``above`` (tree, lo, hi,
    group_digest, steps), down to the leaves."""
    for band in reversed(range(len(bands))):
        parent = above.select(F.col("tree").alias("t"), F.col("lo").alias("from"),
                              F.col("hi").alias("to"), "group_digest",
                              F.col("steps").alias("onward"))
        covered = (F.col("tree").eqNullSafe(F.col("t"))
                   & (F.col("bucket") == F.shiftright("from", BAND * (band + 1)))
                   & (F.get("members", F.lit(0))["lo"] >= F.col("from"))
                   & (F.element_at("members", -1)["hi"] <= F.col("to")))
        proved = F.transform("members", lambda m, i: F.struct(
            m["lo"].alias("lo"), m["hi"].alias("hi"), m["digest"].alias("digest"),
            m["item"].alias("item"), F.concat(_steps(i), F.col("onward")).alias("steps")))
        above = bands[band].join(parent, covered).select(
            "tree", "group_digest", F.inline(proved))
    return above


@dataclass
class Manifest:
    """The stored levels of a dataset's hash tree.  ``root`` is None for an
    empty dataset."""

    root: str | None
    groups: list[DataFrame]
    rows: list[DataFrame]
    tops: DataFrame

    def proofs(self) -> DataFrame:
        """item, digest, group_digest (the top node of the row's group) and
        steps (the siblings up to the root) of every row."""
        spark = self.tops.sparkSession
        start = spark.range(1).select(
            F.lit(0).alias("tree"), F.lit(0).cast("long").alias("lo"),
            F.lit((1 << 63) - 1).alias("hi"), F.lit(None).cast("string").alias("group_digest"),
            F.array().cast(STEPS).alias("steps"))
        groups = _descended(self.groups, start).select(
            F.col("item.tree").alias("tree"), F.lit(0).cast("long").alias("lo"),
            F.lit((1 << 63) - 1).alias("hi"), F.col("digest").alias("group_digest"), "steps")
        return _descended(self.rows, groups).select("item", "digest", "group_digest", "steps")


def build_manifest(rows: DataFrame) -> Manifest:
    """Hash ``rows`` into one root.  They have the columns tree (the group; null
    is one, and comes first), item (a sortable struct that starts with the key)
    and digest (see ``leaf_digest``).  Rows with equal items stand in the order
    of their digests; repeated rows are leaves of their own."""
    stages = Stages(rows.sparkSession, "merkle")
    leaves = stages.save(rows.select("tree", "item", "digest"), "digests")
    bands, tops = _grown(leaves, stages)
    tops = stages.save(tops.select("tree", "digest"), "groups")
    # a null group sorts first within the struct
    upper, root = _grown(tops.select(F.lit(0).alias("tree"), F.struct("tree").alias("item"),
                                     "digest"), stages)
    root = root.first()
    return Manifest(root and root["digest"], upper, bands, tops)


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf gives with its siblings."""
    return F.aggregate(steps, digest, lambda below, s: F.sha2(F.concat(
        F.coalesce(s["left"], F.lit("")), below, F.coalesce(s["right"], F.lit(""))), 256))


def proof_digest(steps: Column) -> Column:
    """One digest for all siblings of a proof, in their order."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.coalesce(
        s["left"], s["right"], F.lit(""))), ""), 256)
