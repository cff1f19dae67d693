"""Connected components of a link table, by repeated contraction.

Every node points to its smallest smaller neighbour; pointers are followed to
their ends by doubling; the ends stand for their nodes and the links left
between different ends go through the next pass.  Links and labels stay in
Spark tables throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Stages


def connected_components(links: DataFrame, stages: Stages,
                         known: DataFrame | None = None) -> DataFrame:
    """``links`` has the columns a and b (either order, repeats and self-links
    allowed, nulls ignored).  Returns node, component for every node that is
    not itself the smallest of its component.  ``known``, the result for
    earlier links, is carried on: only what the new links join is worked out."""
    labels = known
    ends = links.select("a", "b") if known is None else _contracted(links, "a", "b", known)
    while True:
        edges = stages.save(_between(ends, "a", "b"), "links")
        if edges.isEmpty():
            break
        up = _followed(edges.groupBy("high").agg(F.min("low").alias("up")), stages).select(
            F.col("high").alias("node"), F.col("up").alias("component"))
        if labels is None:
            labels = up
        else:
            moved = up.select(F.col("node").alias("from"), F.col("component").alias("to"))
            labels = stages.save(
                labels.join(moved, F.col("component") == F.col("from"), "left").select(
                    "node", F.coalesce("to", "component").alias("component")).unionByName(up),
                "labels")
        ends = _contracted(edges, "high", "low", up)
    if labels is None:
        labels = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return labels


def _contracted(links: DataFrame, a: str, b: str, labels: DataFrame) -> DataFrame:
    """The links between the components of their ends."""
    first = labels.select(F.col("node").alias("x"), F.col("component").alias("x_up"))
    second = labels.select(F.col("node").alias("y"), F.col("component").alias("y_up"))
    return (links.join(first, F.col(a) == F.col("x"), "left")
            .join(second, F.col(b) == F.col("y"), "left")
            .select(F.coalesce("x_up", a).alias("a"), F.coalesce("y_up", b).alias("b")))


def _between(links: DataFrame, a: str, b: str) -> DataFrame:
    return (links.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())


def _followed(up: DataFrame, stages: Stages) -> DataFrame:
    """Replace each pointer by the end of its chain."""
    up = stages.save(up, "pointers")
    while True:
        further = up.select(F.col("high").alias("via"), F.col("up").alias("next"))
        up = stages.save(up.join(further, F.col("up") == F.col("via"), "left").select(
            "high", F.coalesce("next", "up").alias("up"),
            F.col("next").isNotNull().alias("moved")), "pointers")
        if up.where("moved").isEmpty():
            return up.select("high", "up")
