"""Time-bucketed event counts and their coarse-to-fine follow-ups.

One operator covers every histogram of the study: views or downloads, per
visitor, per signed-in account without a visitor id, or per item, at hour,
minute or second grain.  Buckets are clock-aligned UTC truncations of the
event time; redelivered copies count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import truncate
from ..operators.aggregates import count_events

# population -> (required present ids, required absent ids, key columns)
POPULATIONS = {
    "visitor": (("visitor_id", "arm"), (), ("visitor_id", "arm")),
    "account": (("account_id", "arm"), ("visitor_id",), ("account_id", "arm")),
    "item": ((), (), ()),
}

GRAINS = ("hour", "minute", "second")


def counted_by(kind: str, population: str) -> Column:
    """Whether an event is of one kind and belongs to a population."""
    present, absent, _ = POPULATIONS[population]
    cond = F.col("kind") == kind
    for c in present:
        cond = cond & F.col(c).isNotNull()
    for c in absent:
        cond = cond & F.col(c).isNull()
    return cond


def histogram_input(in_window: DataFrame, kind: str, population: str) -> DataFrame:
    """In-window events of one kind restricted to a population."""
    return in_window.filter(counted_by(kind, population))


def event_histogram(in_window: DataFrame, kind: str, population: str,
                    grain: str) -> DataFrame:
    """Counts per (item, population keys, bucket); no zero rows.

    ``in_window`` may still hold redelivered copies; ``count_events`` removes
    them in a shuffle that also hashes the event id, so a hot key is spread
    over all tasks, and combines the counts per task before the key shuffle.
    """
    keys = ["item_id", *POPULATIONS[population][2]]
    rows = histogram_input(in_window, kind, population).withColumn(
        "bucket", truncate("ts", grain))
    return count_events(rows, [*keys, "bucket"]).select(*keys, "bucket", "n")


COUNT_KEYS = ["event_date", "kind", "item_id", "visitor_id", "account_id", "arm", "second"]


def second_counts(in_window: DataFrame) -> DataFrame:
    """Events per second and reader, of which every histogram is a sum.
    ``in_window`` must hold each event once."""
    return (in_window.withColumn("second", truncate("ts", "second"))
            .withColumn("event_date", F.to_date("ts"))
            .groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("n")))


def histogram_of_counts(counts: DataFrame, kind: str, population: str, grain: str) -> DataFrame:
    """``event_histogram`` summed from stored ``second_counts``."""
    keys = ["item_id", *POPULATIONS[population][2]]
    return (histogram_input(counts, kind, population)
            .groupBy(*keys, truncate("second", grain).alias("bucket"))
            .agg(F.sum("n").alias("n")))


def population_counts(in_window: DataFrame, pulls: dict[str, tuple[str, str]]) -> DataFrame:
    """Events per item, observation day and pull, for pulls that count one
    kind and population each.  ``in_window`` must hold each event once."""
    counts = [F.struct(F.lit(pull).alias("pull"),
                       F.count(F.when(counted_by(*of), 1)).alias("n")) for pull, of in pulls.items()]
    return (in_window.groupBy("item_id", "day").agg(F.array(*counts).alias("counts"))
            .select("item_id", "day", F.inline("counts")))


def fill_gaps(in_window: DataFrame, kind: str = "view", population: str = "visitor",
              grain: str = "hour") -> DataFrame:
    """Per (item, keys, observation day): every bucket from the group's first
    to its last active bucket, with 0 for empty ones.

    A group spans at most one day, so it expands to at most 25 hourly rows;
    the grid is joined to the counts on the full key.
    """
    keys = ["item_id", *POPULATIONS[population][2], "day"]
    rows = histogram_input(in_window, kind, population).withColumn(
        "bucket", truncate("ts", grain))
    counts = count_events(rows, [*keys, "bucket"])
    step = F.expr(f"INTERVAL 1 {grain.upper()}")
    grid = (counts.groupBy(*keys)
            .agg(F.min("bucket").alias("_lo"), F.max("bucket").alias("_hi"))
            .select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias("bucket")))
    return (grid.join(counts, on=[*keys, "bucket"], how="left")
            .select(*keys, "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def first_bucket_windows(hist: DataFrame, keys=("visitor_id", "arm"),
                         grain: str = "hour") -> DataFrame:
    """Distinct (item, bucket) windows holding some participant's first
    active bucket in an arm."""
    step = F.expr(f"INTERVAL 1 {grain.upper()}")
    firsts = (hist.filter(F.col("n") > 0)
              .groupBy("item_id", *keys).agg(F.min("bucket").alias("window_start")))
    return (firsts.select("item_id", "window_start").distinct()
            .withColumn("window_end", F.col("window_start") + step))


def active_bucket_windows(hist: DataFrame, grain: str = "hour") -> DataFrame:
    """One window for every non-empty bucket."""
    step = F.expr(f"INTERVAL 1 {grain.upper()}")
    return (hist.filter(F.col("n") > 0)
            .select("item_id", F.col("bucket").alias("window_start"))
            .withColumn("window_end", F.col("window_start") + step))


def drill_down(in_window: DataFrame, windows: DataFrame, kind: str, population: str,
               coarse: str = "hour", fine: str = "minute") -> DataFrame:
    """Finer histogram of everyone active inside the chosen coarse windows."""
    rows = histogram_input(in_window, kind, population).withColumn(
        "_coarse", truncate("ts", coarse))
    chosen = windows.select("item_id", F.col("window_start").alias("_coarse")).distinct()
    inside = rows.join(chosen, on=["item_id", "_coarse"], how="left_semi").drop("_coarse")
    return event_histogram(inside, kind, population, fine)
