"""Aggregation building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_events(df: DataFrame, keys: list[str], name: str = "n",
                 event_key: str = "event_id") -> DataFrame:
    """Count distinct events per key, safe against hot keys.

    Redelivered copies of an event are identical in every column, so
    removing duplicate (key, event id) pairs removes them.  That step
    shuffles on the key *and* the event id, which spreads the events of a hot
    key (the automated visitor on the busiest item) over every task instead
    of one.  The count is then combined per task before its own exchange, so
    that second exchange carries one row per key and task, not the events.
    """
    return (df.select(*keys, event_key)
            .dropDuplicates([*keys, event_key])
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(name)))


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def percent_of_total(df: DataFrame, n: str, name: str = "percent",
                     digits: int = 2) -> DataFrame:
    """``100 * n / sum(n)`` rounded half-even.  The total is one number,
    computed first and used as a literal, so no window or join gathers rows
    into one task."""
    total = df.agg(F.sum(n)).collect()[0][0] or 0
    return df.withColumn(name, F.bround(F.lit(100.0) * F.col(n) / F.lit(float(total)), digits))


def engagement_distribution(df: DataFrame, unit: str = "participant_id") -> DataFrame:
    """Count of counts: how many units have 1, 2, ... rows, with shares."""
    per_unit = df.groupBy(unit).agg(F.count(F.lit(1)).alias("items"))
    dist = per_unit.groupBy("items").agg(F.count(F.lit(1)).alias("participants"))
    return percent_of_total(dist, "participants")


def single_exposure_units(df: DataFrame, unit: str = "participant_id") -> DataFrame:
    """Rows of units that occur exactly once.

    Counted with a partial-then-final aggregate and applied as a semi join,
    so a unit with a huge number of rows (an automated reader) is combined
    before the shuffle and never buffered whole in one task.
    """
    once = (df.groupBy(unit).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") == 1).select(unit))
    return df.join(once, on=unit, how="left_semi")


def scale_center(df: DataFrame, col: str, name: str, divisor: float = 100.0) -> DataFrame:
    """``col / divisor`` minus its mean over ``df`` (not a z-score).  The mean
    is one number, computed first and used as a literal."""
    scaled = F.col(col) / F.lit(divisor)
    mean = df.agg(F.avg(scaled)).collect()[0][0]
    return df.withColumn(name, scaled - F.lit(float(mean) if mean is not None else None)
                         .cast("double"))


def top_terms(df: DataFrame, parents: list[str], field: str, size: int,
              count_name: str = "doc_count", rank_name: str = "rank") -> DataFrame:
    """Top ``size`` values of ``field`` per parent bucket by count descending,
    then value ascending; missing values are skipped."""
    counts = (df.filter(F.col(field).isNotNull())
              .groupBy(*parents, field).agg(F.count(F.lit(1)).alias(count_name)))
    order = Window.partitionBy(*parents).orderBy(F.col(count_name).desc(), F.col(field).asc())
    return (counts.withColumn(rank_name, F.row_number().over(order))
            .filter(F.col(rank_name) <= size))
