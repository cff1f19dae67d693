"""Statement history of cohort items: changes around publication and the
statement versions a reader could have seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, StudyConfig
from ..functions.columns import add_interval, label_change_phase, parse_logical, ts_lit
from ..operators.relational import with_group_values


def applicable(cohort: DataFrame) -> DataFrame:
    """Cohort rows whose current statement is not exactly 'not_applicable'."""
    return cohort.filter(~F.col("has_data_links").eqNullSafe("not_applicable"))


def statement_history(cohort: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct statement and conflict changes before the history cutoff, for
    applicable items with more than one cohort row (counted first)."""
    rows = with_group_values(applicable(cohort), ["pp_num"], F.count(F.lit(1)).alias("_rows"))
    rows = rows.filter((F.col("_rows") > 1) & F.col("log_date").isNotNull()
                       & (F.col("log_date") < ts_lit(cfg.history_cutoff)))
    return rows.select(
        "guid", "log_action", "log_date",
        label_change_phase("log_date", "date_published").alias("phase"),
        F.when(F.col("log_action") == cfg.statement_action, F.col("log_value"))
        .alias("data_value"),
        F.when(F.col("log_action") == cfg.coi_action, parse_logical("log_value"))
        .alias("coi_value"),
        "date_published").distinct()


def latest_change(history: DataFrame, keys=("guid", "log_action", "phase"),
                  ts: str = "log_date", keep_latest: bool = True) -> DataFrame:
    """Attach the last change time per key; optionally keep only the rows
    made at that time (all of them, when several share it)."""
    out = with_group_values(history, list(keys), F.max(ts).alias("last_change"))
    if keep_latest:
        out = out.filter(F.col(ts) == F.col("last_change"))
    return out


def latest_statement_change(history: DataFrame) -> DataFrame:
    return latest_change(history).select(
        "guid", "log_action", "phase", "log_date", "data_value", "coi_value", "last_change")


def statement_change_counts(history: DataFrame) -> DataFrame:
    return (history.groupBy("guid", "log_action", "phase")
            .agg(F.count(F.lit(1)).alias("changes")))


def repeat_changers(latest: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Items whose latest data-statement changes number more than one, i.e.
    that changed both before and after publication."""
    return (latest.filter(F.col("log_action") == cfg.statement_action)
            .groupBy("guid").agg(F.count(F.lit(1)).alias("changes"))
            .filter(F.col("changes") > 1))


def statement_versions(cohort: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Statement versions in force around publication, per applicable item.

    The last version at or before publication (ties: the greatest value) and
    every distinct version in the observation period after it.  An item with
    none of these keeps its current statement as its single version, so no
    applicable item is lost.
    """
    items = (applicable(cohort).filter(F.col("guid").isNotNull())
             .select("guid", "date_published", "has_data_links")
             .dropDuplicates(["guid"]))
    changes = (applicable(cohort)
               .filter(F.col("guid").isNotNull()
                       & (F.col("log_action") == cfg.statement_action)
                       & F.col("log_date").isNotNull())
               .select("guid", "date_published", "log_date", "log_value"))
    before = (changes.filter(F.col("log_date") <= F.col("date_published"))
              .groupBy("guid")
              .agg(F.max(F.struct("log_date", "log_value")).alias("_v"))
              .select("guid", F.col("_v.log_date").alias("changed_at"),
                      F.lit("before_pub").alias("phase"),
                      F.col("_v.log_value").alias("statement")))
    horizon_end = add_interval("date_published", cfg.horizon_days, "day")
    after = (changes.filter((F.col("log_date") > F.col("date_published"))
                            & (F.col("log_date") <= horizon_end))
             .select("guid", F.col("log_date").alias("changed_at"),
                     F.lit("after_pub").alias("phase"),
                     F.col("log_value").alias("statement"))
             .distinct())
    versions = before.unionByName(after)
    current = (items.join(versions.select("guid"), on="guid", how="left_anti")
               .select("guid", F.lit(None).cast("timestamp").alias("changed_at"),
                       F.lit(None).cast("string").alias("phase"),
                       F.col("has_data_links").alias("statement")))
    return versions.unionByName(current)


def version_periods(versions: DataFrame) -> DataFrame:
    """When each version was in force: guid, version (from 1), changed_at,
    statement, starts, ends.  A period ends where the next one starts, which belongs to the next.
    The first has no start, as it also holds for readers before it; the last
    has no end.  Of versions made at one time the greatest text counts."""
    order = Window.partitionBy("guid").orderBy(F.col("changed_at").asc_nulls_first())
    return (versions.groupBy("guid", "changed_at").agg(F.max("statement").alias("statement"))
            .select("guid", F.row_number().over(order).alias("version"), "changed_at", "statement",
                    F.when(F.row_number().over(order) > 1, F.col("changed_at")).alias("starts"),
                    F.lead("changed_at").over(order).alias("ends")))
