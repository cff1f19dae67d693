"""Submission reports: completion, abandonment and the conflict answers of
unfinished submissions, before and during the experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, StudyConfig
from ..functions.columns import label_completion, label_period, ts_lit
from ..operators.relational import lookup_join, time_range_filter, valid_item_condition


def submission_completion(items: DataFrame, providers: DataFrame,
                          cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Finished and unfinished submissions per provider and period."""
    chosen = (time_range_filter(items, "created", cfg.submission_start, cfg.submission_end)
              .filter(valid_item_condition(cfg.excluded_providers, cfg.spam_code)))
    names = providers.select(F.col("id").alias("provider_id"), F.col("code").alias("provider"))
    chosen = lookup_join(chosen, names, on="provider_id", small=True)
    return (chosen.groupBy(label_period("created", cfg.cohort_start).alias("timeframe"),
                           "provider",
                           label_completion("machine_state").alias("completion"))
            .agg(F.count(F.lit(1)).alias("num_items")))


def abandonment_funnel(items: DataFrame, log: DataFrame,
                       cfg: StudyConfig = DEFAULT) -> DataFrame:
    """For unfinished submissions, how many reached each logged action.

    The log is reduced to distinct (item, action) before the join, so an
    item counts once per action however often it is logged; items with no
    log row count under a NULL action.
    """
    unfinished = (time_range_filter(items, "created", cfg.submission_start, cfg.submission_end)
                  .filter(valid_item_condition(cfg.excluded_providers, spam_code=None)
                          & (F.col("machine_state") == "initial"))
                  .select("id", label_period("created", cfg.cohort_start).alias("timeframe")))
    reached = (log.filter(F.col("created") >= ts_lit(cfg.submission_start))
               .select(F.col("preprint_id").alias("id"), "action")
               .distinct())
    return (unfinished.join(reached, on="id", how="left")
            .groupBy("action", "timeframe")
            .agg(F.count(F.lit(1)).alias("num_items")))


def unfinished_by(items: DataFrame, by: str = "has_coi",
                  cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Unfinished submissions created during the cohort period, per value of
    one answer column (NULL its own group)."""
    chosen = (time_range_filter(items, "created", cfg.cohort_start, cfg.cohort_end)
              .filter(valid_item_condition(cfg.excluded_providers, spam_code=None)
                      & (F.col("machine_state") == "initial")))
    return chosen.groupBy(by).agg(F.count(F.lit(1)).alias("num_items"))
