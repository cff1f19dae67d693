"""Cohort extraction: which items enter the experiment and what their
statement history looks like.

All steps are joins, filters and one window on the change log; the item key
is the only shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, StudyConfig
from ..functions.columns import json_value, ts_lit
from ..operators.relational import (lookup_join, public_ids, time_range_filter,
                                    valid_item_condition, with_group_values)

COHORT_COLUMNS = [
    "guid", "pp_provider", "pp_num", "machine_state", "date_withdrawn",
    "date_published", "modified", "log_id", "log_date", "log_action",
    "log_value", "has_coi", "has_data_links", "data_links", "why_no_data",
    "article_doi",
]


def statement_change_rows(log: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Statement and conflict changes since launch, for items where either
    answer changed more than once.

    The per-item counts are a partial-then-final aggregate joined back to the
    rows, so an item with a very long log is never held in one task.  Counts
    are NULL, not 0, when an item has no row of that
    action; double writes count twice.
    """
    counted = log.filter(
        (F.col("created") >= ts_lit(cfg.cohort_start))
        & F.col("action").isin(cfg.statement_action, cfg.coi_action))
    data_n = F.count(F.when(F.col("action") == cfg.statement_action, 1))
    coi_n = F.count(F.when(F.col("action") == cfg.coi_action, 1))
    counted = with_group_values(counted, ["preprint_id"], data_n.alias("_data_n"),
                                coi_n.alias("_coi_n"))
    return (counted
            .select(
                F.col("id").alias("log_id"), "preprint_id",
                F.col("created").alias("log_date"),
                F.col("action").alias("log_action"),
                json_value("params", "value").alias("log_value"),
                F.nullif(F.col("_data_n"), F.lit(0)).alias("num_data_updates"),
                F.nullif(F.col("_coi_n"), F.lit(0)).alias("num_coi_updates"))
            .filter((F.col("num_data_updates") > 1) | (F.col("num_coi_updates") > 1)))


def repeated_statement_changes(log: DataFrame, items: DataFrame,
                               cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Repeated statement and conflict changes of items published since
    launch, with the item's publication time."""
    published = (items.filter(F.col("date_published") >= ts_lit(cfg.cohort_start))
                 .select(F.col("id").alias("preprint_id"), "date_published"))
    return (statement_change_rows(log, cfg)
            .join(published, on="preprint_id", how="inner")
            .select("log_id", "preprint_id", "log_date", "log_action", "log_value",
                    "num_data_updates", "num_coi_updates", "date_published"))


def cohort_items(items: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Public, non-spam items of a valid provider, published in the cohort
    period, with a statement."""
    return (time_range_filter(items, "date_published", cfg.cohort_start, cfg.cohort_end)
            .filter(valid_item_condition(cfg.excluded_providers, cfg.spam_code,
                                         require_public=True)
                    & F.col("has_data_links").isNotNull()))


def cohort_extract(items: DataFrame, guids: DataFrame, providers: DataFrame,
                   log: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The experiment cohort: one row per item and repeated change, or one
    row with NULL log fields for an item without repeated changes."""
    base = cohort_items(items, cfg)
    base = base.join(public_ids(guids, cfg.item_content_type, "id", "guid"),
                     on="id", how="left")
    names = providers.select(F.col("id").alias("provider_id"),
                             F.col("code").alias("pp_provider"))
    base = lookup_join(base, names, on="provider_id", small=True)
    changes = statement_change_rows(log, cfg).drop("num_data_updates", "num_coi_updates")
    joined = base.join(changes, base["id"] == changes["preprint_id"], "left")
    return joined.select(
        "guid", "pp_provider", F.col("id").alias("pp_num"), "machine_state",
        "date_withdrawn", "date_published", "modified", "log_id", "log_date",
        "log_action", "log_value", "has_coi", "has_data_links", "data_links",
        "why_no_data", "article_doi")


def contributor_pairs(items: DataFrame, guids: DataFrame, contributors: DataFrame,
                      cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Public ids of (item, contributor account) for cohort-period items whose
    statement is 'no' or 'available'.  An item without contributors gives one
    row with a NULL account; the result is a bag."""
    chosen = (time_range_filter(items, "date_published", cfg.cohort_start, cfg.cohort_end)
              .filter(valid_item_condition(cfg.excluded_providers, cfg.spam_code)
                      & F.col("has_data_links").isin("no", "available"))
              .select("id"))
    chosen = chosen.join(public_ids(guids, cfg.item_content_type, "id", "preprint_guid"),
                         on="id", how="left")
    authors = contributors.select(F.col("preprint_id").alias("id"), "user_id")
    chosen = chosen.join(authors, on="id", how="left")
    chosen = chosen.join(public_ids(guids, cfg.account_content_type, "user_id", "user_guid"),
                         on="user_id", how="left")
    return chosen.select("preprint_guid", "user_guid")


def public_id_resolution(contributors: DataFrame, guids: DataFrame,
                         cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every contributor row with the public ids of its item and account."""
    out = contributors.join(
        public_ids(guids, cfg.item_content_type, "preprint_id", "item_guid"),
        on="preprint_id", how="left")
    out = out.join(public_ids(guids, cfg.account_content_type, "user_id", "account_guid"),
                   on="user_id", how="left")
    return out.select("id", "preprint_id", "user_id", "item_guid", "account_guid")


def action_counts(items: DataFrame, log: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per item, its statement and conflict changes since launch (NULL when
    none).  The log is aggregated before the join."""
    counts = (log.filter((F.col("created") >= ts_lit(cfg.cohort_start))
                         & F.col("action").isin(cfg.statement_action, cfg.coi_action))
              .groupBy(F.col("preprint_id").alias("id"))
              .agg(F.sum(F.when(F.col("action") == cfg.statement_action, 1))
                   .cast("bigint").alias("data_updates"),
                   F.sum(F.when(F.col("action") == cfg.coi_action, 1))
                   .cast("bigint").alias("coi_updates")))
    return items.select("id").join(counts, on="id", how="left")


def eligible_items(cohort: DataFrame) -> DataFrame:
    """One row per cohort item with an applicable current statement and a
    public id, with its publication time."""
    return (cohort.filter(~F.col("has_data_links").eqNullSafe("not_applicable")
                          & F.col("guid").isNotNull())
            .select("guid", "date_published")
            .dropDuplicates(["guid"]))
