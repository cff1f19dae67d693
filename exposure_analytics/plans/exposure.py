"""From reader events to the analysis table.

The steps follow the study's order, which matters for the result: stitch
identities, take first touches, pair views with downloads, drop early
downloads, contributors and denied participants, keep the first remaining
arm, then attach the statement seen and the item's prior downloads.

Shuffle plan of the analysis table, for an event log far larger than the
cohort: events are filtered to the cohort's overall time bounds in the scan,
joined to the (small) eligible-item list, and first-touch minima are
aggregated per (item, arm, kind, account, visitor) with map-side partial
aggregation *before* identity stitching.  Minima commute with the stitching,
and redelivered copies cannot change a minimum, so neither a global
deduplication nor a per-event stitch join is needed.  The automated visitor
and the hot item collapse to a handful of rows before any exchange.  Only
the download counts need exact deduplication, done on (item, second) keys.

A visitor id that many accounts share makes the participants' rows far more
than the events.  What belongs to an item at a second (the statement shown, the
prior downloads) is therefore looked up before the stitching, and the
participants' rows are shuffled once, by item and participant, for all steps
that follow.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, StudyConfig
from ..functions.columns import add_interval, truncate, ts_lit
from ..operators.aggregates import count_events
from ..operators.links import linked_groups
from ..operators.relational import exclude_ids
from .history import version_periods

EVENT_COLUMNS = ["event_id", "kind", "item_id", "visitor_id", "account_id", "arm", "ts"]
PAIR_COLUMNS = ["item_id", "participant_id", "arm", "first_view", "first_download",
                "converted", "download_after_view"]


def observation_windows(eligible: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Daily windows per item starting at the publication instant; all but
    the last are half-open, the last includes its end."""
    days = F.sequence(F.lit(0), F.lit(cfg.horizon_days - 1))
    out = eligible.select("guid", "date_published", F.explode(days).alias("day"))
    start = F.col("date_published") + F.make_dt_interval(F.col("day"))
    return out.select("guid", F.col("day").cast("int").alias("day"),
                      start.alias("window_start"),
                      (start + F.make_dt_interval(F.lit(1))).alias("window_end"))


def day_index(ts: str, published: str, cfg: StudyConfig = DEFAULT):
    """Index of the daily window holding ``ts``; the closing instant of the
    observation period belongs to the last window."""
    elapsed = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(published))
    return F.least(F.floor(elapsed / F.lit(86_400_000_000)),
                   F.lit(cfg.horizon_days - 1)).cast("int")


ITEM_SLICES = 8


def window_events(events: DataFrame, eligible: DataFrame, cfg: StudyConfig = DEFAULT,
                  dedupe: bool = True) -> DataFrame:
    """View and download events of eligible items inside each item's
    observation period, with the item's publication time and day index.

    The cohort's overall bounds are added as a plain range on ``ts`` so the
    scan can skip files and row groups (and date partitions of a partitioned
    log); the per-item range is the residual of the equi-join on the item.

    Items are joined in slices of their events.  Where the item list is too
    large to broadcast, the events are then never partitioned by item alone,
    so later steps shuffle on their own keys instead of keeping the busiest
    item in one task, and adaptive execution may split the join.
    """
    lo = ts_lit(cfg.cohort_start)
    hi = ts_lit(cfg.cohort_end) + F.make_dt_interval(F.lit(cfg.horizon_days))
    ev = events.filter(F.col("kind").isin(*cfg.event_kinds)
                       & F.col("item_id").isNotNull()
                       & F.col("ts").between(lo, hi))
    ev = ev.withColumn("_slice", F.pmod(F.xxhash64("ts"), F.lit(ITEM_SLICES)))
    slices = F.sequence(F.lit(0).cast("long"), F.lit(ITEM_SLICES - 1).cast("long"))
    items = eligible.select(F.col("guid").alias("item_id"), "date_published",
                            F.explode(slices).alias("_slice"))
    joined = ev.join(items, on=["item_id", "_slice"], how="inner").drop("_slice").filter(
        F.col("ts").between(F.col("date_published"),
                            add_interval("date_published", cfg.horizon_days, "day")))
    joined = joined.withColumn("day", day_index("ts", "date_published", cfg))
    if dedupe:
        joined = joined.distinct()
    return joined


def events_in_windows(events: DataFrame, eligible: DataFrame,
                      cfg: StudyConfig = DEFAULT) -> DataFrame:
    return window_events(events, eligible, cfg).select(*EVENT_COLUMNS, "day")


def identity_crosswalk(events: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct (kind, account, visitor) pairs seen together on any event of
    the crosswalk period; built per kind.  No cap on pairs."""
    return (events.filter(F.col("ts").between(ts_lit(cfg.crosswalk_start),
                                              ts_lit(cfg.crosswalk_end))
                          & F.col("kind").isin(*cfg.event_kinds)
                          & F.col("account_id").isNotNull()
                          & F.col("visitor_id").isNotNull())
            .select("kind", "account_id", "visitor_id").distinct())


def reader_identity_groups(crosswalk: DataFrame, materialize) -> DataFrame:
    """Accounts and visitors that any chain of links ties together, named after
    the group's smallest account.  The type leads the text of a node, so equal
    ids of both types differ and accounts come first."""
    links = crosswalk.select(F.concat(F.lit("account "), "account_id").alias("a"),
                             F.concat(F.lit("visitor "), "visitor_id").alias("b"))
    groups = materialize(linked_groups(links, materialize), "groups")
    kind, own = F.substring("node", 1, 7), F.expr("substring(node, 9)")
    sizes = groups.groupBy("group").agg(F.count(F.when(kind == "account", 1)).alias("accounts"),
                                        F.count(F.when(kind == "visitor", 1)).alias("visitors"))
    return groups.join(sizes, "group").select(
        kind.alias("id_type"), own.alias("id"), F.expr("substring(group, 9)").alias("group_id"),
        "accounts", "visitors")


def _group_of(groups: DataFrame, id_type: str, id_name: str, name: str) -> DataFrame:
    return groups.where(F.col("id_type") == id_type).select(
        F.col("id").alias(id_name), F.col("group_id").alias(name))


def as_linked_readers(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Events as if every reader had signed in as the first account of their
    identity group; an id without a group stands for itself."""
    known = (events.join(_group_of(groups, "account", "account_id", "_account"), "account_id", "left")
             .join(_group_of(groups, "visitor", "visitor_id", "_visitor"), "visitor_id", "left"))
    reader = (F.when(F.col("account_id").isNotNull(), F.coalesce("_account", "account_id"))
              .otherwise(F.coalesce("_visitor", "visitor_id")))
    return known.withColumn("account_id", reader).select(*events.columns)


def as_linked_contributors(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    return (pairs.join(_group_of(groups, "account", "user_guid", "_group"), "user_guid", "left")
            .select("preprint_guid", F.coalesce("_group", "user_guid").alias("user_guid")))


LINKS_PER_SLICE = 100
ROWS_PER_TASK = 2_000_000


def stitched_tasks(rows: DataFrame, crosswalk: DataFrame) -> int:
    """How many tasks ``stitch`` needs for ``rows``.  A visitor id that many
    accounts share gives each of its rows to all of them, so the result can be
    far larger than the rows and the links, whose sizes Spark knows.

    They are never fewer than Spark's own number of shuffle partitions: it would
    shuffle the result again for a later join on the same keys."""
    links = crosswalk.groupBy("kind", "visitor_id").agg(F.count(F.lit(1)).alias("_links"))
    made = (rows.filter(F.col("account_id").isNull() & F.col("visitor_id").isNotNull())
            .groupBy("kind", "visitor_id").agg(F.count(F.lit(1)).alias("_rows"))
            .join(links, ["kind", "visitor_id"])
            .agg(F.sum(F.col("_rows") * F.col("_links"))).first()[0] or 0)
    spark = rows.sparkSession
    least = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return least + made // ROWS_PER_TASK


def stitch(rows: DataFrame, crosswalk: DataFrame, tasks: int) -> DataFrame:
    """Give each row its participants: the account if signed in; else every
    account linked to the visitor for that kind (a link also covers earlier
    events); else the visitor.  Rows with neither id are dropped.

    A visitor's links are joined in slices of about ``LINKS_PER_SLICE``, so the
    rows of a visitor id that many accounts share are made in many tasks.
    """
    signed_in = (rows.filter(F.col("account_id").isNotNull())
                 .withColumn("participant_id", F.col("account_id")))
    anonymous = rows.filter(F.col("account_id").isNull() & F.col("visitor_id").isNotNull())
    visitor = ["kind", "visitor_id"]
    slices = crosswalk.groupBy(*visitor).agg(
        F.ceil(F.count(F.lit(1)) / LINKS_PER_SLICE).alias("_slices"))
    links = crosswalk.join(slices, visitor).select(
        *visitor, F.pmod(F.xxhash64("account_id"), "_slices").alias("_slice"),
        F.col("account_id").alias("_linked"))
    numbers = F.sequence(F.lit(0).cast("long"), F.coalesce("_slices", F.lit(1)) - 1)
    anonymous = (anonymous.join(slices, visitor, "left").withColumn("_slice", F.explode(numbers))
                 .repartition(tasks, *visitor, "_slice")
                 .join(links, [*visitor, "_slice"], "left")
                 # a slice may have got no link; only a visitor without any stands for itself
                 .filter(F.col("_linked").isNotNull() | F.col("_slices").isNull())
                 .withColumn("participant_id", F.coalesce("_linked", "visitor_id"))
                 .drop("_linked", "_slice", "_slices"))
    return signed_in.unionByName(anonymous)


def stitched_activity(in_window: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per (event, participant) for in-window events with an arm."""
    rows = in_window.filter(F.col("arm").isNotNull())
    out = stitch(rows, crosswalk, stitched_tasks(rows, crosswalk))
    return out.select("event_id", "kind", "item_id", "participant_id", "arm",
                      truncate("ts", "second").alias("ts_s"))


def first_touch_from_activity(activity: DataFrame) -> DataFrame:
    return (activity.groupBy("item_id", "participant_id", "arm", "kind")
            .agg(F.min("ts_s").alias("first_ts")))


def first_touch(events_window: DataFrame, crosswalk: DataFrame,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """First second per (item, participant, arm, kind).

    Minima are taken per (item, arm, kind, account, visitor) before the
    stitch join; the result equals stitching every event first.  The stitched
    rows are dealt by item and participant, which also serves the later steps
    that pair, exclude and compare a participant's rows of one item.
    """
    known = _known_readers(events_window)
    return (participant_touches(reader_touches(known, carry), crosswalk,
                                stitched_tasks(known, crosswalk))
            .groupBy("item_id", "participant_id", "arm", "kind", *carry)
            .agg(F.min("first_ts").alias("first_ts")))


def _known_readers(events_window: DataFrame) -> DataFrame:
    return events_window.filter(F.col("arm").isNotNull()
                                & (F.col("account_id").isNotNull()
                                   | F.col("visitor_id").isNotNull()))


def reader_touches(events_window: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """First second per (item, arm, kind, account, visitor), before stitching."""
    return (_known_readers(events_window)
            .groupBy("item_id", "arm", "kind", "account_id", "visitor_id", *carry)
            .agg(F.min(truncate("ts", "second")).alias("first_ts")))


def participant_touches(touches: DataFrame, crosswalk: DataFrame, tasks: int) -> DataFrame:
    """``reader_touches`` given to their participants, who may get several of a
    kind, and dealt by item and participant."""
    return stitch(touches, crosswalk, tasks).repartition(tasks, "item_id", "participant_id")


def conversion_flags(df: DataFrame) -> DataFrame:
    """``converted`` and the three-valued ``download_after_view``."""
    fv, fd = F.col("first_view"), F.col("first_download")
    after = (F.when(fv.isNull() | (fd < fv), F.lit(False))
             .when(fd >= fv, F.lit(True)))
    return (df.withColumn("converted", fd.isNotNull().cast("int"))
            .withColumn("download_after_view", after))


def conversion_pairs(touches: DataFrame, carry: tuple[str, ...] = (),
                     at_view: tuple[str, ...] = ()) -> DataFrame:
    """Pair first view and first download within the same arm, keeping rows
    with only one of them; a download in another arm does not count.  The
    columns ``at_view`` are kept as they are at the first view."""
    view = F.min(F.when(F.col("kind") == "view", F.struct("first_ts", *at_view)
                        if at_view else F.col("first_ts")))
    paired = (touches.groupBy("item_id", "participant_id", "arm", *carry)
              .agg(view.alias("first_view"),
                   F.min(F.when(F.col("kind") == "download", F.col("first_ts")))
                   .alias("first_download")))
    if at_view:
        paired = paired.select("*", *[F.col(f"first_view.{c}").alias(c) for c in at_view]
                               ).withColumn("first_view", F.col("first_view.first_ts"))
    return conversion_flags(paired)


def valid_exposures(pairs: DataFrame) -> DataFrame:
    """Rows whose download is not earlier than the view; a download with no
    view or before it removes the whole row."""
    return pairs.filter(~F.col("download_after_view").eqNullSafe(False))


def contributor_keys(contributor_pairs: DataFrame) -> DataFrame:
    return (contributor_pairs.filter(F.col("user_guid").isNotNull()
                                     & F.col("preprint_guid").isNotNull())
            .select(F.col("preprint_guid").alias("item_id"),
                    F.col("user_guid").alias("participant_id"))
            .distinct())


def contributor_exposures(pairs: DataFrame, contributor_pairs: DataFrame) -> DataFrame:
    """Valid rows of contributors reading their own item."""
    return valid_exposures(pairs).join(contributor_keys(contributor_pairs),
                                       on=["item_id", "participant_id"], how="left_semi")


def retained_exposures(pairs: DataFrame, contributor_pairs: DataFrame,
                       deny=()) -> DataFrame:
    """Valid rows minus contributors of that item minus the deny list."""
    kept = valid_exposures(pairs).join(contributor_keys(contributor_pairs),
                                       on=["item_id", "participant_id"], how="left_anti")
    return exclude_ids(kept, "participant_id", deny)


def arm_contamination(retained: DataFrame) -> DataFrame:
    """(item, participant) pairs seen in more than one arm."""
    return (retained.groupBy("item_id", "participant_id")
            .agg(F.count(F.lit(1)).alias("arms")).filter(F.col("arms") > 1))


def first_exposure(retained: DataFrame) -> DataFrame:
    """The arm(s) with the earliest first view per (item, participant); equal
    seconds keep both arms."""
    w = Window.partitionBy("item_id", "participant_id")
    return (retained.withColumn("_first", F.min("first_view").over(w))
            .filter(F.col("first_view") == F.col("_first")).drop("_first"))


WEEK = 7 * 86_400


def with_version(rows: DataFrame, time: str, versions: DataFrame,
                 cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Add the columns of the version (see ``version_periods``) that was in
    force for ``item_id`` at ``time``; rows of items without versions go.

    Periods don't overlap, so each row meets exactly one and nothing is
    regrouped after the join.  They are cut by week: a row is compared with its
    item's periods of that week only, and a hot item's rows are spread over its
    weeks.
    """
    span = pd.Timestamp(cfg.cohort_end) - pd.Timestamp(cfg.cohort_start)
    last = int(span.total_seconds() // WEEK) + cfg.horizon_days // 7 + 1

    def week(at: Column, missing: int) -> Column:
        passed = F.unix_seconds(at) - F.unix_seconds(ts_lit(cfg.cohort_start))
        number = F.greatest(F.lit(0), F.least(F.lit(last), F.floor(passed / WEEK)))
        return F.when(at.isNull(), missing).otherwise(number).cast("int")

    periods = version_periods(versions).withColumnRenamed("guid", "item_id").withColumn(
        "_week", F.explode(F.sequence(week(F.col("starts"), 0), week(F.col("ends"), last))))
    at = F.col(time)
    in_force = ((F.col("starts").isNull() | (at >= F.col("starts")))
                & (F.col("ends").isNull() | (at < F.col("ends"))))
    return (rows.withColumn("_week", week(at, 0)).join(periods, ["item_id", "_week"])
            .where(in_force).drop("_week"))


def state_at_exposure(exposures: DataFrame, versions: DataFrame,
                      keys=("item_id", "participant_id", "arm"),
                      cfg: StudyConfig = DEFAULT) -> DataFrame:
    """As-of lookup of the statement in force at first view.

    Chosen version: the latest with ``changed_at <= first_view`` (ties: the
    greatest text); else the version without a time (items with no logged
    change); else the earliest version, which postdates the view.
    """
    return with_version(exposures, "first_view", versions, cfg).select(
        *keys, "first_view", "statement", "changed_at")


def download_timeline(window_downloads: DataFrame, first_views: DataFrame) -> DataFrame:
    """Running total of an item's downloads by second, including the seconds
    of first views (count 0 if no download falls in them).

    ``window_downloads`` are in-window download events, possibly with
    redelivered copies (removed here).  Rows are one per (item, second), at
    most 1.2 million per item over 14 days, which bounds the per-item window.
    """
    return running_downloads(download_counts(window_downloads), first_views)


def download_counts(window_downloads: DataFrame) -> DataFrame:
    """Downloads per item and second, redelivered copies removed."""
    return count_events(
        window_downloads.select("event_id", "item_id",
                                truncate("ts", "second").alias("second")),
        ["item_id", "second"])


def running_downloads(counts: DataFrame, first_views: DataFrame) -> DataFrame:
    """``download_timeline`` from downloads counted per item and second."""
    probes = (first_views.select("item_id", F.col("first_view").alias("second"))
              .distinct().withColumn("n", F.lit(0).cast("bigint")))
    timeline = (counts.select("item_id", "second", "n").unionByName(probes).groupBy("item_id", "second")
                .agg(F.sum("n").cast("bigint").alias("n")))
    running = Window.partitionBy("item_id").orderBy("second").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return timeline.withColumn("cum_downloads", F.sum("n").over(running).cast("bigint"))


def exposure_table(events: DataFrame, eligible: DataFrame, contributor_pairs: DataFrame,
                   versions: DataFrame, cfg: StudyConfig = DEFAULT,
                   crosswalk: DataFrame | None = None,
                   materialize=None, arm_first: bool = False) -> DataFrame:
    """The analysis table: one row per item, participant and first arm.

    ``crosswalk`` may be given to use one shared account-visitor mapping (or
    one built from stored replies); by default it is built from ``events``.
    ``materialize`` (a function DataFrame -> DataFrame, such as writing a
    stage table and reading it back) is applied to the readers' first touches,
    which several steps read; without it Spark recomputes them for each.
    """
    if crosswalk is None:
        crosswalk = identity_crosswalk(events, cfg)
    in_window = window_events(events, eligible, cfg, dedupe=False)
    touches = reader_touches(in_window, carry=("date_published",))
    downloads = download_counts(in_window.filter(F.col("kind") == "download"))
    return exposures_of_touches(touches, crosswalk, downloads, contributor_pairs, versions, cfg,
                                materialize, arm_first)


def exposures_of_touches(touches: DataFrame, crosswalk: DataFrame, downloads: DataFrame,
                         contributor_pairs: DataFrame, versions: DataFrame,
                         cfg: StudyConfig = DEFAULT, materialize=None,
                         arm_first: bool = False) -> DataFrame:
    """The analysis table from ``reader_touches`` (with the item's publication
    time) and its items' downloads per second, whatever those come from.  With
    ``arm_first``, the first arm is chosen before rows are excluded."""
    if materialize is not None:
        touches = materialize(touches)
    # a participant's first view is a touch of one of their ids, so the statement
    # and prior downloads of these seconds are all that is needed
    moments = touches.filter(F.col("kind") == "view").select(
        "item_id", F.col("first_ts").alias("first_view")).distinct()
    stated = with_version(moments, "first_view", versions, cfg).select(
        "item_id", "first_view", F.struct("statement").alias("stated"))
    timeline = running_downloads(downloads, moments).select(
        "item_id", F.col("second").alias("first_view"), "cum_downloads")
    known = stated.join(timeline, ["item_id", "first_view"], "left").withColumnRenamed(
        "first_view", "first_ts")
    rows = participant_touches(touches.join(known, ["item_id", "first_ts"], "left"), crosswalk,
                               stitched_tasks(touches, crosswalk))
    pairs = conversion_pairs(rows, carry=("date_published",), at_view=("stated", "cum_downloads"))
    if arm_first:
        pairs = first_exposure(pairs)
    firsts = retained_exposures(pairs, contributor_pairs, cfg.deny_participants)
    if not arm_first:
        firsts = first_exposure(firsts)
    # items without versions go
    return firsts.filter(F.col("stated").isNotNull()).select(
        F.col("item_id").alias("guid"), "participant_id", "arm", "first_view",
        "first_download", "converted", "stated.statement",
        F.coalesce("cum_downloads", F.lit(0)).cast("bigint").alias("cum_downloads"),
        "date_published")


def exposures_of_histograms(views_by_visitor: DataFrame, views_by_account: DataFrame,
                            downloads_by_visitor: DataFrame, downloads_by_account: DataFrame,
                            downloads_by_item: DataFrame, crosswalk: DataFrame,
                            eligible: DataFrame, contributor_pairs: DataFrame,
                            versions: DataFrame, cfg: StudyConfig = DEFAULT,
                            materialize=None) -> DataFrame:
    """The analysis table from per-second histograms and the crosswalk.

    A histogram per visitor doesn't know whether an event carried an account,
    so a visitor counts for every linked account, and as itself only without a
    link.
    """
    none = F.lit(None).cast("string")
    parts = [rows.select("item_id", F.lit(kind).alias("kind"), visitor.alias("visitor_id"),
                         account.alias("account_id"), "arm", F.col("bucket").alias("ts"))
             for kind, rows, visitor, account in (
                 ("view", views_by_visitor, F.col("visitor_id"), none),
                 ("view", views_by_account, none, F.col("account_id")),
                 ("download", downloads_by_visitor, F.col("visitor_id"), none),
                 ("download", downloads_by_account, none, F.col("account_id")))]
    published = eligible.select(F.col("guid").alias("item_id"), "date_published")
    touches = reader_touches(reduce(DataFrame.unionByName, parts).join(published, "item_id"),
                             carry=("date_published",))
    return exposures_of_touches(
        touches, crosswalk, downloads_by_item.select("item_id", F.col("bucket").alias("second"), "n"),
        contributor_pairs, versions, cfg, materialize)
