"""Runnable jobs: each takes a session and the folder holding the tables and
returns its result as a DataFrame.  Jobs whose output is a stage table (the
cohort extract, the analysis table, the clean event table) also write it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .models import checks as K
from .models import glm
from .models import multilevel as ML
from .models import suite as Q
from .models.design import BLINDED_TERMS, FIXED_TERMS, ModelSpec
from .models.fits import StudyPrior
from .plans import cohort as C
from .plans import effects as D
from .plans import exposure as X
from .plans import features as P
from .plans import funnels as R
from .plans import histograms as G
from .plans import history as H
from .plans import monitoring as M
from .sources import csv_io as IO
from .sources import events as E
from .sources import responses as S
from .study import Study


# -- submission reports ------------------------------------------------------
def submission_completion(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return R.submission_completion(s.tables.preprints, s.tables.providers, s.cfg)


def abandonment_funnel(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return R.abandonment_funnel(s.tables.preprints, s.tables.preprint_log, s.cfg)


def unfinished_by_coi(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return R.unfinished_by(s.tables.preprints, "has_coi", s.cfg)


# -- cohort --------------------------------------------------------------------
def repeated_statement_changes(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return C.repeated_statement_changes(s.tables.preprint_log, s.tables.preprints, s.cfg)


def cohort_extract(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).cohort()


def contributor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).contributor_pairs()


def public_id_resolution(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return C.public_id_resolution(s.tables.contributors, s.tables.guids, s.cfg)


def action_counts(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return C.action_counts(s.tables.preprints, s.tables.preprint_log, s.cfg)


def eligible_items(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).eligible()


# -- statement history ---------------------------------------------------------
def statement_history(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).history()


def latest_statement_change(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_statement_change(Study(spark, root).history())


def statement_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return H.statement_change_counts(Study(spark, root).history())


def repeat_changers(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return H.repeat_changers(H.latest_statement_change(s.history()), s.cfg)


def statement_versions(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).versions()


# -- events to exposures ---------------------------------------------------------
def observation_windows(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return X.observation_windows(s.eligible(), s.cfg)


def events_in_windows(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).in_window()


def identity_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).crosswalk()


def reader_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    step = count()
    return X.reader_identity_groups(
        s.crosswalk(), lambda df, name: s.write_table(f"{name}_{next(step)}", df))


def stitched_activity(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return X.stitched_activity(s.in_window(), s.crosswalk())


def first_touch(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    ev = X.window_events(s.events(), s.eligible(), s.cfg, dedupe=False)
    return X.first_touch(ev, s.crosswalk())


def conversion_pairs(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).pairs().select(*X.PAIR_COLUMNS)


def contributor_exposures(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return X.contributor_exposures(s.pairs(), s.contributor_pairs()).select(*X.PAIR_COLUMNS)


def retained_exposures(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).retained().select(*X.PAIR_COLUMNS)


def arm_contamination(spark: SparkSession, root: str) -> DataFrame:
    return X.arm_contamination(Study(spark, root).retained())


def first_exposure(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).first_exposures().select(*X.PAIR_COLUMNS)


def exposure_statement(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    firsts = s.first_exposures().select("item_id", "participant_id", "arm", "first_view")
    return X.state_at_exposure(firsts, s.versions())


def download_timeline(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    ev = X.window_events(s.events(), s.eligible(), s.cfg, dedupe=False)
    downloads = ev.filter(F.col("kind") == "download")
    return X.download_timeline(downloads, s.first_exposures()).select(
        "item_id", "second", "n", "cum_downloads")


def exposure_table(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).exposures()


# -- histograms ------------------------------------------------------------------
def _histogram(spark: SparkSession, root: str, kind: str, population: str,
               grain: str) -> DataFrame:
    s = Study(spark, root)
    ev = X.window_events(s.events(), s.eligible(), s.cfg, dedupe=False)
    return G.event_histogram(ev, kind, population, grain)


def views_per_hour_by_visitor(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "view", "visitor", "hour")


def views_per_minute_by_visitor(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "view", "visitor", "minute")


def views_per_second_by_visitor(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "view", "visitor", "second")


def downloads_per_hour_by_visitor(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "download", "visitor", "hour")


def downloads_per_second_by_visitor(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "download", "visitor", "second")


def downloads_per_hour_by_item(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "download", "item", "hour")


def downloads_per_minute_by_item(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "download", "item", "minute")


def downloads_per_second_by_item(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "download", "item", "second")


def views_per_hour_by_account(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "view", "account", "hour")


def views_per_second_by_account(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "view", "account", "second")


def downloads_per_hour_by_account(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "download", "account", "hour")


def downloads_per_second_by_account(spark: SparkSession, root: str) -> DataFrame:
    return _histogram(spark, root, "download", "account", "second")


def hourly_views_gap_filled(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    ev = X.window_events(s.events(), s.eligible(), s.cfg, dedupe=False)
    return G.fill_gaps(ev, "view", "visitor", "hour")


def first_bucket_windows(spark: SparkSession, root: str) -> DataFrame:
    return G.first_bucket_windows(views_per_hour_by_visitor(spark, root))


def active_bucket_windows(spark: SparkSession, root: str) -> DataFrame:
    return G.active_bucket_windows(downloads_per_hour_by_item(spark, root))


def first_view_minute_drill_down(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    ev = X.window_events(s.events(), s.eligible(), s.cfg, dedupe=False)
    windows = G.first_bucket_windows(G.event_histogram(ev, "view", "visitor", "hour"))
    return G.drill_down(ev, windows, "view", "visitor", "hour", "minute")


# Every histogram of the study: kind of event, population and grain.
HISTOGRAMS = {
    "views_per_hour_by_visitor": ("view", "visitor", "hour"),
    "views_per_minute_by_visitor": ("view", "visitor", "minute"),
    "views_per_second_by_visitor": ("view", "visitor", "second"),
    "downloads_per_hour_by_visitor": ("download", "visitor", "hour"),
    "downloads_per_second_by_visitor": ("download", "visitor", "second"),
    "downloads_per_hour_by_item": ("download", "item", "hour"),
    "downloads_per_minute_by_item": ("download", "item", "minute"),
    "downloads_per_second_by_item": ("download", "item", "second"),
    "views_per_hour_by_account": ("view", "account", "hour"),
    "views_per_second_by_account": ("view", "account", "second"),
    "downloads_per_hour_by_account": ("download", "account", "hour"),
    "downloads_per_second_by_account": ("download", "account", "second"),
}


def _written_histograms(s: Study, names) -> dict[str, DataFrame]:
    """Write histograms, all summed from one table of counts per second, so
    that the event log is read once."""
    counts = s.write_table("second_counts", G.second_counts(
        X.window_events(s.events(), s.eligible(), s.cfg)))
    return {name: s.write_table(name, G.histogram_of_counts(counts, *HISTOGRAMS[name]))
            for name in names}


def exposure_table_from_histograms(spark: SparkSession, root: str) -> DataFrame:
    """The analysis table as the study built it: from five stored histograms
    and the crosswalk, without looking at an event again."""
    s = Study(spark, root)
    stored = _written_histograms(s, [
        "views_per_second_by_visitor", "views_per_second_by_account",
        "downloads_per_second_by_visitor", "downloads_per_second_by_account",
        "downloads_per_second_by_item"])
    crosswalk = s.write_table("identity_crosswalk", s.crosswalk())
    return X.exposures_of_histograms(
        *stored.values(), crosswalk, s.eligible(), s.contributor_pairs(), s.versions(), s.cfg,
        materialize=lambda df: s.write_table("reader_touches", df))


def study_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every file that the study keeps between its steps, then the
    manifest of what each holds; without a manifest, a run is incomplete."""
    s = Study(spark, root)
    files = {"cohort_extract": s.cohort(),
             "contributor_pairs": s.write_table("contributor_pairs", s.contributor_pairs()),
             "eligible_items": s.write_table("eligible_items", s.eligible()),
             "identity_crosswalk": s.write_table("identity_crosswalk", s.crosswalk()),
             "exposure_table": s.exposures(), **_written_histograms(s, HISTOGRAMS)}
    entries = []
    for name, table in files.items():
        item = next((F.col(c) for c in ("guid", "preprint_guid", "item_id")
                     if c in table.columns), None)
        events = F.coalesce(F.sum("n"), F.lit(0)) if name in HISTOGRAMS else F.lit(None)
        entries.append(table.agg(
            F.lit(name).alias("file"), F.count(F.lit(1)).alias("rows"),
            (F.lit(None) if item is None else F.count_distinct(item)).cast("bigint").alias("items"),
            events.cast("bigint").alias("events")))
    return s.write_table("manifest", reduce(DataFrame.unionByName, entries))


# -- stored search replies ----------------------------------------------------------
def flatten_participant_responses(spark: SparkSession, root: str) -> DataFrame:
    return S.flatten_participant_responses(Study(spark, root).tables.search_responses)


def flatten_item_responses(spark: SparkSession, root: str) -> DataFrame:
    return S.flatten_item_responses(Study(spark, root).tables.search_responses)


def flatten_crosswalk_responses(spark: SparkSession, root: str) -> DataFrame:
    return S.flatten_crosswalk_responses(Study(spark, root).tables.search_responses)


def response_validation(spark: SparkSession, root: str) -> DataFrame:
    return S.response_validation(Study(spark, root).tables.search_responses)


def pull_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which stored replies are missing, unreadable or at odds with the log."""
    s = Study(spark, root)
    counts = G.population_counts(X.window_events(s.events(), s.eligible(), s.cfg), S.HOURLY_PULLS)
    return M.pull_reconciliation(X.observation_windows(s.eligible(), s.cfg),
                                 S.reply_events(s.tables.search_responses), counts, S.HOURLY_PULLS)


# -- event ingest and monitoring ------------------------------------------------------
def event_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean event table (partitioned by event date) and the
    quarantined rows, under ``out_dir`` or a new folder.  Both writes replace
    what an earlier attempt left in the same ``out_dir``, so a rerun after a
    stop gives the same tables."""
    s = Study(spark, root, out_dir=out_dir)
    raw = s.tables.page_events
    s.write_table("event_quarantine", E.quarantined_events(raw, s.cfg.event_kinds))
    return s.write_table("clean_events", E.clean_events(raw, s.cfg.event_kinds),
                         partition_by=["event_date"])


def event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return E.quarantined_events(s.tables.page_events, s.cfg.event_kinds)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return M.late_arrivals(Study(spark, root).tables.page_events)


def stream_watermark_drops(spark: SparkSession, root: str) -> DataFrame:
    """Late events that a stream would lose under bounds of an hour to ten days."""
    s = Study(spark, root)
    return M.watermark_drops(E.clean_events(s.tables.page_events, s.cfg.event_kinds))


def automated_reader_report(spark: SparkSession, root: str) -> DataFrame:
    return M.automated_reader_report(Study(spark, root).tables.page_events)


def top_readers_per_item(spark: SparkSession, root: str) -> DataFrame:
    return M.top_readers_per_item(Study(spark, root).tables.page_events)


def approx_readers_per_item_day(spark: SparkSession, root: str) -> DataFrame:
    return M.readers_per_item_day(Study(spark, root).tables.page_events)


def item_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.item_daily_summary(Study(spark, root).in_window())


def log_double_writes(spark: SparkSession, root: str) -> DataFrame:
    return M.log_double_writes(Study(spark, root).tables.preprint_log)


def log_double_write_rows(spark: SparkSession, root: str) -> DataFrame:
    return M.log_double_write_rows(Study(spark, root).tables.preprint_log)


def log_payload_check(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return M.log_payload_check(s.tables.preprint_log, s.cfg)


# -- modelling table and reports --------------------------------------------------------
def model_frame(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).model_frame()


def single_viewer_frame(spark: SparkSession, root: str) -> DataFrame:
    return Study(spark, root).single_viewers().select(*P.SINGLE_COLUMNS)


def engagement_distribution(spark: SparkSession, root: str) -> DataFrame:
    return P.engagement(Study(spark, root).exposures())


def conversion_by_cell(spark: SparkSession, root: str) -> DataFrame:
    return P.conversion_by_cell(Study(spark, root).model_frame())


def arm_balance(spark: SparkSession, root: str) -> DataFrame:
    return P.arm_balance(Study(spark, root).model_frame())


def provider_conversion(spark: SparkSession, root: str) -> DataFrame:
    return P.provider_conversion(Study(spark, root).model_frame())


def conversion_by_exposure_day(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return P.conversion_by_exposure_day(s.exposures(), s.cfg.horizon_days)


def exclusion_flow(spark: SparkSession, root: str) -> DataFrame:
    """What each exclusion leaves, from paired events to single viewers."""
    s = Study(spark, root)
    pairs = s.write_table("conversion_pairs", s.pairs())
    retained = s.write_table("retained_exposures",
                             X.retained_exposures(pairs, s.contributor_pairs()))
    return P.exclusion_flow([
        ("paired", pairs), ("no_early_download", X.valid_exposures(pairs)),
        ("retained", retained), ("first_arm", X.first_exposure(retained)),
        ("analysed", s.exposures()), ("applicable", s.model_frame()),
        ("single_viewers", s.single_viewers())])


def approx_time_to_download(spark: SparkSession, root: str) -> DataFrame:
    return P.time_to_download(Study(spark, root).exposures())


def time_to_download_curve(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return D.time_to_download_curve(s.exposures(), s.cfg)


def display_effect(spark: SparkSession, root: str) -> DataFrame:
    return D.display_effect(Study(spark, root).single_viewers())


def activity_by_statement_version(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return D.activity_by_statement_version(X.window_events(s.events(), s.eligible(), s.cfg),
                                           s.eligible(), s.versions(), s.cfg)


def unclear_statements(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return D.unclear_statements(s.cohort(), s.tables.preprint_log, s.exposures(), s.cfg)


def robustness_checks(spark: SparkSession, root: str) -> DataFrame:
    """The display effect again, each time with one choice of the study made
    otherwise."""
    s = Study(spark, root)
    events, pairs, crosswalk = s.events(), s.contributor_pairs(), s.crosswalk()
    eligible = s.write_table("eligible", s.eligible())
    versions = s.write_table("versions", s.versions())

    def table(name, events=events, pairs=pairs, **choice):
        return P.model_frame(s.write_table(f"exposures_{name}", X.exposure_table(
            events, eligible, pairs, versions, s.cfg, **choice,
            materialize=lambda df: s.write_table(f"touches_{name}", df))), s.cohort())

    kinds = F.explode(F.array(*[F.lit(k) for k in s.cfg.event_kinds])).alias("kind")
    either = crosswalk.select("account_id", "visitor_id").distinct().select(
        kinds, "account_id", "visitor_id")
    step = count()
    groups = s.write_table("identity_groups", X.reader_identity_groups(
        crosswalk, lambda df, name: s.write_table(f"{name}_{next(step)}", df)))
    machines = M.automated_reader_report(s.tables.page_events).select("visitor_id")
    base = table("base")
    frames = {
        "base": base, "all_viewers": base, "shared_links": table("shared_links", crosswalk=either),
        "linked_readers": table("linked_readers", events=X.as_linked_readers(events, groups),
                                pairs=X.as_linked_contributors(pairs, groups),
                                crosswalk=crosswalk.limit(0)),
        "no_automated": table("no_automated", events=events.join(machines, "visitor_id", "left_anti")),
        "arm_first": table("arm_first", arm_first=True)}
    found = []
    for name, frame in frames.items():
        rows = frame if name == "all_viewers" else P.single_viewer_frame(frame)
        found.append(D.display_effect(rows).select(F.lit(name).alias("choice"), "*"))
    return reduce(DataFrame.unionByName, found)


# -- CSV exports ---------------------------------------------------------------------------
def analysis_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the analysis table as headed CSV and read it back."""
    s = Study(spark, root)
    return IO.round_trip(spark, s.exposures(), s.path("analysis_table_csv"))


def analysis_csv_import(spark: SparkSession, root: str) -> DataFrame:
    """Export the analysis table with its items' attributes and row numbers,
    then import it with declared types and without the row numbers."""
    s = Study(spark, root)
    table = P.described_exposures(s.exposures(), s.cohort())
    path = s.path("described_exposures_csv")
    IO.csv_sink(table.select(F.monotonically_increasing_id().alias(""), "*"), path)
    return IO.csv_scan_typed(spark, path, {f.name: f.dataType for f in table.schema.fields},
                             drop_index="_c0")


def cohort_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the cohort extract's text columns as CSV and read them back."""
    s = Study(spark, root)
    cols = ["guid", "pp_num", "log_id", "has_data_links", "data_links", "why_no_data",
            "log_value"]
    return IO.round_trip(spark, s.cohort().select(*cols), s.path("cohort_csv"))


# -- conversion models -------------------------------------------------------------------------
def _fixed(spark: SparkSession, root: str, priors=None):
    s = Study(spark, root)
    return glm.fit(s.single_viewers(), ModelSpec("logistic"), priors)


def logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    return glm.summary(spark, _fixed(spark, root))


def prior_penalized_fit(spark: SparkSession, root: str) -> DataFrame:
    return glm.summary(spark, _fixed(spark, root, glm.STUDY_PRIORS))


def odds_ratios(spark: SparkSession, root: str) -> DataFrame:
    return glm.odds_ratios(logistic_fit(spark, root))


def mixed_odds_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratios of the fixed terms of the model with an intercept per item."""
    return glm.odds_ratios(random_intercept_fit(spark, root).filter("std_error IS NOT NULL"))


def adjusted_predictions(spark: SparkSession, root: str) -> DataFrame:
    return glm.adjusted_predictions(spark, _fixed(spark, root))


def coefficient_correlations(spark: SparkSession, root: str) -> DataFrame:
    return glm.coefficient_correlations(spark, _fixed(spark, root))


def _multilevel(spark: SparkSession, root: str, name: str, factors, population="single"):
    s = Study(spark, root)
    frame = s.single_viewers() if population == "single" else s.model_frame()
    terms = tuple(FIXED_TERMS) if population == "single" else tuple(BLINDED_TERMS)
    return ML.summary(spark, ML.fit(spark, frame, ModelSpec(name, terms, factors)))


def random_intercept_fit(spark: SparkSession, root: str) -> DataFrame:
    return _multilevel(spark, root, "random_intercept", (Q.ITEM,))


def nested_intercepts_fit(spark: SparkSession, root: str) -> DataFrame:
    return _multilevel(spark, root, "nested_intercepts", (Q.ITEM, Q.PROVIDER))


def crossed_intercepts_fit(spark: SparkSession, root: str) -> DataFrame:
    """All exposures (participants may see several items), so prior
    downloads, centred only for single viewers, are not a term."""
    return _multilevel(spark, root, "crossed_intercepts", (Q.ITEM, Q.PARTICIPANT), "all")


def random_slopes_fit(spark: SparkSession, root: str) -> DataFrame:
    return _multilevel(spark, root, "random_slopes", (Q.ITEM_ARM, Q.PROVIDER))


def provider_interaction_fit(spark: SparkSession, root: str) -> DataFrame:
    """Correlated item intercepts and arm slopes, plus provider intercepts
    with per-provider arm, statement and arm-by-statement effects, over the
    single viewers: does the display effect differ between hosting
    services?"""
    return _multilevel(spark, root, "provider_interaction", (Q.ITEM_ARM, Q.PROVIDER_CELLS))


# The study's multilevel models of single viewers, from the plainest on.
STUDY_MODELS = {
    "item": (Q.ITEM,),
    "provider": (Q.ITEM, Q.PROVIDER),
    "slopes": (Q.ITEM_ARM, Q.PROVIDER),
    "interaction": (Q.ITEM_ARM, Q.PROVIDER_CELLS),
}


def _study_fits(spark: SparkSession, frame: DataFrame) -> dict:
    """All of STUDY_MODELS; their small jobs run side by side."""
    with ThreadPoolExecutor(max_workers=len(STUDY_MODELS)) as pool:
        fits = pool.map(lambda m: ML.fit(spark, frame, ModelSpec(m[0], factors=m[1])),
                        STUDY_MODELS.items())
        return dict(zip(STUDY_MODELS, fits))


def mixed_adjusted_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted conversion per arm and statement from each multilevel model,
    for an item and a provider without effects of their own."""
    s = Study(spark, root)
    fits = _study_fits(spark, s.write_table("single_viewers", s.single_viewers()))
    parts = [glm.adjusted_predictions(spark, fit).select(F.lit(name).alias("model"), "*")
             for name, fit in fits.items()]
    return reduce(DataFrame.unionByName, parts)


def prior_random_intercept_fit(spark: SparkSession, root: str) -> DataFrame:
    """The model with an intercept per item at its posterior mode under the
    study's priors."""
    s = Study(spark, root)
    return ML.summary(spark, ML.fit(spark, s.single_viewers(),
                                    ModelSpec("prior_random_intercept", factors=(Q.ITEM,)),
                                    prior=StudyPrior()))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The fixed-effects and multilevel models ranked by WAIC over the same
    rows, those with a provider."""
    s = Study(spark, root)
    frame = s.write_table("single_viewers", s.single_viewers().where("provider IS NOT NULL"))
    fits = {"logistic": glm.fit(frame, ModelSpec("logistic")), **_study_fits(spark, frame)}
    design = ModelSpec("design", factors=STUDY_MODELS["interaction"])
    terms = reduce(DataFrame.unionByName, [K.likelihood_terms(fit, frame, design, name)
                                           for name, fit in fits.items()])
    return K.model_comparison(s.write_table("likelihood_terms", terms))


def waic(spark: SparkSession, root: str) -> DataFrame:
    """WAIC of the fixed-effects, random-intercept and nested models on the
    single viewers (the same rows, so the values are comparable)."""
    s = Study(spark, root)
    frame = s.write_table("single_viewers", s.single_viewers())
    fits = [("logistic", glm.fit(frame, ModelSpec("logistic"))),
            ("random_intercept", ML.fit(spark, frame, ModelSpec("ri", factors=(Q.ITEM,)))),
            ("nested_intercepts", ML.fit(spark, frame,
                                         ModelSpec("ni", factors=(Q.ITEM, Q.PROVIDER))))]
    out = None
    for name, fit in fits:
        part = K.waic(spark, fit, frame, name)
        out = part if out is None else out.unionByName(part)
    return out


def predictive_check(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    frame = s.single_viewers()
    fit = ML.fit(spark, frame, ModelSpec("ri", factors=(Q.ITEM,)))
    return K.predictive_check(spark, fit, frame, "random_intercept")


def blinded_analysis_table(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return s.write_table("blinded_analysis_table", Q.blinded_table(
        s.exposures(), s.cohort(), Q.blinding_key(spark)))


def model_suite(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return Q.run_suite(spark, s.exposures(), s.cohort(), Q.blinding_key(spark), s.write_table)
