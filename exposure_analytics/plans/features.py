"""The modelling table and the descriptive reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import encode_factor, presence_flag
from ..operators.aggregates import engagement_distribution, scale_center, single_exposure_units

# Level lists of the encoded factors; position 0 is the baseline.
HAS_DOI_LEVELS = ["no", "yes"]
ARM_LEVELS = [False, True]
STATEMENT_LEVELS = ["no", "available"]

MODEL_COLUMNS = ["guid", "participant_id", "provider", "has_doi", "arm", "statement",
                 "converted", "cum_downloads", "has_doi_code", "arm_code", "statement_code"]
SINGLE_COLUMNS = ["guid", "participant_id", "provider", "has_doi", "arm", "statement",
                  "converted", "cum_downloads", "downloads_c"]


def item_attributes(cohort: DataFrame) -> DataFrame:
    """One row of provider and journal DOI per cohort item."""
    return (cohort.filter(F.col("guid").isNotNull())
            .select("guid", F.col("pp_provider").alias("provider"), "article_doi")
            .dropDuplicates(["guid"]))


def model_frame(exposures: DataFrame, cohort: DataFrame,
                arm: str = "arm", statement: str = "statement") -> DataFrame:
    """Applicable exposures with provider, journal-version flag and codes.

    ``arm`` and ``statement`` name the columns to model, so the same
    specification runs on the real or on the blinded columns.
    """
    rows = (exposures.filter(~F.col(statement).eqNullSafe("not_applicable"))
            .join(item_attributes(cohort), on="guid", how="left"))
    return rows.select(
        "guid", "participant_id", "provider",
        presence_flag("article_doi").alias("has_doi"),
        F.col(arm).alias("arm"), F.col(statement).alias("statement"),
        "converted", "cum_downloads",
        encode_factor(presence_flag("article_doi"), HAS_DOI_LEVELS).alias("has_doi_code"),
        encode_factor(F.col(arm), ARM_LEVELS).alias("arm_code"),
        encode_factor(F.col(statement), STATEMENT_LEVELS).alias("statement_code"))


def single_viewer_frame(frame: DataFrame) -> DataFrame:
    """Participants with exactly one modelling row, with prior downloads
    scaled by 100 and centred on the kept rows' mean."""
    kept = single_exposure_units(frame, "participant_id")
    return scale_center(kept, "cum_downloads", "downloads_c", 100.0)


def engagement(exposures: DataFrame) -> DataFrame:
    return engagement_distribution(exposures, "participant_id").select(
        "items", "participants", "percent")


def conversion_by_cell(frame: DataFrame) -> DataFrame:
    """Raw conversion by arm and statement."""
    return (frame.groupBy("arm", "statement").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.sum("converted").cast("bigint").alias("conversions"),
        F.count_distinct("participant_id").alias("participants"),
        F.count_distinct("guid").alias("items"))
        .select("arm", "statement", "exposures", "conversions",
                (F.col("conversions") / F.col("exposures")).alias("rate"),
                "participants", "items"))


def arm_balance(frame: DataFrame) -> DataFrame:
    """Rows per arm and provider with the one-degree chi-square statistic
    against an even split, to flag sample-ratio mismatch."""
    counts = frame.groupBy("provider").agg(
        F.count(F.when(F.col("arm"), 1)).alias("shown"),
        F.count(F.when(~F.col("arm"), 1)).alias("hidden"))
    total = F.col("shown") + F.col("hidden")
    return counts.select(
        "provider", "shown", "hidden",
        (F.col("shown") / total).alias("share"),
        ((F.col("shown") - F.col("hidden")) ** 2 / total).alias("chi2"))


def provider_conversion(frame: DataFrame) -> DataFrame:
    return (frame.groupBy("provider", "arm").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.sum("converted").cast("bigint").alias("conversions"),
        F.count_distinct("guid").alias("items"))
        .select("provider", "arm", "exposures", "conversions",
                (F.col("conversions") / F.col("exposures")).alias("rate"), "items"))


def time_to_download(exposures: DataFrame, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the view-to-download delay per arm among
    converted exposures.  Each value is one of the data's delays whose rank
    is within ``n / accuracy`` of the target rank (a mergeable summary, no
    global sort)."""
    rows = exposures.filter(F.col("converted") == 1).select(
        "arm",
        ((F.unix_micros("first_download") - F.unix_micros("first_view"))
         / F.lit(1_000_000.0)).alias("delay_s"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = rows.groupBy("arm").agg(
        F.percentile_approx("delay_s", list(quantiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("rows"))
    pairs = F.transform("_v", lambda v, i: F.struct(qs[i].alias("q"), v.alias("value")))
    return (agg.select("arm", F.explode(pairs).alias("_p"), "rows")
            .select("arm", F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), "rows"))


def conversion_by_exposure_day(exposures: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Conversion by the observation day of the first view and by arm, to see
    whether the display effect changes as an item ages."""
    elapsed = F.unix_micros("first_view") - F.unix_micros("date_published")
    day = F.least(F.floor(elapsed / F.lit(86_400_000_000)), F.lit(horizon_days - 1)).cast("int")
    return (exposures.groupBy(day.alias("day"), "arm").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.sum("converted").cast("bigint").alias("conversions"),
        F.count_distinct("guid").alias("items"))
        .select("day", "arm", "exposures", "conversions",
                (F.col("conversions") / F.col("exposures")).alias("rate"), "items"))


def exclusion_flow(steps: list[tuple[str, DataFrame]]) -> DataFrame:
    """Exposures, participants, items and conversions that each exclusion step
    leaves in each arm, as a trial report shows them.  ``steps`` names the
    tables in order; a step without rows in an arm gives zeros."""
    spark = steps[0][1].sparkSession
    names = F.array(*[F.lit(name) for name, _ in steps])
    rows = spark.range(1).select(F.posexplode(names).alias("step", "name")).select(
        (F.col("step") + 1).alias("step"), "name",
        F.explode(F.array(F.lit(False), F.lit(True))).alias("arm"),
        F.lit(0).alias("counted"), F.lit(None).cast("string").alias("participant_id"),
        F.lit(None).cast("string").alias("item"), F.lit(0).alias("converted"))
    for number, (name, table) in enumerate(steps, 1):
        item = "guid" if "guid" in table.columns else "item_id"
        rows = rows.unionByName(table.filter(F.col("arm").isNotNull()).select(
            F.lit(number).alias("step"), F.lit(name).alias("name"), "arm",
            F.lit(1).alias("counted"), "participant_id", F.col(item).alias("item"), "converted"))
    return rows.groupBy("step", "name", "arm").agg(
        F.sum("counted").alias("exposures"),
        F.count_distinct("participant_id").alias("participants"),
        F.count_distinct("item").alias("items"),
        F.sum("converted").alias("conversions"))


def described_exposures(exposures: DataFrame, cohort: DataFrame) -> DataFrame:
    """The analysis table with its items' service, state, withdrawal date,
    conflict statement and journal DOI, as statistical tools read it."""
    extra = ["pp_provider", "machine_state", "date_withdrawn", "has_coi", "article_doi"]
    items = cohort.filter(F.col("guid").isNotNull()).select("guid", *extra).dropDuplicates(["guid"])
    return exposures.join(items, on="guid", how="left").select(*exposures.columns, *extra)
