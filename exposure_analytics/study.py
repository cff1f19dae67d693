"""One study run over a folder of tables.

``Study`` wires the plans together and materialises the stage tables that
several steps read (the cohort extract and the analysis table) as Parquet in
the shared work folder.  Writing them cuts the lineage, so a lost executor
re-reads a written table instead of recomputing the whole plan, and later
steps get exact size statistics for their join choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .config import DEFAULT, StudyConfig
from .plans import cohort as C
from .plans import exposure as X
from .plans import features as P
from .plans import history as H
from .session import new_run_dir, prepare
from .sources.tables import Tables


class Study:
    def __init__(self, spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT,
                 out_dir: str | None = None):
        self.spark = prepare(spark)
        self.root = root
        self.cfg = cfg
        self.tables = Tables(spark, root)
        self.out_dir = out_dir or new_run_dir(spark, "study")
        self._written: dict[str, DataFrame] = {}

    # -- materialisation -------------------------------------------------
    def write_table(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                    ) -> DataFrame:
        """Write ``df`` under the run folder (replacing an earlier attempt of
        the same run) and return the table read back."""
        if name in self._written:
            return self._written[name]
        path = f"{self.out_dir}/{name}"
        if partition_by:
            # let adaptive execution size the write tasks per partition value:
            # few files per date, and a busy date is split over several tasks
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # by schema: a partitioned table without rows has no file to tell it
        out = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        self._written[name] = out
        return out

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    # -- cohort ------------------------------------------------------------
    def cohort(self) -> DataFrame:
        t = self.tables
        return self.write_table("cohort_extract", C.cohort_extract(
            t.preprints, t.guids, t.providers, t.preprint_log, self.cfg))

    def eligible(self) -> DataFrame:
        return C.eligible_items(self.cohort())

    def contributor_pairs(self) -> DataFrame:
        t = self.tables
        return C.contributor_pairs(t.preprints, t.guids, t.contributors, self.cfg)

    def history(self) -> DataFrame:
        return H.statement_history(self.cohort(), self.cfg)

    def versions(self) -> DataFrame:
        return H.statement_versions(self.cohort(), self.cfg)

    # -- events --------------------------------------------------------------
    def events(self) -> DataFrame:
        return self.tables.scan("page_events", X.EVENT_COLUMNS)

    def crosswalk(self) -> DataFrame:
        return X.identity_crosswalk(self.events(), self.cfg)

    def in_window(self) -> DataFrame:
        return X.events_in_windows(self.events(), self.eligible(), self.cfg)

    def pairs(self) -> DataFrame:
        ev = X.window_events(self.events(), self.eligible(), self.cfg, dedupe=False)
        return X.conversion_pairs(X.first_touch(ev, self.crosswalk()))

    def retained(self) -> DataFrame:
        return X.retained_exposures(self.pairs(), self.contributor_pairs(),
                                    self.cfg.deny_participants)

    def first_exposures(self) -> DataFrame:
        return X.first_exposure(self.retained())

    def exposures(self) -> DataFrame:
        """The analysis table, written once per run."""
        return self.write_table("exposure_table", X.exposure_table(
            self.events(), self.eligible(), self.contributor_pairs(), self.versions(),
            self.cfg, materialize=lambda df: self.write_table("reader_touches", df)))

    # -- modelling ---------------------------------------------------------------
    def model_frame(self) -> DataFrame:
        return P.model_frame(self.exposures(), self.cohort())

    def single_viewers(self) -> DataFrame:
        return P.single_viewer_frame(self.model_frame())
