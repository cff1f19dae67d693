"""Design of the conversion models and the collapsed cell table they fit on.

Identical design rows are collapsed into (trials, successes) cells with a
partial-then-final aggregate, so every later pass reads one row per distinct
covariate pattern (and group) instead of one row per exposure.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Each fixed term as a column of the modelling table (built lazily, since
# column expressions need an active session).
TERM_SOURCES = {
    "intercept": lambda: F.lit(1.0),
    "has_doi_yes": lambda: F.col("has_doi_code").cast("double"),
    "arm_true": lambda: F.col("arm_code").cast("double"),
    "statement_available": lambda: F.col("statement_code").cast("double"),
    "arm_true_x_statement_available":
        lambda: (F.col("arm_code") * F.col("statement_code")).cast("double"),
    "downloads_c": lambda: F.col("downloads_c").cast("double"),
}

FIXED_TERMS = ["intercept", "has_doi_yes", "arm_true", "statement_available",
               "arm_true_x_statement_available", "downloads_c"]
BLINDED_TERMS = FIXED_TERMS[:-1]


@dataclass(frozen=True)
class Factor:
    """A grouping factor with a random intercept and optional random slopes
    on some fixed terms; the effects of one group are correlated."""
    key: str
    slopes: tuple[str, ...] = ()

    @property
    def terms(self) -> list[str]:
        return ["intercept", *self.slopes]


# Grouping columns whose groups hold whole items.
HOLDS_ITEMS = ("provider",)


@dataclass(frozen=True)
class ModelSpec:
    name: str
    terms: tuple[str, ...] = tuple(FIXED_TERMS)
    factors: tuple[Factor, ...] = ()
    outcome: str = "converted"
    extra: dict = field(default_factory=dict, compare=False, hash=False)


def is_nested(spec: ModelSpec) -> bool:
    """Whether the model has one factor, or a second one that holds whole
    groups of the first."""
    first, *further = spec.factors
    return not further or (len(further) == 1 and first.key == "guid"
                           and further[0].key in HOLDS_ITEMS)


def term_column(term: str) -> Column:
    return TERM_SOURCES[term]()


def usable_rows(frame: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows with every term defined (a statement outside the level list, for
    instance, leaves its code NULL and the row out)."""
    cond = F.col(spec.outcome).isNotNull()
    for t in spec.terms:
        cond = cond & term_column(t).isNotNull()
    for f in spec.factors:
        cond = cond & F.col(f.key).isNotNull()
    return frame.filter(cond)


def cells(frame: DataFrame, spec: ModelSpec) -> DataFrame:
    """Collapsed design: one row per (group keys, term values) with trials
    ``n`` and successes ``s``; term columns are named ``x0 .. x{p-1}``."""
    rows = usable_rows(frame, spec)
    keys = [F.col(f.key).cast("string").alias(f"g{k}") for k, f in enumerate(spec.factors)]
    xs = [term_column(t).alias(f"x{j}") for j, t in enumerate(spec.terms)]
    base = rows.select(*keys, *xs, F.col(spec.outcome).cast("double").alias("_y"))
    group_cols = [f"g{k}" for k in range(len(spec.factors))] + [f"x{j}" for j in range(len(spec.terms))]
    return base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("_y").alias("s"))
