"""Fixed-effects logistic regression fitted by Newton's method on Spark.

Each iteration is one aggregation over the collapsed cell table: the
gradient and Hessian sums are reduced on the executors and only the small
p-by-p system is solved on the driver.  Optional Student-t priors turn the
fit into a posterior-mode (penalised) fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .design import ModelSpec, cells

Z95 = 1.959964

SUMMARY_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("rows", T.LongType()),
])


@dataclass
class StudentT:
    df: float
    scale: float

    def grad(self, x: float) -> float:
        return -(self.df + 1.0) * x / (self.df * self.scale ** 2 + x * x)

    def hess(self, x: float) -> float:
        a = self.df * self.scale ** 2
        return -(self.df + 1.0) * (a - x * x) / (a + x * x) ** 2

    def logpdf(self, x: float) -> float:
        return -(self.df + 1.0) / 2.0 * np.log1p((x / self.scale) ** 2 / self.df)


# Weakly informative priors of the study: Student-t(3, 0, 10) on the
# intercept and Student-t(3, 0, 2.5) on every other coefficient.
STUDY_PRIORS = {"intercept": StudentT(3.0, 10.0), "*": StudentT(3.0, 2.5)}


@dataclass
class FixedFit:
    spec: ModelSpec
    beta: np.ndarray
    cov: np.ndarray
    rows: int
    iterations: int
    converged: bool
    loglik: float

    @property
    def terms(self) -> list[str]:
        return list(self.spec.terms)

    @property
    def std_error(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))


def log1pexp(eta: Column) -> Column:
    """Numerically stable log(1 + exp(eta))."""
    return F.when(eta > 0, eta + F.log1p(F.exp(-eta))).otherwise(F.log1p(F.exp(eta)))


def linear_predictor(beta, p: int, offset: Column | None = None) -> Column:
    eta = F.lit(0.0)
    for j in range(p):
        eta = eta + F.lit(float(beta[j])) * F.col(f"x{j}")
    return eta if offset is None else eta + offset


def newton_sums(cell_df: DataFrame, beta, p: int, offset: Column | None = None):
    """Gradient, Hessian (negative second derivative) and log likelihood of
    the binomial cell table at ``beta``, reduced in one Spark job."""
    eta = linear_predictor(beta, p, offset)
    df = cell_df.select("*", eta.alias("_eta")).select(
        "*", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_eta")))).alias("_p"))
    resid = F.col("s") - F.col("n") * F.col("_p")
    w = F.col("n") * F.col("_p") * (F.lit(1.0) - F.col("_p"))
    aggs = [F.sum(resid * F.col(f"x{j}")).alias(f"g{j}") for j in range(p)]
    aggs += [F.sum(w * F.col(f"x{j}") * F.col(f"x{k}")).alias(f"h{j}_{k}")
             for j in range(p) for k in range(j, p)]
    aggs.append(F.sum(F.col("s") * F.col("_eta") - F.col("n") * log1pexp(F.col("_eta")))
                .alias("ll"))
    aggs.append(F.sum("n").alias("rows"))
    row = df.agg(*aggs).collect()[0]
    g = np.array([row[f"g{j}"] or 0.0 for j in range(p)])
    h = np.zeros((p, p))
    for j in range(p):
        for k in range(j, p):
            h[j, k] = h[k, j] = row[f"h{j}_{k}"] or 0.0
    return g, h, float(row["ll"] or 0.0), int(row["rows"] or 0)


def _prior_terms(spec: ModelSpec, priors, beta):
    p = len(spec.terms)
    g, h, lp = np.zeros(p), np.zeros((p, p)), 0.0
    if not priors:
        return g, h, lp
    for j, t in enumerate(spec.terms):
        prior = priors.get(t, priors.get("*"))
        if prior is None:
            continue
        g[j] = prior.grad(beta[j])
        h[j, j] = -prior.hess(beta[j])
        lp += prior.logpdf(beta[j])
    return g, h, lp


def fit_cells(cell_df: DataFrame, spec: ModelSpec, priors=None, max_iter: int = 50,
              tol: float = 1e-10) -> FixedFit:
    """Newton iterations with step halving on the (penalised) log likelihood."""
    p = len(spec.terms)
    beta = np.zeros(p)
    g, h, ll, rows = newton_sums(cell_df, beta, p)
    pg, ph, lp = _prior_terms(spec, priors, beta)
    objective = ll + lp
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        grad, info = g + pg, h + ph
        step = np.linalg.lstsq(info, grad, rcond=None)[0]
        scale = 1.0
        while True:
            cand = beta + scale * step
            cg, ch, cll, _ = newton_sums(cell_df, cand, p)
            cpg, cph, clp = _prior_terms(spec, priors, cand)
            if cll + clp >= objective - 1e-12 or scale < 1e-4:
                break
            scale /= 2.0
        gain = cll + clp - objective
        beta, g, h, ll, pg, ph, objective = cand, cg, ch, cll, cpg, cph, cll + clp
        if np.max(np.abs(scale * step)) < 1e-8 or abs(gain) < tol:
            converged = True
            break
    cov = np.linalg.pinv(h + ph)
    return FixedFit(spec, beta, cov, rows, it, converged, ll)


def fit(frame: DataFrame, spec: ModelSpec, priors=None) -> FixedFit:
    cell_df = cells(frame, spec).persist()
    try:
        return fit_cells(cell_df, spec, priors)
    finally:
        cell_df.unpersist()


def summary(spark: SparkSession, fit: FixedFit) -> DataFrame:
    """Estimates, standard errors and 95% Wald intervals per term."""
    se = fit.std_error
    rows = [(t, float(b), float(s), float(b - Z95 * s), float(b + Z95 * s), fit.rows)
            for t, b, s in zip(fit.terms, fit.beta, se)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def odds_ratios(table: DataFrame) -> DataFrame:
    """Exponentiated estimates and interval ends; the standard error stays on
    the log-odds scale."""
    return table.select("term", F.exp("estimate").alias("odds_ratio"), "std_error",
                        F.exp("lower").alias("lower"), F.exp("upper").alias("upper"))


def coefficient_correlations(spark: SparkSession, fit: FixedFit) -> DataFrame:
    se = fit.std_error
    corr = fit.cov / np.outer(se, se)
    rows = [(a, b, float(corr[i, j])) for i, a in enumerate(fit.terms)
            for j, b in enumerate(fit.terms)]
    return spark.createDataFrame(rows, "term_a string, term_b string, correlation double")


def adjusted_predictions(spark: SparkSession, fit: FixedFit) -> DataFrame:
    """Probability per arm and statement with the journal flag at 'no' and
    centred downloads at 0, from the coefficient covariance."""
    terms = fit.terms
    out = []
    for arm in (False, True):
        for statement in ("no", "available"):
            x = np.zeros(len(terms))
            values = {"intercept": 1.0, "arm_true": float(arm),
                      "statement_available": float(statement == "available"),
                      "arm_true_x_statement_available": float(arm and statement == "available")}
            for j, t in enumerate(terms):
                x[j] = values.get(t, 0.0)
            eta = float(x @ fit.beta)
            se = float(np.sqrt(x @ fit.cov @ x))

            def inv(v):
                return float(1.0 / (1.0 + np.exp(-v)))
            out.append((arm, statement, inv(eta), inv(eta - Z95 * se), inv(eta + Z95 * se)))
    return spark.createDataFrame(
        out, "arm boolean, statement string, probability double, lower double, upper double")
