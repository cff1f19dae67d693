"""Model fits against dense NumPy solutions and seeded recovery data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from exposure_analytics import jobs
from exposure_analytics.models import glm
from exposure_analytics.models.design import ModelSpec, cells
from exposure_analytics.study import Study


def simulated(spark, items=40, per_item=120, sd_item=0.6, seed=7):
    """Seeded data with known effects (made up for the test)."""
    rng = np.random.default_rng(seed)
    item = np.repeat(np.arange(items), per_item)
    u = rng.normal(0, sd_item, items)
    arm = rng.integers(0, 2, item.size)
    st = item % 2
    doi = (item % 3 == 0).astype(int)
    dc = rng.normal(0, 1, item.size)
    eta = -1 + 0.3 * doi + 0.2 * arm - 0.4 * st + 0.5 * arm * st + 0.1 * dc + u[item]
    y = (rng.random(item.size) < 1 / (1 + np.exp(-eta))).astype(int)
    pdf = pd.DataFrame(dict(guid=[f"i{i}" for i in item], provider=[f"p{i % 4}" for i in item],
                            participant_id=[f"x{i}" for i in range(item.size)],
                            has_doi_code=doi, arm_code=arm, statement_code=st,
                            downloads_c=dc, converted=y))
    return spark.createDataFrame(pdf), pdf


def dense_newton(pdf, prior=None):
    x = np.column_stack([np.ones(len(pdf)), pdf.has_doi_code, pdf.arm_code, pdf.statement_code,
                         pdf.arm_code * pdf.statement_code, pdf.downloads_c]).astype(float)
    y = pdf.converted.to_numpy(float)
    b = np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        g = x.T @ (y - p)
        h = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(h, g)
    return b, np.sqrt(np.diag(np.linalg.inv(h)))


@pytest.fixture(scope="module")
def data(spark):
    return simulated(spark)


def test_logistic_matches_dense_solution(spark, data):
    df, pdf = data
    fit = glm.fit(df, ModelSpec("m"))
    b, se = dense_newton(pdf)
    assert np.allclose(fit.beta, b, atol=1e-7)
    assert np.allclose(fit.std_error, se, rtol=1e-6)
    assert fit.rows == len(pdf)


def test_penalised_fit_is_the_posterior_mode(spark, data):
    df, pdf = data
    fit = glm.fit(df, ModelSpec("m"), glm.STUDY_PRIORS)
    x = np.column_stack([np.ones(len(pdf)), pdf.has_doi_code, pdf.arm_code, pdf.statement_code,
                         pdf.arm_code * pdf.statement_code, pdf.downloads_c]).astype(float)
    y = pdf.converted.to_numpy(float)
    p = 1 / (1 + np.exp(-x @ fit.beta))
    scales = np.array([10.0, 2.5, 2.5, 2.5, 2.5, 2.5])
    grad = x.T @ (y - p) - 4.0 * fit.beta / (3.0 * scales ** 2 + fit.beta ** 2)
    assert np.max(np.abs(grad)) < 1e-6


def test_tables_derived_from_a_fit_match_dense_answers(spark, data):
    df, pdf = data
    fit = glm.fit(df, ModelSpec("m"))
    b, se = dense_newton(pdf)
    ratios = {r.term: r for r in glm.odds_ratios(glm.summary(spark, fit)).collect()}
    for j, term in enumerate(fit.terms):
        r = ratios[term]
        assert np.allclose([r.odds_ratio, r.std_error, r.lower, r.upper],
                           [np.exp(b[j]), se[j], np.exp(b[j] - 1.959964 * se[j]),
                            np.exp(b[j] + 1.959964 * se[j])], rtol=1e-5)
    x = np.column_stack([np.ones(len(pdf)), pdf.has_doi_code, pdf.arm_code, pdf.statement_code,
                         pdf.arm_code * pdf.statement_code, pdf.downloads_c]).astype(float)
    p = 1 / (1 + np.exp(-x @ b))
    cov = np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)
    found = {(r.term_a, r.term_b): r.correlation
             for r in glm.coefficient_correlations(spark, fit).collect()}
    for i, first in enumerate(fit.terms):
        for j, second in enumerate(fit.terms):
            assert found[first, second] == pytest.approx(cov[i, j] / (se[i] * se[j]), abs=1e-5)
    rows = glm.adjusted_predictions(spark, fit).collect()
    assert len(rows) == 4
    for r in rows:
        arm, available = float(r.arm), float(r.statement == "available")
        at = np.array([1, 0, arm, available, arm * available, 0])
        ends = at @ b + np.array([0, -1, 1]) * 1.959964 * np.sqrt(at @ cov @ at)
        assert np.allclose([r.probability, r.lower, r.upper], 1 / (1 + np.exp(-ends)), rtol=1e-5)


def test_collapsed_cells_keep_all_rows(spark, data):
    df, pdf = data
    c = cells(df, ModelSpec("m")).agg({"n": "sum", "s": "sum"}).collect()[0]
    assert c["sum(n)"] == len(pdf) and c["sum(s)"] == pdf.converted.sum()



def dense_laplace(pdf, beta, sd):
    """Laplace approximation of the random-intercept marginal log likelihood,
    each item's mode found by Newton steps on dense arrays."""
    x = np.column_stack([np.ones(len(pdf)), pdf.has_doi_code, pdf.arm_code, pdf.statement_code,
                         pdf.arm_code * pdf.statement_code, pdf.downloads_c]).astype(float)
    y = pdf.converted.to_numpy(float)
    g = pd.factorize(pdf.guid)[0]
    m = g.max() + 1
    off, u = x @ beta, np.zeros(m)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(off + u[g])))
        h = np.bincount(g, p * (1 - p), m) + 1 / sd ** 2
        u = u + (np.bincount(g, y - p, m) - u / sd ** 2) / h
    eta = off + u[g]
    return (np.sum(y * eta - np.logaddexp(0, eta)) - np.sum(u ** 2) / (2 * sd ** 2)
            - m * np.log(sd) - 0.5 * np.sum(np.log(h)))


def dense_profile(pdf, sd):
    """Maximum over the fixed effects of the dense Laplace likelihood at a
    given group standard deviation (Newton with finite differences)."""
    b, e, eye = np.zeros(6), 1e-5, np.eye(6)
    f = lambda v: dense_laplace(pdf, v, sd)
    for _ in range(30):
        grad = np.array([(f(b + e * eye[i]) - f(b - e * eye[i])) / (2 * e) for i in range(6)])
        hess = np.array([[(f(b + e * eye[i] + e * eye[j]) - f(b + e * eye[i] - e * eye[j])
                           - f(b - e * eye[i] + e * eye[j]) + f(b - e * eye[i] - e * eye[j]))
                          / (4 * e * e) for j in range(6)] for i in range(6)])
        step = np.linalg.solve(hess, grad)
        b = b - step
        if np.max(np.abs(step)) < 1e-9:
            break
    return f(b), b


def test_waic_works_out_the_single_viewers_once(spark, monkeypatch):
    class Fitting(Exception):
        pass

    def fit(frame, *_):
        raise Fitting(frame.inputFiles())

    monkeypatch.setattr(Study, "single_viewers", lambda self: spark.range(3))
    monkeypatch.setattr(glm, "fit", fit)
    with pytest.raises(Fitting) as stopped:
        jobs.waic(spark, "unread")
    assert any("single_viewers" in name for name in stopped.value.args[0])
