"""Risk model, GLM and chi-square checks against direct NumPy computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from epiframe.operators import encoding as enc
from epiframe.operators import glm
from epiframe.operators import logistic as lr
from epiframe.operators.encoding import FeatureSpec
from epiframe.plans import  models
from epiframe.plans.cohort import load_cohort
from epiframe.sources.tables import read_subjects


def newton_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray, iters: int = 100) -> np.ndarray:
    xi = np.hstack([np.ones((len(y), 1)), x])
    b = np.zeros(xi.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(xi @ b)))
        g = xi.T @ (w * (y - p))
        h = (xi * (w * p * (1 - p))[:, None]).T @ xi + 1e-10 * np.eye(xi.shape[1])
        b = b + np.linalg.lstsq(h, g, rcond=None)[0]
    return b


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    model, cohort = models.fit_cohort_model(spark, sf001)
    return model, cohort


def test_weighted_model_probabilities_match_newton(spark, fitted):
    model, cohort = fitted
    spec = models.RISK_SPEC
    labelled = enc.with_class_weights(enc.with_label(cohort, spec))
    encoded = model.transform(labelled)
    pdf = encoded.select(
        "case_id", "label", enc.WEIGHT, vector_to_array("features").alias("x"), "probability", "margin"
    ).toPandas()
    x = np.vstack(pdf.x.values)
    b = newton_logistic(x, pdf.label.values, pdf[enc.WEIGHT].values)
    eta = b[0] + x @ b[1:]
    p = 1 / (1 + np.exp(-eta))
    assert np.max(np.abs(p - pdf.probability.values)) < 1e-4
    small = np.abs(eta) < 8
    assert np.max(np.abs(eta[small] - pdf.margin.values[small])) < 1e-3


def test_scores_have_prediction_at_half(spark, fitted):
    model, cohort = fitted
    scored = lr.score(model, cohort)
    bad = scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count()
    assert bad == 0


def test_subjects_with_unknown_levels_are_unscored(spark, sf001, fitted):
    model, _ = fitted
    scored = lr.score_subjects(model, read_subjects(spark, sf001), models.RISK_SPEC).toPandas()
    subjects = read_subjects(spark, sf001).toPandas()
    assert len(scored) == len(subjects) and scored.subject_id.is_unique
    indexer = enc.indexer_of(model)
    known = {c: set(lv) for c, lv in zip(models.RISK_SPEC.categorical, indexer.labelsArray)}
    merged = subjects.merge(scored, on="subject_id")
    for _, r in merged.iterrows():
        ok = all(r[c] is not None and r[c] in known[c] for c in known) and not pd.isna(r["age"])
        assert (r["status"] == "scored") == ok
        assert (r["probability"] is None or pd.isna(r["probability"])) == (not ok)


def test_saved_model_scores_identically(spark, sf0001):
    out = models.persist_risk_model(spark, sf0001)
    assert out.where(F.col("probability") != F.col("loaded_probability")).count() == 0
    assert out.count() == load_cohort(spark, sf0001).count()


def test_aliased_terms_are_linear_combinations(spark, sf001):
    rows = models.glm_rows(spark, sf001)
    terms = glm.formula_terms(rows, models.GLM_TERMS)
    cols = [F.lit(1.0) if t.expr is None else t.expr for t in terms]
    x = np.array(rows.select(*[c.alias(f"x{i}") for i, c in enumerate(cols)]).collect(), dtype=float)
    aliased = set(glm.aliased_positions(glm.cross_products(rows, terms)))
    kept: list[int] = []
    for j in range(x.shape[1]):
        rank_before = np.linalg.matrix_rank(x[:, kept]) if kept else 0
        rank_after = np.linalg.matrix_rank(x[:, [*kept, j]])
        assert (j in aliased) == (rank_after == rank_before)
        if j not in aliased:
            kept.append(j)


def test_collinear_terms_are_reported(spark):
    # Made-up rows: 'NO APLICA' pregnancy exactly mirrors sex 'HOMBRE', so one of them is aliased.
    rows = spark.createDataFrame(
        [("HOMBRE", 30, "NO APLICA"), ("MUJER", 40, "NO"), ("MUJER", 50, "SI"), ("HOMBRE", 60, "NO APLICA"),
         ("MUJER", 20, "NO")],
        "sex string, age int, pregnancy string",
    )
    terms = glm.formula_terms(rows, [("sex", True), ("age", False), ("pregnancy", True)])
    assert [t.name for t in terms] == ["intercept", "sexMUJER", "age", "pregnancyNO APLICA", "pregnancySI"]
    assert glm.aliased_positions(glm.cross_products(rows, terms)) == [3]


def test_glm_estimates_match_newton(spark, sf001):
    summary = models.binomial_glm_summary(spark, sf001).toPandas().set_index("term")
    rows = models.glm_rows(spark, sf001)
    terms = glm.formula_terms(rows, models.GLM_TERMS)
    aliased = set(glm.aliased_positions(glm.cross_products(rows, terms)))
    keep = [i for i, t in enumerate(terms) if t.expr is not None and i not in aliased]
    pdf = rows.select(
        F.when(F.col("patient_type") == "HOSPITALIZADO", 1.0).otherwise(0.0).alias("y"),
        *[terms[i].expr.alias(f"t{i}") for i in keep],
    ).toPandas()
    x = pdf[[f"t{i}" for i in keep]].values
    b = newton_logistic(x, pdf.y.values, np.ones(len(pdf)), iters=60)
    xi = np.hstack([np.ones((len(pdf), 1)), x])
    p = 1 / (1 + np.exp(-(xi @ b)))
    cov = np.linalg.pinv((xi * (p * (1 - p))[:, None]).T @ xi)
    se = np.sqrt(np.diag(cov))
    names = ["intercept"] + [terms[i].name for i in keep]
    checked = 0
    for name, est, s in zip(names, b, se):
        row = summary.loc[name]
        assert not row["aliased"]
        if row["p_value"] > 0.9 or abs(est) > 15:
            continue  # no finite estimate (all 1-rows share one outcome)
        assert math.isclose(row["estimate"], est, rel_tol=1e-3, abs_tol=1e-4), name
        assert math.isclose(row["std_error"], s, rel_tol=1e-3), name
        checked += 1
    assert checked >= 5
    assert summary.loc[[terms[i].name for i in aliased], "aliased"].all()


@pytest.mark.parametrize("weighted", [False, True])
def test_repeating_every_row_leaves_the_fit_unchanged(spark, weighted):
    """Made-up cases: most have one of few patterns, so patterns hold many rows."""
    rows = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, "MUJER").otherwise("HOMBRE").alias("sex"),
        (40 + F.col("id") % 3 * 10).cast("int").alias("age"),
        F.when(F.pmod(F.xxhash64("id"), F.lit(10)) < F.col("id") % 3 + 1, "HOSPITALIZADO").otherwise("AMBULATORIO").alias("patient_type"),
    )
    spec = FeatureSpec(categorical=("sex",))
    many = rows.withColumn("_", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("_")
    once, often = (lr.logistic_stage(lr.fit_risk_model(r, spec, weighted)) for r in (rows, many))
    assert np.allclose(once.coefficients.toArray(), often.coefficients.toArray(), atol=1e-6)
    assert abs(once.intercept - often.intercept) < 1e-6
    assert np.abs(often.coefficients.toArray()).max() < 20


def test_deviances_are_those_of_single_outcomes(spark, sf001):
    row = models.glm_fit_statistics(spark, sf001).first()
    y = models.glm_rows(spark, sf001).select((F.col("patient_type") == "HOSPITALIZADO").cast("int")).toPandas().iloc[:, 0].to_numpy()
    p = y.mean()
    assert row.null_deviance == pytest.approx(-2 * (y.sum() * np.log(p) + (len(y) - y.sum()) * np.log(1 - p)))
    assert 0 < row.residual_deviance < row.null_deviance
    assert row.aic == pytest.approx(row.residual_deviance + 2 * (row.n - row.df_residual))


def test_calibrated_risks_average_to_the_outcome_share(spark, sf001):
    model, cohort = models.fit_cohort_model(spark, sf001)
    r = cohort.agg(F.avg((F.col("patient_type") == "AMBULATORIO").cast("int"))).first()[0]
    p = F.col("probability")
    mean = lr.score(model, cohort).agg(F.avg(p * (1 - r) / (p * (1 - r) + (1 - p) * r))).first()[0]
    assert mean == pytest.approx(1 - r, abs=0.01)
    rows = models.calibrated_subject_risk(spark, sf001).collect()
    assert all((x.risk is None) == (x.status == "unscored") for x in rows)
