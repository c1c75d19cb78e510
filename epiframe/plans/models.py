"""Model queries: the weighted risk model on the cohort, its coefficients, scoring and persistence,
and the formula-style binomial GLM."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import glm
from epiframe.operators import logistic as lr
from epiframe.operators.cohort import complete_cases
from epiframe.operators.encoding import FeatureSpec, label_column
from epiframe.operators.profile import class_balance_ratio
from epiframe.operators.versions import latest_versions
from epiframe.plans.cohort import load_cohort
from epiframe.schema import CONDITION_FLAGS, HOSPITALISED, REQUIRED_FOR_COHORT
from epiframe.session import run_folder
from epiframe.sources.tables import read_case_records, read_subjects

RISK_SPEC = FeatureSpec()
# Without pregnancy: 'NO APLICA' mirrors sex, so the full model's coefficients are not unique.
IDENTIFIABLE_SPEC = FeatureSpec(categorical=("sex", *CONDITION_FLAGS))

# Formula order of the binomial GLM: (column, is categorical).
GLM_TERMS = [("sex", True), ("age", False), ("pregnancy", True), *[(c, True) for c in CONDITION_FLAGS]]


def fit_cohort_model(spark: SparkSession, data_dir: str, spec: FeatureSpec = RISK_SPEC, weighted: bool = True):
    """Fit the risk model on the positive cohort; returns (model, persisted cohort)."""
    cohort = load_cohort(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return lr.fit_risk_model(cohort, spec, weighted), cohort


def scored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort case with label, margin, probability and prediction of the weighted model."""
    model, cohort = fit_cohort_model(spark, data_dir)
    return lr.score_labelled(model, cohort, RISK_SPEC)


def batch_score_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_cohort(spark, data_dir).select("case_id", "margin", "probability", "prediction")


def weighted_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit_cohort_model(spark, data_dir, IDENTIFIABLE_SPEC, weighted=True)
    return lr.coefficients(spark, model, IDENTIFIABLE_SPEC)


def unweighted_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit_cohort_model(spark, data_dir, IDENTIFIABLE_SPEC, weighted=False)
    return lr.coefficients(spark, model, IDENTIFIABLE_SPEC)


def score_new_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit_cohort_model(spark, data_dir)
    return lr.score_subjects(model, read_subjects(spark, data_dir), RISK_SPEC)


def unweighted_risk(probability: Column, ratio: float) -> Column:
    """Take out of a probability what class weights ``ratio`` and 1 - ``ratio`` add to the log-odds."""
    return probability * (1 - ratio) / (probability * (1 - ratio) + (1 - probability) * ratio)


def calibrated_subject_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of new subjects with the shift removed that class weights put into the intercept."""
    model, cohort = fit_cohort_model(spark, data_dir)
    r = class_balance_ratio(cohort).first()["ratio"]
    risk = unweighted_risk(F.col("probability"), r)
    return lr.score_subjects(model, read_subjects(spark, data_dir), RISK_SPEC).select(
        "subject_id", "status", risk.alias("risk")
    )


def persist_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cohort with the fitted model and with a saved-and-reloaded copy of it."""
    model, cohort = fit_cohort_model(spark, data_dir)
    path = lr.save_model(model, f"{run_folder(spark, 'risk_model')}/model")
    loaded = PipelineModel.load(path)
    before = lr.score(model, cohort).select("case_id", "probability")
    after = lr.score(loaded, cohort).select("case_id", F.col("probability").alias("loaded_probability"))
    return before.join(after, "case_id")


def glm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per case, any result, complete modelling columns."""
    latest = latest_versions(read_case_records(spark, data_dir), REQUIRED_FOR_COHORT)
    return complete_cases(latest, REQUIRED_FOR_COHORT)


def _glm_setup(spark: SparkSession, data_dir: str):
    """Covariate patterns of the complete rows (cached), formula terms and aliased positions."""
    outcome = F.coalesce(label_column(RISK_SPEC), F.lit(0.0))
    columns = [c for c, _ in GLM_TERMS]
    patterns = glm.covariate_patterns(glm_rows(spark, data_dir), columns, outcome)
    patterns = patterns.persist(StorageLevel.MEMORY_AND_DISK)
    terms = glm.formula_terms(patterns, GLM_TERMS)
    aliased = glm.aliased_positions(glm.cross_products(patterns, terms, "n"))
    return patterns, terms, aliased


def aliased_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    _, terms, aliased = _glm_setup(spark, data_dir)
    rows = [(terms[i].name, i) for i in aliased]
    return spark.createDataFrame(rows, "term string, position int")


def _fit_glm(spark: SparkSession, data_dir: str):
    patterns, terms, aliased = _glm_setup(spark, data_dir)
    model, kept, deviance = glm.fit_binomial_glm(patterns, terms, aliased)
    return patterns, terms, aliased, model, kept, deviance


def binomial_glm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, terms, aliased, model, kept, _ = _fit_glm(spark, data_dir)
    return glm.glm_summary_rows(spark, model, terms, kept, aliased)


def glm_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    patterns, _, _, _, kept, deviance = _fit_glm(spark, data_dir)
    n = int(patterns.agg(F.sum("n")).first()[0] or 0)
    return glm.glm_fit_statistics(spark, deviance, n, len(kept) + 1)


def fit_formula_model(spark: SparkSession, data_dir: str, formula: str = "patient_type ~ sex * age") -> DataFrame:
    """Fit hospitalisation, or another outcome text, on any formula over the case columns.

    Uses the latest version of every case, whatever its result, that has all columns of the formula.
    """
    return formula_model(read_case_records(spark, data_dir), formula)


def formula_model(cases: DataFrame, formula: str, positive: str = HOSPITALISED) -> DataFrame:
    """One row per term with estimate, standard error, z and p value; the outcome is 1 where it equals ``positive``."""
    outcome, products = glm.parse_formula(formula)
    predictors = list(dict.fromkeys(c for term in products for c in term))
    rows = complete_cases(latest_versions(cases, [outcome, *predictors]), [outcome, *predictors])
    patterns = glm.covariate_patterns(rows, predictors, F.col(outcome) == F.lit(positive)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        terms = glm.product_terms(patterns, products)
        aliased = glm.aliased_positions(glm.cross_products(patterns, terms, "n"))
        model, kept, _ = glm.fit_binomial_glm(patterns, terms, aliased)
        return glm.glm_summary_rows(cases.sparkSession, model, terms, kept, aliased)
    finally:
        patterns.unpersist()
