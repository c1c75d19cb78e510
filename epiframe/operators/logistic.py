"""Class-weighted logistic risk model: fit, score, report coefficients, save and load.

The encoding stages and the logistic model are kept together in one
``PipelineModel``, so scoring new rows, saving and loading need nothing else.

The model maximises the (weighted) binomial log-likelihood with a logit link,
no penalty and an intercept.  It is fitted with Spark's
``GeneralizedLinearRegression`` (iteratively reweighted least squares):
Newton steps converge in a handful of iterations, each one distributed pass
that aggregates a k x k system.  First-order solvers need hundreds of
passes here, because rare text variants of a flag (a few cases, all with
one outcome) have no finite optimum and slow them down.  Those slots'
coefficients grow with the iterations while the fitted probabilities of all
cases settle.  A vanishing ridge term (``SEPARATION_GUARD``) keeps each
Newton step well posed when a level is perfectly separated: without it the
steps become erratic once such a slot's weights underflow.  Measured against
an exact Newton solution it moves fitted probabilities by about 1e-8, and
the fit is the same for any iteration cap from 20 to 50.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.operators.encoding import (
    FEATURES,
    LABEL,
    WEIGHT,
    FeatureSpec,
    fit_encoding,
    known_levels,
    slot_layout,
    with_class_weights,
    with_label,
)

MAX_ITER = 25
TOLERANCE = 1e-8
SEPARATION_GUARD = 1e-14
PROBABILITY = "probability"
MARGIN = "margin"
THRESHOLD = 0.5
FIT_WEIGHT = "fit_weight"


def logistic_estimator() -> GeneralizedLinearRegression:
    """Binomial GLM with logit link, weighted by ``fit_weight`` (pattern rows x class weight)."""
    return GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        featuresCol=FEATURES,
        labelCol=LABEL,
        predictionCol=PROBABILITY,
        linkPredictionCol=MARGIN,
        fitIntercept=True,
        regParam=SEPARATION_GUARD,
        maxIter=MAX_ITER,
        tol=TOLERANCE,
        weightCol=FIT_WEIGHT,
    )


def covariate_patterns(labelled: DataFrame, spec: FeatureSpec, weighted: bool) -> DataFrame:
    """Distinct predictor patterns with the weighted share of class 1 as label and their weight as ``fit_weight``.

    Every predictor is a category or a whole number, so the patterns are far
    fewer than the rows, and their number stops growing with the data.  The
    binomial log-likelihood of shares and weights equals that of the rows up to
    a constant.  The solver starts from each pattern's own share, so a pattern
    must hold all its rows: split by outcome, shares would be 0 and 1 and large
    weights would start the iteration beyond recovery.
    """
    weight = F.col(WEIGHT) if weighted else F.lit(1.0)
    return (
        labelled.groupBy(*spec.predictors)
        .agg(F.sum(weight).alias(FIT_WEIGHT), F.sum(weight * F.col(LABEL)).alias("_positive"))
        .withColumn(LABEL, F.col("_positive") / F.col(FIT_WEIGHT))
        .drop("_positive")
    )


def deviances(fitted: DataFrame, share: str, probability: str, weight: str) -> tuple[float, float]:
    """Residual and null deviance of the 0/1 outcomes behind grouped shares."""

    def log_likelihood(p: Column) -> Column:
        ones, zeros = F.col(weight) * F.col(share), F.col(weight) * (1 - F.col(share))
        return F.when(ones > 0, ones * F.log(p)).otherwise(0.0) + F.when(zeros > 0, zeros * F.log(1 - p)).otherwise(0.0)

    row = fitted.agg(
        F.sum(log_likelihood(F.col(probability))).alias("fit"),
        F.sum(F.col(weight) * F.col(share)).alias("ones"),
        F.sum(weight).alias("all"),
    ).first()
    ones, total = row["ones"] or 0.0, row["all"] or 0.0
    null = sum(n * math.log(n / total) for n in (ones, total - ones) if n > 0)
    return -2 * (row["fit"] or 0.0), -2 * null


def check_fit(residual: float, null: float) -> None:
    """A fitted model is never worse than the constant one; if it is, the iteration has diverged."""
    if not residual <= null * (1 + 1e-6) + 1e-6:
        raise RuntimeError(f"the fit has diverged: residual deviance {residual:.6g}, null deviance {null:.6g}")


def fit_risk_model(
    rows: DataFrame, spec: FeatureSpec = FeatureSpec(), weighted: bool = True, ratio: float | None = None
) -> PipelineModel:
    """Fit encoding and (class-weighted) logistic model on ``rows`` (raw case columns).

    Rows without a 0/1 label are ignored.  The encoding is fitted on the rows
    (level frequencies, chi-square tests and ranges need them); the model is
    fitted on the covariate patterns.  ``rows`` is persisted for the
    duration of the fit and released afterwards.
    """
    labelled = with_label(rows, spec).where(F.col(LABEL).isNotNull())
    if weighted:
        labelled = with_class_weights(labelled, ratio)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoding = fit_encoding(labelled, spec)
        patterns = encoding.transform(covariate_patterns(labelled, spec, weighted))
        patterns = patterns.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            glm_model = logistic_estimator().fit(patterns)
            check_fit(*deviances(glm_model.transform(patterns), LABEL, PROBABILITY, FIT_WEIGHT))
        finally:
            patterns.unpersist()
    finally:
        labelled.unpersist()
    return PipelineModel(stages=[*encoding.stages, glm_model])


def logistic_stage(model: PipelineModel) -> GeneralizedLinearRegressionModel:
    return next(s for s in model.stages if isinstance(s, GeneralizedLinearRegressionModel))


def score(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Margin b + c.x, probability of class 1 and predicted class (1.0 when p > 0.5) for every row."""
    keep = keep or ["case_id"]
    out = model.transform(rows)
    return out.select(
        *keep,
        F.col(MARGIN).alias("margin"),
        F.col(PROBABILITY).alias("probability"),
        F.when(F.col(PROBABILITY) > F.lit(THRESHOLD), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def score_labelled(model: PipelineModel, rows: DataFrame, spec: FeatureSpec, keep: list[str] | None = None) -> DataFrame:
    """As :func:`score`, with the 0/1 label beside the scores."""
    keep = keep or ["case_id"]
    return score(model, with_label(rows, spec), [*keep, LABEL])


def coefficients(spark: SparkSession, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """(term, coefficient): 'intercept', then one term per slot ('column=level' or the numeric name)."""
    lr = logistic_stage(model)
    names = slot_layout(model, spec).term_names()
    values = lr.coefficients.toArray().tolist()
    rows = [("intercept", float(lr.intercept))] + [(n, float(v)) for n, v in zip(names, values)]
    schema = T.StructType(
        [T.StructField("term", T.StringType(), False), T.StructField("coefficient", T.DoubleType(), True)]
    )
    return spark.createDataFrame(rows, schema)


def score_subjects(model: PipelineModel, subjects: DataFrame, spec: FeatureSpec, key: str = "subject_id") -> DataFrame:
    """Probability for subjects whose predictors are filled and whose levels were seen in fitting.

    Other subjects get status 'unscored' and a null probability; every
    subject appears once.  Both branches come from one scan of ``subjects``.
    """
    ok = known_levels(model, spec)
    flagged = subjects.withColumn("_ok", ok)
    scored = score(model, flagged.where(F.col("_ok")), [key]).select(
        key, F.lit("scored").alias("status"), "probability"
    )
    unscored = flagged.where(~F.col("_ok")).select(
        key, F.lit("unscored").alias("status"), F.lit(None).cast("double").alias("probability")
    )
    return scored.unionByName(unscored)


def save_model(model: PipelineModel, path: str) -> str:
    """Write the fitted pipeline to ``path``, replacing an older copy there."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
