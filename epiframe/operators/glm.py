"""Formula-style binomial GLM: treatment-coded terms, aliasing, estimates and fit statistics.

Terms follow the usual formula convention: an intercept, then for each
categorical one 0/1 term per level except the first in code-point order
(named column followed by level, e.g. ``sexMUJER``), numeric columns as
they are.  A term is aliased when it is an exact linear combination of
earlier non-aliased terms; aliased terms are reported and left out of the
fit.

The cross-product matrix of the terms is one distributed pass (partial
matrices per batch, summed on the executors); the sequential aliasing
check runs on that small matrix.  The fit itself is Spark's ``GeneralizedLinearRegression``
(iteratively reweighted least squares, one distributed pass per
iteration), whose summary gives standard errors, z values and p-values.
As for the risk model, a vanishing ridge term keeps the Newton steps well
posed when a term is perfectly separated (its estimate then stays large and
finite, with a p-value near 1).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations, product
from operator import mul

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.operators.logistic import check_fit, deviances

ALIAS_TOLERANCE = 1e-7
SEPARATION_GUARD = 1e-14


@dataclass
class Term:
    name: str
    expr: Column | None  # None for the intercept


def formula_terms(rows: DataFrame, categorical_then_numeric: list[tuple[str, bool]]) -> list[Term]:
    """Terms in formula order; ``(column, is_categorical)`` pairs give the column order.

    Levels of every categorical are found in one aggregate (bounded by the
    number of levels, not rows).
    """
    cats = [c for c, is_cat in categorical_then_numeric if is_cat]
    levels_row = rows.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cats]).first() if cats else None
    terms = [Term("intercept", None)]
    for c, is_cat in categorical_then_numeric:
        if not is_cat:
            terms.append(Term(c, F.col(c).cast("double")))
            continue
        levels = sorted(levels_row[c], key=lambda s: [ord(ch) for ch in s])
        for lv in levels[1:]:
            terms.append(Term(f"{c}{lv}", (F.col(c) == F.lit(lv)).cast("double")))
    return terms


def parse_formula(formula: str) -> tuple[str, list[tuple[str, ...]]]:
    """Outcome and terms of ``outcome ~ terms``; a term is a tuple of the columns that it multiplies.

    ``+`` adds a term, ``a:b`` is a product and ``a*b`` stands for ``a + b + a:b``.  Main effects come first,
    then products by the number of their columns; repeated terms count once, whatever the order of their columns.
    """
    found: dict[frozenset[str], tuple[str, ...]] = {}
    outcome, terms = formula.split("~")
    for part in terms.split("+"):
        factors = [tuple(c.strip() for c in factor.split(":")) for factor in part.split("*")]
        for n in range(1, len(factors) + 1):
            for chosen in combinations(factors, n):
                term = tuple(dict.fromkeys(chain.from_iterable(chosen)))
                found.setdefault(frozenset(term), term)
    return outcome.strip(), sorted(found.values(), key=len)


def product_terms(rows: DataFrame, products: list[tuple[str, ...]]) -> list[Term]:
    """The intercept and the terms of a parsed formula; text columns are categorical."""
    columns = list(dict.fromkeys(chain.from_iterable(products)))
    is_text = {c: isinstance(rows.schema[c].dataType, T.StringType) for c in columns}
    own = {c: formula_terms(rows.select(c), [(c, is_text[c])])[1:] for c in columns}
    terms = [Term("intercept", None)]
    for factors in products:
        for parts in product(*(own[c] for c in factors)):
            terms.append(Term(":".join(p.name for p in parts), reduce(mul, (p.expr for p in parts))))
    return terms


def cross_products(rows: DataFrame, terms: list[Term], weight: str | None = None) -> np.ndarray:
    """X'X (or X'WX with the row weights in column ``weight``) for the term columns, intercept included.

    One distributed pass: each Arrow batch contributes its partial matrix (a
    NumPy product); the partial matrices are summed by Spark's vector
    ``Summarizer`` with partial aggregation, so one k x k matrix reaches the
    driver.
    """
    k = len(terms)
    cols = [F.lit(1.0) if t.expr is None else t.expr for t in terms]
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    design = rows.select(w.alias("_w"), *[c.cast("double").alias(f"x{i}") for i, c in enumerate(cols)])

    def partial_gram(batches):
        import pandas as pd

        for pdf in batches:
            wts = pdf["_w"].to_numpy(dtype="float64")
            x = pdf.drop(columns=["_w"]).to_numpy(dtype="float64")
            yield pd.DataFrame({"g": [(x.T @ (x * wts[:, None])).ravel().tolist()]})

    partials = design.mapInPandas(partial_gram, "g array<double>")
    total = partials.select(Summarizer.sum(array_to_vector("g")).alias("s")).first()["s"]
    if total is None:
        return np.zeros((k, k))
    return np.asarray(total.toArray()).reshape(k, k)


def covariate_patterns(rows: DataFrame, columns: list[str], outcome: Column) -> DataFrame:
    """Distinct patterns of ``columns`` with the share ``y`` of outcome 1 and the row count ``n``.

    The estimates and their information matrix are the same over patterns
    weighted by ``n`` as over the rows, and the pattern table is bounded by the
    distinct covariate values rather than the row count.
    """
    return rows.groupBy(*columns).agg(F.avg(outcome.cast("double")).alias("y"), F.count(F.lit(1)).cast("double").alias("n"))


def aliased_positions(gram: np.ndarray, tol: float = ALIAS_TOLERANCE) -> list[int]:
    """Positions of terms that are linear combinations of earlier kept terms.

    Sequential Gram-Schmidt on the cross-product matrix: the residual sum of
    squares of term j after projection on the kept terms, relative to its own
    sum of squares.
    """
    kept: list[int] = []
    aliased: list[int] = []
    for j in range(gram.shape[0]):
        own = gram[j, j]
        if own <= 0:
            aliased.append(j)
            continue
        if kept:
            g_kk = gram[np.ix_(kept, kept)]
            g_kj = gram[kept, j]
            coef = np.linalg.solve(g_kk, g_kj)
            resid = own - g_kj @ coef
        else:
            resid = own
        if resid <= tol * own:
            aliased.append(j)
        else:
            kept.append(j)
    return aliased


def fit_binomial_glm(patterns: DataFrame, terms: list[Term], aliased: list[int]):
    """Fit the GLM on the non-aliased terms over weighted patterns; returns (model, kept term indices, (residual, null) deviance).

    ``patterns`` holds the share ``y`` of outcome 1 and the row count ``n`` of each pattern.
    """
    kept = [i for i, t in enumerate(terms) if t.expr is not None and i not in aliased]
    data = patterns.select("y", "n", *[terms[i].expr.alias(f"t{i}") for i in kept])
    assembled = VectorAssembler(inputCols=[f"t{i}" for i in kept], outputCol="x").transform(data)
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="x", labelCol="y", weightCol="n", fitIntercept=True,
        maxIter=25, tol=1e-10, regParam=SEPARATION_GUARD,
    )
    try:
        model = glm.fit(assembled)
        deviance = deviances(model.transform(assembled), "y", "prediction", "n")
    finally:
        assembled.unpersist()
    check_fit(*deviance)
    return model, kept, deviance


def glm_summary_rows(spark: SparkSession, model, terms: list[Term], kept: list[int], aliased: list[int]) -> DataFrame:
    """(term, estimate, std_error, z_value, p_value, aliased) per term, intercept first."""
    s = model.summary
    se, z, p = s.coefficientStandardErrors, s.tValues, s.pValues
    coef = model.coefficients.toArray().tolist()
    stats = {0: (float(model.intercept), se[-1], z[-1], p[-1])}
    for pos, i in enumerate(kept):
        stats[i] = (float(coef[pos]), se[pos], z[pos], p[pos])
    rows = []
    for i, t in enumerate(terms):
        if i in aliased:
            rows.append((t.name, None, None, None, None, True))
        else:
            e, a, b, c = stats[i]
            rows.append((t.name, e, float(a), float(b), float(c), False))
    schema = T.StructType(
        [
            T.StructField("term", T.StringType(), False),
            T.StructField("estimate", T.DoubleType(), True),
            T.StructField("std_error", T.DoubleType(), True),
            T.StructField("z_value", T.DoubleType(), True),
            T.StructField("p_value", T.DoubleType(), True),
            T.StructField("aliased", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def glm_fit_statistics(spark: SparkSession, deviance: tuple[float, float], n: int, k: int) -> DataFrame:
    """(n, null_deviance, residual_deviance, df_null, df_residual, aic) with k non-aliased terms."""
    dev, null = deviance
    row = [(int(n), null, dev, int(n - 1), int(n - k), dev + 2 * k)]
    schema = T.StructType(
        [
            T.StructField("n", T.LongType(), False),
            T.StructField("null_deviance", T.DoubleType(), True),
            T.StructField("residual_deviance", T.DoubleType(), True),
            T.StructField("df_null", T.LongType(), False),
            T.StructField("df_residual", T.LongType(), False),
            T.StructField("aic", T.DoubleType(), True),
        ]
    )
    return spark.createDataFrame(row, schema)
