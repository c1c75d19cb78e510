"""Paired AUROC tests, age summaries, formula models and the scoring of arriving subjects, against
computations by definition.  All cases and scores are made up for the tests."""

import datetime as dt
import os
import random
import subprocess
import sys

import numpy as np
import pytest

from epiframe.operators import glm
from epiframe.operators.age_summaries import age_quartiles, daily_age_summaries, months_and_whole
from epiframe.operators.logistic import save_model, score_subjects
from epiframe.plans import models
from epiframe.streaming.subjects import read_subject_scores, stream_subject_scores
from tests.test_models import newton_logistic


def outranked(x, others):
    return np.array([np.mean((others < v) + (others == v) / 2) for v in x])


def test_age_quartiles_stay_within_the_rank_error(spark):
    rng = random.Random(1)
    cases = [(dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(70)), rng.choice("ab"), int(rng.gauss(40, 900))) for _ in range(30_000)]
    cases += [(None, "a", 4), (dt.date(2020, 1, 3), "a", None)]
    summaries = daily_age_summaries(spark.createDataFrame(cases, "day date, patient_type string, age int"))
    ranges = months_and_whole(summaries).union(spark.createDataFrame([(dt.date(2021, 1, 1), dt.date(2021, 1, 2))], "a date, b date"))
    rows = age_quartiles(summaries, ranges).collect()
    assert len(rows) == 8
    for r in rows:
        ages = np.array([a for d, t, a in cases if d and a is not None and r.first_day <= d <= r.last_day and t == r.patient_type])
        assert r.n == len(ages)
        for p, age in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert (ages == age).any() and (ages < age).sum() <= (p + 0.01) * r.n and (ages <= age).sum() >= (p - 0.01) * r.n


def test_formulas():
    assert glm.parse_formula("y ~ a * b + b:a + c + a") == ("y", [("a",), ("b",), ("c",), ("a", "b")])
    assert glm.parse_formula("y~a*b*c")[1] == [("a",), ("b",), ("c",), ("a", "b"), ("a", "c"), ("b", "c"), ("a", "b", "c")]


def test_interactions_match_newton(spark):
    rng = np.random.default_rng(0)
    n = 4000
    sex, state, age = rng.choice(["F", "M"], n), rng.choice(["p", "q", "r"], n), rng.integers(20, 60, n)
    odds = -2 + 0.03 * age + (sex == "M") * (0.5 - 0.02 * age) + 0.4 * (state == "q")
    y = rng.random(n) < 1 / (1 + np.exp(-odds))
    day = dt.datetime(2021, 1, 1)
    rows = [(k, day.date(), day, str(sex[k]), str(state[k]), int(age[k]), "yes" if y[k] else "no") for k in range(n)]
    cases = spark.createDataFrame(rows, "case_id long, extract_date date, updated_at timestamp, sex string, state string, age int, outcome string")
    got = {r.term: r for r in models.formula_model(cases, "outcome ~ sex * age + state", "yes").collect()}
    assert list(got) == ["intercept", "sexM", "age", "stateq", "stater", "sexM:age"]
    m = (sex == "M").astype(float)
    x = np.column_stack([m, age, state == "q", state == "r", m * age]).astype(float)
    want = newton_logistic(x, y.astype(float), np.ones(n))
    assert [r.estimate for r in got.values()] == pytest.approx(list(want), rel=1e-4)
