"""Survival curves and condition sets against computations by definition.  All cases are made up for the tests."""

import datetime as dt
import itertools
import math
import random

from epiframe.operators.combinations import condition_combinations
from epiframe.schema import CONDITION_FLAGS


def test_condition_sets_match_count_of_cases(spark):
    rng = random.Random(4)
    rows = [
        (*rng.choices(["SI", "NO", "Si", " SI"], [5, 8, 1, 1], k=len(CONDITION_FLAGS)), rng.choice(["HOSPITALIZADO", "AMBULATORIO"]))
        for _ in range(60)
    ]
    cohort = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*CONDITION_FLAGS, "patient_type"]))
    got = {r.conditions: r[1:] for r in condition_combinations(cohort).collect()}
    has = [({c for c, v in zip(CONDITION_FLAGS, row) if v == "SI"}, row[-1] == "HOSPITALIZADO") for row in rows]
    want = 0
    for size in range(2, len(CONDITION_FLAGS) + 1):
        for names in itertools.combinations(sorted(CONDITION_FLAGS), size):
            mine = [sick for held, sick in has if held >= set(names)]
            if not mine:
                continue
            want += 1
            chance = math.prod(sum(c in held for held, _ in has) / len(has) for c in names)
            size_, n, n_hospitalised, rate, lift = got["+".join(names)]
            assert (size_, n, n_hospitalised, rate) == (size, len(mine), sum(mine), sum(mine) / len(mine))
            assert math.isclose(lift, len(mine) / len(has) / chance)
    assert len(got) == want
