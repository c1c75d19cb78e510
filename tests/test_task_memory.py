"""Tasks that read a table must not sort it: their memory would grow with its files."""

import datetime as dt

import pytest
from epiframe.operators.cohort import cohort
from epiframe.schema import CASE_SCHEMA


def below_first_shuffle(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan
    return plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_only_columns_that_are_read_move(spark, tmp_path):
    spark.createDataFrame([], CASE_SCHEMA).write.parquet(f"{tmp_path}/cases")
    ids = cohort(spark.read.schema(CASE_SCHEMA).parquet(f"{tmp_path}/cases")).select("case_id")
    plan = ids._jdf.queryExecution().executedPlan().toString()
    above = plan.rsplit("Exchange hashpartitioning", 1)[0]
    assert "diabetes" not in above and "test_result" not in above
