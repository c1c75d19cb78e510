"""The modelling cohort and the checks that decide who enters it.

The cohort is the latest version of each case whose test result is exactly
the positive spelling and whose modelling columns are all filled.  Text is
compared exactly: variants such as ``'Si'`` or ``'NO '`` are ordinary levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.dates import is_valid_day
from epiframe.operators.versions import latest_versions
from epiframe.schema import (
    CASE_COLUMN_NAMES,
    CATEGORICAL_PREDICTORS,
    COHORT_COLUMNS,
    POSITIVE_RESULT,
    REQUIRED_FOR_COHORT,
)


def all_filled(columns: list[str]) -> Column:
    """True when none of ``columns`` is null (or NaN for floating columns)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def positive_cases(latest: DataFrame, result_value: str = POSITIVE_RESULT) -> DataFrame:
    """Keep cases whose result equals ``result_value`` exactly; null results fail."""
    return latest.where(F.col("test_result") == F.lit(result_value))


def complete_cases(df: DataFrame, columns: list[str] = REQUIRED_FOR_COHORT) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (other columns may be null)."""
    return df.na.drop(how="any", subset=columns)


def cohort(
    cases: DataFrame,
    extra_columns: list[str] | None = None,
    positive_only: bool = True,
    required: list[str] = REQUIRED_FOR_COHORT,
) -> DataFrame:
    """Latest version per case, positive result, complete modelling columns.

    Returns the cohort columns plus ``extra_columns`` (for example ``state``
    or ``death_date``); a null in an extra column does not drop the case.
    """
    extra = [c for c in (extra_columns or []) if c not in COHORT_COLUMNS]
    # Judged before the versions of a case meet, so that only the columns a caller reads have to move.
    belongs = all_filled(required)
    if positive_only:
        belongs &= F.col("test_result").eqNullSafe(F.lit(POSITIVE_RESULT))
    latest = latest_versions(cases.withColumn("_belongs", belongs), [*COHORT_COLUMNS, *extra, "_belongs"])
    return latest.where("_belongs").select(*COHORT_COLUMNS, *extra)


def register_cohort_view(df: DataFrame, name: str = "cohort") -> DataFrame:
    """Expose the cohort to SQL under ``name`` and return it unchanged."""
    df.createOrReplaceTempView(name)
    return df


def rows_dropped_by_cleaning(cases: DataFrame) -> DataFrame:
    """Positive cases before and after dropping incomplete rows, in one aggregate."""
    latest = positive_cases(latest_versions(cases, [*REQUIRED_FOR_COHORT, "test_result"]))
    incomplete = ~all_filled(REQUIRED_FOR_COHORT)
    return latest.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(~incomplete).alias("after"),
        F.count_if(incomplete).alias("dropped"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column of ``df``: one aggregate pass, then one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "nulls")


# Failure rules of case rows, as (column name, condition that marks a failure).
def _failure_rules() -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    for c in ["sex", "pregnancy", *CATEGORICAL_PREDICTORS[2:], "patient_type", "test_result"]:
        rules.append((c, F.col(c).isNull()))
    rules.append(("age", F.col("age").isNull() | (F.col("age") < 0) | (F.col("age") > 120)))
    rules.append(("symptom_date", ~is_valid_day("symptom_date")))
    rules.append(("admission_date", F.col("admission_date").isNotNull() & ~is_valid_day("admission_date")))
    rules.append(("death_date", F.col("death_date").isNotNull() & ~is_valid_day("death_date")))
    return rules


def failed_columns(df: DataFrame) -> Column:
    """Array of the names of the columns a case row fails (empty when it passes)."""
    names = [F.when(cond, F.lit(name)) for name, cond in _failure_rules()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def validate_case_rows(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split case rows into (quarantine, passed).

    ``quarantine`` has one row per (input row, failed column) with the row's
    identity columns; ``passed`` keeps the rows that fail nothing, unchanged.
    Both come from one projection, so a caller that writes both scans once
    per write.
    """
    flagged = cases.withColumn("_failed", failed_columns(cases))
    quarantine = flagged.where(F.size("_failed") > 0).select(
        "case_id", "extract_date", "updated_at", F.explode("_failed").alias("failed_column")
    )
    passed = flagged.where(F.size("_failed") == 0).select(*[c for c in cases.columns])
    return quarantine, passed


__all__ = [
    "all_filled",
    "positive_cases",
    "complete_cases",
    "cohort",
    "register_cohort_view",
    "rows_dropped_by_cleaning",
    "null_counts",
    "failed_columns",
    "validate_case_rows",
    "CASE_COLUMN_NAMES",
]
