"""Cohort queries: the cleaned positive cohort and its cleaning counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import cohort as ops
from epiframe.operators.versions import latest_versions
from epiframe.schema import COHORT_COLUMNS
from epiframe.sources.tables import read_case_records

PREVIEW_ROWS = 20


def load_cohort(spark: SparkSession, data_dir: str, extra_columns: list[str] | None = None) -> DataFrame:
    """Latest version per case, positive, complete modelling columns."""
    return ops.cohort(read_case_records(spark, data_dir), extra_columns)


def positive_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned positive cohort, one row per case, registered as the SQL view ``cohort``."""
    return ops.register_cohort_view(load_cohort(spark, data_dir), "cohort")


def rows_dropped_by_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive cases before and after dropping incomplete rows."""
    return ops.rows_dropped_by_cleaning(read_case_records(spark, data_dir))


def null_counts_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in every column of the raw case rows (repeats included)."""
    return ops.null_counts(read_case_records(spark, data_dir))


def cohort_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` cohort cases with the smallest case_id, in case order (a top-k, not a sort)."""
    return load_cohort(spark, data_dir).orderBy("case_id").limit(n).select(*COHORT_COLUMNS)


def positive_latest(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Latest version per case with a positive result, no other cleaning."""
    latest = latest_versions(read_case_records(spark, data_dir), [*columns, "test_result"])
    return ops.positive_cases(latest).select("case_id", *[c for c in columns if c != "case_id"])


def validate_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows (one per case row and failed column), written to a side table beside the passing rows."""
    from epiframe.session import run_folder

    quarantine, _ = split_valid_rows(spark, data_dir, run_folder(spark, "validate_case_rows"))
    return quarantine


def split_valid_rows(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write quarantined rows to ``out_dir/quarantine`` and passing rows to ``out_dir/valid``."""
    quarantine, passed = ops.validate_case_rows(read_case_records(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    # One task per extract day, so each day's partition is written as one file, not one per task.
    passed.repartition("extract_date").write.mode("overwrite").partitionBy("extract_date").parquet(f"{out_dir}/valid")
    return spark.read.parquet(f"{out_dir}/quarantine"), spark.read.parquet(f"{out_dir}/valid")
