"""Profiling queries over the positive cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.functions.dates import parse_day
from epiframe.operators import combinations
from epiframe.operators import profile as ops
from epiframe.operators.age_summaries import age_quartiles, daily_age_summaries, months_and_whole
from epiframe.plans.cohort import load_cohort, positive_latest
from epiframe.schema import AMBULATORY, HOSPITALISED
from epiframe.session import run_folder
from epiframe.sources.tables import read_case_records


def rows_per_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.class_counts(load_cohort(spark, data_dir))


def class_balance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.class_balance_ratio(load_cohort(spark, data_dir))


def mean_age_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mean_age_by_outcome(load_cohort(spark, data_dir))


def age_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.age_density_histogram(load_cohort(spark, data_dir))


def age_boxplot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.age_boxplot_summary(load_cohort(spark, data_dir))


def approx_age_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_age_quartiles(load_cohort(spark, data_dir))


def feature_outcome_pivot(spark: SparkSession, data_dir: str, feature: str = "diabetes") -> DataFrame:
    return ops.feature_outcome_pivot(load_cohort(spark, data_dir), feature)


def all_features_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feature_level_counts(load_cohort(spark, data_dir))


def sex_outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.crosstab_zero_filled(load_cohort(spark, data_dir), "sex", "patient_type", [AMBULATORY, HOSPITALISED])


def outcome_share_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.outcome_share_by_level(load_cohort(spark, data_dir))


def hospitalisation_rate_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.outcome_rate_by_condition(load_cohort(spark, data_dir))


def condition_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.outcome_rate_by_condition_and_group(load_cohort(spark, data_dir, ["state"]), "state")


def age_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.age_band_outcomes(load_cohort(spark, data_dir, ["death_date"]))


def outcome_rate_by_age_band_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.outcome_rates_by_band_and(load_cohort(spark, data_dir, ["death_date"]), "sex")


def age_adjusted_state_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.age_adjusted_outcomes(load_cohort(spark, data_dir, ["death_date", "state"]), "state")


def rows_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_by(positive_latest(spark, data_dir, ["state"]), "state")


def approx_distinct_cases_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_by(read_case_records(spark, data_dir), "state", "case_id")



def age_quartiles_by_period(spark: SparkSession, data_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Age quartiles per outcome class for ranges of onset days, from written daily summaries alone.

    By default: every calendar month with cases, and the whole span.
    """
    cohort = load_cohort(spark, data_dir, ["symptom_date"]).withColumn("day", parse_day("symptom_date"))
    summaries, path = daily_age_summaries(cohort), f"{run_folder(spark, 'age_summaries')}/days"
    summaries.write.parquet(path)
    summaries = spark.read.schema(summaries.schema).parquet(path)
    return age_quartiles(summaries, months_and_whole(summaries) if ranges is None else ranges)


def condition_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions that positive cases have together, and how often such cases are hospitalised."""
    return combinations.condition_combinations(load_cohort(spark, data_dir))
