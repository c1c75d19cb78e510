"""The cohort profiling job: every profile figure from one checkpointed cohort.

The cohort (latest version per case, positive, complete) is computed once
and its lineage cut with a reliable checkpoint in the shared checkpoint
folder, so each figure reads the small cohort instead of re-deduplicating
the raw rows, and a lost executor recomputes from the checkpoint.  Each
figure is written as its own table under the run folder; the returned
table indexes them (figure name, rows, path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epiframe.operators import profile as ops
from epiframe.operators.cohort import cohort as build_cohort
from epiframe.schema import AMBULATORY, HOSPITALISED
from epiframe.session import checkpoint_root, run_folder
from epiframe.sources.tables import read_case_records

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("figure", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
    ]
)


def profile_figures(cohort: DataFrame) -> dict[str, DataFrame]:
    """Every figure of the profile, as lazily planned DataFrames over ``cohort``."""
    return {
        "rows_per_outcome": ops.class_counts(cohort),
        "class_balance_ratio": ops.class_balance_ratio(cohort),
        "mean_age_by_outcome": ops.mean_age_by_outcome(cohort),
        "age_density_histogram": ops.age_density_histogram(cohort),
        "age_boxplot_summary": ops.age_boxplot_summary(cohort),
        "sex_outcome_crosstab": ops.crosstab_zero_filled(cohort, "sex", "patient_type", [AMBULATORY, HOSPITALISED]),
        "all_features_outcome_counts": ops.feature_level_counts(cohort),
        "outcome_share_by_level": ops.outcome_share_by_level(cohort),
        "hospitalisation_rate_by_condition": ops.outcome_rate_by_condition(cohort),
        "age_band_outcomes": ops.age_band_outcomes(cohort),
    }


def write_profile(spark: SparkSession, cases: DataFrame, out_dir: str) -> DataFrame:
    checkpoint_root(spark)
    cohort = build_cohort(cases, ["death_date"]).checkpoint(eager=True)
    index = []
    for name, df in profile_figures(cohort).items():
        path = f"{out_dir}/{name}"
        df.coalesce(1).write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, INDEX_SCHEMA)


def cohort_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile over the case records; returns the index of written figures."""
    return write_profile(spark, read_case_records(spark, data_dir), run_folder(spark, "cohort_profile_report"))
