"""Version queries over the raw case rows: de-duplication, current table, as-of view, lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_day
from epiframe.operators import versions as ops
from epiframe.sources.tables import read_case_records

DEFAULT_AS_OF_DAY = dt.date(2020, 10, 1)


def dedupe_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_versions(read_case_records(spark, data_dir))


def upsert_current_cases_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table from one aggregate over every case row."""
    return ops.current_cases(read_case_records(spark, data_dir))


# Runs of the extract-by-extract merge: the first covers all but this many extract days.
LATER_MERGES = 2


def upsert_current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracts into a persistent current table run by run, then read it.

    The first run merges every extract up to a day near the end; each later
    run merges the next extract day; the last day is then merged again, which
    must leave the table unchanged.
    """
    from epiframe.session import run_folder
    from epiframe.sources import current

    cases = read_case_records(spark, data_dir)
    days = sorted(r[0] for r in cases.select("extract_date").distinct().collect())
    table = f"{run_folder(spark, 'current_cases')}/current"
    for day in days[-(LATER_MERGES + 1):]:
        current.merge_new_extracts(spark, cases, table, day)
    if days:
        current.remerge_extract(spark, cases, table, days[-1])
    return current.read_current(spark, table)


def cases_as_of_date(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_AS_OF_DAY) -> DataFrame:
    return ops.cases_as_of(read_case_records(spark, data_dir), day)


def case_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each new version of a case changed."""
    return ops.change_log(read_case_records(spark, data_dir))


def late_rows_per_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_rows_per_extract(read_case_records(spark, data_dir))


def history_partition_counts_of(history: DataFrame) -> DataFrame:
    """Rows and distinct cases per extract-date partition (a two-level aggregate, no distinct set shuffled twice)."""
    per_case = history.groupBy("extract_date", "case_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_case.groupBy("extract_date").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("cases")
    )


def history_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_partition_counts_of(read_case_records(spark, data_dir))


def parse_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of each version, read strictly from their texts."""
    versions = ops.dedupe_versions(
        read_case_records(spark, data_dir).select(
            "case_id", "updated_at", "extract_date", "symptom_date", "admission_date", "death_date"
        )
    )
    return versions.select(
        "case_id",
        "updated_at",
        parse_day("symptom_date").alias("symptom_day"),
        parse_day("admission_date").alias("admission_day"),
        parse_day("death_date").alias("death_day"),
    )
