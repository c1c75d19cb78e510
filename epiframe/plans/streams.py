"""Streaming queries over the source tables: each runs its stream to completion and returns the sink.

A source table file is streamed as one landed file: the file stream source
lists folders or glob patterns, so a single file is named by a pattern
that matches only itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators.logistic import save_model
from epiframe.plans.models import fit_cohort_model
from epiframe.session import run_folder
from epiframe.sources import current
from epiframe.sources.tables import table_path
from epiframe.streaming import cases, feed, subjects


def single_file_pattern(path: str) -> str:
    """A glob matching exactly ``path`` (its last character as a one-letter class)."""
    return f"{path[:-1]}[{path[-1]}]" if os.path.basename(path) else path


def _source(data_dir: str, table: str) -> str:
    return single_file_pattern(table_path(data_dir, table))


def stream_case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_case_history")
    cases.stream_case_history(spark, _source(data_dir, "case_records"), f"{folder}/history", f"{folder}/checkpoint")
    return cases.read_streamed_history(spark, f"{folder}/history")


def stream_current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_current_cases")
    cases.stream_current_cases(spark, _source(data_dir, "case_records"), f"{folder}/current", f"{folder}/checkpoint")
    return current.read_current(spark, f"{folder}/current")


def stream_daily_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_daily_state_counts")
    cases.stream_current_cases(spark, _source(data_dir, "case_records"), f"{folder}/current", f"{folder}/checkpoint")
    return cases.read_daily_state_counts(spark, f"{folder}/current")


def stream_windowed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_windowed_admissions")
    cases.stream_windowed_admissions(spark, _source(data_dir, "case_records"), f"{folder}/windows", f"{folder}/checkpoint")
    return cases.read_windowed_admissions(spark, f"{folder}/windows")


def stream_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_api_pages")
    feed.stream_api_pages(spark, _source(data_dir, "api_pages"), f"{folder}/out", f"{folder}/checkpoint")
    feed.mismatched_fetches(spark, f"{folder}/out").write.parquet(f"{folder}/mismatched_fetches")
    return feed.read_streamed_feed_rows(spark, f"{folder}/out")


def stream_subject_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the risk model, then score the stream of subjects with the saved copy."""
    folder = run_folder(spark, "stream_subject_scores")
    model, _ = fit_cohort_model(spark, data_dir)
    path = save_model(model, f"{folder}/model")
    subjects.stream_subject_scores(spark, _source(data_dir, "subjects"), path, f"{folder}/scores", f"{folder}/checkpoint")
    return subjects.read_subject_scores(spark, f"{folder}/scores")
