"""Streaming jobs: final results equal the batch definitions, whatever the batching,
arrival order and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epiframe.plans import streams
from epiframe.plans.sql import load_sql
from epiframe.sources import current
from epiframe.sources.tables import read_api_pages, read_case_records
from epiframe.streaming import cases, feed
from tests.conftest import assert_same_rows, duckdb_tables


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """sf0.001 case rows landed as one Parquet folder per extract month, newest months first on disk."""
    root = tempfile.mkdtemp(prefix="landing-")
    rows = read_case_records(spark, sf0001).withColumn("_m", F.date_format("extract_date", "yyyy-MM"))
    months = sorted((r["_m"] for r in rows.select("_m").distinct().collect()), reverse=True)
    for i, m in enumerate(months):
        rows.where(F.col("_m") == m).drop("_m").coalesce(1).write.parquet(f"{root}/in/{i:03d}-{m}")
    return root, len(months)


def _run_twice(job, spark, root, name):
    """Run ``job`` on the first half of the landed folders, then again on all of them (a restart)."""
    src = f"{root}/src-{name}"
    os.makedirs(src)
    folders = sorted(os.listdir(f"{root}/in"))
    half = len(folders) // 2
    for f in folders[:half]:
        os.symlink(f"{root}/in/{f}", f"{src}/{f}")
    out, ck = f"{root}/out-{name}", f"{root}/ck-{name}"
    job(spark, f"{src}/*", out, ck, max_files=3)
    for f in folders[half:]:
        os.symlink(f"{root}/in/{f}", f"{src}/{f}")
    job(spark, f"{src}/*", out, ck, max_files=3)
    job(spark, f"{src}/*", out, ck, max_files=3)
    return out


def test_history_stream_restarts_exactly_once(spark, sf0001, landed):
    root, _ = landed
    out = _run_twice(cases.stream_case_history, spark, root, "history")
    assert_same_rows(cases.read_streamed_history(spark, out), duckdb_tables(sf0001), load_sql("stream_case_history"))


def test_current_cases_stream_matches_batch_upsert(spark, sf0001, landed):
    root, _ = landed
    out = _run_twice(cases.stream_current_cases, spark, root, "current")
    assert_same_rows(current.read_current(spark, out), duckdb_tables(sf0001), load_sql("upsert_current_cases"))
    # Counts follow the newest version of each case, so results that changed later are corrected.
    assert_same_rows(
        cases.read_daily_state_counts(spark, out), duckdb_tables(sf0001), load_sql("stream_daily_state_counts")
    )


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_registered_streams_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    con = duckdb_tables(data_dir)
    assert_same_rows(streams.stream_case_history(spark, data_dir), con, load_sql("stream_case_history"))
    assert_same_rows(streams.stream_current_cases(spark, data_dir), con, load_sql("upsert_current_cases"))
    assert_same_rows(streams.stream_api_pages(spark, data_dir), con, load_sql("ingest_api_pages"))
    assert_same_rows(streams.stream_daily_state_counts(spark, data_dir), con, load_sql("stream_daily_state_counts"))
    assert_same_rows(streams.stream_windowed_admissions(spark, data_dir), con, load_sql("stream_windowed_admissions"))


def test_feed_stream_reports_incomplete_fetches(spark, sf001):
    root = tempfile.mkdtemp(prefix="feed-")
    pages = read_api_pages(spark, sf001)
    for r in pages.select("page_id").collect():
        pages.where(F.col("page_id") == r["page_id"]).write.parquet(f"{root}/in/{r['page_id']}")
    feed.stream_api_pages(spark, f"{root}/in/*", f"{root}/out", f"{root}/ck", max_files=1)
    feed.stream_api_pages(spark, f"{root}/in/*", f"{root}/out", f"{root}/ck", max_files=1)
    rows = feed.read_streamed_feed_rows(spark, f"{root}/out")
    assert_same_rows(rows, duckdb_tables(sf001), load_sql("ingest_api_pages"))
    bad = {r["fetch_id"] for r in feed.mismatched_fetches(spark, f"{root}/out").collect()}
    expected = {
        r[0]
        for r in duckdb_tables(sf001).sql(
            "SELECT fetch_id FROM (" + load_sql("api_nhits_reconciliation") + ") WHERE NOT complete"
        ).fetchall()
    }
    assert bad == expected
