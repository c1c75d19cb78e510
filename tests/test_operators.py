"""Operator tests on small rows built here, including odd rows (ties, one class, nulls, variants).

Every row in this module is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_day, utc_day, week_start
from epiframe.operators import profile
from epiframe.operators.versions import current_cases
from epiframe.sources import current
from epiframe.sources.tables import read_case_extract_csv, read_case_records, write_case_extract_csv


def brute_roc(scores):
    """(threshold, fpr, tpr) points by direct counting over distinct thresholds."""
    P = sum(1 for _, y in scores if y == 1)
    N = len(scores) - P
    pts = [(None, 0.0, 0.0)]
    for t in sorted({s for s, _ in scores}, reverse=True):
        tp = sum(1 for s, y in scores if s >= t and y == 1)
        fp = sum(1 for s, y in scores if s >= t and y == 0)
        pts.append((t, fp / N if N else None, tp / P if P else None))
    return pts


def brute_auc(scores):
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.7, 1), (0.5, 0), (0.5, 0), (0.5, 1), (0.2, 0), (0.1, 0), (0.1, 1)]


def test_strict_date_parsing(spark):
    texts = ["2020-02-29", "2021-02-29", "05/03/2020", "5/3/2020", " 2020-03-05", "2020-3-05", None, "31/04/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [dt.date(2020, 2, 29), None, dt.date(2020, 3, 5), None, None, None, None, None]
    d = spark.createDataFrame([(dt.date(2020, 3, 1),), (dt.date(2020, 3, 2),), (dt.date(2020, 3, 8),)], "d date")
    assert [r[0] for r in d.select(week_start("d")).collect()] == [dt.date(2020, 2, 24), dt.date(2020, 3, 2), dt.date(2020, 3, 2)]
    ts = spark.createDataFrame([(dt.datetime(2020, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert ts.select(utc_day("ts")).first()[0] == dt.date(2020, 3, 1)


def test_histogram_handles_constant_age_and_maximum(spark):
    rows = [(40, "AMBULATORIO")] * 3 + [(20, "HOSPITALIZADO"), (30, "HOSPITALIZADO"), (120, "HOSPITALIZADO")]
    cohort = spark.createDataFrame(rows, "age int, patient_type string")
    h = {(r["group_name"], r["bin"]): r for r in profile.age_density_histogram(cohort).collect()}
    assert h[("AMBULATORIO", 0)]["n"] == 3 and h[("AMBULATORIO", 0)]["density"] is None
    assert h[("HOSPITALIZADO", 9)]["n"] == 1 and h[("HOSPITALIZADO", 9)]["upper"] == 120.0
    for g in ("ALL", "HOSPITALIZADO"):
        total = sum(h[(g, b)]["density"] * (h[(g, b)]["upper"] - h[(g, b)]["lower"]) for b in range(10))
        assert math.isclose(total, 1.0)


def test_rate_is_null_when_nobody_is_exposed(spark):
    cohort = spark.createDataFrame([("NO", "NO", "AMBULATORIO")], "pregnancy string, diabetes string, patient_type string")
    rates = {r["condition"]: r for r in profile.outcome_rate_by_condition(cohort, ["pregnancy", "diabetes"]).collect()}
    assert rates["diabetes"]["n_exposed"] == 0 and rates["diabetes"]["rate"] is None


def _rows(df):
    return sorted(map(lambda r: tuple(tuple(x) if isinstance(x, list) else x for x in r), df.collect()), key=repr)


def test_current_table_merge_is_order_free_and_idempotent(spark, sf0001):
    cases = read_case_records(spark, sf0001)
    early = cases.where(F.col("extract_date") < F.lit(dt.date(2020, 9, 1)))
    late = cases.where(F.col("extract_date") >= F.lit(dt.date(2020, 9, 1)))
    whole = current.extract_state(cases)
    forward = current.merge_states(current.extract_state(early), current.extract_state(late))
    backward = current.merge_states(current.extract_state(late), current.extract_state(early))
    again = current.merge_states(forward, current.extract_state(late))
    assert _rows(whole) == _rows(forward) == _rows(backward) == _rows(again)


def test_current_table_resumes_after_the_last_snapshot(spark, sf0001):
    cases = read_case_records(spark, sf0001)
    days = sorted(r[0] for r in cases.select("extract_date").distinct().collect())
    table = tempfile.mkdtemp(prefix="current-") + "/t"
    assert current.merge_new_extracts(spark, cases, table, days[-3]) == days[-3]
    assert current.merge_new_extracts(spark, cases, table, days[-3]) is None
    assert current.merge_new_extracts(spark, cases, table, days[-1]) == days[-1]
    assert _rows(current.read_current(spark, table)) == _rows(current_cases(cases))


def test_a_merge_leaves_untouched_buckets_in_place(spark, sf0001, tmp_path):
    cases, table = read_case_records(spark, sf0001), f"{tmp_path}/current"
    days = sorted(r[0] for r in cases.select("extract_date").distinct().collect())
    current.merge_new_extracts(spark, cases, table, days[-2])
    before = current.bucket_runs(spark, table)
    one = cases.limit(1).withColumn("extract_date", F.lit(days[-1]))
    merged = cases.where(F.col("extract_date") < F.lit(days[-1])).union(one)
    assert current.merge_new_extracts(spark, merged, table, days[-1]) == days[-1]
    after = current.bucket_runs(spark, table)
    assert sorted(after[b] - before[b] for b in after) == [0] * (len(after) - 1) + [1]
    assert len([name for name in os.listdir(f"{table}/run=2") if name.startswith("bucket=")]) == 1
    assert _rows(current.read_current(spark, table)) == _rows(current_cases(merged))


def test_extract_that_lands_last_is_merged(spark, sf0001, tmp_path):
    cases = read_case_records(spark, sf0001)
    days = sorted(r[0] for r in cases.select("extract_date").distinct().collect())
    late, table = days[len(days) // 2], f"{tmp_path}/late"
    assert current.merge_new_extracts(spark, cases.where(F.col("extract_date") != F.lit(late)), table, days[-1]) == days[-1]
    assert late not in current.merged_days(spark, table)
    assert current.merge_new_extracts(spark, cases, table, days[-1]) == days[-1]
    assert _rows(current.read_current(spark, table)) == _rows(current_cases(cases))


def test_case_extracts_in_standard_csv(spark, sf0001, tmp_path):
    """Made-up municipality names with quotes, commas and line ends of standard CSV."""
    row = read_case_records(spark, sf0001).limit(1).withColumn("municipality", F.lit('A "B" C, D'))
    write_case_extract_csv(row, f"{tmp_path}/out")
    assert read_case_extract_csv(spark, f"{tmp_path}/out").first() == row.first()
    swapped = row.select("extract_date", "case_id", *row.columns[2:])
    write_case_extract_csv(swapped, f"{tmp_path}/swapped")
    with pytest.raises(Exception, match="(?i)header"):
        read_case_extract_csv(spark, f"{tmp_path}/swapped").collect()
