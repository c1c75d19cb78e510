"""Expected cases of recent onset days, from how late earlier cases were reported.

Cases reach the extracts days or weeks after their onset, so the latest days
always look too low.  The share still to come is estimated from the reporting
delays seen so far, with days that could not yet show a long delay left out of
the estimate for it (a reverse-time hazard).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_day
from epiframe.schema import POSITIVE_RESULT


def reported_cases(cases: DataFrame, day: dt.date) -> DataFrame:
    """``age`` (days from onset to ``day``), ``delay`` (days from onset to the first positive row) and ``n`` cases.

    Only extracts up to ``day`` count.  Cases whose newest version is not
    positive, has no readable onset or was reported before its onset drop out.
    """
    newest = F.struct("updated_at", "extract_date")
    positive = F.when(F.col("test_result") == POSITIVE_RESULT, F.col("extract_date"))
    latest = cases.where(F.col("extract_date") <= F.lit(day)).groupBy("case_id").agg(
        F.max_by(F.struct("test_result", "symptom_date"), newest).alias("v"), F.min(positive).alias("first_day")
    )
    onset = parse_day("v.symptom_date")
    dated = latest.where(F.col("v.test_result") == POSITIVE_RESULT).select(
        F.datediff(F.lit(day), onset).alias("age"), F.datediff("first_day", onset).alias("delay")
    )
    return dated.where("delay >= 0").groupBy("age", "delay").agg(F.count("*").alias("n"))


def nowcast(cases: DataFrame, day: dt.date) -> DataFrame:
    """Reported and expected cases per onset day as of extract day ``day``.

    ``completeness`` is the product of 1 - h(k) over all delays k longer than the
    day's age.  h(k) is the share with delay k among cases with delay at most
    k, both on days old enough to show it: a case counts in the second number
    from k = delay to k = age, so it enters a running total at one and leaves it
    after the other.  Both windows run over one row per day of the time span.
    """

    def step(k: Column, late: Column, seen: Column, reported: Column) -> Column:
        numbers = {"late": late, "seen": seen, "reported": reported}
        return F.struct(k.alias("k"), *[v.cast("long").alias(c) for c, v in numbers.items()])

    n, none = F.col("n"), F.lit(0)
    steps = F.array(
        step(F.col("delay"), n, n, none), step(F.col("age") + 1, none, -n, none), step(F.col("age"), none, none, n)
    )
    days = reported_cases(cases, day).select(F.inline(steps)).groupBy("k")
    days = days.agg(*[F.sum(c).alias(c) for c in ("late", "seen", "reported")])
    days = days.withColumn("seen", F.sum("seen").over(Window.orderBy("k")))
    on_time = F.when((F.col("k") >= 1) & (F.col("late") > 0), 1 - F.col("late") / F.col("seen")).otherwise(1.0)
    longer = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("on_time", on_time).withColumn("completeness", F.coalesce(F.product("on_time").over(longer), F.lit(1.0)))
    return days.where("reported > 0").select(
        F.date_sub(F.lit(day), F.col("k")).alias("onset"),
        "reported",
        "completeness",
        F.try_divide("reported", "completeness").alias("expected"),
    )
