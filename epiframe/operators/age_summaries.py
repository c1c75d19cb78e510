"""Age quartiles over any range of days from one small summary per day.

A summary is a mergeable KLL sketch of the ages.  Its rank error depends on ``ACCURACY`` alone, not on the
number of cases or of merged days, so ranges are answered without another look at the cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size parameter of the sketches: ranks are right to about 0.2 %, and a day takes a few kilobytes at most.
ACCURACY = 2000


def daily_age_summaries(cases: DataFrame, day: str = "day", group: str = "patient_type", age: str = "age") -> DataFrame:
    """``day``, ``group``, number of cases ``n`` and ``ages``, a sketch; cases without day or age are left out."""
    known = cases.where(F.col(day).isNotNull() & F.col(age).isNotNull())
    return known.groupBy(F.col(day).alias("day"), group).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col(age).cast("long"), F.lit(ACCURACY)).alias("ages")
    )


def months_and_whole(summaries: DataFrame) -> DataFrame:
    """Ranges ``first_day`` to ``last_day``: every calendar month with cases, and one from the first to the last day."""
    months = summaries.select(F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day"))
    whole = summaries.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).where("first_day IS NOT NULL")
    return months.union(whole)


def age_quartiles(summaries: DataFrame, ranges: DataFrame, group: str = "patient_type") -> DataFrame:
    """``n`` and the quartiles of age for every range of days (both ends included) and group with cases.

    Equal ranges count once.
    """
    days = ranges.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(summaries, "day").groupBy("first_day", "last_day", group).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("ages", F.lit(ACCURACY)).alias("ages")
    )
    at = lambda p: F.kll_sketch_get_quantile_bigint("ages", F.lit(p)).cast("int")
    return merged.select("first_day", "last_day", group, "n", at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3"))
