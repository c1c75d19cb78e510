"""Conditions that cases have together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.schema import CONDITION_FLAGS, HOSPITALISED, LABEL_COLUMN, YES


def condition_combinations(cohort: DataFrame) -> DataFrame:
    """Every set of two or more conditions that some case has: its cases, their hospitalisation rate and its lift.

    Each condition is one bit, so the cases shrink to at most 1,024 patterns before
    these are split into the sets they contain.  ``lift`` is 1 for independent conditions.
    """
    names = sorted(CONDITION_FLAGS)
    pattern = sum((F.when(F.col(c) == YES, 1 << k).otherwise(0) for k, c in enumerate(names)), F.lit(0))
    hospitalised = F.count_if(F.col(LABEL_COLUMN) == HOSPITALISED).alias("n_hospitalised")
    patterns = cohort.groupBy(pattern.alias("pattern")).agg(F.count("*").alias("n"), hospitalised)
    parts = patterns.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))).alias("part"))
    parts = parts.where(F.col("part").bitwiseAND(F.col("pattern")) == F.col("part"))
    sets = parts.groupBy("part").agg(F.sum("n").alias("n"), F.sum("n_hospitalised").alias("n_hospitalised"))

    # A window over at most 1,024 rows: the counts of all cases and of single conditions beside every set.
    every = Window.partitionBy()
    total = F.max(F.when(F.col("part") == 0, F.col("n"))).over(every)
    shares = [F.max(F.when(F.col("part") == 1 << k, F.col("n"))).over(every) / total for k in range(len(names))]
    sets = sets.select("*", (F.col("n") / total).alias("share"), *[s.alias(f"share_{k}") for k, s in enumerate(shares)])
    has = [F.col("part").bitwiseAND(F.lit(1 << k)) != 0 for k in range(len(names))]
    independent = F.lit(1.0)
    for k, mine in enumerate(has):
        independent *= F.when(mine, F.col(f"share_{k}")).otherwise(1.0)
    return sets.where(F.bit_count("part") >= 2).select(
        F.concat_ws("+", *[F.when(mine, F.lit(c)) for mine, c in zip(has, names)]).alias("conditions"),
        F.bit_count("part").cast("int").alias("size"),
        "n",
        "n_hospitalised",
        (F.col("n_hospitalised") / F.col("n")).alias("hosp_rate"),
        (F.col("share") / independent).alias("lift"),
    )
