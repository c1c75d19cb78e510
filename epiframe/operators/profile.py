"""Profiles of the cohort: class balance, age distributions, cross tables, outcome rates.

Age is a whole number of years, so the age statistics are computed from the
(outcome, age) frequency table: one pre-aggregation of the cohort that is
bounded by the number of distinct ages, however many cases there are.  Only
that small table is windowed or joined afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.schema import (
    AMBULATORY,
    CATEGORICAL_PREDICTORS,
    HOSPITALISED,
    LABEL_COLUMN,
    RATE_CONDITIONS,
    YES,
)

ALL_GROUP = "ALL"
OUTCOME_CLASSES = [AMBULATORY, HOSPITALISED]


def _share_of_total(counts: DataFrame, n: str = "n") -> F.Column:
    # Window over an already aggregated table with a handful of rows.
    return F.col(n) / F.sum(n).over(Window.partitionBy())


def class_counts(cohort: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Cases per outcome class and their share of the cohort."""
    counts = cohort.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(label, "n", _share_of_total(counts).alias("share"))


def class_balance_ratio(
    cohort: DataFrame, label: str = LABEL_COLUMN, positive: str = HOSPITALISED, negative: str = AMBULATORY
) -> DataFrame:
    """Negative cases over all cases of the two classes (null when both are empty)."""
    pos = F.count_if(F.col(label) == positive)
    neg = F.count_if(F.col(label) == negative)
    return cohort.agg(
        pos.alias("n_positive"),
        neg.alias("n_negative"),
        F.try_divide(neg.cast("double"), (pos + neg).cast("double")).alias("ratio"),
    )


def age_frequencies(cohort: DataFrame, label: str = LABEL_COLUMN, age: str = "age") -> DataFrame:
    """(group_name, age, n) for every outcome class and for group 'ALL'.

    At most (classes + 1) x distinct ages rows; cached, because the
    statistics built on it read it several times and must not re-derive it
    from the case rows each time.
    """
    per_class = (
        cohort.groupBy(F.col(label).alias("group_name"), F.col(age).alias("age"))
        .agg(F.count(F.lit(1)).alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    overall = per_class.groupBy("age").agg(F.sum("n").alias("n")).select(
        F.lit(ALL_GROUP).alias("group_name"), "age", "n"
    )
    return per_class.unionByName(overall)


def mean_age_by_outcome(cohort: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Cases, mean age and greatest age for the cohort and each outcome class."""
    freq = age_frequencies(cohort, label)
    return freq.groupBy("group_name").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("age")) / F.sum("n")).alias("mean_age"),
        F.max("age").cast("int").alias("max_age"),
    )


def age_density_histogram(cohort: DataFrame, label: str = LABEL_COLUMN, bins: int = 10) -> DataFrame:
    """Equal-width density histogram of age per group over the group's own range.

    Bin ``b`` covers ``[lo + b w, lo + (b + 1) w)`` with ``w = (hi - lo) / bins``;
    the last bin also holds ``hi``.  Empty bins are present with ``n = 0``.
    When every case has the same age all cases fall in bin 0 and the density
    is null (the width is zero).
    """
    freq = age_frequencies(cohort, label)
    stats = freq.groupBy("group_name").agg(
        F.min("age").cast("double").alias("lo"),
        F.max("age").cast("double").alias("hi"),
        F.sum("n").alias("total"),
    )
    width = (F.col("hi") - F.col("lo")) / bins
    binned = (
        freq.join(stats, "group_name")
        .withColumn(
            "bin",
            F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
                F.least(F.floor((F.col("age") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))), F.lit(bins - 1))
            ).cast("int"),
        )
        .groupBy("group_name", "bin")
        .agg(F.sum("n").alias("n"))
    )
    grid = stats.select("group_name", "lo", "hi", "total", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(binned, ["group_name", "bin"], "left")
        .select(
            "group_name",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin") * width).alias("lower"),
            F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.try_divide(F.coalesce(F.col("n"), F.lit(0)).cast("double"), F.col("total") * width).alias("density"),
        )
    )


def _value_at_rank(rank_col: str) -> F.Column:
    """Smallest age whose cumulative count exceeds the 0-based rank in ``rank_col``."""
    return F.min(F.when(F.col("cum") > F.col(rank_col), F.col("age")))


def age_boxplot_summary(cohort: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Quartiles (linear interpolation at p(N-1)), whiskers at 1.5 IQR and outlier counts."""
    freq = age_frequencies(cohort, label)
    w = Window.partitionBy("group_name").orderBy("age")
    cum = freq.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("N", F.sum("n").over(Window.partitionBy("group_name")))
    positions = {}
    for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
        pos = F.lit(p) * (F.col("N") - 1)
        cum = cum.withColumn(f"{name}_lo", F.floor(pos)).withColumn(f"{name}_hi", F.ceil(pos)).withColumn(
            f"{name}_frac", pos - F.floor(pos)
        )
        positions[name] = name
    quart = cum.groupBy("group_name").agg(
        F.first("N").alias("n"),
        *[_value_at_rank(f"{q}_lo").alias(f"{q}_vlo") for q in positions],
        *[_value_at_rank(f"{q}_hi").alias(f"{q}_vhi") for q in positions],
        *[F.first(f"{q}_frac").alias(f"{q}_frac") for q in positions],
    )
    for q in positions:
        quart = quart.withColumn(q, F.col(f"{q}_vlo") + F.col(f"{q}_frac") * (F.col(f"{q}_vhi") - F.col(f"{q}_vlo")))
    quart = quart.select("group_name", "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    fences = quart.select(
        "group_name",
        (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_fence"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_fence"),
    )
    whiskers = (
        freq.join(fences, "group_name")
        .groupBy("group_name")
        .agg(
            F.min(F.when(F.col("age") >= F.col("lo_fence"), F.col("age"))).cast("int").alias("lower_whisker"),
            F.max(F.when(F.col("age") <= F.col("hi_fence"), F.col("age"))).cast("int").alias("upper_whisker"),
            F.sum(
                F.when((F.col("age") < F.col("lo_fence")) | (F.col("age") > F.col("hi_fence")), F.col("n")).otherwise(0)
            ).alias("outliers"),
        )
    )
    return quart.join(whiskers, "group_name").select(
        "group_name",
        F.col("n").cast("long").alias("n"),
        F.col("q1").cast("double").alias("q1"),
        F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"),
        F.col("iqr").cast("double").alias("iqr"),
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("long").alias("outliers"),
    )


def approx_age_quartiles(cohort: DataFrame, label: str = LABEL_COLUMN, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles from a mergeable quantile sketch; rank error about 1/accuracy.

    ``percentile_approx`` aggregates partially in every task, so no group
    is ever sorted or gathered in one place.
    """
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    per_class = cohort.groupBy(F.col(label).alias("group_name")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    overall = cohort.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        F.lit(ALL_GROUP).alias("group_name"), "n", "q"
    )
    return per_class.unionByName(overall).where(F.col("n") > 0).select(
        "group_name",
        "n",
        F.col("q")[0].cast("int").alias("q1"),
        F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )


def feature_outcome_pivot(
    cohort: DataFrame, feature: str = "diabetes", label: str = LABEL_COLUMN, classes: list[str] = OUTCOME_CLASSES
) -> DataFrame:
    """Cases per level of ``feature`` (rows) and outcome class (columns); empty cells are null.

    The class values are given, so Spark needs no extra job to discover them.
    """
    return cohort.groupBy(F.col(feature).alias("level")).pivot(label, classes).count()


def feature_level_counts(
    cohort: DataFrame, features: list[str] = CATEGORICAL_PREDICTORS, label: str = LABEL_COLUMN
) -> DataFrame:
    """(feature, level, outcome, n) for every categorical feature in one shuffle."""
    long = cohort.select(label, *features).unpivot([label], features, "feature", "level")
    return long.groupBy("feature", "level", label).agg(F.count(F.lit(1)).alias("n"))


def crosstab_zero_filled(cohort: DataFrame, row: str, column: str, values: list[str]) -> DataFrame:
    """Cross table of ``row`` against ``column`` with zeros for empty cells.

    The first column is named ``{row}_{column}`` like ``DataFrame.crosstab``,
    but the column values are fixed up front and the key keeps its type.
    """
    return (
        cohort.groupBy(F.col(row).alias(f"{row}_{column}"))
        .pivot(column, values)
        .count()
        .na.fill(0, subset=values)
    )


def outcome_share_by_level(
    cohort: DataFrame,
    features: list[str] = CATEGORICAL_PREDICTORS,
    label: str = LABEL_COLUMN,
    classes: list[str] = OUTCOME_CLASSES,
) -> DataFrame:
    """Share (percent, one decimal, halves to even) of each class within each level."""
    long = cohort.select(label, *features).unpivot([label], features, "feature", "level")
    per_level = long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(label) == c).alias(f"_n{i}") for i, c in enumerate(classes)],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("cls"), F.col(f"_n{i}").alias("n")) for i, c in enumerate(classes)])
    return per_level.select("feature", "level", "_total", F.explode(pairs).alias("_p")).select(
        "feature",
        "level",
        F.col("_p.cls").alias(label),
        F.col("_p.n").alias("n"),
        F.bround(F.lit(100.0) * F.col("_p.n") / F.col("_total"), 1).alias("pct"),
    )


def _condition_aggregates(conditions: list[str], label: str, outcome: str) -> list[F.Column]:
    aggs = []
    for c in conditions:
        exposed = F.col(c) == F.lit(YES)
        aggs.append(F.count_if(exposed).alias(f"{c}__exposed"))
        aggs.append(F.count_if(exposed & (F.col(label) == F.lit(outcome))).alias(f"{c}__outcome"))
    return aggs


def _conditions_long(wide: DataFrame, keys: list[str], conditions: list[str]) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("condition"),
                F.col(f"{c}__exposed").alias("n_exposed"),
                F.col(f"{c}__outcome").alias("n_outcome"),
            )
            for c in conditions
        ]
    )
    return wide.select(*keys, F.explode(pairs).alias("_c")).select(
        *keys,
        F.col("_c.condition").alias("condition"),
        F.col("_c.n_exposed").alias("n_exposed"),
        F.col("_c.n_outcome").alias("n_outcome"),
        F.try_divide(F.col("_c.n_outcome").cast("double"), F.col("_c.n_exposed").cast("double")).alias("rate"),
    )


def outcome_rate_by_condition(
    cohort: DataFrame, conditions: list[str] = RATE_CONDITIONS, label: str = LABEL_COLUMN, outcome: str = HOSPITALISED
) -> DataFrame:
    """Outcome rate among cases flagged exactly 'SI', one row per condition, highest rate first.

    One global aggregate (partial in every task) computes all conditions, so
    every condition appears even when nobody is exposed (rate null).
    """
    wide = cohort.agg(*_condition_aggregates(conditions, label, outcome))
    return _conditions_long(wide, [], conditions).orderBy(F.desc_nulls_last("rate"), "condition")


def outcome_rate_by_condition_and_group(
    cohort: DataFrame,
    group: str = "state",
    conditions: list[str] = RATE_CONDITIONS,
    label: str = LABEL_COLUMN,
    outcome: str = HOSPITALISED,
) -> DataFrame:
    """As :func:`outcome_rate_by_condition`, within each value of ``group``."""
    wide = cohort.groupBy(group).agg(*_condition_aggregates(conditions, label, outcome))
    return _conditions_long(wide, [group], conditions)


def age_band_outcomes(cohort_with_deaths: DataFrame, label: str = LABEL_COLUMN, outcome: str = HOSPITALISED) -> DataFrame:
    """Cases, hospitalisations and deaths per ten-year age band, with the band's share."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    bands = cohort_with_deaths.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == outcome).alias("n_hospitalised"),
        F.count_if(F.col("death_date").isNotNull()).alias("n_deaths"),
    )
    return bands.select(
        "band_start",
        "n",
        "n_hospitalised",
        (F.col("n_hospitalised") / F.col("n")).alias("hosp_rate"),
        "n_deaths",
        _share_of_total(bands).alias("share"),
    )


def _outcome_counts(label: str, outcome: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == outcome).alias("hospitalised"),
        F.count_if(F.col("death_date").isNotNull()).alias("deaths"),
    ]


def outcome_rates_by_band_and(
    cohort_with_deaths: DataFrame, group: str, label: str = LABEL_COLUMN, outcome: str = HOSPITALISED
) -> DataFrame:
    """Hospitalisation and death rate per ten-year age band and value of ``group``."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("band_start")
    return cohort_with_deaths.groupBy(band, group).agg(*_outcome_counts(label, outcome)).select(
        "band_start",
        group,
        "n",
        F.col("hospitalised").alias("n_hospitalised"),
        (F.col("hospitalised") / F.col("n")).alias("hosp_rate"),
        F.col("deaths").alias("n_deaths"),
        (F.col("deaths") / F.col("n")).alias("death_rate"),
    )


def age_adjusted_outcomes(
    cohort_with_deaths: DataFrame, group: str, label: str = LABEL_COLUMN, outcome: str = HOSPITALISED
) -> DataFrame:
    """Outcomes per value of ``group`` beside those expected if every age band had the whole cohort's rates.

    The cohort is aggregated once to groups and bands; the bands' rates come
    from that small table.
    """
    band = F.floor(F.col("age") / 10).alias("_band")
    cells = cohort_with_deaths.groupBy(group, band).agg(*_outcome_counts(label, outcome))
    whole = Window.partitionBy("_band")
    expected = {
        f"expected_{c}": F.col("n") * F.sum(c).over(whole) / F.sum("n").over(whole) for c in ("hospitalised", "deaths")
    }
    sums = ["n", "hospitalised", "deaths", *expected]
    totals = cells.withColumns(expected).groupBy(group).agg(*[F.sum(c).alias(c) for c in sums])
    return totals.select(
        group, "n",
        "hospitalised", "expected_hospitalised", F.try_divide("hospitalised", "expected_hospitalised").alias("hosp_ratio"),
        "deaths", "expected_deaths", F.try_divide("deaths", "expected_deaths").alias("death_ratio"),
    )


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (exact text)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_by(df: DataFrame, group: str, key: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``key`` per ``group`` with HyperLogLog++ (relative sd ``rsd``).

    Sketches merge in partial aggregation, so no distinct set is shuffled.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(key, rsd).alias("cases"))
