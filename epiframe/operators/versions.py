"""Versions of a case: latest version, de-duplication, current table, as-of view.

A case is published in one to four versions; each version can be carried by
several extracts (re-sent unchanged) and a row can be repeated exactly.  Rows
with the same ``case_id`` and ``updated_at`` agree on every column except
``extract_date``.

Every operator here shuffles once on ``case_id``.  Rows move to their case before
they are sorted, so a task sorts one partition of the shuffle and needs the same
memory however large the files of the table are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_day, utc_day
from epiframe.schema import CASE_COLUMN_NAMES, VERSION_COLUMNS

DATE_TEXT_COLUMNS = ("symptom_date", "admission_date", "death_date")


def first_rows(rows: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    """The first row by ``order`` of every group of rows with equal ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.repartition(*keys).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_versions(cases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``case_id``: its row with the greatest ``updated_at``.

    Ties on ``updated_at`` differ only in ``extract_date``; the earliest
    extract is kept so the result is deterministic.  ``columns`` prunes the
    scan to what the caller needs (``case_id`` is always kept).
    """
    if columns is not None:
        keep = ["case_id", *[c for c in columns if c != "case_id"]]
        needed = list(dict.fromkeys([*keep, "updated_at", "extract_date"]))
        cases = cases.select(*[c for c in needed if c in cases.columns])
    else:
        keep = cases.columns
    order = [F.col("updated_at").desc()]
    if "extract_date" in cases.columns:
        order.append(F.col("extract_date").asc())
    return first_rows(cases, ["case_id"], *order).select(*keep)


def dedupe_versions(cases: DataFrame) -> DataFrame:
    """One row per version ``(case_id, updated_at)`` with the first extract that carried it.

    Rows of a version agree on every column but ``extract_date``, so keeping
    the row with the earliest extract is exact.
    """
    others = [c for c in cases.columns if c not in ("case_id", "updated_at", "extract_date")]
    first = first_rows(cases, ["case_id", "updated_at"], F.col("extract_date").asc())
    return first.select("case_id", "updated_at", "extract_date", *others)


def current_cases(cases: DataFrame) -> DataFrame:
    """One row per case: the newest version's columns plus extract span and version count.

    ``first_extract``/``last_extract`` are the least and greatest extract
    dates over all rows of the case; ``versions`` counts distinct
    ``updated_at``.  The newest version is chosen with ``max_by`` inside one
    aggregate, so arrival order never matters and a late older version never
    replaces a newer one.
    """
    payload = [c for c in VERSION_COLUMNS if c not in ("case_id", "updated_at")]
    # Newest version first; among its copies the earliest extract (as latest_versions does).
    newest_first = F.struct(F.col("updated_at"), (-F.unix_date(F.col("extract_date"))).alias("_e"))
    agg = cases.groupBy("case_id").agg(
        F.max("updated_at").alias("updated_at"),
        F.max_by(F.struct(*payload), newest_first).alias("_v"),
        F.min("extract_date").alias("first_extract"),
        F.max("extract_date").alias("last_extract"),
        F.count_distinct("updated_at").cast("int").alias("versions"),
    )
    return agg.select(
        "case_id", "updated_at", *[F.col(f"_v.{c}").alias(c) for c in payload],
        "first_extract", "last_extract", "versions",
    )


def cases_as_of(cases: DataFrame, day) -> DataFrame:
    """The current table as it stood after extract day ``day``.

    The extract-date filter is applied before the shuffle and is pushed into
    the Parquet scan (and prunes partitions of a history table partitioned by
    ``extract_date``).
    """
    upto = cases.where(F.col("extract_date") <= F.lit(day).cast("date"))
    cols = [c for c in VERSION_COLUMNS]
    return latest_versions(upto).select(*cols)


def change_log(cases: DataFrame) -> DataFrame:
    """One row per version and column in which it differs from the case's previous version.

    Versions follow one another by ``updated_at``.  Values compare as exact
    text, a null against a value counts as a change, and valid dates in the
    date columns compare as dates whichever way they are written.
    """
    columns = [c for c in cases.columns if c not in ("case_id", "updated_at", "extract_date")]

    def text(c: str) -> Column:
        value = F.col(c).cast("string")
        return (F.coalesce(parse_day(c).cast("string"), value) if c in DATE_TEXT_COLUMNS else value).alias(c)

    by_case = Window.partitionBy("case_id").orderBy("updated_at")
    copies = Window.partitionBy("case_id", "updated_at").orderBy(F.desc("extract_date"))
    newest = cases.repartition("case_id").withColumn("_rn", F.row_number().over(copies)).where("_rn = 1")
    versions = newest.select("case_id", "updated_at", F.struct(*map(text, columns)).alias("new"))
    pairs = versions.select(
        "*", F.lag("updated_at").over(by_case).alias("previous_at"), F.lag("new").over(by_case).alias("old")
    ).where("previous_at IS NOT NULL")
    changes = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in columns]
    )
    changed = F.filter(changes, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return pairs.select("case_id", "updated_at", "previous_at", F.explode(changed).alias("c")).select(
        "case_id", "updated_at", "c.column_name", "previous_at", "c.old_value", "c.new_value"
    )


def late_rows_per_extract(cases: DataFrame) -> DataFrame:
    """Per extract day: rows, rows more than a day late, greatest lag and superseded rows.

    ``older_versions`` counts rows whose version is older than some version of
    the same case carried by the same or an earlier extract: a running max of
    ``updated_at`` over the case's extracts in date order.  The window is
    partitioned by ``case_id`` (a handful of rows per case).
    """
    # Repeats and re-sends collapse first (partial aggregation before the
    # shuffle), so the per-case window below sees at most one row per
    # (extract, version) of the case, however many copies were landed.
    carried = cases.groupBy("case_id", "extract_date", "updated_at").agg(F.count(F.lit(1)).alias("copies"))
    lag = F.datediff(F.col("extract_date"), utc_day("updated_at"))
    # Newest updated_at among the case's rows in extracts up to and including this one.
    by_case = Window.partitionBy("case_id").orderBy("extract_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = carried.withColumn("lag", lag).withColumn("_newest", F.max("updated_at").over(by_case))
    return rows.groupBy("extract_date").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("lag") > 1, F.col("copies")).otherwise(0)).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag"),
        F.sum(F.when(F.col("updated_at") < F.col("_newest"), F.col("copies")).otherwise(0)).alias("older_versions"),
    )


__all__ = [
    "latest_versions",
    "dedupe_versions",
    "current_cases",
    "cases_as_of",
    "change_log",
    "late_rows_per_extract",
    "CASE_COLUMN_NAMES",
]
