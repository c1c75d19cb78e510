"""The persistent current-case table, merged extract by extract.

Each case's entry is a value of a merge that is idempotent, commutative and
associative: the newest version wins (greatest ``updated_at``, then the
earliest extract that carried it), the extract span takes min/max, and the
set of version timestamps takes the union.  So merging an extract twice
changes nothing, an older version delivered late never replaces a newer one,
and merging several extracts at once equals merging them one by one.

Cases are dealt into hash buckets of ``case_id``.  A run merges the extract days
that no snapshot holds yet: it reads and rewrites only the buckets with cases of these
days, and its snapshot is a list that names, for each bucket, the run whose files are current.
The list is committed last, so a stopped run leaves no new snapshot and the
next one starts from the same days.  Readers of an older snapshot keep its files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.schema import CASE_SCHEMA, VERSION_COLUMNS

PAYLOAD = [c for c in VERSION_COLUMNS if c not in ("case_id", "updated_at")]
#: Buckets of a new table; a table keeps the number it was made with.
BUCKETS = 32
SNAPSHOT_PREFIX = "snapshot="
DAYS_PREFIX = "days="


def _newest_first(updated: str, extract: str):
    return F.struct(F.col(updated), (-F.unix_date(F.col(extract))).alias("_e"))


def extract_state(cases: DataFrame) -> DataFrame:
    """Per case in ``cases``: its merge value (newest version, span, version timestamps)."""
    return cases.groupBy("case_id").agg(
        F.max_by(
            F.struct("updated_at", *PAYLOAD, F.col("extract_date").alias("chosen_extract")),
            _newest_first("updated_at", "extract_date"),
        ).alias("_v"),
        F.min("extract_date").alias("first_extract"),
        F.max("extract_date").alias("last_extract"),
        F.array_sort(F.collect_set("updated_at")).alias("version_times"),
    ).select("case_id", "_v.*", "first_extract", "last_extract", "version_times")


def merge_states(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two tables of merge values by case (one shuffle on case_id, partial aggregation first)."""
    both = current.unionByName(incoming)
    return both.groupBy("case_id").agg(
        F.max_by(
            F.struct("updated_at", *PAYLOAD, "chosen_extract"), _newest_first("updated_at", "chosen_extract")
        ).alias("_v"),
        F.min("first_extract").alias("first_extract"),
        F.max("last_extract").alias("last_extract"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("version_times")))).alias("version_times"),
    ).select("case_id", "_v.*", "first_extract", "last_extract", "version_times")


def snapshots(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the committed snapshots (those with a success marker), oldest first.

    Listed through Hadoop's FileSystem API, so the table can live on any
    storage the cluster mounts.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [(status.getPath(), status.getPath().getName()) for status in fs.listStatus(root)]
    return sorted(
        int(name[len(SNAPSHOT_PREFIX):])
        for path, name in names
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))
    )


def merged_days(spark: SparkSession, table_path: str) -> list[dt.date]:
    """Extract days that the latest snapshot holds."""
    done = snapshots(spark, table_path)
    if not done:
        return []
    return sorted(r[0] for r in spark.read.parquet(f"{table_path}/{DAYS_PREFIX}{done[-1]}").collect())


def merge_new_extracts(spark: SparkSession, cases: DataFrame, table_path: str, through: dt.date) -> dt.date | None:
    """Merge every extract day up to ``through`` that no snapshot holds yet, however late it landed.

    Returns ``through``, or None if there was nothing to merge.  ``cases`` are
    the landed case rows (all extracts); only the unmerged days are read (the
    extract-date filter is pushed into the scan).  The list of merged days is
    written before the snapshot that it belongs to, so a stopped run leaves
    the table as it was.
    """
    before = merged_days(spark, table_path)
    landed = [r[0] for r in cases.where(F.col("extract_date") <= F.lit(through)).select("extract_date").distinct().collect()]
    new = sorted(set(landed) - set(before))
    if not new:
        return None
    _write_snapshot(spark, cases, table_path, new, sorted({*before, *new}))
    return through


def remerge_extract(spark: SparkSession, cases: DataFrame, table_path: str, day: dt.date) -> None:
    """Merge extract ``day`` again, as after a correction or a repeated run: the same rows change nothing."""
    _write_snapshot(spark, cases, table_path, [day], sorted({*merged_days(spark, table_path), day}))


def bucket_runs(spark: SparkSession, table_path: str) -> dict[int, int]:
    """For every bucket of the latest snapshot, the run whose files are current (0: still empty)."""
    done = snapshots(spark, table_path)
    if not done:
        return {}
    listed = spark.read.schema("bucket int, run int").parquet(f"{table_path}/{SNAPSHOT_PREFIX}{done[-1]}")
    return {r["bucket"]: r["run"] for r in listed.collect()}


def _bucket_paths(table_path: str, runs: dict[int, int], buckets: set[int]) -> list[str]:
    return [f"{table_path}/run={runs[b]}/bucket={b}" for b in sorted(buckets) if runs.get(b)]


def _write_snapshot(
    spark: SparkSession, cases: DataFrame, table_path: str, new: list[dt.date], held: list[dt.date]
) -> None:
    merge_cases(spark, cases.where(F.col("extract_date").isin(new)), table_path, held)


def merge_cases(
    spark: SparkSession, cases: DataFrame, table_path: str, held: list[dt.date] | None = None, buckets: int = BUCKETS
) -> None:
    """Merge case rows into the table; merging the same rows again changes nothing.

    ``held`` lists the extract days that the table holds afterwards; by default those it held before.
    """
    done = snapshots(spark, table_path)
    runs = bucket_runs(spark, table_path) or dict.fromkeys(range(buckets), 0)
    bucket = F.pmod(F.xxhash64("case_id"), F.lit(len(runs))).cast("int").alias("bucket")
    touched = {r["bucket"] for r in cases.select(bucket).distinct().collect()}
    state = extract_state(cases)
    before = _bucket_paths(table_path, runs, touched)
    if before:
        state = merge_states(spark.read.schema(state.schema).parquet(*before), state)
    number = done[-1] + 1 if done else 1
    days = [(d,) for d in (merged_days(spark, table_path) if held is None else held)]
    state.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table_path}/run={number}")
    spark.createDataFrame(days, "extract_date date").coalesce(1).write.mode("overwrite").parquet(f"{table_path}/{DAYS_PREFIX}{number}")
    listed = spark.createDataFrame([(b, number if b in touched else run) for b, run in runs.items()], "bucket int, run int")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/{SNAPSHOT_PREFIX}{number}")


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table of the latest snapshot, one row per case."""
    runs = bucket_runs(spark, table_path)
    schema = extract_state(spark.createDataFrame([], CASE_SCHEMA)).schema
    paths = _bucket_paths(table_path, runs, set(runs))
    state = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return state.select(
        "case_id", "updated_at", *PAYLOAD, "first_extract", "last_extract",
        F.size("version_times").cast("int").alias("versions"),
    )
