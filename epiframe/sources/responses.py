"""The daily feed job: raw responses become a history table of the catalog, partitioned by fetch date.

A response holds only the feed's own answer (``nhits`` and ``records``).  What it answers
is known from where it is filed: ``fetch_date=<day>/fetch_id=<n>/page_id=<n>/<file>``, with all
pages of a fetch under the UTC day on which the fetch began.  A run reads the folders of its own days only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.files import folder_names
from epiframe.schema import FEED_RECORD_SCHEMA
from epiframe.sources.feed import FEED_ROW_COLUMNS, flatten_records, reconcile_fetches

RESPONSE_SCHEMA = T.StructType(
    [T.StructField("nhits", T.LongType()), T.StructField("records", T.ArrayType(FEED_RECORD_SCHEMA))]
)
DAY_FOLDER = "fetch_date="


def landed_days(spark: SparkSession, landing: str) -> list[dt.date]:
    """Days that have a folder of responses."""
    names = folder_names(spark, landing)
    return sorted(dt.date.fromisoformat(n.removeprefix(DAY_FOLDER)) for n in names if n.startswith(DAY_FOLDER))


def read_responses(spark: SparkSession, landing: str, days: list[dt.date]) -> DataFrame:
    """Responses of some days, one row a file, with the keys that their place gives them."""
    paths = [f"{landing}/{DAY_FOLDER}{day.isoformat()}" for day in days]
    responses = spark.read.schema(RESPONSE_SCHEMA).options(multiLine=True, recursiveFileLookup=True).json(paths)
    place = lambda key: F.regexp_extract("_metadata.file_path", rf"/{key}=([^/]+)/", 1)
    return responses.select(
        place("fetch_date").cast("date").alias("fetch_date"),
        place("fetch_id").cast("long").alias("fetch_id"),
        place("page_id").cast("long").alias("page_id"),
        "nhits",
        F.coalesce("records", F.array().cast(RESPONSE_SCHEMA["records"].dataType)).alias("records"),
    )


def feed_rows(responses: DataFrame) -> DataFrame:
    """One case row per record of a fetch, from its last page if several have it."""
    records = responses.select("fetch_date", "fetch_id", "page_id", F.explode("records").alias("r"))
    last = records.groupBy("fetch_date", "fetch_id", F.col("r.recordid").alias("_record")).agg(F.max_by("r", "page_id").alias("r"))
    return flatten_records(last, "fetch_date").select(*FEED_ROW_COLUMNS, "fetch_date")


def incomplete_fetches(responses: DataFrame) -> DataFrame:
    """Fetches whose distinct records are not as many as the feed claims."""
    day = responses.groupBy("fetch_id").agg(F.min("fetch_date").alias("fetch_date"))
    return reconcile_fetches(responses).where("NOT complete").drop("complete").join(day, "fetch_id")


def partition_days(spark: SparkSession, table: str) -> set[dt.date]:
    """Days that a catalog table has a partition for."""
    if not spark.catalog.tableExists(table):
        return set()
    return {dt.date.fromisoformat(r[0].removeprefix(DAY_FOLDER)) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def _create_table(rows: DataFrame, table: str, path: str | None) -> None:
    """A Parquet table partitioned by ``fetch_date``; one that an earlier session left at ``path`` is taken over."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        place = f"LOCATION '{path}'" if path else ""
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (fetch_date) {place}")
        if path and folder_names(spark, path):
            spark.catalog.recoverPartitions(table)


def _replace_days(rows: DataFrame, table: str, days: list[dt.date]) -> None:
    """Make ``rows`` the content of the partitions of ``days``; all other days stay as they are."""
    spark, old = rows.sparkSession, partition_days(rows.sparkSession, table)
    new = [d for d in days if d not in old]
    if new:
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            rows.where(F.col("fetch_date").isin(new)).write.mode("overwrite").insertInto(table)
        finally:
            spark.conf.set(setting, before)
    # Naming the partition also empties a day that has no rows any more.
    for day in sorted(set(days) - set(new)):
        own = rows.where(F.col("fetch_date") == F.lit(day)).drop("fetch_date")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (fetch_date = DATE'{day}') SELECT * FROM {{own}}", own=own)


def load_feed_history(
    spark: SparkSession, landing: str, table: str, day: dt.date, mode: str = "overwrite", path: str | None = None
) -> list[dt.date]:
    """Bring the catalog table ``table`` up to ``day``; returns the days loaded.

    An empty table takes every landed day up to ``day`` in one job.  Later runs take ``day`` and any
    earlier one that a stopped run left out.  ``mode='overwrite'`` replaces the
    partitions of these days, so repeating a day changes nothing; ``'append'`` adds to them.
    Fetches whose records disagree with the feed's total go to ``<table>_incomplete``.
    ``path`` places the tables outside the warehouse.  Responses without records add nothing.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    landed = [d for d in landed_days(spark, landing) if d <= day]
    if not landed:
        return []
    incomplete = f"{table}_incomplete"
    sample = read_responses(spark, landing, landed[-1:])
    _create_table(incomplete_fetches(sample), incomplete, path and f"{path}_incomplete")
    _create_table(feed_rows(sample), table, path)
    done = partition_days(spark, table)
    todo = [d for d in landed if d == day or d not in done]
    if not todo:
        return []
    responses = read_responses(spark, landing, todo)
    # The history comes last: a run stopped before it is repeated from the start.
    for rows, name in ((incomplete_fetches(responses), incomplete), (feed_rows(responses), table)):
        if mode == "append":
            rows.write.mode("append").insertInto(name)
        else:
            _replace_days(rows, name, todo)
    return todo
