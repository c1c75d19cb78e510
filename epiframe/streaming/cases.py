"""Streaming jobs over landed case extracts.

``source`` is a folder (or glob) where daily extract files land as Parquet
with the case schema; ``max_files`` bounds each micro-batch.  Jobs run until
the files present at start are processed (``availableNow``) and can be
restarted on the same checkpoint at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.dates import parse_day, utc_day
from epiframe.operators.cohort import positive_cases
from epiframe.schema import CASE_COLUMN_NAMES, CASE_SCHEMA, HOSPITALISED
from epiframe.sources import current
from epiframe.streaming.sinks import write_batch


def case_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CASE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- history -----------------------------------------------------------------

def stream_case_history(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Append landed extracts to the history table partitioned by extract_date, exactly once.

    The file sink commits each micro-batch's files in its metadata log;
    readers of ``table_path`` see only committed files.  Rows are grouped by
    extract day and one of a few lanes before the sink, so a day's partition gets a few files per
    micro-batch rather than one per task, and no task has to write a whole large day.
    """
    q = (
        case_stream(spark, source, max_files)
        .repartition("extract_date", F.pmod(F.xxhash64("case_id"), F.lit(4)))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("extract_date")
        .trigger(availableNow=True)
        .start(table_path)
    )
    _run(q)


def read_streamed_history(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(CASE_SCHEMA).parquet(table_path).select(*CASE_COLUMN_NAMES)


# -- current table -----------------------------------------------------------

def stream_current_cases(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Merge each micro-batch into the current table: newest version wins whatever the arrival order.

    The table itself is the only state.  A micro-batch rewrites the buckets with
    its cases; merging one again after a restart changes nothing.
    """
    q = (
        case_stream(spark, source, max_files)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: current.merge_cases(batch.sparkSession, batch, table_path))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_daily_state_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Positive cases per state and symptom day in a streamed current table.

    Counted from the newest version of every case, so a result that changed later is corrected.
    """
    positive = positive_cases(current.read_current(spark, table_path))
    days = positive.select("state", parse_day("symptom_date").alias("day")).where("day IS NOT NULL")
    return days.groupBy("state", "day").agg(F.count(F.lit(1)).alias("n"))


# -- weekly hospitalised versions by update time -------------------------------

ON_TIME_DAYS = 14


def stream_windowed_admissions(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                               max_files: int | None = None) -> None:
    """Distinct hospitalised versions with their Monday-aligned week of ``updated_at``.

    Rows more than 14 days late by extract date are dropped, and nothing else:
    files may land in any order, so no watermark decides.  Each micro-batch
    writes its distinct versions under its batch id and keeps no state.
    """
    # Windows are aligned to Monday 00:00 UTC: the epoch was a Thursday, so shift by four days.
    week = F.window("updated_at", "7 days", "7 days", "4 days")
    rows = (
        case_stream(spark, source, max_files)
        .where(F.col("extract_date") <= F.date_add(utc_day("updated_at"), ON_TIME_DAYS))
        .where(F.col("patient_type") == F.lit(HOSPITALISED))
        .select("state", week.alias("w"), "case_id", "updated_at")
        .select("state", F.col("w.start").alias("window_start"), "case_id", "updated_at")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), batch_id, table_path)

    q = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def read_windowed_admissions(spark: SparkSession, table_path: str) -> DataFrame:
    """Versions per state and week; one that several batches carried counts once."""
    versions = spark.read.parquet(table_path).select("state", "window_start", "case_id", "updated_at").distinct()
    return versions.groupBy("state", "window_start").agg(F.count(F.lit(1)).alias("hospitalised"))
