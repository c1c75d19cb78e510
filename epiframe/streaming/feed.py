"""Streaming ingestion of landed feed pages.

Pages stream in with the nested page schema; records are flattened into
case rows and de-duplicated on (fetch_id, recordid) with streaming state,
so a record repeated on a later page (or re-delivered after a restart)
is written once.  Each micro-batch appends its new rows, and per-fetch
counts of new distinct records, to batch-keyed logs; a fetch is flagged
when its distinct records differ from the total the feed claimed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.schema import API_PAGE_SCHEMA
from epiframe.sources.feed import FEED_ROW_COLUMNS, feed_records, flatten_records
from epiframe.streaming.sinks import write_batch


def page_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(API_PAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def stream_api_pages(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                     max_files: int | None = None) -> None:
    pages = page_stream(spark, source, max_files)
    records = feed_records(pages.select("fetch_id", "page_id", "nhits", "records"))
    rows = flatten_records(records.select("fetch_id", "page_id", "r")).dropDuplicates(["fetch_id", "recordid"])
    nhits = pages.select("fetch_id", "nhits")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.select(*FEED_ROW_COLUMNS), batch_id, f"{out_path}/rows")
        write_batch(
            batch.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("new_records")), batch_id, f"{out_path}/counts"
        )
        batch.unpersist()

    q1 = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/rows")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        nhits.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/nhits")
        .foreachBatch(lambda b, i: write_batch(b, i, f"{out_path}/nhits"))
        .trigger(availableNow=True)
        .start()
    )
    for q in (q1, q2):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_streamed_feed_rows(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/rows").select(*FEED_ROW_COLUMNS)


def mismatched_fetches(spark: SparkSession, out_path: str) -> DataFrame:
    """Fetches whose distinct records differ from the greatest nhits of their pages."""
    counts = spark.read.parquet(f"{out_path}/counts").groupBy("fetch_id").agg(
        F.sum("new_records").alias("distinct_records")
    )
    claimed = spark.read.parquet(f"{out_path}/nhits").groupBy("fetch_id").agg(F.max("nhits").alias("nhits"))
    return claimed.join(counts, "fetch_id", "left").select(
        "fetch_id", "nhits", F.coalesce("distinct_records", F.lit(0)).alias("distinct_records")
    ).where(F.col("distinct_records") != F.col("nhits"))
