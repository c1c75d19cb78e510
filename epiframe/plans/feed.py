"""Feed queries: flatten landed pages, reconcile fetches, compare the feed with the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators.versions import latest_versions
from epiframe.session import run_folder
from epiframe.sources import feed as ops
from epiframe.sources.tables import read_api_pages, read_case_records


def ingest_pages_into(spark: SparkSession, pages: DataFrame, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Append flattened rows to the feed history table and report fetches whose counts disagree.

    Returns (rows as written, fetches whose distinct records differ from nhits).
    """
    rows = ops.ingest_pages(pages)
    rows.write.mode("append").parquet(f"{table_path}/rows")
    mismatches = ops.reconcile_fetches(pages).where("NOT complete")
    mismatches.write.mode("append").parquet(f"{table_path}/mismatched_fetches")
    return spark.read.parquet(f"{table_path}/rows"), spark.read.parquet(f"{table_path}/mismatched_fetches")


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened feed rows, one per (fetch_id, recordid), written to a fresh feed table."""
    rows, _ = ingest_pages_into(spark, read_api_pages(spark, data_dir), run_folder(spark, "feed"))
    return rows.select(*ops.FEED_ROW_COLUMNS)


def api_nhits_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reconcile_fetches(read_api_pages(spark, data_dir))


def feed_extract_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_rows = ops.ingest_pages(read_api_pages(spark, data_dir))
    latest = latest_versions(read_case_records(spark, data_dir), ops.AGREEMENT_FIELDS)
    return ops.field_agreement(feed_rows, latest)
