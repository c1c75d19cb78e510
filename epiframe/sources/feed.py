"""Landed feed pages: flatten records into case rows and reconcile fetches.

A fetch pages through all matching records; each landed page carries its
records in a nested array.  Pages can repeat the last records of the page
before, be cut short, or be empty, so record counts and the total the feed
claims (``nhits``) can disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.dates import ISO_PATTERN
from epiframe.schema import FEED_FIELD_TO_CASE_COLUMN

FEED_ROW_COLUMNS = [
    "fetch_id",
    "recordid",
    "record_timestamp",
    "case_id",
    "update_date",
    *[case for _, case in FEED_FIELD_TO_CASE_COLUMN],
]


def feed_records(pages: DataFrame) -> DataFrame:
    """One row per record element (repeats included); empty pages add nothing."""
    return pages.select("fetch_id", "page_id", F.explode("records").alias("r"))


def flatten_records(records: DataFrame, *keep: str) -> DataFrame:
    """Map feed field names to case column names; text unchanged, update date parsed; columns ``keep`` come first."""
    upd = F.col("r.fields.fecha_actualizacion")
    return records.select(
        *keep,
        "fetch_id",
        F.col("r.recordid").alias("recordid"),
        F.col("r.record_timestamp").alias("record_timestamp"),
        F.col("r.fields.id_registro").alias("case_id"),
        F.when(upd.rlike(ISO_PATTERN), F.try_to_date(upd, "yyyy-MM-dd")).alias("update_date"),
        *[F.col(f"r.fields.{feed}").alias(case) for feed, case in FEED_FIELD_TO_CASE_COLUMN],
    )


def ingest_pages(pages: DataFrame) -> DataFrame:
    """One case row per distinct (fetch_id, recordid); copies on overlapping pages are identical."""
    return flatten_records(feed_records(pages)).dropDuplicates(["fetch_id", "recordid"]).select(*FEED_ROW_COLUMNS)


def reconcile_fetches(pages: DataFrame) -> DataFrame:
    """Per fetch: claimed total, pages, records received, distinct records, empty pages, completeness.

    Page figures come from one aggregate over the pages; distinct records
    from a two-level aggregate over (fetch, record), which spreads a large
    fetch over many tasks instead of one.
    """
    per_page = pages.groupBy("fetch_id").agg(
        F.max("nhits").alias("nhits"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.size("records")).cast("long").alias("records"),
        F.count_if(F.size("records") == 0).alias("empty_pages"),
    )
    distinct = (
        feed_records(pages)
        .groupBy("fetch_id", F.col("r.recordid").alias("recordid"))
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("fetch_id")
        .agg(F.count(F.lit(1)).alias("distinct_records"))
    )
    return per_page.join(distinct, "fetch_id", "left").select(
        "fetch_id",
        "nhits",
        "pages",
        "records",
        F.coalesce(F.col("distinct_records"), F.lit(0)).cast("long").alias("distinct_records"),
        "empty_pages",
        (F.coalesce(F.col("distinct_records"), F.lit(0)) == F.col("nhits")).alias("complete"),
    )


# Fields compared between the feed and the extracts; dates compare as dates.
AGREEMENT_FIELDS = [case for _, case in FEED_FIELD_TO_CASE_COLUMN]
DATE_FIELDS = {"symptom_date", "admission_date", "death_date"}


def field_agreement(feed_rows: DataFrame, latest_cases: DataFrame) -> DataFrame:
    """Per field: feed rows paired with a case row, pairs that differ, feed rows without a case row.

    One shuffle join on ``case_id`` (unique on the case side), then one
    aggregate computing every field at once.
    """
    from epiframe.functions.dates import parse_day

    cases = latest_cases.select(
        "case_id", F.lit(True).alias("_matched"), *[F.col(c).alias(f"_c_{c}") for c in AGREEMENT_FIELDS]
    )
    joined = feed_rows.select("case_id", *AGREEMENT_FIELDS).join(cases, "case_id", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    aggs = []
    for c in AGREEMENT_FIELDS:
        if c in DATE_FIELDS:
            a, b = parse_day(F.col(c)), parse_day(F.col(f"_c_{c}"))
        else:
            a, b = F.col(c), F.col(f"_c_{c}")
        aggs.append(F.count_if(matched).alias(f"{c}__compared"))
        aggs.append(F.count_if(matched & ~a.eqNullSafe(b)).alias(f"{c}__differing"))
        aggs.append(F.count_if(~matched).alias(f"{c}__unmatched"))
    wide = joined.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"{c}__compared").alias("compared"),
                F.col(f"{c}__differing").alias("differing"),
                F.col(f"{c}__unmatched").alias("unmatched"),
            )
            for c in AGREEMENT_FIELDS
        ]
    )
    return wide.select(F.explode(pairs).alias("f")).select("f.*")
