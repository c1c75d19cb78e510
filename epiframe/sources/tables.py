"""Read the source tables with explicit schemas.

All readers select columns by name from the declared schema, so Parquet
scans read only the columns a plan needs (Catalyst prunes the rest) and
filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.schema import API_PAGE_SCHEMA, CASE_SCHEMA, MODEL_SPEC_SCHEMA, SUBJECT_SCHEMA

#: What the CSV reader takes a value between two commas for; an empty text in quotes must not equal it.
NOTHING = "\x00"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed case row: all versions and repeats."""
    return spark.read.schema(CASE_SCHEMA).parquet(table_path(data_dir, "case_records"))


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed pages with their nested records."""
    return spark.read.schema(API_PAGE_SCHEMA).parquet(table_path(data_dir, "api_pages"))


def read_api_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Feed responses landed as JSON files (one response document per file) with the nested page schema.

    Fields outside the schema are ignored and missing ones read as null, so
    a change in the feed cannot re-type a column.
    """
    return spark.read.schema(API_PAGE_SCHEMA).option("multiLine", "true").json(path)


def read_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """New subjects to score."""
    return spark.read.schema(SUBJECT_SCHEMA).parquet(table_path(data_dir, "subjects"))


def read_model_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model variants to fit and compare."""
    return spark.read.schema(MODEL_SPEC_SCHEMA).parquet(table_path(data_dir, "model_specs"))


def read_case_extract_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read landed case extract files (CSV with header, UTF-8) with the declared schema.

    Text is kept byte for byte: no trimming and no null-value substitution
    beyond empty fields; a quote inside a quoted field is doubled, and a quoted
    field may hold line ends, so each file is read as a whole by one task.  A header
    that differs from the schema in names or order raises an error.
    """
    return (
        spark.read.schema(CASE_SCHEMA)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("nullValue", NOTHING)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .csv(path)
    )


def write_case_extract_csv(df: DataFrame, path: str) -> None:
    """Write case rows as landed extract files, one folder per call."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
