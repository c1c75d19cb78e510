"""Prepare a training corpus from the ``documents`` table in five stages.

Quality rules reject documents and cut failing lines, lines that nearly repeat an
earlier one go, one document of each near-duplicate group stays, sources are mixed
to their target weights, and the texts are encoded.  Each stage's result is written
to the shared work folder and read back as the next one's input.

Every stage takes null texts as empty, keeps extra columns out of its result and
gives an empty table for an empty one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import bpe, line_dedup, mixing, quality, simhash
from epiframe.llm.common import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame) -> DataFrame:
    """The columns of ``documents`` with ``clean_text`` as text."""
    text = docs.withColumn("text", F.col("clean_text")).withColumn("n_chars", F.length("clean_text").cast("long"))
    return text.select(COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Judged rows are stored before the filter: Spark would otherwise move the filter below the word
    statistics and work them out anew for every word.
    """
    judged = quality.clean_lines(docs.select(COLUMNS)).select("doc_id", "clean_text", "lang", "source", "kept")
    return _with_text(stored(judged, "judged-documents").where("kept"))


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document whose every line repeats earlier ones has nothing left and goes."""
    return _with_text(line_dedup.drop_repeated_lines(docs.select(COLUMNS)).where("n_removed = 0 OR trim(clean_text) != ''"))


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs.select(COLUMNS), shingle=3, radius=3)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs.select(COLUMNS))


def token_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and whether decoding them gives its text back."""
    ranks = bpe.read_rank_file(os.environ["TOKENIZER_DIR"])
    out = bpe.decode_ids(bpe.encode_texts(docs.select(COLUMNS), ranks), ranks)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return out.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-duplicates", near_deduplication),
    ("source mixing", source_mixing),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
