"""The text operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import bpe, fingerprints, html_text, language, line_dedup, minhash, mixing, phrases, quality, secrets, simhash, warc
from epiframe.llm.common import read_table


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents; a forest trained on the reviewed findings removes false positives."""
    findings = secrets.labelled_candidates(read_table(spark, data_dir, "labelled_findings"))
    return secrets.scan_secrets(read_table(spark, data_dir, "documents"), findings)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the line rules keep it."""
    return quality.clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    out = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", F.col("clean_text").alias("text"), "n_removed")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk fingerprints of every document, and its likeness to an edited copy and to the next document."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, equal payloads stored once."""
    return warc.archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", F.size(mixing.words_of(F.col("text"))).cast("long").alias("size"))
    return mixing.add_copies(sized, mixing.source_rates(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of the learning."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    profiles = language.learn_profiles(docs.where("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = bpe.read_rank_file(os.environ["TOKENIZER_DIR"])
    out = bpe.decode_ids(bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return out.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest fixed phrases of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those with nearly the same five-word shingles."""
    return minhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
