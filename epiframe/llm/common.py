"""Helpers shared by the text operators: tables, stored intermediates and joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.session import run_folder
from epiframe.sources.tables import table_path

#: White space between words: space and the ASCII controls from tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks.
    """
    path = run_folder(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP, -1), "")


def attach(rows: DataFrame, table: DataFrame, key: str, spread_by: str, size: str = "n_rows") -> DataFrame:
    """Left join of ``rows`` to ``table``, which has one row per key, whatever the size of a key's group.

    ``table[size]`` is the number of rows of each key in ``rows``.  Keys that
    hold over a thousandth of all rows (so fewer than a thousand keys at any
    scale) are broadcast; the others meet in a shuffle, where rows of broadcast
    keys are dealt out by ``spread_by`` instead of their key.  Null keys match
    nothing.  The column ``size`` is not returned.
    """
    values = [c for c in table.columns if c not in (key, size)]
    total = table.agg(F.coalesce(F.sum(size), F.lit(0)).alias("total"))
    hot = table.where(F.col(size) * 1000 > total.scalar()).select(
        F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot")
    )
    # The lane must not be the same for every key: Spark leaves a constant out of the join keys.
    own_lane = F.when(F.col(size) * 1000 > total.scalar(), -1).otherwise(0)
    rest = table.select(F.col(key).alias("_key"), own_lane.alias("_lane"), F.struct(*values).alias("_rest"))
    lane = F.when(F.col("_hot").isNull() & F.col(key).isNotNull(), 0).otherwise(
        1 + F.pmod(F.xxhash64(spread_by), F.lit(9973)).cast("int")
    )
    joined = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").withColumn("_row_lane", lane)
    joined = joined.join(rest, (F.col(key) == F.col("_key")) & (F.col("_row_lane") == F.col("_lane")), "left")
    value = F.coalesce("_hot", "_rest")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], *[value[c].alias(c) for c in values])


#: Slots of a key filter: four megabytes, whatever the number of keys.
FILTER_SLOTS = 1 << 25


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A fixed-size filter of a column of 64-bit keys, one bit for each slot ``key mod FILTER_SLOTS``.

    It passes all keys of the table and a few others, so use it to move fewer
    rows, never to decide.  The more keys, the more it passes.
    """
    slot = F.pmod(F.col(key), F.lit(FILTER_SLOTS)) + 1
    part = keys.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    bits = np.zeros((FILTER_SLOTS // 32768, 4096), np.uint8)
    for number, found in part.collect():
        bits[number - 1] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys a key filter lets through."""
    slots = keys.astype(np.int64, copy=False) & np.int64(FILTER_SLOTS - 1)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


#: Slots of the filters that ``among`` makes: about a megabyte, whatever the number of keys.
PICK_SLOTS = 1 << 23


def byte_at(table: Column, at: Column) -> Column:
    """The byte (below 128) at a place of a binary column."""
    return F.ascii(F.substring(table, at.cast("int") + 1, F.lit(1)).cast("string"))


def among(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A test on columns that all 64-bit keys of ``keys`` pass, and few others; the more keys, the more pass.

    The filter is a subquery of the plan and not a literal, which each description of the plan would spell out.
    """
    folded = np.bitwise_or.reduce(key_filter(keys, key).reshape(-1, PICK_SLOTS // 8))
    slots = np.append(np.unpackbits(folded, bitorder="little"), np.zeros(-PICK_SLOTS % 7, np.uint8))
    filled = np.packbits(slots.reshape(-1, 7), axis=1, bitorder="little").tobytes()
    table = keys.sparkSession.createDataFrame([(filled,)], "filled binary").scalar()

    def test(value: Column) -> Column:
        slot = value.bitwiseAND(F.lit(PICK_SLOTS - 1))
        return F.call_function("shiftright", byte_at(table, F.floor(slot / 7)), (slot % 7).cast("int")).bitwiseAND(F.lit(1)) == 1

    return test
