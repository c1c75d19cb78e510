"""Mix sources to target weights by repeating documents.

Words are summed per source, every source gets a target and from it a
repetition rate; each document is then emitted floor(rate) times, plus once
more when a number drawn from its hashed id falls below the fraction.  The draw
depends on the seed and the id alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.common import attach, stored, words_of


def source_targets(
    sources: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    total_share: float = 1.5,
    max_repeat: float = 2.0,
) -> DataFrame:
    """Words to take from every source.

    ``sources`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all words by weight.  A target stops at ``max_repeat``
    times its source's size and the excess goes to the others by weight.

    That is the water level L for which the sum of least(cap, weight * L) is
    the total: with sources in order of cap / weight, those before the level
    are at their cap, so running sums give L without any iteration.
    """
    if not weights or min(weights) <= 0 or total_share < 0 or max_repeat <= 0:
        raise ValueError("weights and max_repeat must be positive, total_share not negative")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    out = sources.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)))
    out = out.withColumn("_cap", F.col("source_size") * F.lit(float(max_repeat)))
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * F.lit(float(min(total_share, max_repeat))) - F.coalesce(
        F.sum("_cap").over(before), F.lit(0.0)
    )
    weight_left = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    out = out.withColumn("_level", left / weight_left)
    level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(whole)
    target = F.least(F.col("_cap"), F.coalesce(level * F.col("_weight"), F.col("_cap")))
    return out.withColumn("target", target).drop("_weight", "_cap", "_level")


def _draw(doc_id: Column, seed: int) -> Column:
    """A number in [0, 1) that the seed and the id fix."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _with_source_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")))


def source_rates(docs: DataFrame, **targets) -> DataFrame:
    """One row per source (a null source is one of its own): its words, its target and its repetition rate."""
    sized = _with_source_key(docs.select("source", F.size(words_of(F.col("text"))).cast("long").alias("size")))
    sources = sized.groupBy("_source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return stored(source_targets(sources, **targets).withColumn("rate", rate).drop("source"), "source-rates")


def add_copies(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times the mix takes the document."""
    out = attach(_with_source_key(docs), rates, "_source_key", "doc_id")
    extra = (_draw(F.col("doc_id"), seed) < F.col("rate") - F.floor("rate")).cast("int")
    return out.withColumn("copies", F.floor("rate").cast("int") + extra).drop("_source_key", "rate")


def mix_documents(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate asks, with its own columns.

    Null texts count as empty and follow their source's rate; rows that share
    an id are drawn alike; an empty table gives an empty mix.
    """
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    out = add_copies(rows, source_rates(docs, **targets), seed)
    return out.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
