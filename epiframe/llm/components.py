"""Connected components of a table of links, by alternating star contraction.

Each pass lets every node tell its larger neighbours, then its smaller ones,
about the smallest node it knows.  Links stay in tables and shrink towards one
star per component; the number of passes grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import attach, stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One contraction: link the larger (or the smaller) neighbours of each node to its smallest one."""
    if larger:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    else:
        both = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count("*").alias("n_rows"))
    told = attach(both, least, "u", "v")
    if larger:
        out = told.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        own = least.where("m < u").select(F.col("u").alias("a"), F.col("m").alias("b"))
        out = told.where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(own)
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``root`` for every node but the roots themselves.  Self-links
    and repeated links change nothing; no links give no rows.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, larger=True), larger=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
