"""Near-duplicate texts by the similarity of their word shingles.

A text's shingles become a fast similarity sketch of ``COORDINATES`` numbers.  In each
round every shingle is hashed to one coordinate, and the least hash stays there unless
an earlier round filled it.  After ``COORDINATES`` rounds each further round fills one
coordinate from all shingles, so every coordinate of every text gets a value, and the
share of equal coordinates is close to the Jaccard similarity for short texts too.

Sketches that agree in a whole band meet.  Those alike enough by all coordinates join a
family of possible duplicates, and inside a family the full shingle sets decide.  Texts
with equal sets count as one throughout.  No step passes pairs on: each block of work
returns only as many links as join its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.bpe import portions
from epiframe.llm.common import attach, key_filter, passes, stored
from epiframe.llm.components import components
from epiframe.llm.simhash import whole_groups

SHINGLE = 5
COORDINATES = 128
#: Coordinates in a band: texts 85 % alike share one of the 25 bands but for one pair in two million.
BAND = 5
#: Texts, and shingles of all texts, that are compared with one another in one go.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 21
REMEMBERED = 1 << 19
_FREE = np.uint64(2**64 - 1)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class ShingleHasher(dict):
    """64-bit hashes of words, remembered up to a bounded number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = xxhash.xxh64_intdigest(word)
        return self[word]

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the distinct runs of five words, A to Z lower-cased; fewer words are one run."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        n = min(SHINGLE, len(words))
        runs = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            runs = _mixed(runs + codes[k : len(codes) - n + 1 + k])
        return np.unique(runs)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Similarity sketches of non-empty sets of hashes, one row of 16-bit coordinates each."""
    t = COORDINATES
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    best = np.full(len(sets) * t, _FREE)
    for turn in range(2 * t):
        hashes = _mixed(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = owner * t + ((hashes >> np.uint64(57)).astype(np.int64) if turn < t else turn - t)
        free = best[place] == _FREE
        np.minimum.at(best, place[free], hashes[free] & np.uint64(2**57 - 1))
        unfilled = (best.reshape(-1, t) == _FREE).any(axis=1)
        if not unfilled.any():
            break
        going = unfilled[owner]
        values, owner = values[going], owner[going]
    # The least hashes are small numbers, so their lowest bits tell them apart.
    return best.reshape(-1, t).astype(np.uint16)


def add_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the whole set as ``set_key`` and its ``sketch`` (null without words)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            ids, done = batch["doc_id"], 0
            for texts in portions(batch["text"].to_pylist()):
                sets = [hasher.shingles(t) for t in texts]
                found = iter(sketches([s for s in sets if len(s)]) if any(map(len, sets)) else [])
                yield pa.record_batch(
                    [
                        ids.slice(done, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                        pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_key", "sketch"],
                )
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, sketch binary")


class Forest:
    """Links that join what belongs together, never more than there are texts."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = x = self.parent.get(up, up)
        return x

    def join(self, a: int, others: list[int]) -> None:
        for b in others:
            x, y = self.root(a), self.root(b)
            if x != y:
                self.parent[max(x, y)] = min(x, y)
                self.links.append((a, b))


def compare_groups(members: DataFrame, n_blocks: Column, alike: Callable) -> DataFrame:
    """Links ``a``, ``b`` between members of each ``group`` that ``alike`` finds to belong together.

    ``members`` has ``group``, ``node`` and binary ``data``.  A group of several blocks is
    dealt out so that every pair of its blocks is a piece of work of its own.
    ``alike(left, right)`` yields for each left item the positions of its matches on the right.
    """
    own = F.pmod(F.xxhash64("node"), n_blocks).cast("int")
    work = members.select("group", "node", "data", own.alias("own"), F.explode(F.sequence(F.lit(0), (n_blocks - 1).cast("int"))).alias("other"))
    work = work.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "data")
    key = ["group", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, key):
            forest = Forest()
            keys, own, nodes, data = rows[key].to_numpy(), rows["own"].to_numpy(), rows["node"].to_numpy(), rows["data"].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
                left, right = own[a:b] == keys[a, 1], own[a:b] == keys[a, 2]
                if b - a > 1 and left.any() and right.any():
                    others = nodes[a:b][right]
                    for node, found in zip(nodes[a:b][left].tolist(), alike(data[a:b][left], data[a:b][right])):
                        forest.join(node, others[found].tolist())
            yield pd.DataFrame(forest.links, columns=["a", "b"], dtype=np.int64)

    return work.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, "a long, b long")


def alike_sketches(left: np.ndarray, right: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Sketches that agree in at least ``least`` coordinates."""
    left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (left, right))
    for row in left:
        yield np.flatnonzero((right == row).sum(axis=1) >= least)


def alike_sets(left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Sets whose Jaccard similarity is at least ``percent`` hundredths, by counting shared members exactly."""
    sets = [np.frombuffer(x, np.uint64) for x in right]
    sizes = np.array([len(s) for s in sets])
    members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    for mine in (np.frombuffer(x, np.uint64) for x in left):
        start, end = np.searchsorted(members, mine), np.searchsorted(members, mine, "right")
        n = end - start
        at = np.repeat(end - np.cumsum(n), n) + np.arange(n.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        yield np.flatnonzero(100 * shared >= percent * (len(mine) + sizes - shared))


def _families(classes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of every text that may have a near duplicate; links of a family are still to be checked."""
    n_bands = COORDINATES // BAND
    band = [F.xxhash64(F.lit(k), F.substring("sketch", 1 + 2 * BAND * k, 2 * BAND)) for k in range(n_bands)]
    banded = classes.select("node", F.explode(F.array(*band)).alias("group"))
    sizes = banded.groupBy("group").agg(F.count("*").alias("n_rows")).where("n_rows > 1").withColumn("n", F.col("n_rows"))
    met = stored(attach(banded, stored(sizes, "shared-bands"), "group", "node").where("n IS NOT NULL"), "banded-texts")
    met = met.join(classes.select("node", F.col("sketch").alias("data")), "node")
    p = percent / 100
    least = int(COORDINATES * p - 5 * (COORDINATES * p * (1 - p)) ** 0.5)
    links = compare_groups(met, F.ceil(F.col("n") / BLOCK), lambda left, right: alike_sketches(left, right, least))
    found = stored(components(links), "families")
    return found.union(found.select(F.col("root").alias("node"), "root").distinct())


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and the full set of hashes as ``data`` for texts whose id may be a wanted ``node``."""
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(wanted, "node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        for batch in batches:
            batch = batch.filter(pa.array(passes(shared.value, batch["doc_id"].to_numpy())))
            done = 0
            for texts in portions(batch["text"].to_pylist()):
                data = pa.array([hasher.shingles(t).tobytes() for t in texts], pa.binary())
                yield pa.record_batch([batch["doc_id"].slice(done, len(texts)), data], ["node", "data"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(sets, "node long, data binary").where("length(data) > 0")


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``percent`` hundredths alike.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest id
    reachable over links) and ``kept`` (whether that is the document itself).  A text of one to
    four words is one shingle; null and blank texts have none and link with nothing.
    Rows that share an id count as one document linked with itself; extra columns are
    ignored; an empty table gives no rows.
    """
    prints = stored(add_sketches(docs), "sketches")
    classes = prints.where("sketch IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    classes = stored(classes, "distinct-sets")
    families = stored(_families(classes, percent), "family-members")
    sized = families.join(classes.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")), "node")
    sizes = sized.groupBy("root").agg(F.count("*").alias("n_rows"), F.sum("n_shingles").alias("weight"))
    sizes = sizes.withColumn("n", F.col("n_rows"))
    members = attach(families, sizes, "root", "node").withColumnRenamed("root", "group")
    members = members.join(_shingle_sets(docs, families), "node")
    n_blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("weight") / BLOCK_SHINGLES))
    roots = components(compare_groups(members, n_blocks, lambda left, right: alike_sets(left, right, percent)))
    named = classes.join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("component"), "n_rows")
    out = attach(prints, named, "set_key", "doc_id").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))
