"""Near-duplicate texts by SimHash, compared bit-sliced.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in at most ``radius`` bits are linked.  To find them all without
comparing everything, the 64 bits are cut into ``radius + 2`` bands: two
fingerprints within the radius agree in at least two whole bands, so they meet
in the group of that pair of bands.  Groups hold distinct fingerprints only.

Inside a group the fingerprints are stored vertically: plane j holds bit j of 64
fingerprints per machine word.  One exclusive-or per plane then compares a
fingerprint with 64 others at once, carry-save counters add up the differing
bits, and a block is abandoned when all its counters have passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import attach, stored
from epiframe.llm.components import components

#: Fingerprints compared with one another in one go: larger groups are cut into blocks, small ones share one.
BLOCK = 4096
SHARED_BLOCK = 512
_ONE, _ALL = np.uint64(1), np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: str | None, shingle: int) -> bytes:
    """XXH64 (seed 42, big-endian) of every run of ``shingle`` words, A to Z lower-cased; a shorter text is one run."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return b""
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    return b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(42)))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bit j is 1 if it is set in over half of the shingle hashes; no words give 0."""
    hashes = np.frombuffer(shingle_hashes(text, shingle), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        counts += np.unpackbits(hashes[at : at + 8192], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of its whole text, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def signed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            prints = np.array([fingerprint(t, shingle) for t in batch], np.uint64)
            yield pd.Series(prints.view(np.int64))

    return docs.select("doc_id", signed("text").alias("fingerprint"))


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane j of the result holds bit j of all fingerprints, 64 to a machine word."""
    bits = np.zeros((-(-len(prints) // 64) * 64, 64), np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Bit mask, one row per query, of the fingerprints in ``planes`` within ``radius`` bits of it."""
    n_counters = max(1, int(radius).bit_length())
    counters = [np.zeros((len(queries), planes.shape[1]), np.uint64) for _ in range(n_counters)]
    over = np.zeros_like(counters[0])
    for j in range(64):
        bit = np.where((queries >> np.uint64(j)) & _ONE, _ALL, np.uint64(0))[:, None]
        carry = planes[j][None, :] ^ bit
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        over |= carry
        if j % 8 == 7 and (over == _ALL).all():
            return np.zeros_like(over)
    # The counters hold up to 2^k - 1; for other radii the rest above the radius goes too.
    for value in range(radius + 1, 1 << n_counters):
        hit = np.full_like(over, _ALL)
        for k, counter in enumerate(counters):
            hit &= counter if value >> k & 1 else ~counter
        over |= hit
    return ~over


def block_links(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join everything within the radius across two sorted blocks, as a spanning forest.

    Each fingerprint lies within the radius of itself; two already joined need
    no second link, so a block never yields more links than fingerprints.
    """
    values = np.union1d(left, right)
    parent = list(range(len(values)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    at_left, at_right = np.searchsorted(values, left), np.searchsorted(values, right)
    planes, step = bit_planes(right), max(1, (1 << 17) // max(1, len(right)) * 8)
    for start in range(0, len(left), step):
        near = within(left[start : start + step], planes, radius)
        rows, words = np.nonzero(near)
        for r, w in zip(rows.tolist(), words.tolist()):
            a, mask = int(at_left[start + r]), int(near[r, w])
            while mask:
                low = mask & -mask
                mask ^= low
                k = w * 64 + low.bit_length() - 1
                if k < len(right):
                    x, y = root(a), root(int(at_right[k]))
                    if x != y:
                        parent[max(x, y)] = min(x, y)
                        yield int(values[a]), int(right[k])


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links between distinct fingerprints that join all those within ``radius`` bits.

    ``prints`` has distinct values in ``fingerprint``.  Returns ``a`` and ``b``;
    following them leads to every fingerprint reachable in steps of the radius.
    A group larger than a block is cut into blocks, and each pair of blocks is
    a piece of work of its own.
    """
    n_bands = radius + 2
    edges = [64 * k // n_bands for k in range(n_bands + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (masks[i] | masks[j] for i, j in combinations(range(n_bands), 2))]
    tables = F.array(*[F.struct(F.lit(k).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed)])
    banded = prints.select("fingerprint", F.explode(tables).alias("g")).select("fingerprint", "g.t", "g.key")
    sizes = banded.groupBy("t", "key").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    sizes = sizes.select(F.xxhash64("t", "key").alias("group"), "t", "key", "n_rows")
    grouped = attach(
        banded.withColumn("group", F.xxhash64("t", "key")).drop("t", "key"),
        sizes.groupBy("group").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_rows").alias("n")),
        "group",
        "fingerprint",
    ).where("n IS NOT NULL")
    n_blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), n_blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    work = grouped.select("group", "fingerprint", own.alias("own"), other.alias("other")).select(
        "group",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        "own",
        "fingerprint",
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        small: list[np.ndarray] = []
        for rows in whole_groups(batches, ["group", "low", "high"]):
            keys = rows[["group", "low", "high"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            prints, own = rows["fingerprint"].to_numpy().view(np.uint64), rows["own"].to_numpy()
            links: list[tuple[int, int]] = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
                low, high = keys[a, 1], keys[a, 2]
                if low != high:
                    part, side = prints[a:b], own[a:b]
                    links.extend(block_links(part[side == low], part[side == high], radius))
                    continue
                small.append(prints[a:b])
                if sum(map(len, small)) >= SHARED_BLOCK:
                    block = np.unique(np.concatenate(small))
                    small.clear()
                    links.extend(block_links(block, block, radius))
            yield pairs_of(links)
        if small:
            block = np.unique(np.concatenate(small))
            yield pairs_of(block_links(block, block, radius))

    dealt = work.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    return dealt.mapInPandas(compare, "a long, b long")


def pairs_of(links: Iterable[tuple[int, int]]) -> pd.DataFrame:
    pairs = np.array(list(links), np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a stream of sorted batches anew so that no group of equal keys is split."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        same = (batch[key] == batch[key].iloc[-1]).all(axis=1).to_numpy()
        start = int(np.argmax(same)) if same.any() else len(batch)
        if start:
            yield pd.concat([*kept, batch.iloc[:start]], ignore_index=True)
            kept = []
        elif kept and not (kept[-1][key].iloc[-1] == batch[key].iloc[0]).all():
            yield pd.concat(kept, ignore_index=True)
            kept = []
        kept.append(batch.iloc[start:])
    if kept:
        yield pd.concat(kept, ignore_index=True)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints link at ``radius`` or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable.  Null and blank texts share fingerprint zero and are
    linked like any other; repeated rows fall into one group; an empty table
    gives no rows.
    """
    prints = stored(add_fingerprints(docs, shingle), "fingerprints")
    distinct = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")),
        "distinct-fingerprints",
    )
    roots = components(fingerprint_links(distinct.select("fingerprint"), radius))
    joined = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", "n_rows", F.coalesce("root", "fingerprint").alias("root")
    )
    joined = stored(joined, "fingerprint-roots")
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_rows"))
    named = attach(joined.withColumnRenamed("n_rows", "n_docs"), smallest, "root", "fingerprint")
    named = named.select("fingerprint", F.col("n_docs").alias("n_rows"), "component_id")
    return attach(prints, named, "fingerprint", "doc_id").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of it."""
    groups = near_duplicate_groups(docs, shingle, radius)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(first, docs["doc_id"] == first["_kept"], "left_semi").dropDuplicates(["doc_id"])
