"""Content-defined chunk fingerprints of texts.

A gear hash runs over the bytes of a text and a chunk ends where its high bits
are zero, so boundaries depend on the nearby bytes alone and move with them
when text is inserted before.  Below the wanted chunk size more bits must be
zero, above it fewer, which keeps sizes close together.  A fingerprint is the
set of chunk digests with their lengths; how much of one text another contains
is the shared length.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least, wanted and largest bytes in a chunk.
SIZES = (32, 128, 512)
#: Pseudo-random 32-bit number of each byte value.
GEAR = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=4).digest() for b in range(256)), "<u4")


def gear_hashes(data: bytes) -> np.ndarray:
    """The gear hash after every byte: each of the last 32 bytes' numbers, shifted by its distance."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    return h


def chunks(data: bytes, sizes: tuple[int, int, int] = SIZES) -> list[bytes]:
    """Cut bytes at content-defined boundaries."""
    least, wanted, most = sizes
    bits = wanted.bit_length() - 1
    h = gear_hashes(data)
    loose_at = np.flatnonzero(h >> np.uint32(34 - bits) == 0)
    strict = (loose_at[h[loose_at] >> np.uint32(30 - bits) == 0] + 1).tolist()
    loose = (loose_at + 1).tolist()
    out, start, end = [], 0, len(data)
    while end - start > least:
        k = bisect_left(strict, start + least)
        stop = strict[k] if k < len(strict) and strict[k] < start + wanted else 0
        if not stop:
            k = bisect_left(loose, start + wanted)
            stop = min(loose[k] if k < len(loose) else end, start + most, end)
        out.append(data[start:stop])
        start = stop
    if start < end:
        out.append(data[start:])
    return out


def fingerprint(text: str) -> dict[str, int]:
    """Digest of every distinct chunk and its length, in order of digest."""
    found = {hashlib.blake2b(c, digest_size=8).hexdigest(): len(c) for c in chunks(text.encode("utf-8", "surrogatepass"))}
    return dict(sorted(found.items()))


def as_text(prints: dict[str, int]) -> str:
    return " ".join(f"{digest}:{length}" for digest, length in prints.items())


def containment(part: dict[str, int], whole: dict[str, int]) -> float:
    """Share of ``part``'s chunk length that ``whole`` holds too; an empty text is only like another empty one."""
    if not part:
        return float(not whole)
    return sum(part[d] for d in part.keys() & whole.keys()) / sum(part.values())


def _range_of(heads: np.ndarray) -> Callable[[str], Column]:
    """Number of the range an id falls in, by the sorted first ids of the ranges; -1 before the first."""

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(heads, ids.to_numpy(np.int64), "right") - 1)

    return range_of


def with_next_document(docs: DataFrame) -> DataFrame:
    """Deal documents out in ranges of ids, each followed by the first document of the next range.

    Returns ``range``, ``is_next`` (true for that follower), ``doc_id`` and
    ``text``, sorted by them within partitions; after the last range comes the
    first.  Texts are shuffled once.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [k / n for k in range(n)], 0.25 / n) if n > 1 else []
    # Cuts are doubles, which round large ids, so each range starts at its least id instead.
    cuts = np.array(sorted({min(int(c), 2**63 - 1) for c in cuts}), np.int64)
    least = docs.groupBy(_range_of(cuts)("doc_id")).agg(F.min("doc_id")).collect()
    heads = np.array(sorted(r[1] for r in least), np.int64)

    @F.pandas_udf("boolean")
    def is_head(ids: pd.Series) -> pd.Series:
        return pd.Series(np.isin(ids.to_numpy(np.int64), heads))

    placed = docs.select("doc_id", "text", _range_of(heads)("doc_id").alias("r"), is_head("doc_id").alias("head"))
    own = F.struct(F.col("r").alias("range"), F.lit(False).alias("is_next"))
    before = F.struct(F.pmod(F.col("r") - 1, F.lit(max(1, len(heads)))).alias("range"), F.lit(True).alias("is_next"))
    places = F.when(F.col("head"), F.array(own, before)).otherwise(F.array(own))
    dealt = placed.select(F.explode(places).alias("at"), "doc_id", "text").select("at.*", "doc_id", "text")
    return dealt.repartition("range").sortWithinPartitions("range", "is_next", "doc_id", F.xxhash64("text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, its edited form and compare both with it, and the next document with it.

    The edited text replaces the last quarter of the code points by as many from
    the start of the next document in order of id (the first follows the last).
    Null texts count as empty; rows with one id follow each other; an empty
    table gives no rows.
    """
    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for at, is_next, doc_id, text in zip(batch["range"], batch["is_next"], batch["doc_id"], batch["text"]):
                if last and last[0] == at and last[1]:
                    continue
                text = text or ""
                prints = fingerprint(text)
                if last and last[0] == at:
                    _, _, own_id, own, own_prints = last
                    quarter = len(own) // 4
                    edited = own[: len(own) - quarter] + text[:quarter]
                    edited_prints = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    likeness = containment(own_prints, edited_prints), containment(own_prints, prints)
                    out.append((own_id, len(own), digest, as_text(own_prints), as_text(edited_prints), *likeness))
                last = at, is_next, doc_id, text, prints
            yield pd.DataFrame(out, columns=[c.split()[0] for c in columns.split(", ")])

    return with_next_document(docs).mapInPandas(compare, columns)
