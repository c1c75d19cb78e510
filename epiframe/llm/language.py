"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three characters, words
padded by a space) in order of frequency.  A text is given the language whose
profile is nearest: the sum, over the text's own profile, of how far out of
place each n-gram stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letters map to themselves, all other code points to a space."""
    return np.array([k if chr(k).isalpha() else 0x20 for k in range(0x110000)], np.uint32)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, packed 21 bits a character, and their counts."""
    codes = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    gap = codes == 0x20
    codes = codes[~(gap & np.concatenate([[False], gap[:-1]]))].astype(np.uint64)
    if len(codes) < 2:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    shift = np.uint64(21)
    pairs = codes[:-1] << shift | codes[1:]
    triples = pairs[:-1] << shift | codes[2:]
    return np.unique(np.concatenate([codes[codes != 0x20], pairs, triples]), return_counts=True)


def top_grams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties by code."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(labelled: DataFrame, size: int = 300, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """The profile of every language in ``labelled``, counted over all its whole texts.

    Rows without text or language teach nothing.  What comes back is ``size``
    n-grams per language, whatever the number of texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                counted = [gram_counts(t) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
                total = np.bincount(at, np.concatenate([n for _, n in counted]), len(grams))
                yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64), "n": total.astype(np.int64)})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counts.withColumn("rank", order).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in best.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Ranks:
    """Profiles as one table of ranks: a row per language, a column per n-gram, absent ones at the profile size."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        self.table = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        for row, language in zip(self.table, self.languages):
            row[np.searchsorted(self.grams, np.array(profiles[language], np.uint64))] = np.arange(len(profiles[language]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language, the first by name among equals, and 1 less its distance as a share of the largest."""
        own = top_grams(*gram_counts(text or ""), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        found = np.append(self.grams, np.uint64(0))[at] == own
        ranks = self.table[:, np.where(found, at, len(self.grams))]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.languages[best], 1.0 - float(away[best]) / (self.size * len(own))


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = 300, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole text; ``und`` and 0 where it is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks = Ranks(profiles, size)
        for texts in batches:
            yield pd.DataFrame([ranks.nearest(t) for t in texts], columns=["lang", "score"])

    docs = docs.drop("lang_pred", "score")
    out = docs.withColumn("_nearest", nearest(text))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns], F.col("_nearest.lang").alias("lang_pred"), F.col("_nearest.score"))
