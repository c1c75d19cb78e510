"""Find stretches of text that repeat a passage back to back, and collapse them.

A run is a stretch of consecutive words that repeats with some period at least twice and
cannot be extended.  Runs are found in a grammar of the texts rather than in
the texts themselves.  Re-Pair replaces repeated pairs of neighbouring words or rules by new rules, the
most frequent first; what is left of each text is joined in a balanced tree.  Every run lies
wholly inside some rule and crosses the boundary between its two halves, so each rule's boundary is
searched once, however often the rule is used.  Its runs are then translated to all
places that use it, and those which a longer one of the same period covers are merged into it.

The texts of a portion of bounded size share one grammar.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.bpe import portions

#: Least words in a run.
SHORTEST = 12
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _pair_names(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each pair of values, and how often each number occurs."""
    _, names, counts = np.unique(first.astype(np.int64) << 32 | second, return_inverse=True, return_counts=True)
    return names, counts


def _chosen(rank: np.ndarray) -> np.ndarray:
    """Pairs to replace now: those ranked above both pairs that overlap them, and every other one of a row of equals."""
    place = np.arange(len(rank))
    before, after = np.concatenate([[-1], rank[:-1]]), np.concatenate([rank[1:], [-1]])
    head = np.maximum.accumulate(np.where(rank != before, place, 0))
    return (rank > 0) & (rank >= after) & ((rank > before) | ((rank == before) & ((place - head) % 2 == 0)))


def grammar(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Rules that derive the texts: rows of rule number, start, middle and end of every place that uses one.

    ``words`` are numbers, and ``text_of`` tells which text each belongs to; no rule crosses two texts.
    """
    symbols, starts, ends, owner = words, np.arange(len(words)), np.arange(len(words)) + 1, text_of
    n_rules, used = int(words.max(initial=0)) + 1, []

    def replace(at: np.ndarray, rules: np.ndarray) -> None:
        nonlocal symbols, starts, ends, owner
        used.append(np.stack([rules, starts[at], ends[at], ends[at + 1]], axis=1))
        symbols, ends = symbols.copy(), ends.copy()
        symbols[at], ends[at] = rules, ends[at + 1]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, starts, ends, owner = symbols[left], starts[left], ends[left], owner[left]

    while len(symbols) > 1:
        names, counts = _pair_names(symbols[:-1], symbols[1:])
        inside = (owner[:-1] == owner[1:]) & (counts[names] > 1)
        at = np.flatnonzero(_chosen(np.where(inside, counts[names] * len(counts) + names, 0)))
        # The last few repeats are not worth another pass; the tree below covers them.
        if 500 * len(at) <= len(symbols):
            break
        replace(at, n_rules + names[at])
        n_rules += len(counts)

    while len(symbols) > 1:
        place = np.arange(len(symbols))
        head = np.maximum.accumulate(np.where(np.concatenate([[True], owner[1:] != owner[:-1]]), place, 0))
        at = np.flatnonzero(((place - head)[:-1] % 2 == 0) & (owner[:-1] == owner[1:]))
        if not len(at):
            break
        replace(at, n_rules + np.arange(len(at)))
        n_rules += len(at)
    return np.concatenate(used) if used else np.zeros((0, 4), np.int64)


class Matches:
    """How far two places of one text agree, by names of all its stretches of 1, 2, 4, ... words that recur in it."""

    def __init__(self, words: np.ndarray, text_of: np.ndarray):
        names, counts = _pair_names(text_of, words)
        self.levels, n = [], len(words)
        places = np.arange(n)
        while (counts > 1).any():
            again = counts[names] > 1
            level = -1 - np.arange(2 * n + 1)
            level[places[again]] = names[again]
            self.levels.append(level)
            step = 1 << (len(self.levels) - 1)
            places = places[again]
            places = places[(places + step < n) & (level[np.minimum(places + step, n)] >= 0)]
            places = places[text_of[places] == text_of[places + step]]
            names, counts = _pair_names(level[places], level[places + step])

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and from ``b`` on."""
        same = np.zeros(len(a), np.int64)
        for k, level in reversed(list(enumerate(self.levels))):
            same += (level[a + same] == level[b + same]).astype(np.int64) << k
        return same

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words up to and including ``a`` and ``b``, where ``a`` is the earlier."""
        same = np.zeros(len(a), np.int64)
        for k, level in reversed(list(enumerate(self.levels))):
            start = a - same - (1 << k) + 1
            equal = (start >= 0) & (level[np.maximum(start, 0)] == level[np.maximum(start, 0) + b - a])
            same += equal.astype(np.int64) << k
        return same


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of many ranges, and which range each is from."""
    n = np.maximum(ends - starts, 0)
    return np.repeat(ends - np.cumsum(n), n) + np.arange(n.sum()), np.repeat(np.arange(len(n)), n)


def _boundary_runs(words: np.ndarray, text_of: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """Runs across the middle of rules, cut at their ends: rows of rule's row, start and end inside it, and period.

    A run with period p has equal words p apart on its whole length.  It
    crosses the middle, so the word before the middle recurs p later, or the word after it stood p earlier.
    """
    start, middle, end = rules[:, 1], rules[:, 2], rules[:, 3]
    order = np.argsort(words, kind="stable")
    key, place_of = words[order] * (len(words) + 1) + order, np.empty(len(words), np.int64)
    place_of[order] = np.arange(len(words))
    limit = lambda word, at: np.searchsorted(key, words[word] * (len(words) + 1) + at)
    later, of_later = _spread(place_of[middle - 1] + 1, limit(middle - 1, end))
    earlier, of_earlier = _spread(limit(middle, start), place_of[middle])
    rule = np.concatenate([of_later, of_earlier])
    first = np.concatenate([(middle - 1)[of_later], order[earlier]])
    second = np.concatenate([order[later], middle[of_earlier]])

    # At least six neighbouring words recur, so most chance repeats end at once.
    padded = np.concatenate([words, [-1, -2]])
    near = (padded[first + 1] == padded[second + 1]) | ((first > 0) & (padded[first - 1] == padded[second - 1]))
    rule, first, second = rule[near], first[near], second[near]
    matches = Matches(words, text_of)
    period = second - first
    begin = np.maximum(first + 1 - matches.backwards(first, second), start[rule])
    stop = np.minimum(second + 1 + matches.forwards(first + 1, second + 1), end[rule])
    found = stop - begin >= np.maximum(SHORTEST, 2 * period)
    runs = np.stack([rule, begin - start[rule], stop - start[rule], period], axis=1)[found]
    # The same stretch also repeats with every multiple of its period.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate([[True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1)])] if len(runs) else runs


def find_runs(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """All runs as rows of start, end and period, by start and then period; ``text_of`` must not fall."""
    used = grammar(words, text_of)
    used = used[np.argsort(used[:, 0], kind="stable")]
    first = np.flatnonzero(np.concatenate([[True], used[1:, 0] != used[:-1, 0]])) if len(used) else np.zeros(0, np.int64)
    runs = _boundary_runs(words, text_of, used[first])
    next_rule = np.append(first[1:], len(used))
    places, run = _spread(first[runs[:, 0]], next_rule[runs[:, 0]])
    at = used[places, 1]
    found = np.stack([runs[run, 3], at + runs[run, 1], -(at + runs[run, 2])], axis=1)
    found = found[np.lexsort(found.T[::-1])]
    period, start, end = found[:, 0], found[:, 1], -found[:, 2]
    reached = np.maximum.accumulate(end + period * (len(words) + 1))
    new = np.concatenate([[True], reached[1:] > reached[:-1]])[: len(found)]
    found = np.stack([start, end, period], axis=1)[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(texts: list[str]) -> Iterator[tuple[list[dict[str, int]], str]]:
    """Runs of each text and the text without their repeats."""
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = [len(s) for s in split]
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((numbers[w] for s in split for w in s), np.int64, sum(sizes))
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
    heads = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.searchsorted(runs[:, 0], heads)
    for own, head, a, b in zip(split, heads.tolist(), cuts.tolist(), cuts[1:].tolist()):
        mine = runs[a:b] - [head, head, 0]
        if len(mine):
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, mine[:, 0] + mine[:, 2], 1)
            np.add.at(change, mine[:, 1], -1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        spans = [{"start": s, "length": e - s, "period": p} for s, e, p in mine.tolist()]
        yield spans, b" ".join(own).decode("utf-8", "surrogatepass")


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Add ``runs`` (start and length in words, period; by start, then period) and ``collapsed_text``.

    A run has at least twelve words and two periods.  Its words after the first period are left out
    of ``collapsed_text``, whose words are joined by one space.  Null and blank texts have no
    runs and collapse to an empty one; columns of the same names are replaced, others pass through.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed_text: string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, collapsed = [], []
            for texts in portions(batch.to_pylist()):
                for spans, text in collapse(texts):
                    runs.append(spans)
                    collapsed.append(text)
            yield pa.StructArray.from_arrays([pa.array(runs, RUNS), pa.array(collapsed, pa.string())], ["runs", "collapsed_text"])

    docs = docs.drop("runs", "collapsed_text")
    return docs.withColumn("_found", found("text")).select(*[F.col(f"`{c}`") for c in docs.columns], "_found.*")
