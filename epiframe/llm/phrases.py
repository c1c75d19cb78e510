"""Find phrases whose words stand together far more often than chance would have it.

Counts come from a weighted de Bruijn graph of each language.  Every place in a text
adds one to the edge that starts there: the next five words, or fewer where the piece
ends.  A phrase of k words is a node, and its count is the flow that leaves it along
longer edges plus the edges that end with it (the correction for piece ends).  A node
whose whole flow runs along one longer edge lies on a path without branches; such
paths are compacted, so only their longest phrase is reported.

A frequent phrase consists of frequent words and frequent word pairs only.  Both are
counted first, and edges end where a pair is rare, which leaves few different edges.
Pairs meet by hash in fixed-size filters; all reported counts are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.bpe import portions
from epiframe.llm.common import attach, key_filter, passes, stored

LONGEST = 5
#: Distinct entries that a task counts before it hands them on; it remembers the codes of four times as many words.
HELD = 1 << 19
#: Stands between two pieces; no UTF-8 text has this byte.
END = b"\xff"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def piece_words(text: str) -> list[bytes]:
    """Words with A to Z lower-cased, and ``END`` wherever a piece ends."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).replace(b"\n", b" " + END + b" ").split()


def _texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language, in runs of a bounded length together."""
    found: dict[str, list[str]] = defaultdict(list)
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
        if text:
            found[lang].append(text)
    for lang, texts in found.items():
        for run in portions(texts):
            yield lang, run


def _counted(docs: DataFrame, entries: Callable[[str, list[bytes]], Iterable[bytes]]) -> DataFrame:
    """Count what ``entries`` finds in the words of each language: ``lang``, ``phrase`` and ``n``."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def emit(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            phrases = pa.array(found.keys(), pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.array([lang] * len(found)), phrases, pa.array(found.values(), pa.int64())], schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, texts in _texts_by_language(batch):
                counts[lang].update(entries(lang, piece_words("\n".join(texts))))
                counts[lang].pop(END, None)
                if sum(map(len, counts.values())) > HELD:
                    yield from emit(counts)
                    counts.clear()
        yield from emit(counts)

    found = docs.mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


class WordCodes(dict):
    """64-bit codes of one language's words, the same that Spark's ``xxhash64(lang, word)`` gives."""

    def __init__(self, lang: str):
        super().__init__({END: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, self.seed)
        if len(self) < 4 * HELD:
            self[word] = code
        return code

    def pairs(self, words: list[bytes], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """40-bit codes of all neighbouring words, and which of them are two frequent words."""
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        known = passes(frequent, codes.view(np.int64)) & (codes != 0)
        first, second = codes[:-1], codes[1:]
        mixed = (first ^ (first >> np.uint64(29))) * _PAIR + second
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _PAIR
        return (mixed >> np.uint64(24)).view(np.int64), known[:-1] & known[1:]


def _pair_counts(docs: DataFrame, frequent_words: np.ndarray) -> DataFrame:
    """Occurrences ``n`` of each ``pair`` of neighbouring frequent words, by the code of the pair."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(list(np.unique(np.concatenate(held), return_counts=True)), ["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, WordCodes] = {}
        held: list[np.ndarray] = []
        for batch in batches:
            for lang, texts in _texts_by_language(batch):
                codes = known.setdefault(lang, WordCodes(lang))
                pairs, both = codes.pairs(piece_words("\n".join(texts)), shared.value)
                held.append(pairs[both])
                if sum(map(len, held)) > 8 * HELD:
                    yield counted(held)
                    held.clear()
        if held:
            yield counted(held)

    return docs.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _edges(docs: DataFrame, frequent_words: np.ndarray, frequent_pairs: np.ndarray) -> DataFrame:
    """Weight ``n`` of every edge: up to five words from each place on, as far as the pairs are frequent."""
    spark = docs.sparkSession.sparkContext
    words_shared, pairs_shared = spark.broadcast(frequent_words), spark.broadcast(frequent_pairs)
    known: dict[str, WordCodes] = {}

    def edges(lang: str, words: list[bytes]) -> Iterator[bytes]:
        pairs, both = known.setdefault(lang, WordCodes(lang)).pairs(words, words_shared.value)
        joined = np.zeros(len(words) + LONGEST, bool)
        joined[: len(pairs)] = both & passes(pairs_shared.value, pairs)
        ends, going = np.arange(len(words)) + 1, np.ones(len(words), bool)
        for k in range(LONGEST - 1):
            going &= joined[k : k + len(words)]
            ends += going
        starts = np.flatnonzero(joined[: len(words)])
        return (b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends[starts].tolist()))

    return _counted(docs, edges)


#: Number of words of a phrase, in SQL.
N_WORDS = "length(phrase) - length(replace(phrase, ' ')) + 1"


def phrase_counts(docs: DataFrame, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of all phrases of two to five words with at least ``min_count`` occurrences.

    Both have ``lang``, ``phrase`` and ``n``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(_counted(docs, lambda _, words: words), "word-counts")
    frequent = key_filter(words.where(F.col("n") >= min_count).select(F.xxhash64("lang", "phrase").alias("word")), "word")
    pairs = key_filter(_pair_counts(docs, frequent).where(F.col("n") >= min_count), "pair")
    edges = stored(_edges(docs, frequent, pairs).withColumn("k", F.expr(N_WORDS)), "phrase-edges")

    flow, levels = None, None
    for k in range(LONGEST, 1, -1):
        ending = edges.where(F.col("k") == k).select("lang", "phrase", "n")
        if flow is not None:
            ending = ending.union(flow.select("lang", F.substring_index("phrase", " ", k), "n"))
        flow = ending.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        level = flow.where(F.col("n") >= min_count)
        levels = level if levels is None else levels.union(level)
    return words, stored(levels, "phrase-counts")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Texts are split at ``. , ; : ! ?`` and line ends into pieces and those at blanks
    into words.  Cutting a phrase in two gives ``floor(1000 a n / (l r))``, where a, l
    and r count the phrase and its parts and n all words of the language; the
    lowest score counts, then the shortest first part.  Phrases that only occur inside one longer phrase
    are left out.  Null languages count as ``und``, null texts have no words,
    repeated rows count each time, and an empty table gives no rows.
    """
    words, phrases = phrase_counts(docs, min_count)
    inner = f"explode(array(substring_index(phrase, ' ', {N_WORDS} - 1), substr(phrase, instr(phrase, ' ') + 1)))"
    on_a_path = phrases.where(f"{N_WORDS} > 2").select("lang", F.expr(inner).alias("phrase"), "n").distinct()
    kept = phrases.join(on_a_path, ["lang", "phrase", "n"], "left_anti")

    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("n_rows"))
    kept = stored(attach(kept, totals.join(sizes, "lang"), "lang", "phrase"), "branching-phrases")

    cuts = kept.select("lang", "phrase", F.expr(f"explode(sequence(1, {N_WORDS} - 1))").alias("cut"))
    first = F.expr("substring_index(phrase, ' ', cut)")
    rest = F.expr("substr(phrase, length(substring_index(phrase, ' ', cut)) + 2)")
    sides = F.explode(F.array(F.struct(F.lit(True).alias("is_first"), first.alias("part")), F.struct(F.lit(False).alias("is_first"), rest.alias("part"))))
    parts = cuts.select("lang", "phrase", "cut", sides.alias("side")).select(
        "phrase", "cut", "side.is_first", F.struct("lang", F.col("side.part").alias("part")).alias("part")
    )
    frequent = words.where(F.col("n") >= min_count).union(phrases).select(
        F.struct("lang", F.col("phrase").alias("part")).alias("part"), F.col("n").alias("f")
    )
    counts = frequent.join(parts.groupBy("part").agg(F.count("*").alias("n_rows")), "part")
    counted = attach(parts, stored(counts, "part-counts"), "part", "phrase")
    both = counted.groupBy(F.col("part.lang").alias("lang"), "phrase", "cut").agg(
        F.max(F.when(F.col("is_first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("is_first"), F.col("f"))).alias("r")
    )
    both = both.join(kept.withColumnRenamed("n", "a"), ["lang", "phrase"])
    score = F.expr(
        "cast(cast(1000 * a AS decimal(19,0)) * cast(total AS decimal(18,0)) AS decimal(38,0))"
        " div cast(cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)) AS decimal(38,0))"
    )
    least = both.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "total")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = least.select("lang", "phrase", "at.*").withColumn("rank", F.row_number().over(order).cast("long"))
    return found.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
