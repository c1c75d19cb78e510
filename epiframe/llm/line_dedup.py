"""Remove lines that nearly repeat an earlier line anywhere in the corpus.

An exact set-similarity join of word sets.  Lines with equal sets meet by
hash.  The others are compared through their rarest words: two sets whose
Jaccard similarity reaches the threshold share a word among the first few in
order of rarity (prefix filter), differ little in size (length filter) and have
enough words left from the shared one on (positional filter).  A small bitmap of
each set bounds their difference before the words themselves are compared.

Lines that share a rare word first name only their likest earlier line.  What that
settles needs no further partner, so a large group of near copies costs one
comparison of words a line; the lines it leaves open meet all earlier ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import WORD_GAP, among, attach, byte_at, stored

#: Counters of the word-frequency table; its size is the same for any corpus.
COUNTERS = 1 << 20
#: A word is one number: its rarity in the highest byte, 56 bits of its hash below.
RARITY_STEP = 1 << 56
BITMAPS = ("b0", "b1")
#: Lines with one rare word that meet each other at first; more are dealt out to blocks of about this size.
BLOCK = 4096
PLACE = ["doc_id", "line_no"]


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that has a word, without white space at its ends."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return lines.select(*PLACE, F.btrim("line", F.lit(" \t\n\x0b\f\r")).alias("line")).where("line != ''")


def _distinct_words() -> Column:
    """Hashes of a line's distinct words; telling numbers apart is far cheaper than strings."""
    return F.array_distinct(F.transform(F.split("line", WORD_GAP, -1), lambda w: F.xxhash64(w)))


def _rarity(docs: DataFrame) -> bytes:
    """One byte for each of ``COUNTERS`` word counts, three steps to a doubling.

    A word reads the byte its hash names, so its count is never taken for lower
    than it is; 0 means that the corpus has the word once.
    """
    words = docs.select(F.explode(F.split("text", WORD_GAP, -1)).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(F.lit(COUNTERS - 1)).cast("int").alias("id")).count()
    step = F.least(F.lit(127), F.floor(3 * F.log2("count"))).cast("byte").alias("step")
    found = counts.where("count > 1").select("id", step).toArrow()
    steps = np.zeros(COUNTERS, np.uint8)
    steps[found["id"].to_numpy()] = found["step"].to_numpy()
    return steps.tobytes()


def _ranked(words: Column, rarity: bytes) -> Column:
    """Hashed words as numbers in order of rarity."""
    step = lambda w: F.shiftleft(byte_at(F.lit(rarity), w.bitwiseAND(F.lit(COUNTERS - 1))).cast("long"), 56)
    return F.sort_array(F.transform(words, lambda w: step(w).bitwiseOR(w.bitwiseAND(F.lit(RARITY_STEP - 1)))))


def _bitmap(words: Column, part: int) -> Column:
    """64 bits, one turned over for every word of one half of all words; sets differ in at least as many words as bits."""
    mine = lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(1).cast("long")).bitwiseXOR(F.lit(part).cast("long"))
    bit = lambda w: F.call_function("shiftleft", mine(w), w.bitwiseAND(F.lit(63).cast("long")).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def _least_shared(a: Column, b: Column, similarity: float) -> Column:
    """Words that sets of sizes ``a`` and ``b`` must share to reach the similarity."""
    return F.ceil((a + b) * F.lit(similarity / (1 + similarity)) - F.lit(1e-9))


def _differing_bits() -> Column:
    """Bits in which the bitmaps of a line and an earlier one differ."""
    return sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"e_{b}"))) for b in BITMAPS), F.lit(0))


def _may_match(similarity: float) -> Column:
    """Length, positional and bitmap filters between a line and an earlier one that share a rare word."""
    need = _least_shared(F.col("size"), F.col("e_size"), similarity)
    # ``left``: a set's words from the shared one on.
    return (F.least("left", "e_left") >= need) & (_differing_bits() <= F.col("size") + F.col("e_size") - 2 * need)


def line_sets(docs: DataFrame, similarity: float) -> DataFrame:
    """``size`` and ``set_key`` of the set of words of every line that has one, bitmaps of it, and the ``rare`` words of its prefix."""
    lines = _lines(docs).select(*PLACE, _ranked(_distinct_words(), _rarity(docs)).alias("words"))
    n = F.size("words")
    rare = F.slice("words", 1, n - F.ceil(n * F.lit(similarity) - F.lit(1e-9)).cast("int") + 1)
    bitmaps = [_bitmap(F.col("words"), k).alias(b) for k, b in enumerate(BITMAPS)]
    return lines.select(*PLACE, n.alias("size"), F.xxhash64("words").alias("set_key"), *bitmaps, rare.alias("rare"))


def _n_blocks(word: Column) -> Column:
    """Blocks that the lines with a word are dealt out to, from the word's count rounded up."""
    return F.ceil(F.pow(F.lit(2.0), (F.shiftright(word, 56) + 1) / 3) / BLOCK).cast("int")


def _index(sets: DataFrame) -> DataFrame:
    """One row for every rare word of a line that the corpus has more than once."""
    words = sets.select(*PLACE, "size", *BITMAPS, F.posexplode("rare").alias("at", "word")).where(F.col("word") >= RARITY_STEP)
    return words.withColumn("left", F.col("size") - F.col("at")).drop("at")


def _in_block(index: DataFrame, block: Column) -> DataFrame:
    """Index rows by ``meet``, a short hash of word and block: lines that meet by chance cost a comparison, never a result."""
    return index.withColumn("block", block).withColumn("meet", F.hash("word", "block")).drop("word", "block")


def _meetings(asking: DataFrame, answering: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a line and an earlier one (``e_doc``, ``e_line``) in the same block of a rare word that may be alike."""
    names = {"doc_id": "e_doc", "line_no": "e_line"}
    # Shuffled before it is renamed, so that a table that meets itself is shuffled once.
    asking, answering = (x.repartition("meet") for x in (asking, answering))
    earlier = answering.select(*[F.col(c).alias(names.get(c, f"e_{c}")) for c in answering.columns])
    is_later = (F.col("e_doc") < F.col("doc_id")) | ((F.col("e_doc") == F.col("doc_id")) & (F.col("e_line") < F.col("line_no")))
    return asking.join(earlier.hint("merge"), (F.col("meet") == F.col("e_meet")) & is_later & _may_match(similarity))


def _verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The lines (``doc_id``, ``line_no``) of stored pairs whose Jaccard similarity reaches the threshold.

    Their words are taken from the texts again.  A filter of fixed size keeps most other lines from being moved.
    """
    places = F.explode(F.array(F.xxhash64(*PLACE), F.xxhash64("e_doc", "e_line"))).alias("place")
    wanted = among(pairs.select(places), "place")
    picked = stored(_lines(docs).where(wanted(F.xxhash64(*PLACE))).select(*PLACE, _distinct_words().alias("words")), "paired-lines")
    own = picked.withColumnRenamed("words", "own")
    other = picked.select(F.col("doc_id").alias("e_doc"), F.col("line_no").alias("e_line"), F.col("words").alias("other"))
    both = pairs.join(own, PLACE).join(other, ["e_doc", "e_line"])
    shared = F.size(F.array_intersect("own", "other"))
    alike = shared >= (F.size("own") + F.size("other") - shared) * F.lit(similarity) - F.lit(1e-9)
    return both.where(alike).select(*PLACE).distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Places (``doc_id``, ``line_no``) of lines that nearly repeat an earlier line.

    Lines are ordered by document id and place.  A line counts as repeated if any
    earlier line, removed itself or not, reaches the Jaccard similarity of their
    distinct words.  Short lines count like long ones; lines without a word
    are never repeated.  Words are compared by their 64-bit hash, those of equal lines by 56 bits.
    """
    lines = stored(line_sets(docs, similarity), "line-sets")
    place = F.struct(*PLACE)
    sets = lines.groupBy("set_key", "size").agg(
        F.min(F.struct(*PLACE, *BITMAPS, "rare")).alias("first"), F.count("*").alias("n_rows")
    )
    sets = stored(sets.select("set_key", "size", "n_rows", "first.*"), "distinct-lines")
    copied = sets.where("n_rows > 1").select(F.xxhash64("set_key", "size").alias("same"), place.alias("first"), "n_rows")
    same = attach(lines.select(*PLACE, F.xxhash64("set_key", "size").alias("same")), copied, "same", "doc_id")
    same = same.where(F.col("first") != place).select(*PLACE)

    # A smaller set reaches the similarity with its equals only: one word more or less is already too much.
    sets = sets.where(F.col("size") >= (F.col("size") + 1) * F.lit(similarity) - F.lit(1e-9))
    own_block = F.pmod(F.xxhash64(*PLACE), _n_blocks(F.col("word"))).cast("int")
    index = _in_block(_index(sets), own_block)
    partner = F.struct("e_doc", "e_line")
    met = _meetings(index, index, similarity).groupBy(*PLACE).agg(
        F.min(F.struct(_differing_bits().alias("bits"), "e_doc", "e_line")).alias("e"), (F.min(partner) != F.max(partner)).alias("more")
    )
    met = stored(met.select(*PLACE, "e.e_doc", "e.e_line", "more"), "likest-lines")
    settled = stored(_verified(met, docs, similarity), "settled-lines")

    # A line that met one partner at most has met all lines of its words with a single block.
    dealt_out = sets.where(F.exists("rare", lambda w: _n_blocks(w) > 1)).select(*PLACE, F.lit(False).alias("more"))
    left = met.where("more").select(*PLACE, "more").union(dealt_out).groupBy(*PLACE).agg(F.max("more").alias("more"))
    left = sets.join(stored(left.join(settled, PLACE, "left_anti"), "open-lines"), PLACE)
    unasked = F.transform("rare", lambda w: F.when(F.col("more") | (_n_blocks(w) > 1), w))
    asking = stored(_index(left.withColumn("rare", unasked)), "open-index")
    open_words = among(asking.select("word"), "word")
    answering = _in_block(_index(sets).where(open_words(F.col("word"))), own_block)
    every_block = F.explode(F.sequence(F.lit(0), _n_blocks(F.col("word")) - 1))
    others = _meetings(_in_block(asking, every_block), answering, similarity)
    others = stored(others.select(*PLACE, "e_doc", "e_line").distinct(), "other-lines")
    return same.union(settled).union(_verified(others, docs, similarity)).distinct()


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one.

    Adds ``clean_text`` and ``n_removed``.  Null text stays null and texts with
    nothing to remove are unchanged; rows that share an id and a text lose the
    same lines; extra columns pass through.
    """
    gone = repeated_lines(docs, similarity).groupBy(F.col("doc_id").alias("_doc"))
    gone = stored(gone.agg(F.collect_set("line_no").alias("_gone")), "lines-to-drop")
    docs = docs.drop("clean_text", "n_removed")
    # Only texts that lose lines have to move.
    loses = among(gone.select(F.xxhash64("_doc").alias("key")), "key")(F.xxhash64("doc_id"))
    changed = docs.where(loses)
    joined = changed.join(gone, changed["doc_id"] == gone["_doc"], "left")
    kept = F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains("_gone", i))
    changed = joined.select(
        *[changed[f"`{c}`"] for c in docs.columns],
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("clean_text"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
    return docs.where(~loses).select("*", F.col("text").alias("clean_text"), F.lit(0).cast("long").alias("n_removed")).union(changed)
