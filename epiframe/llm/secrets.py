"""Find secrets in texts and remove false positives with a random forest.

Candidates are long runs of the characters of keys and tokens with a digit among
them, and whatever is assigned to a name like ``password``.  Most are harmless:
checksums, paths, numbers, addresses.  A random
forest trained on labelled findings tells them apart by length, character
transitions, how much of the candidate dictionary words cover, path marks and
the neighbouring words.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import attach, stored, words_of

#: A run of at least twelve characters of keys, tokens and passwords, one of them a digit.  It is tried at its start only.
CANDIDATE = r"(?<![A-Za-z0-9+/_=.:@~%!$-])(?=[A-Za-z+/_=.:@~%!$-]*+[0-9])[A-Za-z0-9+/_=.:@~%!$-]{12,}+"
SECRET_WORD = r"(?i)secret|token|passw|passphrase|pwd|api.?key|access.?key|private|auth|credential|bearer"
#: A name with a secret word, an assignment mark and (group 1) the value: quoted, or unbroken up to the next name.
#: Quotes may be escaped, as in JSON inside a string.  The counts keep the time for odd texts in proportion to their length.
ASSIGNMENT = (
    rf"(?i)(?<![\w.-])[\w.-]*?(?:{SECRET_WORD[4:]})[\w.-]{{0,60}}+[\\\"'`\])]{{0,3}}+[ \t]{{0,9}}+(?::=|=>|={{1,3}}|:)[ \t]{{0,9}}+"
    r"(?:(?:bearer|basic|digest)[ \t]{1,9}+)?"
    r"""(\\"[^"\\\n]{1,4096}+\\"|"(?!")[^"\\\n]{0,4096}+(?:\\.[^"\\\n]{0,4096}+){0,200}+"|'(?!')[^'\\\n]{0,4096}+(?:\\.[^'\\\n]{0,4096}+){0,200}+'"""
    r"""|(?:[^\s"'`,;&\\)}\]]{1,4096}+|["'`,;&\\)}\]](?=[\p{L}\p{N}!?#$%*@^])(?![\w.-]{1,60}+\\?["']?[ \t]{0,9}[=:])){1,200}+)"""
)
#: How a word starts that goes on with the next field of a record.
NEXT_FIELD = r"""^["'`]?[,;&]"""
HARMLESS_WORD = r"(?i)commit|sha\d*|md5|hash|checksum|digest|revision|uuid|version|order|invoice|file|path"
NUMBERS = [
    "length", "transitions", "digit_share", "distinct_share", "dictionary_share",
    "path_marks", "is_address", "secret_word", "harmless_word",
]


def _words(text: Column) -> Column:
    """The words of a text in order; an assignment to a secret name is one word, even if its value holds spaces."""
    parts = F.zip_with(
        F.split(text, ASSIGNMENT, -1),
        F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(0)),
        lambda plain, assigned: F.concat(words_of(plain), F.array_compact(F.array(assigned))),
    )
    return F.when(text.rlike(ASSIGNMENT), F.flatten(parts)).otherwise(words_of(text))


def _candidates(word: Column) -> Column:
    """All candidates in a word, each with ``lead``, the name or word that stands before it in there."""
    value = F.regexp_replace(F.regexp_extract(word, "^" + ASSIGNMENT, 1), r"""^\\?["']|\\?["']$""", "")
    assigned = F.array(F.struct(value.alias("candidate"), F.regexp_extract(word, r"^[\w.-]+", 0).alias("lead")))
    lead = lambda before: F.regexp_extract(F.substring(before, -40, 40), r"([\p{L}\p{N}_-]+)[^\p{L}\p{N}_-]*$", 1)
    found = F.zip_with(
        F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)),
        F.split(word, CANDIDATE, -1),
        lambda c, before: F.struct(c.alias("candidate"), lead(before).alias("lead")),
    )
    return F.when(word.rlike("^" + ASSIGNMENT), assigned).otherwise(F.filter(found, lambda x: x["candidate"].isNotNull()))


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every candidate of the whole texts: ``doc_id``, ``place`` (number of the word), ``candidate`` and ``near``.

    ``near`` has up to three words before, what leads to the candidate inside its own word, and one word after, as far as
    they have letters or digits and belong to the same field.
    """
    words = docs.select("doc_id", _words(F.col(text)).alias("words"))
    places = F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("place"), _candidates(w).alias("found"))),
        lambda x: F.size(x["found"]) > 0,
    )
    found = words.select("doc_id", "words", F.explode(places).alias("at"))
    near = [F.get("words", F.col("at.place") + k) for k in (-3, -2, -1, 0, 1)]
    found = found.select("doc_id", "at.place", F.array(*near).alias("words"), F.explode("at.found").alias("c"))
    before, own, after = F.slice("words", 1, 3), F.get("words", F.lit(3)), F.get("words", F.lit(4))
    near = F.concat(
        F.when(own.rlike(NEXT_FIELD), F.slice("words", 1, 0)).otherwise(before),
        F.array(F.col("c.lead"), F.when(~after.rlike(NEXT_FIELD), after)),
    )
    near = F.transform(F.filter(near, lambda w: w.rlike(r"[\p{L}\p{N}]")), lambda w: F.lower(F.substring(w, 1, 40)))
    return found.select("doc_id", "place", "c.candidate", near.alias("near"))


def labelled_candidates(findings: DataFrame) -> DataFrame:
    """Candidates of reviewed findings with their ``label``, 1 for a secret, to learn from.

    ``findings`` has ``finding_id``, ``text``, ``value`` and ``is_secret``; a candidate is labelled if it holds
    the value or is a part of it.  Findings that nobody reviewed, or that have no candidate, teach nothing.
    """
    reviewed = findings.where("is_secret IS NOT NULL AND value != ''").select(
        F.col("finding_id").alias("doc_id"), "text", "value", F.col("is_secret").cast("double").alias("label")
    )
    found = find_candidates(reviewed).join(reviewed.select("doc_id", "value", "label"), "doc_id")
    same = F.contains("candidate", "value") | F.contains("value", "candidate")
    return found.where(same & (F.length("candidate") > 0)).drop("value")


def frequent_words(docs: DataFrame, min_share: float = 1 / 2000, text: str = "text") -> DataFrame:
    """Lower-case words of three letters or more that occur at least twice, and ``min_share`` times per document."""
    min_count = max(2, math.ceil(min_share * docs.count()))
    words = docs.select(F.explode(words_of(F.lower(text))).alias("word")).where(F.col("word").rlike(r"^\p{L}{3,}$"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).select("word")


def add_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the numbers the forest reads; ``dictionary`` has distinct lower-case words in ``word``."""
    c = F.col("candidate")
    runs = F.regexp_extract_all(F.lower("candidate"), F.lit(r"[a-z]{3,}"), F.lit(0))
    parts = candidates.select("candidate").distinct().select("candidate", F.explode(runs).alias("word"))
    sizes = parts.join(dictionary, "word", "left_semi").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    counts = candidates.groupBy("candidate").agg(F.count("*").alias("n_rows"))
    covered = stored(counts.join(sizes, "candidate"), "dictionary-cover")
    near = F.array_join("near", " ")
    change = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    number = {
        "length": F.length(c),
        "transitions": F.regexp_count(c, F.lit(change)) / F.length(c),
        "digit_share": F.regexp_count(c, F.lit("[0-9]")) / F.length(c),
        "distinct_share": F.size(F.array_distinct(F.split(c, ""))) / F.length(c),
        "dictionary_share": F.coalesce(F.col("covered"), F.lit(0)) / F.length(c),
        "path_marks": F.regexp_count(c, F.lit(r"[/.:]")),
        "is_address": c.rlike(r"@|://|^\d{1,3}(\.\d{1,3}){3}").cast("int"),
        "secret_word": near.rlike(SECRET_WORD).cast("int"),
        "harmless_word": near.rlike(HARMLESS_WORD).cast("int"),
    }
    out = attach(candidates, covered, "candidate", "place")
    return out.withColumns({k: v.cast("double") for k, v in number.items()}).drop("covered")


def train_filter(findings: DataFrame, dictionary: DataFrame, max_rows: int = 20_000, seed: int = 7) -> PipelineModel:
    """Fit the forest on labelled findings (columns of :func:`find_candidates` and ``label``, 1 for a secret).

    At most ``max_rows`` findings are used, those whose hash comes first.
    """
    sample = findings.where("label IS NOT NULL").orderBy(F.xxhash64(F.lit(seed), "candidate", "near")).limit(max_rows)
    rows = stored(add_features(stored(sample, "labelled-findings"), dictionary), "finding-features")
    if rows.select("label").distinct().count() < 2:
        raise ValueError("labelled findings must hold both secrets and false positives")
    stages = [
        HashingTF(inputCol="near", outputCol="near_words", numFeatures=64, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "near_words"], outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=8, seed=seed, featureSubsetStrategy="onethird"),
    ]
    return Pipeline(stages=stages).fit(rows)


def scan_secrets(docs: DataFrame, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All candidates of the documents with the probability of being a secret.

    Returns ``doc_id``, ``place``, ``candidate``, ``probability`` and
    ``is_secret``.  Null and empty texts have no candidates, and repeated rows
    give their candidates each.
    """
    dictionary = stored(frequent_words(docs), "frequent-words")
    model = train_filter(findings, dictionary)
    scored = model.transform(add_features(stored(find_candidates(docs), "secret-candidates"), dictionary))
    probability = vector_to_array("probability")[1]
    return scored.select("doc_id", "place", "candidate", probability.alias("probability"), (probability >= threshold).alias("is_secret"))
