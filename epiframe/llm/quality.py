"""Line-first cleaning of documents.

Every line of a text is judged by three rules (punctuation, navigation and
boilerplate); failing lines go, and a document that loses too much of its text
that way, or fails the basic word checks, is rejected.  All of it is column
expressions on one row at a time: no shuffle, and a long text costs only its
own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import WORD_GAP, words_of

#: A mark that ends a sentence, with closing quotes or brackets, before white space or the end of the line.
SENTENCE_END = r"""[.!?。！？…]["'”’»)\]]*(?:\s|$)"""
#: The same for other scripts: Unicode's Sentence_Terminal characters and the Tibetan shads.  Thai and Lao part sentences
#: by a space alone, so a letter of theirs before one will do.  The look ahead spares most characters the long list.
OTHER_SENTENCE_END = (
    r"(?=[^\x00-\u0588])(?:["
    r"\u0589\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965\u0F0D-\u0F11\u0F14"
    r"\u104A\u104B\u1362\u1367\u1368\u166E\u1735\u1736\u17D4\u17D5\u1803\u1809\u1944\u1945\u1AA8-\u1AAB\u1B5A\u1B5B"
    r"\u1B5E\u1B5F\u1B7D\u1B7E\u1C3B\u1C3C\u1C7E\u1C7F\u203C\u203D\u2047-\u2049\u2E2E\u2E3C\u2E53\u2E54"
    r"\u3002\uA4FF\uA60E\uA60F\uA6F3\uA6F7\uA876\uA877\uA8CE\uA8CF\uA92F\uA9C8\uA9C9\uAA5D-\uAA5F"
    r"\uAAF0\uAAF1\uABEB\uFE52\uFE56\uFE57\uFF01\uFF0E\uFF1F\uFF61\x{10A56}\x{10A57}\x{10F55}-\x{10F59}"
    r"\x{10F86}-\x{10F89}\x{11047}\x{11048}\x{110BE}-\x{110C1}\x{11141}-\x{11143}\x{111C5}\x{111C6}"
    r"\x{111CD}\x{111DE}\x{111DF}\x{11238}\x{11239}\x{1123B}\x{1123C}\x{112A9}\x{1144B}\x{1144C}"
    r"\x{115C2}\x{115C3}\x{115C9}-\x{115D7}\x{11641}\x{11642}\x{1173C}-\x{1173E}\x{11944}\x{11946}"
    r"\x{11A42}\x{11A43}\x{11A9B}\x{11A9C}\x{11C41}\x{11C42}\x{11EF7}\x{11EF8}\x{16A6E}\x{16A6F}\x{16AF5}"
    r"\x{16B37}\x{16B38}\x{16B44}\x{16E98}\x{1BC9F}\x{1DA88}"
    r"""]["'”’»)\]」』）]*|[\p{IsThai}\p{IsLao}])(?:\s|$)"""
)
#: Words that carry doubled exclamation marks or runs of symbols.
NOISY_WORD = r"[!?]{2,}(?=\s|$)|[#*$%&@~^=+]{2,}(?=\s|$)"
#: Separators between the entries of a menu or breadcrumb.
SEPARATOR = r"(?:^|\s)[|»›>•·/](?=\s|$)"
#: Phrases of site furniture, licence lines and placeholder text.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|(?:use|accept)s? (?:of )?cookies"
    r"|enable javascript|javascript is (?:disabled|required)|lorem ipsum|subscribe to our|sign up for our"
    r"|licensed under the|^\s*(?:©|\(c\)|copyright\b)"
)
SYMBOLS = "#*$%&|<>"
#: Characters of a line to each separator or noisy word from which on it fails; length of a boilerplate line.
PER_SEPARATOR, PER_NOISY_WORD, BOILERPLATE_LENGTH = 30, 25, 250


def _failed_rule(line: Column) -> Column:
    """Name of the first rule a line fails; null for a good or blank line."""
    size = F.length(line)
    ends_sentence = line.rlike(SENTENCE_END) | line.rlike(OTHER_SENTENCE_END)
    return (
        F.when(~line.rlike(r"[^\x20\x09-\x0D]"), F.lit(None))
        .when(F.regexp_count(line, F.lit(SEPARATOR)) * PER_SEPARATOR > size, "navigation")
        .when(~ends_sentence | (F.regexp_count(line, F.lit(NOISY_WORD)) * PER_NOISY_WORD > size), "punctuation")
        .when((size <= BOILERPLATE_LENGTH) & line.rlike(BOILERPLATE), "boilerplate")
    )


def word_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word and line counts that the basic checks read.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows that the text holds more
    than once, first places included), in place of columns of those names.
    Windows are compared by 64-bit hash.
    Null text counts as empty.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    keep = [F.col(f"`{c}`") for c in docs.columns]
    step = docs.select(*keep, words_of(F.col(text)).alias("_words"), lines.alias("_lines"))
    last = F.size("_words") - 3
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    step = step.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, WORD_GAP, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(last > 0, windows).alias("_hashes"),
    )
    # Only texts that repeat a window need their windows in order.
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    step = step.withColumn(
        "_windows", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed)
    ).drop("_hashes")
    repeated = F.filter(
        "_windows",
        lambda x, i: (x["h"] == F.get("_windows", i - 1)["h"]) | (x["h"] == F.get("_windows", i + 1)["h"]),
    )
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return step.withColumn(
        "n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")
    ).drop("_windows")


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_lost_share: float = 0.3,
) -> DataFrame:
    """Judge every document by its lines.

    Adds the columns of :func:`word_statistics`, ``base_failed`` (too few
    words, or too many inside repeated windows), ``clean_text`` (the text
    without failing lines, blank lines kept), ``lost_share`` (the part of the
    text, in characters, that failed a rule or repeats an earlier line) and
    ``kept``.  Null and empty texts fail the basic check; extra columns pass
    through; repeated rows are judged alike.
    """
    out = word_statistics(docs, text)
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(body, "\n", -1)
    good = F.filter(lines, lambda x: _failed_rule(x).isNull())
    out = out.withColumn("clean_text", F.array_join(good, "\n"))
    lost = F.length(body) - F.length(F.array_join(F.array_distinct(F.split("clean_text", "\n", -1)), "\n"))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    out = out.withColumn("base_failed", base_failed).withColumn(
        "lost_share", F.when(F.length(body) > 0, lost / F.length(body)).otherwise(0.0)
    )
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost_share))
