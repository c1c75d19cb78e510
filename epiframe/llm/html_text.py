"""Main text of web pages, with boilerplate found by repetition within a host.

Markup tells most of it: scripts, menus, forms and the like never count, and a
page that names its article is taken at its word, but for notices: whole blocks
that the host repeats in articles with nothing else in common.  For other pages, the
token streams of a host's pages are laid end to end and their suffixes grouped
by their first tokens, which is a suffix array read to a fixed depth: a token is
inside a long substring repeated on another page exactly if a suffix of that
depth over it is.  Covered tokens go and unique runs stay.  Pages with the same
longest block are copies of one article and count as one page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import among, attach, stored

#: Tokens that a repeated substring has at least.
DEPTH = 8
#: Different articles of a host that must hold a block before it counts as a notice.
ARTICLES = 5
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?][^>]*>",
    re.S | re.I,
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements, and words of a class or id, that are never main text.
FURNITURE = frozenset("nav footer aside form button menu dialog".split())
FURNITURE_NAME = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?"""
    r"""|disqus|footer|menu|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*)(?![a-z])""",
    re.I,
)
#: Blocks that an opening tag ends because they cannot hold it.  A paragraph ends at any block.
_ROWS = frozenset("tr thead tbody tfoot".split())
ENDS = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "tr": frozenset(["td", "th", "tr"]),
    **dict.fromkeys(["thead", "tbody", "tfoot"], _ROWS | {"td", "th"}),
}
TABLE_PARTS = _ROWS | {"table", "td", "th", "caption"}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def still_open(elements: list[str], tag: str, closing: bool) -> int:
    """How many of the open elements stay open at a tag, with end tags that HTML lets pages leave out."""
    left = len(elements)
    is_block = tag in BLOCKS or tag in FURNITURE
    if closing:
        for k in range(left - 1, -1, -1):
            if elements[k] == tag:
                return k
            if elements[k] in ("td", "th", "caption") and tag not in TABLE_PARTS or not is_block and elements[k] in BLOCKS:
                break
        return left
    for k in range(left - 1, -1, -1) if is_block else ():
        if elements[k] == "p" or elements[k] in ENDS.get(tag, ()):
            left = k
        elif elements[k] in BLOCKS or elements[k] in FURNITURE:
            break
    return left


def page_blocks(page: str) -> tuple[list[str], list[str], bool]:
    """Blocks of main text, other visible blocks, and whether the page names its main part."""
    inside: list[str] = []
    outside: list[str] = []
    free: list[str] = []
    parts: list[str] = []
    elements: list[str] = []  # open around and inside the skipped one, which is number ``skipped`` from 1
    landmark = skipped = 0
    named, at = False, 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            (outside if skipped else inside if landmark else free).append(text)

    for m in MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in BLOCKS or tag in FURNITURE:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if not tag or tag in VOID:
            continue
        closing, main = bool(m[2]), tag in ("article", "main")
        if skipped and main and not closing and not landmark:
            skipped = 0  # furniture left open before the main part begins
        left = still_open(elements, tag, closing)
        own_end = closing and left == skipped - 1 and elements[left] == tag
        if left < skipped:
            end_block()
            skipped = 0
        del elements[left:]
        if not closing:
            elements.append(tag)
        if skipped or own_end:
            continue
        if not closing and (
            tag in FURNITURE or tag == "header" and not landmark or tag not in ("html", "body") and FURNITURE_NAME.search(m[4])
        ):
            end_block()
            skipped = len(elements)
        elif main:
            landmark, named = max(0, landmark + (-1 if closing else 1)), True
    parts.append(page[at:])
    end_block()
    return (inside, free + outside, True) if named else (free, outside, False)


def suffix_keys(tokens: list[str], depth: int) -> list[int]:
    """A key for the first ``depth`` tokens of every suffix that has as many."""
    words = [t.encode("utf-8", "surrogatepass") for t in tokens]
    keys = (xxhash.xxh64_intdigest(b" ".join(words[k : k + depth])) for k in range(len(words) - depth + 1))
    return [k - (1 << 64) if k >> 63 else k for k in keys]


def uncovered(blocks: list[str], starts: list[int], depth: int) -> list[str]:
    """Blocks without the tokens that the suffixes at ``starts`` cover."""
    covered = {k + d for k in starts for d in range(depth)}
    out, at = [], 0
    for block in blocks:
        tokens = block.split(" ")
        out.append(" ".join(t for k, t in enumerate(tokens, at) if k not in covered))
        at += len(tokens)
    return [b for b in out if b]


def long_blocks(blocks: list[str], depth: int) -> list[tuple[int, int, int]]:
    """Place and key of each block of at least ``depth`` tokens, with a key of the rest of its article.

    The key of the rest is its least suffix key, which near copies of an article mostly share.
    """
    least = {k: min(keys) for k, b in enumerate(blocks) if (keys := suffix_keys(b.split(" "), depth))}
    first = sorted(least, key=least.get)[:2]
    tokens = {k: blocks[k].split(" ") for k in least}
    return [(k, suffix_keys(tokens[k], len(tokens[k]))[0], least[first[first[0] == k]]) for k in least] if len(first) == 2 else []


def without_notices(named: DataFrame, host: Column) -> DataFrame:
    """Pages that name their article, less the blocks that are notices of their host.

    A block that stands mostly in copies of one article is part of it, however many there are.
    """
    named = named.withColumn("row", F.xxhash64("page_id", "url", "blocks"))
    places = named.select("row", host.alias("host"), F.explode("long_blocks").alias("b")).select(
        "row", F.xxhash64("host", "b.block").alias("key"), "b.at", "b.rest"
    )
    articles = places.groupBy("key", "rest").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.count("*").alias("articles"), F.max("n").alias("most"), F.sum("n").alias("n_rows")
    )
    notices = articles.where((F.col("articles") >= ARTICLES) & (2 * F.col("most") <= F.col("n_rows")))
    notices = stored(notices.select("key", "n_rows", F.lit(True).alias("notice")), "notices")
    found = attach(places, notices, "key", "row").where("notice").groupBy("row").agg(F.collect_set("at").alias("gone"))
    found = stored(found, "pages-with-notices")
    has_notice = among(found, "row")(F.col("row"))
    kept = F.filter("blocks", lambda b, k: ~F.coalesce(F.array_contains("gone", k), F.lit(False)))
    changed = named.where(has_notice).join(found, "row", "left").select("page_id", "url", kept.alias("blocks"))
    return named.where(~has_notice).select("page_id", "url", "blocks").union(changed)


def main_text(pages: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, blocks joined by an empty line.

    Character references are decoded and white space inside a block becomes one
    space.  Null or empty html gives an empty text; pages with a null url form
    a host of their own; rows that share an id are told apart.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, url, page in zip(batch["page_id"], batch["url"], batch["html"]):
                text, other, named = page_blocks(page or "")
                longest = max(text, key=len, default="")
                stream = " ".join(other if named else text).split(" ")
                rows.append((page_id, url, named, text, suffix_keys(stream, depth), xxhash.xxh32_intdigest(longest.encode("utf-8", "surrogatepass")),
                             [dict(zip(("at", "block", "rest"), b)) for b in long_blocks(text, depth)] if named else []))
            yield pd.DataFrame(rows, columns=["page_id", "url", "named", "blocks", "suffixes", "longest", "long_blocks"])

    columns = "page_id long, url string, named boolean, blocks array<string>, suffixes array<long>, longest long"
    columns += ", long_blocks array<struct<at int, block long, rest long>>"
    parsed = stored(pages.select("page_id", "url", "html").mapInPandas(parse, columns), "page-blocks")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    suffixes = parsed.select("page_id", "url", "named", "longest", F.posexplode("suffixes").alias("at", "suffix"))
    suffixes = suffixes.withColumn("key", F.xxhash64(host, "suffix"))
    repeated = suffixes.groupBy("key").agg(
        F.min("longest").alias("a"), F.max("longest").alias("b"), F.sum((~F.col("named")).cast("int")).alias("n_rows")
    )
    repeated = repeated.where("a < b AND n_rows > 0").select("key", "n_rows", F.lit(True).alias("repeated"))

    unnamed = parsed.where("NOT named").withColumn("row", F.xxhash64("page_id", "url", "blocks"))
    places = unnamed.select("row", "url", F.posexplode("suffixes").alias("at", "suffix")).withColumn("key", F.xxhash64(host, "suffix"))
    covered = attach(places, stored(repeated, "repeated-suffixes"), "key", "row").where("repeated")
    covered = covered.groupBy("row").agg(F.collect_set("at").alias("starts"))

    @F.udf("array<string>", useArrow=True)
    def without(blocks: list[str], starts: list[int] | None) -> list[str]:
        return list(blocks) if starts is None else uncovered(list(blocks), list(starts), depth)

    cleaned = unnamed.join(covered, "row", "left").select("page_id", "url", without("blocks", "starts").alias("blocks"))
    every = without_notices(parsed.where("named"), host).union(cleaned)
    return every.select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))
