"""Phrases against a count of every phrase of a small table.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from epiframe.llm import phrases


def plain_collocations(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    inside = Counter()
    for (lang, p), n in counts.items():
        if len(p) > 2 and n >= min_count:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[lang, p[i : i + k]] = max(inside[lang, p[i : i + k]], n)
    found = {}
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= min_count and inside[lang, p] < a:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            phrase = " ".join(p)
            found.setdefault(lang, []).append((-score, -a, phrase.encode(), phrase, a, l, r, totals[lang], score))
    return sorted((lang, k, *f[3:]) for lang, fs in found.items() for k, f in enumerate(sorted(fs)[:top], 1))


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_brute_force(documents, odd_texts, top):
    rng = random.Random(4)
    names = ["New York City", "san\tfrancisco bay area now", "été à la mer", "a a a a a a", "\xa0b c"]
    texts = [" ".join(rng.choice([*names, "of", "the", "x.", "Y,"]) for _ in range(rng.randrange(40))) for _ in range(90)]
    docs = documents([*odd_texts, *texts, texts[0]], langs=("en", "en", "de", None, "und"))
    rows = [(r.text, r.lang) for r in docs.collect()]
    got = sorted(tuple(r) for r in phrases.collocations(docs, min_count=9, top=top).collect())
    want = plain_collocations(rows, 9, top)
    assert len(want) > 15
    assert got == want


def test_counts_are_handed_on_in_parts(documents, monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 3)
    texts = [f"one two three four five six w{k}, seven eight" for k in range(40)]
    docs = documents(texts)
    got = [tuple(r) for r in phrases.collocations(docs, min_count=5).orderBy("rank").collect()]
    assert got == plain_collocations([(t, "en") for t in texts], 5, 2000)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    words = spark.createDataFrame([("en", "a", 3 * 10**12), ("en", "b", 2 * 10**12 + 1)], "lang string, phrase string, n long")
    pairs = spark.createDataFrame([("en", "a b", 10**12 + 7)], "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, min_count: (words, pairs))
    a, l, r = 10**12 + 7, 3 * 10**12, 2 * 10**12 + 1
    assert phrases.collocations(None).first().score == 1000 * a * (l + r) // (l * r)


def test_empty_table(documents):
    assert phrases.collocations(documents(["x"]).limit(0)).collect() == []
