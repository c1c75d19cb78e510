"""Runs against a search by definition.  All texts are made up for the tests."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from epiframe.llm import periodic_runs


def plain_runs(words):
    """Maximal stretches of equal words p apart, for each p; the smallest period of a stretch counts."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for k in range(len(words) - p + 1):
            if k == len(words) - p or words[k] != words[k + p]:
                if k + p - start >= max(12, 2 * p):
                    found.setdefault((start, k + p), p)
                start = k + 1
    return sorted((a, p, b - a) for (a, b), p in found.items())


def plain_collapsed(words, runs):
    gone = {k for a, p, n in runs for k in range(a + p, a + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def check(texts, rows):
    for text, (runs, collapsed) in zip(texts, rows):
        words = [w.decode() for w in (text or "").encode().split()]
        want = plain_runs(words)
        assert [(r["start"], r["period"], r["length"]) for r in runs] == want
        assert collapsed == plain_collapsed(words, want)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("ab", max_size=14), st.integers(1, 9)), max_size=5), max_size=4))
def test_runs_match_brute_force(parts):
    texts = [" ".join("".join(piece * n for piece, n in text)) for text in parts]
    check(texts, periodic_runs.collapse(texts))


def test_texts_with_planted_repeats(documents, odd_texts):
    rng = random.Random(6)
    texts = list(odd_texts)
    for _ in range(150):
        words = [f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 250))]
        at, period = rng.randrange(len(words)), rng.randrange(1, 40)
        texts.append(" ".join(words[:at] + [words[at + k % min(period, len(words) - at)] for k in range(len(words) - at)]))
    texts[texts.index(max(filter(None, texts), key=len))] = " ".join(f"w{k % 700}" for k in range(3000))
    docs = documents(texts)
    rows = {r.doc_id: r for r in periodic_runs.collapse_repeats(docs.withColumn("runs", docs["words"])).collect()}
    assert rows[10].target == "extra"
    check([rows[k].text for k in rows], [(rows[k].runs, rows[k].collapsed_text) for k in rows])
    assert sum(len(r.runs) for r in rows.values()) > 50


def test_one_word_many_times():
    ((runs, text),) = periodic_runs.collapse(["x " * 200_000])
    assert runs == [{"start": 0, "length": 200_000, "period": 1}] and text == "x"


def test_rules_derive_the_texts():
    words = np.array([1, 2, 3, 1, 2, 3, 1, 2, 9, 1, 2, 3])
    owner = np.repeat([0, 1], [9, 3])
    used = periodic_runs.grammar(words, owner)
    by_rule = {}
    for rule, start, middle, end in used.tolist():
        assert start < middle < end and owner[start] == owner[end - 1]
        assert by_rule.setdefault(rule, tuple(words[start:end])) == tuple(words[start:end])
    assert len(used) == len(words) - 2


def test_empty_table(documents):
    assert periodic_runs.collapse_repeats(documents(["x"]).limit(0)).collect() == []
