"""Near duplicates against a comparison of all pairs.  All texts are made up for the tests."""

import random

import numpy as np

from epiframe.llm import minhash


def shingle_set(text):
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()


def plain_groups(sets, percent=85):
    parent = {k: k for k in sets}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {k: root(k) for k in sets}


def copies(rng, base, n, most):
    """Texts with up to ``most`` words of the base replaced."""
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randrange(most)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(9999)}"
        yield " ".join(words)


def test_groups_match_brute_force(documents, odd_texts):
    rng = random.Random(2)
    base = [f"t{rng.randrange(5000)}" for _ in range(300)]
    short = "one more text of seven words only".split()
    texts = [*odd_texts, *copies(rng, base, 150, 9), *copies(rng, short, 20, 2), "A b C d", "a B\tc D", "a b c"]
    docs = documents(texts)
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    want = plain_groups(sets)
    got = {r.doc_id: r for r in minhash.near_duplicate_groups(docs).collect()}
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert {k: r.component_id for k, r in got.items()} == want
    assert all(r.kept == (k == want[k]) for k, r in got.items())
    assert 60 < len(set(want.values())) < len(want) - 100


def test_large_groups_are_cut_into_blocks(documents, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 8)
    rng = random.Random(3)
    docs = documents(copies(rng, [f"t{k}" for k in range(200)], 70, 8))
    want = plain_groups({r.doc_id: shingle_set(r.text) for r in docs.collect()})
    assert {r.doc_id: r.component_id for r in minhash.near_duplicate_groups(docs).collect()} == want


def test_sketches_fill_and_estimate_the_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 3, 40, 900):
        for shared in (0.5, 0.85, 1.0):
            errors = []
            for _ in range(40):
                pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
                n = int(size * shared)
                a, b = minhash.sketches([pool[:size], np.concatenate([pool[:n], pool[size : 2 * size - n]])])
                errors.append((a == b).mean() - n / (2 * size - n))
            assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.06


def test_repeated_ids_and_empty_table(documents):
    docs = documents(["a b c d e f", "g h i j k l"])
    again = minhash.near_duplicate_groups(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in again) == [(10, 10), (10, 10), (13, 13), (13, 13)]
    assert minhash.near_duplicate_groups(docs.limit(0)).collect() == []
