import random

import numpy as np
import xxhash

from epiframe.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << j for j in range(64) if 2 * sum(h >> j & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable, by searching outwards from each document."""
    ids, found = sorted(prints), {}
    for start in ids:
        if start in found:
            continue
        todo = [start]
        found[start] = start
        while todo:
            x = todo.pop()
            for y in ids:
                if y not in found and (prints[x] ^ prints[y]).bit_count() <= 3:
                    found[y] = start
                    todo.append(y)
    return found


def test_groups_match_brute_force(documents, odd_texts):
    rng = random.Random(2)
    base = " ".join(f"t{rng.randrange(500)}" for _ in range(900)).split()
    near = []
    for _ in range(60):
        words = list(base)
        words[rng.randrange(900)] = f"n{rng.randrange(99)}"
        near.append(" ".join(words))
    docs = documents([*odd_texts, *near])
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    want = plain_components(prints)
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == prints
    assert {k: r.component_id for k, r in got.items()} == want
    kept = sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == sorted(set(want.values()))


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(1)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(chain[-1] ^ (1 << rng.randrange(8)) ^ (1 << rng.randrange(8)) ^ (1 << rng.randrange(20)))
    values = sorted({*chain, *(rng.getrandbits(64) for _ in range(50))})
    rows = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long")).collect()
    want, parent = plain_components({v: v for v in values}), {v: v for v in values}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in ((r.a % (1 << 64), r.b % (1 << 64)) for r in links):
        assert (a ^ b).bit_count() <= 3
        parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {v: root(v) for v in values} == want


def test_bit_sliced_distances():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 2**63, 100, dtype=np.uint64)
    prints = np.concatenate([prints, prints ^ np.uint64(5), prints ^ np.uint64(0xF00)])
    for radius in (0, 1, 2, 3, 4, 6):
        near = simhash.within(prints, simhash.bit_planes(prints), radius)
        bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, : len(prints)]
        assert (bits == (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius)).all()


def test_empty_table(documents):
    assert simhash.near_duplicate_groups(documents(["x"]).limit(0)).collect() == []
