import hashlib
import random

from epiframe.llm.fingerprints import GEAR, SIZES, as_text, chunks, containment, fingerprint, fingerprint_documents, gear_hashes


def test_gear_hash_matches_its_recurrence():
    data, h = random.Random(1).randbytes(500), 0
    for byte, got in zip(data, gear_hashes(data).tolist()):
        h = (2 * h + int(GEAR[byte])) % 2**32
        assert got == h


def test_chunks_rebuild_the_text_and_survive_shifts():
    data = random.Random(2).randbytes(60_000)
    cut = chunks(data)
    assert b"".join(cut) == data
    assert all(SIZES[0] <= len(c) <= SIZES[2] for c in cut[:-1])
    shifted = set(chunks(b"inserted" + data))
    assert sum(len(c) for c in cut if c in shifted) > 0.98 * len(data)


def test_documents_against_plain_python(documents, odd_texts):
    docs = documents(odd_texts)
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    texts = [t or "" for t in odd_texts]
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        after, quarter = texts[(k + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        r = rows[10 + 3 * k]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint, r.edited_fingerprint) == (as_text(fingerprint(text)), as_text(fingerprint(edited)))
        assert r.near_next == containment(fingerprint(text), fingerprint(after))


def test_few_or_no_rows(documents):
    assert fingerprint_documents(documents(["x"]).limit(0)).collect() == []
    only = fingerprint_documents(documents(["one document " * 40])).collect()
    assert len(only) == 1 and only[0].near_next == 1.0


def test_ids_that_doubles_cannot_hold(spark):
    ids = [s * (2**62 + 12_345_677 * k + 1) for k in range(100) for s in (-1, 1)] + [2**63 - 1, -(2**63)]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    assert sorted(r.doc_id for r in fingerprint_documents(docs).collect()) == sorted(ids)
