"""The corpus pipeline on a small table; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean documents of two sources, and cases for each stage: junk, a repeated line, copies and nulls."""
    rng = random.Random(4)
    # Many different words, so that no two sentences are alike by chance.
    parts = "ri sto gar win mor let bri har mar tea vil cop mu".split()
    words = [a + b + c for a in parts for b in parts for c in ("ver", "den", "ter")]
    sentence = lambda k: " ".join(rng.choices(words, k=14)).capitalize() + f" number{k} and the day went on for a while."
    texts = {10 * k: "\n".join(sentence(100 * k + j) for j in range(8)) for k in range(1, 31)}
    repeated = texts[10].split("\n")[0]
    texts[400] = texts[200] + "\n" + repeated
    texts[401] = texts[20]
    texts[402] = texts[30].replace("day", "night", 1)
    texts[500] = "Home | About | Login\n" * 30
    texts[501], texts[502] = None, ""
    texts[600] = "\n".join(sentence(9000 + j) for j in range(8)) + "\n" + repeated
    rows = [(k, t, "en", "ab"[k % 20 // 10] if k < 600 else None, len(t or ""), 1) for k, t in texts.items()]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path), texts, repeated


def test_each_stage_keeps_what_it_should(spark, corpus):
    path, texts, repeated = corpus
    docs, seen = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, path)
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {k for k in texts if k < 400}
    assert {k: seen["quality rules"][k] for k in clean} == {k: texts[k] for k in clean}
    assert not seen["quality rules"].keys() & {500, 501, 502}
    lines = seen["line dedup"]
    assert {k: lines[k] for k in clean} == {k: texts[k] for k in clean}
    assert lines[600] == texts[600].removesuffix("\n" + repeated)
    assert not lines.keys() & {400, 401}
    assert seen["near-duplicates"].keys() == clean | {600}


def test_whole_run(spark, corpus):
    path, texts, _ = corpus
    rows = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in rows} <= {k for k in texts if k < 400} | {600}
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) > 0 for r in rows)
    assert len(rows) > 20
