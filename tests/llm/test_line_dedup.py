import random

import pytest
from pyspark.sql import functions as F

from epiframe.llm import line_dedup
from epiframe.llm.common import among, stored
from epiframe.llm.line_dedup import drop_repeated_lines


def plain(rows, similarity=0.8):
    """Compare every line with every earlier one."""
    earlier, out = [], {}
    for doc_id, text in sorted(rows):
        if text is None:
            out[doc_id] = None
            continue
        kept = []
        for line in text.split("\n"):
            words = frozenset(line.replace("\xa0", "_").split())
            if not words:
                kept.append(line)
                continue
            if not any(len(words & e) >= similarity * len(words | e) - 1e-9 for e in earlier):
                kept.append(line)
            earlier.append(words)
        out[doc_id] = "\n".join(kept)
    return out


@pytest.mark.parametrize("block", [line_dedup.BLOCK, 4])
def test_lines_match_brute_force(documents, odd_texts, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    rng = random.Random(8)
    vocabulary = [f"v{k}" for k in range(400)]
    base = [rng.choices(vocabulary, k=rng.randrange(5, 40)) for _ in range(60)]
    texts = []
    for _ in range(150):
        lines = []
        for words in rng.choices(base, k=3):
            words = list(words)
            for _ in range(rng.randrange(0, 6)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    docs = documents([*odd_texts, *texts])
    want = plain([(r.doc_id, r.text) for r in docs.collect()])
    got = {r.doc_id: r.clean_text for r in drop_repeated_lines(docs).collect()}
    assert got == want


def test_second_search_asks_only_about_words_in_several_blocks(documents, monkeypatch):
    sizes = {}

    def counted(df, job):
        sizes[job] = stored(df, job).count()
        return stored(df, job)

    monkeypatch.setattr(line_dedup, "BLOCK", 4)
    monkeypatch.setattr(line_dedup, "stored", counted)
    common = [" ".join(f"{side}{k}" for k in range(8)) for side in "ab"]
    # Each line shares a rare word with both neighbours, which are otherwise different, and eight words with every other line.
    texts = [f"rare{i} rare{(i + 1) % 24} {common[i % 2]}" for i in range(24)]
    assert {r.n_removed for r in drop_repeated_lines(documents(texts)).collect()} == {0}
    assert sizes["open-index"] == 24


def test_short_lines_and_text_without_spaces(documents):
    paragraph = "同じ段落が何度も現れる。" * 20
    docs = documents([f"yes\n{paragraph}\n\none two three four", f"{paragraph}\n\nno\nyes", "four three two one zero"])
    got = {r.doc_id: r.clean_text for r in drop_repeated_lines(docs).collect()}
    assert got == {10: f"yes\n{paragraph}\n\none two three four", 13: "\nno", 16: ""}


def test_filter_passes_every_key_and_few_others(spark):
    keys = spark.range(2000).select(F.xxhash64("id").alias("key"))
    passes = among(keys, "key")
    found = spark.range(20000).where(passes(F.xxhash64("id"))).select("id").collect()
    assert {r.id for r in found} >= set(range(2000)) and len(found) < 2100


def test_texts_that_lose_nothing_do_not_move(documents, spark, tmp_path):
    documents(["one line", "another text", "one line"]).write.parquet(f"{tmp_path}/documents")
    out = drop_repeated_lines(spark.read.parquet(f"{tmp_path}/documents"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    unchanged = plan.split("Union", 1)[1].split("FileScan", 1)[0]
    assert "Exchange" not in unchanged and "Join" not in unchanged
    assert sorted(r.clean_text for r in out.collect()) == ["", "another text", "one line"]


def test_empty_table(documents):
    assert drop_repeated_lines(documents(["x"]).limit(0)).collect() == []
