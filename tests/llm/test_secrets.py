import hashlib
import os
import random

import pytest

from pyspark.sql import functions as F

from epiframe.llm.common import read_table
from epiframe.llm.secrets import find_candidates, labelled_candidates, scan_secrets


def made_up(spark, n, seed):
    """Invented findings: digests after a secret word, and digests, paths and numbers elsewhere."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        key = hashlib.sha1(f"{seed}-{k}".encode()).hexdigest()
        label, text = rng.choice([
            (1.0, f'my token = "{key}" here'), (1.0, f"set password: {key[:20]} now"), (0.0, f"see commit {key} for more"),
            (0.0, f"in /usr/lib/python/site{k}/module.py there"), (0.0, f"call {rng.randrange(10**15, 10**16)} today"),
        ])
        rows.append((k, text, label, "extra"))
    return spark.createDataFrame(rows, "doc_id long, text string, label double, covered string")


def test_held_out_findings(spark):
    known, new = made_up(spark, 400, 1), made_up(spark, 200, 2)
    findings = find_candidates(known).join(known.select("doc_id", "label"), "doc_id")
    rows = scan_secrets(new, findings).join(new.select("doc_id", "label"), "doc_id").collect()
    assert len(rows) == 200
    assert sum(r.is_secret == (r.label == 1) for r in rows) >= 196
    assert scan_secrets(new.limit(0), findings).collect() == []
    with pytest.raises(ValueError):
        scan_secrets(new, findings.where("label = 1"))


def test_candidates_of_odd_texts(documents, odd_texts):
    assert find_candidates(documents(odd_texts)).collect() == []
    row = find_candidates(documents([None, 'x "0123456789abcdef".'])).first()
    assert (row.place, row.candidate, row.near) == (1, "0123456789abcdef", ["x"])


def test_every_candidate_of_a_word(documents):
    """All keys are made up for the test."""
    a, b = "a8f5f167f44f4964e6c998de", "b7c1d0e2f3a495867768594a"
    rows = find_candidates(documents([
        f'client_secret="{a}"', f'{{"access_token":"{a}","commit":"{b}"}}', f"{a},{b}", "averylongwordwithoutdigits,1",
    ])).orderBy("doc_id", "candidate").collect()
    assert [(r.doc_id, r.candidate) for r in rows] == [(10, a), (13, a), (13, b), (16, a), (16, b)]
    assert [r.near for r in rows[:3]] == [["client_secret"], ["access_token"], ["commit"]]


def test_values_assigned_to_secret_names(documents):
    """All passwords and keys are made up for the test."""
    cases = {
        'set password="Tr0ub4dor&3" now': ["Tr0ub4dor&3"],
        "db_password = 'correct horse battery staple'": ["correct horse battery staple"],
        "passphrase: letmein": ["letmein"],
        'a=1&token=abc&user=x&client_secret=de&f': ["abc", "de&f"],
        '{"password":"x\\"y","api_key":"k1"}': ['x\\"y', "k1"],
        '"{\\"password\\":\\"x y\\"}"': ["x y"],
        "Authorization: Bearer abc": ["abc"],
        'password="" and password: ': [],
        'password="open': ["open"],
    }
    rows = find_candidates(documents(list(cases))).orderBy("doc_id", "place").collect()
    got = [[r.candidate for r in rows if r.doc_id == 10 + 3 * k] for k in range(len(cases))]
    assert got == list(cases.values())


def test_reviewed_findings_held_out(spark):
    """Three quarters of the findings teach the forest to judge the rest."""
    findings = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", "labelled_findings")
    held_out = F.pmod(F.xxhash64("value"), F.lit(4)) == 0
    new = labelled_candidates(findings.where(held_out)).select("doc_id", "candidate", "label").distinct()
    docs = findings.where(held_out).select(F.col("finding_id").alias("doc_id"), "text")
    rows = scan_secrets(docs, labelled_candidates(findings.where(~held_out))).join(new, ["doc_id", "candidate"]).collect()
    right = sum(r.is_secret == (r.label == 1) for r in rows)
    found = len({r.doc_id for r in rows if r.label == 1}) / findings.where(held_out & F.col("is_secret")).count()
    print(len(rows), right / len(rows), found)
    assert found > 0.9 and right / len(rows) > 0.9


def test_findings_without_a_label_or_candidate(spark):
    """The keys are made up for the test."""
    key = "a8f5f167f44f4964e6c998de"
    rows = [(1, f"token={key}", key, True), (2, f"commit {key} 0123456789abcdef", key, False), (3, key, key, None), (4, "x", "x", True), (5, "", "", True)]
    got = labelled_candidates(spark.createDataFrame(rows, "finding_id long, text string, value string, is_secret boolean"))
    assert sorted((r.doc_id, r.candidate, r.label) for r in got.collect()) == [(1, key, 1.0), (2, key, 0.0)]
