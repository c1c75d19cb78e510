"""Small document tables, odd rows included.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string, words int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table from texts: ids count up from 10 in steps of 3; two extra columns clash with inner names."""

    def build(texts, sources=("a", "b", None), langs=("en",)):
        rows = [
            (10 + 3 * k, t, langs[k % len(langs)], sources[k % len(sources)], len(t or ""), "extra", k)
            for k, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["the", "a", "Été", "ß", "x!!", "#"]
    prose = [
        "\n".join(" ".join(rng.choices(words, k=rng.randrange(1, 30))) + "." for _ in range(rng.randrange(1, 6)))
        for _ in range(60)
    ]
    long = " ".join(rng.choices(words, k=30_000))
    return [*prose, None, "", " ", "\n\n", "one", "one", "a b", "a\tb\x0bc\xa0d", "tie tie tie tie", long, prose[0], prose[1] + " end", None]
