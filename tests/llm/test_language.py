import random

import pytest

from epiframe.llm.language import Ranks, gram_counts, identify, learn_profiles

SYLLABLES = {"xa": ["ka", "lo", "mi", "ri"], "xb": ["sch", "ung", "ein", "ach"], "xc": ["ção", "lhe", "que", "nho"]}


def sentences(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return [" ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(12)).capitalize() + "." for _ in range(n)]


@pytest.fixture(scope="module")
def profiles(documents):
    texts = [t for group in zip(*(sentences(x, 40, 1) for x in SYLLABLES)) for t in group]
    return learn_profiles(documents([*texts, None, "", "123"], langs=tuple(SYLLABLES)))


def test_held_out_sentences_are_recognised(documents, profiles):
    texts = [t for group in zip(*(sentences(x, 30, 2) for x in SYLLABLES)) for t in group]
    rows = identify(documents(texts, langs=tuple(SYLLABLES)), profiles).collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(documents, profiles):
    rows = identify(documents([None, "", " \n", "123 !?", "kalomi"]), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und"] * 4 + ["xa"]
    assert identify(documents(["kalo"]), {}).first().lang_pred == "und"


def test_distance_matches_its_definition(profiles):
    text = sentences("xb", 1, 3)[0]
    grams, counts = gram_counts(text)
    own = [g for _, g in sorted((-int(n), int(g)) for g, n in zip(grams, counts))][:300]
    away = {x: sum(abs(p.index(g) - k) if g in p else 300 for k, g in enumerate(own)) for x, p in profiles.items()}
    lang, score = Ranks(profiles, 300).nearest(text)
    assert lang == min(away, key=away.get)
    assert score == pytest.approx(1 - away[lang] / (300 * len(own)))
