import os
import random

import pytest
import tiktoken

from epiframe.llm.bpe import SPLIT_PATTERN, decode_ids, encode_texts, parse_ranks, read_rank_file, tokenizer


@pytest.fixture(scope="module")
def ranks():
    return read_rank_file(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def oracle(ranks):
    table = {t: k for k, t in enumerate(parse_ranks(ranks))}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_equal_tiktoken_and_decode(documents, odd_texts, ranks, oracle):
    texts = [*odd_texts, "<|endoftext|> <unk>", "日本語 🎉 \x00\x01 ▁▁", "I'll we'VE 12345", " " * 500, "ab" * 4000]
    rows = decode_ids(encode_texts(documents(texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == oracle.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_white_space_runs(ranks, oracle):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "a", "b1", "'s", ".", "\t", "\xa0", "\x1c", "​", "é", "!"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    assert tokenizer(ranks).encode(texts) == [oracle.encode_ordinary(t) for t in texts]


def test_incomplete_vocabulary_is_refused():
    with pytest.raises(ValueError):
        parse_ranks(b"YQ== 0\nYg== 1\n")
