"""Byte-level BPE with a sentencepiece model built from a rank file.

The vocabulary of a byte-level BPE is a list of byte strings in merge order.
Written with one printable character per byte, scored by negative rank and
with normalisation switched off, it is a sentencepiece BPE model: both merge
the adjacent pair whose result has the lowest rank, leftmost first.  Texts are
cut by the split pattern, each pre-token is encoded on its own, and ids are
turned back into bytes through the inverse mapping.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space with white space on both sides.
INNER_SPACE = re.compile(r"\s \s")
#: Pieces whose ids a worker remembers before it starts afresh, and characters that it encodes together.
REMEMBERED = 200_000
TOGETHER = 1_000_000


def byte_characters() -> list[str]:
    """One printable character per byte: itself where Latin-1 prints it, else the next one from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def _field(number: int, payload: bytes | int | float) -> bytes:
    """One protocol-buffer field: varint for int, 32-bit for float, length-delimited for bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(payload, float):
        return varint(number << 3 | 5) + struct.pack("<f", payload)
    if isinstance(payload, int):
        return varint(number << 3) + varint(payload)
    return varint(number << 3 | 2) + varint(len(payload)) + payload


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Serialise a sentencepiece BPE model whose piece ids are the ranks of ``tokens``.

    The unknown piece, which a byte-complete vocabulary never needs, comes last.
    """
    letters = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, _field(1, "".join(map(letters.__getitem__, t)).encode()) + _field(2, -float(rank)) + _field(3, normal))
        for rank, t in enumerate(tokens)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    no_id = (1 << 64) - 1
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    trainer += b"".join(_field(n, no_id) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def parse_ranks(data: bytes) -> list[bytes]:
    """Tokens in rank order from a rank file: one base64 token and its rank per line."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines())}
    tokens = [ranks.get(k) for k in range(len(ranks))]
    if None in tokens or not {bytes([b]) for b in range(256)} <= set(tokens):
        raise ValueError("ranks must run from 0 without gaps and cover every single byte")
    return tokens


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.ranks = {t: k for k, t in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.letters = dict(enumerate(byte_characters()))
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.known: dict[str, list[int]] = {}

    def _pieces(self, text: str) -> list[str]:
        """Cut a text where the split pattern cuts it anyway: before single spaces, so that pieces recur.

        No match runs across the start or the last space of a run of white
        space.  A text with a space inside such a run is cut by the pattern.
        """
        if INNER_SPACE.search(text):
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + x for x in rest]]

    def _learn(self, pieces: set[str]) -> None:
        """Encode each pre-token of new pieces; one that is a token itself needs no merging."""
        cut = {p: self.split(p) for p in pieces}
        ids: dict[str, list[int]] = {}
        rest = []
        for p in set(chain.from_iterable(cut.values())):
            data = p.encode("utf-8", "surrogatepass")
            if data in self.ranks:
                ids[p] = [self.ranks[data]]
            else:
                rest.append((p, data.decode("latin-1").translate(self.letters)))
        ids.update(zip([p for p, _ in rest], self.model.encode([x for _, x in rest], num_threads=1)))
        for p, parts in cut.items():
            self.known[p] = ids[parts[0]] if len(parts) == 1 else [k for x in parts for k in ids[x]]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of every text; new pieces of all the texts are encoded together."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        cut = [self._pieces(t) for t in texts]
        self._learn(set(chain.from_iterable(cut)) - self.known.keys())
        return [list(chain.from_iterable(map(self.known.__getitem__, pieces))) for pieces in cut]


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The tokenizer of a rank file's content; a worker process builds it once."""
    return ByteBpe(parse_ranks(rank_file), pattern)


def portions(texts: list[str | None]) -> Iterator[list[str]]:
    """Cut a list of texts into runs of a bounded length together; a longer text comes alone."""
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text or "") > TOGETHER:
            yield run
            run, size = [], 0
        run.append(text or "")
        size += len(run[-1])
    if run:
        yield run


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of every whole text without special tokens; null and empty texts have none."""

    kind = pa.list_(pa.int32())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(rank_file)
        for batch in batches:
            parts = [pa.array(bpe.encode(texts), kind) for texts in portions(batch.to_pylist())]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return docs.withColumn("token_ids", encode(text))


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; null ids stay null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = parse_ranks(rank_file)
        for batch in batches:
            # One text's ids at a time become Python numbers.
            ids, ends = batch.values.to_numpy(), batch.offsets.to_pylist()
            known = zip(batch.is_valid().to_pylist(), ends, ends[1:])
            yield pa.array((b"".join(map(tokens.__getitem__, ids[a:b].tolist())) if ok else None for ok, a, b in known), pa.binary())

    return encoded.withColumn("decoded", decode("token_ids"))


def read_rank_file(folder: str, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a rank file (under a megabyte) in a folder of tokenizers."""
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()
