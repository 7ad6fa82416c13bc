"""Token ids equal those of the tiktoken library, and decode to the text they came from."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken

from deskcrm.llm import bpe
from deskcrm.llm.queries import merge_ranks, token_digests
from deskcrm.llm.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return merge_ranks()


@pytest.fixture(scope="module")
def expected(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    coder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return lambda text: coder.encode_ordinary(text or "")


def check(docs, ranks, expected):
    rows = bpe.decode(bpe.encode(docs, ranks, ["doc_id", "text"]), ranks).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == expected(r.text)
        assert r.n_tokens == len(ids)
        assert bytes(r.decoded).decode() == (r.text or "")


def test_documents(spark, sf0001, ranks, expected):
    check(read_table(spark, sf0001, "documents"), ranks, expected)


def test_odd_documents(odd_docs, no_docs, ranks, expected):
    check(odd_docs, ranks, expected)
    check(no_docs, ranks, expected)


def test_random_strings(ranks, expected):
    """Short strings of characters that meet in all orders at the bounds of pieces."""
    rng = random.Random(1)
    texts = ["".join(rng.choices("'' sstmdlvreLA9é字\n\t !-😀", k=rng.randint(0, 14))) for _ in range(20_000)]
    packed, _ = bpe.encode_texts(texts, bpe.pieces_of(ranks))
    for text, ids in zip(texts, packed, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected(text), repr(text)


def test_digests(spark, sf0001):
    rows = token_digests(spark, sf0001)
    assert rows.columns[:4] == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    texts = read_table(spark, sf0001, "documents").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as h")
    assert rows.join(texts, "doc_id").filter("h != decoded_sha256").count() == 0


def test_every_code_point(ranks, expected):
    """Each character after a letter and before one, a number and a space; also letters new to Unicode."""
    texts = [f"a{chr(i)}뇁 {chr(i)}1{chr(i)} " for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    cached = bpe.pieces_of(ranks)
    for first in range(0, len(texts), 5_000):
        some = texts[first:first + 5_000]
        for text, ids in zip(some, bpe.encode_texts(some, cached)[0], strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == expected(text), repr(text)
