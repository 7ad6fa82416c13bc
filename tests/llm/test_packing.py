"""Packing: every token once and in its place, with windows of least cost."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from deskcrm.llm import packing


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_tokens_equal_those_of_the_tokenizer_file(ranks, tokenizer):
    rng = random.Random(1)
    marks = [" ", "  ", "\n", "\t", " \n ", " ", " ", "'s", "'", "a", "Wort", "é", "漢", "1", "²", "!", "...", "<|endoftext|>", "😀", "́", "\x1c"]
    texts = ["", " ", "a ", " a", *("".join(rng.choices(marks, k=rng.randint(1, 12))) for _ in range(5_000))]
    texts += [f"x {chr(i)}y{chr(i)} {chr(i)}" for i in range(0x20, 0x30000, 7) if not 0xD800 <= i < 0xE000]
    coder = packing.Tokens(ranks)
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == expected.ids, repr(text)


def least_cost(at: list[int], cost: list[int], size: int) -> int:
    least = [0]
    for j in range(1, len(at)):
        lengths = [(at[j] - at[i], i) for i in range(j) if at[j] - at[i] <= size]
        least.append(cost[j] + min(least[i] + (0 if n in packing.SHORT_SEQUENCES else size - n) for n, i in lengths))
    return least[-1]


def test_windows_cost_as_little_as_any(ranks):
    rng = random.Random(2)
    for _ in range(200):
        at = sorted({0, *(rng.randrange(1, 5_000) for _ in range(60)), *range(0, 5_000, 400)})
        cost = [rng.choice([0, 2, 16]) for _ in at]
        borders = packing.best_windows(at, cost, 1024, closed=True)
        sizes = np.diff(borders).tolist()
        assert borders[0] == 0 and borders[-1] == at[-1] and max(sizes) <= 1024
        spent = sum(0 if n in packing.SHORT_SEQUENCES else 1024 - n for n in sizes) + sum(cost[at.index(b)] for b in borders[1:])
        assert spent == least_cost(at, cost, 1024)


def check_pieces(pieces: list, texts: dict[int, str], tokenizer: Tokenizer) -> None:
    documents, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p["token_ids"], "<u4").tolist()
        documents.setdefault(p["row"], []).append((p["start"], ids, p["doc_tokens"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(ids)))
    assert documents.keys() == texts.keys()
    for row, parts in documents.items():
        ids = []
        for start, part, total in sorted(parts):
            assert start == len(ids) and part
            ids += part
        assert ids == tokenizer.encode(texts[row] or "", add_special_tokens=False).ids + [0]
        assert {total for *_, total in parts} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_every_token_is_in_one_piece(spark, odd_docs, ranks, tokenizer):
    rows = [r["text"] for r in odd_docs.collect()] + ["A sentence of words. " * 3_000, "no_end" * 30_000]
    docs = spark.createDataFrame(list(enumerate(rows)), "row int, text string").withColumnRenamed("text", "Offset")
    docs = docs.selectExpr("row", "`Offset` as text", "1 as `Offset`").repartition(2)
    pieces = packing.pack(docs, ranks, ["row", "Offset"]).collect()
    check_pieces(pieces, dict(enumerate(rows)), tokenizer)
    assert packing.pack(docs.limit(0), ranks).collect() == []


def test_streams_go_on_over_slices(ranks, tokenizer):
    import pyarrow as pa

    rng = random.Random(3)
    texts = [" ".join(rng.choices(["one", "two.", "three"], k=rng.randint(0, 3_000))) for _ in range(60)]
    stream, found = packing._Stream(packing.Tokens(ranks), 1024, 7), []
    names = ["row", "start", "doc_tokens", "sequence_id", "offset", "token_ids"]
    for i in range(0, 60, 5):
        stream.add(pa.RecordBatch.from_arrays([pa.array(range(i, i + 5))], ["_0"]), texts[i:i + 5])
        found += stream.pack(names, closed=i == 55)
    pieces = pa.Table.from_batches(found).to_pylist()
    check_pieces(pieces, dict(enumerate(texts)), tokenizer)
    lengths = {}
    for p in pieces:
        lengths[p["sequence_id"]] = lengths.get(p["sequence_id"], 0) + len(p["token_ids"]) // 4
    assert sum(1024 - n for n in lengths.values() if n not in packing.SHORT_SEQUENCES) < 0.01 * sum(lengths.values())
