"""Targets against a plain filling of sources, and what the mix takes against the targets."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from deskcrm.llm import mixing
from deskcrm.llm.tables import read_table


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: [3, 1, 2][i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        width = sum(weights[s] for s in names if s not in full)
        found = {s: 2.0 * sizes[s] if s in full else left * weights[s] / width for s in names}
        over = {s for s in names if s not in full and found[s] > 2 * sizes[s]}
        if not over:
            return found
        full |= over


def check(docs, near: float):
    rows = mixing.mix_report(docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count()
    sizes, taken = Counter(), defaultdict(int)
    for d in docs.select("doc_id", "text", "source").collect():
        size = len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
        sizes[d.source] += size
        if by_id[d.doc_id].size == size:  # ids may repeat
            taken[d.source] += by_id[d.doc_id].taken
    targets = plain_targets(dict(sizes))
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        assert any(r.source_size == sizes[s] and r.target == pytest.approx(t) for s, t in targets.items())
    for s, t in targets.items():
        assert taken[s] == pytest.approx(t, rel=near)
    assert sorted(map(str, mixing.mix_report(docs.repartition(5)).collect())) == sorted(map(str, rows))


def test_documents(spark, sf001):
    check(read_table(spark, sf001, "documents"), 0.05)


def test_small_sources_stop_at_two_epochs(spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 10 else "small") for i in range(2_000)] + [(5_000 + i, "a b c", None) for i in range(300)]
    check(spark.createDataFrame(rows, "doc_id long, text string, source string"), 0.02)


def test_odd_documents(odd_docs, no_docs):
    rows = mixing.mix_report(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert mixing.mix_report(no_docs).count() == 0


def test_the_mix_repeats_rows_as_reported(odd_docs, no_docs):
    mixed = mixing.mixed(odd_docs)
    assert mixed.columns == odd_docs.columns
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in mixed.collect())
    assert words == sum(r.taken for r in mixing.mix_report(odd_docs).collect())
    assert mixing.mixed(no_docs).count() == 0
