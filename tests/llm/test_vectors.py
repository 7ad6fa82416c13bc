"""Near vectors against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest
from support import data_dir
from test_simhash import plain_components

from deskcrm.llm.vectors import near_vectors


def all_pairs(rows) -> list[tuple[int, int]]:
    groups = {}
    for i, r in enumerate(rows):
        v = r.embedding
        if r.label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            groups.setdefault((r.label, len(v)), []).append(i)
    links = []
    for at in groups.values():
        v = np.array([rows[i].embedding for i in at], float)
        v /= np.abs(v).max(1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        a, b = np.nonzero(np.triu(v @ v.T >= 0.93, 1))
        links += [(at[i], at[j]) for i, j in zip(a, b, strict=True)]
    return links


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_tables(spark, table):
    vectors = spark.read.parquet(f"{data_dir(table)}/embeddings.parquet")
    rows = vectors.collect()
    links = all_pairs(rows)
    found = near_vectors(vectors).collect()
    assert len(found) == len(rows)
    total = sum(r.n_links for r in found)
    assert 0.9 * 2 * len(links) <= total <= 2 * len(links)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)


def test_components_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.08).tolist(), i % 2) for i in range(240)]
    rows += [(1_000, None, 0), (1_001, [], 0), (1_002, [0.0] * 16, 0), (1_003, [float("nan")] * 16, 0), (1_004, [None] + [1.0] * 15, 0),
             (1_005, rows[0][1], None), (1_006, rows[0][1], 0), (1_006, rows[0][1], 0), (1_007, [1e300] * 16, 1), (1_008, [1.0] * 16, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    stored = vectors.collect()
    links = all_pairs(stored)
    roots = plain_components(range(len(stored)), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(stored))
    wanted = sorted((r.vec_id, int(degree[i]), stored[roots[i]].vec_id) for i, r in enumerate(stored))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in near_vectors(vectors).collect()) == wanted
    assert near_vectors(vectors.limit(0)).count() == 0


def test_recall_among_thousands_of_one_label(spark):
    """Pairs lie just above and just below the least cosine, among unrelated vectors of their label."""
    rng = np.random.default_rng(11)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    first, aside = unit(rng.normal(size=(4_000, 48))), rng.normal(size=(4_000, 48))
    aside = unit(aside - (aside * first).sum(1, keepdims=True) * first)
    cosine = np.where(np.arange(4_000) % 2, 0.935, 0.925)[:, None]
    both = np.concatenate([first, cosine * first + np.sqrt(1 - cosine**2) * aside])
    vectors = spark.createDataFrame([(i, v.tolist(), 7) for i, v in enumerate(both)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors).collect()}
    linked = [i for i in range(4_000) if found[i + 4_000] == (1, i)]
    assert len(linked) >= 0.9 * 2_000 and all(i % 2 for i in linked)
    assert sum(n for n, _ in found.values()) == 2 * len(linked)
