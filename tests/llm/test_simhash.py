"""Fingerprints, links between them and components, against plain loops."""

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash
from support import physical_plan, plan_nodes

from deskcrm.llm import simhash
from deskcrm.llm.links import connected_components
from deskcrm.llm.queries import near_duplicate_documents
from deskcrm.llm.tables import read_table


def plain_fingerprint(text: str | None, each: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + each]) for i in range(len(words) - each + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    links = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(260)] + [(i, i + 1) for i in range(500, 620)] + [(7, 7), (700, 701), (701, 700)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    nodes = {n for a, b in links if a != b for n in (a, b)}
    links = [(a, b) for a, b in links if a != b]
    assert sorted(map(tuple, found.collect())) == sorted(plain_components(nodes, links).items())


def test_links_hold_all_near_fingerprints_together(spark):
    """Fingerprints around a few centres, at up to five bits: components are those of all pairs in reach."""
    rng = random.Random(2)
    values = {0}
    for _ in range(60):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(8)}
    links = [(a, b) for a, b in combinations(map(signed, values), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = simhash.near_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"))
    found = [tuple(r) for r in found.collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in found)
    nodes = list(map(signed, values))
    assert plain_components(nodes, found) == plain_components(nodes, links)


def test_chance_meetings_emit_nothing(spark, capsys):
    """Fingerprints that share half their bits, but differ in many others, are out of the search before it grows."""
    rng = random.Random(4)
    pairs = [(low, low | rng.getrandbits(28) << 33) for low in (rng.getrandbits(33) for _ in range(20))]
    crowd = [7 | rng.getrandbits(31) << 33 for _ in range(5)]
    near = [1 << 40, 1 << 41]
    left = spark.createDataFrame([(signed(v),) for v in [*crowd, *near, *(v for p in pairs for v in p)]], "fingerprint long")
    for blocks in simhash.BLOCKS:
        left = simhash._with_company(left, blocks)
    assert {r[0] for r in left.collect()} == set(near)
    simhash.near_links(left).explain()
    assert "BroadcastHashJoin [variant" not in capsys.readouterr().out


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    distinct = list(dict.fromkeys(prints))
    links = [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 3]
    roots = plain_components(distinct, links)
    lowest = {}
    for r, p in zip(rows, prints, strict=True):
        if r.doc_id is not None:
            lowest[roots[p]] = min(lowest.get(roots[p], r.doc_id), r.doc_id)
    wanted = [(r.doc_id, signed(p), lowest.get(roots[p])) for r, p in zip(rows, prints, strict=True)]
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_documents(spark, sf0001):
    check(read_table(spark, sf0001, "documents"))


def test_odd_documents(odd_docs, no_docs):
    check(odd_docs)
    check(no_docs)


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    prints = [plain_fingerprint(r.text) for r in odd_docs.collect()]
    links = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 3]
    assert kept.count() == len(set(plain_components(prints, links).values()))
    assert simhash.without_copies(no_docs).count() == 0


def test_whole_texts_are_shuffled_once(spark, odd_docs):
    """Also when the rows to keep are too many to broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(simhash.without_copies(odd_docs))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    carried = [[n.output().apply(i).dataType().simpleString() for i in range(n.output().size())]
               for n in plan_nodes(plan) if n.nodeName() == "Exchange"]
    assert sum(any("text:string" in kind for kind in kinds) for kinds in carried) == 1


def test_report(spark, sf0001):
    assert near_duplicate_documents(spark, sf0001).filter("fingerprint not rlike '^[0-9a-f]{16}$'").count() == 0
