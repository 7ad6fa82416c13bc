"""Statistics of words and lines against plain counting, and the cascade against its rules."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from deskcrm.llm import quality_rules
from deskcrm.llm.tables import read_table


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def check(docs):
    rows = quality_rules.judge(docs, ["doc_id"]).collect()
    wanted = []
    for d in docs.select("doc_id", "text").collect():
        counts = plain(d.text)
        wanted.append((d.doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]))
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert all(not (r.kept and r.base_failed) for r in rows)


def test_documents(spark, sf0001):
    check(read_table(spark, sf0001, "documents"))


def test_odd_documents(odd_docs, no_docs):
    check(odd_docs)
    check(no_docs)


def test_the_order_of_rules_does_not_change_the_verdict(spark, sf0001):
    measured = quality_rules.measure(read_table(spark, sf0001, "documents"))
    broken = measured.select("doc_id", (quality_rules.base_failed() | F.greatest(*[r.broken() for r in quality_rules.RULES])).alias("b"))
    judged = quality_rules.judge(read_table(spark, sf0001, "documents"))
    assert judged.join(broken, "doc_id").filter("kept = b").count() == 0


def test_good_documents_stay(spark, sf001):
    """Nearly all documents labelled good that pass the basic rules pass the others too."""
    good = spark.read.parquet(f"{sf001}/labels.parquet").filter("quality = 1")
    judged = quality_rules.judge(read_table(spark, sf001, "documents")).join(good, "doc_id").filter("not base_failed")
    assert judged.filter("kept").count() >= 0.98 * judged.count()
