"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from deskcrm.llm import collocations as c


def plain(rows: list[tuple], least: int, best: int) -> dict[str, list[tuple]]:
    words, counts = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i:i + k])) for k in range(1, 6) for i in range(len(found) - k + 1))
    result: dict[str, list[tuple]] = {}
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < least or any(
                counts[lang, q] >= a for (other, q) in counts if other == lang and len(q) > len(p)
                and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))):
            continue
        n = words[lang]
        score, k = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
        result.setdefault(lang, []).append((score, a, " ".join(p), counts[lang, p[:k]], counts[lang, p[k:]], n))
    return {lang: sorted(found, key=lambda r: (-r[0], -r[1], r[2].encode()))[:best] for lang, found in result.items()}


def made_up(rng: random.Random) -> list[tuple]:
    words = ["New", "york", "größe", "the", "of", "x\x00y", "漢字", "a", "b", "İ"]
    rows = [(0, None, "en"), (1, "", None), (2, " . ,, \n", "en")]
    for i in range(3, 60):
        text = "".join(rng.choice(words) + rng.choice([" "] * 6 + ["  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(0, 60)))
        rows.append((i, text + " at the end of the day" * rng.randint(0, 3), rng.choice(["en", "de", None, "und"])))
    return rows + rows[-5:]


def test_collocations_equal_plain_counts(spark):
    rows = made_up(random.Random(3))
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, lang string, phrase string")
    found: dict[str, list[tuple]] = {}
    for r in sorted(c.collocations(docs.repartition(3), 4, 15).collect(), key=lambda r: (r["lang"], r["rank"])):
        found.setdefault(r["lang"], []).append((r["score"], r["a"], r["phrase"], r["l"], r["r"], r["n"]))
        text = next(t for i, t, _ in rows if i == r["example"])
        said = re.sub(r"[.,;:!?\s]+", " ", text.replace("\t", " ")).split(" ")
        assert r["phrase"].split(" ")[0] in {w.lower() if w.isascii() else w for w in said}
    assert found == plain(rows, 4, 15)
    assert c.collocations(docs.limit(0)).collect() == []


def test_phrases_of_equal_fingerprint_keep_their_own_counts():
    rows = made_up(random.Random(4))
    block = c._Block([(t or "").encode() for _, t, _ in rows], [lang or "und" for *_, lang in rows])
    lang_at = np.repeat(block.langs, np.diff(block.ends, prepend=0)).tolist()
    expected = Counter()
    for length in range(1, 6):
        expected.update((lang_at[i], *block.words[i:i + length]) for i in block.phrases(length)[0].tolist())
    exact = block.phrases

    def few(length: int):
        at, prints = exact(length)
        return at, (prints & np.uint64(7)) + block.seeds[at]

    block.phrases = few
    found = Counter()
    for at, length, counts in c._spell(block, lambda prints: np.ones(len(prints), bool)):
        for i, n in zip(at.tolist(), counts.tolist(), strict=True):
            found[lang_at[i], *block.words[i:i + length]] += n
    assert found == expected
