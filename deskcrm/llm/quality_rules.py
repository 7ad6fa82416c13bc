"""Rule-based quality of texts: statistics of words and lines, and a cascade of rules over them.

Two basic rules come first: a text needs 50 words, and at most half of them may lie in
repeated three-word windows. What passes meets the other rules one by one, and the first
that a text breaks ends its examination. Their order doesn't change the verdict, only its
price: on a sample, each rule's time and the share of texts that it rejects are measured, and
the rules that reject most for their time come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcrm.llm.tables import settle

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words
# Rows that the rules' costs are measured on, at most.
SAMPLE_ROWS = 300


@dataclass(frozen=True)
class Rule:
    """A rule by name; ``broken`` says of a text, given with its statistics, whether it breaks it."""

    name: str
    broken: Callable[[], Column]


def _share(kind: str) -> Column:
    """Share of the words' characters that are of a Unicode category."""
    return F.length(F.regexp_replace("text", rf"\P{{{kind}}}+", "")) / F.greatest(F.col("word_chars"), F.lit(1))


RULES = (
    Rule("many symbols", lambda: F.col("n_symbols") > 0.1 * F.col("word_chars")),
    Rule("symbols as words", lambda: F.regexp_count("text", F.lit(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)")) > 0.2 * F.col("n_words")),
    Rule("odd word length", lambda: ~(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))).between(2.0, 15.0)),
    Rule("repeated lines", lambda: F.col("n_dup_lines") > 0.5 * F.size(F.split("text", "\n"))),
    Rule("capitals", lambda: _share("Lu") > 0.4),
    Rule("mostly digits", lambda: F.length("text") - F.length(F.translate("text", "0123456789", "")) > 0.3 * F.col("word_chars")),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more.

    Windows are sorted by hash, with their places; equal neighbours give the places of
    repeated ones, and each of those adds the words that the one before it doesn't hold.
    A first sort has half of the hash and the place in one number, which is fast, and leaves
    few windows for the exact one.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def like_neighbour(sorted_: Column, hash_: Callable[[Column], Column]) -> Column:
        return F.filter(sorted_, lambda x, i: F.coalesce(hash_(F.get(sorted_, i - 1)) == hash_(x), F.lit(False))
                        | F.coalesce(hash_(F.get(sorted_, i + 1)) == hash_(x), F.lit(False)))

    def placed(h: Column) -> Column:
        packed = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long"))))
        few = _let(packed, lambda s: F.transform(like_neighbour(s, lambda x: F.shiftright(x, 32)),
                                                 lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")))
        exact = F.sort_array(F.transform(few, lambda i: F.struct(F.get(h, i).alias("h"), i.alias("i"))))
        return _let(exact, lambda s: F.sort_array(F.transform(like_neighbour(s, lambda x: x["h"]), lambda x: x["i"])))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(p - F.get(places, i - 1), F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_let(placed(h), covered))

    return _let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(_let(windows(w), repeated)))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measure(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns, ``text``, and what the rules go by: n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words. A null text has no words."""
    whole = docs.select(*[F.col(f"`{c}`") for c in keep if c != "text"], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    counts = {
        "n_words": F.regexp_count("text", F.lit(WORD)),
        "word_chars": F.length(F.translate("text", BLANKS, "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", "#*$%&|<>", "")),
        "n_dup_lines": _repeated_lines(F.col("text")),
        "n_repeat_words": _repeated_words(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))),
    }
    return whole.withColumns({k: v.cast("long") for k, v in counts.items()})


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def in_order(measured: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second on a sample of measured texts, most first."""
    few = measured.take(SAMPLE_ROWS)  # reads as many partitions as it needs
    sample = settle(measured.sparkSession.createDataFrame(few, measured.schema), "rule-sample")
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.broken())).first()[0]
        worth[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -worth[r.name])


def judge(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``keep`` columns, the statistics, ``base_failed``, ``kept`` and ``broken``, the first rule
    found broken, if any, of every row. Empty and null texts fail for want of words."""
    measured = measure(docs, keep, text)
    ordered = in_order(measured, rules)
    # CASE ends at the first rule broken, so later rules cost nothing then.
    cascade = reduce(lambda done, r: done.when(r.broken(), F.lit(r.name)), ordered, F.when(base_failed(), F.lit("basic")))
    judged = measured.withColumns({"base_failed": base_failed(), "broken": cascade})
    return judged.withColumn("kept", F.col("broken").isNull()).drop("text")
