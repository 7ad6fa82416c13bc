"""Stretches of words that repeat themselves: maximal runs, and texts with each run kept once.

A run of period ``q`` holds a square, the same ``q`` words twice in a row. Squares are caught
at dyadic scales: every completed block of 2^k words is a catcher for squares whose period is
about two to four blocks. Each word that follows closes one more suffix of 2^k words, which is
compared with the catchers in reach; a suffix equal to its catcher reports a piece of a square,
and pieces at one distance merge into a run. The words of a slice of texts arrive together, so
the comparisons that they advance at one scale are a single array operation.

Blocks are compared by 64-bit names, built from the names of their halves, so the work is
n log n for any text, also for one word repeated a million times.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from deskcrm.llm.tables import map_texts

# A shorter stretch isn't called a run: a word or two said again is ordinary speech.
LEAST_WORDS = 12

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

RUNS = ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of blocks, given the names of their halves."""
    name = (left ^ (left >> 32)) * _LEFT + (right ^ (right >> 29)) * _RIGHT
    return name ^ (name >> 31)


def maximal_runs(words: np.ndarray, ends: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run, as rows in order of start and period.

    ``words`` are numbers of words, equal for equal words; each text ends with a number that
    occurs nowhere else, at the positions ``ends``. A run has ``least`` words or more and holds
    its period twice or more.
    """
    n = len(words)
    numbers = words.astype(np.uint64)
    names = [_joined(numbers, numbers)]  # by scale, of the block that begins at each word
    sizes = np.diff(ends, prepend=-1) - 1
    text_end = np.repeat(ends, sizes + 1)
    found = [np.empty((0, 3), np.int64)]
    block = 1
    while 4 * block - 2 <= sizes.max(initial=0):
        nearest = 2 * block - 1
        catchers = np.arange(0, n, block)
        catchers = catchers[catchers + nearest + block <= text_end[catchers]]
        # Where all lies in one run of a short period, only that run could be found again.
        covered = _covered(found, block, n)
        catchers = catchers[covered[catchers] < catchers + 5 * block - 2]
        suffixes = np.minimum(catchers[:, None] + np.arange(nearest, 2 * nearest + 1), n - block)
        which, distance = np.nonzero(names[-1][suffixes] == names[-1][catchers][:, None])
        first, distance = catchers[which], distance + nearest
        last = first + distance + block
        real = (last <= text_end[first]) & (last > covered[first])
        found.append(_merged(names, first[real], distance[real], block, least))
        names.append(_joined(names[-1][:-block], names[-1][block:]))
        block *= 2
    runs = np.concatenate(found)
    # A run is also found at multiples of its period; the smallest names it.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _covered(found: list[np.ndarray], longest: int, n: int) -> np.ndarray:
    """How far one run of a period up to ``longest`` reaches that began at each word or before it."""
    reach = np.zeros(n, np.int64)
    for runs in found:
        short = runs[runs[:, 2] <= longest]
        np.maximum.at(reach, short[:, 0], short[:, 0] + short[:, 1])
    return np.maximum.accumulate(reach)


def _merged(names: list[np.ndarray], first: np.ndarray, distance: np.ndarray, block: int, least: int) -> np.ndarray:
    """Runs around blocks at ``first`` that recur at ``distance``."""
    order = np.lexsort((first, distance))
    first, distance = first[order], distance[order]
    opens = np.ones(len(first), bool)
    opens[1:] = (np.diff(first) != block) | (np.diff(distance) != 0)
    closes = np.append(opens[1:], True)[:len(first)]
    start, end, period = first[opens], first[closes] + block, distance[opens]
    # Less than a block is left on either side; its halves, quarters and so on find how much.
    for k in range(len(names) - 2, -1, -1):
        half, name = 1 << k, names[k]
        before = np.maximum(start - half, 0)
        start = np.where((start >= half) & (name[before] == name[before + period]), before, start)
        after = np.minimum(end + period, len(name) - 1)
        end += half * ((end + period < len(name)) & (name[after - period] == name[after]))
    long = end - start >= np.maximum(least - period, period)
    return np.stack([start, end - start + period, period], 1)[long]


def _runs_and_texts(texts: list[str], least: int) -> list[list]:
    words: list[bytes] = []
    ends = []
    for text in texts:
        words += text.encode("utf-8", "surrogatepass").split()  # of bytes: at ASCII white space only
        ends.append(len(words))
        words.append(b"")
    known: dict[bytes, int] = {}
    numbers = np.fromiter(map(known.setdefault, words, count()), np.int64, len(words))
    ends = np.array(ends)
    numbers[ends] = -1 - np.arange(len(ends))
    runs = maximal_runs(numbers, ends, least)
    again = np.zeros(len(words) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(again)[:-1] == 0
    begins = np.concatenate([[0], ends[:-1] + 1])
    of_text = np.searchsorted(ends, runs[:, 0])
    runs[:, 0] -= begins[of_text]
    cuts = np.searchsorted(of_text, np.arange(len(texts) + 1)).tolist()
    rows = list(map(tuple, runs.tolist()))
    found, collapsed = [], []
    for i, (a, b) in enumerate(zip(begins.tolist(), ends.tolist(), strict=True)):
        own = rows[cuts[i]:cuts[i + 1]]
        kept = compress(words[a:b], keep[a:b].tolist()) if own else words[a:b]
        found.append(own)
        collapsed.append(b" ".join(kept))
    return [found, collapsed]


def find_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``keep`` columns, all maximal ``runs`` of every whole text, and the text with each run ``collapsed``.

    Words lie between ASCII white space and are numbered from 0. A run is a longest stretch in
    which words ``period`` apart are equal, with the smallest such period, and holds at least
    ``least`` words and two periods. ``collapsed`` leaves out what follows a run's first period
    and puts one space between words. A null or empty text has no runs and an empty ``collapsed``.
    Repeated rows stay; a kept column named like a result gives way to it.
    """
    fields = [StructField("runs", RUNS), StructField("collapsed", StringType())]
    return map_texts(docs, lambda texts: _runs_and_texts(texts, least), fields, keep, text)
