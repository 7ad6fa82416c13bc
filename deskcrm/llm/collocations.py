"""Phrases whose words stand together more often than chance, mined from the whole corpus.

A prefix polynomial over the bytes of a block of texts (Rabin-Karp) gives each word a 64-bit value, and
one over those gives the fingerprint of every phrase of every length, in a few array operations. What travels is fingerprints with counts:

1. Words and pairs are counted by fingerprint.
2. So are longer phrases, but only those whose pairs are all frequent; no other can be.
3. Occurrences of frequent fingerprints are read back from the text where they point to, and are
   counted by their words. That settles collisions, and no rare phrase is ever spelled out.

Frequent fingerprints reach the tasks as a bit array of bounded size. When it fills up, more
phrases than needed are counted, and none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskcrm.llm.tables import blocks, settle, slices

LEAST_COUNT = 100
LONGEST_PHRASE = 5
BEST = 2_000
NO_LANGUAGE = "und"

# Phrases end at these characters; A-Z are lower-cased; a tab parts words as a space does.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_BREAKS + b"\t" + bytes(range(65, 91)), b"." * len(_BREAKS) + b" " + bytes(range(97, 123)))

# Characters counted together before anything is sent on.
BLOCK_CHARS = 3_000_000
# The bit array has 32 bits for each frequent fingerprint, and 64 MB at most.
BITS_EACH, MOST_BITS = 32, 1 << 29

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base, and what undoes them."""
    both = np.repeat(np.array([[_BASE], [_INVERSE]], np.uint64), n, axis=1)
    np.multiply.accumulate(both, axis=1, out=both)
    return both[0], both[1]


def _windows(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Fingerprints of the stretches of ``values`` from ``starts`` to ``stops``, wherever they stand."""
    powers, undo = _powers(1 << len(values).bit_length())
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=prefix[1:])
    found = (prefix[stops] - prefix[starts]) * undo[starts]
    return (found ^ (found >> 32)) * np.uint64(0xD6E8FEB86659FD93) + (stops - starts).astype(np.uint64)


class _Block:
    """The words of some texts in a row, with the fingerprints of their phrases."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.langs = langs
        self.plain = b".".join([b"", *texts, b""]).translate(_PLAIN)
        signs = np.frombuffer(self.plain, np.uint8)
        breaks = signs == ord(".")
        edges = np.flatnonzero(np.diff(breaks | (signs == ord(" ")))) + 1
        starts = edges[::2]
        self.values = _windows(signs, starts, edges[1::2])
        self.values ^= self.values >> 29
        piece = np.searchsorted(np.flatnonzero(breaks), starts)
        last = np.flatnonzero(np.diff(piece, append=-1))
        self.left = np.repeat(last + 1, np.diff(last, prepend=-1)) - np.arange(len(starts))  # words up to the next break
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.ends = np.searchsorted(starts, text_ends)  # in words
        seeds = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in langs], np.uint64)
        self.seeds = np.repeat(seeds, np.diff(self.ends, prepend=0))

    @cached_property
    def words(self) -> list[bytes]:
        return self.plain.replace(b".", b" ").split()

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``length`` words begin, and their fingerprints."""
        at = np.flatnonzero(self.left >= length)
        prints = _windows(self.values, at, at + length) + self.seeds[at]
        return at, prints ^ (prints >> 32)


class _Frequent:
    """Whether fingerprints may be frequent, by a bit array: it errs only towards yes."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.shift = np.uint64(64 - (len(cells) * 64 - 1).bit_length())

    def __call__(self, prints: np.ndarray) -> np.ndarray:
        place = prints >> self.shift
        return (self.cells[place >> 6] >> (place & 63) & 1).astype(bool)


def _bit_array(prints: DataFrame) -> np.ndarray:
    """The bits of ``prints`` as cells of 64; at most MOST_BITS of them, however many prints there are."""
    size = min(MOST_BITS, 1 << max(16, (prints.count() * BITS_EACH).bit_length()))
    place = F.shiftrightunsigned("print", 65 - size.bit_length()).alias("place")
    cells = prints.select(place).groupBy(F.shiftright("place", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    array = np.zeros(size // 64, np.uint64)
    array[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return array


def _count_prints(block: _Block, lengths: list[int], pairs: _Frequent | None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of phrases of these lengths, all of whose pairs may be frequent, with their counts."""
    found = []
    if pairs:
        at, prints = block.phrases(2)
        rare = np.ones(len(block.values) + 1, np.int64)
        rare[at[pairs(prints)] + 1] = 0
        rare = np.cumsum(rare)  # pairs before each word that are rare
    for length in lengths:
        at, prints = block.phrases(length)
        found.append(prints[rare[at + length - 1] == rare[at]] if pairs else prints)
    return np.unique(np.concatenate(found), return_counts=True)


def _spell(block: _Block, frequent: _Frequent) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """By length: where phrases of frequent fingerprint first occur in the block, and their counts.

    An occurrence whose words differ from the first one's of equal fingerprint is given by itself.
    """
    # Each word's number is where it first occurs in its language.
    known: dict[str, dict[bytes, int]] = {lang: {} for lang in block.langs}
    begins, place = [0, *block.ends.tolist()], count()
    numbered = (map(known[lang].setdefault, block.words[a:b], place) for lang, a, b in zip(block.langs, begins, begins[1:], strict=False))
    words = np.fromiter(chain.from_iterable(numbered), np.int64, len(block.words))
    at, prints = block.phrases(1)
    counts = np.bincount(words[at[frequent(prints)]], minlength=1)
    first = np.flatnonzero(counts)
    yield first, 1, counts[first]
    for length in range(2, LONGEST_PHRASE + 1):
        at, prints = block.phrases(length)
        hit = frequent(prints)
        at = at[hit]
        _, first, which = np.unique(prints[hit], return_index=True, return_inverse=True)
        first = at[first]
        same = np.ones(len(at), bool)
        for j in range(length):
            same &= words[at + j] == words[first[which] + j]
        yield first, length, np.bincount(which[same], minlength=len(first))
        yield at[~same], length, np.ones(np.count_nonzero(~same), np.int64)


def _scan(docs: DataFrame, make: Callable[[_Block, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_000):
            first = 0
            for texts in blocks(batch.column("text").to_pylist(), BLOCK_CHARS):
                rows = batch.slice(first, len(texts))
                first += len(texts)
                yield make(_Block(texts, rows.column("lang").to_pylist()), rows)

    return docs.mapInArrow(run, schema)


def _prints(docs: DataFrame, lengths: list[int], least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Fingerprints with ``least`` occurrences or more, of phrases of these lengths."""
    sent = None if pairs is None else docs.sparkSession.sparkContext.broadcast(pairs)

    def make(block: _Block, rows: pa.RecordBatch) -> pa.RecordBatch:
        prints, counts = _count_prints(block, lengths, sent and _Frequent(sent.value))
        return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(counts)], ["print", "n"])

    # Blocks are counted in themselves, and most fingerprints are rare: counting them again before the shuffle saves nothing.
    counted = _scan(docs, make, "print long, n long").repartition("print").groupBy("print").agg(F.sum("n").alias("n"))
    return settle(counted.filter(F.col("n") >= least).select("print"), "phrases")


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Words and phrases of up to LONGEST_PHRASE words with ``least`` occurrences or more in their language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Returns lang, phrase, length, n and
    ``example``, the id of a document with it. The row of length 0 counts all words of the language. A null language is NO_LANGUAGE, a null text empty.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
                       F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    short = _prints(docs, [1, 2], least)
    long = _prints(docs, list(range(3, LONGEST_PHRASE + 1)), least, _bit_array(short))
    sent = docs.sparkSession.sparkContext.broadcast(_bit_array(short.union(long)))

    def make(block: _Block, rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = len(block.ends)
        of_text, counts, lengths, phrases = [np.arange(texts)], [np.diff(block.ends, prepend=0)], [np.zeros(texts, np.int64)], [b""] * texts
        for at, length, n in _spell(block, _Frequent(sent.value)):
            of_text.append(np.searchsorted(block.ends, at, "right"))
            counts.append(n)
            lengths.append(np.full(len(at), length))
            phrases += [b" ".join(block.words[i:i + length]) for i in at.tolist()]
        row = pa.array(np.concatenate(of_text))
        return pa.RecordBatch.from_arrays(
            [rows.column("lang").take(row), pa.array(phrases, pa.binary()), pa.array(np.concatenate(lengths)),
             pa.array(np.concatenate(counts)), rows.column("doc_id").take(row)], ["lang", "phrase", "length", "n", "doc_id"])

    key = docs.schema["doc_id"].dataType.simpleString()
    spelled = _scan(docs, make, f"lang string, phrase binary, length long, n long, doc_id {key}")
    counted = spelled.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"), F.min("doc_id").alias("example"))
    return counted.filter((F.col("n") >= least) | (F.col("length") == 0)).withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to LONGEST_PHRASE words per language, by how much they stick together.

    A phrase is cut in two where that explains it best: its score is a thousand times its count
    over the count expected if the two parts met by chance. Phrases that only occur inside one
    longer phrase are left out. Texts are lower-cased (A-Z) and phrases don't cross punctuation
    or line ends. Returns lang, rank, phrase, a (its count), l and r (those of its parts), n (all
    words of the language), score and ``example``. Repeated rows count each time.
    """
    counts = settle(count_phrases(docs, least), "phrase-counts")
    words = F.split("phrase", " ")

    def part(first, length):
        return F.array_join(F.slice(words, first, length), " ")

    phrases = counts.filter("length > 1")
    inner = phrases.filter("length > 2").select(
        "lang", F.explode(F.array(part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase"), "n")
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    phrases = phrases.join(inner, ["lang", "phrase"], "left").filter("inside is null or inside < n")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "example", "k", part(F.lit(1), F.col("k")).alias("first"),
                       part(F.col("k") + 1, F.col("length")).alias("rest"))
    parts = counts.filter("length > 0")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(counts.filter("length = 0").select("lang", "n"), "lang"))
    a, l, r, n = (F.col(c).cast("decimal(38,0)") for c in "alrn")
    scored = scored.withColumn("exact", 1000 * a * n).withColumn("chance", l * r).withColumn("score", F.expr("exact div chance"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("example").alias("example"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "example")
