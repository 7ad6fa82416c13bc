"""Byte-level BPE: texts to token ids by a table of merge ranks, and back.

Texts are first cut into pieces (words with their leading space, numbers, symbols, white
space, English contractions). Each character gets a class from an array indexed by code
point; a class stands for a transition function of a small automaton. Composing functions
is associative, so a scan with doubling steps gives the automaton's state at every
character at once, and with it the places where pieces begin. Pieces are then merged pair
by pair, lowest rank first; merged pieces are cached, for most words recur.

Token ids travel packed as little-endian unsigned 32-bit integers, the usual form of
training shards.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from deskcrm.llm.tables import code_points, map_texts, slices

# Pieces a worker remembers; it starts anew beyond that, so memory stays bounded.
CACHED_PIECES = 100_000

FRESH, AFTER_SPACE, LETTERS, NUMBERS, SYMBOLS, BLANKS, ONE_LEFT, TWO_LEFT = range(8)
RESET, LETTER, NUMBER, SYMBOL, SHORT_FORM, LONG_FORM, LEADING_SPACE, LAST_BLANK, BLANK = range(9)
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """State after a character, and whether it begins a piece, by class and state before."""
    after = np.zeros((9, 8), np.uint8)
    begins = np.ones((9, 8), bool)
    for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (SYMBOL, SYMBOLS)):
        after[kind] = run
        begins[kind, [AFTER_SPACE, run]] = False
    after[LETTER, [TWO_LEFT, ONE_LEFT]] = ONE_LEFT, FRESH
    begins[LETTER, [TWO_LEFT, ONE_LEFT]] = False
    for kind, rest in ((SHORT_FORM, ONE_LEFT), (LONG_FORM, TWO_LEFT)):
        after[kind] = rest
        after[kind, [AFTER_SPACE, SYMBOLS]] = SYMBOLS
        begins[kind, [AFTER_SPACE, SYMBOLS]] = False
    after[LEADING_SPACE] = AFTER_SPACE
    after[BLANK] = BLANKS
    begins[BLANK, BLANKS] = False
    return after, begins


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the transition functions, numbered: each class's function, the
    table of products, the state each leads to from FRESH, and which are constant."""
    after, _ = _automaton()
    rows = list(dict.fromkeys(map(tuple, after.tolist())))
    known = {f: i for i, f in enumerate(rows)}
    i = 0
    while i < len(rows):
        for f in after.tolist():
            g = tuple(f[s] for s in rows[i])
            if g not in known:
                known[g] = len(rows)
                rows.append(g)
        i += 1
    table = np.array([[known[tuple(g[s] for s in f)] for g in rows] for f in rows], np.uint8)
    values = np.array(rows, np.uint8)
    own = np.array([known[tuple(f)] for f in after.tolist()], np.uint8)
    return own, table, values[:, FRESH].copy(), (values == values[:, :1]).all(1)


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, SYMBOL or BLANK by code point.

    Letters and numbers are those of the tiktoken library, whose tables may be newer than Python's.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = np.full(0x110000, SYMBOL, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        coder = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        matched = bytes(coder.encode_ordinary(every)).decode()
        found[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    found[WHITE_SPACE] = BLANK
    return found


def piece_starts(codes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each character begins a piece; the texts lie between ``marks``."""
    kinds = _classes()[codes]
    kinds[marks] = RESET
    blank = np.flatnonzero(kinds == BLANK)
    last = blank[(kinds[blank + 1] != BLANK) & (kinds[blank + 1] != RESET)]
    kinds[last] = np.where(codes[last] == 0x20, LEADING_SPACE, LAST_BLANK)
    quote = np.flatnonzero(codes[:-1] == 0x27)
    if len(quote):
        one, two = codes[quote + 1], codes[np.minimum(quote + 2, len(codes) - 1)]
        pair = one * 256 + np.minimum(two, 255)
        kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_FORM
        kinds[quote[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (one < 256)]] = LONG_FORM
    own, table, at_fresh, constant = _functions()
    scan, step = own[kinds], 1
    while step < len(scan) and not constant[scan].all():
        joined = table[scan[:-step], scan[step:]]
        scan = np.concatenate([scan[:step], joined])
        step *= 2
    state = np.concatenate([[FRESH], at_fresh[scan[:-1]]])
    return _automaton()[1][kinds, state]


# Above every rank.
NEVER = 1 << 30
# Longer pieces are merged with a heap each, and aren't cached.
SHORT_PIECE = 64


class Pieces(dict):
    """Packed token ids by piece of bytes, for the pieces that a worker has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed = {t: r.to_bytes(4, "little") for t, r in ranks.items()}
        self.tokens = {r: t for t, r in ranks.items()}
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        # Every way to put a token together from two others: their ids → its id.
        joins = {(ranks[t[:i]] << 32) + ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(joins))
        self.joined = np.array([joins[k] for k in self.pairs.tolist()])

    def learn(self, pieces: set[bytes]) -> None:
        """Adds those of ``pieces`` that are new."""
        if len(self) >= CACHED_PIECES:
            self.clear()
        new = [p for p in pieces if p not in self]
        self.update((p, self.packed[p]) for p in new if p in self.packed)
        short = [p for p in new if p not in self.packed and len(p) <= SHORT_PIECE]
        self.update(zip(short, self.merge(short), strict=True))

    def __missing__(self, piece: bytes) -> bytes:
        return b"".join([self.packed[t] for t in _merge_long(piece, self.ranks)])

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids put together; NEVER where that is no token."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], NEVER)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece. A round joins the pair of lowest rank in every piece, the
        leftmost of equals, until no piece has a pair left."""
        if not pieces:
            return []
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
        ranks = np.full(len(ids), NEVER)
        ranks[:-1] = np.where(owner[:-1] == owner[1:], self.ranks_of(ids[:-1], ids[1:]), NEVER)
        while True:
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            low = np.minimum.reduceat((ranks << 32) + np.arange(len(ranks)), first)
            at = low[low < NEVER << 32] & 0xFFFFFFFF
            if not len(at):
                break
            ids[at] = ranks[at]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, owner, ranks = ids[stay], owner[stay], ranks[stay]
            at -= np.arange(len(at))
            for i in (at, at[at > 0] - 1):
                after = np.minimum(i + 1, len(ids) - 1)
                ranks[i] = np.where((owner[i] == owner[after]) & (after > i), self.ranks_of(ids[i], ids[after]), NEVER)
        packed, cuts = ids.astype("<u4").tobytes(), (np.searchsorted(owner, np.arange(len(pieces) + 1)) * 4).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of one piece of any length, in n log n steps: a heap holds its pairs."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if middle < 0 or middle >= n or ends[middle] != end:
            continue  # one of the two has changed since
        ends[i], ends[middle] = end, -1
        if end < n:
            before[end] = i
            if (r := ranks.get(piece[i:ends[end]])) is not None:
                heapq.heappush(heap, (r, i, ends[end]))
        if i and (r := ranks.get(piece[before[i]:end])) is not None:
            heapq.heappush(heap, (r, before[i], end))
    return [piece[i:ends[i]] for i in range(n) if ends[i] > 0]


@lru_cache(maxsize=2)
def pieces_of(table: bytes) -> Pieces:
    """The cache of a worker for a table of ranks: lines of a base64 token and its rank."""
    return Pieces({base64.b64decode(a): int(b) for a, b in map(bytes.split, table.splitlines()) if a})


def encode_texts(texts: list[str], cached: Pieces) -> tuple[list[bytes], list[int]]:
    """Packed ids and number of tokens of each text."""
    codes, marks = code_points(texts)
    begins = np.flatnonzero(piece_starts(codes, marks))
    data = "\n".join(["", *texts, ""]).encode("utf-8", "surrogatepass")
    # Byte offsets of the pieces: where the characters' first bytes are.
    firsts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) if len(data) > len(codes) else None
    offsets = (begins if firsts is None else firsts[begins]).tolist()
    pieces = [data[a:b] for a, b in zip(offsets, [*offsets[1:], len(data)], strict=True)]
    cached.learn(set(pieces))
    ids = [cached[p] for p in pieces]
    cuts = np.searchsorted(begins, marks).tolist()  # the line feeds between texts are pieces of their own
    packed = [b"".join(ids[a + 1:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return packed, [len(p) // 4 for p in packed]


def encode(docs: DataFrame, ranks: bytes, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns, ``n_tokens`` and ``token_ids`` (packed) of every whole text.

    ``ranks`` is the content of a file of merge ranks. A null or empty text has no tokens;
    strings of special tokens are ordinary text. Repeated rows stay.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(texts: list[str]) -> list:
        packed, counts = encode_texts(texts, pieces_of(table.value))
        return [counts, packed]

    return map_texts(docs, run, [StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())], keep, text)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the bytes its ``token_ids`` stand for, as ``decoded`` (null: null)."""
    table = encoded.sparkSession.sparkContext.broadcast(ranks)
    rest = [c for c in encoded.columns if c.lower() != "decoded"]
    source = encoded.select(*[F.col(f"`{c}`") for c in rest])
    at = rest.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pieces_of(table.value).tokens
        for batch in slices(batches):
            texts = [None if p is None else b"".join(map(tokens.__getitem__, np.frombuffer(p, "<u4").tolist()))
                     for p in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*rest, "decoded"])

    return source.mapInArrow(run, StructType([*source.schema, StructField("decoded", BinaryType())]))
