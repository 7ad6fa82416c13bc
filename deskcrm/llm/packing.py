"""Documents packed into training sequences of bounded length, in their order.

All token ids of a task form one stream, which is cut into windows. Cuts between documents are
free, cuts between sentences cost as much as a few tokens of padding, and cuts inside a sentence
more. Dynamic programming finds the windows with the least padding and cutting together. Padding
falls linearly with a window's length, so the best start of a window is a sliding minimum, which
a monotone queue keeps: the work is linear in the number of places where a cut may be.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from deskcrm.llm.tables import slices

SEQUENCE_TOKENS = 1024
# What a cut costs, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 2, 16
# Stretches without an end of a sentence may be cut every so many tokens.
LONG_STRETCH, INNER_STEP = 64, 16
# A sequence may also have one of these lengths without padding; still shorter ones would be crumbs.
SHORT_SEQUENCES = (512, 256, 128)
END_OF_DOCUMENT = 0

# Tokens that are cut into windows at once. The last window stays open for what comes next.
STREAM_TOKENS = 400_000
# About 300 MB for a worker; it starts anew beyond that.
CACHED_CHUNKS = 1_500_000

# Stands for white space that is encoded with what is around it; no token has this id.
UNKNOWN = b"\xff" * 4

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens(dict):
    """Packed token ids of what stands between two spaces, for what a worker has met.

    No piece of text that is merged into tokens goes on beyond a space before something else than
    white space, so the chunks between such spaces can be encoded, and cached, one by one.
    """

    def __init__(self, table: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, table.splitlines())}
        self.coder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.marks = {mark: self.plain(mark) for mark in ",."}
        size = max(ranks.values()) + 1
        self.stops, self.lines, self.blanks = np.zeros((3, size), bool)
        for token, i in ranks.items():
            self.stops[i] = token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?")
            self.lines[i] = b"\n" in token
            self.blanks[i] = token[:1].isspace()

    def plain(self, text: str) -> bytes:
        ids = array("I", self.coder.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if not chunk or chunk[0].isspace():
            ids = UNKNOWN
        elif chunk[-1] in ",." and chunk[:-1].isalpha():
            ids = self[chunk[:-1]] + self.marks[chunk[-1]]
        else:
            ids = self.plain(" " + chunk)
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        ids = b"".join(map(self.__getitem__, rest))
        return self.plain(text) if UNKNOWN in ids else self.plain(first) + ids

    def cuts(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``ids`` may be cut and what that costs; documents stop at ``ends``."""
        fee = np.full(len(ids) + 1, -1, np.int8)
        fee[1:-1][self.lines[ids[:-1]] | self.stops[ids[:-1]] & self.blanks[ids[1:]]] = SENTENCE_CUT
        fee[0] = fee[ends] = 0
        at = np.flatnonzero(fee >= 0)
        long = np.flatnonzero(np.diff(at) > LONG_STRETCH)
        for a, b in zip(at[long].tolist(), at[long + 1].tolist(), strict=True):
            fee[a + INNER_STEP:b:INNER_STEP] = INNER_CUT
        at = np.flatnonzero(fee >= 0)
        return at, fee[at]


@lru_cache(maxsize=1)
def tokens_of(table: bytes) -> Tokens:
    return Tokens(table)


def best_windows(at: Sequence[int], cost: Sequence[int], size: int, closed: bool) -> list[int]:
    """Borders of the windows of least cost from the first place in ``at`` to the last.

    Each window but one of SHORT_SEQUENCES is padded to ``size``. Unless ``closed``, the last window
    is still growing: it isn't padded, and its end isn't returned.
    """
    least, before = [0] * len(at), [0] * len(at)
    places = np.array(at)
    shorter: dict[int, list[int]] = {}  # starts of the windows of a short length that end at a place
    for short in SHORT_SEQUENCES:
        starts = np.searchsorted(places, places - short)
        for j in np.flatnonzero(places[starts] == places - short).tolist():
            shorter.setdefault(j, []).append(int(starts[j]))
    # Starts of windows that may still be best; their costs, least + at, only grow along the queue.
    queue, costs = deque([0]), [0] * len(at)
    for j in range(1, len(at)):
        p = at[j]
        while at[queue[0]] < p - size:
            queue.popleft()
        start = queue[0]
        total = costs[start] + size - p
        if j in shorter:
            for i in shorter[j]:
                if least[i] < total:
                    start, total = i, least[i]
        total += cost[j]
        least[j], before[j] = total, start
        costs[j] = total = total + p
        while queue and costs[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    last = len(at) - 1
    if not closed:
        last = min((i for i in range(len(at)) if at[i] >= at[-1] - size), key=least.__getitem__)
    borders = [at[last]]
    while last:
        last = before[last]
        borders.append(at[last])
    return borders[::-1]


class _Stream:
    """Documents of a task that aren't in a sequence yet."""

    def __init__(self, coder: Tokens, size: int, first_sequence: int):
        self.coder, self.size, self.sequence = coder, size, first_sequence
        self.rows: list[pa.RecordBatch] = []
        self.parts: list[bytes] = []
        self.lengths: list[int] = []
        self.given = self.waiting = 0  # tokens of the first document in earlier sequences; all others

    def add(self, rows: pa.RecordBatch, texts: list[str | None]) -> None:
        self.rows.append(rows)
        for text in texts:
            ids = self.coder.encode(text or "") + END_OF_DOCUMENT.to_bytes(4, "little")
            self.parts.append(ids)
            self.lengths.append(len(ids) // 4)
            self.waiting += len(ids) // 4

    def pack(self, names: list[str], closed: bool) -> Iterator[pa.RecordBatch]:
        if not self.parts:
            return
        data = b"".join(self.parts)
        ids = np.frombuffer(data, "<u4")
        ends = np.cumsum(self.lengths) - self.given
        totals = np.array(self.lengths)
        at, cost = self.coder.cuts(ids, ends)
        borders = np.array(best_windows(at.tolist(), cost.tolist(), self.size, closed))
        cut = borders[-1]
        points = np.union1d(borders, ends[ends < cut])
        starts, stops = points[:-1], points[1:]
        doc, window = np.searchsorted(ends, starts, "right"), np.searchsorted(borders, starts, "right") - 1
        rows = pa.Table.from_batches(self.rows)
        pieces = [data[a * 4:b * 4] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
        made = [starts - (ends - totals)[doc], totals[doc], self.sequence + window, starts - borders[window]]
        taken = rows.take(pa.array(doc)).combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in taken.columns]
        yield from pa.Table.from_arrays([*columns, *map(pa.array, made), pa.array(pieces, pa.binary())], names).to_batches(10_000)
        self.sequence += len(borders) - 1
        first = int(np.searchsorted(ends, cut, "right"))
        self.rows = rows.slice(first).combine_chunks().to_batches()
        self.parts = [data[cut * 4:]] if first < len(ends) else []
        self.lengths = totals[first:].tolist()
        self.given = int(cut - (ends - totals)[first]) if self.parts else 0
        self.waiting = len(ids) - int(cut)


def pack(docs: DataFrame, ranks: bytes, keep: Sequence[str] = ("doc_id",), text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens; each token is in exactly one.

    A document is the tokens of its whole text (null: empty) by the table of merge ``ranks``, and
    END_OF_DOCUMENT. Returns per piece the ``keep`` columns, ``start`` (tokens of the document
    before it), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``token_ids`` (packed
    little-endian unsigned 32-bit integers). Repeated rows are packed each; a kept column named
    like a result gives way to it.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    made = [StructField(c, LongType()) for c in ("start", "doc_tokens", "sequence_id", "offset")] + [StructField("token_ids", BinaryType())]
    kept = [c for c in docs.columns if c in set(keep) and c.lower() not in {f.name for f in made}]
    schema = StructType([*(docs.schema[c] for c in kept), *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(tokens_of(table.value), size, TaskContext.get().partitionId() << 33)
        for batch in slices(batches):
            texts = batch.column(len(kept)).to_pylist()
            stream.add(batch.select(list(range(len(kept)))), texts)
            if stream.waiting >= STREAM_TOKENS:
                yield from stream.pack(schema.names, closed=False)
        yield from stream.pack(schema.names, closed=True)

    columns = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)]
    return docs.select(*columns, F.col(f"`{text}`").alias("_text")).mapInArrow(run, schema)
