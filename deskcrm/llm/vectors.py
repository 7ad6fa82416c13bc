"""Near-duplicate vectors of equal label by counting collisions of one-dimensional projections.

Two vectors of small angle have similar projections on any line. Vectors are projected on many
lines and sorted along each; all those within a window around a vector's own value collide with
it there. Pairs that collide on enough lines, a number set for the recall wanted at the least
similarity, have their cosine worked out; the others are never compared.

Counting takes place among vectors that a few coarser projections put into the same cell, in
several independent tables of cells, again as many as the recall asks for. The larger the
largest label, the finer the cells. Crowded cells are cut into tiles of bounded size. A
tile gives back sums and one link per vector, never its pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcrm.llm.links import connected_components
from deskcrm.llm.tables import settle

LEAST_COSINE = 0.93
LINES = 16
# Share of pairs at the least cosine that must share a cell, and pass the count there.
RECALL = 0.98
CELL_WIDTH = 2.0
CELL_ROWS = 500
TILE_ROWS = 3_000


@dataclass(frozen=True)
class Search:
    """How vectors are dealt to cells and compared there."""

    lines_per_cell: int
    tables: int
    window: float
    least_count: int


def _same_cell(distance: float) -> float:
    """Chance that two points so far apart fall into one cell of a random projection."""
    t = CELL_WIDTH / distance
    return math.erf(t / 2**0.5) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def search_for(largest_label: int) -> Search:
    """Settings for so many vectors of one label: cells hold about CELL_ROWS unrelated ones."""
    near, far = math.sqrt(2 - 2 * LEAST_COSINE), math.sqrt(2)
    lines = max(1, math.ceil(math.log(max(1, largest_label / CELL_ROWS)) / -math.log(_same_cell(far))))
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - _same_cell(near) ** lines))
    window = 1.5 * near
    hit = math.erf(1.5 / 2**0.5)
    passed = [sum(math.comb(LINES, k) * hit**k * (1 - hit) ** (LINES - k) for k in range(n, LINES + 1)) for n in range(LINES + 1)]
    return Search(lines, tables, window, max(n for n, p in enumerate(passed) if p >= RECALL))


def _lines(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).normal(size=(size, count))


def _cells(vectors: np.ndarray, search: Search) -> np.ndarray:
    """Number of the cell of each unit vector in each table."""
    count = search.lines_per_cell * search.tables
    shift = np.random.default_rng(count).uniform(0, CELL_WIDTH, count)
    steps = np.floor((vectors @ _lines(vectors.shape[1], count, 1) + shift) / CELL_WIDTH).astype(np.int64)
    steps = steps.reshape(len(vectors), search.tables, -1)
    return (steps * 1_000_003 ** np.arange(steps.shape[2])).sum(2)


def _unit(column: pa.Array, sizes: np.ndarray) -> np.ndarray:
    flat = np.asarray(column.flatten(), float).reshape(-1, int(sizes[0]) if len(sizes) else 1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # so that no square overflows
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


def _dealt(distinct: DataFrame, search: Search) -> DataFrame:
    """A row for each vector and table: node, copies, label, cells (of all tables), table, vector."""
    def run(batches):
        for batch in batches:
            column = batch.column("vector")
            lengths = np.asarray(column.value_lengths())
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                cells = _cells(_unit(part.column("vector"), lengths[lengths == size]), search)
                flat = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, search.tables, dtype=np.int32), cells.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, flat], [*part.schema.names, "cells"])

    kind = distinct.schema["vector"].dataType.simpleString()
    made = distinct.select("node", "copies", "label", "vector").mapInArrow(
        run, f"node long, copies long, label {distinct.schema['label'].dataType.simpleString()}, vector {kind}, cells array<long>")
    return made.select("*", F.size("vector").alias("length"), F.posexplode("cells").alias("table", "cell"))


def _compare(tile: pa.Table, search: Search) -> pa.Table:
    """For each vector of a tile with links there: copies it is linked to, and the smallest of its component."""
    node, copies, side = (tile.column(c).to_numpy() for c in ("node", "copies", "side"))
    order = np.argsort(node)
    node, copies, side = node[order], copies[order], side[order]
    column = tile.column("vector").combine_chunks()
    vectors = _unit(column, np.asarray(column.value_lengths()))[order]
    cells = np.asarray(tile.column("cells").combine_chunks().flatten()).reshape(len(node), -1)[order]
    table, halves = tile.column("table")[0].as_py(), tile.column("halves")[0].as_py()
    seen = vectors @ _lines(vectors.shape[1], LINES, 2)
    ranked = np.argsort(seen, axis=0)
    windows = []
    for line in range(LINES):
        values = seen[ranked[:, line], line]
        windows.append((ranked[:, line], np.searchsorted(values, seen[:, line] - search.window).tolist(),
                        np.searchsorted(values, seen[:, line] + search.window, "right").tolist()))
    linked, root = np.zeros(len(node), np.int64), np.arange(len(node))
    for first in range(0, len(node), 256):
        rows = range(first, min(first + 256, len(node)))
        count = np.zeros((len(rows), len(node)), np.uint8)
        for along, low, high in windows:
            for i in rows:
                count[i - first, along[low[i]:high[i]]] += 1
        a, b = np.nonzero(count >= search.least_count)
        a += first
        ahead = (a < b) & ((side[a] != side[b]) if halves == 2 else True)
        a, b = a[ahead], b[ahead]
        # A pair that shares several cells counts in the first.
        own = np.array([(cells[a[i:i + 50_000]] == cells[b[i:i + 50_000]]).argmax(1) for i in range(0, len(a), 50_000)], object)
        own = np.concatenate(own).astype(int) == table if len(own) else np.zeros(0, bool)
        a, b = a[own], b[own]
        near = [np.einsum("ij,ij->i", vectors[a[i:i + 50_000]], vectors[b[i:i + 50_000]]) >= LEAST_COSINE for i in range(0, len(a), 50_000)]
        near = np.concatenate(near) if near else np.zeros(0, bool)
        a, b = a[near], b[near]
        linked += np.bincount(a, copies[b], len(node)).astype(np.int64) + np.bincount(b, copies[a], len(node)).astype(np.int64)
        while len(a) and (root[a] != root[b]).any():  # the larger root joins the smaller one
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    some = linked > 0
    return pa.table({"node": node[some], "linked": linked[some], "root": node[root[some]]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Rows with equal labels are linked if their cosine is LEAST_COSINE or more; copies are linked
    with each other. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id reachable. Rows without a label, or whose vector is null, empty, zero or
    holds null or non-finite parts, are linked with nothing.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(~bad, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    same = F.when(F.coalesce(usable, F.lit(False)), F.struct(F.xxhash64("label", "embedding").alias("x"), F.hash("embedding", "label").alias("y")))
    rows = vectors.select("vec_id", "label", "embedding", same.alias("same"))
    distinct = settle(rows.filter("same is not null").groupBy("same")
                      .agg(F.first("label").alias("label"), F.first("embedding").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("low"))
                      .withColumn("node", F.monotonically_increasing_id()), "vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    search = search_for(largest)

    cell = ["label", "length", "table", "cell"]
    dealt = settle(_dealt(distinct, search), "cells")
    crowded = dealt.groupBy(*cell).agg(F.count("*").alias("n")).filter("n > 1").withColumn("parts", F.ceil(F.col("n") / TILE_ROWS).cast("int"))
    part = F.pmod(F.hash("node"), F.col("parts"))
    placed = dealt.join(crowded, cell).withColumn("part", part)
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "*", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    tiles = tiles.select(*cell, "i", "j", "node", "copies", "vector", "cells", F.col("part").alias("side"),
                         F.when(F.col("i") == F.col("j"), 1).otherwise(2).alias("halves"))
    found = settle(tiles.groupBy(*cell, "i", "j").applyInArrow(lambda t: _compare(t, search), "node long, linked long, root long"), "near")

    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("root", "r")
    known = (distinct.select("same", "node", "copies", "low").join(linked, "node", "left").join(roots, "node", "left")
             .withColumn("r", F.coalesce("r", "node")))
    known = settle(known, "linked")
    lowest = known.groupBy("r").agg(F.min("low").alias("lowest"))
    by_copy = known.join(lowest, "r").select("same", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "lowest")
    return (rows.select("vec_id", "same").join(by_copy, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("lowest", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
