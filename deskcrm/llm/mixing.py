"""Mixing the sources of a corpus to target weights, by weighted sampling without replacement.

Each source gets a budget of words from its weight, at most MOST_EPOCHS times what it has.
Whole epochs come first; the rest of the budget goes to a weighted sample: every document
draws an exponential key with its quality weight as rate, and those with the smallest keys
are taken until their sizes, summed in the order of the keys, reach the budget. The draw is
a hash, so reruns agree.

Instead of sorting a source, its keys are counted in as many bins as the root of its number
of documents; only the bin where the budget ends is sorted. The result is one small row per
source, with the last key taken, which every document is held against.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskcrm.llm.tables import settle

MOST_EPOCHS = 2
WORD = r"[^\x20\x09-\x0D]+"
# Rates of the exponential keys are held between this and 1.
LEAST_QUALITY = 0.1
# Up to so many sources, the table of budgets is sent to every executor.
BROADCAST_SOURCES = 50_000


def n_words(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plainness(text: Column) -> Column:
    """A quality weight: the share of characters that aren't symbols of markup or layout."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}[]\\^~", ""))
    return F.coalesce(1 - symbols / F.greatest(F.length(text), F.lit(1)), F.lit(1.0))


def drawn(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns of every row with its ``_source``, ``_size`` in words and exponential ``_key``."""
    uniform = (F.xxhash64("doc_id", "text", F.lit("mix")).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    rate = F.least(F.greatest(plainness(F.col("text")), F.lit(LEAST_QUALITY)), F.lit(1.0))
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col("source").alias("_source"),
                       n_words(F.col("text")).alias("_size"), (-F.log(uniform) / rate).alias("_key"))


def budgets(totals: DataFrame, weight: Callable[[Column], Column], share: float) -> DataFrame:
    """Sources (``_source``, ``source_size``) with their ``target``.

    ``weight`` gives a source's weight from its place in the order of their names, null last.
    All targets add up to ``share`` of all sizes. A source stops at MOST_EPOCHS times its size and
    what is left over goes to the others by weight: filled in the order in which they stop, the
    level of water in vessels of different width. There is one row per source here, not per document.
    """
    everything = Window.partitionBy(F.lit(0))
    named = totals.withColumn("_weight", weight(F.row_number().over(everything.orderBy(F.col("_source").asc_nulls_last()))).cast("double"))
    named = named.withColumn("_most", F.col("source_size") * float(MOST_EPOCHS))
    filling = everything.orderBy(F.col("_most") / F.col("_weight"), F.col("_source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    width = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    levels = named.withColumn("_level", left / width)
    target = F.least(F.col("_most"), F.max("_level").over(everything) * F.col("_weight"))
    return levels.withColumn("target", target).drop("_weight", "_most", "_level")


def plan(sized: DataFrame, weight: Callable[[Column], Column], share: float) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole ``_epochs``, and ``_last``, the
    largest key that gets one more."""
    totals = sized.groupBy("_source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("_n"))
    planned = budgets(totals, weight, share)
    planned = planned.withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0))
    planned = settle(planned.withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_epochs") * F.col("source_size"))), "budgets")

    # A bin is a range of keys; those of equal rate are spread evenly over the bins.
    n_bins = F.ceil(F.sqrt("_n"))
    binned = with_plan(sized, planned).withColumn("_bin", F.least(F.floor((1 - F.exp(-F.col("_key"))) * n_bins), n_bins - 1))
    order = Window.partitionBy("_source").orderBy("_bin")
    bins = (binned.groupBy("_source", "_bin", "_rest").agg(F.sum("_size").alias("_in"))
            .withColumn("_before", F.sum("_in").over(order) - F.col("_in")))
    last_bin = bins.filter((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_in") >= F.col("_rest")))
    edge = settle(last_bin.select(F.col("_source").alias("_s"), F.col("_bin").alias("_b"), "_before"), "bins")
    in_edge = binned.join(edge, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bin") == F.col("_b")))
    within = Window.partitionBy("_source").orderBy("_key")
    # Within the last bin a document is in if most of it fits.
    fits = F.col("_before") + F.sum("_size").over(within) - F.col("_size") / 2 <= F.col("_rest")
    # If none fits, the last key is just below the first of the bin.
    last = F.coalesce(F.max(F.when(F.col("_fits"), F.col("_key"))), F.min("_key") * (1 - 1e-15))
    lasts = in_edge.withColumn("_fits", fits).groupBy("_s").agg(last.alias("_last"))
    done = planned.join(lasts, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")
    return settle(done.withColumn("_last", F.coalesce("_last", F.lit(-1.0))), "mix")


def with_plan(rows: DataFrame, planned: DataFrame) -> DataFrame:
    """``rows`` with what ``planned`` says of their source."""
    side = planned.withColumnRenamed("_source", "_s")
    side = F.broadcast(side) if planned.count() <= BROADCAST_SOURCES else side
    return rows.join(side, F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")


def copies() -> Column:
    """How often the mix takes a document that ``with_plan`` has joined to its source."""
    return (F.col("_epochs") + (F.col("_key") <= F.col("_last")).cast("int")).cast("int")


def alternating(place: Column) -> Column:
    """Weights 3, 1, 2, 3, 1, 2, ... by place from 1."""
    return F.element_at(F.lit([3, 1, 2]), ((place - 1) % 3 + 1).cast("int"))


def mix_report(docs: DataFrame, weight: Callable[[Column], Column] = alternating, share: float = 1.5) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row: how many of its words the mix takes.

    A null text has no words; a null source is a source of its own. Rows alike in id and text
    are taken equally often. Other columns don't matter.
    """
    sized = settle(drawn(docs, ["doc_id"]), "sizes")
    mixed = with_plan(sized, plan(sized, weight, share))
    return mixed.select("doc_id", F.col("_size").alias("size"), "source_size", "target",
                        (F.col("_size") * copies()).cast("long").alias("taken"))


def mixed(docs: DataFrame, weight: Callable[[Column], Column] = alternating, share: float = 1.5) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with the same columns."""
    planned = plan(settle(drawn(docs, []), "sizes"), weight, share)
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    taken = with_plan(drawn(rows, ["row"]), planned)
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), copies()))).select("row.*")
