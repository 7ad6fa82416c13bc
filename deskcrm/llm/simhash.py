"""Near-duplicate documents by SimHash fingerprints, compared within a ball of three bits.

Two fingerprints are linked when few of their 64 bits differ. Instead of comparing pairs,
every fingerprint emits variants of itself with half the bits changed, and fingerprints
that share a variant meet in one shuffle. With three bits, one side has to change two and
the other one. As three changed bits turn an even number of ones into an odd number, only
fingerprints with an odd number change two; and as two of any three bits lie in the same
half of the fingerprint, only pairs within a half need changing.

All fingerprints within one bit of a variant are within two bits of each other, so linking
everybody at a variant to the smallest of them loses no connection: crowds of copies cost as
many links as they have members, not as many as they have pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from deskcrm.llm.links import connected_components
from deskcrm.llm.tables import map_texts, settle

MAX_BITS = 3
HASH_SEED = 42
# Any 3 differing bits leave 3 of these 6 blocks of bits alike: runs of bits, then every sixth bit.
BLOCKS = ([range(0, 11), range(11, 22), range(22, 33), range(33, 44), range(44, 54), range(54, 64)],
          [range(i, 64, 6) for i in range(6)])
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, words_each: int) -> int:
    """SimHash of the text's word shingles, signed: a bit is set if over half the hashes have it.

    Letters A-Z count as lower case. A text of fewer words is one shingle; without words the
    fingerprint is zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hashes = np.array([xxhash.xxh64_intdigest(data[a:b - 1], HASH_SEED)
                       for a, b in zip(starts, ends[words_each - 1:] or ends[-1:], strict=False)], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: Sequence[str] = ("doc_id",), words_each: int = 3, text: str = "text") -> DataFrame:
    """``keep`` columns and ``fingerprint`` (long) of every whole text; a null text counts as empty."""
    return map_texts(docs, lambda texts: [[fingerprint(t, words_each) for t in texts]],
                     [StructField("fingerprint", LongType())], keep, text)


def near_links(values: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints (``fingerprint``) within MAX_BITS of each other.

    Fingerprints that differ in more bits are never linked; those within reach end up in one
    component, though not every pair has a link of its own.
    """
    one = [0, *(1 << i for i in range(64))]
    two = [sum(1 << i for i in pair) for half in (range(32), range(32, 64)) for pair in combinations(half, 2)]
    masks = [F.lit(np.array(m, np.uint64).view(np.int64).tolist()) for m in (one, one + two)]
    odd = F.bit_count("fingerprint") % 2 == 1
    for blocks in BLOCKS:
        values = _with_company(values, blocks)
    emitted = (values
               .select("fingerprint", F.explode(F.when(odd, masks[1]).otherwise(masks[0])).alias("mask"))
               .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")))
    centre = F.min(F.when(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant"))) <= 1, F.col("fingerprint")))
    met = emitted.groupBy("variant").agg(centre.alias("a"), F.count("*").alias("n")).filter("n > 1 and a is not null")
    # The planner takes variants to be as few as fingerprints, and would broadcast them.
    return (emitted.join(met.hint("merge"), "variant").filter("fingerprint != a").select("a", F.col("fingerprint").alias("b")).distinct()
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))


def _with_company(values: DataFrame, blocks: Sequence[Sequence[int]]) -> DataFrame:
    """Fingerprints that share three blocks of bits with another; all others have none in reach.

    Two that share blocks by chance differ in too many other bits, so couples are looked at. The more
    fingerprints there are, the more meet others by chance in larger groups. Few of those do so again when
    only they are compared by other blocks, while fingerprints within reach of each other always stay.
    """
    masks = [sum(1 << i for block in three for i in block) for three in combinations(blocks, 3)]
    keyed = values.select("fingerprint", F.posexplode(F.lit(np.array(masks, np.uint64).view(np.int64).tolist())).alias("which", "mask")).select(
        "fingerprint", "which", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
    low, high = F.min("fingerprint"), F.max("fingerprint")
    crowded = (keyed.groupBy("which", "shared").agg(F.count("*").alias("n"), F.bit_count(low.bitwiseXOR(high)).alias("apart"))
               .filter((F.col("n") > 2) | (F.col("n") == 2) & (F.col("apart") <= MAX_BITS)).select("which", "shared"))
    return settle(keyed.join(settle(crowded, "crowded"), ["which", "shared"], "left_semi").select("fingerprint").distinct(), "company")


def components(printed: DataFrame, first: Sequence[str] = ("doc_id",)) -> DataFrame:
    """For each distinct ``fingerprint``: ``first``, the columns of the smallest row of its component, null ids last."""
    row = F.struct(F.col(first[0]).isNull().alias("unnamed"), *first)
    values = settle(printed.groupBy("fingerprint").agg(F.min(row).alias("low")), "fingerprints")
    roots = connected_components(near_links(values)).withColumnRenamed("node", "fingerprint")
    rooted = settle(values.join(roots, "fingerprint", "left")
                    .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "low"), "roots")
    lowest = rooted.groupBy("root").agg(F.min("low").alias("low"))
    return rooted.drop("low").join(lowest, "root").select("fingerprint", "low.*").drop("unnamed")


def near_duplicates(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: the smallest doc_id reachable by links.

    Null texts count as empty; texts without words have fingerprint zero, linked like any
    other. Repeated rows stay and share their component. Other columns don't matter.
    """
    printed = settle(fingerprints(docs, ["doc_id"], words_each), "simhash")
    groups = components(printed).withColumnRenamed("doc_id", "component_id")
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_copies(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest doc_id, then of the smallest text hash.

    Rows are joined and made distinct by the same columns, none of them null, so whole texts are shuffled once.
    """
    key = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    kept = components(settle(fingerprints(rows, key, words_each), "simhash"), key).select(key).distinct()
    name = [F.col("doc_id").isNull().alias("unnamed"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), "text_hash"]
    same = ["unnamed", "name", "text_hash"]
    return rows.select(*name, "row").join(kept.select(*name), same, "left_semi").dropDuplicates(same).select("row.*")
