"""Credentials in texts: strong patterns by themselves, weak candidates only beside their counterparts.

An assigned password, a cloud access key and a long hexadecimal string are reported wherever
they stand. A random-looking token, an account name and a service address mean little alone;
they are reported when the other parts of a credential lie within the same scope, that is,
at most SCOPE characters away. Positions come from the lengths of matches and of the text
between them, and the nearest part on either side decides an interval join without pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskcrm.llm.tables import settle

SCOPE = 200
MASK = "[SECRET]"


@dataclass(frozen=True)
class Part:
    """A kind of part: its pattern, and what a match's group needs to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


TOKEN = "[A-Za-z0-9+/_-]"
STRONG = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Part("access", "AKIA[A-Z0-9]+", 0, 16),
    Part("hex", "[0-9a-f]{32,}"),
)
KEY = Part("key", f"(?<!{TOKEN})(?={TOKEN}{{20}})(?={TOKEN}*[0-9])(?={TOKEN}*[A-Z])(?={TOKEN}*[a-z]){TOKEN}+")
COUNTERPARTS = (
    Part("account", r"""(?i)(?<![a-z0-9])(?:client_?id|access_?key_?id|account|user(?:_?name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""),
    Part("endpoint", r"""(?i)(?:[a-z][a-z0-9+.]{1,20}://|(?<![a-z0-9])(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?)[^\s"'<>]{3,}"""),
)
KINDS = [p.kind for p in (*STRONG, KEY, *COUNTERPARTS)]
SECRETS, IDENTIFIERS = ("assign", "hex", "key"), ("access", "account", "endpoint")
NONE = "array<struct<kind:int,nth:int,gap:int,size:int,counts:boolean>>"


def _matches(text: Column, part: Part) -> Column:
    """All matches of the part: length of the text before each, since the last one, and its own."""
    pattern = F.lit(part.pattern)
    gaps = F.split(text, part.pattern, -1)
    wholes, groups = (F.regexp_extract_all(text, pattern, F.lit(g)) for g in (0, part.group))
    sized = F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(wholes)).alias("gap"), wholes.alias("whole"), groups.alias("value")),
                        lambda m, i: F.struct(F.lit(KINDS.index(part.kind)).alias("kind"), i.alias("nth"),
                                              F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"),
                                              (F.length(m["value"]) >= part.least).alias("counts")))
    return F.when(text.rlike(part.pattern), sized).otherwise(F.array().cast(NONE))


def find_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns and ``findings`` of every row: an array of (start, rank, kind, end), sorted.

    Positions count code points, ``end`` exclusive. Matches of one kind don't overlap; those of
    different kinds may. A null or empty text has no findings. Repeated rows stay apart.
    """
    kept = [f"_{i}" for i, _ in enumerate(keep)]
    rows = docs.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(keep, kept, strict=True)],
                       F.monotonically_increasing_id().alias("_row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    strong = rows.select("*", F.concat(*[_matches(F.col("_text"), p) for p in (*STRONG, KEY)]).alias("_parts"))
    others = F.when(F.size("_parts") > 0, F.concat(*[_matches(F.col("_text"), p) for p in COUNTERPARTS])).otherwise(F.array().cast(NONE))
    parts = (strong.select(*kept, "_row", F.explode_outer(F.concat("_parts", others)).alias("p"))
             .select(*kept, "_row", "p.*").repartition("_row"))

    so_far = Window.partitionBy("_row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).withColumn("start", F.col("end") - F.col("size"))
    placed = placed.withColumn("counts", F.coalesce("counts", F.lit(False)))

    before = Window.partitionBy("_row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("_row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)

    def near(kinds: Sequence[str]) -> Column:
        one = F.col("counts") & F.col("kind").isin([KINDS.index(k) for k in kinds])
        left, right = F.max(F.when(one, F.col("end"))).over(before), F.min(F.when(one, F.col("start"))).over(after)
        return F.coalesce((F.col("start") - left <= SCOPE) | (right - F.col("end") <= SCOPE), F.lit(False))

    is_strong = F.col("kind") < len(STRONG)
    covered = F.coalesce(F.max(F.when(F.col("counts") & is_strong, F.col("end"))).over(before) > F.col("start"), F.lit(False))
    linked = F.when(F.col("kind") == KINDS.index("key"), near(IDENTIFIERS)).otherwise(near(SECRETS))
    reported = F.col("counts") & (is_strong | (linked & ~covered))
    finding = F.struct("start", F.col("kind").alias("rank"), F.element_at(F.lit(KINDS), F.col("kind") + 1).alias("kind"), "end")
    found = (placed.withColumn("_finding", F.when(reported, finding)).groupBy("_row", *kept)
             .agg(F.sort_array(F.collect_list("_finding")).alias("findings")))
    return found.select(*[F.col(k).alias(c) for c, k in zip(keep, kept, strict=True)], "findings")


def spans(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def count_of(findings: str, kind: str) -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by MASK; overlapping findings by one.

    All rows and columns stay; ``n_chars``, where there is one, counts the new text.
    """
    key = ["hash", "size"]
    rows = docs.select("text", F.xxhash64("text").alias("hash"), F.length("text").alias("size"), F.struct("*").alias("row"))
    found = find_secrets(rows, key).filter(F.size("findings") > 0).dropDuplicates(key)
    clear = F.aggregate("findings", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<a:bigint,b:bigint>>").alias("parts")),
                        lambda s, f: F.struct(F.greatest(s["at"], f["end"]).alias("at"),
                                              F.when((f["start"] >= s["at"]), F.concat(s["parts"], F.array(F.struct(s["at"].alias("a"), f["start"].alias("b")))))
                                              .otherwise(s["parts"]).alias("parts")))
    found = settle(found.select(*key, clear.alias("clear")), "findings")
    pieces = F.transform(F.col("clear.parts"), lambda p: F.substring("text", p["a"].cast("int") + 1, (p["b"] - p["a"]).cast("int")))
    tail = F.substring("text", F.col("clear.at").cast("int") + 1, F.col("size"))
    masked = F.array_join(F.concat(pieces, F.array(tail)), MASK)
    row = F.col("row").withField("text", masked)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(masked).cast(docs.schema["n_chars"].dataType))
    joined = rows.join(found, key, "left")
    return joined.select(F.when(F.col("clear").isNull(), F.col("row")).otherwise(row).alias("row")).select("row.*")
