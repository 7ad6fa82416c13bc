"""Reports of the corpus operators over the tables of one folder, one function each.

Every function takes a session and the folder that holds ``documents.parquet`` and the other
corpus tables, and works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcrm.llm import (bpe, collocations, credentials, licences, mixing, packing, pages, quality_model, quality_rules,
                         repeats, simhash, toxicity, vectors)
from deskcrm.llm.samples import fold_of
from deskcrm.llm.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_RANKS_FILE = "byte_bpe_50k.tiktoken"


def merge_ranks(folder: str | None = None, file: str = RANKS_FILE) -> bytes:
    """The table of merge ranks in the tokenizer folder, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, hash of the token ids and hash of the text decoded from them."""
    ranks = merge_ranks()
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of secrets of each strong kind, a hash of where they are, and all findings."""
    found = credentials.find_secrets(read_table(spark, folder, "documents"))
    strong = F.filter("findings", lambda f: f["rank"] < len(credentials.STRONG))
    counts = [credentials.count_of("findings", p.kind).alias(f"n_{p.kind}") for p in credentials.STRONG]
    return found.select("doc_id", *counts, F.sha2(credentials.spans(strong), 256).alias("base_sha256"),
                        credentials.spans(F.col("findings")).alias("spans"))


def _judged(scored: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    return scored.select("doc_id", F.coalesce(fold_of("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
                         *[c for c in scored.columns if c not in ("doc_id", "score")])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is of good quality. Every fourth label is held out of the fit."""
    docs = read_table(spark, folder, "documents")
    model = quality_model.fit(docs, read_table(spark, folder, "labels"), fold_of("doc_id", 4) != 2)
    return _judged(quality_model.score(docs, model), 4, 2, quality_model.THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, and its offending sentences. Every third label is held out."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), fold_of("doc_id", 3) != 1)
    return _judged(toxicity.score(docs, model), 3, 1, toxicity.THRESHOLD)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many others of its label are nearly the same, and the smallest id among them."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licences it states, and the sentences that say so."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: the text of its article."""
    texts = pages.main_text(read_table(spark, folder, "pages"), pages.PageModel())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: statistics of its words and lines, and whether it passes the quality rules.

    Which rule a text breaks first depends on their measured costs, so it isn't reported: reruns agree.
    """
    judged = quality_rules.judge(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def sticky_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the phrases whose words stand together most above chance."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence, and a checksum of its tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), merge_ranks(file=PACKING_RANKS_FILE))
    return pieces.select("doc_id", "start", F.expr("octet_length(token_ids) div 4").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_words(docs: DataFrame) -> DataFrame:
    """Per document: number of runs of repeated words, the longest one, and hashes of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("first"), (-r["period"]).alias("steps"))))
    found = repeats.find_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.first")).alias("start"), F.col("longest.length"),
        (-F.col("longest.steps")).alias("period"), F.expr("1000 * longest.length div -longest.steps").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
