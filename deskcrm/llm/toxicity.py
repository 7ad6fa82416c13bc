"""Toxic documents and the sentences that make them so, learnt from labels of whole documents.

Every sentence gets a probability from the beginnings of its words; a document is toxic if
at least one sentence is: its score is the noisy-or of theirs. Word beginnings of several
lengths stand for a word in all its endings. Only those that labelled toxic documents have
far more often than chance explains take part, and their weights are fitted to the labels
of the documents through the noisy-or. A sentence with none of them adds nothing to the score,
so a clean text stays clean at any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from deskcrm.llm.samples import adam, by_owner, labelled_texts, lists, word_starts
from deskcrm.llm.tables import code_points, map_texts, settle

# Labelled documents of each kind that the model is fitted on, at most.
SAMPLE_PER_CLASS = 4_000
# A document with this score or more counts as toxic.
THRESHOLD = 0.7
# Lengths of word beginnings; the longest stands for short words as a whole.
BEGINNINGS = (3, 4, 5, 6, 8)
SLOTS = 1 << 20
# Odds, as a logarithm, against a word beginning being in so many toxic documents by chance.
EVIDENCE = 12.0
SENTENCE_ENDS = np.array([ord(c) for c in ".!?\n…。！？"], np.uint32)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by slot of a word beginning; zero for those that take no part
    bias: float


@dataclass
class Words:
    slots: np.ndarray  # words × beginnings
    sentence: np.ndarray  # of each word
    document: np.ndarray  # of each sentence
    ends: np.ndarray  # position after each sentence


def _words(texts: list[str]) -> tuple[Words, np.ndarray]:
    """Words and sentences of the texts, and the texts' marks."""
    codes, marks = code_points(texts)
    starts, lowered = word_starts(codes)
    ends = np.flatnonzero(np.isin(codes, SENTENCE_ENDS))
    hashed, going, slots = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool), []
    for i in range(max(BEGINNINGS)):
        letter = lowered[np.minimum(starts + i, len(codes) - 1)]
        going &= letter > 0
        hashed = np.where(going, (hashed ^ letter) * np.uint64(0x9E3779B97F4A7C15), hashed)
        if i + 1 in BEGINNINGS:
            slots.append((hashed >> np.uint64(44)).astype(np.int64))
    sentence = np.searchsorted(ends, starts)
    return Words(np.array(slots).T.reshape(-1, len(BEGINNINGS)), sentence, np.searchsorted(marks, ends) - 1, ends), marks


def _slots(texts: list[str]) -> list:
    """The different word beginnings of each text."""
    words, _ = _words(texts)
    pairs = np.unique(words.slots + words.document[words.sentence][:, None] * SLOTS)
    return [np.split(pairs % SLOTS, np.searchsorted(pairs // SLOTS, np.arange(1, len(texts))))]


def _marked_sentences(texts: list[str], column: np.ndarray) -> list:
    """Of each text, the chosen word beginnings (by ``column``) and which of its marked sentences they are in."""
    words, _ = _words(texts)
    found = column[words.slots]
    word, at = np.nonzero(found >= 0)
    marked, row = np.unique(words.sentence[word], return_inverse=True)
    owner = words.document[marked]
    row = row - np.searchsorted(owner, owner)[row]
    cuts = np.searchsorted(words.document[words.sentence[word]], np.arange(1, len(texts)))
    return [np.split(row, cuts), np.split(found[word, at], cuts)]


def fit(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic") -> ToxicityModel:
    """A model from the labels that ``learn`` admits; without toxic examples it finds nothing toxic.

    The driver gets how many texts have each word beginning, SLOTS numbers at most, and then
    where the chosen ones are.
    """
    sample = settle(labelled_texts(docs, labels, label, learn, SAMPLE_PER_CLASS), "toxicity-sample")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.full(SLOTS, share, np.float32), -30.0 if share == 0 else 30.0)
    numbers = ArrayType(LongType())
    used = map_texts(sample, _slots, [StructField("slots", numbers)], ["label"])
    counted = (used.select("label", F.explode("slots").alias("slot")).groupBy("slot")
               .agg(F.count("*").alias("seen"), F.sum("label").alias("bad")).toArrow())
    seen, bad = np.zeros(SLOTS), np.zeros(SLOTS)
    for counts, name in ((seen, "seen"), (bad, "bad")):
        counts[counted.column("slot").to_numpy()] = counted.column(name).to_numpy()
    # Twice a likelihood ratio is the usual measure of association; here its logarithm as it is.
    rate = np.clip(bad / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
    gain = bad * np.log(rate / share) + (seen - bad) * np.log((1 - rate) / (1 - share))
    chosen = np.flatnonzero((gain > EVIDENCE) & (rate > share + 0.5 * (1 - share)))
    column = np.full(SLOTS, -1)
    column[chosen] = np.arange(len(chosen))

    # Only sentences with a chosen beginning count: [sentence, column] pairs.
    shared = docs.sparkSession.sparkContext.broadcast(column)
    found = map_texts(sample, lambda texts: _marked_sentences(texts, shared.value),
                      [StructField("sentences", numbers), StructField("columns", numbers)], ["doc_id", "label"]).orderBy("doc_id").toArrow()
    toxic = found.column("label").to_numpy().astype(float)
    rows, lengths = lists(found, "sentences")
    columns, _ = lists(found, "columns")
    document = np.repeat(np.arange(len(toxic)), lengths)
    new = np.ones(len(rows), bool)  # whether a sentence is another than that of the pair before
    new[1:] = (rows[1:] != rows[:-1]) | (document[1:] != document[:-1])
    rows, owner = np.cumsum(new) - 1, document[new]
    n = len(owner)

    def gradients(params: list[np.ndarray]) -> list[np.ndarray]:
        weights, bias = params
        z = by_owner(weights[columns], rows, n) + bias
        clean = by_owner(np.logaddexp(0, z), owner, len(toxic))  # -log(1 - score)
        slope = np.where(toxic == 1, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0) / len(toxic)
        slope = np.maximum(slope, -1e3 / len(toxic))
        by_sentence = slope[owner] / (1 + np.exp(-z))
        return [by_owner(by_sentence[rows], columns, len(weights)) + 1e-5 * weights,
                np.array([by_sentence.sum()])]

    params = [np.full(len(chosen), 4.0), np.array([-9.0])]
    adam(params, gradients, 300, 0.05)
    weights = np.zeros(SLOTS, np.float32)
    weights[chosen] = params[0]
    return ToxicityModel(weights, float(params[1][0]))


def score_texts(texts: list[str], model: ToxicityModel) -> tuple[list[float], list[str]]:
    """Score of each text, and its offending sentences as ``start:end`` of code points, comma-joined."""
    words, marks = _words(texts)
    weights = model.weights[words.slots]
    z = by_owner(weights.sum(1), words.sentence, len(words.ends)) + model.bias
    marked = by_owner((weights != 0).any(1), words.sentence, len(words.ends)) > 0
    clean = np.where(marked, np.logaddexp(0, z), 0.0)
    ends = words.ends
    scores = 1 - np.exp(-by_owner(clean[ends > 0], words.document[ends > 0], len(texts)))
    spans: list[list[str]] = [[] for _ in texts]
    for s in np.flatnonzero(marked & (z > 0)).tolist():
        d = int(words.document[s])
        spans[d].append(f"{ends[s - 1] - marks[d]}:{ends[s] - marks[d] - (ends[s] == marks[d + 1])}")
    return scores.tolist(), [",".join(s) for s in spans]


def score(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns, ``score`` (0 to 1) and ``offending`` of every whole text.

    Null, empty and wordless texts have score 0 and no offending sentence. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: list(score_texts(texts, shared.value)),
                     [StructField("score", DoubleType()), StructField("offending", StringType())], keep, text)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents whose score reaches THRESHOLD; columns as before."""
    marked = docs.withColumnsRenamed({c: f"c_{c}" for c in docs.columns})
    scored = score(marked, model, marked.columns, "c_text").filter(F.col("score") < THRESHOLD)
    return scored.select(*[F.col(f"`c_{c}`").alias(c) for c in docs.columns])
