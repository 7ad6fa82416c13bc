"""Quality of documents, learnt from labels of whole documents with attention over passages.

A text is cut into passages. Each is described by what its characters and words are like,
and encoded by a small layer; gated attention decides how much each passage counts, and
the weighted mean of the encoded passages is scored. Encoder, attention and score are
fitted together to the labels of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField

from deskcrm.llm.samples import adam, by_owner, labelled_texts, lists, word_starts
from deskcrm.llm.tables import code_points, map_texts

# Labelled documents of each kind that the model is fitted on, at most.
SAMPLE_PER_CLASS = 4_000
# A document with this score or more counts as good.
THRESHOLD = 0.7
PASSAGE_CHARS = 1_000
# Characters counted apart from each other, besides letters, capitals, digits and the rest.
SIGNS = ("#*$%&", "|<>", "!?", ".,;:", " ", "\n")
HIDDEN, GATES = 12, 8


def describe(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and which text it belongs to. An empty text is one passage."""
    codes, marks = code_points(texts)
    starts, lowered = word_starts(codes)
    lengths = np.diff(marks) - 1
    count = np.maximum(1, -(-lengths // PASSAGE_CHARS))
    owner = np.repeat(np.arange(len(texts)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = marks[owner] + 1 + nth * PASSAGE_CHARS
    size = np.minimum(PASSAGE_CHARS, lengths[owner] - nth * PASSAGE_CHARS)
    kinds = _kinds()[np.minimum(codes, 0xFFFF)]
    capital = (lowered > 0) & (lowered != codes)
    passage = np.searchsorted(begin, np.arange(len(codes)), "right") - 1
    passage[passage < 0] = 0
    table = np.bincount(passage * 10 + np.where(capital, 9, kinds), minlength=len(owner) * 10).reshape(-1, 10)
    shares = table / np.maximum(size, 1)[:, None]

    # Words, as a hash of their beginning and where they lie: repeats of the word before.
    hashed = np.zeros(len(starts), np.uint64)
    for i in range(8):
        hashed = (hashed ^ lowered[np.minimum(starts + i, len(codes) - 1)]) * np.uint64(0x9E3779B97F4A7C15)
    place = passage[starts]
    again = np.concatenate([[False], (hashed[1:] == hashed[:-1]) & (place[1:] == place[:-1])])[:len(starts)]
    words = np.bincount(place, minlength=len(owner))
    different = np.unique(np.stack([place.astype(np.uint64), hashed]), axis=1)[0].astype(np.int64) if len(starts) else place
    distinct = np.bincount(different, minlength=len(owner))
    per_word = np.stack([by_owner(again, place, len(owner)), distinct]) / np.maximum(words, 1)
    return np.column_stack([np.sqrt(shares), per_word.T, size / np.maximum(words, 1) / 10, size / PASSAGE_CHARS]), owner


def _kinds() -> np.ndarray:
    kinds = np.zeros(0x10000, np.int64)
    for i, signs in enumerate(SIGNS, 1):
        kinds[[ord(c) for c in signs]] = i
    kinds[[ord(c) for c in "0123456789"]] = 7
    return kinds


class QualityModel:
    """Encoder, gated attention and score; ``params`` in the order they are used."""

    def __init__(self, n_features: int, mean: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(7)
        layer = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.spread = mean, spread
        self.params = [layer(n_features, HIDDEN), np.zeros(HIDDEN), layer(HIDDEN, GATES), layer(HIDDEN, GATES),
                       layer(GATES), layer(HIDDEN), np.zeros(1)]

    def forward(self, features: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, tuple]:
        encode, shift, content, gate, attend, score, bias = self.params
        x = (features - self.mean) / self.spread
        hidden = np.tanh(x @ encode + shift)
        said, let = np.tanh(hidden @ content), 1 / (1 + np.exp(-hidden @ gate))
        weight = np.exp((said * let) @ attend)
        weight /= by_owner(weight, owner, n)[owner]
        pooled = np.stack([by_owner(weight * h, owner, n) for h in hidden.T], 1)
        return 1 / (1 + np.exp(-(pooled @ score + bias))), (x, hidden, said, let, weight, pooled)

    def gradients(self, features: np.ndarray, owner: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        """Slopes of the cross-entropy, by the chain rule from the score back to the encoder."""
        _, _, content, gate, attend, score, _ = self.params
        out, (x, hidden, said, let, weight, pooled) = self.forward(features, owner, len(labels))
        error = (out - labels) * importance
        to_hidden = error[owner, None] * score
        pull = (hidden * to_hidden).sum(1)
        to_attention = weight * (pull - by_owner(weight * pull, owner, len(labels))[owner])
        to_gates = to_attention[:, None] * attend
        to_said, to_let = to_gates * let * (1 - said**2), to_gates * said * let * (1 - let)
        to_hidden = (weight[:, None] * to_hidden + to_said @ content.T + to_let @ gate.T) * (1 - hidden**2)
        slopes = [x.T @ to_hidden, to_hidden.sum(0), hidden.T @ to_said, hidden.T @ to_let,
                  (said * let).T @ to_attention, pooled.T @ error, np.array([error.sum()])]
        return [s + 1e-4 * p for s, p in zip(slopes, self.params, strict=True)]


def fit(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality") -> QualityModel:
    """A model from the labels that ``learn`` admits; without any it gives every text a half.

    Passages are described on the executors, in about a tenth of the size of their text.
    """
    def flat(texts: list[str]) -> list:
        features, owner = describe(texts)
        return [[x.ravel() for x in np.split(features, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])]]

    sample = labelled_texts(docs, labels, label, learn, SAMPLE_PER_CLASS)
    described = map_texts(sample, flat, [StructField("features", ArrayType(DoubleType()))], ["doc_id", "label"]).orderBy("doc_id").toArrow()
    good = described.column("label").to_numpy().astype(float)
    if not len(good):
        features, _ = describe([""])
        model = QualityModel(features.shape[1], features.mean(0), features.std(0) + 0.05)
        model.params[-2][:] = 0
        return model
    values, lengths = lists(described, "features")
    features = values.reshape(-1, describe([""])[0].shape[1])
    owner = np.repeat(np.arange(len(good)), lengths // features.shape[1])
    model = QualityModel(features.shape[1], features.mean(0), features.std(0) + 0.05)
    # Both kinds weigh alike, however many examples there are of each.
    importance = np.where(good == 1, 0.5 / max(good.sum(), 1), 0.5 / max((1 - good).sum(), 1))
    adam(model.params, lambda _: model.gradients(features, owner, good, importance), 300, 0.03)
    return model


def score(docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1, higher: likelier good) of every whole text.

    Null and empty texts are scored as one empty passage. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str]) -> list:
        features, owner = describe(texts)
        return [shared.value.forward(features, owner, len(texts))[0].tolist()]

    return map_texts(docs, run, [StructField("score", DoubleType())], keep, text)
