"""Quality of documents by attention over their passages.

A document is a bag of passages with one label (multiple-instance learning). Every passage is encoded from the form of
its words; a gated attention weighs the passages, and the weighted mean of their codes gives the score. Encoder,
attention and output are learned together from document labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.labelled import labelled_texts, remainder, sample_per_label
from cellsight.llm.logistic import sigmoid
from cellsight.llm.text_arrays import range_hashes, texts_of, word_blocks

#: Labelled texts of each class that the model is fitted on.
TEXTS_PER_CLASS = 2000
PASSAGE_WORDS = 64
CODE_SIZE, GATE_SIZE = 16, 8
_STEPS, _RATE, _DECAY = 400, 0.02, 1e-4
#: Words back to which a word is compared to find repetition.
_LAGS = (1, 2, 3, 8)


@dataclass(frozen=True)
class QualityModel:
    """All weights as (name, shape, float64 bytes)."""

    weights: tuple[tuple[str, tuple[int, ...], bytes], ...]

    def arrays(self) -> dict[str, np.ndarray]:
        return {name: np.frombuffer(raw).reshape(shape) for name, shape, raw in self.weights}


def passages(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of 64 words, and the text that each belongs to. A text without words has one passage."""
    rows, owners = [], []
    for codes, starts, ends, counts in word_blocks(texts):
        if not len(starts):
            continue
        text = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        upper = (codes >= 65) & (codes <= 90)
        digit = (codes >= 48) & (codes <= 57)
        letter = upper | ((codes >= 97) & (codes <= 122)) | (codes >= 128)
        length = (ends - starts).astype(float)

        def share(flags: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(flags))
            return (sums[ends] - sums[starts]) / length

        hashes = range_hashes(codes, starts, ends)
        features = [
            np.log(length),
            length > 15,
            length == 1,
            upper[starts],
            share(upper),
            share(digit),
            share(~(letter | digit)),
            ~(letter | digit)[ends - 1],
            codes[np.maximum(starts - 1, 0)] == 10,
        ]
        for lag in _LAGS:
            same = np.zeros(len(hashes), bool)
            same[lag:] = (hashes[lag:] == hashes[:-lag]) & (within[lag:] >= lag)
            features.append(same)
        firsts = np.flatnonzero(within % PASSAGE_WORDS == 0)
        sizes = np.diff(firsts, append=len(within))
        means = np.stack([np.add.reduceat(np.asarray(f, float), firsts) / sizes for f in features], axis=1)
        rows.append(np.concatenate([means, np.log(sizes / PASSAGE_WORDS)[:, None], np.zeros((len(sizes), 1))], axis=1))
        owners.append(text[firsts])
    empty = np.setdiff1d(np.arange(len(texts)), np.concatenate([np.zeros(0, int), *owners]))
    rows.append(np.zeros((len(empty), 11 + len(_LAGS))))
    rows[-1][:, -1] = 1
    found, owner = np.concatenate(rows), np.concatenate([*owners, empty]).astype(int)
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
    code = np.tanh(x @ w["encode"] + w["encode_bias"])
    look, gate = np.tanh(code @ w["look"]), sigmoid(code @ w["gate"])
    energy = (look * gate) @ w["attend"]
    energy = np.exp(energy - np.maximum.reduceat(energy, first)[owner])
    attention = energy / np.add.reduceat(energy, first)[owner]
    bag = np.add.reduceat(attention[:, None] * code, first)
    return {"code": code, "look": look, "gate": gate, "attention": attention, "bag": bag, "score": sigmoid(bag @ w["out"] + w["bias"])}


def _slopes(w: dict[str, np.ndarray], x: np.ndarray, owner: np.ndarray, f: dict[str, np.ndarray], error: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the loss for all weights; `error` is that of each document's output."""
    to_bag = (error[:, None] * w["out"])[owner]
    pull = f["attention"] * ((f["code"] - f["bag"][owner]) * to_bag).sum(axis=1)
    to_look = pull[:, None] * w["attend"] * f["gate"] * (1 - f["look"] ** 2)
    to_gate = pull[:, None] * w["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
    to_code = (f["attention"][:, None] * to_bag + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - f["code"] ** 2)
    return {
        "encode": x.T @ to_code,
        "encode_bias": to_code.sum(axis=0),
        "look": f["code"].T @ to_look,
        "gate": f["code"].T @ to_gate,
        "attend": (f["look"] * f["gate"]).T @ pull,
        "out": f["bag"].T @ error,
        "bias": error.sum(keepdims=True),
    }


def fit_quality(texts: Sequence[str], good: Sequence[int]) -> QualityModel:
    """Fit the model on labelled texts with Adam; both classes count alike. Without texts every score is 0.5."""
    x, owner = passages(texts)
    labels = np.array(good, float)
    random = np.random.default_rng(7)
    sizes = {"encode": (x.shape[1], CODE_SIZE), "encode_bias": (CODE_SIZE,), "look": (CODE_SIZE, GATE_SIZE), "gate": (CODE_SIZE, GATE_SIZE), "attend": (GATE_SIZE,), "out": (CODE_SIZE,), "bias": (1,)}
    w = {k: random.normal(0, 0.3, size) if "bias" not in k else np.zeros(size) for k, size in sizes.items()}
    w["centre"] = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    w["scale"] = x.std(axis=0) + 1e-3 if len(x) else np.ones(x.shape[1])
    if not len(texts):
        w["out"][:] = 0
    else:
        x = (x - w["centre"]) / w["scale"]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        share = np.clip(labels.mean(), 1e-9, 1 - 1e-9)
        importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / len(labels)
        speed = {k: (np.zeros(size), np.zeros(size)) for k, size in sizes.items()}
        for step in range(1, _STEPS + 1):
            f = _forward(w, x, first, owner)
            for k, slope in _slopes(w, x, owner, f, importance * (f["score"] - labels)).items():
                mean, square = speed[k]
                slope = slope + _DECAY * w[k]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w[k] -= _RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(tuple((k, v.shape, np.ascontiguousarray(v, dtype=float).tobytes()) for k, v in w.items()))


@lru_cache(maxsize=2)
def _weights(model: QualityModel) -> dict[str, np.ndarray]:
    return model.arrays()


def score_texts(texts: Sequence[str], model: QualityModel) -> np.ndarray:
    """The quality of each text from 0 to 1."""
    if not len(texts):
        return np.zeros(0)
    w = _weights(model)
    x, owner = passages(texts)
    return _forward(w, (x - w["centre"]) / w["scale"], np.flatnonzero(np.diff(owner, prepend=-1)), owner)["score"]


def quality_score(text: Column, model: QualityModel) -> Column:
    """The quality of each text from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts_of(texts), model))

    return score(text)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document. Documents whose id has remainder 1 of 3 are held out and never learned from."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = remainder(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    learned = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    rows = labelled_texts(documents, sample_per_label(learned, TEXTS_PER_CLASS)).orderBy(F.xxhash64("text")).collect()
    model = fit_quality([r["text"] for r in rows], [r["label"] for r in rows])
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
