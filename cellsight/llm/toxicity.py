"""Toxicity of documents by compression distance.

Two zstandard dictionaries are trained: one on the phrasing of toxic texts, one on ordinary text. A window that
compresses better with the toxic dictionary than with the ordinary one speaks for toxicity. Windows are single words:
abuse is often one word in a long clean text, and a word met before needs no new compression. They are spelled as
overlapping groups of three letters: a dictionary that has the word saves all of it, one that only has other words with
some of its letters saves little. Thresholds on the difference are calibrated on the labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.labelled import labelled_texts, remainder, sample_per_label
from cellsight.llm.logistic import fit_logistic, sigmoid
from cellsight.llm.text_arrays import WordValues, texts_of

#: Labelled texts of each class that the model is fitted on.
TEXTS_PER_CLASS = 2000
ORDINARY_BYTES, CLASS_BYTES = 8192, 2048
#: A word marks toxic texts if so many of them have it, and so many times the share of ordinary ones.
LEAST_TEXTS, LEAST_RATIO = 4, 8
#: Bytes saved from which a window counts.
STEPS = (2, 4, 6, 8, 10, 12, 14)
#: How much worse it is to reject a clean text than to miss a toxic one.
CAUTION = 4.0
_LETTERS = 3
_LEVEL = 9
_SIGNS = ".,;:!?\"'()*"
#: The compressor looks for no match in the last bytes of its input, so each window ends with these.
_TAIL = bytes(range(200, 212))


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of the two dictionaries and the weights of the calibration."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _window(word: str) -> bytes:
    spelled = f" {word.lower().strip(_SIGNS)} "
    groups = (spelled[i : i + _LETTERS] for i in range(max(1, len(spelled) - _LETTERS + 1)))
    return "".join(groups).encode("utf-8", "surrogatepass")


def _dictionary(windows: Sequence[bytes], size: int) -> bytes:
    """A trained dictionary; of too few windows to train on, the windows themselves."""
    try:
        samples = [b"".join(windows[i : i + 8]) for i in range(0, len(windows), 8)]
        return zstandard.train_dictionary(size, samples, k=50, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(windows))[-size:]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, min_match=4, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def _sizes(compressor: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
    lengths = np.array([len(w) for w in windows], np.uint64)
    segments = np.stack([np.cumsum(lengths) - lengths, lengths], axis=1).tobytes()
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(b"".join(windows), segments), threads=0)
    return np.array([len(x) for x in packed])


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        toxic, ordinary = _compressor(model.toxic), _compressor(model.ordinary)

        def saved(words: list[str]) -> np.ndarray:
            windows = [_window(w) + _TAIL for w in words]
            return (_sizes(ordinary, windows) - _sizes(toxic, windows))[:, None]

        self._saved = WordValues(saved, 1)
        self._weights = np.array(model.weights)

    def features(self, texts: Sequence[str]) -> np.ndarray:
        """For each text: whether any window reaches each step, and how many do."""
        counts = np.zeros((len(texts), len(STEPS)))
        for values, words in self._saved.blocks(texts):
            sums = np.append(0, np.cumsum(words))
            for i, step in enumerate(STEPS):
                reached = np.append(0, np.cumsum(values[:, 0] >= step))
                counts[:, i] += np.diff(reached[sums])
        return np.concatenate([counts > 0, np.log1p(counts)], axis=1)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return sigmoid(self.features(texts) @ self._weights[1:] + self._weights[0])


def _without_near_copies(texts: list[list[str]]) -> list[list[str]]:
    """The texts of which at least half the three-word runs are new: many copies of one text tell no more than one."""
    seen: set[tuple[str, ...]] = set()
    kept = []
    for words in texts:
        runs = set(zip(words, words[1:], words[2:], strict=False))
        if 2 * len(runs & seen) <= len(runs):
            kept.append(words)
        seen |= runs
    return kept


def fit_toxicity(texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """Fit the dictionaries and the calibration on labelled texts. Without toxic texts, everything scores near 0."""
    split = [[w.lower().strip(_SIGNS) for w in t.split()] for t in texts]
    groups = [_without_near_copies([w for w, y in zip(split, toxic, strict=True) if bool(y) == kind]) for kind in (False, True)]
    ordinary, rude = (Counter(w for words in group for w in set(words)) for group in groups)
    common = {w: (n + 1) / max(1, len(groups[0])) for w, n in ordinary.items()}
    marks = {
        w
        for w, n in rude.items()
        if w and n >= LEAST_TEXTS and n / len(groups[1]) >= LEAST_RATIO * common.get(w, 1 / max(1, len(groups[0])))
    }
    plain = [_window(w) for words in groups[0] for w in words if w]
    plain = plain[:: max(1, len(plain) // 150_000)]
    base = _dictionary(plain, ORDINARY_BYTES)
    model = ToxicityModel(
        _dictionary([_window(w) for words in groups[1] for w in words if w in marks], CLASS_BYTES) + base,
        _dictionary(plain[::-1], CLASS_BYTES) + base,
        (0.0,) * (2 * len(STEPS) + 1),
    )
    weights = fit_logistic(_Scorer(model).features(texts), np.array(toxic, float), caution=CAUTION)
    return ToxicityModel(model.toxic, model.ordinary, tuple(weights.tolist()))


@lru_cache(maxsize=2)
def _scorer(model: ToxicityModel) -> _Scorer:
    return _Scorer(model)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of each text from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_scorer(model).scores(texts_of(texts)))

    return score(text)


def trained_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of `labels` (doc_id, toxic), fitted on at most `TEXTS_PER_CLASS` texts of each class.

    Documents whose id has remainder 0 of 5 are held out and never learned from.
    """
    learned = labels.where(remainder(F.col("doc_id"), 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    rows = labelled_texts(documents, sample_per_label(learned, TEXTS_PER_CLASS)).orderBy(F.xxhash64("text")).collect()
    return fit_toxicity([r["text"] for r in rows], [r["label"] for r in rows])


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, and whether it was held out from learning."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = trained_model(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = documents.select(
        "doc_id",
        (remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        toxicity_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
