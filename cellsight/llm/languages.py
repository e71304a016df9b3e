"""Language of documents by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's probability in a language is
the sum over all ways to cut it into pieces, found by the forward algorithm; a text's is the product over its words.
The piece probabilities are fitted by expectation maximisation on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.labelled import labelled_texts, remainder, sample_per_label
from cellsight.llm.text_arrays import WordValues, codes_of, ragged, range_hashes, texts_of
from cellsight.llm.vocabularies import vocabulary_file

UNDETERMINED = "und"
#: Labelled texts of each language that the model is fitted on.
TEXTS_PER_LANGUAGE = 500
#: Characters of the words that are summed at once, each word taken as long as the longest of them.
_PART_CHARS = 250_000
#: Of a piece that the fit never met, in pieces.
_SMOOTHING = 0.01
_ROUNDS = 3
_START = "▁"


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages, and the bytes of their piece probabilities (float32, pieces x languages)."""

    languages: tuple[str, ...]
    vocabulary: str
    probabilities: bytes


@lru_cache(maxsize=2)
def _pieces(vocabulary: str) -> tuple[np.ndarray, list[int]]:
    """Sorted hashes of the vocabulary's pieces, and their lengths; an id of a piece is its place.

    All unknown characters share the id after the last.
    """
    known = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    texts = sorted({p for i in range(known.get_piece_size()) if (p := known.id_to_piece(i))})
    lengths = np.array([len(p) for p in texts])
    ends = np.cumsum(lengths)
    return np.sort(range_hashes(codes_of(["".join(texts)]), ends - lengths, ends)), sorted({1, *lengths.tolist()})


class Lattice:
    """All pieces in some words, for the forward and backward sums. A state is a place in a word: place * words + word."""

    def __init__(self, words: Sequence[str], vocabulary: str) -> None:
        texts = [_START + word.lower() for word in words]
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        codes, (hashes, sizes) = codes_of(["".join(texts)]), _pieces(vocabulary)
        self._words, self._states = len(words), (int(lengths.max(initial=0)) + 1) * len(words)
        self._last = lengths * len(words) + np.arange(len(words))
        arcs = []
        for size in sizes:
            fit = np.flatnonzero(lengths >= size)
            places = lengths[fit] - size + 1
            word, at = np.repeat(fit, places), ragged(np.zeros(len(fit), int), places)
            wanted = range_hashes(codes, starts[word] + at, starts[word] + at + size)
            ids = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            found = hashes[ids] == wanted
            if size == 1:
                ids, found = np.where(found, ids, len(hashes)), np.ones(len(ids), bool)
            state = at[found] * len(words) + word[found]
            arcs.append(np.stack([state, state + size * len(words), ids[found]]))
        self._arcs = np.concatenate(arcs, axis=1)

    def _sums(self, probabilities: np.ndarray, back: bool) -> np.ndarray:
        """Logarithms of the sums over all ways from a word's start, or back from its end; each place builds on those before it."""
        logs = np.zeros((self._states, probabilities.shape[1]))
        source, target = self._arcs[[1, 0]] if back else self._arcs[:2]
        order = np.argsort(target, kind="stable")
        source, target, ids = source[order], target[order], self._arcs[2][order]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        states = target[first]
        nearest = states + (self._words if back else -self._words)
        cuts = np.append(np.flatnonzero(np.diff(states // self._words, prepend=-1)), len(states)).tolist()
        first = np.append(first, len(target))
        steps = list(zip(cuts[:-1], cuts[1:], strict=True))
        for a, b in reversed(steps) if back else steps:
            arcs = slice(first[a], first[b])
            base = logs[nearest[a:b]]
            ways = np.exp(logs[source[arcs]] - np.repeat(base, np.diff(first[a : b + 1]), axis=0)) * probabilities[ids[arcs]]
            logs[states[a:b]] = base + np.log(np.add.reduceat(ways, first[a:b] - first[a], axis=0))
        return logs

    def totals(self, probabilities: np.ndarray) -> np.ndarray:
        """The logarithm of each word's probability in each language."""
        return self._sums(probabilities, back=False)[self._last]

    def expected(self, probabilities: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each language uses each piece in these words, which it has `weights` times."""
        ahead, behind = self._sums(probabilities, back=False), self._sums(probabilities, back=True)
        totals, counts = ahead[self._last], np.zeros_like(probabilities)
        for at in range(0, self._arcs.shape[1], _PART_CHARS):
            source, target, ids = self._arcs[:, at : at + _PART_CHARS]
            word = source % self._words
            used = np.exp(ahead[source] + behind[target] - totals[word]) * probabilities[ids] * weights[word]
            for k in range(counts.shape[1]):
                counts[:, k] += np.bincount(ids, used[:, k], len(counts))
        return counts


def _in_parts(words: Sequence[str]) -> Iterator[np.ndarray]:
    """The places of all words, those of similar length together."""
    lengths = np.array([len(w) + 2 for w in words], int)
    order, start = np.argsort(lengths, kind="stable"), 0
    while start < len(order):
        ahead = lengths[order[start : start + _PART_CHARS // 2]]
        size = max(1, int(np.searchsorted(ahead * np.arange(1, len(ahead) + 1), _PART_CHARS, "right")))
        yield order[start : start + size]
        start += size


def fit_languages(texts: Sequence[str], languages: Sequence[str], vocabulary: str) -> LanguageModel:
    """Fit piece probabilities for each language on labelled texts."""
    names = sorted(set(languages))
    counts: dict[str, np.ndarray] = {}
    for text, language in zip(texts, languages, strict=True):
        k = names.index(language)
        for word in text.split():
            counts.setdefault(word.lower(), np.zeros(len(names)))[k] += 1
    words, size = list(counts), len(_pieces(vocabulary)[0]) + 1
    probabilities = np.full((size, len(names)), 1 / size)
    parts = [[words[i] for i in part] for part in _in_parts(words)]
    lattices = [(Lattice(part, vocabulary), np.array([counts[w] for w in part])) for part in parts]
    for _ in range(_ROUNDS):
        used = _SMOOTHING + sum(lattice.expected(probabilities, weights) for lattice, weights in lattices)
        probabilities = used / np.sum(used, axis=0) if lattices else probabilities
    return LanguageModel(tuple(names), vocabulary, probabilities.astype(np.float32).tobytes())


class _Scorer:
    def __init__(self, model: LanguageModel) -> None:
        self._names = np.array([*model.languages, UNDETERMINED], object)
        known = len(model.languages)
        probabilities = np.frombuffer(model.probabilities, np.float32).reshape(-1, max(1, known)).astype(float)

        def values(words: list[str]) -> np.ndarray:
            """The words' log probabilities, and whether they hold a letter."""
            out = np.zeros((len(words), known + 1))
            out[:, known] = [any(map(str.isalpha, w)) for w in words]
            for part in _in_parts(words) if known else ():
                out[part, :known] = Lattice([words[i] for i in part], model.vocabulary).totals(probabilities)
            return out

        self._words = WordValues(values, known + 1)

    def languages(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its share of the probability of all."""
        sums = np.zeros((len(texts), len(self._names)))
        for values, words in self._words.blocks(texts):
            up_to = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=float)])
            sums += np.diff(up_to[np.append(0, np.cumsum(words))], axis=0)
        scores, letters = sums[:, :-1], sums[:, -1] > 0
        if not scores.shape[1]:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        best = scores.argmax(axis=1)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return self._names[np.where(letters, best, len(self._names) - 1)], np.where(letters, share, 0)


@lru_cache(maxsize=2)
def _scorer(model: LanguageModel) -> _Scorer:
    return _Scorer(model)


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score for each text; texts that are null or have no letter are `und` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = _scorer(model).languages(texts_of(texts))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document. Documents whose id has remainder 2 of 4 are held out and never learned from."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = remainder(F.col("doc_id"), 4) == 2
    learned = documents.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    rows = labelled_texts(documents, sample_per_label(learned, TEXTS_PER_LANGUAGE)).collect()
    model = fit_languages([r["text"] for r in rows], [r["label"] for r in rows], vocabulary_file("piece_bpe_32k.model"))
    predicted = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return predicted.select("doc_id", "held_out", "found.lang_pred", "found.score")
