"""Held-out accuracy of the text models on made-up texts, and recall of the vector search."""

import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cellsight.llm.languages import Lattice, fit_languages, language
from cellsight.llm.labelled import remainder, sample_per_label
from cellsight.llm.nearest import nearest
from cellsight.llm.quality import fit_quality, quality_score
from cellsight.llm.toxicity import fit_toxicity, toxicity_score
from cellsight.llm.vocabularies import vocabulary_file

ODD = [None, "", "   ", "12 34 !", "x" * 100_000]


def prose(rng: random.Random, syllables: str, words: int) -> list[str]:
    parts = syllables.split()
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words)]


def scored(spark, column, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *ODD])], "i int, text string")
    return [r[0] for r in rows.coalesce(1).orderBy("i").select(column).collect()]


def test_toxicity_finds_abusive_words(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        words = prose(rng, "th er on an re he in ed nd ha", 80)
        if i % 4 == 0:  # made-up insults
            words[rng.randrange(80)] = rng.choice(["blockhead", "nitwit", "scoundrel"])
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    model = fit_toxicity(texts[:300], labels[:300])
    found = scored(spark, toxicity_score(F.col("text"), model), texts[300:])
    assert np.mean([(s >= 0.5) == y for s, y in zip(found, labels[300:], strict=False)]) > 0.95
    assert all(0 <= s < 0.5 for s in found[-len(ODD) :])


def test_quality_tells_prose_from_junk(spark):
    rng = random.Random(2)
    texts = [" ".join(prose(rng, "th er on an re he in ed", 120)) for _ in range(150)]
    texts += [" ".join(w for w in prose(rng, "th er on an re", 12) for _ in range(10)) for _ in range(75)]
    texts += [" ".join(w.upper() + "!!" for w in prose(rng, "th er on an re", 120)) for _ in range(75)]
    labels = [1] * 150 + [0] * 150
    model = fit_quality(texts[::2], labels[::2])
    found = scored(spark, quality_score(F.col("text"), model), texts[1::2])
    assert np.mean([(s >= 0.5) == y for s, y in zip(found, labels[1::2], strict=False)]) > 0.95
    assert all(0 <= s <= 1 for s in found)


def test_all_segmentations_are_summed():
    """With the same probability for every piece, against the plain recursion; the long words are made up."""
    path, chance = vocabulary_file("piece_bpe_32k.model"), 0.1
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {known.id_to_piece(i) for i in range(known.get_piece_size())}
    longest = max(map(len, pieces))
    words = ["a", "information", "Development", "straßenbahn日本", "internationalisation" * 40, "x"]
    expected = []
    for word in ("▁" + w.lower() for w in words):
        logs = [0.0]
        for end in range(1, len(word) + 1):
            ways = [logs[at] for at in range(max(0, end - longest), end) if at == end - 1 or word[at:end] in pieces]
            logs.append(float(np.logaddexp.reduce(ways)) + np.log(chance))
        expected.append(logs[-1])
    lattice = Lattice(words, path)
    probabilities = np.full((len(pieces) + 1, 2), chance)
    assert np.allclose(lattice.totals(probabilities), np.array(expected)[:, None])
    used = lattice.expected(probabilities, np.ones((len(words), 2)))
    assert np.isfinite(used).all() and len(words) < used.sum() / 2 < sum(map(len, words)) + len(words)


def test_languages_by_their_syllables(spark):
    rng = random.Random(3)
    kinds = {"aa": "th er on an re he", "bb": "sch ung ein ver ich", "cc": "eau oui que ment"}
    texts = [(k, " ".join(prose(rng, s, 30))) for _ in range(60) for k, s in kinds.items()]
    model = fit_languages([t for _, t in texts[:90]], [k for k, _ in texts[:90]], vocabulary_file("piece_bpe_32k.model"))
    found = scored(spark, language(F.col("text"), model), [t for _, t in texts[90:]])
    assert np.mean([f["lang_pred"] == k for f, (k, _) in zip(found, texts[90:], strict=False)]) > 0.95
    assert [f["lang_pred"] for f in found[-len(ODD) : -1]] == ["und"] * 4 and all(0 <= f["score"] <= 1 for f in found)


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_models_without_labels_still_score(spark, fit):
    column = toxicity_score if fit is fit_toxicity else quality_score
    assert all(0 <= s <= 1 for s in scored(spark, column(F.col("text"), fit([], [])), ["some text"]))


def test_samples_are_bounded_and_skip_nulls(spark):
    rows = [(i, i % 2) for i in range(50)] + [(None, 1), (7, None), (8, 1)]
    sample = sample_per_label(spark.createDataFrame(rows, "doc_id long, label int"), 10).toPandas()
    assert sample.groupby("label").size().tolist() == [10, 10] and sample["doc_id"].is_unique
    assert spark.range(1).select(remainder(F.lit(None).cast("long"), 5)).first()[0] == 0


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [1.0], 1), (None, [1.0] * 16, 1), (5080, [None] * 16, 1), rows[0]]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int"), "vec_id % 20 = 0").toPandas()
    recall = []
    for i, own in found.groupby("query_id"):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(3000), -np.round(scores, 9))) if j != i][:20]
        assert own.sort_values("rank")["score"].is_monotonic_decreasing and own["rank"].tolist() == list(range(1, 21))
        recall.append(np.isin(best, own["vec_id"]).mean())
        if 100 <= i < 400:
            assert own["vec_id"].tolist() == best
    assert len(recall) == 150 and np.mean(recall) >= 0.9
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id % 20 = 0").count() == 0
