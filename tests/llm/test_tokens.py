"""Token counts, encoding, decoding and packing against the tokenizers library."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellsight.llm.bpe import decode, encode, encoder
from cellsight.llm.packing import END_OF_TEXT, SEQUENCE_TOKENS, packed
from cellsight.llm.text_arrays import blocks, cut_at_blank, range_hashes, word_hashes
from cellsight.llm.token_counts import token_count
from cellsight.llm.vocabularies import vocabulary_file

#: Texts made up to hit the splitting rules: endings, white space, special tokens, other scripts.
ODD = [
    "", " ", "\n", "a  b", "x \n\n y ", "don't 'S can't''s we'll  'll\n've", "I'M HE'LL", "aaaaaaaaaaaaa", "<|endoftext|> a <|endoftext|><|endoftext|>",
    "3² ½ ٣٤ 7a8", "日本語 テスト 🎉 é İ ΣΑΣ", "a\x85b\x1c", "'", "'r", "﻿x\x00y", "z" * 3000,
]


def made_up_texts() -> list[str]:
    rng = random.Random(2)
    signs = " \n\t'’abcdelrstvmABST1234.,!?é ßΣ<|>日́_-"
    return ODD + ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(3000)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_match_the_library(name):
    path, texts = vocabulary_file(name), made_up_texts()
    library = Tokenizer.from_file(path)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encoder(path).encode(texts)] == expected
    assert encoder(path).count(texts).tolist() == [len(x) for x in expected]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_character_counts_as_in_the_library(name):
    """Letters, numbers and signs, those that Unicode has added lately too."""
    path = vocabulary_file(name)
    texts = ["".join(f"a{chr(c)}b {chr(c)}1 {chr(c)}{chr(c)}x" for c in range(at, at + 64)) for at in range(0, 0x20000, 64) if not 0xD7C0 < at < 0xE000]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encoder(path).encode(texts)] == expected


def test_columns_count_and_restore_texts(spark):
    path = vocabulary_file("byte_bpe_50k.json")
    rows = spark.createDataFrame([(t,) for t in [*made_up_texts()[:200], None]], "text string")
    found = rows.select("text", encode(F.col("text"), path).alias("ids"), token_count(F.col("text"), path).alias("n"))
    for text, ids, n, restored in found.select("*", decode(F.col("ids"), path)).collect():
        assert restored == (text or "") and len(ids) == 4 * n


def test_runs_that_end_in_zeros_have_hashes_of_their_own():
    runs = [[96, 0], [97], [95, 0, 0], [32, 0, 0], [32, 1], [96, 0]]
    ends = np.cumsum([len(r) for r in runs])
    hashes = range_hashes(np.array(sum(runs, []), np.uint32), ends - [len(r) for r in runs], ends)
    assert hashes[0] == hashes[-1] and len(set(hashes)) == 5


def test_long_texts_are_cut_between_words():
    text = "one two  three " * 50
    pieces = [p for _, block in blocks([text, "", text], cut_at_blank, 40) for p in block]
    assert "".join(pieces) == text * 2
    assert word_hashes([text, "", " a"])[1].tolist() == [150, 0, 1]


def test_every_token_is_packed_once(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["red", "green", "blue"]) for _ in range(rng.choice([0, 5, 300, 5000]))) for _ in range(60)]
    rows = [(i, t or None, 0) for i, t in enumerate(texts)]
    path = vocabulary_file("word_bpe_49k.json")
    pieces = packed(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(2), path).toPandas()
    expected = [[*e.ids, END_OF_TEXT] for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == expected[i]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and set(own["doc_tokens"]) == {len(expected[i])}
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = int(own["length"].sum())
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and size <= SEQUENCE_TOKENS and size & (size - 1) == 0


def test_neighbours_share_words(spark):
    """Texts on three made-up topics, short enough for several in a sequence, lie together by topic."""
    rng = random.Random(4)
    topics = [[f"{t}{i}" for i in range(30)] for t in ("sea", "car", "tax")]
    rows = [(i, " ".join(rng.choice(topics[i % 3]) for _ in range(200))) for i in range(60)]
    pieces = packed(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), vocabulary_file("word_bpe_49k.json"))
    topics_of = pieces.groupBy("sequence_id").agg(F.count_distinct(F.col("doc_id") % 3).alias("n")).toPandas()
    assert (topics_of["n"] == 1).mean() > 0.6


def test_neighbours_meet_from_all_partitions(spark):
    """Texts on made-up topics are stored far apart and fill several shards; how they are stored changes nothing."""
    rng = random.Random(6)
    topics = [[f"{t}{i}" for i in range(60)] for t in ("sea", "car", "tax", "art", "war", "sun", "ice", "oak")]
    rows = [(i, " ".join(rng.choice(topics[i % 8]) for _ in range(200))) for i in range(320)]
    documents, path = spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_file("word_bpe_49k.json")
    found = [packed(documents.repartition(n, "doc_id"), path, shard_bytes=100_000).toPandas() for n in (16, 3)]
    places = [sorted(zip(f["doc_id"], f["start"], f["sequence_id"], f["offset"], strict=True)) for f in found]
    assert places[0] == places[1] and {p[0] for p in places[0]} == set(range(320))
    assert len(set(found[0]["sequence_id"] // 2**32)) > 2
    topics_of = found[0].assign(topic=found[0]["doc_id"] % 8).groupby("sequence_id")["topic"].nunique()
    assert (topics_of == 1).mean() > 0.6


def test_all_shared_words_count(spark):
    """Made-up texts share 12 rare words with a text on another subject, and many more common ones with their own."""
    rng = random.Random(8)
    common = [[f"{t}{i}" for i in range(150)] for t in ("sea", "car")]
    rare = [[f"odd{k}x{i}" for i in range(12)] for k in range(20)]
    rows = [(i, " ".join(rng.sample(common[i % 2], 150) + rare[i // 2])) for i in range(40)]
    pieces = packed(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_file("word_bpe_49k.json")).toPandas()
    subjects = pieces.assign(subject=pieces["doc_id"] % 2).groupby("sequence_id")["subject"].nunique()
    assert (subjects == 1).mean() > 0.6
