"""Phrases whose words occur together far more often than their parts do apart.

Counts are estimated as streams in sorted order, not in hash tables. Each position of a text gives the phrase of up to
four words that starts there. Sorted, all phrases that begin alike stand side by side, so one pass over that stream
sums the counts of the phrases of every length. The frequent ones are then merged in step: in prefix order with the
counts of their first words and of their continuations to the right, in suffix order with those of their last words
and of their continuations to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsight.llm.tables import saved

MAX_WORDS = 4
MIN_COUNT = 30
PHRASES_PER_LANGUAGE = 2000
#: A phrase isn't reported if a longer one accounts for this percentage of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
#: Bytes of text worked on at once; a longer text is taken whole.
BLOCK_BYTES = 8 << 20

_IN_WORD, _BLANK, _BREAK = range(3)
_KIND = np.full(256, _IN_WORD, np.uint8)
_KIND[list(b"\t ")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
#: Words are joined by a zero byte, which sorts before all others; one inside a word stands as a line feed, which no word has.
_JOINT = b"\0"
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[0] = 10


def _phrases(texts: list[bytes], lang: str) -> pa.Array:
    """For each word of the texts, the phrase of up to `MAX_WORDS` words that starts with it and stays within its piece.

    The language stands after the first word, in hex digits: so the first bytes tell most phrases apart, which makes
    them quick to sort, and those of a language that begin alike still stand together.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kind = _KIND[data]
    in_word = kind == _IN_WORD
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data[in_word]])])
    piece = np.cumsum(kind == _BREAK, dtype=np.int32)[starts]
    following = [words, pa.scalar(lang.encode().hex().encode(), pa.binary())]
    for k in range(1, min(MAX_WORDS, len(words))):
        same_piece = np.append(piece[k:] == piece[:-k], np.zeros(k, bool))
        shifted = pa.concat_arrays([words.slice(k), pa.nulls(k, pa.binary())])
        following.append(pc.if_else(pa.array(same_piece), shifted, pa.scalar(None, pa.binary())))
    return pc.binary_join_element_wise(*following, _JOINT, null_handling="skip")


def _text_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block: list[bytes] = []
    held = 0
    for text in texts.to_pylist():
        block.append(text)
        held += len(text)
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def _counted_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of (lang, text) rows with their number of occurrences in a block of texts."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.binary())
            for block in _text_blocks(texts):
                yield pa.RecordBatch.from_arrays(_phrases(block, lang.as_py()).value_counts().flatten(), names=["phrase", "n"])


def _summed_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each first part of the phrases in a sorted stream of (phrase, n), as lang, phrase and n.

    Equal first parts stand together. Sums below `MIN_COUNT` are left out unless their stretch touches a batch's edge,
    for then it may go on in the next. The empty part has the number of all words.
    """
    for batch in batches:
        if not len(batch):
            continue
        split = pc.split_pattern(batch["phrase"], _JOINT)
        offsets = split.offsets.to_numpy()
        length = np.diff(offsets)
        parts = np.full((len(batch), MAX_WORDS + 1), -1, np.int32)
        row = np.repeat(np.arange(len(batch)), length)
        values = split.flatten().dictionary_encode()
        parts[row, np.arange(len(row)) + offsets[0] - offsets[row]] = values.indices.to_numpy()
        differs = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
        n = batch["n"].to_numpy()
        codes, lang = np.unique(parts[:, 1], return_inverse=True)
        langs = values.dictionary.take(pa.array(codes)).to_pylist()
        phrases, sums = [b""] * len(langs), [np.bincount(lang, n).astype(np.int64)]
        for k in range(1, MAX_WORDS + 1):
            starts = np.append(0, np.flatnonzero(differs[:, k]) + 1)
            total = np.add.reduceat(n, starts)
            wanted = total >= MIN_COUNT
            wanted[[0, -1]] = True
            wanted &= length[starts] > k
            for phrase in batch["phrase"].take(pa.array(starts[wanted])).to_pylist():
                first, of, *rest = phrase.split(_JOINT)[: k + 1]
                langs.append(of)
                phrases.append(_JOINT.join([first, *rest]))
            sums.append(total[wanted])
        names = pa.array([bytes.fromhex(x.decode()).decode() for x in langs])
        yield pa.RecordBatch.from_arrays([names, pa.array(phrases, pa.binary()), pa.array(np.concatenate(sums))], names=["lang", "phrase", "n"])


def frequent_phrases(documents: DataFrame) -> DataFrame:
    """Phrases of 1 to `MAX_WORDS` words that occur at least `MIN_COUNT` times in a language: lang, words, a.

    `words` is an array. The row without words has the number of all words of the language, however few.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    in_order = texts.mapInArrow(_counted_phrases, "phrase binary, n long").repartitionByRange("phrase").sortWithinPartitions("phrase")
    sums = in_order.mapInArrow(_summed_prefixes, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    words = F.when(F.octet_length("phrase") > 0, F.split(F.col("phrase").cast("string"), "\\x00")).otherwise(F.array().cast("array<string>"))
    restored = F.transform(words, lambda w: F.replace(w, F.lit("\n"), F.lit("\0")))
    return sums.where((F.col("a") >= MIN_COUNT) | (F.octet_length("phrase") == 0)).select("lang", restored.alias("words"), "a")


def _first(n: Column | int) -> Column:
    return F.slice("words", F.lit(1), n)


def _last(n: Column | int) -> Column:
    return F.slice("words", F.size("words") - n + 1, n)


def collocations(documents: DataFrame, per_language: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The phrases of 2 to 4 words that hold together most, for each language of `documents` (lang, text).

    Texts are cut into pieces at punctuation and line ends and those into words at blanks and tabs; A-Z count as a-z.
    A phrase that occurs a times, cut into a first part with l and a rest with r occurrences, scores 2,000,000 * a /
    (l + r), rounded down; its lowest-scoring cut counts, of equal ones the first. Phrases that occur fewer than 30
    times, or of which a longer phrase holds 80 % of the occurrences, are left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. A null lang counts as `und`, a null
    text as empty; repeated rows count each time; other columns are ignored. An empty table gives no rows.
    """
    counts = saved(frequent_phrases(documents), "phrase-counts")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("a").alias("n"))
    phrases = counts.where(F.size("words") > 0)
    candidates = phrases.where(F.size("words") > 1)

    # Any longer phrase that covers this one holds a phrase of one word more that does so too.
    def longest_run(part: Column) -> DataFrame:
        longer = candidates.where(F.size("words") > 2)
        return longer.groupBy("lang", part.alias("words")).agg(F.max("a").alias("longer"))

    size = F.size("words")
    extended = longest_run(_first(size - 1)).unionByName(longest_run(_last(size - 1)))
    covered = extended.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    kept = candidates.join(covered.hint("merge"), ["lang", "words"], "left")
    kept = kept.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * COVERED_PERCENT)).drop("longer")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"head": _first(F.col("k")), "tail": _last(size - F.col("k"))})
    heads = phrases.select("lang", F.col("words").alias("head"), F.col("a").alias("l"))
    tails = phrases.select("lang", F.col("words").alias("tail"), F.col("a").alias("r"))
    scored = cuts.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"])
    scored = scored.withColumn("score", F.expr(f"CAST({SCORE_SCALE} * CAST(a AS DECIMAL(20, 0)) DIV (l + r) AS BIGINT)"))
    lowest = scored.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = lowest.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases that hold together most in each language of all documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
