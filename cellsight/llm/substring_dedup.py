"""Passages that repeat from earlier documents, by fingerprints of content-defined phrases.

Every document is cut into phrases, and equal phrases of all documents are found by their hash. A phrase starts and
ends at places that its own words fix, so the same passage falls into the same phrases in every document. Where a repeated passage begins or ends, the phrase
around its boundary differs between documents although they share a part of it; there the windows of 50 words are
compared one by one. Together this finds exactly the words that lie in a window which an earlier document also has.

Phrases: every window of 50 words has an anchor, the run of `ANCHOR_WORDS` words with the least hash in it. Successive
windows with the same anchor make up one phrase. There is one phrase for about 20 words, so the index stays far
smaller than one of all windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsight.llm.tables import grouped_for_join, saved
from cellsight.llm.text_arrays import range_hashes, texts_of, word_hashes

WINDOW_WORDS = 50
ANCHOR_WORDS = 10

_PHRASES = T.ArrayType(T.StructType([T.StructField("anchor", T.LongType()), T.StructField("phrase", T.LongType())]))
_CLEANED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])


def _phrases(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The phrases of a document of hashed words: first and last window, hash of the anchor, hash of all its words."""
    if len(words) < WINDOW_WORDS:
        none = np.zeros(0, int)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    starts = np.arange(len(words) - ANCHOR_WORDS + 1)
    anchors = range_hashes(words, starts, starts + ANCHOR_WORDS)
    span = WINDOW_WORDS - ANCHOR_WORDS + 1
    chosen = np.lib.stride_tricks.sliding_window_view(anchors, span).argmin(axis=1)
    chosen += np.arange(len(chosen))
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    return first, last, anchors[chosen[first]], range_hashes(words, first, last + WINDOW_WORDS)


def _documents(texts: pd.Series) -> list[np.ndarray]:
    words, counts = word_hashes(texts_of(texts))
    return np.split(words, np.cumsum(counts)[:-1]) if len(counts) else []


@F.pandas_udf(_PHRASES)
def _phrases_of(texts: pd.Series) -> pd.Series:
    found = []
    for words in _documents(texts):
        _, _, anchors, phrases = _phrases(words)
        pairs = np.unique(np.stack([anchors, phrases], axis=1).view(np.int64), axis=0)
        found.append([{"anchor": a, "phrase": p} for a, p in pairs.tolist()])
    return pd.Series(found, dtype=object)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _windows_of(texts: pd.Series, open_anchors: pd.Series) -> pd.Series:
    """Hashes of the windows in all phrases with one of these anchors."""
    found = []
    for words, wanted in zip(_documents(texts), open_anchors, strict=True):
        first, last, anchors, _ = _phrases(words)
        picked = np.isin(anchors.view(np.int64), wanted)
        parts = [np.arange(a, b + 1) for a, b in zip(first[picked], last[picked], strict=True)]
        starts = np.concatenate([np.zeros(0, int), *parts])
        found.append(np.unique(range_hashes(words, starts, starts + WINDOW_WORDS)).view(np.int64))
    return pd.Series(found, dtype=object)


@F.pandas_udf(_CLEANED)
def _cleaned(texts: pd.Series, phrases: pd.Series, windows: pd.Series) -> pd.DataFrame:
    """The texts without the words in these phrases and windows; words are joined by one blank."""
    rows = []
    for text, words, repeated, at_boundaries in zip(texts_of(texts), _documents(texts), phrases, windows, strict=True):
        edges = np.zeros(len(words) + 1, int)
        if repeated is not None and len(repeated):
            first, last, _, hashes = _phrases(words)
            gone = np.isin(hashes.view(np.int64), repeated)
            np.add.at(edges, first[gone], 1)
            np.add.at(edges, last[gone] + WINDOW_WORDS, -1)
        if at_boundaries is not None and len(at_boundaries):
            starts = np.arange(len(words) - WINDOW_WORDS + 1)
            gone = np.flatnonzero(np.isin(range_hashes(words, starts, starts + WINDOW_WORDS).view(np.int64), at_boundaries))
            np.add.at(edges, gone, 1)
            np.add.at(edges, gone + WINDOW_WORDS, -1)
        kept = np.cumsum(edges[:-1]) == 0
        parts = text.encode("utf-8", "surrogatepass").split()
        if not kept.all():
            parts = [parts[i] for i in np.flatnonzero(kept)]
        rows.append((b" ".join(parts).decode("utf-8", "surrogatepass"), len(words), len(words) - int(kept.sum())))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def _repeats(found: DataFrame, key: list[str], value: str) -> DataFrame:
    """Per document, which of its values an earlier document has too. `found` has a row for each document and value."""
    first = grouped_for_join(found, *key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("final")).where("first < final")
    later = found.join(first.select(*key, "first"), key).where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_set(value).alias(f"{value}s"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """`documents` (doc_id, text and any others) with each text rid of what earlier documents have.

    A word goes if it lies in a window of 50 words that also occurs in a document with a smaller doc_id; windows are
    judged on the input. Adds n_words and n_removed; the text's words are joined by one blank. Null texts count as
    empty. Rows that share a doc_id don't count against each other. A null doc_id is never earlier or later.
    """
    texts = documents.select("doc_id", "text")
    phrases = saved(texts.where("doc_id IS NOT NULL").select("doc_id", F.explode(_phrases_of("text")).alias("of")).select("doc_id", "of.*"), "phrases")
    repeated = _repeats(phrases, ["anchor", "phrase"], "phrase")
    firsts = phrases.groupBy("anchor", "phrase").agg(F.min("doc_id").alias("doc_id"))
    open_anchors = (
        firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("phrases"), F.min("doc_id").alias("first"), F.max("doc_id").alias("final"))
        .where("phrases > 1 AND first < final").select("anchor")
    )
    to_compare = firsts.join(open_anchors, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = texts.join(to_compare, "doc_id").select("doc_id", F.explode(_windows_of("text", "anchors")).alias("window"))
    marks = repeated.join(_repeats(saved(windows, "boundary-windows"), ["window"], "window"), "doc_id", "full")
    cleaned = documents.join(marks, "doc_id", "left").withColumn("cleaned", _cleaned("text", "phrases", "windows"))
    own = [F.col(f"cleaned.{c}").alias(c) if c == "text" else F.col(c) for c in documents.columns if c not in ("n_words", "n_removed")]
    return cleaned.select(*own, "cleaned.n_words", "cleaned.n_removed")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many words repeat from earlier ones, and a digest of the words that stay."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return without_repeats(documents).select("doc_id", "n_words", "n_removed", kept)
