"""Near copies of texts: MinHash with banding, verified on full shingle sets, then connected components.

1. Every text becomes a set of hashed five-word shingles and `BANDS * ROWS` universal hash minima of it.
2. Texts with the same set are one node from here on, so thousands of copies cost one row each and no more.
3. Nodes with the same minima in a band meet in a bucket. Each is compared with the bucket's first node, not with all
   others; a group of near copies so needs one comparison a member.
4. Where a bucket still holds several components, its nodes outside the largest one are compared with those of the
   other components. After that every two nodes that share a bucket are either compared or linked already.
5. Pairs pass on their signatures first, then on the exact size of intersection and union.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellsight.llm.components import components
from cellsight.llm.tables import grouped_for_join, saved
from cellsight.llm.text_arrays import mix, range_hashes, texts_of, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: At a similarity of 0.75, one pair in 40,000 shares no band.
BANDS, ROWS = 28, 4
#: Equal bytes of two signatures, of all, under which a similarity of 0.75 has a chance of under one in a million.
LEAST_AGREEMENT = 0.53
_CHUNK = 4096


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's five-word shingles; of a shorter text, the hash of all its words."""
    words, counts = word_hashes(texts, fold_case=True)
    sets, at = [], 0
    for n in counts.tolist():
        size = min(n, SHINGLE_WORDS)
        starts = np.arange(at, at + n - size + 1) if n else np.zeros(0, int)
        sets.append(np.unique(range_hashes(words[at : at + n], starts - at, starts - at + size)))
        at += n
    return sets


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function (a x + b modulo 2^32) over the set."""
    random = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    factors, shifts = random[::2, None] | np.uint32(1), random[1::2, None]
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(short[i : i + _CHUNK] * factors + shifts).min(axis=1) for i in range(0, len(short), _CHUNK)]
    return reduce(np.minimum, parts)


_SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("signature", T.BinaryType()),
    ]
)
_FULL_SET = T.StructType([T.StructField("set_key", T.BinaryType()), T.StructField("shingles", T.BinaryType())])


@F.pandas_udf(_SKETCH)
def _sketch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for shingles in shingle_sets(texts_of(texts)):
        if not len(shingles):
            rows.append((0, None, None, None))
            continue
        minima = _minima(shingles)
        values = minima.reshape(BANDS, ROWS).astype(np.uint64).ravel()
        starts = np.arange(0, len(values), ROWS)
        bands = range_hashes(values, starts, starts + ROWS) ^ mix(starts.astype(np.uint64) + np.uint64(1))
        key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
        signature = mix(minima.astype(np.uint64)).astype(np.uint8).tobytes()
        rows.append((len(shingles), key, bands.view(np.int64), signature))
    return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "signature"])


@F.pandas_udf(_FULL_SET)
def _full_set(texts: pd.Series) -> pd.DataFrame:
    sets = [s.tobytes() for s in shingle_sets(texts_of(texts))]
    keys = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
    return pd.DataFrame({"set_key": keys, "shingles": sets})


@F.pandas_udf(T.BooleanType())
def _signatures_agree(a: pd.Series, b: pd.Series) -> pd.Series:
    least = LEAST_AGREEMENT * BANDS * ROWS
    return pd.Series(
        [np.count_nonzero(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)) >= least for x, y in zip(a, b, strict=True)],
        dtype=bool,
    )


@F.pandas_udf(T.BooleanType())
def _sets_similar(a: pd.Series, b: pd.Series) -> pd.Series:
    found = []
    for x, y in zip(a, b, strict=True):
        one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        shared = len(np.intersect1d(one, two, assume_unique=True))
        found.append(100 * shared >= SIMILARITY_PERCENT * (len(one) + len(two) - shared))
    return pd.Series(found, dtype=bool)


def _joined(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with the column of both their nodes as `of_a` and `of_b`."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col(column).alias(f"of_{side}")), side)
    return pairs


def _similar(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    likely = _joined(pairs.distinct(), nodes, "signature").where(_signatures_agree("of_a", "of_b")).select("a", "b")
    return _joined(likely, sets, "shingles").where(_sets_similar("of_a", "of_b")).select("a", "b")


def _unlinked_pairs(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Pairs in a bucket whose components differ, one of them not in the bucket's largest component."""
    labelled = members.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    shares = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    split = (
        shares.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("n", "component")).alias("largest"))
        .where("parts > 1")
        .select("bucket", F.col("largest.component").alias("largest"))
    )
    open_rows = labelled.join(split, "bucket")
    minor = open_rows.where("component <> largest").select("bucket", F.col("node").alias("a"), F.col("component").alias("part"))
    met = minor.join(open_rows, "bucket").where("part <> component AND (component = largest OR a < node)")
    return met.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))


def near_copies(documents: DataFrame) -> DataFrame:
    """For every row of `documents` (doc_id, text), its group of near copies.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept (whether that is the
    row's own). Words are taken without ASCII white space and with A-Z as a-z. Null, empty and blank texts have no
    shingles and stand alone. A null doc_id stands for its group only if no other row does. Rows that repeat a doc_id
    are judged each by its own text. Other columns are ignored.
    """
    sketches = documents.select("doc_id", "text").withColumn("sketch", _sketch("text"))
    sketches = saved(sketches.select("doc_id", "sketch.*"), "sketches")
    nodes = saved(
        sketches.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .withColumn("node", F.xxhash64("set_key")),
        "distinct-sets",
    )
    rows = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = grouped_for_join(rows, "bucket").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(rows.join(shared.select("bucket", "first"), "bucket"), "buckets")
    wanted = members.select("node").distinct().join(nodes, "node").where("doc_id IS NOT NULL").select("node", "doc_id", "set_key")
    texts = documents.select("doc_id", "text").join(wanted, "doc_id").select("node", F.col("set_key").alias("key"), _full_set("text").alias("full"))
    sets = saved(texts.where("key = full.set_key").groupBy("node").agg(F.first("full.shingles").alias("shingles")), "shingle-sets")
    pairs = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b"))
    edges = saved(_similar(pairs, nodes, sets), "links")
    linked = saved(components(edges), "components")
    more = saved(_similar(_unlinked_pairs(members.drop("first"), linked), nodes, sets), "links")
    if not more.isEmpty():
        linked = components(edges.unionByName(more))
    groups = nodes.select("set_key", "node", "doc_id").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(groups.join(least, "component").select("set_key", "component_id"), "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
