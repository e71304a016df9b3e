"""Deal documents into shards of similar ones, wherever they are stored.

Some documents are clustered by their words, weighted by rarity and folded into a short vector. Every document then
goes to the cell of its two nearest clusters. Cells follow each other so that neighbouring ones are alike, and the row
of them is cut into shards of about the same size; only a cell that fills a good part of a shard can be cut itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.llm.tables import saved
from cellsight.llm.text_arrays import few_rows, give_back_memory, mix, texts_of, word_hashes

#: For statistics of a fixed size, words fall into this many terms by their hash.
TERM_BITS = 17
DIMENSIONS = 256
#: Clusters for each shard, up to a limit; a cell has two of them, so there are up to a million cells.
CLUSTERS_PER_SHARD, MOST_CLUSTERS = 4, 1024
#: Documents that clusters are learned from, for each cluster.
LEARNED_PER_CLUSTER = 32
_ROUNDS = 8
_K1, _B = 1.2, 0.75


@dataclass(frozen=True)
class TermStatistics:
    """Over all documents: the weight of each term by its document frequency, and the mean number of words."""

    rarity: np.ndarray
    mean_words: float

    def weights(self, owner: np.ndarray, term: np.ndarray, times: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The BM25 weight of each term in its text."""
        size = _K1 * (1 - _B + _B * words / max(self.mean_words, 1))
        return (self.rarity[term] * times * (_K1 + 1) / (times + size[owner])).astype(np.float32)


def document_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text: text, term, occurrences; and the texts' numbers of words."""
    hashes, counts = word_hashes(texts, fold_case=True)
    terms = (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    keys, times = np.unique((np.repeat(np.arange(len(texts)), counts) << TERM_BITS) | terms, return_counts=True)
    return keys >> TERM_BITS, keys & ((1 << TERM_BITS) - 1), times, counts


def term_statistics(documents: DataFrame) -> TermStatistics:
    """Count the documents with each term. Every task sends one count a term at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1 << TERM_BITS) + 2, np.int64)
        for batch in few_rows(batches):
            _, terms, _, words = document_terms(texts_of(batch.column(0)))
            totals[:-2] += np.bincount(terms, minlength=1 << TERM_BITS)
            totals[-2:] += len(words), words.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["term", "n"])

    counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros((1 << TERM_BITS) + 2)
    totals[counted["term"].to_numpy()] = counted["n"].to_numpy()
    having, n, words = totals[:-2], totals[-2], totals[-1]
    return TermStatistics(np.log1p((n - having + 0.5) / (having + 0.5)).astype(np.float32), float(words / max(n, 1)))


def _vectors(texts: list[str], statistics: TermStatistics) -> np.ndarray:
    """Each text's weighted terms, folded into a vector of length 1."""
    owner, term, times, words = document_terms(texts)
    mixed = mix(term.astype(np.uint64) + np.uint64(1))
    signed = statistics.weights(owner, term, times, words) * np.where(mixed >> np.uint64(63), 1, -1)
    places = owner * DIMENSIONS + (mixed & np.uint64(DIMENSIONS - 1)).astype(np.int64)
    return _unit(np.bincount(places, signed, len(texts) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.float32))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, n: int) -> np.ndarray:
    """Centres of up to n clusters by k-means over directions, each followed by the one most like it."""
    centres = vectors[:n]
    for _ in range(_ROUNDS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[used] = _unit(np.add.reduceat(vectors[order], first, axis=0))
    alike, chain = centres @ centres.T, [0]
    left = np.ones(len(centres), bool)
    while left[chain[-1]] and left.sum() > 1:
        left[chain[-1]] = False
        chain.append(int(np.where(left, alike[chain[-1]], -np.inf).argmax()))
    return centres[chain]


def _cells(documents: DataFrame, shards: int, rows: int) -> DataFrame:
    """`documents` with the number of their cell."""
    clusters = min(MOST_CLUSTERS, CLUSTERS_PER_SHARD * shards)
    every = max(1, rows // (clusters * LEARNED_PER_CLUSTER))
    learned = saved(documents.where(F.pmod("place", F.lit(every)) == 0), "learned-documents")
    statistics = term_statistics(learned)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            vectors = [v.tobytes() for v in _vectors(texts_of(batch.column(1)), statistics)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["place", "vector"])

    found = learned.select("place", "text").mapInArrow(project, "place long, vector binary").toArrow().sort_by("place")
    if not len(found):
        return documents.withColumn("cell", F.lit(0).cast("long"))
    centres = _clusters(np.frombuffer(b"".join(found["vector"].to_pylist()), np.float32).reshape(-1, DIMENSIONS), clusters)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            likeness = _vectors(texts_of(batch.column("text")), statistics) @ centres.T
            rows, first = np.arange(len(likeness)), likeness.argmax(axis=1)
            likeness[rows, first] = -np.inf
            yield batch.append_column("cell", pa.array(first * len(centres) + likeness.argmax(axis=1), pa.int64()))
        give_back_memory()

    return documents.mapInArrow(place, "doc_id long, text string, place long, size long, cell long")


def in_shards(documents: DataFrame, shard_bytes: int) -> DataFrame:
    """Documents (doc_id, text) with their `shard`, of about `shard_bytes` of text, shuffled by it; `place` is their order.

    Shards and the order in them depend on the rows alone, not on how they are stored.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("place"), size.alias("size"))
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, -(-total // shard_bytes))
    if shards == 1:
        return rows.select("doc_id", "text", "place", F.lit(0).alias("shard")).repartition(1)
    placed = saved(_cells(rows, shards, n), "placed-documents")
    sizes = placed.groupBy("cell").agg(F.sum("size").alias("size")).toArrow().sort_by("cell")
    size, each = sizes["size"].to_numpy(), total / shards
    #: Small cells stay whole, in the shard that has their middle.
    whole = size < each / 4
    start = np.cumsum(size) - size + np.where(whole, size / 2, 0)
    table = pa.table({"cell": sizes["cell"], "start": start / each, "span": np.where(whole, 0, size / each)})
    share = F.col("place") / F.lit(2.0**64) + 0.5
    shard = F.least(F.floor(F.col("start") + F.col("span") * share), F.lit(shards - 1)).cast("int")
    dealt = placed.join(F.broadcast(documents.sparkSession.createDataFrame(table)), "cell").select("doc_id", "text", "place", shard.alias("shard"))
    return dealt.repartition(shards, "shard")
