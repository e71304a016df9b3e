"""The documents that match a text best, found through posting lists in blocks of similar documents.

Documents are indexed in shards. In a shard, each term has a list of the documents that hold it. A list is cut into
blocks of documents that resemble each other, and a block keeps a summary: the greatest value that any of its documents
has for each term. An item's score with the summary is a bound for all documents of the block, so a block is skipped only if
that bound is below the tenth best score so far. All bounds are exact, and so is the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsight.llm.tables import saved
from cellsight.llm.text_arrays import ragged

RESULTS = 10
#: Items and their distinct terms that are looked up in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 2_000
TERMS_PER_PASS = 8_192
SHARD_DOCUMENTS = 2_048
BLOCK_DOCUMENTS = 32
SKETCH_SIZE = 16
#: Bytes of text worked on at once; a longer text is taken whole.
BLOCK_BYTES = 4 << 20

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_IN_TERM = np.ones(256, bool)
_IN_TERM[:128] = [chr(c).isalnum() for c in range(128)]
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32

_POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def distinct_terms(text: Column) -> Column:
    """The different terms of a text, with only A-Z in lower case; none for a null."""
    found = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(TERM), F.lit(0))
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def _looked_up(texts: list[bytes], wanted: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text, and text, term and count of those that are wanted, in that order."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    in_term = _IN_TERM[data]
    edges = np.flatnonzero(np.diff(in_term, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    terms = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data[in_term]])])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    number = pc.index_in(terms, wanted).fill_null(-1).to_numpy()
    found = number >= 0
    pairs, counts = np.unique(text[found] * len(wanted) + number[found], return_counts=True)
    return np.bincount(text, minlength=len(texts)), pairs // len(wanted), pairs % len(wanted), counts


def _postings(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array([t.encode() for t in terms], pa.binary())
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if first == last:
                    continue
                part = batch.slice(first, last - first)
                n, text, term, count = _looked_up(part["text"].cast(pa.binary()).to_pylist(), wanted)
                offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, count)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    return find


class _Shard:
    """Posting lists of some documents, each cut into blocks when it is first read."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weights: np.ndarray) -> None:
        self.ids = ids
        self._begin, self._sizes, self._terms, self._impacts = np.cumsum(sizes) - sizes, sizes, terms, impacts
        rows = np.repeat(np.arange(len(ids)), sizes)
        self.values = np.zeros((len(ids), len(weights)), np.int32)
        self.values[rows, terms] = impacts
        self.greatest = self.values.max(axis=0)
        by_term = np.argsort(terms, kind="stable")
        self._lists = np.split(rows[by_term], np.cumsum(np.bincount(terms, minlength=len(weights)))[:-1])
        directions = np.random.default_rng(0).standard_normal((len(weights), SKETCH_SIZE), np.float32)
        sketches = self.values.astype(np.float32) @ (directions * weights[:, None].astype(np.float32))
        self._sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        self._blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents that hold a term, the block of each, and the summaries of the blocks."""
        if term not in self._blocks:
            rows = self._lists[term]
            centres = rows[::BLOCK_DOCUMENTS]
            _, block = np.unique((self._sketches[rows] @ self._sketches[centres].T).argmax(axis=1), return_inverse=True)
            entries = ragged(self._begin[rows], self._sizes[rows])
            summaries = np.zeros((block.max(initial=-1) + 1, self.values.shape[1]), np.int32)
            np.maximum.at(summaries, (np.repeat(block, self._sizes[rows]), self._terms[entries]), self._impacts[entries])
            self._blocks[term] = rows, block, summaries
        return self._blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best documents for these terms, given the best ones of other shards."""
        reach = weights * self.greatest[terms]
        order = np.argsort(-reach, kind="stable")
        seen = np.zeros(len(self.ids), bool)
        for term, within in zip(terms[order], np.cumsum(reach[order][::-1])[::-1], strict=True):
            least = max(1, best[0][-1]) if len(best[0]) == RESULTS else 1
            if within < least:
                break
            rows, block, summaries = self.blocks(term)
            open_blocks = summaries[:, terms].astype(np.int64) @ weights >= least
            rows = rows[open_blocks[block] & ~seen[rows]]
            seen[rows] = True
            scores = self.values[np.ix_(rows, terms)].astype(np.int64) @ weights
            good = scores >= least
            scores, ids = np.append(best[0], scores[good]), np.append(best[1], self.ids[rows[good]])
            top = np.lexsort((ids, -scores))[:RESULTS]
            best = scores[top], ids[top]
        return best


def _best_of(items: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(items)
        for batch in batches:
            for first in range(0, len(batch), SHARD_DOCUMENTS):
                part = batch.slice(first, SHARD_DOCUMENTS)
                sizes = pc.list_value_length(part["terms"]).to_numpy()
                terms, counts = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                length = 10 + 90 * part["n_terms"].to_numpy() * n_documents // n_terms
                impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, sizes))
                ids = part["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
                shard = _Shard(ids, sizes, terms, impacts, weights)
                best = [shard.search(wanted, weights[wanted], found) for wanted, found in zip(items, best, strict=True)]
        item = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in best])
        columns = [item, *(np.concatenate([x[k] for x in best]) if best else nothing for k in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["item", "doc_id", "score"])

    return search


def _search(texts: DataFrame, items: list[tuple]) -> DataFrame:
    """The best documents for a bounded number of items (id, terms)."""
    spark = texts.sparkSession
    vocabulary = sorted({t for _, terms in items for t in terms})
    number = {t: i for i, t in enumerate(vocabulary)}
    postings = saved(texts.mapInArrow(_postings(vocabulary), _POSTINGS), "postings")
    n_documents, n_terms = postings.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([int(1000 * math.log((2 * n_documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    wanted = [np.array([number[t] for t in terms], np.int64) for _, terms in items]
    found = postings.where(F.size("terms") > 0).select("doc_id", "n_terms", "terms", "counts")
    found = found.mapInArrow(_best_of(wanted, weights, n_documents, n_terms), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RESULTS)
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    doc_id = F.when(F.col("doc_id") < np.iinfo(np.int64).max, F.col("doc_id"))
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", doc_id.alias("doc_id"), "score")


def _passes(items: DataFrame) -> Iterator[list[tuple]]:
    """The items (item_id, terms) in runs of bounded size; they are fetched one after another."""
    block: list[tuple] = []
    terms: set[str] = set()
    for item_id, found in items.toLocalIterator():
        if block and (len(block) == ITEMS_PER_PASS or len(terms.union(found)) > TERMS_PER_PASS):
            yield block
            block, terms = [], set()
        block.append((item_id, found))
        terms.update(found)
    if block:
        yield block


def best_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """For each of `items` (item_id, text), the 10 highest-scoring of `documents` (doc_id, text).

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with only A-Z in lower case. A term that many
    documents hold weighs little, and a term counts for less in a long document.

    Returns item_id, rank from 1, doc_id and score. Equal scores are ranked by doc_id, a null one last. Documents that
    share no term of any weight with an item aren't returned for it; null and empty texts have no terms. Repeated
    document rows are ranked one by one. Rows that share an item_id are one item with the terms of all. Other columns
    are ignored. Empty tables give no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    terms = items.select(F.col("item_id").cast("long").alias("item_id"), F.explode(distinct_terms(F.col("text"))).alias("term"))
    grouped = terms.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    found = None
    for block in _passes(grouped):
        part = saved(_search(texts, block), "best-documents")
        found = part if found is None else found.unionByName(part)
    return found if found is not None else documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
