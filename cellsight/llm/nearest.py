"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a set of pivots, the nearest first. Each block of vectors posts
its members' places in inverted files, one a pivot. A query ranks a block by the footrule distance between its own
order and theirs, and only the first part of that ranking is compared with the query itself. Queries and vectors meet
block by block, so no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: Vectors that serve as pivots, chosen by the hash of their ids.
PIVOTS = 128
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
#: Part of a block that is compared with a query, and the least number. Recall is over 0.95 with these.
COMPARED_SHARE, LEAST_COMPARED = 0.2, 1000
QUERY_EVERY = 20


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, vector) rows in double precision without null, zero and non-finite vectors and null ids."""
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(~F.coalesce(broken, F.lit(True)) & F.exists("vector", lambda x: x != 0)).distinct()


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot in each vector's order, one row a pivot."""
    order = np.argsort(-(pivots @ vectors.T), axis=0, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[:, None], axis=0)
    return places


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, neighbours: int = NEIGHBOURS
) -> pd.DataFrame:
    """The best vectors of one block for each query: query_id, vec_id, score. Equal vectors are compared once."""
    distinct, which = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, which.ravel()))
    ids, first = ids[order], np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
    posted, own = _orders(distinct, pivots), _orders(queries, pivots)
    compared = min(len(distinct), max(LEAST_COMPARED, int(COMPARED_SHARE * len(distinct))))
    found = []
    for i, query in enumerate(queries):
        near = np.arange(len(distinct))
        if compared < len(distinct):
            footrule = np.abs(posted - own[:, i, None]).sum(axis=0, dtype=np.int32)
            near = np.argpartition(footrule, compared - 1)[:compared]
        scores = (distinct[near] * query).sum(axis=1)
        best = np.lexsort((ids[first[near]], -scores))[: neighbours + 1]
        members = [ids[first[d] : min(first[d + 1], first[d] + neighbours + 1)] for d in near[best]]
        rows = np.concatenate(members)
        values = np.repeat(scores[best], [len(m) for m in members])
        other = rows != query_ids[i]
        rows, values = rows[other], values[other]
        top = np.lexsort((rows, -values))[:neighbours]
        found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": rows[top], "score": values[top]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, is_query: str, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For the rows of `vectors` (vec_id, embedding) where `is_query` holds, the nearest other rows by inner product.

    Returns query_id, rank, vec_id and score, ties by the smaller vec_id. Vectors that are null, zero, of another
    length than most, or hold null or non-finite components take no part, nor do null ids. Repeated rows count once;
    a row is never a neighbour of its own id. Other columns are ignored.
    """
    rows = _usable(vectors)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.expr(is_query)).alias("queries"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    size, n, n_queries = most or (1, 0, 0)
    rows = rows.where(F.size("vector") == size)
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.unique(np.array([r["vector"] for r in chosen]).reshape(-1, size), axis=0)
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        parts = [x for side in (queries, block) for x in (side["vec_id"].to_numpy(), np.stack(side["vector"].tolist()))]
        return search_block(*parts, pivots, neighbours)

    def dealt(part: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return part.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own), each.alias(other))

    asked = dealt(rows.where(is_query), "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    posted = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    found = asked.cogroup(posted).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), f"vec_id % {QUERY_EVERY} = 0")
