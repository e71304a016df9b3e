"""Graph algorithms over DataFrames of edges: connected components and PageRank.

Both are iterative. Every few iterations the working DataFrame is
checkpointed to the shared checkpoint folder, which cuts the lineage (plans
stay small) and lets a lost executor's work be recovered from files rather
than recomputed from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.session import ensure_checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (src, dst) with src > dst, one per unordered pair, no self loops."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = both.join(mins, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    mins = edges.groupBy("src").agg(F.min("dst").alias("m"))
    joined = edges.join(mins, "src")
    out = joined.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        mins.select(F.col("src"), F.col("m").alias("dst"))
    )
    return _undirected(out)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``edges`` has string or numeric columns ``src`` and ``dst`` (undirected).
    Alternating large-star and small-star steps (Kiveris et al., 2014)
    shrink every component into a star around its smallest node in a
    logarithmic number of rounds; no node's neighbour list is ever
    collected. Returns ``node, component``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _undirected(edges).checkpoint()
    changed = 1
    while changed:
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
    # In the final stars every edge points from a node to its component's smallest node.
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(centres).groupBy("node").agg(F.min("component").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing the label."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 2000,
    check_every: int = 10,
) -> DataFrame:
    """PageRank with uniform teleport and dangling-node mass spread uniformly.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``. With uniform
    teleport and uniform redistribution of dangling mass, the PageRank
    vector is proportional to the solution of ``x = b + d * P^T x`` with a
    constant ``b`` (no dangling term), so no global sum is needed per step;
    ``x`` is normalised once at the end.

    Each step joins the edges, which are checkpointed once, with the scores
    and sums per target, so its cost follows the number of edges. Steps go on
    until the L1 change of one falls below ``tol`` times the total; if that
    takes more than ``max_iter`` steps, a RuntimeError is raised rather than
    unfinished scores returned. Returns ``node, score``; scores sum to 1.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    total = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w")).checkpoint()
    out = total.groupBy("src").agg(F.sum("w").alias("out"))
    steps = total.join(out, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out")).alias("p")).checkpoint()
    nodes = total.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    teleport = nodes.withColumn("x", F.lit(1.0 - damping)).checkpoint()
    scores = teleport
    if scores.isEmpty():
        return scores.select("node", F.col("x").alias("score"))

    def step(current: DataFrame) -> DataFrame:
        moved = steps.join(current, F.col("src") == F.col("node")).select(F.col("dst").alias("node"), (F.col("p") * F.col("x")).alias("x"))
        return moved.unionByName(teleport).groupBy("node").agg(F.sum("x").alias("x"))

    for _ in range(0, max_iter, check_every):
        for _ in range(check_every - 1):
            scores = step(scores)
        previous = scores.checkpoint()
        scores = step(previous).checkpoint()
        change = scores.join(previous.withColumnRenamed("x", "old"), "node").agg(
            F.sum(F.abs(F.col("x") - F.col("old"))).alias("change"), F.sum("x").alias("total")
        ).first()
        if change["change"] <= tol * change["total"]:
            return scores.select("node", (F.col("x") / F.lit(change["total"])).alias("score"))
    raise RuntimeError(f"the scores still change after {max_iter} steps; allow more steps or a larger tolerance")
