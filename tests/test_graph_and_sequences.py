"""Graph algorithms against brute force, and sequence operators against chunk size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellsight.operators import companions, graph, sequences


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_on_a_long_chain_and_stars(spark):
    # A 300-node path (large diameter), a star, a cycle and an isolated pair.
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    edges += [("s000", f"s{i:03d}") for i in range(1, 50)]
    edges += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("p1", "p2"), ("p2", "p1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    labels = graph.component_sizes(graph.connected_components(df))
    got = {r.node: (r.component, r.size) for r in labels.collect()}
    assert got == _union_find(edges)


def test_components_of_companion_pairs(spark, tables):
    s = spark.read.parquet(f"{tables}/sightings.parquet")
    pairs = [(r.phone_a, r.phone_b) for r in companions.companion_phones(s).collect()]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in graph.component_sizes(graph.connected_components(df)).collect()}
    assert got == _union_find(pairs)


def test_pagerank_matches_dense_fixed_point(spark):
    rng = np.random.default_rng(3)
    nodes = [f"c{i:02d}" for i in range(30)]
    edges = {}
    for _ in range(90):
        a, b = rng.integers(0, 25, 2)  # nodes 25-29 only receive: dangling
        if a != b:
            edges[(nodes[a], nodes[b])] = edges.get((nodes[a], nodes[b]), 0) + int(rng.integers(1, 5))
    rows = [(a, b, float(w)) for (a, b), w in edges.items()]
    present = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {n: i for i, n in enumerate(present)}
    n = len(present)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        out[idx[a]] += w
        m[idx[b], idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        contrib = m @ (r / np.where(out > 0, out, 1))
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    got = {x.node: x.score for x in graph.pagerank(spark.createDataFrame(rows, "src string, dst string, weight double")).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in idx.items():
        assert abs(got[name] - r[i]) < 1e-8


def test_sequences_do_not_depend_on_chunk_size(spark, tables):
    s = spark.read.parquet(f"{tables}/sightings.parquet")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    base = rows(sequences.phone_trajectory(s, chunk_ms=10**13))
    assert rows(sequences.phone_trajectory(s, chunk_ms=600_000)) == base
    assert rows(sequences.phone_trajectory(s, chunk_ms=7_777)) == base
    # Heavy phones (here: more than 20 rows) get adaptive, shorter chunks.
    assert rows(sequences.phone_trajectory(s, chunk_ms=10**13, target_rows=20)) == base
    c = spark.read.parquet(f"{tables}/cell_sites.parquet")
    trips = rows(sequences.highway_trips(s, c, chunk_ms=10**13))
    assert rows(sequences.highway_trips(s, c, chunk_ms=900_000)) == trips
    assert rows(sequences.highway_trips(s, c, target_rows=5)) == trips
    sess = rows(sequences.sessions(s, chunk_ms=10**13))
    assert rows(sequences.sessions(s, chunk_ms=1_000_000)) == sess
    assert rows(sequences.sessions(s, target_rows=10)) == sess


def test_hot_phone_is_split_over_chunks(spark, tables):
    s = spark.read.parquet(f"{tables}/sightings.parquet")
    top = sequences.clean_sequence_rows(s).groupBy("phone").count().orderBy(F.desc("count")).first()
    rows = sequences.sequence_rows(s, target_rows=max(2, top["count"] // 100))
    per_chunk = rows.where(F.col("phone") == top.phone).groupBy("_chunk").count().collect()
    assert len(per_chunk) >= 5
    plain = sequences.sequence_rows(s).where(F.col("phone") == top.phone).select("_chunk").distinct().count()
    assert len(per_chunk) > plain


def test_cell_rank_query_is_the_fixed_point_of_its_transitions(spark, tables):
    from cellsight.plans import movement_jobs

    moves = {(r.from_cgi, r.to_cgi): r.moves for r in sequences.cell_transitions(spark.read.parquet(f"{tables}/sightings.parquet")).collect()}
    got = {r.cgi: r.score for r in movement_jobs.cell_rank(spark, tables).collect()}
    nodes = sorted({a for a, _ in moves} | {b for _, b in moves})
    assert set(got) == set(nodes)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (a, b), w in moves.items():
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * (m @ (r / np.where(out > 0, out, 1)) + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[c] - r[idx[c]]) for c in nodes) < 1e-8


def test_transition_components_query_matches_union_find(spark, tables):
    from cellsight.plans import movement_jobs

    t = sequences.cell_transitions(spark.read.parquet(f"{tables}/sightings.parquet"))
    links = [(r.from_cgi, r.to_cgi) for r in t.where(F.col("phones") >= 3).collect()]
    got = {r.cgi: (r.component, r.size) for r in movement_jobs.cell_transition_components(spark, tables).collect()}
    assert got == _union_find(links)


def test_broken_clocks_do_not_widen_chunks(spark):
    """10,000 made-up rows of one phone in a day, with and without a time decades off and one in the year 9999."""
    rows = spark.range(10_000).select(F.lit("p").alias("phone"), F.lit("c").alias("cgi"), (F.col("id") * 8000 + 1_709_500_000_000).alias("lastTime"))
    odd = spark.createDataFrame([("p", "c", 0), ("p", "c", 253_402_300_799_000)], "phone string, cgi string, lastTime bigint")
    largest = []
    for data in (rows, rows.unionByName(odd)):
        chunks = sequences.sequence_rows(data, target_rows=100).groupBy("phone", "_chunk").count()
        largest.append(chunks.agg(F.max("count")).first()[0])
    assert largest[0] == largest[1] <= 110


def test_unfinished_scores_raise(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "c", 2)], "src string, dst string, weight int")
    with pytest.raises(RuntimeError, match="still change"):
        graph.pagerank(edges, damping=0.99, max_iter=10)
